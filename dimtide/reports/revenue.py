"""Revenue reports based on each customer's attributes at the time of purchase.

``purchases`` has ``purchase_id``, the dimension's key, ``purchased_at`` and ``amount``. Rows that
share a ``purchase_id`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtide.model import Dimension
from dimtide.operators.as_of import join_as_of
from dimtide.operators.versioning import get_latest_rows
from dimtide.plans.joins import lookup
from dimtide.plans.ordered import order_groups_by_key, max_before


def exact_sum(amount: str) -> Column:
    """Sum monetary amounts, treating null as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def with_state_at_purchase(
    purchases: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
) -> DataFrame:
    """Deduplicate purchases and add ``columns`` and ``version_start`` as of the purchase time."""
    return join_as_of(
        purchases, "purchased_at", history, dimension, columns, distinct=True
    )


def compute_yearly_revenue(
    purchases: DataFrame, history: DataFrame, dimension: Dimension, by: Sequence[str]
) -> DataFrame:
    """Aggregate purchases, distinct ``keys`` and revenue per year and as-was attributes ``by``."""
    return (
        with_state_at_purchase(purchases, history, dimension, by)
        .groupBy(F.year("purchased_at").alias("purchase_year"), *by)
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_distinct(dimension.key).alias("keys"),
            exact_sum("amount").alias("revenue"),
        )
    )


def compare_as_was_as_is_revenue(
    purchases: DataFrame,
    history: DataFrame,
    table: DataFrame,
    dimension: Dimension,
    by: str,
) -> DataFrame:
    """Aggregate revenue per value of ``by`` at purchase time and its current value in ``table``."""
    key = dimension.key
    current = get_latest_rows(table, Dimension(key, (by,))).select(
        key, F.col(by).alias("today")
    )
    key_totals = (
        with_state_at_purchase(purchases, history, dimension, [by])
        .groupBy(key, by)
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    return (
        lookup(key_totals, current, [key])
        .groupBy(F.col(by).alias(f"{by}_then"), F.col("today").alias(f"{by}_now"))
        .agg(
            F.sum("purchases").alias("purchase_count"),
            exact_sum("amount").alias("revenue"),
        )
    )


def find_unmatched_purchases(
    purchases: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return purchases that match no version, each with the first ``reason`` that applies."""
    purchased_at = F.col("purchased_at")
    joined = with_state_at_purchase(purchases, history, Dimension(key, ()), [])
    history_bounds = history.groupBy(key).agg(
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end")
    )
    reason = (
        F.when(F.col(key).isNull(), "null_id")
        .when(purchased_at.isNull(), "null_time")
        .when(F.col("first_start").isNull(), "unknown_customer")
        .when(purchased_at < F.col("first_start"), "before_first")
        .when(purchased_at >= F.col("last_end"), "after_last")
        .otherwise("gap")
    )
    unmatched = joined.where(F.col("version_start").isNull())
    return lookup(unmatched, history_bounds, [key]).select(
        *purchases.columns, reason.alias("reason")
    )


def find_restated_purchases(
    purchases: DataFrame, edits: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Return purchases whose attributes ``by`` were later changed by a backdated edit.

    The ``final`` edit is the latest one effective at the time of purchase, and the ``known`` edit
    is the latest that had also been received by then. Both are running maxima over one timeline of
    a key's edits and purchases, which avoids joining edits to purchases.
    """
    values = (F.when(F.col("dml_type") != "D", F.col(name)).alias(name) for name in by)
    edit = F.struct("update_timestamp", "edit_id", F.struct(*values).alias("values"))
    times = F.array("update_timestamp", F.greatest("update_timestamp", "received_at"))
    edit_events = edits.select(
        key, edit.alias("edit"), F.posexplode(times).alias("arrived", "moment")
    )
    events = purchases.withColumnRenamed("purchased_at", "moment").unionByName(
        edit_events, allowMissingColumns=True
    )
    # Edits have a null purchase ID, so they sort before purchases with the same timestamp.
    timeline = order_groups_by_key(
        events.dropna(subset=[key, "moment"]),
        [key],
        ["moment", "purchase_id", "arrived"],
        amount=F.max("amount"),
        edit=F.max("edit"),
    ).add(
        known=max_before(F.when(F.col("arrived") == 1, F.col("edit"))),
        final=max_before("edit"),
    )

    def get_attributes(edit_col: str) -> list[Column]:
        return [
            F.col(edit_col)["values"][name].alias(f"{edit_col}_{name}") for name in by
        ]

    is_restated = F.array(*get_attributes("known")) != F.array(*get_attributes("final"))
    return timeline.rows.where(F.col("purchase_id").isNotNull() & is_restated).select(
        "purchase_id",
        key,
        F.col("moment").alias("purchased_at"),
        "amount",
        F.col("known.edit_id").alias("known_edit_id"),
        F.col("final.edit_id").alias("final_edit_id"),
        *get_attributes("known"),
        *get_attributes("final"),
    )
