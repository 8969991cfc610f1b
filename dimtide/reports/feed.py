"""Reports on pending change feed rows. Reading a feed does not consume it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.functions.rows import explode_where
from dimtide.model import Dimension
from dimtide.operators.feed import is_delete, is_insert
from dimtide.plans.joins import lookup, semi_join


def count_by_change_type(feed: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct ``keys`` and time range per change type.

    The change types are inserts, deletes, update pre-images and update post-images.
    """
    is_update = F.col("change_is_update")
    update_ts = F.col("update_timestamp")
    change_types = {
        "insert": is_insert() & ~is_update,
        "update_new": is_insert() & is_update,
        "update_old": is_delete() & is_update,
        "delete": is_delete() & ~is_update,
    }
    change_type = F.coalesce(
        *(F.when(condition, label) for label, condition in change_types.items())
    )
    classified_df = feed.select(change_type.alias("slice_name"), key, update_ts).dropna(
        subset=["slice_name"]
    )
    # Placeholders keep empty change types in the report. Their null timestamps are not counted.
    placeholder_df = feed.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(change_types))).alias("slice_name")
    )
    return (
        classified_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("slice_name")
        .agg(
            F.count(update_ts).alias("feed_rows"),
            F.count_distinct(key).alias("keys"),
            (F.count(update_ts) - F.count(key)).alias("null_ids"),
            F.min(update_ts).alias("first_stamp"),
            F.max(update_ts).alias("last_stamp"),
        )
    )


def get_attribute_changes(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per update and changed attribute, with the old and new values."""
    updates = feed.where("change_is_update")
    attributes = F.struct(*dimension.attributes)
    pre_images = updates.where(is_delete()).select(
        "change_row_id", attributes.alias("old")
    )
    post_images = updates.where(is_insert()).select(
        "change_row_id", dimension.key, "update_timestamp", attributes.alias("new")
    )
    value_pairs = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("old")[name].alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in dimension.attributes
    )
    return (
        post_images.join(pre_images, "change_row_id")
        .select(
            "change_row_id",
            dimension.key,
            "update_timestamp",
            F.inline(F.array(*value_pairs)),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "change_row_id",
            "attribute",
            dimension.key,
            "old_value",
            "new_value",
            F.col("update_timestamp").alias("changed_at"),
        )
    )


def find_merge_hazards(feed: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Find changes that would merge incorrectly, returning one row per feed row and hazard.

    - ``null_id``: the key is null, so the row cannot match.
    - ``start_taken``: an existing version has the same start time, so the insert would be skipped.
    - ``late``: the row starts before a current version.
    - ``second_current``: no change closes the existing current version.
    - ``readded``: the key was deleted and reinserted, so the versions would overlap.
    - ``nothing_to_close``: a delete matches no current version.
    """
    update_ts = F.col("update_timestamp")
    is_update = F.col("change_is_update")
    deletes = feed.where(is_delete()).select(key, is_update)
    current_versions = history.where("is_current").select(key, "start_time")
    key_stats = (
        deletes.unionByName(current_versions, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.max("start_time").alias("current_since"),
            F.count(is_update).alias("deletes"),
            F.bool_or(~is_update).alias("removed"),
        )
    )
    join_keys = [key, "update_timestamp"]
    existing_starts = semi_join(
        history.select(key, "start_time").toDF(*join_keys),
        feed.where(is_insert()),
        join_keys,
    )
    enriched_feed = lookup(
        feed, existing_starts.distinct().withColumn("taken", F.lit(True)), join_keys
    )

    is_new = is_insert() & ~is_update
    has_current = F.col("current_since").isNotNull()
    hazard_conditions = {
        "null_id": F.col(key).isNull(),
        "start_taken": is_insert() & F.col("taken"),
        "late": is_insert() & (update_ts < F.col("current_since")),
        "second_current": is_new & has_current & (F.col("deletes") == 0),
        "readded": is_new & F.col("removed"),
        "nothing_to_close": is_delete() & F.col(key).isNotNull() & ~has_current,
    }
    return explode_where(
        lookup(enriched_feed, key_stats, [key]), "hazard", hazard_conditions
    ).select("change_row_id", "change_action", "hazard", key)
