"""Helpers for adding temporary columns without colliding with input column names."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from dimtide.plans.joins import lookup


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def null_safe_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df`` using null-safe equality.

    ``join_keys`` maps columns of ``lookup_df`` to expressions on ``df``. The lookup's key columns
    are dropped from the result.
    """
    temp_names = {key: temp_column_name() for key in join_keys}
    keyed_df = df.withColumns(
        {temp_names[key]: expr for key, expr in join_keys.items()}
    )
    lookup_df = lookup_df.withColumnsRenamed(temp_names)
    joined_df = lookup(
        keyed_df, lookup_df, [*temp_names.values()], how, nulls_match=True
    )
    return joined_df.drop(*temp_names.values())
