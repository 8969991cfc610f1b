"""Parse raw CSV lines against a dimension's declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtide.functions.csv import CsvFormat, regexp_full_match
from dimtide.model import Dimension

# Limit keys to 18 digits so they always fit in a bigint.
_KEY_PATTERN = "-?[0-9]{1,18}"


def parse_lines(
    lines: DataFrame,
    dimension: Dimension,
    csv_format: CsvFormat,
    *,
    require_key: bool = False
) -> DataFrame:
    """Parse record columns by position and add ``is_header``, ``field_count`` and ``reason``.

    ``reason`` is null for a valid line. Otherwise it names the first failed check: ``bad_quoting``,
    ``field_count``, ``bad_id`` or, with ``require_key``, ``missing_id``. Malformed input never raises.
    """
    schema = dimension.record_schema
    values = [csv_format.value(F.get("_fields", index)) for index in range(len(schema))]
    reason = (
        F.when(F.col("_fields").isNull(), "bad_quoting")
        .when(F.array_size("_fields") != len(schema), "field_count")
        .when(~regexp_full_match(values[0], _KEY_PATTERN), "bad_id")
    )
    if require_key:
        reason = reason.when(values[0].isNull(), "missing_id")
    record_columns = (
        value.try_cast(column.dataType).alias(column.name)
        for value, column in zip(values, schema, strict=True)
    )
    return lines.withColumn("_fields", csv_format.split(F.col("line_text"))).select(
        *lines.columns,
        *record_columns,
        F.col("line_no").between(1, csv_format.header_lines).alias("is_header"),
        F.array_size("_fields").alias("field_count"),
        reason.alias("reason"),
    )
