"""Dimension definitions and their table schemas."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OPEN_END = datetime(9999, 12, 31)
"""Sentinel ``end_time`` for a version that has not been superseded."""

INSERT = "INSERT"
DELETE = "DELETE"
"""The two ``change_action`` values in a change feed. An update produces one row of each."""

REVOKED = "REVOKED "
"""Action prefix that retracts a previously emitted change invalidated by late-arriving data."""

ROW_ID = "change_row_id"
"""Row tracking ID for change feeds. It is stored with the row but is not part of its schema."""


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType(
        [*schema.fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension defined by an integer business key and string attributes.

    Key constraints are not enforced: any table may contain null or duplicate keys, and each
    operator documents how it handles them. The order of ``attributes`` sets the column order of
    files and tables, and breaks ties between otherwise equal rows. Names that start with an
    underscore are reserved for the operators' temporary columns.
    """

    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def record_schema(self) -> StructType:
        """Schema of a record as received from the source system."""
        attribute_types = dict.fromkeys(self.attributes, StringType())
        return with_fields(
            StructType([StructField(self.key, LongType())]), **attribute_types
        )

    @property
    def staging_schema(self) -> StructType:
        """Schema of staged records, including load time, source file and line number."""
        return with_fields(
            self.record_schema,
            load_time=TimestampNTZType(),
            file_path=StringType(),
            line_no=LongType(),
        )

    @property
    def table_schema(self) -> StructType:
        """Schema of the current-state table, including each record's last update time."""
        return with_fields(self.record_schema, update_timestamp=TimestampNTZType())

    @property
    def history_schema(self) -> StructType:
        """Schema of the history table. Each version is valid over ``[start_time, end_time)``."""
        return with_fields(
            self.record_schema,
            start_time=TimestampNTZType(),
            end_time=TimestampNTZType(),
            is_current=BooleanType(),
        )


CUSTOMER = Dimension(
    key="customer_id",
    attributes=(
        "first_name",
        "last_name",
        "email",
        "street",
        "city",
        "state",
        "country",
    ),
)
