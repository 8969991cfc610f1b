"""Column expressions for parsing delimited lines into fields."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers match a field of any length without backtracking.
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regular expression matches all of ``text``."""
    return text.rlike(rf"(?d)\A(?:{pattern})\z")


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a delimited file. Multiline records are not supported.

    Without ``quoting``, every delimiter separates fields and quotes are literal text. With it, a
    field may be fully enclosed in double quotes, and embedded quotes are escaped by doubling.
    """

    delimiter: str = ","
    header_lines: int = 1
    quoting: bool = False

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter == '"':
            raise ValueError(
                "the delimiter must be one character other than the double quote"
            )

    def split(self, line: Column) -> Column:
        """Split a line into raw fields, or return null if its quoting is malformed."""
        delimiter = rf"\x{{{ord(self.delimiter):x}}}"
        plain_fields = F.split(
            line, self.delimiter if self.delimiter in ",;\t" else delimiter
        )
        if not self.quoting:
            return plain_fields
        field_pattern = f'{_QUOTED_FIELD}|[^"{delimiter}]*+'
        terminated = F.concat(line, F.lit(self.delimiter))
        well_formed = regexp_full_match(
            terminated, f"(?:(?:{field_pattern}){delimiter})++"
        )
        quoted_fields = F.regexp_extract_all(
            terminated, F.lit(f"({field_pattern}){delimiter}"), 1
        )
        return F.when(~line.contains('"'), plain_fields).when(
            well_formed, quoted_fields
        )

    def value(self, field: Column) -> Column:
        """Return a field's unquoted value, or null if it is empty. Whitespace is not trimmed."""
        if not self.quoting:
            return F.when(field != "", field)
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unquoted).otherwise(field),
        )
