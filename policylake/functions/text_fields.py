"""Strict parsing of CSV lines and string values.

Spark's CSV reader repairs stray quotes, and its casts trim whitespace and accept partial dates. The
loaders must reject all such input, so the format is validated before any conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from policylake.schemas import TIME

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Returns null for a stray or unclosed quote."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional leading '-' as a 64-bit integer; null if invalid."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; null if invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp; null if invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"), text.try_cast(TIME))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
