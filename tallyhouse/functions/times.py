"""Column expressions for dates and timezone-naive timestamps.

These functions are independent of the session time zone. They avoid `date_trunc` and `timestampdiff`, which depend on
it and are off by an hour around daylight saving transitions.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc, try_to_date, when

from tallyhouse.functions.text import ColumnOrName, as_column, is_full_match

ISO_DATE_FORMAT = "yyyy-MM-dd"

# Regex for each supported date format token. Year zero is invalid.
_DATE_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_TIME_OF_DAY_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"


def _date_format_to_regex(date_format: str) -> str:
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]+", date_format)
    if unknown := [
        part for part in parts if part.isalpha() and part not in _DATE_PART_PATTERNS
    ]:
        raise ValueError(
            f"a date format separates {', '.join(_DATE_PART_PATTERNS)} by other signs; found {unknown}"
        )
    return "".join(_DATE_PART_PATTERNS.get(part) or re.escape(part) for part in parts)


def parse_date_strict(text: ColumnOrName, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse a valid calendar date that exactly matches `date_format`, such as `M/d/yyyy`."""
    return when(
        is_full_match(text, _date_format_to_regex(date_format)),
        try_to_date(text, date_format),
    )


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a string such as `2024-05-12 09:30:00` as timestamp_ntz. Date-only values default to midnight."""
    pattern = f"{_date_format_to_regex(ISO_DATE_FORMAT)}(?:[ T]{_TIME_OF_DAY_PATTERN})?"
    return when(is_full_match(text, pattern), as_column(text).try_cast("timestamp_ntz"))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timezone-naive timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(to_calendar_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timezone-naive timestamp to the hour."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two timezone-naive timestamps as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_since_year_one(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01, for bucketing timestamps into fixed-length intervals."""
    return (as_column(timestamp) - lit("0001-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
