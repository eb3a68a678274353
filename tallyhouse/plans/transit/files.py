"""Parse daily timetable files. The file name gives the service day; times from 24:00:00 roll over to the next day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    make_dt_interval,
    regexp_extract,
    split,
    when,
)

from tallyhouse.functions.text import is_full_match
from tallyhouse.functions.times import parse_date_strict
from tallyhouse.sources.delimited import parse_headed_lines
from tallyhouse.sources.schemas import PASSAGES_SCHEMA
from tallyhouse.sources.screening import reject_where

_FILE_DATE_PATTERN = r"(?<![0-9])([0-9]{4})-?([0-9]{2})-?([0-9]{2})(?![0-9])"
_SERVICE_TIME_PATTERN = "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"


def parse_timetable_lines(
    lines: DataFrame,
    columns: Mapping[str, str] | None,
    delimiter: str,
    whole_files: DataFrame | None = None,
) -> DataFrame:
    """Parse and validate numbered lines into `service_day` and the `passages` columns.

    The field that `columns` maps to `departure_ts` is an HH:MM:SS offset from midnight of the service day. That day is
    extracted from the file name (YYYY-MM-DD or YYYYMMDD); lines from files without a date in the name are rejected.
    """
    parsed = parse_headed_lines(
        lines,
        PASSAGES_SCHEMA.replace("timestamp_ntz", "string"),
        columns,
        delimiter,
        whole_files,
    )
    day = parse_date_strict(
        concat_ws(
            "-",
            *[
                regexp_extract("file_name", _FILE_DATE_PATTERN, group)
                for group in (1, 2, 3)
            ]
        )
    )
    time_parts = when(
        is_full_match("departure_ts", _SERVICE_TIME_PATTERN),
        split("departure_ts", ":").try_cast("array<int>"),
    )
    since_midnight = make_dt_interval(
        hours=time_parts[0], mins=time_parts[1], secs=time_parts[2]
    )
    validated = reject_where(parsed, "no_time", isnull("departure_ts")).withColumn(
        "service_day", day
    )
    validated = validated.withColumn(
        "departure_ts", col("service_day").cast("timestamp_ntz") + since_midnight
    )
    validated = reject_where(validated, "no_service_day", isnull("service_day"))
    validated = reject_where(validated, "bad_time", isnull("departure_ts"))
    return validated.select(
        *lines.columns, "service_day", *parsed.drop(*lines.columns).columns
    )
