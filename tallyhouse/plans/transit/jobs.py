"""Jobs that process timetable data in the `passages` table."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.transit import routing, traffic, waiting
from tallyhouse.plans.transit.files import parse_timetable_lines
from tallyhouse.sources.loading import load_new_files
from tallyhouse.sources.screening import LINEAGE_COLUMNS
from tallyhouse.sources.tables import (
    LOAD_JOB_BY_TABLE,
    resolve_raw_dir,
    raw_lines,
    read_table,
    get_table_schema,
)

HUB = "OCCITANIE"


def load_timetable_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    delimiter: str = ";",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Incrementally load daily timetable files into a table of timestamped departures and quarantine invalid lines.

    `columns` maps header names to the `passages` columns. The other transit jobs use `output` as their source.
    """
    lines = raw_lines(spark, resolve_raw_dir(spark, source))
    parse = partial(parse_timetable_lines, columns=columns, delimiter=delimiter)
    loaded = load_new_files(
        lines, parse, output, LOAD_JOB_BY_TABLE["passages"], by_header=True
    ).drop(*LINEAGE_COLUMNS)
    return loaded.toDF("service_day", *get_table_schema("passages").names)


def transit_stop_hourly(
    spark: SparkSession, source: str, *, stop: str = HUB
) -> DataFrame:
    """Count tram and bus departures per line and hour at one stop."""
    return traffic.transit_stop_hourly(_read_passages(spark, source), stop)


def transit_daily_by_mode(spark: SparkSession, source: str) -> DataFrame:
    """Count tram and bus departures per stop and day."""
    return traffic.transit_daily_by_mode(_read_passages(spark, source))


def transit_traffic_levels(
    spark: SparkSession, source: str, *, medium_from: int = 2, high_from: int = 5
) -> DataFrame:
    """Classify the hourly tram and bus traffic at each stop as low, medium or high."""
    return traffic.transit_traffic_levels(
        _read_passages(spark, source), medium_from, high_from
    )


def transit_top_tram_stops(
    spark: SparkSession, source: str, *, k: int = 10
) -> DataFrame:
    """Find the top k stops by tram departures."""
    return traffic.transit_top_stops(_read_passages(spark, source), k, ["tram"])


def transit_top_bus_stops(
    spark: SparkSession, source: str, *, k: int = 10
) -> DataFrame:
    """Find the top k stops by bus departures."""
    return traffic.transit_top_stops(_read_passages(spark, source), k, ["bus"])


def transit_top_stops(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Find the top k stops by combined tram and bus departures."""
    return traffic.transit_top_stops(_read_passages(spark, source), k)


def transit_headways(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and maximum gap between departures per stop, line, direction and day."""
    return waiting.transit_headways(_read_passages(spark, source))


def transit_tram_to_bus_waits(
    spark: SparkSession, source: str, *, max_wait: int = 1800
) -> DataFrame:
    """Compute the number of tram-to-bus connections and the mean wait time per tram stop."""
    return waiting.transit_tram_to_bus_waits(_read_passages(spark, source), max_wait)


def transit_fewest_lines(
    spark: SparkSession, source: str, *, origin: str = HUB
) -> DataFrame:
    """Find the minimum number of lines needed to reach each stop from `origin`, and identify unreachable stops."""
    return routing.transit_fewest_lines(_read_passages(spark, source), origin)


def transit_earliest_arrival(
    spark: SparkSession,
    source: str,
    *,
    origin: str = HUB,
    start: datetime = datetime(2025, 3, 6, 7),
) -> DataFrame:
    """Find the earliest scheduled arrival at each stop reachable from `origin`."""
    return routing.transit_earliest_arrival(
        _read_passages(spark, source), origin, start
    )


def _read_passages(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "passages")
