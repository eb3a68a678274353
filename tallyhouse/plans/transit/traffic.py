"""Departure counts over `passages` (one row per vehicle leaving a stop). Modes must match `tram` or `bus` exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, hour, isnotnull

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.times import to_calendar_date, hour_start
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.topk import top_k

MODES = ("tram", "bus")


def filter_valid_departures(passages: DataFrame) -> DataFrame:
    """Return the tram and bus rows with a non-null stop name and departure time."""
    return passages.filter(
        col("mode").isin(*MODES) & isnotnull("stop_name") & isnotnull("departure_ts")
    )


def transit_stop_hourly(passages: DataFrame, stop: str) -> DataFrame:
    """Count departures from `stop` per line, day and hour, combining both directions."""
    return count_by(
        filter_valid_departures(passages).filter(col("stop_name") == stop),
        "line",
        _departure_day(),
        _departure_hour(),
    )


def transit_daily_by_mode(passages: DataFrame) -> DataFrame:
    """Count trams and buses per stop and calendar day. Departures after midnight count toward the new day."""
    return _count_by_mode(passages, _departure_day())


def transit_hourly_by_mode(passages: DataFrame) -> DataFrame:
    """Count trams and buses per stop and `hour_start`."""
    return _count_by_mode(passages, hour_start("departure_ts").alias("hour_start"))


def transit_traffic_levels(
    passages: DataFrame, medium_from: int = 2, high_from: int = 5
) -> DataFrame:
    """Count trams and buses per stop, day and hour, labeling each `faible` (low), `moyen` (medium) or `fort` (high)."""
    level_cols = {}
    for mode in MODES:
        n = col(f"n_{mode}")
        level_cols[f"x_{mode}"] = first_matching_label(
            {"fort": n >= high_from, "moyen": n >= medium_from}, "faible"
        )
    return _count_by_mode(passages, _departure_day(), _departure_hour()).withColumns(
        level_cols
    )


def transit_top_stops(
    passages: DataFrame, k: int = 10, modes: Sequence[str] = MODES
) -> DataFrame:
    """Return the top k stops by row count for `modes`, including null departure times and breaking ties by name."""
    departures = passages.filter(
        col("mode").isin(*modes) & col("stop_name").isNotNull()
    )
    return top_k(count_by(departures, "stop_name"), k, [desc("n"), "stop_name"])


def _count_by_mode(passages: DataFrame, *period_cols: Column) -> DataFrame:
    counts = [count_if(col("mode") == mode).alias(f"n_{mode}") for mode in MODES]
    return (
        filter_valid_departures(passages)
        .groupBy("stop_name", *period_cols)
        .agg(*counts)
    )


def _departure_day() -> Column:
    return to_calendar_date("departure_ts").alias("day")


def _departure_hour() -> Column:
    return hour("departure_ts").alias("hour")
