"""Headways and transfer wait times.

Window functions run over distinct timestamps in short time buckets, which limits skew from busy stops.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    lag,
    sequence,
    when,
)

from tallyhouse.functions.numbers import sum_counts, safe_divide
from tallyhouse.functions.times import (
    seconds_since_year_one,
    to_calendar_date,
    seconds_between,
)
from tallyhouse.plans.transit.traffic import filter_valid_departures

# Time bucket size as a multiple of `max_wait`. Only buses in a bucket's first `max_wait` seconds are replicated to
# the previous bucket.
WAITS_PER_SLOT = 4


def transit_headways(passages: DataFrame) -> DataFrame:
    """Return the distinct departure count and mean and max headway in seconds per stop, line, direction and day."""
    route_keys = ["stop_name", "line", "direction"]
    departure_ts = col("departure_ts")
    departures = passages.select(*route_keys, departure_ts).dropna().distinct()
    departures = departures.withColumns(
        {"day": to_calendar_date(departure_ts), "hour": hour(departure_ts)}
    )
    previous_ts = lag(departure_ts).over(
        Window.partitionBy(*route_keys, "day", "hour").orderBy(departure_ts)
    )
    hourly_stats = (
        departures.withColumn("gap", departure_ts - previous_ts)
        .groupBy(*route_keys, "day", "hour")
        .agg(
            count("*").alias("n"),
            F.min(departure_ts).alias("first"),
            F.max(departure_ts).alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    cross_hour_gap = col("first") - lag("last").over(
        Window.partitionBy(*route_keys, "day").orderBy("hour")
    )
    return (
        hourly_stats.withColumn("gap", greatest("gap", cross_hour_gap))
        .groupBy(*route_keys, "day")
        .agg(
            F.sum("n").alias("n_departures"),
            safe_divide(
                seconds_between(F.min("first"), F.max("last")), F.sum("n") - 1
            ).alias("mean_gap_s"),
            F.max("gap").cast("decimal(18,6)").cast("double").alias("max_gap_s"),
        )
    )


def transit_tram_to_bus_waits(passages: DataFrame, max_wait: int = 1800) -> DataFrame:
    """Return each tram stop's tram count, the number with a bus within `max_wait` seconds, and their mean wait."""
    if max_wait < 0:
        raise ValueError(f"max_wait can't be negative: {max_wait}")
    departure_ts = col("departure_ts")
    is_bus = col("mode") == "bus"
    bucket_seconds = WAITS_PER_SLOT * (max_wait + 1)
    # Assign each bus to every bucket that could contain a connecting tram.
    lookback_start = seconds_since_year_one(departure_ts) - when(
        is_bus, max_wait
    ).otherwise(0)
    buckets = sequence(
        floor(lookback_start / bucket_seconds),
        floor(seconds_since_year_one(departure_ts) / bucket_seconds),
    )
    departures = (
        filter_valid_departures(passages)
        .withColumn("slot", explode(buckets))
        .groupBy("stop_name", "slot", departure_ts)
        .agg(count_if(~is_bus).alias("n_trams"), bool_or(is_bus).alias("has_bus"))
    )
    # In descending time order, the next bus is a running minimum, which takes a single pass over the bucket.
    lookahead_window = Window.partitionBy("stop_name", "slot").orderBy(
        departure_ts.desc()
    )
    next_bus_ts = F.min(when(col("has_bus"), departure_ts)).over(lookahead_window)
    trams = departures.withColumn(
        "wait", seconds_between(departure_ts, next_bus_ts)
    ).filter(col("n_trams") > 0)
    n_connected = when(col("wait") <= max_wait, col("n_trams"))
    return trams.groupBy("stop_name").agg(
        F.sum("n_trams").alias("n_trams"),
        sum_counts(n_connected).alias("n_connected"),
        safe_divide(
            F.sum(n_connected * col("wait").cast("double")), F.sum(n_connected)
        ).alias("mean_wait_s"),
    )
