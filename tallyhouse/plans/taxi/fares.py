"""Taxi fare statistics. Zeros, negative values and outliers are included; means are computed from exact sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.numbers import sum_counts, safe_divide
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.quantiles import (
    median_from_frequencies,
    percentiles_from_frequencies,
)


def taxi_tip_percentage(trips: DataFrame) -> DataFrame:
    """Return one row with total tips as a percentage of total fares, over trips where both are non-null."""
    valid_trips = _filter_trips_with_fare(trips).filter(col("tip_amount").isNotNull())
    tip_pct = 100 * safe_divide(F.sum("tip_amount"), F.sum("fare_amount"))
    return valid_trips.agg(count("*").alias("n_trips"), tip_pct.alias("tip_pct"))


def taxi_avg_distance(trips: DataFrame) -> DataFrame:
    """Return one row with the mean trip distance in miles, ignoring nulls."""
    n_trips = count("trip_distance")
    return trips.agg(
        n_trips.alias("n_trips"),
        safe_divide(F.sum("trip_distance"), n_trips).alias("avg_distance"),
    )


def taxi_fare_mean_median(trips: DataFrame) -> DataFrame:
    """Return one row with the mean and exact median fare."""
    mean = safe_divide(F.sum(col("fare_amount") * col("n")), F.sum("n"))
    aggregates = [sum_counts("n").alias("n_trips"), mean.alias("mean_fare")]
    return median_from_frequencies(
        count_by(_filter_trips_with_fare(trips), "fare_amount"),
        [],
        "fare_amount",
        "n",
        "median_fare",
        also=aggregates,
    )


def fare_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return (pickup_zone, percent, n, fare) for every pickup zone, including null and unknown zones.

    Fares have low cardinality, so a frequency table by zone and fare is smaller than a quantile sketch accurate to
    0.1%. It is also exact and, unlike a sketch, does not merge all of a hot zone's counts in a single task.
    """
    counts = count_by(
        _filter_trips_with_fare(trips), "pickup_zone", col("fare_amount").alias("fare")
    )
    return percentiles_from_frequencies(
        counts, ["pickup_zone"], "fare", "n", percentiles
    )


def _filter_trips_with_fare(trips: DataFrame) -> DataFrame:
    return trips.filter(col("fare_amount").isNotNull())
