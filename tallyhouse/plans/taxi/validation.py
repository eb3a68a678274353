"""Validate raw trips, write valid rows to a month-partitioned table, and quarantine the rest."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.times import to_calendar_date, truncate_to_month
from tallyhouse.operators.repeats import distinct_with_copies, with_dedup_status
from tallyhouse.operators.skew import Lookup, join_lookups
from tallyhouse.plans.taxi.demand import ROLES
from tallyhouse.sources.runs import list_completed_runs, start_run
from tallyhouse.sources.schemas import TAXI_TRIPS_SCHEMA

OK = "ok"

_PREFIX, _TRIPS = "taxi_validate_trips", "trips"
_CLASSIFIED_SCHEMA = f"{TAXI_TRIPS_SCHEMA}, n_copies bigint, verdict string, month date"


def classify_trips(
    trips: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Deduplicate and validate trips, adding `verdict` and `n_copies`. Valid pickup dates are in [`start`, `end`)."""
    known_zones = zones.select("zone_id", lit(True))
    lookups = [
        Lookup(
            known_zones.toDF(f"{role}_zone", f"{role}_known"), [f"{role}_zone"], "left"
        )
        for role in ROLES
    ]
    deduped = distinct_with_copies(join_lookups(trips, lookups))
    rules = {
        "bad_time": col("dropoff_ts") >= col("pickup_ts"),
        "out_of_period": (to_calendar_date("pickup_ts") >= start)
        & (to_calendar_date("pickup_ts") < end),
        "bad_measure": (col("fare_amount") >= 0) & (col("trip_distance") >= 0),
        "unknown_zone": col("pickup_known") & col("dropoff_known"),
    }
    verdict = first_matching_label(
        {reason: ~is_valid.eqNullSafe(True) for reason, is_valid in rules.items()}, OK
    )
    return with_dedup_status(deduped, verdict).select(
        *trips.columns, "verdict", "n_copies"
    )


def publish_trips(
    classified: DataFrame, output: str | None, start: date, end: date
) -> DataFrame:
    """Write a new run in one pass: valid trips to `trips/verdict=ok` by month, and quarantined trips by verdict."""
    month = when(col("verdict") == OK, truncate_to_month("pickup_ts"))
    with start_run(classified.sparkSession, output, _PREFIX) as run:
        run.notes = {"start": start.isoformat(), "end": end.isoformat()}
        return run.write_table(
            classified.withColumn("month", month),
            _TRIPS,
            partition_by=["verdict", "month"],
        )


def read_valid_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid trips under `output`. Each run supersedes earlier runs within its date range."""
    run_dfs = []
    is_superseded = lit(False)
    pickup_date = to_calendar_date("pickup_ts")
    for run in reversed(list_completed_runs(spark, output, _PREFIX)):
        run_dfs.append(
            run.read_table(_TRIPS, _CLASSIFIED_SCHEMA).filter(
                (col("verdict") == OK) & ~is_superseded
            )
        )
        start, end = (
            lit(run.saved_notes()[bound]).cast("date") for bound in ("start", "end")
        )
        # The month predicate is redundant with the date predicate, but lets Spark prune superseded month partitions.
        covers_month = (col("month") >= start) & (add_months("month", 1) <= end)
        is_superseded = (
            is_superseded
            | covers_month
            | ((pickup_date >= start) & (pickup_date < end))
        )
    if not run_dfs:
        raise FileNotFoundError(f"{output} holds no completed run of {_PREFIX}")
    return reduce(DataFrame.union, run_dfs).drop("verdict", "n_copies")


def count_verdicts(classified: DataFrame) -> DataFrame:
    """Return trip counts as (day, verdict, n), where n sums to the number of raw trips."""
    return classified.groupBy(
        to_calendar_date("pickup_ts").alias("day"), "verdict"
    ).agg(F.sum("n_copies").alias("n"))
