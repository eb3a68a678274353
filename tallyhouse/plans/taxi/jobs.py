"""Jobs that process the `taxi_trips` and `taxi_zones` tables."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.plans.taxi import clusters, demand, fares, validation
from tallyhouse.plans.taxi.disputes import DisputeModel, fit_dispute_model, is_disputed
from tallyhouse.plans.taxi.tariff import (
    Tariff,
    evaluate_tariff,
    fit_tariff,
    usable_trips,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import parse_headed_lines
from tallyhouse.sources.loading import load_new_files
from tallyhouse.sources.runs import get_latest_run, resolve_output_dir, start_run
from tallyhouse.sources.schemas import TAXI_TRIPS_SCHEMA
from tallyhouse.sources.screening import LINEAGE_COLUMNS
from tallyhouse.sources.tables import (
    LOAD_JOB_BY_TABLE,
    resolve_raw_dir,
    raw_lines,
    read_table,
)

FIRST_TEST_DAY = date(2018, 3, 1)
FARE_MODEL = "taxi_fare_model"
DISPUTE_MODEL = "taxi_dispute_model"
MODEL_FILE = "model.json"

_SCORED_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "pickup_zone",
    "trip_distance",
    "fare_amount",
)


def load_trip_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Incrementally load trip files in the publisher's format into a typed table and quarantine invalid lines.

    `columns` maps header names to the nine schema columns. The other taxi jobs use `output` as their source.
    """
    lines = raw_lines(spark, resolve_raw_dir(spark, source))
    parse = partial(parse_headed_lines, schema=TAXI_TRIPS_SCHEMA, columns=columns)
    return load_new_files(
        lines, parse, output, LOAD_JOB_BY_TABLE["taxi_trips"], by_header=True
    ).drop(*LINEAGE_COLUMNS)


def taxi_peak_hours(spark: SparkSession, source: str) -> DataFrame:
    """Rank the hours of the day by pickup count."""
    return demand.taxi_peak_hours(_read_trips(spark, source))


def taxi_busiest_days(spark: SparkSession, source: str, *, k: int = 3) -> DataFrame:
    """Find the k busiest days of each month."""
    return demand.taxi_busiest_days(_read_trips(spark, source), k)


def taxi_top_payment_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Find the most common payment type per day."""
    return demand.taxi_top_payment_by_day(_read_trips(spark, source))


def taxi_top_zones(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Find the top k pickup and dropoff zones, with their names and coordinates."""
    return demand.taxi_top_zones(
        _read_trips(spark, source), _read_zones(spark, source), k
    )


def taxi_two_passenger_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of trips with exactly two passengers and whether it is a majority."""
    return demand.taxi_two_passenger_share(_read_trips(spark, source))


def taxi_disputes_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Count disputed trips per day."""
    return demand.taxi_disputes_by_day(_read_trips(spark, source))


def taxi_zone_flows(spark: SparkSession, source: str) -> DataFrame:
    """Build the origin-destination table, with each flow's share, mean distance and median fare."""
    return demand.taxi_zone_flows(
        _read_trips(spark, source), _read_zones(spark, source)
    )


def taxi_tip_percentage(spark: SparkSession, source: str) -> DataFrame:
    """Compute tips as a percentage of fares."""
    return fares.taxi_tip_percentage(_read_trips(spark, source))


def taxi_avg_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean trip distance."""
    return fares.taxi_avg_distance(_read_trips(spark, source))


def taxi_fare_mean_median(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and exact median fare."""
    return fares.taxi_fare_mean_median(_read_trips(spark, source))


def taxi_fare_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 50th, 90th and 99th fare percentiles per pickup zone."""
    return fares.fare_quantiles(_read_trips(spark, source))


def taxi_validate_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date = date(2018, 1, 1),
    end: date = date(2018, 4, 1),
) -> DataFrame:
    """Write a date range's valid trips partitioned by month, quarantine the rest, and count trips by day and verdict.

    Read the table with `validation.read_valid_trips` so that a rerun replaces its date range instead of duplicating it.
    """
    classified = validation.classify_trips(
        _read_trips(spark, source), _read_zones(spark, source), start, end
    )
    return validation.count_verdicts(
        validation.publish_trips(classified, output, start, end)
    )


def taxi_fare_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Fit the fare model on trips before `cutoff`, save it, and evaluate it on later trips."""
    train, test = _split_by_cutoff(usable_trips(_read_trips(spark, source)), cutoff)
    n_train, tariff = fit_tariff(train)
    with start_run(spark, output, FARE_MODEL) as run:
        run.write_json(tariff and asdict(tariff), MODEL_FILE)
    return evaluate_tariff(tariff, n_train, test)


def taxi_dispute_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Fit the dispute model on trips before `cutoff`, save it, and score later trips for dispute risk."""
    train, test = _split_by_cutoff(
        usable_trips(_read_trips(spark, source)).filter(
            col("payment_type").isNotNull()
        ),
        cutoff,
    )
    model = fit_dispute_model(train)
    with start_run(spark, output, DISPUTE_MODEL) as run:
        run.write_json(asdict(model), MODEL_FILE)
    return test.select(
        *_SCORED_COLUMNS, is_disputed().alias("disputed"), model.risk().alias("risk")
    )


def taxi_score_trips(
    spark: SparkSession, source: str, *, models: str | None = None
) -> DataFrame:
    """Predict the fare and dispute risk of usable trips with the latest models saved under `models`.

    If `models` is omitted, both models are first trained on the source's trips before the default cutoff.
    """
    if models is None:
        models = str(resolve_output_dir(spark, None))
        run_concurrently(
            spark,
            [
                partial(job, spark, source, models)
                for job in (taxi_fare_model, taxi_dispute_model)
            ],
        )
    tariff_params = get_latest_run(spark, models, FARE_MODEL).read_json(MODEL_FILE)
    dispute_model = DisputeModel.from_dict(
        get_latest_run(spark, models, DISPUTE_MODEL).read_json(MODEL_FILE)
    )
    expected_fare = (
        Tariff(**tariff_params).fare() if tariff_params else lit(None).cast("double")
    )
    score_cols = [
        expected_fare.alias("expected_fare"),
        dispute_model.risk().alias("risk"),
    ]
    return usable_trips(_read_trips(spark, source)).select(
        *_SCORED_COLUMNS, *score_cols
    )


def taxi_zone_clusters(spark: SparkSession, source: str, *, k: int = 4) -> DataFrame:
    """Cluster zones by hourly demand profile to find zones with similar peak hours."""
    return clusters.taxi_zone_clusters(
        _read_trips(spark, source), _read_zones(spark, source), k
    )


def _read_trips(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "taxi_trips")


def _read_zones(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "taxi_zones")


def _split_by_cutoff(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_ts") < lit(cutoff).cast("timestamp_ntz")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
