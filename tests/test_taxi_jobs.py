from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.taxi import jobs
from tallyhouse.plans.taxi.validation import read_valid_trips
from tallyhouse.sources.runs import Run
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_single_run_dir,
    get_sample_dir,
    stopped_at,
    write_table,
)

JANUARY, FEBRUARY, MARCH = (datetime(2018, month, 5) for month in (1, 2, 3))

USABLE_TRIPS = """
SELECT *, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7 AS minutes, pickup_ts < '2018-03-01' AS is_training
FROM taxi_trips
WHERE fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
  AND minutes BETWEEN 1 AND 180
"""


def make_trip(
    pickup_ts: datetime,
    miles: int = 1,
    minutes: int = 10,
    fare: int = 5,
    zone: int = 1,
    paid_by: int = 1,
) -> dict:
    return {
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=minutes),
        "trip_distance": Decimal(miles),
        "fare_amount": Decimal(fare),
        "pickup_zone": zone,
        "dropoff_zone": 1,
        "payment_type": paid_by,
    }


def test_rerun_overwrites_only_months_in_its_date_range(spark, tmp_path, output):
    initial_source = tmp_path / "first"
    rerun_source = tmp_path / "second"
    write_table(
        initial_source,
        "taxi_trips",
        [
            make_trip(JANUARY),
            make_trip(JANUARY),
            make_trip(FEBRUARY),
            make_trip(MARCH),
            make_trip(MARCH, zone=9),
        ],
    )
    write_table(rerun_source, "taxi_trips", [make_trip(MARCH, fare=8)])
    for source_dir in (initial_source, rerun_source):
        write_table(source_dir, "taxi_zones", [{"zone_id": 1}])
    jobs.taxi_validate_trips(spark, initial_source, output)
    trips_dir = get_single_run_dir(output) / "trips"
    assert sorted(path.name for path in trips_dir.glob("verdict=ok/*")) == [
        f"month=2018-0{n}-01" for n in (1, 2, 3)
    ]
    quarantined_df = (
        spark.read.parquet(str(trips_dir))
        .where("verdict <> 'ok'")
        .select("pickup_ts", "verdict", "n_copies")
    )
    assert_rows_equal(
        quarantined_df, [(JANUARY, "repeat", 1), (MARCH, "unknown_zone", 1)]
    )
    with stopped_at(Run, "write_json"):
        jobs.taxi_validate_trips(spark, rerun_source, output)
    assert read_valid_trips(spark, output).count() == 3
    for _ in range(2):
        jobs.taxi_validate_trips(spark, rerun_source, output, start=date(2018, 2, 1))
    assert_rows_equal(
        read_valid_trips(spark, output).select("pickup_ts", "fare_amount"),
        [(JANUARY, 5), (MARCH, 8)],
    )


def test_fare_model_matches_numpy_least_squares(spark, odd_source):
    for source_dir in (get_sample_dir("sf0.01"), odd_source):
        trips = connect_duckdb(source_dir).sql(
            f"SELECT is_training, 1, trip_distance, minutes, fare_amount FROM ({USABLE_TRIPS})"
        )
        data = np.array(trips.fetchall(), dtype=float)
        train = data[data[:, 0] == 1]
        test = data[data[:, 0] == 0]
        coefficients = np.linalg.lstsq(train[:, 1:4], train[:, 4])[0]
        rmse = np.sqrt(np.mean((test[:, 1:4] @ coefficients - test[:, 4]) ** 2))
        assert_rows_equal(
            jobs.taxi_fare_model(spark, source_dir),
            [(len(train), len(test), *coefficients, rmse)],
        )


@pytest.mark.parametrize(
    "rides",
    [
        [],
        [(1, 7), (2, 9)],
        [(3, 5), (3, 9), (3, 20)],
        [(n, 3 * n + 1) for n in range(1, 50)],
    ],
)
def test_fare_coefficients_are_null_for_rank_deficient_input(spark, source, rides):
    write_table(
        source,
        "taxi_trips",
        [
            make_trip(MARCH),
            *[make_trip(JANUARY, *ride, fare=sum(ride)) for ride in rides],
        ],
    )
    assert_rows_equal(
        jobs.taxi_fare_model(spark, source), [(len(rides), 1, None, None, None, None)]
    )


def test_constant_distance_is_detected_despite_floating_point_error(spark, source):
    # 0.23 / 3 * 3 != 0.23 in floating point, so merging per-file means leaves a tiny nonzero variance.
    for part in range(3):
        trips = [
            make_trip(JANUARY, minutes=5 + part + n, fare=4 + n * part)
            for n in range(3)
        ]
        write_table(
            source,
            "taxi_trips",
            [trip | {"trip_distance": Decimal("0.23")} for trip in trips],
            part,
        )
    assert_rows_equal(
        jobs.taxi_fare_model(spark, source), [(9, 0, None, None, None, None)]
    )


def test_dispute_model_meets_auc_and_calibration_thresholds_on_holdout(spark):
    source_dir = get_sample_dir("sf0.1")
    scored_df = jobs.taxi_dispute_model(spark, source_dir)
    holdout_query = f"""
        SELECT pickup_ts, dropoff_ts, pickup_zone, trip_distance, fare_amount, payment_type = 4 FROM ({USABLE_TRIPS})
        WHERE NOT is_training AND payment_type IS NOT NULL"""
    assert_rows_equal(
        scored_df.drop("risk"), connect_duckdb(source_dir).sql(holdout_query).fetchall()
    )
    trips = pd.DataFrame(
        scored_df.select("disputed", "risk").collect(), columns=["disputed", "risk"]
    )
    n_disputed = trips.disputed.sum()
    n_undisputed = (~trips.disputed).sum()
    roc_auc = (
        trips.risk.rank()[trips.disputed].mean() - (n_disputed + 1) / 2
    ) / n_undisputed
    assert n_disputed >= 200 and roc_auc >= 0.75
    assert trips.risk.mean() == pytest.approx(trips.disputed.mean(), rel=0.2)


def test_saved_models_score_new_trips_independently_of_payment_type(
    spark, source, output
):
    features = [(miles, minutes) for miles in (1, 2, 5) for minutes in (5, 10, 30)]
    training_trips = [
        make_trip(JANUARY, miles, minutes, fare=3 + 2 * miles + minutes)
        for miles, minutes in features
    ]
    write_table(
        source,
        "taxi_trips",
        [*training_trips, make_trip(MARCH, paid_by=1), make_trip(MARCH, paid_by=4)],
    )
    jobs.taxi_fare_model(spark, source, output)
    (risk,) = {
        row.risk for row in jobs.taxi_dispute_model(spark, source, output).collect()
    }
    assert 0 < risk < 0.5
    scored_df = jobs.taxi_score_trips(spark, source, models=str(output)).where(
        "month(pickup_ts) = 3"
    )
    assert_rows_equal(scored_df.select("expected_fare", "risk"), [(15.0, risk)] * 2)


def test_risk_is_never_null_even_without_training_trips(spark, source):
    write_table(source, "taxi_trips", [make_trip(MARCH) | {"pickup_zone": None}])
    assert_rows_equal(jobs.taxi_dispute_model(spark, source).select("risk"), [(0.5,)])


def test_each_zone_is_assigned_to_nearest_centroid(spark, odd_source):
    for source_dir in (get_sample_dir("sf0.01"), odd_source):
        pickups_query = "SELECT zone_id, hour(pickup_ts) FROM taxi_trips JOIN taxi_zones ON zone_id = pickup_zone"
        counts = Counter(
            connect_duckdb(source_dir)
            .sql(f"{pickups_query} WHERE pickup_ts IS NOT NULL")
            .fetchall()
        )
        zones, n_trips, peak_hours, clusters = np.array(
            jobs.taxi_zone_clusters(spark, source_dir).collect()
        ).T
        hourly_counts = np.array(
            [[counts[zone, hour] for hour in range(24)] for zone in zones]
        )
        assert sorted(zones) == sorted({zone for zone, _ in counts}) and set(
            clusters
        ) == {0, 1, 2, 3}
        assert (n_trips == hourly_counts.sum(axis=1)).all() and (
            peak_hours == hourly_counts.argmax(axis=1)
        ).all()
        profiles = hourly_counts / n_trips[:, None]
        centroids = np.array(
            [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            distances[np.arange(len(zones)), clusters] <= distances.min(axis=1) + 1e-6
        ).all()


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 4])
def test_identical_profiles_share_a_cluster_with_at_most_k_profiles(
    spark, source, n_profiles
):
    zones = range(5 * n_profiles)
    write_table(source, "taxi_zones", [{"zone_id": zone} for zone in zones])
    trips = [
        make_trip(JANUARY.replace(hour=zone % n_profiles), zone=zone)
        for zone in zones
        for _ in range(zone + 1)
    ]
    write_table(source, "taxi_trips", trips)
    assignments = {
        (row.peak_hour, row.cluster)
        for row in jobs.taxi_zone_clusters(spark, source).collect()
    }
    assert sorted(cluster for _, cluster in assignments) == list(range(n_profiles))
