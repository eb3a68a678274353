"""Compare every job that has reference SQL with DuckDB's result on sample, edge-case and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.cli import JOBS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_sample_dir,
    settings,
    get_reference_sql,
)


@pytest.fixture(scope="module", params=["sample", "odd", "odd_as_if_large", "empty"])
def comparisons(
    request, spark, odd_source, empty_source
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since query planning dominates the runtime of small jobs."""
    source = {"sample": get_sample_dir("sf0.01"), "empty": empty_source}.get(
        request.param, odd_source
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.obj is test_job_matches_its_sql
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(name: str) -> None:
        n_rows = assert_matches_sql(
            JOBS[name](spark, source), get_reference_sql(name), source
        )
        assert n_rows > 0 or source == empty_source, "an empty result proves little"

    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "odd_as_if_large" else {}
    ), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_only_approximate_ml_full_load_and_raw_load_jobs_lack_reference_sql():
    assert {name for name in JOBS if not get_reference_sql(name)} == {
        "approx_distinct_users_by_service",
        "approx_frequent_words",
        "load_timetable_files",
        "load_trip_files",
        "load_whole_warehouse",
        "taxi_dispute_model",
        "taxi_fare_model",
        "taxi_score_trips",
        "taxi_zone_clusters",
    }
