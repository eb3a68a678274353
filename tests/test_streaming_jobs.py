"""Tests for streaming jobs across multiple micro-batches, including failures and restarts around commits."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest

from tallyhouse.sources.runs import Run, list_completed_runs
from tallyhouse.sources.stored import VersionedTable
from tallyhouse.streaming import jobs, sql
from tests.odd_tables import odd_tables
from tests.support import (
    SimulatedInterruption,
    assert_matches_sql,
    assert_rows_equal,
    stopped_at,
    write_files,
    write_table,
)

INPUTS = {
    "stream_word_count": "text_lines",
    "stream_revenue_by_service": "facturation",
    "stream_load_orders": "file_lines",
    "stream_transit_hourly": "passages",
    "stream_taxi_zone_demand": "taxi_trips",
}


def run_with_two_interruptions(spark, job, table_name: str, source, output):
    """Run a job, interrupting it once before the sink commit and once between the sink and checkpoint commits."""
    rows = odd_tables()[table_name]
    original_upsert = VersionedTable.upsert
    for dimension in ("services", "calendrier"):
        write_table(source, dimension, odd_tables()[dimension])
    for part in (0, 1):
        write_table(source, table_name, rows[part::3], part)
    with stopped_at(
        Run, "write_json", lambda run, metadata, _: metadata["delivery"] == "batch-1"
    ):
        job(spark, source, output, max_files=1)

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise SimulatedInterruption("stopped after storing")

    with mock.patch.object(VersionedTable, "upsert", upsert_then_fail), pytest.raises(
        Exception, match="after storing"
    ):
        job(spark, source, output, max_files=1)
    write_table(source, table_name, rows[2::3], part=2)
    return job(spark, source, output, max_files=1)


def list_table_versions(spark, output) -> list[Run]:
    return list_completed_runs(spark, output / "table", "version")


@pytest.mark.parametrize("name", INPUTS)
def test_stream_matches_batch_result_after_restarts(spark, source, output, name):
    result_df = run_with_two_interruptions(
        spark, getattr(jobs, name), INPUTS[name], source, output
    )
    assert_matches_sql(result_df, getattr(sql, name.upper()), source)
    assert len(list_table_versions(spark, output)) == 3


def test_each_customer_is_emitted_once_and_never_updated(spark, source, output):
    result_df = run_with_two_interruptions(
        spark, jobs.stream_distinct_customers, "superstore", source, output
    )
    emitted = [
        tuple(row)
        for version in list_table_versions(spark, output)
        for row in version.read_table().collect()
    ]
    source_customers = {
        (row["customer_id"], row["customer_name"]) for row in odd_tables()["superstore"]
    }
    assert sorted(key for key, _ in emitted) == sorted(
        {key for key, _ in source_customers} - {None}
    )
    assert set(emitted) <= source_customers
    assert_rows_equal(result_df, emitted)


def test_word_counts_accumulate_across_raw_files(spark, source, output):
    write_files(source, {"a.txt": ["Apple pie"]})
    assert_rows_equal(jobs.stream_word_count(spark, source, output), [])
    write_files(source, {"b.txt": ["apple, melon"]})
    for _ in range(2):
        assert_rows_equal(jobs.stream_word_count(spark, source, output), [("apple", 2)])


def test_order_deduplication_keeps_last_line_by_file_name_regardless_of_arrival(
    spark, source, output
):
    # The truncated line is synthetic test data.
    write_files(
        source,
        {
            "b.tbl": ["1|7||10||||||", "1|7||20||||||", "1|7|cut"],
            "customers.tbl": ["1|7||30||||||"],
        },
    )
    jobs.stream_load_orders(spark, source, output)
    write_files(source, {"a.tbl": ["1|7||40||||||", "2|7||0.5||||||"]})
    orders_df = jobs.stream_load_orders(spark, source, output)
    assert_rows_equal(
        orders_df.select("o_orderkey", "o_totalprice"), [(1, 20), (2, Decimal("0.5"))]
    )
    assert_rows_equal(
        list_table_versions(spark, output)[0].read_table("rejected"),
        [("b.tbl", 3, "wrong_width", "1|7|cut")],
    )


def test_unparseable_amounts_are_quarantined(spark, odd_source, output):
    jobs.stream_revenue_by_service(spark, odd_source, output)
    (version,) = list_table_versions(spark, output)
    rejected_amounts = {
        row.total_brut for row in version.read_table("rejected").collect()
    }
    assert {None, "", "1.5"} <= rejected_amounts and "1,5" not in rejected_amounts


def test_raw_billing_exports_are_validated_and_aggregated(spark, source, output):
    # The unparseable and truncated lines are synthetic test data.
    billing_lines = [
        "1,1,1,1,1,10,75" + ",1,0" * 5,
        "1,1,1,1,1,?,?" + ",1,0" * 5,
        "1,1",
    ]
    exports = {
        "facturation": billing_lines,
        "services": ["1,,Store,,,"],
        "calendrier": ["1,2024-05-09 09:00:00,,,,,,,,,,"],
    }
    write_files(
        source, {f"{name}.csv": ["HEADER", *lines] for name, lines in exports.items()}
    )
    totals_df = jobs.stream_revenue_by_service(spark, source, output)
    assert_rows_equal(totals_df, [("Store", date(2024, 5, 1), 1, Decimal("10.75"))])
    rejected_df = list_table_versions(spark, output)[0].read_table("rejected")
    assert_rows_equal(
        rejected_df.select("line_no", "reason"), [(3, "bad_total_brut"), (4, "short")]
    )


def test_csv_streams_skip_headers(spark, source):
    sales = ["ROW_ID" + ",NAME" * 20, '1,,,,,7,"Ann, Ltd"' + "," * 14]
    passages = ["Quay,1,bus,2025-03-09 02:30:00,1,0"]
    header = "stop_name,line,mode,departure_ts,journey_id,direction"
    write_files(
        source, {"store/a.csv": sales, "passages_1.csv": [header, *passages * 2]}
    )
    write_table(source, "taxi_zones", [])
    assert_rows_equal(
        jobs.stream_distinct_customers(spark, source), [("7", "Ann, Ltd")]
    )
    assert_rows_equal(
        jobs.stream_transit_hourly(spark, source),
        [("Quay", datetime(2025, 3, 9, 2), 0, 1)],
    )


def test_running_stream_ingests_new_files_until_stopped(spark, source, output):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_word_count, spark, source, output, every="1 second"
        )
        try:
            for file_no in (1, 2):
                # Write to a hidden file, then rename it so the stream never sees a partial file.
                (source / ".arriving").write_text("apple")
                (source / ".arriving").rename(source / f"{file_no}.txt")
                deadline = time.monotonic() + 120
                while (
                    len(list_table_versions(spark, output)) < file_no
                    and time.monotonic() < deadline
                    and not future.done()
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result(), [("apple", 2)])
