"""Reconciliation tests: a job's output and rejected rows add up to its input, and totals match across related jobs."""

from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.cli import JOBS
from tallyhouse.plans.taxi.validation import read_valid_trips
from tallyhouse.sources.loading import QUARANTINED
from tallyhouse.sources.runs import get_latest_run
from tests.odd_tables import odd_tables
from tests.support import assert_rows_equal


def read_data_lines(folder: str) -> list[tuple]:
    rows = (
        row
        for row in odd_tables()["file_lines"]
        if row["folder"] == folder and row["line_no"] > 1
    )
    return [(row["file_name"], row["line_no"], row["line"]) for row in rows]


def sum_column(df, column: str):
    return df.agg(F.sum(column)).first()[0]


def test_every_retail_line_is_counted_or_rejected_unchanged(spark, odd_source, output):
    orders_df = JOBS["order_lines_and_quantity"](spark, odd_source, output)
    rejected_rows = (
        get_latest_run(spark, output, "order_lines_and_quantity")
        .read_table("rejected")
        .drop("reason")
        .collect()
    )
    assert sum_column(orders_df, "n_lines") + len(rejected_rows) == len(
        read_data_lines("store")
    )
    assert rejected_rows and set(map(tuple, rejected_rows)) <= set(
        read_data_lines("store")
    )


def test_every_line_is_loaded_or_quarantined_exactly_once(spark, odd_source, output):
    loaded_df = JOBS["load_store_csv"](spark, odd_source, output).select(
        "file_name", "line_no"
    )
    quarantined_df = (
        get_latest_run(spark, output, "load_store_csv")
        .read_table(QUARANTINED)
        .select(*loaded_df.columns)
    )
    assert_rows_equal(
        loaded_df.union(quarantined_df), [line[:2] for line in read_data_lines("store")]
    )


def test_field_count_validation_writes_every_export_line_unchanged(
    spark, odd_source, output
):
    JOBS["reject_wrong_width_lines"](spark, odd_source, output)
    written_df = get_latest_run(spark, output, "reject_wrong_width_lines").read_table(
        "lines"
    )
    export_lines = [
        line for line in read_data_lines("warehouse") if line[0] != "notes.txt"
    ]
    assert_rows_equal(written_df.select("file_name", "line_no", "line"), export_lines)


def test_coverage_audit_reconciles_with_fact_row_counts_and_mart_totals(
    spark, odd_source
):
    audit_df = JOBS["mart_coverage_audit"](spark, odd_source)
    rankings_df = JOBS["run_all_marts"](spark, odd_source)
    published_totals = dict(rankings_df.groupBy("report").sum("total").collect())
    row_counts = Counter()
    for report, outcome, n, amount in audit_df.collect():
        row_counts[report] += n
        assert outcome != "counted" or amount == published_totals[report]
    assert sorted(row_counts.values()) == sorted(
        len(odd_tables()[fact]) for fact in ["facturation", "actifs"] * 2
    )


def test_every_trip_has_one_validation_status_and_valid_trips_are_distinct(
    spark, odd_source, output
):
    status_counts_df = JOBS["taxi_validate_trips"](spark, odd_source, output)
    assert sum_column(status_counts_df, "n") == len(odd_tables()["taxi_trips"])
    assert (
        sum_column(status_counts_df.filter("verdict = 'ok'"), "n")
        == read_valid_trips(spark, output).distinct().count()
    )


def test_every_cube_grouping_set_has_the_same_grand_totals(spark, odd_source):
    totals_df = (
        JOBS["store_sales_cube"](spark, odd_source)
        .groupBy("merged")
        .sum("n_lines", "sales")
    )
    lines = odd_tables()["superstore"]
    assert_rows_equal(
        totals_df,
        [
            (grouping_id, len(lines), sum(line["sales"] or 0 for line in lines))
            for grouping_id in range(8)
        ],
    )
