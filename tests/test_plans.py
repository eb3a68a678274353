"""Regression tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.plans.retail.files import validate_report_fields
from tallyhouse.plans.text import reports as text
from tallyhouse.plans.warehouse.marts import compute_key_subtotals
from tallyhouse.sources.screening import accepted
from tallyhouse.sources.tables import (
    read_raw_lines,
    read_export,
    read_text_lines,
    parse_sales_lines,
)
from tests.support import get_query_plan, get_sample_dir, settings


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.fixture
def sample() -> str:
    return get_sample_dir("sf0.001")


@pytest.mark.parametrize(
    "name, n_scans, n_shuffles",
    [
        ("word_count_stats", 1, 2),
        ("approx_frequent_words", 1, 2),
        ("shifted_field_audit", 1, 1),
        ("topk_rows_by_profit", 1, 0),
        ("topk_customers_by_profit", 1, 1),
        ("lost_cents_audit", 1, 1),
        ("resource_usage_and_incidents", 1, 2),
        ("transit_traffic_levels", 1, 1),
        ("transit_tram_to_bus_waits", 1, 3),
        ("taxi_top_zones", 2, 2),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample, name, n_scans, n_shuffles
):
    operators = extract_operators(get_query_plan(JOBS[name](spark, sample)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (
        n_scans,
        n_shuffles,
    )
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]


def test_mart_scan_prunes_unused_columns(spark, sample):
    subtotals_df = compute_key_subtotals(
        read_export(spark, sample, "facturation"), "facturation", ["id_service"]
    )
    assert "ReadSchema: struct<id_service:bigint,total_brut:string>" in get_query_plan(
        subtotals_df
    )
    assert "ReadSchema: struct<id_service:bigint>" in get_query_plan(
        subtotals_df.select("id", "n_rows")
    )


@pytest.mark.parametrize(
    "name", ["revenue_by_service", "billing_rows_by_service", "cost_by_zone"]
)
def test_ranking_small_input_triggers_few_spark_jobs(spark, sample, name):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        JOBS[name](spark, sample).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(name)) <= 10


def test_stop_name_filter_is_pushed_down_to_scan(spark, sample):
    assert "EqualTo(stop_name,OCCITANIE)" in get_query_plan(
        JOBS["transit_stop_hourly"](spark, sample)
    )


def test_lines_are_split_once_and_folder_filter_is_pushed_down(spark, sample):
    plan = get_query_plan(
        accepted(
            validate_report_fields(
                read_raw_lines(spark, sample, "store"), "state", measure="sales"
            )
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert "EqualTo(folder,store)" in plan


def test_top_k_applies_per_partition_limit_before_merging(spark, sample):
    lines_df = read_text_lines(spark, sample)
    assert "TakeOrderedAndProject" in extract_operators(
        get_query_plan(text.topk_words(lines_df))
    )
    assert "row_number(), 10, Partial" in get_query_plan(
        text.top_words_per_file(lines_df)
    )


def test_widest_parser_codegen_stays_below_jit_method_size_limit(spark, sample):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(
            accepted(parse_sales_lines(read_raw_lines(spark, sample, "store"))),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
