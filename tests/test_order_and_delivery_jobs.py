"""Test the output of the order and delivery jobs on raw files. All input lines, including malformed ones, are synthetic."""

import pytest

from tallyhouse.plans.deliveries import jobs as deliveries
from tallyhouse.plans.orders import jobs as orders
from tests.support import (
    assert_rows_equal,
    get_single_run_dir,
    write_files,
    read_output_lines,
)


def make_order_line(custkey: str, price: str, comment: str) -> str:
    return f"1|{custkey}|O|{price}|2024-01-02|||0|{comment}|"


@pytest.fixture
def order_files(source) -> str:
    customer_lines = ["10|Ann|||||||", "2|Ann|||||||", "3|Bob|||||||", "x|Eve|||||||"]
    order_lines = [
        make_order_line("010", "5", "first"),
        make_order_line("2", "-3", ' "b"'),
        make_order_line("3", "5", "c"),
        make_order_line("3", "-5", ""),
    ]
    return write_files(
        source, {"orders_customers.tbl": customer_lines, "backlog.tbl": order_lines}
    )


def test_join_sorts_by_numeric_key_and_writes_rejects_from_both_inputs(
    spark, order_files, output
):
    orders.join_customer_orders(spark, order_files, output)
    run_dir = get_single_run_dir(output)
    assert read_output_lines(run_dir / "report") == [
        '2\tAnn   "b"',
        "3\tBob  c",
        "10\tAnn  first",
    ]
    rejected_df = spark.read.parquet(str(run_dir / "rejected")).drop("line")
    expected = [
        ("orders_customers.tbl", 4, "bad_c_custkey", "customers"),
        ("backlog.tbl", 4, "bad_o_comment", "orders"),
    ]
    assert_rows_equal(rejected_df, expected)


def test_sum_by_customer_separates_same_name_customers_and_drops_zero_totals(
    spark, order_files, output
):
    orders.join_sum_by_customer(spark, order_files, output)
    assert sorted(read_output_lines(get_single_run_dir(output) / "report")) == [
        "Ann\t-3.00",
        "Ann\t5.00",
    ]


@pytest.mark.parametrize("header, keys", [(False, [10, 2, 3]), (True, [2, 3])])
def test_first_customer_line_is_skipped_only_when_header_is_enabled(
    spark, order_files, header, keys
):
    assert_rows_equal(
        orders.load_customers_tbl(spark, order_files, header=header).select(
            "c_custkey"
        ),
        zip(keys),
    )


def test_routing_partitions_by_source_and_lists_unmatched_files_only_in_manifest(
    spark, source, output
):
    write_files(
        source,
        {
            "join/backlog": [" a ", ""],
            "orders/notes": ["b"],
            "store/superstore_1": ["c"],
        },
    )
    expected_manifest = [
        ("join", "backlog", "orders", 2, 1),
        ("orders", "notes", None, 1, 0),
        ("store", "superstore_1", "superstore", 1, 0),
    ]
    assert_rows_equal(
        deliveries.route_files_by_name(spark, source, output), expected_manifest
    )
    lines_dir = get_single_run_dir(output) / "lines"
    assert sorted(path.name for path in lines_dir.glob("source=*")) == [
        "source=orders",
        "source=superstore",
    ]
    assert_rows_equal(
        spark.read.parquet(str(lines_dir / "source=orders")).select("line_no", "line"),
        [(1, " a "), (2, "")],
    )


def test_lines_with_wrong_field_count_are_separated_from_valid_lines(
    spark, source, output
):
    valid_line = "1," * 10
    short_line = "1," * 9 + ",,,"
    wide_line = "1," * 17
    write_files(
        source,
        {
            "actifs.csv": ["HEADER", valid_line, short_line, wide_line],
            "notes.csv": ["HEADER", short_line],
        },
    )
    expected_rejects = [
        ("actifs.csv", 3, "actifs", 9, "short", short_line),
        ("actifs.csv", 4, "actifs", 17, "wide", wide_line),
    ]
    assert_rows_equal(
        deliveries.reject_wrong_width_lines(spark, source, output), expected_rejects
    )
    assert_rows_equal(
        spark.read.parquet(
            str(get_single_run_dir(output) / "lines" / "outcome=kept")
        ).select("line"),
        [(valid_line,)],
    )


def test_ledger_totals_are_sorted_descending_and_preserve_key_padding(
    spark, source, output, either_size
):
    write_files(source, {"a.tsv": ["Mai  \t2", "Mai\t9.5", "gone\t1"]})
    write_files(source, {"b.tsv": ["Mai  \t8", "gone\t-1", "\t-2", "junk"]})
    deliveries.reaggregate_ledger(spark, source, output)
    assert read_output_lines(get_single_run_dir(output) / "report") == [
        "Mai  \t10.00",
        "Mai\t9.50",
        "\t-2.00",
    ]
