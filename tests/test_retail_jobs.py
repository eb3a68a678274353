"""Test the output of the retail jobs on raw files. All input lines, including malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

from tallyhouse.plans.retail import jobs
from tallyhouse.plans.retail.files import get_field_names
from tallyhouse.sources.runs import Run, get_latest_run
from tests.support import (
    assert_rows_equal,
    snapshot_files,
    get_single_run_dir,
    stopped_at,
    write_files,
    write_table,
    read_output_lines,
)


def line(**values) -> str:
    return ",".join(str(values.get(name, "")) for name in get_field_names())


def write_store_file(source, *lines: str, name: str = "a.csv") -> str:
    return write_files(source, {f"store/{name}": ["HEADER", *lines]})


def test_writes_order_totals_and_quarantines_malformed_lines(spark, source, output):
    malformed_lines = [line(order_id="b", quantity="two"), "cut,short"]
    write_store_file(
        source,
        line(order_id="b", quantity=2),
        *malformed_lines,
        line(order_id="a", quantity=-1),
    )
    write_store_file(
        source,
        line(order_id='"b"', quantity=0.5, product_name='"Hook, blue"'),
        name="b.csv",
    )
    jobs.order_lines_and_quantity(spark, source, output)
    run_dir = get_single_run_dir(output)
    assert read_output_lines(run_dir / "report") == ["a   1\t-1.0000", "b   2\t2.5000"]
    expected_rejects = [
        ("a.csv", 3, "bad_quantity", malformed_lines[0]),
        ("a.csv", 4, "wrong_width", malformed_lines[1]),
    ]
    assert_rows_equal(spark.read.parquet(str(run_dir / "rejected")), expected_rejects)


def test_composite_keys_with_same_label_are_not_merged_and_zero_totals_are_retained(
    spark, source, output
):
    rows = [("a-b", "c", 5), ("a-b", "c", -5), ("a", "b-c", 1), ("a b", "c", 2)]
    write_store_file(
        source,
        *[
            line(state=state, order_date=order_date, sales=sales)
            for state, order_date, sales in rows
        ],
    )
    jobs.sales_by_state_date(spark, source, output)
    assert read_output_lines(get_single_run_dir(output) / "report") == [
        "a b-c\t2.0000",
        "a-b-c\t1.0000",
        "a-b-c\t0.0000",
    ]


def test_customers_are_deduplicated_regardless_of_invalid_numeric_fields(
    spark, source, output
):
    customers = [("2", "Zed"), ("2", " Ann"), ("10", "Zed")]
    write_store_file(
        source,
        *[
            line(customer_id=customer_id, customer_name=name, sales="n/a")
            for customer_id, name in customers
        ],
    )
    jobs.distinct_customers(spark, source, output)
    assert read_output_lines(get_single_run_dir(output) / "report") == [
        "10\tZed",
        "2\t Ann",
    ]


def test_lines_are_globally_sorted_across_part_files(
    spark, source, output, as_if_large
):
    lines_by_key = {str(n): line(city=n) for n in range(100)}
    write_store_file(source, *lines_by_key.values())
    jobs.sort_store_lines(
        spark, source, output, key_field=get_field_names().index("city")
    )
    report_dir = get_single_run_dir(output) / "report"
    assert len(list(report_dir.glob("part-*"))) > 1
    assert read_output_lines(report_dir) == [
        f"{key}\t{lines_by_key[key]}" for key in sorted(lines_by_key, reverse=True)
    ]


def test_ship_date_sort_writes_full_rows_ascending_and_descending(
    spark, source, output, as_if_large
):
    rows = [
        {"row_id": n, "ship_date": date(2024, 1, n) if n else None, "city": f"city {n}"}
        for n in range(30)
    ]
    write_table(source, "superstore", rows)
    jobs.sort_by_ship_date(spark, source, output)
    for direction, days in (("asc", range(1, 30)), ("desc", range(29, 0, -1))):
        part_files = sorted((get_single_run_dir(output) / direction).glob("part-*"))
        cities = [
            row.city
            for part_file in part_files
            for row in spark.read.parquet(str(part_file)).collect()
        ]
        assert cities == [f"city {n}" for n in (*days, 0)]


def test_load_date_format_is_configurable(spark, source):
    write_store_file(source, line(order_date="02.01.2024"), line(order_date="1/2/2024"))
    loaded_df = jobs.load_store_csv(spark, source, date_format="dd.MM.yyyy")
    assert_rows_equal(
        loaded_df.select("line_no", "order_date"), [(2, date(2024, 1, 2))]
    )


def test_table_based_reports_also_run_on_raw_files(spark, source):
    write_store_file(
        source,
        *[
            line(order_id="a", product_id=product_id, quantity=1)
            for product_id in ("p", "p", "q", "")
        ],
    )
    assert_rows_equal(jobs.order_distinct_products(spark, source), [("a", 2, 4)])


def test_upsert_replaces_entire_order_after_interrupted_run(spark, source, output):
    existing_rows = [
        {"row_id": row_id, "order_id": order_id}
        for row_id, order_id in enumerate(["fixed", "fixed", "kept", None])
    ]
    write_table(source, "superstore", existing_rows)
    write_store_file(
        source, line(row_id=1, order_id="fixed", sales=1), line(row_id=9), name="a.csv"
    )
    write_store_file(
        source,
        line(row_id="01", order_id="fixed", sales=2.5, city="Quay", ship_date="soon"),
        name="b.csv",
    )
    source_snapshot = snapshot_files(source)
    with stopped_at(Run, "write_table", lambda run, df, name: name.endswith("stored")):
        jobs.upsert_store_orders(spark, source, output)
    expected = [
        (1, "fixed", None, Decimal("2.5"), "delivered"),
        (2, "kept", None, None, "stored"),
        (3, None, None, None, "stored"),
    ]
    assert_rows_equal(jobs.upsert_store_orders(spark, source, output), expected)
    merged_df = get_latest_run(spark, output, "upsert_store_orders").read_table()
    assert merged_df.columns == [*get_field_names(), "origin"]
    assert_rows_equal(
        merged_df.filter("origin = 'delivered'").select("city", "ship_date"),
        [("Quay", None)],
    )
    assert snapshot_files(source) == source_snapshot
