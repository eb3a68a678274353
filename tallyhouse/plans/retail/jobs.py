"""Jobs for the raw retail CSV files (delivery folder `store`) and the stored order lines (table `superstore`)."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, isnull, lit

from tallyhouse.functions.text import concat_null_as_empty
from tallyhouse.operators.filters import split_by_measure_validity
from tallyhouse.operators.ordering import (
    sort_by_key_asc,
    sort_by_measure_desc,
    with_row_number,
)
from tallyhouse.operators.projections import with_composite_label, project_columns
from tallyhouse.plans.retail import files, reports
from tallyhouse.session import run_concurrently, durable
from tallyhouse.sources.delimited import parse_csv_lines
from tallyhouse.sources.loading import load_new_files
from tallyhouse.sources.runs import TABLE, start_run
from tallyhouse.sources.schemas import SUPERSTORE_SCHEMA
from tallyhouse.sources.screening import accepted, is_first_line
from tallyhouse.sources.sorted_files import with_file_position
from tallyhouse.sources.tables import (
    STORE_DATE_FORMAT,
    STORE_FILES,
    read_raw_lines,
    read_sales,
)

_CUSTOMER_PROFIT = ("customer_id", "customer_name", "profit")


def order_lines_and_quantity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the line count and total quantity per order in the retail files."""
    with start_run(spark, output, "order_lines_and_quantity") as run:
        sales = run.screen(
            files.validate_report_fields(
                _lines(spark, source), "order_id", measure="quantity"
            )
        )
        orders = durable(
            sort_by_key_asc(reports.order_lines_and_quantity(sales), "order_id")
        )
        run.write_lines(
            orders, concat_null_as_empty("   ", "order_id", "n_lines"), "quantity"
        )
    return orders


def profit_by_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum profit by customer ID in the retail files."""
    return _publish_totals(
        spark, source, output, reports.profit_by_customer, ["customer_id"], "profit"
    )


def sales_by_state_date(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum sales by state and order date in the retail files. Dates are kept as raw strings."""
    return _publish_totals(
        spark,
        source,
        output,
        reports.sales_by_state_date,
        ["state", "order_date"],
        "sales",
    )


def sales_by_category_date(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum sales by category and order date in the retail files. Dates are kept as raw strings."""
    return _publish_totals(
        spark,
        source,
        output,
        reports.sales_by_category_date,
        ["category", "order_date"],
        "sales",
    )


def sales_by_customer_name(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum sales by customer name in the retail files."""
    return _publish_totals(
        spark,
        source,
        output,
        reports.sales_by_customer_name,
        ["customer_name"],
        "sales",
    )


def distinct_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the customers in the retail files, keeping one name per customer ID."""
    with start_run(spark, output, "distinct_customers") as run:
        sales = run.screen(
            files.validate_report_fields(
                _lines(spark, source), "customer_id", "customer_name"
            )
        )
        customers = durable(
            sort_by_key_asc(reports.distinct_customers(sales), "customer_id")
        )
        run.write_lines(customers, "customer_id", "customer_name")
    return customers


def sort_store_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    key_field: int = 1,
    ascending: bool = False,
) -> DataFrame:
    """Sort the retail lines lexicographically by one field, descending by default, and write `key TAB line`."""
    key = files.get_field_names()[key_field]
    validated = files.validate_report_fields(
        _lines(spark, source), key
    ).withColumnRenamed(key, "sort_key")
    ordering = [
        asc("sort_key") if ascending else desc("sort_key"),
        "file_name",
        "line_no",
    ]
    with start_run(spark, output, "sort_store_lines") as run:
        # Write full lines directly from the sort. Only sort keys and lineage are materialized for row numbering.
        write = partial(
            run.write_lines,
            validated.filter(isnull("reason")).orderBy(*ordering),
            "sort_key",
            "line",
        )
        _, positions = run_concurrently(
            spark,
            [write, lambda: with_row_number(run.screen(validated).orderBy(*ordering))],
        )
    return positions.select("pos", "sort_key", "file_name", "line_no")


def sort_store_lines_ascending(
    spark: SparkSession, source: str, output: str | None = None, *, key_field: int = 1
) -> DataFrame:
    """Sort the retail lines by one field in ascending lexicographic order."""
    return sort_store_lines(spark, source, output, key_field=key_field, ascending=True)


def load_store_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    date_format: str = STORE_DATE_FORMAT,
) -> DataFrame:
    """Load new retail files into a typed table and quarantine lines that fail schema validation."""
    parse = partial(parse_csv_lines, layout=SUPERSTORE_SCHEMA, date_format=date_format)
    return load_new_files(_lines(spark, source), parse, output, "load_store_csv")


def upsert_store_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    date_format: str = STORE_DATE_FORMAT,
) -> DataFrame:
    """Upsert the retail files into the stored order lines. An incoming order replaces all of its existing rows.

    All 21 columns are written to a new table, so the input is unmodified and no order is ever partially replaced.
    """
    existing = read_sales(spark, source)
    with start_run(spark, output, "upsert_store_orders") as run:
        corrections = run.screen(files.validate_corrections(_lines(spark, source)))
        updates = run.write_table(
            files.get_latest_order_lines(corrections, date_format),
            f"{TABLE}/origin=delivered",
        )
        run.write_table(
            files.get_unchanged_orders(existing, updates), f"{TABLE}/origin=stored"
        )
    merged = run.read_table(schema=f"{SUPERSTORE_SCHEMA}, origin string")
    return merged.select("row_id", "order_id", "product_id", "sales", "origin")


def shifted_field_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report, per category, the sales values lost or misparsed by a comma split that ignores quoting."""
    return files.shifted_field_audit(_lines(spark, source))


def raw_order_fields(spark: SparkSession, source: str) -> DataFrame:
    """Extract order ID, customer ID and quantity by position from all retail data lines, including malformed ones."""
    positions = {
        name: files.get_field_names().index(name)
        for name in ("order_id", "customer_id", "quantity")
    }
    return project_columns(
        _lines(spark, source).filter(~is_first_line()), ",", positions
    )


def lines_with_valid_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Return the retail lines that have a numeric quantity, with their order ID."""
    fields = accepted(
        files.validate_report_fields(_lines(spark, source), "order_id", "quantity")
    )
    valid, _ = split_by_measure_validity(fields, "quantity", reports.DECIMAL_SCALE)
    return valid


def order_distinct_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct product count and total quantity per stored order."""
    return reports.order_distinct_products(
        read_sales(spark, source, "order_id", "product_id", "quantity")
    )


def profit_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Sum profit per stored order, excluding orders with a zero total."""
    return reports.profit_by_order(read_sales(spark, source, "order_id", "profit"))


def state_date_labels(spark: SparkSession, source: str) -> DataFrame:
    """Add the `state-date` label used in reports to each stored order line."""
    sales = read_sales(spark, source, "row_id", "state", "order_date", "sales")
    return with_composite_label(sales, ["state", "order_date"], "-").select(
        "row_id", "label", "sales"
    )


def sort_by_ship_date(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all stored order lines sorted by ship date, both ascending and descending, and return their positions."""
    sales = read_sales(spark, source)

    def write_sorted(direction: str) -> DataFrame:
        rows = with_file_position(
            run.write_table(
                reports.sort_by_ship_date(sales, direction == "asc"), direction
            )
        )
        return rows.select(
            lit(direction).alias("direction"),
            "pos",
            "row_id",
            "order_id",
            "customer_id",
            "ship_date",
        )

    with start_run(spark, output, "sort_by_ship_date") as run:
        asc_df, desc_df = run_concurrently(
            spark, [partial(write_sorted, "asc"), partial(write_sorted, "desc")]
        )
    return asc_df.unionByName(desc_df)


def sort_customers_by_profit(
    spark: SparkSession, source: str, *, ascending: bool = False
) -> DataFrame:
    """Sort all customers by total profit, descending by default."""
    return with_row_number(
        reports.sort_customers_by_profit(
            read_sales(spark, source, *_CUSTOMER_PROFIT), ascending
        )
    )


def sort_products_by_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sort all products by total sales, descending."""
    totals = reports.sales_by_product(read_sales(spark, source, "product_id", "sales"))
    return with_row_number(sort_by_measure_desc(totals, "sales", "product_id"))


def topk_rows_by_profit(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Return the top k order lines by profit."""
    sales = read_sales(
        spark,
        source,
        "row_id",
        "order_id",
        "customer_id",
        "product_id",
        "sales",
        "profit",
    )
    return reports.topk_rows_by_profit(sales, k)


def topk_customers_by_profit(
    spark: SparkSession, source: str, *, k: int = 10
) -> DataFrame:
    """Return the top k customers by total profit."""
    return reports.topk_customers_by_profit(
        read_sales(spark, source, *_CUSTOMER_PROFIT), k
    )


def store_sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of sales, profit and order counts by state, category and month, including subtotals."""
    sales = read_sales(
        spark, source, "state", "category", "order_date", "order_id", "sales", "profit"
    )
    return reports.store_sales_cube(sales)


def products_bought_together(
    spark: SparkSession, source: str, *, min_orders: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in orders and compute their lift."""
    return reports.products_bought_together(
        read_sales(spark, source, "order_id", "product_id"), min_orders
    )


def _lines(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_lines(spark, source, STORE_FILES)


def _publish_totals(
    spark: SparkSession,
    source: str,
    output: str | None,
    report: Callable[[DataFrame], DataFrame],
    keys: list[str],
    measure: str,
) -> DataFrame:
    label = concat_null_as_empty("-", *keys)
    with start_run(spark, output, report.__name__) as run:
        sales = run.screen(
            files.validate_report_fields(_lines(spark, source), *keys, measure=measure)
        )
        totals = durable(report(sales).orderBy(label, *keys))
        run.write_lines(totals, label, measure)
    return totals
