"""Jobs for the headerless customer and order files in the `join` delivery folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import concat_null_as_empty
from tallyhouse.operators.skew import join_many_to_many
from tallyhouse.plans.orders import reports
from tallyhouse.plans.orders.files import (
    CUSTOMER_FILE_MARKER,
    validate_customers,
    validate_orders,
)
from tallyhouse.session import run_concurrently, durable
from tallyhouse.sources.delimited import parse_pipe_lines
from tallyhouse.sources.loading import load_new_files
from tallyhouse.sources.runs import REJECTED, start_run
from tallyhouse.sources.schemas import CUSTOMERS_SCHEMA
from tallyhouse.sources.screening import LINEAGE_COLUMNS, accepted, rejected
from tallyhouse.sources.tables import ORDER_FILES, read_raw_lines


def join_customer_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join order comments to customer names and write the result in ascending `custkey` order."""
    with start_run(spark, output, "join_customer_orders") as run:
        inputs = _load_validated_inputs(spark, source, "comment")
        joined = reports.join_customer_orders(*map(accepted, inputs.values()))
        # Include the lineage columns in the sort so a hot key's orders can be split across output files.
        write = partial(
            run.write_lines,
            joined.orderBy("custkey", *LINEAGE_COLUMNS),
            "custkey",
            concat_null_as_empty("  ", "name", "comment"),
        )
        run_concurrently(
            spark,
            [
                write,
                *(
                    partial(run.quarantine, rejected(df), path)
                    for path, df in inputs.items()
                ),
            ],
        )
    return joined.select("custkey", "name", "comment")


def join_sum_by_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum order prices per customer and write each customer's name and total."""
    with start_run(spark, output, "join_sum_by_customer") as run:
        tasks = [
            partial(run.screen, df, path)
            for path, df in _load_validated_inputs(spark, source, "price").items()
        ]
        totals = durable(reports.join_sum_by_customer(*run_concurrently(spark, tasks)))
        run.write_lines(totals, "name", "total")
    return totals


def pair_customer_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the many-to-many inner join of customer and order lines on `custkey`."""
    lines = read_raw_lines(spark, source, ORDER_FILES)
    # Keep the line numbers so that even duplicate rows of a hot key are distributed across tasks.
    customers = accepted(validate_customers(lines)).select("custkey", "name", "line_no")
    orders = accepted(validate_orders(lines, "comment")).select(
        "custkey", "comment", "line_no"
    )
    joined = join_many_to_many(
        orders.withColumnRenamed("line_no", "order_line_no"), customers, ["custkey"]
    )
    return joined.select("custkey", "name", "comment")


def customer_order_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report customer keys that have no orders, no customer record or no customer name."""
    lines = read_raw_lines(spark, source, ORDER_FILES)
    return reports.customer_order_coverage(
        accepted(validate_customers(lines)), accepted(validate_orders(lines))
    )


def load_customers_tbl(
    spark: SparkSession, source: str, output: str | None = None, *, header: bool = False
) -> DataFrame:
    """Load new customer files into a typed table and quarantine lines that fail schema validation."""
    lines = read_raw_lines(spark, source, ORDER_FILES, named=[CUSTOMER_FILE_MARKER])
    parse = partial(parse_pipe_lines, layout=CUSTOMERS_SCHEMA, header=header)
    return load_new_files(lines, parse, output, "load_customers_tbl", header)


def _load_validated_inputs(
    spark: SparkSession, source: str, order_field: str
) -> dict[str, DataFrame]:
    """Return the validated customer and order lines, keyed by quarantine path."""
    lines = read_raw_lines(spark, source, ORDER_FILES)
    inputs = {
        "customers": validate_customers(lines),
        "orders": validate_orders(lines, order_field),
    }
    return {
        f"{REJECTED}/source={name}": validated for name, validated in inputs.items()
    }
