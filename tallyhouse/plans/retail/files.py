"""Parsing and validation of raw store files: a header, then 21 comma-separated fields with RFC 4180 quoting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.fields import split_fields
from tallyhouse.functions.numbers import parse_point_decimal, total, sum_or_zero
from tallyhouse.operators.aggregates import greatest_per_key
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.retail.reports import DECIMAL_SCALE
from tallyhouse.sources.delimited import parse_csv_lines
from tallyhouse.sources.schemas import SUPERSTORE_SCHEMA
from tallyhouse.sources.screening import HEADER, reject_where
from tallyhouse.sources.tables import STORE_DATE_FORMAT, parse_sales_lines


def get_field_names() -> list[str]:
    """Return the 21 field names in schema order."""
    return StructType.fromDDL(SUPERSTORE_SCHEMA).names


def validate_report_fields(
    lines: DataFrame, *string_columns: str, measure: str | None = None
) -> DataFrame:
    """Parse report fields, keeping `string_columns` verbatim. Reject only malformed lines or an invalid `measure`."""
    columns = [f"{name} string not null" for name in string_columns]
    columns += [f"{measure} decimal(18,{DECIMAL_SCALE}) not null"] if measure else []
    return parse_csv_lines(lines, SUPERSTORE_SCHEMA, ", ".join(columns))


def validate_stream_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Validate streaming lines. They lack line numbers, so a line with no digits or empty fields counts as a header."""
    validated = parse_sales_lines(lines.withColumn("line_no", lit(None)), *columns)
    return reject_where(validated, HEADER, ~col("line").rlike("[0-9]|^,|,,|,$"))


def validate_corrections(lines: DataFrame) -> DataFrame:
    """Validate the `order_id` and `row_id` required for an upsert, keeping the raw line as `record`."""
    validated = parse_csv_lines(
        lines, SUPERSTORE_SCHEMA, "row_id bigint not null, order_id string"
    )
    return reject_where(validated, "bad_order_id", col("order_id").isNull()).withColumn(
        "record", col("line")
    )


def get_latest_order_lines(
    corrections: DataFrame, date_format: str = STORE_DATE_FORMAT
) -> DataFrame:
    """Return the latest record per (order_id, row_id) as 21 typed columns. Unparseable values become null."""
    latest = greatest_per_key(
        corrections, ["order_id", "row_id"], ["file_name", "line_no"]
    )
    lines = latest.select("file_name", "line_no", col("record").alias("line"))
    return parse_csv_lines(lines, SUPERSTORE_SCHEMA, date_format=date_format).select(
        *get_field_names()
    )


def get_unchanged_orders(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the existing rows whose `order_id` does not appear in `updates`."""
    updated_order_ids = updates.select("order_id").distinct()
    return join_lookup(existing, updated_order_ids, ["order_id"], "left_anti").select(
        *existing.columns
    )


def shifted_field_audit(lines: DataFrame) -> DataFrame:
    """Count, per category, the lines whose sales value is lost or misparsed by a comma split that ignores quoting."""
    raw_sales = parse_point_decimal(
        get(split_fields("line", ","), get_field_names().index("sales")), DECIMAL_SCALE
    )
    valid_lines = validate_report_fields(lines, "category", measure="sales").filter(
        col("reason").isNull()
    )
    return (
        valid_lines.withColumn("raw_sales", raw_sales)
        .groupBy("category")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("raw_sales").isNull()).alias("n_lost"),
            count_if(col("raw_sales") != col("sales")).alias("n_misread"),
            total("sales", DECIMAL_SCALE).alias("sales"),
            sum_or_zero("raw_sales", DECIMAL_SCALE).alias("raw_sales"),
        )
    )
