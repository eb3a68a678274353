"""Split a delivery into customer and order lines and parse the fields each report requires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.delimited import parse_selected_pipe_fields
from tallyhouse.sources.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA

CUSTOMER_FILE_MARKER = "customers"

_ORDER_FIELDS = {
    "price": "o_totalprice decimal(18,2) not null",
    "comment": "o_comment string not null",
}


def is_customer_line() -> Column:
    """Match lines from files whose name contains `customers`. All other files are treated as orders."""
    return col("file_name").contains(CUSTOMER_FILE_MARKER)


def validate_customers(lines: DataFrame) -> DataFrame:
    """Parse and validate `custkey` and `name` in customer lines. The name is required but may be empty."""
    columns = "c_custkey bigint not null, c_name string not null"
    validated = parse_selected_pipe_fields(
        lines.filter(is_customer_line()), CUSTOMERS_SCHEMA, columns
    )
    return validated.withColumnsRenamed({"c_custkey": "custkey", "c_name": "name"})


def validate_orders(lines: DataFrame, *required_fields: str) -> DataFrame:
    """Parse and validate `custkey` and any `required_fields` (`price`, `comment`) in order lines."""
    columns = ", ".join(
        [
            "o_custkey bigint not null",
            *(_ORDER_FIELDS[name] for name in required_fields),
        ]
    )
    validated = parse_selected_pipe_fields(
        lines.filter(~is_customer_line()), ORDERS_SCHEMA, columns
    )
    return validated.withColumnsRenamed(
        {"o_custkey": "custkey", "o_totalprice": "price", "o_comment": "comment"}
    )
