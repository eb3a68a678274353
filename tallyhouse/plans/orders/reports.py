"""Joins of `customers` (custkey, name) and `orders` (custkey, and price or comment). Both may have duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.operators.joins import join_filtered_dimension, join_lookup_unique


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join orders to customers with a non-empty `name`, using the maximum name for duplicate keys."""
    return join_lookup_unique(orders, customers, "custkey", "name")


def join_sum_by_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return (custkey, name, total) for named customers with a nonzero total, grouped by key rather than by name."""
    return join_filtered_dimension(orders, customers, "custkey", "name", "price")


def customer_order_coverage(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the keys dropped by `join_customer_orders`, with the reason and the row count on each side."""
    combined = customers.select(
        "custkey", lit(True).alias("is_customer"), (col("name") != "").alias("is_named")
    )
    combined = combined.union(orders.select("custkey", lit(False), lit(False)))
    counts = combined.groupBy("custkey").agg(
        count_if("is_customer").alias("n_customer_lines"),
        count_if(~col("is_customer")).alias("n_order_lines"),
        count_if("is_named").alias("n_names"),
    )
    problem = first_matching_label(
        {
            "no_orders": col("n_order_lines") == 0,
            "no_customer": col("n_customer_lines") == 0,
            "no_name": col("n_names") == 0,
        }
    )
    coverage = counts.select(
        "custkey", problem.alias("problem"), "n_customer_lines", "n_order_lines"
    )
    return coverage.filter(col("problem").isNotNull())
