"""Reports over `sales` (one row per order line). Strings are compared exactly; zero and negative totals are kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
)

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import null_if_empty
from tallyhouse.functions.times import truncate_to_month
from tallyhouse.operators.aggregates import count_by, subtotals_with_distinct_count
from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.operators.filters import having_min_count, having_nonzero
from tallyhouse.operators.ordering import sort_with_partition_tiebreak
from tallyhouse.operators.skew import Lookup, join_lookups
from tallyhouse.operators.topk import top_k
from tallyhouse.session import durable

DECIMAL_SCALE = 4


def order_lines_and_quantity(sales: DataFrame) -> DataFrame:
    """Return the line count and total quantity per order, excluding lines with a null quantity."""
    with_quantity = sales.filter(col("quantity").isNotNull())
    return with_quantity.groupBy("order_id").agg(
        count("*").alias("n_lines"), _sum_measure("quantity")
    )


def order_distinct_products(sales: DataFrame) -> DataFrame:
    """Return the distinct product count and total quantity per order. Null or empty product IDs are not counted."""
    n_products = count_distinct(null_if_empty("product_id")).alias("n_products")
    return sales.groupBy("order_id").agg(n_products, _sum_measure("quantity"))


def profit_by_customer(sales: DataFrame) -> DataFrame:
    """Sum profit by customer ID, ignoring customer names."""
    return sales.groupBy("customer_id").agg(_sum_measure("profit"))


def profit_by_order(sales: DataFrame) -> DataFrame:
    """Sum profit by order, keeping only nonzero totals."""
    return having_nonzero(
        sales.groupBy("order_id").agg(_sum_measure("profit")), "profit"
    )


def sales_by_state_date(sales: DataFrame) -> DataFrame:
    """Sum sales by state and order date."""
    return sales.groupBy("state", "order_date").agg(_sum_measure("sales"))


def sales_by_category_date(sales: DataFrame) -> DataFrame:
    """Sum sales by product category and order date."""
    return sales.groupBy("category", "order_date").agg(_sum_measure("sales"))


def sales_by_customer_name(sales: DataFrame) -> DataFrame:
    """Sum sales by exact customer name. Customers who share a name are combined; spelling variants are not."""
    return sales.groupBy("customer_name").agg(_sum_measure("sales"))


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Sum sales by product ID."""
    return sales.groupBy("product_id").agg(_sum_measure("sales"))


def distinct_customers(sales: DataFrame) -> DataFrame:
    """Deduplicate by customer ID, keeping the minimum name so the result is deterministic."""
    return sales.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name")
    )


def sort_by_ship_date(sales: DataFrame, ascending: bool = True) -> DataFrame:
    """Sort rows by ship date. In both directions, nulls sort last and ties are broken by row ID."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return sort_with_partition_tiebreak(sales, direction("ship_date"), "row_id")


def sort_customers_by_profit(sales: DataFrame, ascending: bool = False) -> DataFrame:
    """Sort customers, keyed by (customer_id, customer_name), by total profit."""
    return _sum_profit_by_customer(sales).orderBy(*_customer_sort_order(ascending))


def topk_customers_by_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the first k rows of `sort_customers_by_profit` without a full sort."""
    return top_k(
        _sum_profit_by_customer(sales), k, _customer_sort_order(ascending=False)
    )


def topk_rows_by_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k order lines by profit, breaking ties by row ID."""
    return top_k(sales.filter(col("profit").isNotNull()), k, [desc("profit"), "row_id"])


def store_sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate lines, distinct orders, sales and profit over all eight grouping sets of state, category and month.

    `merged` is the grouping ID bitmask of rolled-up dimensions: 4 for state, 2 for category and 1 for month.
    """
    dimensions = ["state", "category", "month"]
    lines = sales.withColumns(
        {
            "month": truncate_to_month("order_date"),
            "order_id": null_if_empty("order_id"),
        }
    )
    aggregates = [
        count("*").alias("n_lines"),
        _sum_measure("sales"),
        _sum_measure("profit"),
    ]
    cube = subtotals_with_distinct_count(
        lines, "cube", dimensions, aggregates, "order_id", "n_orders"
    )
    return cube.select(
        col("grouping_id").alias("merged"),
        *dimensions,
        "n_lines",
        "n_orders",
        "sales",
        "profit",
    )


def products_bought_together(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with `lift` (observed / expected count)."""
    valid = sales.filter((col("order_id") != "") & (col("product_id") != ""))
    basket_items = durable(
        valid.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        ).distinct()
    )
    n_all_orders = basket_items.agg(count_distinct("basket")).scalar()
    support = durable(having_min_count(count_by(basket_items, "item"), min_orders))
    support_lookups = [
        Lookup(support.toDF(f"item_{side}", f"n_{side}"), [f"item_{side}"])
        for side in "ab"
    ]
    pairs = join_lookups(
        durable(find_frequent_pairs(basket_items, min_orders)), support_lookups
    )
    lift = (
        col("n").cast("double")
        * n_all_orders
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.select("item_a", "item_b", "n", lift).toDF(
        "product_a", "product_b", "n_orders", "lift"
    )


def _sum_measure(measure: str) -> Column:
    return total(measure, DECIMAL_SCALE).alias(measure)


def _sum_profit_by_customer(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(col("profit").isNotNull())
        .groupBy("customer_id", "customer_name")
        .agg(_sum_measure("profit"))
    )


def _customer_sort_order(ascending: bool) -> list[Column]:
    profit_order = asc("profit") if ascending else desc("profit")
    return [
        profit_order,
        asc_nulls_last("customer_id"),
        asc_nulls_last("customer_name"),
    ]
