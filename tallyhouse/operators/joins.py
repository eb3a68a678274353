"""Fact-to-dimension joins that tolerate duplicate dimension keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import total
from tallyhouse.operators.filters import having_nonzero
from tallyhouse.operators.skew import Lookup, join_lookup, join_lookups


def deduplicate_dimension(dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Return the maximum non-empty label for each non-null key. Keys with no such label are dropped."""
    valid_df = dimension.filter(
        col(key).isNotNull() & (col(label).cast("string") != "")
    )
    return valid_df.groupBy(key).agg(F.max(label).alias(label))


def join_lookup_unique(
    fact: DataFrame, dimension: DataFrame, key: str, label: str
) -> DataFrame:
    """Inner join `label` onto the fact rows, deduplicating the dimension first to prevent fan-out."""
    return join_lookup(fact, deduplicate_dimension(dimension, key, label), [key])


def join_star(
    fact: DataFrame, dimensions: Iterable[tuple[DataFrame, str, str]]
) -> DataFrame:
    """Add one label from each (dimension, key, label), keeping only fact rows that match every dimension.

    Pass the largest dimension first, so that any shuffle it needs happens while the rows are still narrow.
    """
    return join_lookups(
        fact,
        [
            Lookup(deduplicate_dimension(dimension, key, label), [key])
            for dimension, key, label in dimensions
        ],
    )


def join_filtered_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    label: str,
    measure: str,
    predicate: Column | None = None,
) -> DataFrame:
    """Return the non-zero `total` for each key that has a label in the dimension rows matching `predicate`.

    Facts are pre-aggregated by key, so both sides have one row per key and the join has no skew.
    """
    subtotals = having_nonzero(
        fact.groupBy(key).agg(total(measure).alias("total")), "total"
    )
    labels = deduplicate_dimension(
        dimension if predicate is None else dimension.filter(predicate), key, label
    )
    return subtotals.join(labels, key).select(key, label, "total")
