"""Aggregation operators. All use map-side partial aggregation, so a hot key shuffles one row per task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from tallyhouse.functions.numbers import sum_counts, total
from tallyhouse.operators.filters import having_nonzero


def count_by(df: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Return the row count of each group in the column `name`."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def reaggregate_totals(
    subtotals: DataFrame, label: str, measure: str = "total", scale: int = 2
) -> DataFrame:
    """Aggregate subtotals into one exact total per label and drop zero totals."""
    return having_nonzero(
        subtotals.groupBy(label).agg(total(measure, scale).alias(measure)), measure
    )


def subtotals_with_distinct_count(
    df: DataFrame,
    grouping: Literal["cube", "rollup"],
    dimensions: Sequence[str],
    sum_exprs: Sequence[Column],
    distinct_column: str,
    name: str,
) -> DataFrame:
    """Compute a cube or rollup over `dimensions` with `grouping_id`, additive `sum_exprs` and a distinct count `name`.

    In a single aggregation, Spark shuffles every sum once per distinct value and grouping level. Rolling the sums up
    from the finest grain separately leaves only the keys in that shuffle, which is about twice as fast.
    """
    grouping_id = F.grouping_id().cast("int").alias("grouping_id")
    base_totals = df.groupBy(*dimensions).agg(*sum_exprs)
    rollup_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in base_totals.drop(*dimensions).schema
    ]
    totals = getattr(base_totals, grouping)(*dimensions).agg(grouping_id, *rollup_exprs)
    counts = getattr(df, grouping)(*dimensions).agg(
        grouping_id, count_distinct(distinct_column).alias(name)
    )
    combined_df = totals.unionByName(counts, allowMissingColumns=True)
    return combined_df.groupBy("grouping_id", *dimensions).agg(
        *rollup_exprs, sum_counts(name).alias(name)
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls sort lowest.

    Ties are broken by the remaining columns, so the result is deterministic.
    """
    tiebreak_columns = [
        column for column in df.columns if column not in (*keys, *order)
    ]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order, *tiebreak_columns)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)
