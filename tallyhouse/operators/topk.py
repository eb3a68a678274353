"""Global and per-group top-k operators. Each task emits at most k rows per group."""

import warnings
from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.functions.text import ColumnOrName


def validate_k(k: int) -> int:
    """Return k, clamping values below 1 to 1 with a warning. Raise TypeError if k is not an integer."""
    if isinstance(k, bool) or not isinstance(k, Integral):
        raise TypeError(f"k must be an integer, not {k!r}")
    if k < 1:
        warnings.warn(f"k must be at least 1; using 1 instead of {k}", stacklevel=3)
    return max(int(k), 1)


def top_k(df: DataFrame, k: int, order: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top k rows by `order` with a 1-based `pos` column. Tied rows beyond the limit are dropped."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return (
        df.orderBy(*order)
        .limit(validate_k(k))
        .select(row_number.alias("pos"), *df.columns)
    )


def top_k_per_group(
    df: DataFrame, k: int, group_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top k rows per group. Output columns are the group keys, a 1-based `pos`, then the rest."""
    k = validate_k(k)

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("pos", row_number).filter(col("pos") <= k)

    candidates = df
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only limits groups before the shuffle up to this threshold, so apply the per-partition limit here.
        candidates = limit_per_group(
            df.withColumn("_origin", spark_partition_id()), *group_keys, "_origin"
        )
    return limit_per_group(candidates, *group_keys).select(
        *group_keys, col("pos").cast("bigint"), *df.drop(*group_keys).columns
    )
