"""Deduplication and status labeling for tables that have no primary key and may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.skew import BROADCAST_LIMIT_CONF_KEY, DEFAULT_BROADCAST_LIMIT
from tallyhouse.session import durable, measured

DUPLICATE_STATUS = "repeat"

# Approximate size of a bigint key in a broadcast join's hash table.
_BYTES_PER_HASH = 64


def filter_duplicate_candidates(df: DataFrame, keep: Column) -> DataFrame:
    """Prefilter the input to `distinct_with_copies` by dropping rows known to be unique, unless they match `keep`.

    Only row hashes are shuffled, and a collision just retains an extra row. Duplicate hashes are counted before being
    broadcast. If they exceed the broadcast limit, `df` is returned unfiltered, as a join would shuffle every row anyway.
    """
    row_hash = xxhash64(*df.columns)
    duplicate_hashes = (
        count_by(df, row_hash.alias("_hash")).filter(col("n") > 1).select("_hash")
    )
    duplicate_hashes, n_duplicate_hashes = measured(duplicate_hashes, count("*"))
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    if n_duplicate_hashes * _BYTES_PER_HASH > broadcast_limit:
        return df
    flagged_df = df.join(broadcast(duplicate_hashes), row_hash == col("_hash"), "left")
    # If a file is delivered twice, all its rows pass. Checkpoint so one task doesn't hold their groups and the broadcast.
    return durable(flagged_df.filter(col("_hash").isNotNull() | keep).drop("_hash"))


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count as `n_copies`. Nulls compare equal."""
    return count_by(df, *df.columns, name="n_copies")


def with_dedup_status(distinct_df: DataFrame, status: Column) -> DataFrame:
    """Set `verdict` to `status` for one copy of each `distinct_with_copies` row, and to `repeat` for its duplicates.

    Duplicates stay collapsed in one row with their count in `n_copies`, so cost doesn't grow with their number.
    """
    first_copy = struct(
        status.alias("verdict"), lit(1).cast("bigint").alias("n_copies")
    )
    duplicates = struct(
        lit(DUPLICATE_STATUS).alias("verdict"), (col("n_copies") - 1).alias("n_copies")
    )
    classified_df = distinct_df.select(
        *distinct_df.drop("n_copies").columns, inline(array(first_copy, duplicates))
    )
    return classified_df.filter(col("n_copies") > 0)
