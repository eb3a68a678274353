"""Recover a sorted table's row order from its Parquet files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.skew import join_lookup


def with_file_position(df: DataFrame) -> DataFrame:
    """Add a 1-based `pos` to an unmodified Spark-written table, ordered by file number and then by row index.

    The files already determine the order, so the data isn't sorted or copied again. The only window runs over the
    per-file row counts.
    """
    rows = df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    # Files are named part-<task>-<job>-c<count>. The numbers can exceed their zero padding, so sort them numerically.
    sort_keys = [
        regexp_extract("_file", pattern, 1).cast("bigint")
        for pattern in (r"^part-(\d+)-", r"-c(\d+)\.")
    ]
    start_pos = F.sum("n").over(Window.orderBy(*sort_keys)) - col("n") + 1
    offsets = count_by(rows, "_file").select("_file", start_pos.alias("_start"))
    return join_lookup(rows, offsets, ["_file"]).select(
        (col("_start") + col("_index")).alias("pos"), *df.columns
    )
