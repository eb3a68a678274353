"""Read text files as rows, with the file name and line number needed to trace quarantined records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    spark_partition_id,
    split,
    to_date,
    url_decode,
    when,
    xxhash64,
)

from tallyhouse.functions.text import first_matching_substring
from tallyhouse.operators.skew import join_lookup

Paths = str | list[str]

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def scan_text_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the given files or directories into one (file_name, line) row per line."""
    file_name = _percent_decode(col("_metadata.file_name")).alias("file_name")
    return spark.read.text(paths).select(file_name, col("value").alias("line"))


def scan_route_by_file(
    spark: SparkSession, paths: Paths, routes: Sequence[str], default: str | None = None
) -> DataFrame:
    """Read one (source, line) row per line, where `source` is the first route found in the file name, or `default`.

    Without a default, files that match no route are ignored.
    """
    source = coalesce(first_matching_substring("file_name", routes), lit(default))
    return (
        scan_text_lines(spark, paths)
        .select(source.alias("source"), "line")
        .filter(col("source").isNotNull())
    )


def scan_numbered_lines(
    spark: SparkSession, paths: Paths, recursive: bool = False
) -> DataFrame:
    """Read one (folder, file_name, line_no, line, date_export) row per line, dated by the file's modification time."""
    if not paths:
        return spark.createDataFrame(
            [],
            "folder string, file_name string, line_no bigint, line string, date_export date",
        )
    # Unless pinned, the split size depends on the number of active executors and may change between passes.
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    return number_lines(
        with_split_metadata(spark.read.text(paths, recursiveFileLookup=recursive))
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path, split offset and modification date to each line of a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        to_date("_metadata.file_modification_time").alias("date_export"),
        col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's `with_split_metadata` rows from 1, without reading a large file in a single task.

    A first pass counts the lines in each split. A line's number is its position within its split plus the line counts
    of the file's preceding splits, which avoids sorting the lines themselves.
    """
    split_id = xxhash64("path", "offset")
    rows = lines.withColumns(
        {
            "task": spark_partition_id(),
            "split": split_id,
            "id": monotonically_increasing_id(),
        }
    )
    split_counts = rows.groupBy("task", "split", "path", "offset").agg(
        F.min("id").alias("first"), count("*").alias("n")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("path").orderBy("offset")) - col(
        "n"
    )
    id_offsets = split_counts.select(
        "task", "split", (n_preceding + 1 - col("first")).alias("shift")
    )
    id_offset = coalesce(
        "shift", raise_error("the input files changed while they were being read")
    )
    path_parts = split("path", "/")
    return join_lookup(rows, id_offsets, ["task", "split"], "left").select(
        _percent_decode(element_at(path_parts, -2)).alias("folder"),
        _percent_decode(element_at(path_parts, -1)).alias("file_name"),
        (col("id") + id_offset).alias("line_no"),
        "line",
        "date_export",
    )


def _percent_decode(name: Column) -> Column:
    """Decode the percent-encoding of a file URI, preserving literal plus signs."""
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
