"""Streaming file sources and stateful deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sources.delimited import CSV_DIALECT
from tallyhouse.sources.lines import with_split_metadata
from tallyhouse.sources.tables import (
    resolve_raw_dir,
    get_table_location,
    get_table_schema,
)
from tallyhouse.storage import Location


def stream_table(
    spark: SparkSession, source: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema from Parquet, falling back to `<name>*.csv` files.

    A mismatched CSV header or a malformed line fails the stream. Use a load job to validate such files.
    """
    reader = _create_stream_reader(spark, max_files).schema(get_table_schema(name))
    location = get_table_location(spark, source, name)
    if not location.exists():
        pattern = f"{name}*.csv"
        folder = (
            str(source)
            if Location(spark, source).holds(pattern)
            else resolve_raw_dir(spark, source)
        )
        return reader.csv(
            folder,
            pathGlobFilter=pattern,
            enforceSchema=False,
            mode="FAILFAST",
            **CSV_DIALECT,
        )
    # A streaming file source requires a directory or a glob, so use a glob for a single-file table.
    return reader.parquet(
        str(
            location
            if location.is_folder()
            else Location(spark, source) / f"{{{name}}}.parquet"
        )
    )


def stream_raw_files(
    spark: SparkSession,
    source: str,
    delivery: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the lines of a delivery's text files. Use `number_lines` to add line numbers to each micro-batch."""
    return with_split_metadata(
        _create_stream_reader(spark, max_files).text(
            resolve_raw_dir(spark, source, delivery)
        )
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit each key only in the first micro-batch that contains it, however late duplicates arrive.

    `dropDuplicates` would shuffle every row of a hot key to one task; partial aggregation combines them first. Rows in
    a micro-batch share one timestamp, which is stable on replay, so a key is new if its min and max timestamps match.
    """
    timestamped_df = stream.withColumn("_seen", current_timestamp())
    agg_df = timestamped_df.groupBy(*keys).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_new"), *aggregates
    )
    return agg_df.filter("_is_new").drop("_is_new")


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
