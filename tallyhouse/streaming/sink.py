"""Write a stream to a versioned table with exactly-once semantics.

Spark replays an interrupted micro-batch from its checkpoint with the same batch id, and the table skips an id it has
already committed. A restart therefore neither loses nor duplicates data.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import temporary_checkpoints
from tallyhouse.sources.runs import resolve_output_dir
from tallyhouse.sources.stored import CombineFn, VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ON_DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each micro-batch's state changes, and skip the extra lookup per key needed to count state rows.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def upsert_stream(
    stream: DataFrame,
    output: str | None,
    key: Sequence[str],
    schema: str | None = None,
    upsert_batch: Callable[[VersionedTable, str, DataFrame], None] | None = None,
    every: str | None = None,
    merge: CombineFn | None = None,
) -> DataFrame:
    """Upsert each micro-batch of changed rows into the table under `output`, and return the table.

    The query stops once caught up, unless `every` sets a trigger interval such as `1 minute`. By default, each
    micro-batch has the table's schema and is upserted unchanged; see `VersionedTable` for `merge`.
    """
    spark = stream.sparkSession
    output_dir = resolve_output_dir(spark, output)
    table = VersionedTable(
        spark,
        output_dir / "table",
        StructType.fromDDL(schema) if schema else stream.schema,
        key,
        merge,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (batch_name := f"batch-{batch_id}") == table.last_delivery:
            # The batch is already committed to the table, but must be recomputed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_checkpoints():
                (upsert_batch or VersionedTable.upsert)(table, batch_name, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", str(output_dir / "checkpoint"))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB: without a watermark, state is never evicted and must not be limited by executor memory.

    A query copies the session config at startup, so the defaults are only set temporarily. User settings are preserved.
    """
    unset_keys = [key for key in _ON_DISK_STATE if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ON_DISK_STATE[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
