"""Spark session setup, checkpointing to shared storage, and concurrent execution of Spark actions."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.storage import Location

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints are written and read through this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default cache of 100 generated classes is too small for a single warehouse load.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Checkpoints created in the innermost `temporary_checkpoints` block. Not shared with unrelated threads.
_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "temporaries", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SETTINGS` overridden by `settings`. Other config comes from spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
            )
        shared_dir = Path(tempfile.mkdtemp(prefix="tallyhouse-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def durable(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so its rows, partitioning and order survive executor loss."""
    ensure_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if (checkpoints := _temp_locations.get()) is not None:
        checkpoints.append(Location.of_checkpoint(checkpointed))
    return checkpointed


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints `durable` created in this block, invalidating DataFrames that depend on them.

    Spark's own cleaner relies on garbage collection, so it misses the checkpoints of an application's last job.
    """
    checkpoints: list[Location] = []
    token = _temp_locations.set(checkpoints)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for checkpoint in checkpoints:
            checkpoint.remove()


def measured(df: DataFrame, aggregate: Column) -> tuple[DataFrame, int]:
    """Return `durable(df)` and an integer aggregate of its rows (0 if null), computed in a single pass."""
    observed = df.observe("measured", aggregate)
    checkpointed = durable(observed)
    # An Observation blocks on a listener event and would hang if a busy application dropped that event.
    return (
        checkpointed,
        observed._jdf.queryExecution().observedMetrics().apply("measured").get(0) or 0,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Spark recomputes any partitions lost with an executor."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
