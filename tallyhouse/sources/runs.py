"""Run directories. Jobs never overwrite output: each run writes to a new `<prefix>-<epoch seconds>` directory.

A run is committed only once its directory contains the `_COMPLETE` marker. An interrupted run is therefore invisible
to readers, doesn't block the next run, and needs no cleanup for recovery.
"""

import json
import logging
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, when, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.functions.text import ColumnOrName, concat_null_as_empty
from tallyhouse.session import run_concurrently, ensure_shared_dir
from tallyhouse.sources.screening import accepted, rejected
from tallyhouse.storage import Location

log = logging.getLogger(__name__)

REPORT = "report"
TABLE = "table"
REJECTED = "rejected"
FILES = "files"
_STARTED = "_STARTED"
_ARGUMENTS = "_ARGUMENTS"
_COMPLETE = "_COMPLETE"


class Run:
    """A run's output directory. As a context manager, it marks the run complete unless the block raises."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.notes: dict = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        for df in self._cached:
            df.unpersist()
        if exc_type is None and not self.is_complete():
            self.write_json(self.notes, _COMPLETE)
            log.info("completed %s", self.folder)

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def is_complete(self) -> bool:
        return (self.folder / _COMPLETE).exists()

    def saved_notes(self) -> dict:
        """Read the `notes` metadata saved when the run completed."""
        return self.read_json(_COMPLETE)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the run ends."""
        self._cached.append(df.persist())
        return df

    def write_json(self, value: object, name: str) -> None:
        (self.folder / name).write_text(json.dumps(value, indent=2))

    def read_json(self, name: str):
        return json.loads((self.folder / name).read_text())

    def write_lines(
        self, df: DataFrame, key: ColumnOrName, value: ColumnOrName
    ) -> None:
        """Write `key TAB value` lines. Reading the part files in numeric order preserves the row order of `df`.

        The text writer is used because the CSV writer would trim and quote labels.
        """
        df.select(concat_null_as_empty("\t", key, value)).write.text(self.path(REPORT))

    def write_table(
        self, df: DataFrame, name: str = TABLE, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return self.read_table(name, df.schema).select(*df.columns)

    def read_table(
        self, name: str = TABLE, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def quarantine(self, rows: DataFrame, name: str = REJECTED) -> DataFrame:
        """Write rejected rows, rebalancing them to avoid one small file per input split."""
        return self.write_table(rows.hint("rebalance"), name)

    def screen(self, screened: DataFrame, name: str = REJECTED) -> DataFrame:
        """Quarantine the rejected lines and return the accepted rows, reading and parsing the input only once."""
        cached = self.cache(
            screened.withColumn("line", when(col("reason").isNotNull(), col("line")))
        )
        self.quarantine(rejected(cached), name)
        return accepted(cached)

    def step(self, name: str) -> "Run":
        """Return the step's completed attempt, or else a `Run` for its next unused subdirectory.

        The subdirectory is `<name>`. If a killed process left it incomplete, `<name>.2` is used, and so on.
        """
        attempts = (
            Run(self.spark, self.folder / (f"{name}.{n}" if n > 1 else name))
            for n in count(1)
        )
        return next(
            attempt
            for attempt in attempts
            if attempt.is_complete() or not attempt.folder.exists()
        )

    def steps(
        self, writers: Mapping[str, Callable[["Run"], object]]
    ) -> dict[str, "Run"]:
        """Run each step's writer, skipping steps completed by an earlier attempt at this run, and return all steps.

        Writers run concurrently and write directly to their step directories. Each step is committed by its own
        completion marker, which is written last. A failed step deletes its partial output.
        """
        steps = {name: self.step(name) for name in writers}

        def run_step(name: str) -> None:
            if not _try_claim_run_dir(steps[name].folder):
                raise FileExistsError(
                    f"another process is writing {steps[name].folder}"
                )
            try:
                with steps[name] as step:
                    writers[name](step)
            except BaseException:
                steps[name].folder.remove()
                raise

        run_concurrently(
            self.spark,
            [
                partial(run_step, name)
                for name, step in steps.items()
                if not step.is_complete()
            ],
        )
        return steps


def set_aside(screened: DataFrame, prefix: str) -> DataFrame:
    """Return accepted rows for a job with no run directory. Quarantine rejected lines in a new run and log its path."""
    if not (rejected_rows := rejected(screened)).isEmpty():
        with start_run(
            screened.sparkSession, ensure_shared_dir(screened.sparkSession), prefix
        ) as run:
            run.notes = {"n_rejected": run.quarantine(rejected_rows).count()}
        log.warning(
            "%d rejected line(s) are kept in %s",
            run.notes["n_rejected"],
            run.path(REJECTED),
        )
    return accepted(screened)


def resolve_output_dir(spark: SparkSession, output: str | None) -> Location:
    """Return the `output` location, defaulting to a unique path under the cluster's shared directory."""
    if output is not None:
        return Location(spark, output)
    return Location(spark, ensure_shared_dir(spark)) / "tallyhouse" / uuid.uuid4().hex


def start_run(
    spark: SparkSession, output: str | None, prefix: str, run_id: int | None = None
) -> Run:
    """Claim the new directory `<output>/<prefix>-<run_id>`, or fail if it already exists.

    `run_id` defaults to the current epoch seconds, advanced past any existing id so that ids increase monotonically.
    """
    parent = resolve_output_dir(spark, output)
    if run_id is None:
        return start_next_run(
            parent / f"{prefix}-{max(_list_run_ids(parent, prefix), default=0)}"
        )
    if not _try_claim_run_dir(folder := parent / f"{prefix}-{run_id}"):
        raise FileExistsError(f"the run folder {folder} exists")
    return Run(spark, folder)


def start_next_run(previous_dir: Location) -> Run:
    """Claim the next run directory after `previous_dir`, avoiding a potentially large directory listing."""
    stem, _, previous_id = str(previous_dir).rpartition("-")
    candidate_dirs = (
        Location(previous_dir.spark, f"{stem}-{n}")
        for n in count(max(int(time.time()), int(previous_id) + 1))
    )
    return Run(previous_dir.spark, next(filter(_try_claim_run_dir, candidate_dirs)))


def resume_run(
    spark: SparkSession,
    output: str | None,
    prefix: str,
    arguments: dict,
    inputs: Sequence[str] = (),
) -> Run:
    """Resume the latest run if it is incomplete and `arguments` and the input files match, or else start a new one."""
    parent = resolve_output_dir(spark, output)
    listing_digest = (
        _compute_listing_digest(spark, inputs) if inputs and output else None
    )
    arguments_json = json.dumps(
        {**arguments, "inputs": listing_digest}, sort_keys=True, default=str
    )
    for run_id in _list_run_ids(parent, prefix)[-1:]:
        latest = Run(spark, parent / f"{prefix}-{run_id}")
        arguments_file = latest.folder / _ARGUMENTS
        if (
            not latest.is_complete()
            and arguments_file.exists()
            and arguments_file.read_text() == arguments_json
        ):
            log.info("resuming %s", latest.folder)
            return latest
    run = start_run(spark, str(parent), prefix)
    (run.folder / _ARGUMENTS).write_text(arguments_json)
    return run


def iter_runs_newest_first(
    spark: SparkSession, output: object, prefix: str
) -> Iterator[Run]:
    """Iterate over a job's completed runs, newest first, checking completion markers lazily."""
    parent = Location(spark, output)
    runs = (
        Run(spark, parent / f"{prefix}-{run_id}")
        for run_id in reversed(_list_run_ids(parent, prefix))
    )
    return filter(Run.is_complete, runs)


def list_completed_runs(spark: SparkSession, output: object, prefix: str) -> list[Run]:
    """Return a job's completed runs, oldest first."""
    return list(iter_runs_newest_first(spark, output, prefix))[::-1]


def get_latest_run(spark: SparkSession, output: object, prefix: str) -> Run:
    """Return a job's latest completed run."""
    if run := next(iter_runs_newest_first(spark, output, prefix), None):
        return run
    raise FileNotFoundError(f"{output} holds no completed run of {prefix}")


def _compute_listing_digest(spark: SparkSession, paths: Sequence[str]) -> list:
    """Return the file count and a digest of file paths, sizes and modification times, without opening any file."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return list(
        files.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def _try_claim_run_dir(folder: Location) -> bool:
    return not folder.exists() and (folder / _STARTED).claim()


def _list_run_ids(parent: Location, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(f"{re.escape(prefix)}-([0-9]+)", name) for name in parent.names()
    )
    return sorted(int(match[1]) for match in matches if match)
