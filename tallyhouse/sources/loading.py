"""Incrementally load incoming files into a typed table, ingesting each file exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, count_if, explode, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import sum_counts
from tallyhouse.session import run_concurrently, temporary_checkpoints
from tallyhouse.sources.receipts import FILE_MANIFEST_SCHEMA, IncomingFiles
from tallyhouse.sources.runs import (
    FILES,
    Run,
    list_completed_runs,
    iter_runs_newest_first,
    resolve_output_dir,
    start_run,
)
from tallyhouse.sources.screening import accepted, is_first_line

LOADED = "lines/outcome=loaded"
QUARANTINED = "lines/outcome=rejected"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"


class LoadCountMismatchError(RuntimeError):
    """Raised when the loaded, rejected and header counts don't sum to the input line count."""


def load_new_files(
    lines: DataFrame,
    parse: Callable[..., DataFrame],
    output: str | None,
    prefix: str,
    header: bool = True,
    by_header: bool = False,
) -> DataFrame:
    """Load the lines not yet ingested by a completed run under `output`, and return the rows of all completed runs.

    Ingested files are tracked in a manifest (see `receipts`). The output of an interrupted run is never read, so its
    lines are reloaded. A single pass computes the manifest entries, the input line counts and, if `by_header` is set,
    each file's first line, which is passed to `parse` as `whole_files`.
    """
    spark = lines.sparkSession
    incoming = IncomingFiles(lines, ["line"])
    output = str(resolve_output_dir(spark, output))
    previous_run = next(iter_runs_newest_first(spark, output, prefix), None)
    previous_manifest = previous_run and previous_run.read_table(
        FILES, FILE_MANIFEST_SCHEMA
    )
    # Collect a single-element list, because `max` on a string column would make Spark sort all lines.
    first_lines = (
        [collect_list(when(is_first_line(), col("line"))).alias("first_lines")]
        if by_header
        else []
    )
    with temporary_checkpoints(), start_run(spark, output, prefix) as run:
        files = incoming.summary(*_line_count_aggregates(header), *first_lines)
        if by_header:
            headers = files.select(
                "file_name",
                lit(1).alias("line_no"),
                explode("first_lines").alias("line"),
            )
            parse = partial(parse, whole_files=headers)
        manifest = files.select(*StructType.fromDDL(FILE_MANIFEST_SCHEMA).names)
        manifest = (
            manifest.union(previous_manifest).distinct() if previous_run else manifest
        )
        # After a previous run, the input is only the unprocessed lines, so whole-file counts can't be reused.
        load = partial(
            write_load,
            run,
            incoming.untaken(previous_manifest, files),
            parse,
            header,
            None if previous_run else files,
        )
        schema, _ = run_concurrently(
            spark, [load, partial(run.write_table, manifest, FILES)]
        )
    return read_loaded_rows(spark, output, prefix, schema)


def read_loaded_rows(
    spark: SparkSession, output: str, prefix: str, schema: StructType
) -> DataFrame | None:
    """Return the rows of all completed loads under `output`, or None if no load has completed."""
    runs = list_completed_runs(spark, output, prefix)
    return (
        spark.read.schema(schema).parquet(*[run.path(LOADED) for run in runs])
        if runs
        else None
    )


def write_load(
    run: Run,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    header: bool = True,
    counted: DataFrame | None = None,
) -> StructType:
    """Write the typed and quarantined rows in one pass, reconcile them against an independent input line count,
    and return the schema of the typed rows. The counts are recorded in `run.notes`.

    To reuse counts from an earlier pass over `lines`, pass `counted` with `n_read` and `n_headers` for each file.
    """
    is_header = is_first_line() & lit(header)
    reason = col("reason")
    parsed = parse(lines.filter(~is_header))
    schema = accepted(parsed).schema
    outcomes = parsed.withColumns(
        {
            "line": when(reason.isNotNull(), col("line")),
            "outcome": when(reason.isNull(), "loaded").otherwise("rejected"),
        }
    )

    def write_outcomes() -> dict[str, int]:
        written = run.write_table(outcomes, "lines", partition_by=["outcome"])
        for partition_dir in (LOADED, QUARANTINED):
            (run.folder / partition_dir).make_folder()
        return dict(written.groupBy("outcome").count().collect())

    counted = lines.agg(*_line_count_aggregates(header)) if counted is None else counted
    count_input = counted.agg(sum_counts("n_read"), sum_counts("n_headers")).first
    counts, (n_lines, n_headers) = run_concurrently(
        run.spark, [write_outcomes, count_input]
    )
    n_loaded = counts.get("loaded", 0)
    n_rejected = counts.get("rejected", 0)
    run.notes = {
        "n_lines": n_lines,
        "n_headers": n_headers,
        "n_loaded": n_loaded,
        "n_rejected": n_rejected,
    }
    if n_loaded + n_rejected + n_headers != n_lines:
        raise LoadCountMismatchError(f"{run.folder}: {run.notes}")
    return schema


def _line_count_aggregates(header: bool) -> list[Column]:
    return [
        count("*").alias("n_read"),
        count_if(is_first_line() & lit(header)).alias("n_headers"),
    ]
