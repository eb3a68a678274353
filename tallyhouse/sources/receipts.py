"""Exactly-once row ingestion, even when files arrive out of order or are redelivered.

A job keeps a manifest entry for each ingested file, with its name and a digest of its numbered rows. A copied, moved
or touched file is therefore still recognized, a different file with the same name is treated as new, and an appended
file contributes only its new rows. A file whose ingested rows were modified is indistinguishable from a new file, and
is ingested with a warning.
"""

import warnings
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import durable, measured

# `head` is the digest of the first two rows. If `until` is set, only rows exported before that date were ingested.
FILE_MANIFEST_SCHEMA = (
    "file_name string, n_lines bigint, head bigint, digest bigint, until date"
)

_FILE_CONTENT_KEY = ["file_name", "n_lines", "digest"]


class IncomingFiles:
    """Rows of incoming files, with `file_name` and `line_no`. Files are fingerprinted by their `content` columns."""

    def __init__(self, rows: DataFrame, content: Sequence[str]):
        self.rows = rows
        # xxhash64 skips nulls, so hash a null indicator for each column too.
        self._hash = xxhash64("line_no", *content, *map(isnull, content))

    def files(self, *extra_aggs) -> DataFrame:
        """Return a manifest entry covering all rows of each file, plus the aggregates in `extra_aggs`."""
        return self.rows.groupBy("file_name").agg(
            F.max("line_no").alias("n_lines"),
            bit_xor(when(col("line_no") <= 2, self._hash).otherwise(0)).alias("head"),
            bit_xor(self._hash).alias("digest"),
            lit(None).cast("date").alias("until"),
            *extra_aggs,
        )

    def summary(self, *extra_aggs) -> DataFrame:
        """Materialize `files`, adding the first-row hash that `untaken` needs."""
        return durable(
            self.files(min_by(self._hash, "line_no").alias("first"), *extra_aggs)
        )

    def untaken(
        self, manifest: DataFrame | None, summary: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows not covered by `manifest`. A precomputed `summary` saves a pass over the rows."""
        if manifest is None:
            return self.rows
        files = self.summary() if summary is None else summary
        head_digests = files.select(
            "file_name", explode(array("head", "first")).alias("head")
        )
        candidates = manifest.join(head_digests, ["file_name", "head"], "left_semi")
        fingerprints = files.select(*_FILE_CONTENT_KEY)
        unmatched, n_unmatched = measured(
            candidates.select(*_FILE_CONTENT_KEY).subtract(fingerprints), count("*")
        )
        if n_unmatched:
            fingerprints = durable(fingerprints.union(self._beginnings(unmatched)))
            _warn_modified_files(
                unmatched.join(
                    candidates.join(fingerprints, _FILE_CONTENT_KEY),
                    "file_name",
                    "left_anti",
                )
            )

        matches_by_file = candidates.join(
            fingerprints, _FILE_CONTENT_KEY, "left_semi"
        ).groupBy("file_name")
        watermarks = matches_by_file.agg(
            collect_set(struct("n_lines", "until")).alias("_taken")
        )
        export_date = (
            col("date_export") if "date_export" in self.rows.columns else lit(date.max)
        )
        is_ingested = exists(
            "_taken",
            lambda w: (col("line_no") <= w.n_lines)
            & (w.until.isNull() | (export_date < w.until)),
        )
        rows = join_lookup(self.rows, watermarks, ["file_name"], "left")
        return rows.filter(~is_ingested.eqNullSafe(True)).select(*self.rows.columns)

    def _beginnings(self, entries: DataFrame) -> DataFrame:
        """Compute each file's prefix digests at the line counts in `entries`, to detect append-only changes."""
        lengths = entries.groupBy("file_name").agg(
            collect_set("n_lines").alias("_lengths")
        )
        segment_end = array_min(
            F.filter("_lengths", lambda length: length >= col("line_no"))
        ).alias("n_lines")
        segments = join_lookup(self.rows, lengths, ["file_name"]).groupBy(
            "file_name", segment_end
        )
        cumulative_digest = bit_xor("digest").over(
            Window.partitionBy("file_name").orderBy(asc_nulls_last("n_lines"))
        )
        return segments.agg(bit_xor(self._hash).alias("digest")).withColumn(
            "digest", cumulative_digest
        )


def _warn_modified_files(modified_files: DataFrame) -> None:
    n_files, example = modified_files.agg(
        count_distinct("file_name"), F.min("file_name")
    ).first()
    if n_files:
        message = f"{n_files} file(s), such as {example}, begin like a taken file but then differ, and are taken as new"
        warnings.warn(message, stacklevel=4)
