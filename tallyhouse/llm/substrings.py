"""Substring deduplication: remove passages that also occur in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. Spark shuffles by hash and finds the first document for each one.
Matching windows in later documents are merged into maximal intervals and removed.
Windows are shuffled in packets with one array per field, so all but the hash compress to a few bytes per window.

Windows are compared by two independent hashes: one selects the shuffle partition, and all 64 bits of the other must
match within it. The collision probability per window is therefore (windows in its partition) / 2**64, about 1e-12.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    inline_outer,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.batches import (
    to_python_list,
    has_deterministic_row_order,
    limit_arrow_batches,
    build_list_array,
    sizes_to_offsets,
    sizes_to_group_indices,
    concat_ranges,
    find_runs,
    estimate_source_bytes,
    split_words,
    task,
    iter_text_slices,
)
from tallyhouse.llm.columns import let, sanitize_text, unnest_row
from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import get_shuffle_partitions

WINDOW = 13
# Stored input bytes per shard, sized so that one task can sort its windows (about seven million) in memory.
SHARD_BYTES = 32 << 20

_BASE = 0x9E3779B97F4A7C15
# `variant` is a hash of the text that distinguishes different texts with the same id.
_DOCUMENT = ["doc_id", "variant"]
_WINDOW_FIELDS = {
    "hash": "bigint",
    "doc_id": "bigint",
    "variant": "int",
    "start": "int",
    "size": "int",
}
_PACKETS = ", ".join(
    ["shard int", *(f"{name} array<{dtype}>" for name, dtype in _WINDOW_FIELDS.items())]
)
# Each task buffers windows to amortize per-packet overhead, up to a soft limit of `_HELD_WINDOWS`.
_PACKET_WINDOWS, _HELD_WINDOWS = 256, 1 << 21
_LOW_HALF = (1 << 32) - 1
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each `text` the words covered by a window that also occurs in a document with a smaller `doc_id`.

    Adds `n_words` (before removal), `n_removed`, and `removed` (zero-based, end-exclusive word intervals).
    Words are split on ASCII whitespace and compared exactly; a word is removed together with its trailing whitespace.
    Duplicates are detected on the original input. All rows are returned: null texts stay null, and texts shorter than
    a window are unchanged. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Existing columns with the output names are replaced, and all others are preserved.
    """
    keyed_df = docs.select(struct("*").alias("row"), *_document_key_columns())
    joined_df = join_lookup(
        keyed_df, find_duplicate_intervals(docs, window), _DOCUMENT, "left"
    )
    removed = coalesce("removed", array())
    deduplicated = arrow_udf(
        _remove_intervals_batch, "struct<text: string, n_words: bigint>"
    )(sanitize_text("row.text"), removed)
    return unnest_row(
        joined_df.select("row", "removed", deduplicated.alias("cut")),
        text=when(col("removed").isNull(), col("row.text")).otherwise(col("cut.text")),
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            removed,
            lit(0).cast("bigint"),
            lambda acc, interval: acc + interval["end"] - interval["start"],
        ),
        removed=removed,
    )


def find_duplicate_intervals(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return (doc_id, variant, removed) for documents that share a window with an earlier document."""
    if window < 1:
        raise ValueError(f"a window must have at least one word, not {window}")
    first_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "shard"))
    packed_span = shiftleft(col("size").cast("bigint"), 32) + col("start")
    return (
        _shuffle_window_packets(docs, window, _estimate_shard_count(docs))
        .select("shard", inline_outer(arrays_zip(*_WINDOW_FIELDS)))
        .select("hash", "shard", *_DOCUMENT, packed_span.alias("span"))
        .withColumn("first_document", first_doc_id)
        .filter(col("hash").isNull() | (col("doc_id") > col("first_document")))
        .groupBy(*_DOCUMENT)
        .agg(let(collect_set("span"), _merge_intervals).alias("removed"))
    )


def _estimate_shard_count(docs: DataFrame) -> int:
    """Scale the shard count with the input size, since adaptive query execution never splits a shard."""
    return max(
        get_shuffle_partitions(docs.sparkSession),
        estimate_source_bytes(docs) // SHARD_BYTES,
    )


def _shuffle_window_packets(docs: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Pack all windows into packets and repartition them into one partition per shard.

    A duplicate window's shard depends on the other documents in its batch. A retried task must produce the same output,
    since some shards may have finished, so inputs with nondeterministic row order are sorted first.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        *_document_key_columns(), sanitize_text().alias("text")
    )
    if not has_deterministic_row_order(docs):
        texts = texts.sortWithinPartitions(*_DOCUMENT)
    return texts.mapInArrow(
        task(_hash_batches, window, n_shards), _PACKETS
    ).repartitionById(n_shards, col("shard"))


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("variant"),
    ]


def _merge_intervals(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, each packed as size << 32 | start.

    Starts and ends are sorted independently; a gap exists wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_starts = sort_array(
        transform(spans, lambda span: span.bitwiseAND(_LOW_HALF))
    )
    sorted_ends = sort_array(
        transform(spans, lambda span: span.bitwiseAND(_LOW_HALF) + shiftright(span, 32))
    )
    return let(
        sorted_starts,
        lambda starts: let(sorted_ends, partial(merge_sorted_bounds, starts)),
    )


def _hash_batches(
    window: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    )
    windows = (
        rows for docs in slices for rows in _build_window_rows(docs, window, n_shards)
    )
    return map(
        _group_windows_by_shard,
        _coalesce_batches(windows, min(_PACKET_WINDOWS * n_shards, _HELD_WINDOWS)),
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least `min_rows` rows. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def _group_windows_by_shard(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack windows into one row per shard. The sort is stable, so each document's windows stay contiguous."""
    windows = windows.sort_by("shard")
    run_starts, run_lengths = find_runs(windows["shard"].to_numpy())
    fields = {
        name: build_list_array(windows[name], run_lengths) for name in _WINDOW_FIELDS
    }
    return pa.record_batch({"shard": windows["shard"].take(run_starts), **fields})


def _build_window_rows(
    docs: pa.RecordBatch, window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window, or one null-hash row per run of windows found in an earlier document in this batch.

    This map-side deduplication means a very common passage has its hashes shuffled once per batch, not once per
    document. Duplicate rows share their intervals, so only the first of them emits anything.
    """
    words, words_per_text = split_words(docs["text"])
    _, unique_indices = np.unique(
        np.column_stack([docs[key].to_numpy() for key in _DOCUMENT]),
        axis=0,
        return_index=True,
    )
    n_windows = np.zeros_like(words_per_text)
    n_windows[unique_indices] = np.maximum(
        words_per_text[unique_indices] - window + 1, 0
    )
    if not n_windows.any():
        return
    doc_indices = sizes_to_group_indices(n_windows)
    starts = concat_ranges(0, n_windows)
    hashes, partition_hashes = _compute_rolling_hashes(
        words, sizes_to_offsets(words_per_text)[doc_indices] + starts, window
    )
    doc_ids = docs["doc_id"].to_numpy()[doc_indices]
    variants = docs["variant"].to_numpy()[doc_indices]

    order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[order], partition_hashes[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > np.repeat(
        np.minimum.reduceat(doc_ids[order], run_starts), run_lengths
    )

    def build_batch(
        indices: np.ndarray,
        shard_keys: np.ndarray,
        n_words: np.ndarray,
        hash_column: pa.Array,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "hash": hash_column,
                "doc_id": doc_ids[indices],
                "variant": variants[indices],
                "start": starts[indices].astype(np.int32),
                "size": n_words.astype(np.int32),
                "shard": ((shard_keys >> np.uint64(32)) % np.uint64(n_shards)).astype(
                    np.int32
                ),
            }
        )

    indices = np.flatnonzero(~is_duplicate)
    yield build_batch(
        indices,
        partition_hashes[indices],
        np.full(len(indices), window),
        pa.array(hashes[indices].view(np.int64)),
    )
    run_starts, run_lengths = find_runs(doc_indices, is_duplicate)
    indices, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    salted_hashes = (
        partition_hashes[indices] + doc_ids[indices].view(np.uint64)
    ) * np.uint64(_BASE)
    yield build_batch(
        indices,
        salted_hashes,
        run_lengths + window - 1,
        pa.nulls(len(indices), pa.int64()),
    )


def _compute_rolling_hashes(
    words: pa.Array, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Compute two polynomial hashes modulo 2**64 per window, using prefix sums over independent word hashes."""
    encoded_words = words.cast(pa.binary()).dictionary_encode()
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, to_python_list(encoded_words.dictionary))),
        "<u8",
    ).reshape(-1, 2)
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64)
    )[starts]
    hashes = []
    for word_hashes in digests.T:
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(word_hashes[encoded_words.indices.to_numpy()] * powers),
            ]
        )
        hashes.append(
            (prefix_sums[starts + window] - prefix_sums[starts]) * inverse_powers
        )
    return hashes


def _remove_intervals_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text with its intervals removed (null if it has none), along with its original word count."""
    pairs = zip(to_python_list(texts.cast(pa.binary())), removed.to_pylist())
    cleaned_texts = pa.array(
        [
            _remove_intervals(text, intervals) if intervals else None
            for text, intervals in pairs
        ],
        pa.string(),
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, split_words(texts)[1]], ["text", "n_words"]
    )


def _remove_intervals(text: bytes, intervals: list[dict[str, int]]) -> bytes:
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = [
        0,
        *word_starts[
            [interval[bound] for interval in intervals for bound in ("start", "end")]
        ].tolist(),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
