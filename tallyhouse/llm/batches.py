"""Helpers for processing text in size-limited Arrow batches within a Spark task."""

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.columns import sanitize_text

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
REMEMBERED_WORD_BYTES = 32 << 20
LONG_TASK_BYTES = 128 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless it is already configured. Arrow buffers are allocated off-heap."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions, down to one per core at minimum. Larger tasks get more word cache hits."""
    n_bytes = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_bytes // LONG_TASK_BYTES
    )
    return docs.coalesce(min(n_tasks, np.iinfo(np.int32).max))


def estimate_source_bytes(docs: DataFrame) -> int:
    """Return the size in bytes of the largest source table of `docs`, or 0 if no size is known."""
    default_size = (
        docs.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Only file sources have a measured size. A checkpoint inherits an estimate, which joins can inflate arbitrarily.
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    return max((size for size in sizes if size < default_size), default=0)


def has_deterministic_row_order(docs: DataFrame) -> bool:
    """Check whether `docs` only filters and projects a file scan, so a retried task sees rows in the same order."""
    node = docs._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation"
        and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF. It must return one value per text."""
    limit_arrow_batches(docs.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.concat_arrays([func(texts[chunk]) for chunk in iter_text_slices(texts)])
            for texts in batches
        )
        _release_memory()

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into a later filter and evaluating it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(sanitize_text())


def task(func: Callable[..., Iterator[pa.RecordBatch]], *args: object) -> Callable:
    """Wrap `func(*args, batches)` for `mapInArrow`, releasing unused memory when it finishes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(*args, batches)
        _release_memory()

    return run


def _release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers alive, and each would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, each covering about `SLICE_BYTES` plus at most one more text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each with a total weight of at most `limit` plus its last item."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.diff(
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all keys are constant."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def build_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of non-null numeric lists."""
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordDictionary:
    """Dictionary-encodes the words seen by a task, so that expensive work runs once per distinct word."""

    def __init__(self) -> None:
        self._known = pa.array([], pa.string())

    def is_full(self) -> bool:
        return self._known.nbytes > REMEMBERED_WORD_BYTES

    def encode(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the dictionary code of each word, and the newly added words in code order."""
        encoded = words.cast(pa.string()).dictionary_encode()
        positions = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        codes = np.full(len(encoded.dictionary), -1, np.int32)
        codes[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = encoded.dictionary.filter(codes < 0)
        codes[codes < 0] = len(self._known) + np.arange(len(new_words))
        self._known = pa.concat_arrays([self._known, new_words])
        return codes[encoded.indices.to_numpy()], new_words


class WordTokenCache:
    """Caches the token ids of each word, indexed by its `WordDictionary` code."""

    def __init__(self) -> None:
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def extend(self, ids: np.ndarray, ids_per_word: np.ndarray) -> None:
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + sizes_to_offsets(ids_per_word)]
        )
        self._ids = np.concatenate([self._ids, ids])

    def spell(
        self, codes: np.ndarray, words_per_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up word codes and return the flattened token ids and the token count per text."""
        starts = self._offsets[codes]
        sizes = self._offsets[codes + 1] - starts
        return self._ids[concat_ranges(starts, sizes)], np.diff(
            sizes_to_offsets(sizes)[sizes_to_offsets(words_per_text)]
        )
