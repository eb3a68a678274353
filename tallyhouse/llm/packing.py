"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Only the histogram of chunk lengths is collected to the driver. The `configurations` module plans slots from it, and
the n-th chunk of each length is assigned to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    WordDictionary,
    WordTokenCache,
    to_python_list,
    coalesce_small_partitions,
    limit_arrow_batches,
    sizes_to_offsets,
    sizes_to_group_indices,
    concat_ranges,
    split_words,
    task,
)
from tallyhouse.llm.columns import sanitize_text, unnest_row
from tallyhouse.llm.configurations import Configuration, plan_sequences
from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import durable

SEQUENCE_CAPACITY = 2048

_WORDS_PER_CALL = 1000
_SPACING_PROBE = " One two\tthree,\n\nfour  5 "
_SLOT_COLUMNS = (
    "length",
    "first_place",
    "n_places",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of `capacity` tokens (the last may be shorter).

    Returns (doc_id, piece, start, length, ids), with `ids` encoded as little-endian 32-bit integers. Null or empty text
    yields one chunk containing `end_id`. Null and duplicate doc_ids pass through, and other columns are dropped.
    """
    limit_arrow_batches(docs.sparkSession)
    chunk_batches = task(
        _tokenize_and_chunk_batches,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        capacity,
        end_id,
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = coalesce_small_partitions(docs).select(
        "doc_id", sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length`. Sequences fill contiguously from offset 0.

    Duplicate rows are packed separately, and chunks of equal length are assigned slots in input order. Both columns
    are null if the length is null, below 1 or above `capacity`. Existing columns with these names are overwritten;
    all others are preserved.
    """
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    numbered_chunks = durable(
        chunks.select(struct("*").alias("row"), length.alias("length"))
        .sortWithinPartitions("length")
        .withColumns(
            {"part": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    # Number chunks within each partition to avoid skew: even the most common length is never shuffled to a single task.
    counts = durable(
        numbered_chunks.groupBy("length", "part").agg(
            count("*").alias("n"), F.min("number").alias("first")
        )
    )
    histogram = dict(counts.filter("length > 0").groupBy("length").sum("n").collect())
    n_preceding = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - col(
        "n"
    )
    rank_offsets = counts.select(
        "length", "part", (n_preceding - col("first")).alias("shift")
    )

    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    ).alias("slot")
    slot_index = col("number") + col("shift") - col("first_place")
    slots_per_sequence = col("per_sequence")
    condition = (
        (col("piece.length") == col("slot.length"))
        & (slot_index >= 0)
        & (slot_index < col("n_places"))
    )
    joined = (
        join_lookup(numbered_chunks, rank_offsets, ["length", "part"])
        .alias("piece")
        .join(broadcast(slots), condition, "left")
    )
    return unnest_row(
        joined,
        sequence_id=col("first_sequence")
        + call_function("div", slot_index, slots_per_sequence),
        offset=col("first_offset")
        + slot_index % slots_per_sequence * col("slot.length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, length, doc_ids, ids) rows. The input must include `ids`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    valid_sequences = sequences.filter(col("sequence_id").isNotNull())
    return valid_sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        token_ids.alias("ids"),
    )


def _build_slot_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build one row per (configuration, chunk length). Like the plan size, the row count is bounded by the capacity."""
    rows, slot_counts, sequence_id = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    slot_counts[length],
                    slots_per_sequence * n_sequences,
                    sequence_id,
                    slots_per_sequence,
                    offset,
                )
            )
            slot_counts[length] += slots_per_sequence * n_sequences
            offset += slots_per_sequence * length
        sequence_id += n_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _tokenize_and_chunk_batches(
    tokenizer_json: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Cache tokens per distinct word if the tokenizer discards whitespace, otherwise per distinct text.
    by_word = np.array_equal(
        _encode_words(tokenizer, [_SPACING_PROBE])[0],
        _encode_words(tokenizer, _SPACING_PROBE.split())[0],
    )
    dictionary = WordDictionary()
    token_cache = WordTokenCache()
    for batch in batches:
        if dictionary.is_full():
            dictionary = WordDictionary()
            token_cache = WordTokenCache()
        words, words_per_text = (
            split_words(batch["text"])
            if by_word
            else (batch["text"], np.ones(len(batch), int))
        )
        codes, new_words = dictionary.encode(words)
        token_cache.extend(*_encode_words(tokenizer, to_python_list(new_words)))
        token_ids, sizes = token_cache.spell(codes, words_per_text)
        yield _build_chunk_batch(
            batch["doc_id"],
            np.insert(token_ids, sizes_to_offsets(sizes)[1:], end_id),
            sizes + 1,
            capacity,
        )


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all words and the token count of each word."""
    token_ids = []
    token_counts = np.zeros(len(words), int)
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = words[start : start + _WORDS_PER_CALL]
        encoded = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(encoded.ids)
        token_counts[start : start + len(word_batch)] = np.bincount(
            np.array(encoded.word_ids, int), minlength=len(word_batch)
        )
    return np.fromiter(chain.from_iterable(token_ids), np.int32), token_counts


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = sizes_to_group_indices(n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(4 * chunk_lengths).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )
