"""Byte-level byte-pair encoding (BPE) and decoding using the merge ranks of a `.tiktoken` file.

Encoding needs no shuffle. Each task emits its distinct words as byte arrays, Spark's higher-order functions apply the
ranked merges once per word, and each document's token ids are then assembled from the encoded words.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    col,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from tokenizers import Regex, normalizers

from tallyhouse.llm.batches import (
    WordDictionary,
    WordTokenCache,
    to_python_list,
    coalesce_small_partitions,
    limit_arrow_batches,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    task,
    flatten_list_array,
)
from tallyhouse.llm.columns import let, json_literal, sanitize_text

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Row types within a task: a new word, a dictionary-encoded text, and a marker that resets the word cache.
_WORD, _TEXT, _FORGET = range(3)
# Words longer than this many bytes are split before merging, at any boundaries that no token can span.
_LONG_WORD_THRESHOLD = 64
# Code point ranges that contain Unicode letters and digits: the first four planes, excluding surrogates.
_CODE_POINT_RANGES = (range(0xD800), range(0xE000, 0x20000), range(0x20000, 0x40000))


class Vocabulary(NamedTuple):
    """A BPE vocabulary: each token's rank, which is also its id, and the merged token id for each pair of ids."""

    ranks: dict[bytes, int]
    merges: dict[tuple[int, int], int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary from a file of `base64(token) rank` lines.

    Raises ValueError unless it is a valid BPE vocabulary: every byte must be a token, and every longer token must be
    a merge of two earlier tokens.
    """
    return _parse_vocabulary(Path(path).read_bytes())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return (doc_id, ids) for every row of `docs`. Each match of `pattern` is encoded independently.

    There are no special tokens. Null or empty text yields no ids, null and duplicate doc_ids pass through, and other
    columns are ignored. When identical pairs overlap, the leftmost is merged. Letters and digits are recognized even
    if they are missing from the JVM's Unicode version.

    The cost per word is its length times its number of distinct merges, so long words are first split between byte
    pairs that occur in no token. This doesn't affect the ids. Runs of digits have no such split points and remain slow.
    """
    limit_arrow_batches(docs.sparkSession)
    id_ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    joinable = _build_joinable_byte_matrix(vocabulary)
    words = regexp_extract_all(
        sanitize_text(), lit(_to_java_pattern(docs.sparkSession, pattern)), 0
    )
    values = col("values")
    return (
        coalesce_small_partitions(docs)
        .select("doc_id", words.alias("words"))
        .mapInArrow(
            task(_dictionary_encode_batches, byte_ids, joinable),
            f"{id_ddl}, kind tinyint, values array<int>",
        )
        .withColumn(
            "values",
            when(col("kind") == _WORD, _apply_merges(values, vocabulary)).otherwise(
                values
            ),
        )
        .mapInArrow(task(_assemble_document_tokens), f"{id_ddl}, ids array<int>")
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; null and unknown ids are skipped."""
    base64_tokens = [""] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    # array_join only accepts strings, but casting between binary and string preserves the bytes.
    token_lookup = json_literal(base64_tokens, "array<binary>").cast("array<string>")
    return array_join(
        transform(ids, lambda token_id: get(token_lookup, token_id)), ""
    ).cast("binary")


def _to_java_pattern(spark: SparkSession, pattern: str) -> str:
    """Extend the pattern's letter and digit classes with characters missing from the JVM's older Unicode tables."""
    for category in (r"\p{L}", r"\p{N}"):
        (missing,) = spark.sql(
            "SELECT regexp_replace(?, ?, '')",
            [_get_category_chars(category), f"{category}+"],
        ).first()
        if missing:
            code_points = np.frombuffer(missing.encode("utf-32-le"), "<i4")
            starts, sizes = find_runs(code_points - np.arange(len(code_points)))
            ranges = "".join(
                rf"\x{{{first:x}}}-\x{{{first + n - 1:x}}}"
                for first, n in zip(code_points[starts], sizes)
            )
            # Only code points that the JVM considers unassigned are checked against the extra ranges.
            pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"


@lru_cache
def _get_category_chars(category: str) -> str:
    """Return all characters of a Unicode category in code point order, using the `tokenizers` Unicode tables."""
    normalizer = normalizers.Replace(Regex(f"[^{category}]+"), "")
    return "".join(
        normalizer.normalize_str("".join(map(chr, code_points)))
        for code_points in _CODE_POINT_RANGES
    )


def _apply_merges(word: Column, vocabulary: Vocabulary) -> Column:
    """Apply BPE merges to a word's byte ids. Each step merges all occurrences of the lowest-ranked pair."""
    rank_map = _build_rank_map(vocabulary)

    def merge_step(state: Column, _: Column) -> Column:
        ids = state["ids"]
        ranks = transform(
            ids, lambda left, i: get(rank_map, left.bitwiseXOR(get(ids, i + 1)))[left]
        )
        next_state = let(
            ranks,
            lambda ranks: let(
                array_min(ranks), partial(_merge_lowest_rank_pairs, ids, ranks)
            ),
        )
        return when(state["is_done"], state).otherwise(next_state)

    return aggregate(
        word,
        _build_merge_state(word, lit(False)),
        merge_step,
        lambda state: state["ids"],
    )


def _merge_lowest_rank_pairs(ids: Column, ranks: Column, lowest: Column) -> Column:
    def merge(pair_ranks: Column) -> Column:
        merged_ids = zip_with(
            ids,
            pair_ranks,
            lambda token, rank: when(rank == lowest, rank).otherwise(token),
        )
        return F.filter(
            merged_ids, lambda _, i: ~get(pair_ranks, i - 1).eqNullSafe(lowest)
        )

    # Pairs can only overlap in a run of identical tokens. In that case, merge every other pair from the left.
    first_pos = array_position(ranks, lowest).cast("int")
    mask = array_join(
        transform(ranks, lambda rank: when(rank == lowest, "1").otherwise("0")), ""
    )
    disjoint = transform(
        split(replace(mask, lit("11"), lit("10")), ""),
        lambda bit: when(bit == "1", lowest),
    )
    is_run = get(ids, first_pos - 1) == get(ids, first_pos)
    merged = (
        when(lowest.isNull(), ids)
        .when(is_run, let(disjoint, merge))
        .otherwise(merge(ranks))
    )
    return _build_merge_state(merged, lowest.isNull())


def _build_merge_state(ids: Column, is_done: Column) -> Column:
    return struct(ids.alias("ids"), is_done.alias("is_done"))


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Index merge ranks by `[left XOR right][left]`. Spark map lookups are linear, so each map must be small."""
    buckets: list[list[list[int]]] = [
        [] for _ in range(1 << max(vocabulary.ranks.values()).bit_length())
    ]
    for (left, right), rank in vocabulary.merges.items():
        buckets[left ^ right].append([left, rank])
    return json_literal(
        [dict(bucket) or None for bucket in buckets], "array<map<string,int>>"
    ).cast("array<map<int,int>>")


def _build_joinable_byte_matrix(vocabulary: Vocabulary) -> np.ndarray:
    """Build a boolean matrix of the byte pairs that are adjacent in some token or within a UTF-8 character."""
    data = np.frombuffer(b"".join(vocabulary.ranks), np.uint8)
    sizes = np.fromiter(map(len, vocabulary.ranks), int)
    inner_offsets = concat_ranges(sizes_to_offsets(sizes)[:-1] + 1, sizes - 1)
    joinable = np.zeros((256, 256), bool)
    joinable[data[inner_offsets - 1], data[inner_offsets]] = True
    joinable[:, 0x80:0xC0] = True
    return joinable


def _split_long_words(
    words: pa.Array, words_per_text: np.ndarray, joinable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split long words at boundaries no merge can cross. Return the resulting words and their count per text."""
    sizes = pc.binary_length(words).to_numpy()
    if not len(long_indices := np.flatnonzero(sizes > _LONG_WORD_THRESHOLD)):
        return words, words_per_text
    buffer = pc.binary_join(
        build_list_array(words.cast(pa.binary()), np.array([len(words)])), b""
    )[0].as_buffer()
    data = np.frombuffer(buffer, np.uint8)
    word_offsets = sizes_to_offsets(sizes)
    inner_offsets = concat_ranges(
        word_offsets[long_indices] + 1, sizes[long_indices] - 1
    )
    splits = inner_offsets[~joinable[data[inner_offsets - 1], data[inner_offsets]]]
    offsets = np.insert(
        word_offsets, np.searchsorted(word_offsets, splits), splits
    ).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )
    return parts, words_per_text + np.diff(
        np.searchsorted(splits, word_offsets[sizes_to_offsets(words_per_text)])
    )


def _dictionary_encode_batches(
    byte_ids: np.ndarray, joinable: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts, emitting each new word once before the first text that contains it."""
    dictionary = WordDictionary()
    for batch in batches:
        id_type = batch["doc_id"].type
        if dictionary.is_full():
            dictionary = WordDictionary()
            yield _build_record_batch(
                pa.nulls(1, id_type), _FORGET, pa.array([[]], pa.list_(pa.int32()))
            )
        words = batch["words"].flatten()
        words_per_text = pc.list_value_length(batch["words"]).to_numpy()
        words, words_per_text = _split_long_words(words, words_per_text, joinable)
        codes, new_words = dictionary.encode(words)
        if len(new_words):
            word_bytes = np.frombuffer(
                b"".join(to_python_list(new_words.cast(pa.binary()))), np.uint8
            )
            byte_arrays = build_list_array(
                byte_ids[word_bytes], pc.binary_length(new_words).to_numpy()
            )
            yield _build_record_batch(
                pa.nulls(len(new_words), id_type), _WORD, byte_arrays
            )
        yield _build_record_batch(
            batch["doc_id"], _TEXT, build_list_array(codes, words_per_text)
        )


def _build_record_batch(
    doc_ids: pa.Array, kind: int, values: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "kind": np.full(len(values), kind, np.int8),
            "values": values,
        }
    )


def _assemble_document_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    token_cache = WordTokenCache()
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        for start, size in zip(*find_runs(kinds)):
            rows = batch.slice(start, size)
            if kinds[start] == _FORGET:
                token_cache = WordTokenCache()
            elif kinds[start] == _WORD:
                token_cache.extend(*flatten_list_array(rows["values"]))
            else:
                ids = build_list_array(
                    *token_cache.spell(*flatten_list_array(rows["values"]))
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": ids})


@lru_cache(maxsize=4)
def _parse_vocabulary(content: bytes) -> Vocabulary:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    return Vocabulary(
        ranks,
        {
            _find_last_merge(token, ranks): rank
            for token, rank in ranks.items()
            if len(token) > 1
        },
    )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover the pair of ids that merges into `token` by replaying earlier merges. Rank files don't store pairs."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if (lowest := min(pair_ranks)) >= token_rank:
            raise ValueError(
                f"the token {token!r} is not merged from two earlier tokens"
            )
        i = pair_ranks.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
