"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are deduplicated first, so exact duplicates add no comparisons. The 64 bits are split into bands such that
fingerprints within the Hamming radius match on some of them, and each combination of bands keys one hash table. Each
bucket is compared using bit slicing, 64 distances per machine word, and emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    limit_arrow_batches,
    build_list_array,
    sizes_to_offsets,
    sizes_to_group_indices,
    apply_text_udf,
    concat_ranges,
    slice_by_weight,
    split_words,
    task,
    flatten_list_array,
)
from tallyhouse.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    build_star_edges,
    union_components,
)
from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import durable, measured

SHINGLE_WORDS, RADIUS = 4, 4
SLICE_SIZE = 4096

_FINGERPRINT_BITS = 64
_ALL_LANES_MASK = np.uint64((1 << _FINGERPRINT_BITS) - 1)
_BLOCKS_PER_BATCH = 1 << 14
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labelling each connected component with its smallest doc_id.

    Fingerprints are connected if their Hamming distance is at most `radius`. A bit is set if it is set in more than
    half of the text's XXH64 shingle hashes, so ties give 0. ASCII letters are lowercased, and a text shorter than a
    shingle counts as one shingle. Null texts and texts without words get fingerprint 0, which matches like any other.
    Duplicate rows are all returned. Null ids are skipped when labelling, so `component_id` is null only if every id
    in the component is null. Other columns are ignored.
    """
    fingerprints = durable(
        docs.select("doc_id", fingerprint(docs, shingle_words).alias("fingerprint"))
    )
    return with_component_ids(fingerprints, radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` component, preserving all columns.

    If several rows share that id, keep one per distinct text.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("variant")).alias("identity")
    fingerprints = durable(
        docs.select(
            "doc_id", doc_key, fingerprint(docs, shingle_words).alias("fingerprint")
        )
    )
    is_canonical = F.max(col("doc_id").eqNullSafe(col("component_id"))).alias("stays")
    key_stats = (
        with_component_ids(fingerprints, radius)
        .groupBy("identity")
        .agg(is_canonical, F.count("*").alias("n_rows"))
    )
    duplicate_keys, n_repeated_canonical = measured(
        key_stats.filter("NOT stays OR n_rows > 1").drop("n_rows"), count_if("stays")
    )
    joined_df = join_lookup(
        docs.select(struct("*").alias("row"), doc_key),
        duplicate_keys,
        ["identity"],
        "left",
    )
    deduplicated_df = joined_df.filter(col("stays").isNull()).select("row")
    if n_repeated_canonical:
        deduplicated_df = deduplicated_df.union(
            joined_df.filter("stays").dropDuplicates(["identity"]).select("row")
        )
    return deduplicated_df.select("row.*")


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the `text` column of `docs` as a signed 64-bit integer."""
    return apply_text_udf(docs, partial(_compute_fingerprints, shingle_words), "bigint")


def with_component_ids(
    fingerprints: DataFrame, radius: int = RADIUS, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Add `component_id` to a DataFrame with `doc_id` and `fingerprint` columns. The input is read twice."""
    if not 0 <= radius < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the radius must be from 0 to {_FINGERPRINT_BITS // 2 - 1}, not {radius}"
        )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    groups, n_groups = measured(groups, F.count("*"))
    leaf_roots = find_component_roots(
        _build_similarity_edges(
            groups.select("fingerprint"), n_groups, radius, slice_size
        )
    )
    node_roots = leaf_roots.union(leaf_roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    # Most documents have no exact or near duplicate, so they need no entry in the lookup table.
    members = groups.join(node_roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR n_rows > 1"
    )
    members = durable(
        members.select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component_lookup = join_lookup(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    joined_df = join_lookup(fingerprints, component_lookup, ["fingerprint"], "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def find_pairs_within_radius(
    values: np.ndarray, group_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs within Hamming distance `radius` in each contiguous group of uint64s.

    Each word of bit plane b holds bit b of 64 values. A probe is compared with a block of 64 values using bit-sliced
    counters, biased to overflow when the distance exceeds the radius. A block is pruned once all its counters overflow.
    """
    bits = np.unpackbits(
        np.pad(values, (0, -len(values) % _FINGERPRINT_BITS)).view(np.uint8),
        bitorder="little",
    )
    planes = np.packbits(
        bits.reshape(-1, _FINGERPRINT_BITS).T.copy(), axis=1, bitorder="little"
    ).view(np.uint64)
    starts = np.arange(1, len(values) + 1)
    ends = np.repeat(sizes_to_offsets(group_sizes)[1:], group_sizes)
    n_blocks = np.where(
        starts < ends,
        (ends - 1) // _FINGERPRINT_BITS - starts // _FINGERPRINT_BITS + 1,
        0,
    )
    counter_width = max(radius.bit_length(), 1)
    counter_bias = (1 << counter_width) - 1 - radius

    for chunk in slice_by_weight(n_blocks, _BLOCKS_PER_BATCH):
        probe, block = chunk.start + sizes_to_group_indices(
            n_blocks[chunk]
        ), concat_ranges(starts[chunk] // _FINGERPRINT_BITS, n_blocks[chunk])
        active_lanes = _ALL_LANES_MASK << np.maximum(
            probe + 1 - _FINGERPRINT_BITS * block, 0
        ).astype(np.uint64)
        active_lanes &= _ALL_LANES_MASK >> np.maximum(
            _FINGERPRINT_BITS * (block + 1) - ends[probe], 0
        ).astype(np.uint64)
        counter_planes = [
            np.full(len(probe), _ALL_LANES_MASK * np.uint64(counter_bias >> bit & 1))
            for bit in range(counter_width)
        ]
        for bit_offset in range(0, _FINGERPRINT_BITS, 8):
            probe_values = values[probe]
            diff_planes = [
                planes[bit][block] ^ -(probe_values >> np.uint64(bit) & np.uint64(1))
                for bit in range(bit_offset, bit_offset + 8)
            ]
            for first, second in zip(diff_planes[::2], diff_planes[1::2]):
                active_lanes &= ~_add_bit_planes(counter_planes, first, second)
            active = np.flatnonzero(active_lanes)
            probe, block, active_lanes, counter_planes = (
                probe[active],
                block[active],
                active_lanes[active],
                [plane[active] for plane in counter_planes],
            )
        pair_idx, lane = np.divmod(
            np.flatnonzero(
                np.unpackbits(active_lanes.view(np.uint8), bitorder="little")
            ),
            _FINGERPRINT_BITS,
        )
        yield probe[pair_idx], _FINGERPRINT_BITS * block[pair_idx] + lane


def _add_bit_planes(
    counter_planes: list[np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Add two bit planes to the counters in place with a carry-save adder, and return the overflow mask."""
    partial_sum = first ^ second
    carry = (first & second) | (partial_sum & counter_planes[0])
    counter_planes[0] ^= partial_sum
    for bit in range(1, len(counter_planes)):
        counter_planes[bit], carry = (
            counter_planes[bit] ^ carry,
            counter_planes[bit] & carry,
        )
    return carry


def _build_similarity_edges(
    distinct_df: DataFrame, n_distinct: int, radius: int, slice_size: int
) -> DataFrame:
    """Build edges with the same connected components as the full similarity graph.

    Oversized buckets are split into slices, and each pair of slices is compared once.
    """
    limit_arrow_batches(distinct_df.sparkSession)
    fingerprint_col = col("fingerprint")
    slice_id = col("own")
    other_slice_id = col("other")
    bucket_keys = array(
        *[
            fingerprint_col.bitwiseAND(mask)
            for mask in _build_table_masks(n_distinct, radius, slice_size)
        ]
    )
    entries = distinct_df.select(
        fingerprint_col, posexplode(bucket_keys).alias("table", "key")
    )
    slice_counts = entries.groupBy("table", "key").agg(
        ceil(F.count("*") / slice_size).alias("n_slices")
    )
    n_slices = coalesce("n_slices", lit(1))
    return (
        join_lookup(
            entries, slice_counts.filter("n_slices > 1"), ["table", "key"], "left"
        )
        .withColumn("own", pmod(xxhash64(fingerprint_col), n_slices))
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .filter((slice_id != other_slice_id) | (n_slices == 1))
        .groupBy(
            "table",
            "key",
            least(slice_id, other_slice_id),
            greatest(slice_id, other_slice_id),
        )
        .agg(collect_list(fingerprint_col).alias("members"))
        .filter(size("members") > 1)
        .select("members")
        .mapInArrow(task(_find_spanning_edges, radius), EDGE_SCHEMA)
    )


def _build_table_masks(n_distinct: int, radius: int, slice_size: int) -> list[int]:
    """Return a signed key bitmask per hash table, using the shortest keys that fit an average bucket in one slice."""
    n_key_bands = next(
        n
        for n in count(1)
        if n > radius
        or n_distinct <= slice_size << _FINGERPRINT_BITS * n // (radius + n)
    )
    band_masks = [
        sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, radius + n_key_bands))
        for band in range(radius + n_key_bands)
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(band_masks, n_key_bands)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes = flatten_list_array(batch["members"])
        nodes, node_indices = np.unique(values, return_inverse=True)
        labels = np.arange(len(nodes))
        for left, right in find_pairs_within_radius(
            values.view(np.uint64), sizes, radius
        ):
            union_components(labels, node_indices[left], node_indices[right])
        yield build_star_edges(nodes, labels)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, words_per_text = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(
        build_list_array(words.cast(pa.binary()), np.array([len(words)])), b" "
    )[0].as_py()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    n_shingles = np.maximum(words_per_text - shingle_words + 1, words_per_text > 0)
    text_indices = sizes_to_group_indices(n_shingles)
    first_word = concat_ranges(sizes_to_offsets(words_per_text)[:-1], n_shingles)
    ends = (
        word_starts[
            first_word + np.minimum(words_per_text, shingle_words)[text_indices]
        ]
        - 1
    )
    shingles = (
        joined_words[start:end]
        for start, end in zip(word_starts[first_word].tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(text_indices)
    )

    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
