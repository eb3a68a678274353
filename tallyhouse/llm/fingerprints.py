"""FracMinHash document sketches, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size grows with text length, and all sketches sample the same shingles. They can therefore be merged and used to
estimate the containment of a short text in a long one (Irber et al., "Lightweight compositional analysis of metagenomes
with FracMinHash", 2022). Everything is a column expression, with no Python UDF or shuffle: empty input gives empty
output, duplicate rows get identical sketches, and other columns are unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_size,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.columns import let, extract_words

SHINGLE_WORDS, SCALE = 5, 8


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return a text's sorted, distinct 63-bit shingle hashes that fall in the lowest 1 / `scale` of the hash range.

    Words are split on ASCII whitespace and compared exactly. A text that is null, empty or shorter than a shingle counts
    as one shingle. If no hash meets the threshold, the minimum hash is kept so that short texts stay distinguishable.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*[get(words, start + i) for i in range(shingle_words)]), 1
            )

        return transform(
            sequence(lit(0), greatest(size(words) - shingle_words, lit(0))),
            hash_shingle_at,
        )

    return _downsample_hashes(
        let(extract_words(coalesce(text, lit(""))), hash_shingles), scale
    )


def merged(*sketches: Column, scale: int = SCALE) -> Column:
    """Merge sketches into a sketch of all their shingles, ignoring nulls. A larger `scale` downsamples it further."""
    return _downsample_hashes(flatten(array_compact(array(*sketches))), scale)


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles found in `reference` from their sketches; null if either is null.

    Only one in `scale` shingles is sampled, so the estimate is unreliable for queries under about 10 * `scale` words.
    """
    return try_divide(array_size(array_intersect(reference, query)), array_size(query))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their sketches; null if either is null."""
    n_common = array_size(array_intersect(left, right))
    return let(
        n_common,
        lambda n_common: try_divide(
            n_common, array_size(left) + array_size(right) - n_common
        ),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a lowercase hexadecimal string with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _downsample_hashes(all_hashes: Column, scale: int) -> Column:
    def filter_by_threshold(hashes: Column) -> Column:
        threshold = greatest(array_min(hashes), lit(((1 << 63) - 1) // scale))
        return let(
            threshold,
            lambda threshold: sort_array(
                array_distinct(F.filter(hashes, lambda value: value <= threshold))
            ),
        )

    return let(all_hashes, filter_by_threshold)
