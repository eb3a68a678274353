import pytest
import xxhash
from pyspark.sql.functions import col

from tallyhouse.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    merged,
    estimate_jaccard_similarity,
    sketch,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_marker_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, get_query_plan


def reference_fingerprints(*texts, scale=8):
    hashes = set()
    for tokens in map(words, texts):
        for start in range(max(len(tokens) - 4, 1)):
            value = 42
            for word in tokens[start : start + 5]:
                value = xxhash.xxh64_intdigest(word.encode(), value)
            hashes.add(value >> 1)
    return sorted({value for value in hashes if value < 2**63 // scale} | {min(hashes)})


def test_sketch_contains_all_hashes_below_threshold(spark):
    rows = [
        *((n, generate_text(n, n)) for n in range(30)),
        (50, generate_text(0, 100_000)),
        (51, "la " * 999),
        *make_edge_case_rows(),
    ]
    docs = with_marker_columns(documents(spark, rows), "x", "y", "words")
    result = docs.select(
        "doc_id", sketch_to_hex(sketch(col("text"))).alias("fingerprint")
    )
    assert_rows_equal(
        result,
        [
            (doc_id, "".join(f"{value:016x}" for value in reference_fingerprints(text)))
            for doc_id, text in rows
        ],
    )
    assert "Python" not in get_query_plan(result)
    assert documents(spark, []).select(sketch(col("text"))).collect() == []


def test_merged_sketches_equal_sketch_of_union(spark):
    pairs = [(generate_text(n, 3 * n), generate_text(-n, n)) for n in range(30)] + [
        (None, "")
    ]
    first = sketch(col("a"))
    second = sketch(col("b"))
    result = make_df(spark, pairs, "a string, b string").select(
        merged(first, second), merged(first, second, scale=32)
    )
    assert_rows_equal(
        result,
        [
            (reference_fingerprints(*pair), reference_fingerprints(*pair, scale=32))
            for pair in pairs
        ],
    )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 600)
    rows = [
        (1, short_text, f"{long_text} {short_text}"),
        (2, f"{short_text} {generate_text(3, 600)}", f"{short_text} {long_text}"),
        (3, short_text, long_text),
    ]
    rows += [(4, None, ""), (5, "yes", "no")]
    part_sketch = sketch(col("part"))
    whole_sketch = sketch(col("whole"))
    pairs = make_df(spark, rows, "n int, part string, whole string").orderBy("n")
    containments, similarities = zip(
        *pairs.select(
            estimate_containment(part_sketch, whole_sketch),
            estimate_jaccard_similarity(part_sketch, whole_sketch),
        ).collect()
    )
    assert containments == (1, pytest.approx(0.5, abs=0.12), 0, 1, 0)
    assert similarities == pytest.approx((0.01, 0.01, 0, 1, 0), abs=0.004)
