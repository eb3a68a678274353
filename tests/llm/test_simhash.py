import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import components, jobs, simhash
from tests.llm.corpus import (
    documents,
    preserves_marker_columns,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_marker_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, get_sample_dir


def reference_fingerprint(text):
    tokens = words((text or "").encode().lower().decode())
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(rows, radius=4):
    """Yield (doc_id, fingerprint, component_id) using brute-force pairwise comparison."""
    clusters = {value: {value} for _, value in rows}
    for first, second in combinations(list(clusters), 2):
        if (first ^ second).bit_count() <= radius and clusters[first] is not clusters[
            second
        ]:
            clusters.update(
                dict.fromkeys(merged := clusters[first] | clusters[second], merged)
            )
    for doc_id, value in rows:
        yield doc_id, value, min(
            (
                other_id
                for other_id, other_value in rows
                if other_id is not None and other_value in clusters[value]
            ),
            default=None,
        )


def generate_nearby_fingerprints(rng, n_values, radius):
    """Generate five random fingerprints, then more at a Hamming distance of about `radius` from an earlier one."""
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < n_values:
        bits_to_flip = rng.sample(
            range(64), rng.randint(max(radius - 2, 0), radius + 1)
        )
        values.append(
            rng.choice([values[0], *values[-5:]])
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return values


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_search_matches_brute_force_within_groups(radius):
    sizes = np.array([1, 63, 64, 2, 0, 200, 65])
    values = generate_nearby_fingerprints(random.Random(radius), sizes.sum(), radius)
    candidate_pairs = (
        pair
        for bounds in pairwise([0, *np.cumsum(sizes)])
        for pair in combinations(range(*bounds), 2)
    )
    result = simhash.find_pairs_within_radius(
        np.array(values, np.uint64), sizes, radius
    )
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert (
        expected
        and sorted(pair for batch in result for pair in zip(*batch)) == expected
    )


@pytest.mark.parametrize(
    ("radius", "slice_size"), [(4, simhash.SLICE_SIZE), (4, 8), (7, 1)]
)
def test_components_are_exact_regardless_of_bucket_slice_size(
    spark, either_size, radius, slice_size
):
    rng = random.Random(0)
    rows = list(
        zip(rng.sample(range(999), 300), generate_nearby_fingerprints(rng, 300, radius))
    )
    fingerprints = make_df(
        spark,
        [(n, to_signed_int64(value)) for n, value in rows],
        "doc_id bigint, fingerprint bigint",
    )
    result = simhash.with_component_ids(fingerprints, radius, slice_size).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        result,
        [(n, component) for n, _, component in reference_components(rows, radius)],
    )


def test_chain_and_star_graphs_converge_across_tasks(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, leaf) for leaf in range(500, 560)
    ]
    result = components.find_component_roots(
        make_df(spark, edges + edges[:5], components.EDGE_SCHEMA), edges_per_task=40
    )
    assert_rows_equal(
        result,
        [(n, -60) for n in range(-59, 60)]
        + [(n, 500) for n in [*range(501, 560), 999]],
    )


def test_assigns_fingerprints_and_components_to_edge_case_rows(spark):
    rows = [
        *((n, generate_text(0, n)) for n in range(8)),
        (8, generate_text(1, 50_000)),
        (9, generate_text(1, 50_001).upper()),
        *make_edge_case_rows(),
    ]
    result = simhash.near_duplicates(
        with_marker_columns(documents(spark, rows), "fingerprint", "component_id")
    )
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert_rows_equal(
        result,
        [
            (doc_id, to_signed_int64(value), component)
            for doc_id, value, component in expected
        ],
    )
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_component(spark, either_size):
    expected = [
        (1, generate_text(0, 3000)),
        (2, "twice"),
        (2, "same id"),
        (3, None),
        (None, "no id"),
    ]
    duplicates = [
        (5, generate_text(0, 3001)),
        (None, generate_text(0, 3000)),
        (2, "twice"),
        (4, ""),
        (None, "no id"),
    ]
    docs = with_marker_columns(
        documents(spark, expected + duplicates), "identity", "stays", "row"
    )
    result = simhash.drop_near_duplicates(docs)
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert result.columns == docs.columns and preserves_marker_columns(
        result, "identity", "stays", "row"
    )


def test_job_clusters_near_duplicates_in_sample(spark):
    rows = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_sample_rows(folder="sf0.01")
    ]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_components(rows)
    ]
    assert_rows_equal(
        jobs.find_near_duplicates(spark, get_sample_dir("sf0.01")), expected
    )
