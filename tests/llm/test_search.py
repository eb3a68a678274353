import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs, search, sql
from tests.llm.corpus import with_marker_columns
from tests.support import assert_matches_sql, assert_rows_equal, make_df, get_sample_dir

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("block_components", [search.BLOCK_COMPONENTS, 400])
@pytest.mark.parametrize("scale", [1, 10**8 + 1])
def test_top_k_is_exact_with_ties_and_duplicates(spark, block_components, scale):
    rows = list(
        enumerate(
            (np.random.default_rng(0).integers(-2, 3, (400, 11)) * scale).tolist()
        )
    )
    queries = [*rows[::5], (900, []), (901, [0] * 11)]
    rows += (
        [(n, rows[0][1]) for n in range(400, 600)] + [rows[1]] * 20 + [(700, [3, 1])]
    )
    candidates = with_marker_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "id", "score", "query_block"
    )
    result = search.find_top_k_matches(
        make_df(spark, queries + queries[:3], VECTORS_SCHEMA),
        candidates,
        5,
        block_components,
    )
    assert_rows_equal(result, reference_top_k(queries, rows, 5))


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 2),
    ]
    embeddings = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors = embeddings.withColumn(
        "vector", search.quantize_vector(col("embedding"), 256)
    )
    assert_rows_equal(
        search.find_top_k_matches(vectors, vectors, 5),
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)],
    )
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert (
        search.find_top_k_matches(empty_df, vectors, 5).count()
        == search.find_top_k_matches(vectors, empty_df, 5).count()
        == 0
    )


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (100, 64)), 50, axis=0) + rng.integers(
        -3, 3, (5000, 64)
    )
    candidates, _ = search.VerticalBlock(np.arange(5000), vectors).survivors(
        0, vectors[0], 5
    )
    assert 5 <= len(candidates) < 50


def test_job_matches_sql(spark):
    sample_dir = get_sample_dir("sf0.1")
    assert (
        assert_matches_sql(
            jobs.nearest_embeddings(spark, sample_dir),
            sql.NEAREST_EMBEDDINGS,
            sample_dir,
        )
        > 0
    )
