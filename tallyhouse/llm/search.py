"""Exact top-k inner product search, using branch-and-bound over vectors in a vertical (columnar) layout.

Queries and candidates are each partitioned into blocks of bounded size, and every pair of blocks forms one cogroup.
Within a group, candidates are stored by dimension. Scores are accumulated one block of dimensions at a time, and a
candidate is pruned once its upper bound falls below the k-th best score (de Vries et al., "Efficient k-NN Search on
Vertically Decomposed Data", SIGMOD 2002). Each group returns at most k rows per query.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    sizes_to_group_indices,
    concat_ranges,
    flatten_list_array,
)
from tallyhouse.operators.topk import validate_k, top_k_per_group
from tallyhouse.session import run_concurrently

BLOCK_COMPONENTS = 1 << 20

_DIMENSION_BLOCKS = 8
_SEED_CANDIDATES_PER_RESULT = 4
_BLOCK_COLUMNS = ["query_block", "candidate_block"]


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the k candidates with the highest inner product per query.

    Both inputs have an integer `vec_id` and a `vector` of integers; other columns are ignored. A query never matches
    its own id, and ties go to the smaller vec_id. Shorter vectors are zero-padded. A row is excluded if its id, its
    vector or a component is null, or if its squared norm overflows 63 bits. Duplicate candidates get consecutive
    ranks, while query rows with the same id share one ranking. An empty input returns no rows.
    """
    k = validate_k(k)
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    stats_actions = [
        df.agg(count("*"), F.max(size("vector"))).first for df in (queries, candidates)
    ]
    (n_queries, query_width), (n_candidates, candidate_width) = run_concurrently(
        queries.sparkSession, stats_actions
    )
    width = max(query_width or 1, candidate_width or 1)
    n_query_blocks, n_candidate_blocks = (
        n * width // block_components + 1 for n in (n_queries, n_candidates)
    )

    # Cap duplicates at k to limit skew: they all hash to the same block, and at most k of them can be ranked.
    capped_counts = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("n")
    )
    candidates = capped_counts.select(
        "vec_id", explode(array_repeat("vector", col("n"))).alias("vector")
    )
    query_blocks = _assign_and_replicate_blocks(
        queries.distinct(), n_query_blocks, n_candidate_blocks, *_BLOCK_COLUMNS
    )
    candidate_blocks = _assign_and_replicate_blocks(
        candidates, n_candidate_blocks, n_query_blocks, *reversed(_BLOCK_COLUMNS)
    )
    cogrouped = query_blocks.groupBy(*_BLOCK_COLUMNS).cogroup(
        candidate_blocks.groupBy(*_BLOCK_COLUMNS)
    )
    block_matches = cogrouped.applyInArrow(
        partial(_search_group, k, width), "query_id bigint, vec_id bigint, score bigint"
    )
    top_matches = top_k_per_group(
        block_matches, k, ["query_id"], [desc("score"), "vec_id"]
    )
    return top_matches.select(
        "query_id", col("pos").cast("int").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**63 * (1 - 1e-9))
    )


def _assign_and_replicate_blocks(
    df: DataFrame,
    n_blocks: int,
    n_other_blocks: int,
    block_col: str,
    other_block_col: str,
) -> DataFrame:
    """Hash each row into one block on its own side, and replicate it for every block on the other side."""
    return df.select(
        col("vec_id").alias("id"),
        col("vector").alias("components"),
        pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_block_col),
    )


class VerticalBlock:
    """Candidate vectors stored as one contiguous row per dimension, ordered by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = vectors.astype(float).T ** 2
        self._order = np.argsort(-squares.sum(axis=1), kind="stable")
        self._ids, self._columns = ids, np.ascontiguousarray(vectors.T[self._order])
        self._step = -(-len(self._order) // _DIMENSION_BLOCKS)
        self._remaining = self._remaining_norms(squares[self._order])

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k candidates."""
        indices, scores = self.survivors(query_id, query, k)
        top_k = np.lexsort((self._ids[indices], -scores))[:k]
        return self._ids[indices[top_k]], scores[top_k].astype(np.int64)

    def survivors(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and full scores of the candidates that remain after pruning."""
        query = query[self._order]
        query_suffix_norms = self._remaining_norms(query.astype(float) ** 2)
        tolerance = 1e-9 * query_suffix_norms[0] * self._remaining[0].max(initial=0)
        active = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(active), query.dtype)
        threshold = -np.inf
        for block_idx, start in enumerate(range(0, len(query), self._step)):
            if block_idx and len(active) > (n_seeds := _SEED_CANDIDATES_PER_RESULT * k):
                # The k-th best full score in any subset of candidates is a lower bound for the top k.
                seed_indices = active[np.argpartition(scores, -n_seeds)[-n_seeds:]]
                threshold = max(
                    threshold, np.sort(query @ self._columns[:, seed_indices])[-k]
                )
                keep_mask = (
                    scores
                    + query_suffix_norms[block_idx] * self._remaining[block_idx][active]
                    >= threshold - tolerance
                )
                active = active[keep_mask]
                scores = scores[keep_mask]
            query_slice = query[start : start + self._step]
            columns = self._columns[start : start + self._step]
            # While many candidates are active, a full scan is cheaper than gathering them.
            scores += (
                (query_slice @ columns)[active]
                if 4 * len(active) > len(self._ids)
                else query_slice @ columns[:, active]
            )
        return active, scores

    def _remaining_norms(self, squares: np.ndarray) -> np.ndarray:
        """Return the L2 norm of the remaining dimensions at the start of each dimension block."""
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1][:: self._step], order="C")


def _search_group(
    k: int, width: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    query_vectors = _to_matrix(queries, width)
    vectors = _to_matrix(candidates, width)
    # Doubles multiply much faster than integers, and are exact as long as no sum needs more than 53 bits.
    if (
        int(np.abs(query_vectors).max(initial=0))
        * int(np.abs(vectors).max(initial=0))
        * width
        < 1 << 53
    ):
        query_vectors = query_vectors.astype(float)
        vectors = vectors.astype(float)
    block = VerticalBlock(candidates["id"].to_numpy(), vectors)
    matches = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(queries["id"].to_numpy(), query_vectors):
        ids, scores = block.search(query_id, query, k)
        matches.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(matches))))


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    values, sizes = flatten_list_array(table["components"].combine_chunks())
    matrix = np.zeros((len(table), width), np.int64)
    matrix[sizes_to_group_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix
