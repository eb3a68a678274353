"""Connected components of a graph with 64-bit integer node ids.

Edges always point from a node to a smaller `parent`. Each task contracts its local edges into stars. Between passes,
Spark hooks each node's parents onto the smallest one and shortcuts to grandparents (pointer jumping), until the graph
is a star forest. Edges are partitioned by leaf node, so a huge component never has to fit in a single partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.llm.batches import task
from tallyhouse.operators.skew import join_lookup
from tallyhouse.session import durable, measured

EDGES_PER_TASK = 500_000
EDGE_SCHEMA = "node bigint, parent bigint"


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (node, parent) edges, return (node, root) for non-root nodes. A component's root is its smallest node."""
    while True:
        edges, n_edges = measured(edges, count("*"))
        partitioned = edges.distinct().repartition(
            n_edges // edges_per_task + 1, "node"
        )
        edges = durable(
            partitioned.mapInArrow(
                task(_contract_edge_batches, 2 * edges_per_task), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _hook_and_shortcut(edges)


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of indices in place. On entry and exit, `labels` maps each index to its component's smallest."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its component's root. `nodes` must be sorted."""
    leaves = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch({"node": nodes[leaves], "parent": nodes[labels[leaves]]})


def _contract_edge_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract_edges(buffer: list[np.ndarray]) -> pa.RecordBatch:
        nodes, node_indices = np.unique(np.hstack(buffer), return_inverse=True)
        labels = np.arange(len(nodes))
        union_components(labels, *node_indices.reshape(2, -1))
        return build_star_edges(nodes, labels)

    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in buffer) >= limit:
            yield contract_edges(buffer)
            buffer = []
    if buffer:
        yield contract_edges(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has degree 1."""
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("parent", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").count() == 0


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    grandparents = min_parents.toDF("smallest", "grandparent")
    targets = join_lookup(min_parents, grandparents, ["smallest"], "left")
    source = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    return edges.join(targets, "node").select(
        source.alias("node"), coalesce("grandparent", "smallest").alias("parent")
    )
