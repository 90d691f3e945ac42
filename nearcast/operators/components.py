"""Connected components by random contraction.

In each iteration every node merges into the neighbour (or itself) with the smallest hash, which
removes a constant fraction of the nodes regardless of graph topology (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). An iteration is one aggregation and two joins, so
it never collects a whole component or adjacency list in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcast.scratch import materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = 500_000
) -> DataFrame:
    """Add `component`, the smallest connected `node`, and `component_size`, counted in rows of `nodes`.

    `edges` has the bigint columns `a` and `b`. Contraction runs until at most `max_local_edges`
    remain (a few megabytes). A single task then labels these, saving about a dozen more iterations.
    """
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while edges.count() > max_local_edges:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )

    labels = _label_components_locally(edges)
    for leaders in reversed(leader_mappings):
        labels = materialize(_replace_with_leaders(leaders, "leader", labels))

    labelled = materialize(
        _replace_with_leaders(
            nodes.withColumn("_label", F.col("node")), "_label", labels
        )
    )
    components = labelled.groupBy("_label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labelled.join(components, "_label").drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") < F.col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str):
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def hook_and_compress(batches):
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "leader": nodes[root]})

    return edges.coalesce(1).mapInArrow(hook_and_compress, "node bigint, leader bigint")
