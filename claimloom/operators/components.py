"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020. Each iteration merges every
node into its first neighbour in a new pseudo-random order. This removes a constant fraction of the nodes
regardless of topology, so even a long chain takes a logarithmic number of iterations on a shrinking graph.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from claimloom.operators.skew import join_parent, rows_per_task
from claimloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected (left, right) edges with a representative node as its ``component``."""
    edges = materialize(edges.where(col("left") != col("right")))
    leader_mappings: list[DataFrame] = []
    while edges.count() > rows_per_task(edges.sparkSession):
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    labels = materialize(_label_in_single_task(edges))
    for leaders in reversed(leader_mappings):
        joined = join_parent(
            leaders, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
        )

    min_key = least(build_sort_key("left"), build_sort_key("right"))
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), min_key.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in ("left", "right"):
        relabeled = join_parent(
            relabeled, leaders.toDF(endpoint, "leader"), endpoint, keys_of=edges
        )
        relabeled = relabeled.drop(endpoint).withColumnRenamed("leader", endpoint)
    normalized = relabeled.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return normalized.where(col("left") != col("right")).distinct()


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Run union-find on a graph known to fit in one task, where further contraction would only add overhead."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            dtype = batch["left"].type
            for left, right in zip(
                batch["left"].to_pylist(), batch["right"].to_pylist()
            ):
                parent[find_root(left)] = find_root(right)
        if nodes := list(parent):
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, dtype),
                    "component": pa.array(map(find_root, nodes), dtype),
                }
            )

    node_type = edges.schema["left"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, component {node_type}"
    )
