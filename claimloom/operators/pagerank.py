"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999) with a guaranteed error bound."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from claimloom.operators.frames import union_all
from claimloom.operators.skew import SALT, HotKeys, join_parent, rows_per_task
from claimloom.sources.storage import checkpoint, materialize

MAX_STEPS = 300


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    hyperedges: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each ``node`` with its weighted in-degree as ``inflow`` and its PageRank ``score``. Scores sum to 1.

    ``edges`` has columns (source, target, units), where ``units`` is the weight. ``hyperedges`` has columns
    (crowd, node, sends, receives): within a ``crowd``, each sender has an implicit unit-weight edge to every
    receiver but itself. These pairs are never materialized; contributions are summed per hyperedge and
    joined to its receivers. A dangling node distributes its score evenly across all nodes.

    Every score converges to within a relative ``tolerance`` of the fixed point.
    """
    graph = _TransitionGraph(edges, hyperedges)
    state = materialize(graph.totals(nodes))
    is_dangling = col("outflow") == 0
    inflow = col("inflow")
    score = col("score")
    num_nodes, total_weight, num_dangling, dangling_inflow = state.agg(
        count("*"),
        F.sum(inflow),
        count_if(is_dangling),
        F.sum(when(is_dangling, inflow).otherwise(0)),
    ).first()
    if not total_weight:
        return state.select("node", "inflow", lit(1 / max(num_nodes, 1)).alias("score"))
    # Normalized weighted in-degree approximates a node's incoming contributions, so starting there saves iterations.
    teleport = (1 - damping) / num_nodes
    state = state.withColumn("score", teleport + damping * inflow / total_weight)
    dangling_mass = teleport * num_dangling + damping * dangling_inflow / total_weight
    not_converged = F.abs(score - col("previous")) > _convergence_threshold(
        score, teleport, damping, tolerance
    )
    has_outflow = ~is_dangling
    share = (score / col("outflow")).alias("share")
    base_score = teleport + damping * coalesce(F.sum("passed"), lit(0.0))
    state_aggs = [
        F.max("inflow").alias("inflow"),
        F.max("outflow").alias("outflow"),
        F.max(score).alias("previous"),
    ]
    metrics = [
        count_if(not_converged).alias("unsettled"),
        F.sum(when(is_dangling, score).otherwise(0.0)).alias("idle"),
    ]
    graph.links.persist()
    try:
        for _ in range(MAX_STEPS):
            shares = state.where(has_outflow).select("node", share)
            observation = Observation()
            state = checkpoint(
                union_all([state, *graph.passed_on(shares, num_nodes)])
                .groupBy("node")
                .agg(
                    *state_aggs,
                    (base_score + damping * dangling_mass / num_nodes).alias("score"),
                )
                .observe(observation, *metrics)
            )
            dangling_mass = observation.get["idle"]
            if not observation.get["unsettled"]:
                return state.select("node", "inflow", "score")
    finally:
        graph.links.unpersist()
    raise RuntimeError(f"PageRank did not converge in {MAX_STEPS} steps")


def _convergence_threshold(
    score: Column, teleport: float, damping: float, tolerance: float
) -> Column:
    """Return the per-node bound on the last iteration's change that keeps all scores within ``tolerance``.

    The remaining error is that change propagated through all later iterations. Propagating ``teleport`` yields
    the fixed point itself, so a change of some fraction of ``teleport`` leaves that fraction of each score as error.
    Propagating the scores never gives a node more than its score, nor all nodes combined more than damping ** n
    in iteration n, which sums to ``amplification`` times the score. Each term gets half of the tolerance.
    """
    amplification = math.log(teleport, damping) + 1 / (1 - damping)
    return tolerance / 2 * (teleport + score / (amplification * (1 + tolerance)))


class _TransitionGraph:
    """The static graph structure, partitioned once so that each iteration only shuffles scores."""

    def __init__(self, edges: DataFrame, hyperedges: DataFrame | None):
        self.edges = materialize(edges)
        self.crowds = None if hyperedges is None else materialize(hyperedges)
        self.hot = HotKeys.find(self.edges, "source")
        self.rows_per_task = rows_per_task(edges.sparkSession)
        num_partitions = min(
            self.edges.count() // self.rows_per_task + 1, self.hot.salts
        )
        self.key = ["source", SALT] if self.hot else ["source"]
        links = self.hot.scatter(self.edges) if self.hot else self.edges
        self.links = links.repartition(num_partitions, *self.key).sortWithinPartitions(
            self.key
        )

    def totals(self, nodes: DataFrame) -> DataFrame:
        """Return each node's weighted in-degree (``inflow``) and out-degree (``outflow``)."""
        parts = [
            nodes,
            self.edges.select(
                col("source").alias("node"), col("units").alias("outflow")
            ),
            self.edges.select(
                col("target").alias("node"), col("units").alias("inflow")
            ),
        ]
        if self.crowds is not None:
            sends = col("sends").cast("long")
            receives = col("receives").cast("long")
            sizes = self.crowds.groupBy("crowd").agg(
                F.sum(sends).alias("senders"), F.sum(receives).alias("receivers")
            )
            degrees = {
                "outflow": sends * (col("receivers") - receives),
                "inflow": receives * (col("senders") - sends),
            }
            parts.append(
                join_parent(self.crowds, sizes, "crowd")
                .withColumns(degrees)
                .select("node", *degrees)
            )
        sums = (F.sum(name).alias(name) for name in ("inflow", "outflow"))
        return union_all(parts).groupBy("node").agg(*sums).fillna(0)

    def passed_on(self, shares: DataFrame, num_nodes: int) -> list[DataFrame]:
        """Return (node, passed) contributions, given each node's score per unit of outgoing weight as ``share``."""
        source_shares = shares.toDF("source", "share")
        if num_nodes <= self.rows_per_task:
            edge_shares = self.links.join(broadcast(source_shares), "source")
        else:
            edge_shares = self.links.join(
                self.hot.replicate(source_shares) if self.hot else source_shares,
                self.key,
            )
        contributions = [
            edge_shares.selectExpr("target AS node", "units * share AS passed")
        ]
        if self.crowds is not None:
            senders = self.crowds.where("sends")
            if num_nodes <= self.rows_per_task:
                sender_shares = senders.join(broadcast(shares), "node")
            else:
                sender_shares = join_parent(senders, shares, "node")
            share_totals = materialize(
                sender_shares.groupBy("crowd").agg(F.sum("share").alias("passed"))
            )
            contributions.append(
                join_parent(
                    self.crowds.where("receives"), share_totals, "crowd"
                ).select("node", "passed")
            )
            contributions.append(
                sender_shares.where("receives").selectExpr("node", "-share AS passed")
            )
        return contributions
