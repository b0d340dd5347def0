"""Iterative graph algorithms.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import IterationCheckpointer, cached, materialize

ENDS = ("node", "neighbour")

_LANE = ["sender", "lane"]
_EDGES_PER_LANE = 250_000
_UNHASHED_ITERATIONS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge (`a`, `b`) in both directions as (`node`, `neighbour`), keeping the other columns."""
    directions = (
        F.struct(F.col(source_col).alias("node"), F.col(target_col).alias("neighbour"))
        for source_col, target_col in ("ab", "ba")
    )
    return edges.select("*", F.inline(F.array(*directions))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node id in its `component`.

    Each iteration contracts every node into the member of its neighbourhood with the smallest hash. The hash is reseeded
    each time, so the graph shrinks by a constant factor regardless of topology (Bögeholz, Brand and Todor, 2020). The
    first iterations use the smallest id instead, which converges faster on the typical small, dense components.
    """
    contractions = []
    checkpointer = IterationCheckpointer()
    for iteration in count():
        symmetric_edges = symmetrize_edges(edges)
        use_hash = F.lit(iteration >= _UNHASHED_ITERATIONS)
        sort_keys = [
            F.struct(
                F.when(use_hash, F.xxhash64(F.lit(iteration), endpoint)),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ENDS
        ]
        representatives = materialize(
            symmetric_edges.groupBy("node").agg(
                F.min(F.least(*sort_keys))["id"].alias("leader")
            )
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = _replace(edges, endpoint, representatives)
        remaining_edges = (
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
        )
        edges = checkpointer.advance(remaining_edges.distinct())
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = checkpointer.advance(_replace(representatives, "leader", labels))
    components = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_safe_join(labels, components, "leader").drop("leader")


def _replace(df: DataFrame, node_col: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its representative (`leader`), leaving unmatched nodes unchanged."""
    mapping = representatives.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    mapped = skew_safe_join(df, mapping, node_col, "left")
    return mapped.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s PageRank `score` with a fixed number of iterations over edges `source`, `target`, `weight`.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes, so the scores always sum to 1.

    The edges are partitioned once and reused across iterations. A hub's edges are salted into several buckets (`lane`),
    and its score is replicated to each. Only the latest iteration's checkpoint is retained.
    """
    n_salt_buckets = F.ceil(F.count("*") / _EDGES_PER_LANE).cast("int").alias("lanes")
    out_edge_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"), n_salt_buckets
    )
    # Assign 8-byte surrogate ids so that the iterations do not shuffle the original node ids.
    indexed_nodes = materialize(
        nodes.join(out_edge_stats, "node", "left").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    n_nodes = max(indexed_nodes.count(), 1)

    scores = indexed_nodes.select("number", "lanes", F.lit(1 / n_nodes).alias("score"))
    checkpointer = IterationCheckpointer()
    with cached(
        _normalize_edge_weights(edges, indexed_nodes)
        .repartition(*_LANE)
        .sortWithinPartitions(*_LANE)
    ) as transitions:
        for _ in range(iterations):
            salted_scores = scores.select(
                F.col("number").alias("sender"), exploded_salt, "score"
            )
            contributions = transitions.join(salted_scores, _LANE).select(
                "number", "lanes", damping * F.col("share") * F.col("score")
            )
            non_dangling_mass = scores.agg(
                F.sum(F.when(F.isnotnull("lanes"), F.col("score")).otherwise(0.0))
            ).scalar()
            teleport_scores = scores.withColumn(
                "score", (1 - damping * non_dangling_mass) / n_nodes
            )
            partial_scores = teleport_scores.union(contributions)
            scores = checkpointer.advance(
                partial_scores.groupBy("number", "lanes").agg(
                    F.sum("score").alias("score")
                )
            )
    return indexed_nodes.join(scores, "number").select("node", "score")


def _normalize_edge_weights(edges: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    """Return each edge's `sender`, salt (`lane`) and normalised weight (`share`), and its target's `number` and `lanes`."""
    source_nodes = indexed_nodes.withColumnsRenamed(
        {"node": "source", "number": "sender"}
    )
    salt = F.pmod(F.hash("target"), "lanes").alias("lane")
    normalised_weight = (F.col("weight") / F.col("total")).alias("share")
    salted_edges = skew_safe_join(edges, source_nodes, "source").select(
        "sender", salt, normalised_weight, F.col("target").alias("node")
    )
    return skew_safe_join(salted_edges, indexed_nodes, "node").select(
        *_LANE, "share", "number", "lanes"
    )
