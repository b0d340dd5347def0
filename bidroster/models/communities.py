"""Detect sub-markets: communities of traders who compete for the same vehicles.

The algorithm maximises modularity directly on the bipartite trader-vehicle graph (Barber, 2007), so it never generates
trader pairs. Every trader starts in a singleton community. Vehicles and then traders are reassigned to the community in
which their neighbour count most exceeds its expected value, and communities that share more edges than expected are
merged. This repeats while modularity improves. The number of communities is unbounded.

The edges are partitioned once by trader and once by vehicle, and both layouts are reused across iterations. Each
reassignment step shuffles one row per edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.operators.bids import get_trader_vehicle_pairs
from bidroster.operators.graph import symmetrize_edges
from bidroster.operators.joins import skew_safe_join, repartition_by_keys
from bidroster.storage.scratch import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_metrics,
    pinned,
)

# A trader or vehicle with more edges than this is a hub. Its edges and neighbour counts are spread over several tasks.
_ENTRIES_PER_LANE = 250_000

# Neighbour counts per node and community: one DataFrame for non-hub nodes, partitioned by node, and one for hubs.
NeighbourCounts = tuple[DataFrame, DataFrame]


def find_communities(bids: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return one row per bidder with its `community_id`, `community_size`, `n_vehicles` and `loyalty`.

    The community id is the smallest member id. Loyalty is the share of the trader's vehicles that belong to its own
    community. Once no merge would improve modularity, the search stops at the first iteration that improves it by less
    than `tolerance`.
    """
    hashed_pairs = get_trader_vehicle_pairs(
        pack_ids(bids.withColumn("vehicle_id", F.xxhash64("vehicle_id")))
    )
    edges, metrics = materialize_with_metrics(hashed_pairs, n=F.count("*"))
    # Ties go to the larger numeric id. Assigning those ids in hash order avoids bias towards any kind of trader id.
    trader_index = _with_numeric_ids(
        unpack_ids(_compute_degrees(edges, "trader_id")).orderBy(
            F.xxhash64("trader_id")
        ),
        "trader",
    )
    for side, nodes in (
        ("trader", trader_index),
        (
            "vehicle",
            _with_numeric_ids(_compute_degrees(edges, "vehicle_id"), "vehicle"),
        ),
    ):
        nodes = pack_ids(nodes).withColumnRenamed("degree", f"{side}_degree")
        edges = skew_safe_join(edges, nodes, f"{side}_id").drop(f"{side}_id")
    edges = materialize(edges)
    singletons = trader_index.select(
        "trader", "degree", F.col("trader").alias("community")
    )
    with (
        pinned(_salt_and_partition(edges, "trader", "vehicle")) as edges_by_trader,
        pinned(_salt_and_partition(edges, "vehicle", "trader")) as edges_by_vehicle,
    ):
        assignments = _optimise_communities(
            edges_by_trader,
            edges_by_vehicle,
            singletons,
            max(metrics["n"], 1),
            tolerance,
        )

    members = trader_index.drop("degree").join(assignments, "trader")
    communities = members.groupBy("community").agg(
        F.min("trader_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_safe_join(members, communities, "community").select(
        "trader_id",
        "community_id",
        "community_size",
        F.col("degree").alias("n_vehicles"),
        (F.col("inside") / F.col("degree")).alias("loyalty"),
    )


def _compute_degrees(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(key).agg(F.count("*").alias("degree"))


def _with_numeric_ids(nodes: DataFrame, id_col: str) -> DataFrame:
    """Add monotonically increasing ids, which compress far better than the original ids or their hashes."""
    return materialize(nodes.withColumn(id_col, F.monotonically_increasing_id()))


def _salt_bucket_count(degree_col: str) -> Column:
    return F.ceil(F.col(degree_col) / _ENTRIES_PER_LANE)


def _salt_and_partition(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Partition and sort the edges for joins on `source_col` and the salt (`lane`), keeping the target's `degree`."""
    salt = F.pmod(F.hash(target_col), _salt_bucket_count(f"{source_col}_degree")).alias(
        "lane"
    )
    salted_edges = edges.select(
        source_col, salt, target_col, F.col(f"{target_col}_degree").alias("degree")
    )
    return repartition_by_keys(salted_edges, source_col, "lane").sortWithinPartitions(
        source_col, "lane"
    )


def _optimise_communities(
    edges_by_trader: DataFrame,
    edges_by_vehicle: DataFrame,
    assignments: DataFrame,
    n_edges: int,
    tolerance: float,
) -> DataFrame:
    """Alternate reassignment and merge steps, starting from `assignments`, and return the best trader assignments."""
    (
        vehicle_checkpointer,
        volume_checkpointer,
        merge_checkpointer,
        candidate_checkpointer,
        best_checkpointer,
    ) = (IterationCheckpointer() for _ in range(5))
    best_assignments = assignments
    best_modularity = -1.0
    while True:
        neighbour_counts = _count_neighbours_by_community(
            edges_by_trader,
            assignments,
            volume_checkpointer.advance(_compute_community_volumes(assignments)),
            "trader",
            "vehicle",
        )
        vehicles = vehicle_checkpointer.advance(
            _assign_best_communities(neighbour_counts, "vehicle", n_edges).drop(
                "excess", "inside"
            )
        )
        vehicle_volumes = volume_checkpointer.advance(
            _compute_community_volumes(vehicles)
        )
        neighbour_counts = _count_neighbours_by_community(
            edges_by_vehicle, vehicles, vehicle_volumes, "vehicle", "trader"
        )
        with cached(neighbour_counts[0]):
            traders = candidate_checkpointer.advance(
                _assign_best_communities(neighbour_counts, "trader", n_edges)
            )
            modularity = (traders.agg(F.sum("excess")).first()[0] or 0) / n_edges
            if modularity <= best_modularity + 0.5 / n_edges**2:
                return best_assignments
            merges = _find_community_merges(
                neighbour_counts, traders, vehicle_volumes, n_edges
            )
        if modularity < best_modularity + tolerance and merges.isEmpty():
            return traders
        best_assignments, best_modularity, best_checkpointer, candidate_checkpointer = (
            traders,
            modularity,
            candidate_checkpointer,
            best_checkpointer,
        )
        merged = skew_safe_join(
            traders.drop("excess", "inside"), merges, "community", "left"
        )
        assignments = merge_checkpointer.advance(
            merged.withColumn("community", F.coalesce("into", "community")).drop("into")
        )


def _compute_community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(
        F.sum("degree").cast("double").alias("volume")
    )


def _count_neighbours_by_community(
    edges: DataFrame,
    source_assignments: DataFrame,
    volumes: DataFrame,
    source_col: str,
    target_col: str,
) -> NeighbourCounts:
    """Count each target node's neighbours per `community`, keeping the node's `degree` and the community's `volume`."""
    exploded_salt = F.explode(
        F.sequence(F.lit(0), _salt_bucket_count("degree") - 1)
    ).alias("lane")
    neighbours = skew_safe_join(
        source_assignments.select(source_col, exploded_salt, "community"),
        volumes,
        "community",
    )
    labelled_edges = edges.join(neighbours, [source_col, "lane"]).select(
        target_col, "degree", "community", "volume"
    )
    is_hub = F.col("degree") > _ENTRIES_PER_LANE
    non_hub_edges = repartition_by_keys(labelled_edges.filter(~is_hub), target_col)
    hub_edges = labelled_edges.filter(is_hub)
    return (
        non_hub_edges.groupBy(*labelled_edges.columns).count(),
        hub_edges.groupBy(*labelled_edges.columns).count(),
    )


def _assign_best_communities(
    neighbour_counts: NeighbourCounts, node_col: str, n_edges: int
) -> DataFrame:
    """Assign each node to the `community` with the largest `excess` of actual over expected neighbours.

    The result also has the node's `degree` and its neighbour count in that community (`inside`).
    """
    excess = F.col("count") - F.col("degree") * F.col("volume") / n_edges
    candidate = F.struct(
        excess.alias("excess"), "community", F.col("count").alias("inside"), "degree"
    )
    non_hubs, hubs = (
        counts.groupBy(node_col).agg(F.max(candidate).alias("best"))
        for counts in neighbour_counts
    )
    return non_hubs.union(hubs).select(node_col, "best.*")


def _find_community_merges(
    neighbour_counts: NeighbourCounts,
    traders: DataFrame,
    vehicle_volumes: DataFrame,
    n_edges: int,
) -> DataFrame:
    """Return each `community` to merge and its target (`into`), using the neighbour counts that assigned `traders`.

    A community merges into the partner with the highest modularity gain, provided that the partner is larger and does
    not have a merge target of its own.
    """
    (non_hub_counts, hub_counts), trader_communities = neighbour_counts, traders.select(
        "trader", F.col("community").alias("home")
    )
    pairs = (
        non_hub_counts.join(trader_communities, "trader")
        .unionByName(skew_safe_join(hub_counts, trader_communities, "trader"))
        .filter("home != community")
        .groupBy(
            F.least("home", "community").alias("a"),
            F.greatest("home", "community").alias("b"),
        )
        .agg(F.sum("count").alias("count"))
    )
    trader_volumes = _compute_community_volumes(traders).withColumnRenamed(
        "volume", "demand"
    )
    volumes = trader_volumes.join(vehicle_volumes, "community", "full").fillna(
        0.0, ["demand", "volume"]
    )
    for endpoint in "ab":
        pairs = skew_safe_join(
            pairs,
            volumes.toDF(endpoint, f"{endpoint}_demand", f"{endpoint}_supply"),
            endpoint,
        )

    expected_count = F.expr("a_demand * b_supply + b_demand * a_supply") / n_edges
    size_key_a, size_key_b = (
        F.struct(
            F.expr(f"{endpoint}_demand + {endpoint}_supply AS volume"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in "ab"
    )
    positive_gain_pairs = pairs.filter(F.col("count") > expected_count).select(
        "a",
        "b",
        (F.col("count") - expected_count).alias("gain"),
        F.greatest(size_key_a, size_key_b)["id"].alias("larger"),
    )
    candidate = F.struct(
        "gain", "neighbour", (F.col("neighbour") == F.col("larger")).alias("is_larger")
    )
    best_partners = (
        symmetrize_edges(positive_gain_pairs)
        .groupBy("node")
        .agg(F.max(candidate).alias("best"))
    )
    proposed_merges = materialize(
        best_partners.filter("best.is_larger")
        .select("node", "best.neighbour")
        .toDF("community", "into")
    )
    return skew_safe_join(
        proposed_merges,
        proposed_merges.select(F.col("community").alias("into")),
        "into",
        "left_anti",
    )
