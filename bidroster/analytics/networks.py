"""Graph analysis of co-bidding and outbidding between traders. `bids` must be valid and may contain duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.operators.bids import BID_KEY, get_trader_vehicle_pairs
from bidroster.operators.graph import symmetrize_edges, connected_components, page_rank
from bidroster.operators.joins import skew_safe_join, repartition_by_keys
from bidroster.operators.ordering import build_skewed_group_condition, add_lag_column
from bidroster.operators.overlap import find_overlapping_pairs, find_similar_pairs
from bidroster.storage.scratch import materialize

# Two traders are linked if their vehicle sets meet both the minimum overlap and the minimum Jaccard similarity.
MIN_SHARED_VEHICLES = 5
MIN_LINK_JACCARD = 0.25


def find_co_bidders(bids: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find all pairs of traders who bid on at least `min_shared` of the same vehicles."""
    return find_overlapping_pairs(
        materialize(get_trader_vehicle_pairs(pack_ids(bids))), min_shared
    )


def find_similar_accounts(
    bids: DataFrame, min_similarity: float = 0.5, min_vehicles: int = 5
) -> DataFrame:
    """Find account pairs that bid on nearly the same vehicles and may be one buyer holding several list entries."""
    return find_similar_pairs(
        materialize(get_trader_vehicle_pairs(pack_ids(bids))),
        min_similarity,
        min_vehicles,
    )


def find_bidding_rings(
    bids: DataFrame,
    min_shared: int = MIN_SHARED_VEHICLES,
    min_jaccard: float = MIN_LINK_JACCARD,
) -> DataFrame:
    """Return every linked trader with its ring, which is its connected component in the similarity graph."""
    members, pairs = _build_similarity_graph(
        materialize(get_trader_vehicle_pairs(pack_ids(bids))), min_shared, min_jaccard
    )
    representatives = members.filter(F.col("trader_id") == F.col("node"))
    edges = materialize(
        pairs.select(F.col("trader_a").alias("a"), F.col("trader_b").alias("b"))
    )

    multi_account_nodes = representatives.filter(F.col("accounts") > 1)
    neighbours = representatives.select(F.col("node").alias("neighbour"), "accounts")
    link_counts = (
        skew_safe_join(symmetrize_edges(edges), neighbours, "neighbour")
        .select("node", "accounts")
        .union(multi_account_nodes.select("node", F.col("accounts") - 1))
        .groupBy("node")
        .agg(F.sum("accounts").alias("link_count"))
    )
    components = connected_components(
        edges.union(multi_account_nodes.select("node", "trader_id"))
    )
    linked_traders = skew_safe_join(
        members, components.join(link_counts, "node"), "node"
    )
    ring_sizes = linked_traders.groupBy("component").agg(
        F.count("*").alias("ring_size")
    )
    return skew_safe_join(linked_traders, ring_sizes, "component").select(
        "trader_id", F.col("component").alias("ring_id"), "ring_size", "link_count"
    )


def find_closest_links(
    participations: DataFrame,
    min_shared: int = MIN_SHARED_VEHICLES,
    min_jaccard: float = MIN_LINK_JACCARD,
) -> DataFrame:
    """Return the Jaccard similarity and shared vehicle count of each linked trader's closest link.

    `participations` must already be materialized.
    """
    members, pairs = _build_similarity_graph(participations, min_shared, min_jaccard)
    return (
        pairs.select(
            F.explode(F.array("trader_a", "trader_b")).alias("trader_id"),
            "jaccard",
            "shared_vehicles",
        )
        .union(
            members.filter(F.col("accounts") > 1).select(
                "trader_id", F.lit(1.0), "size"
            )
        )
        .groupBy("trader_id")
        .agg(
            F.max(
                F.struct(F.col("jaccard").alias("closest_overlap"), "shared_vehicles")
            ).alias("link")
        )
        .select("trader_id", "link.*")
    )


def _build_similarity_graph(
    participations: DataFrame, min_shared: int, min_jaccard: float
) -> tuple[DataFrame, DataFrame]:
    """Return the traders grouped by identical vehicle set, and the linked pairs among the group representatives.

    Accounts with identical vehicle sets form a clique. Collapsing each clique to one representative makes an account
    farm as cheap to process as a single trader, instead of needing an edge for every pair.
    """
    members = materialize(_group_identical_accounts(participations, min_shared))
    representatives = members.filter(F.col("trader_id") == F.col("node"))
    return members, find_overlapping_pairs(
        participations, min_shared, min_jaccard, among=representatives
    )


def _group_identical_accounts(
    participations: DataFrame, min_vehicles: int
) -> DataFrame:
    """Group traders with identical vehicle sets, comparing the sets by size and a 120-bit fingerprint.

    Each trader gets its set `size`, its group's smallest trader ID (`node`) and its group's number of `accounts`.
    """
    digest = F.md5("vehicle_id")
    fingerprint_parts = (
        F.bit_xor(F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint"))
        for start in (1, 16)
    )
    fingerprints = unpack_ids(
        participations.groupBy("trader_id")
        .agg(
            F.struct(F.count("*").alias("size"), *fingerprint_parts).alias(
                "fingerprint"
            )
        )
        .filter(F.col("fingerprint.size") >= min_vehicles)
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("trader_id").alias("node"), F.count("*").alias("accounts")
    )
    return skew_safe_join(fingerprints, groups, "fingerprint").select(
        "trader_id", "fingerprint.size", "node", "accounts"
    )


def build_outbid_edges(bids: DataFrame, packed: bool = False) -> DataFrame:
    """Build edges whose `weight` counts how often another trader, `target`, bid on a vehicle directly after `source`.

    Duplicate bids sort next to each other and add no edge, so non-skewed vehicles need only one shuffle. Bids on skewed
    vehicles are deduplicated and then sorted across many tasks. If `packed` is true, both endpoints are packed IDs.
    """
    bids = bids.select(*BID_KEY)
    order_cols = ["bid_time", "trader_id"]
    is_skewed = build_skewed_group_condition(bids, ["vehicle_id"])
    skewed_bids = add_lag_column(
        bids.filter(is_skewed).distinct(),
        ["vehicle_id"],
        order_cols,
        "trader_id",
        "source",
    )
    non_skewed_bids = repartition_by_keys(
        pack_ids(bids.filter(~is_skewed)), "vehicle_id"
    ).withColumn("target", F.col("trader_id"))
    previous_bidder = F.lag("target").over(
        Window.partitionBy("vehicle_id").orderBy(*order_cols)
    )
    edges = (
        unpack_ids(non_skewed_bids, "trader_id")
        .select(previous_bidder.alias("source"), "target")
        .union(
            pack_ids(skewed_bids.select("source", "trader_id"), "source", "trader_id")
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return edges if packed else unpack_ids(edges, "source", "target")


def influence(bids: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each bidder's PageRank in the outbid graph, which rewards outbidding strong bidders over bid volume."""
    edges = materialize(build_outbid_edges(bids, packed=True))
    scores = page_rank(
        pack_ids(bids.select("trader_id")).toDF("node").distinct(), edges, iterations
    )
    outbid_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("outbid_count")
    )
    scores_with_counts = scores.join(outbid_counts, "node", "left").fillna(
        0, ["outbid_count"]
    )
    return unpack_ids(scores_with_counts.toDF("trader_id", "influence", "outbid_count"))
