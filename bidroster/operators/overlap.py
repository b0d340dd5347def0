"""Exact set-similarity join that finds traders with many shared vehicles without enumerating all bidder pairs.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Bayardo, Ma and Srikant, 2007). Two traders sharing c vehicles
still share one after up to c - 1 hot vehicles are pruned from the smaller set, and the c required by a minimum
similarity grows with the set size. Vehicles that every trader bids on therefore generate no candidate pairs.
Pruned vehicles are looked up only for candidates that can still meet the threshold.

Each trader receives the other bidders on its vehicles as arrays of numeric IDs and counts them within a single task.
The many pairs that co-occur once or twice by chance are filtered out there and are never shuffled as rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.operators.joins import skew_safe_join, repartition_by_keys
from bidroster.operators.ordering import top_n_per_group
from bidroster.storage.scratch import materialize, materialize_with_metrics

_TILE_WIDTH = 512
# A vehicle is hot if its bidder count exceeds this fraction of a tile. Below that, counting is cheaper than a lookup.
_BUSY_SHARE = 1 / 8
# Prevents floating-point error in a product such as 0.1 * 30 from pushing its ceiling to the next integer.
_JUST_UNDER_ONE = 1 - 1e-12


def find_overlapping_pairs(
    entries: DataFrame,
    min_shared: int,
    min_jaccard: float = 0.0,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return `trader_a` < `trader_b`, `shared_vehicles` and `jaccard` for all pairs that meet both thresholds.

    `entries` contains distinct (`trader_id`, `vehicle_id`) pairs. It is scanned three times, so materialize it first.
    `among` restricts the traders to compare and gives each one's vehicle count as `size`; it defaults to all traders.
    IDs in either input may be packed; IDs in the result are unpacked.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; with 1 the result is every pair of bidders of every vehicle"
        )
    entries = pack_ids(entries)
    sizes_df = _count_vehicles_per_trader(entries) if among is None else pack_ids(among)
    traders_df, max_pruned = _index_traders(
        sizes_df.filter(F.col("size") >= min_shared), min_shared, min_jaccard
    )
    indexed_df = skew_safe_join(
        skew_safe_join(entries, traders_df, "trader_id"),
        _index_vehicles(entries),
        "vehicle_id",
    )
    postings = materialize(indexed_df.drop("trader_id", "vehicle_id"))
    min_overlap = _min_required_overlap(min_shared, min_jaccard)
    pruned_df = _select_pruned_vehicles(postings, min_overlap, max_pruned)

    candidates_df = _candidates(postings, pruned_df, min_jaccard).filter(
        F.col("shared") + F.col("unchecked") >= min_overlap
    )
    pairs_df = _verify_candidates(
        materialize(candidates_df), pruned_df, postings, min_overlap
    )
    for side in ("a", "b"):
        lookup_df = traders_df.select("trader", "trader_id", "size").toDF(
            side, f"id_{side}", f"size_{side}"
        )
        pairs_df = skew_safe_join(pairs_df, lookup_df, side)
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return unpack_ids(pairs_df.filter(jaccard >= min_jaccard), "id_a", "id_b").select(
        F.least("id_a", "id_b").alias("trader_a"),
        F.greatest("id_a", "id_b").alias("trader_b"),
        F.col("shared").alias("shared_vehicles"),
        jaccard.alias("jaccard"),
    )


def find_similar_pairs(
    entries: DataFrame, min_similarity: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Return overlapping pairs among traders with at least `min_size` vehicles, with their Jaccard `similarity`."""
    pairs_df = find_overlapping_pairs(
        entries,
        2,
        min_similarity,
        among=_count_vehicles_per_trader(entries).filter(F.col("size") >= min_size),
    )
    return pairs_df.select("trader_a", "trader_b", F.col("jaccard").alias("similarity"))


def _count_vehicles_per_trader(entries: DataFrame) -> DataFrame:
    return entries.groupBy("trader_id").agg(F.count("*").alias("size"))


def _min_required_overlap(min_shared: int, min_jaccard: float) -> Column:
    """Return the minimum number of vehicles a trader of a given `size` must share with an equal or larger trader."""
    min_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)
    return F.greatest(
        F.lit(min_shared), F.ceil(F.col("size") * min_overlap_ratio * _JUST_UNDER_ONE)
    )


def _is_hot_vehicle() -> Column:
    return F.col("bidders") > _TILE_WIDTH * _BUSY_SHARE


def _index_traders(
    sizes_df: DataFrame, min_shared: int, min_jaccard: float
) -> tuple[DataFrame, int]:
    """Return traders with numeric IDs in ascending size order, and the maximum number of vehicles to prune per trader."""
    indexed_df = sizes_df.orderBy("size", "trader_id").select(
        "trader_id", "size", F.monotonically_increasing_id().alias("trader")
    )
    traders_df, metrics = materialize_with_metrics(
        indexed_df, most=F.max(_min_required_overlap(min_shared, min_jaccard)) - 1
    )
    return traders_df, metrics["most"] or 1


def _index_vehicles(entries: DataFrame) -> DataFrame:
    """Return vehicles with multiple `bidders`, each with a numeric ID."""
    multi_bidder_df = (
        entries.groupBy("vehicle_id")
        .agg(F.count("*").alias("bidders"))
        .filter(F.col("bidders") > 1)
    )
    return materialize(
        multi_bidder_df.withColumn("vehicle", F.monotonically_increasing_id())
    )


def _select_pruned_vehicles(
    postings: DataFrame, min_overlap: Column, max_pruned: int
) -> DataFrame:
    """Select up to `min_overlap` - 1 hot vehicles to prune for each `trader`, highest bidder count first."""
    order_cols = [F.desc("bidders"), F.desc("vehicle")]
    ranked_df = top_n_per_group(
        postings.filter(_is_hot_vehicle()), ["trader"], order_cols, max_pruned, "place"
    )
    return materialize(
        ranked_df.filter(F.col("place") < min_overlap).select("trader", "vehicle")
    )


def _candidates(postings: DataFrame, aside: DataFrame, min_jaccard: float) -> DataFrame:
    """Generate candidate pairs of a trader `a`, with its `size`, and an equal or larger trader `b`.

    `shared` counts the common vehicles in the unpruned prefix of `a`. Any other common vehicle is among those
    pruned from `a`, which are listed in `aside` and counted in `unchecked`.
    """
    # Split vehicles with many bidders into tiles to keep the posting lists short and build them in parallel.
    num_tiles = F.ceil(F.col("bidders") / _TILE_WIDTH).cast("int")
    hashed_tile = F.pmod(F.hash("trader"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        return repartition_by_keys(
            df.select("vehicle", tile.alias("tile"), "trader", "size"),
            "vehicle",
            "tile",
        )

    def is_candidate(other: Column) -> Column:
        return (other["trader"] > F.col("trader")) & (
            F.col("size") / other["size"] >= min_jaccard
        )

    unpruned_hot_df = postings.filter(_is_hot_vehicle()).join(
        aside, ["trader", "vehicle"], "left_anti"
    )
    grouped_postings = partition_by_tile(postings, hashed_tile).groupBy(
        "vehicle", "tile"
    )
    co_bidders_df = (
        partition_by_tile(
            postings.filter(~_is_hot_vehicle()).unionByName(unpruned_hot_df), all_tiles
        )
        .join(
            grouped_postings.agg(
                F.collect_list(F.struct("trader", "size")).alias("others")
            ).hint("merge"),
            ["vehicle", "tile"],
        )
        .select(
            "trader",
            "size",
            F.filter("others", is_candidate)["trader"].alias("partners"),
        )
        .filter(F.size("partners") > 0)
    )
    # Aggregate on the smaller trader of each pair, so the most active traders receive the fewest candidates.
    return (
        repartition_by_keys(co_bidders_df, "trader")
        .join(
            aside.groupBy("trader").agg(F.count("*").alias("unchecked")),
            "trader",
            "left",
        )
        .fillna(0, ["unchecked"])
        .withColumn("b", F.explode("partners"))
        .groupBy(F.col("trader").alias("a"), "size", "unchecked", "b")
        .agg(F.count("*").alias("shared"))
    )


def _verify_candidates(
    candidates_df: DataFrame, aside: DataFrame, postings: DataFrame, min_overlap: Column
) -> DataFrame:
    """Return candidates with at least `min_overlap` common vehicles, with the exact count in `shared`."""
    meets_threshold = F.col("shared") >= min_overlap
    hot_postings_df = postings.filter(_is_hot_vehicle()).select(
        F.col("trader").alias("b"), "vehicle", F.lit(True).alias("is_held")
    )
    probe_df = skew_safe_join(
        candidates_df.filter("unchecked > 0"),
        aside.withColumnRenamed("trader", "a"),
        "a",
    )
    return (
        skew_safe_join(probe_df, hot_postings_df, ["b", "vehicle"], "left")
        .filter(F.col("is_held") | meets_threshold)
        .groupBy("a", "size", "b")
        .agg((F.max("shared") + F.count("is_held")).alias("shared"))
        .unionByName(candidates_df.filter("unchecked = 0").drop("unchecked"))
        .filter(meets_threshold)
        .drop("size")
    )
