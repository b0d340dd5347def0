"""Allocate each auction's invitation slots to the top-ranked traders who are under their daily limit.

Auctions with the same category and day are interchangeable, so their slots form one pool and pools are matched to
traders. In each round, pools offer their free slots to the next traders in rank order, and each trader accepts offers
up to its limit. Acceptances are final, and rejected slots carry over to the next round. A pool never skips a trader
with remaining capacity, so any skipped trader has reached its daily limit.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.times import utc_date
from bidroster.operators.joins import skew_safe_join, repartition_by_keys
from bidroster.operators.ordering import add_row_number
from bidroster.operators.ranking import LIST_SIZE
from bidroster.storage.scratch import IterationCheckpointer, cached, materialize
from bidroster.validation import require_positive

_POOL = ["invite_day", "category"]
_ALLOWANCE = ["invite_day", "trader"]
_CANDIDATE = [*_POOL, "lots", "block", "trader", "trader_rank", "holds"]
_RANKS_PER_BLOCK = 256
_LOTS_PER_STRIP = 64
# More traders reach their limit with each round, so the lookahead per free slot grows by this factor every round.
_LOOKAHEAD_GROWTH = 2
_LEAST_LOOKAHEAD = 32


def allocate_invitations(
    auctions: DataFrame,
    ranking: DataFrame,
    places: int = LIST_SIZE,
    daily_limit: int = 5,
) -> DataFrame:
    """Return one row per invitation. `ranking` must hold each candidate's `trader_rank` per category, without gaps."""
    require_positive(places=places, daily_limit=daily_limit)
    dated_auctions = auctions.filter(F.isnotnull("category")).select(
        utc_date("opened_second").alias("invite_day"), "category", "vehicle_id"
    )
    lots = add_row_number(dated_auctions, _POOL, ["vehicle_id"], "lot")
    pools = lots.groupBy(*_POOL).agg(F.count("*").alias("lots"))
    # The matching rounds shuffle numeric surrogate keys instead of trader IDs.
    ranking = materialize(ranking.select("category", "trader_id", "trader_rank"))
    trader_keys = materialize(
        ranking.select("trader_id")
        .distinct()
        .withColumn("trader", F.monotonically_increasing_id())
    )
    keyed_ranking = (
        ranking.join(trader_keys, "trader_id")
        .drop("trader_id")
        .withColumn("block", _rank_block("trader_rank"))
    )
    allocations = _with_prefix_sum_by_rank(
        _run_matching_rounds(pools, materialize(keyed_ranking), places, daily_limit),
        "accepted",
    )
    return _assign_slots_round_robin(
        skew_safe_join(allocations, pack_ids(trader_keys), "trader"), lots
    )


def _assign_slots_round_robin(allocations: DataFrame, lots: DataFrame) -> DataFrame:
    """Assign allocated slots to each pool's auctions in round-robin order.

    No trader has more slots than the pool has auctions, so there are no duplicate invitations. A trader's slots map to
    consecutive lots, so lots are joined in buckets (`strip`) and individual invitations are never shuffled.
    """

    def lot_bucket(lot: Column) -> Column:
        return F.floor((lot - 1) / _LOTS_PER_STRIP)

    sorted_vehicle_ids = F.sort_array(F.collect_list(F.struct("lot", "vehicle_id")))[
        "vehicle_id"
    ]
    buckets = lots.groupBy(*_POOL, lot_bucket(F.col("lot")).alias("strip")).agg(
        sorted_vehicle_ids.alias("vehicles")
    )
    positions = F.sequence("before", F.col("before") + F.col("accepted") - 1)
    bucket_ids = F.array_distinct(
        F.transform(
            positions, lambda position: lot_bucket(position % F.col("lots") + 1)
        )
    )
    vehicle_id = F.get(
        "vehicles", ((F.col("lot") - 1) % _LOTS_PER_STRIP).cast("int")
    ).alias("vehicle_id")
    return (
        unpack_ids(
            allocations.withColumn("strip", F.explode(bucket_ids)).join(
                buckets, [*_POOL, "strip"]
            )
        )
        .withColumn("position", F.explode(positions))
        .withColumn("lot", F.col("position") % F.col("lots") + 1)
        .filter(lot_bucket(F.col("lot")) == F.col("strip"))
        .select(vehicle_id, "trader_id", "category", "invite_day", "trader_rank")
    )


def _run_matching_rounds(
    pools: DataFrame, ranking: DataFrame, places: int, daily_limit: int
) -> DataFrame:
    """Run all matching rounds and return the offers with at least one `accepted` slot.

    Between rounds, each pool tracks its `free` slots, the `next_rank` to resume from and the slots that trader already
    holds (`next_holds`). Each round therefore processes only a range of each unfilled pool's ranking.
    """
    ranking_lengths = ranking.groupBy("category").agg(
        F.max("trader_rank").alias("length")
    )
    initial_state = {
        "free": places * F.col("lots"),
        "next_rank": F.lit(1),
        "next_holds": F.lit(0),
    }
    checkpointer = IterationCheckpointer()
    unfilled_pools = checkpointer.advance(
        pools.join(ranking_lengths, "category").withColumns(initial_state)
    )
    traders_needed = F.ceil(F.col("free") / F.least("lots", F.lit(daily_limit)))
    allocations = None
    for round_index in count():
        lookahead = F.greatest(traders_needed, F.lit(_LEAST_LOOKAHEAD)) * float(
            _LOOKAHEAD_GROWTH**round_index
        )
        active_pools = unfilled_pools.withColumn(
            "last_rank",
            F.least(F.col("next_rank") + lookahead, "length").cast("bigint"),
        )
        with cached(
            _with_remaining_capacity(
                _candidates(active_pools, ranking), allocations, daily_limit
            )
        ) as candidates:
            offer_results = materialize(_accept_offers(_make_offers(candidates)))
        allocations = (
            offer_results if allocations is None else allocations.union(offer_results)
        )
        unfilled_pools = checkpointer.advance(
            _get_unfilled_pools(active_pools, offer_results)
        )
        if unfilled_pools.isEmpty():
            return allocations.filter(F.col("accepted") > 0)


def _candidates(pools: DataFrame, ranking: DataFrame) -> DataFrame:
    """Join each pool to its traders ranked `next_rank` to `last_rank`, adding the slots each already `holds` in it."""
    pool_blocks = pools.withColumn(
        "block",
        F.explode(F.sequence(_rank_block("next_rank"), _rank_block("last_rank"))),
    )
    return (
        repartition_by_keys(pool_blocks, "category", "block")
        .join(ranking.hint("merge"), ["category", "block"])
        .filter(F.col("trader_rank").between(F.col("next_rank"), F.col("last_rank")))
        .withColumn(
            "holds",
            F.when(
                F.col("trader_rank") == F.col("next_rank"), F.col("next_holds")
            ).otherwise(0),
        )
    )


def _with_remaining_capacity(
    candidates: DataFrame, allocations: DataFrame | None, daily_limit: int
) -> DataFrame:
    """Add the remaining daily `capacity` and the slots a candidate can take in this pool (`room`), if it has any."""
    if allocations is None:
        candidates = candidates.withColumn("capacity", F.lit(daily_limit))
    else:
        remaining_capacity = allocations.groupBy(*_ALLOWANCE).agg(
            (daily_limit - F.sum("accepted")).alias("capacity")
        )
        candidates = candidates.join(remaining_capacity, _ALLOWANCE, "left").fillna(
            daily_limit, ["capacity"]
        )
    max_slots = F.least("capacity", F.col("lots") - F.col("holds"))
    return candidates.filter(max_slots > 0).select(
        *_CANDIDATE, "free", "capacity", max_slots.alias("room")
    )


def _make_offers(candidates: DataFrame) -> DataFrame:
    """Offer each candidate as many slots as it can take, in rank order, until the pool is exhausted."""
    offer = F.least("room", F.col("free") - F.col("before"))
    return (
        _with_prefix_sum_by_rank(candidates, "room")
        .withColumn("offer", offer)
        .filter(F.col("offer") > 0)
    )


def _accept_offers(offers: DataFrame) -> DataFrame:
    """Add the number of `accepted` slots. Small pools take priority, as they would otherwise need many small rounds."""
    earlier_offers = _exclusive_prefix_sum(
        "offer", Window.partitionBy(*_ALLOWANCE).orderBy("lots", "category")
    )
    accepted = F.greatest(
        F.least("offer", F.col("capacity") - earlier_offers), F.lit(0)
    ).alias("accepted")
    return offers.select(*_CANDIDATE, "offer", accepted)


def _get_unfilled_pools(pools: DataFrame, offer_results: DataFrame) -> DataFrame:
    """Return the pools that still have free slots and candidates after a round, with the rank to resume from."""
    progress = offer_results.groupBy(*_POOL).agg(
        F.sum("offer").alias("offered"),
        F.sum("accepted").alias("filled"),
        F.max("trader_rank").alias("last_asked"),
        F.max_by(F.col("holds") + F.col("accepted"), "trader_rank").alias("last_holds"),
    )
    # The last trader may have received only a partial offer, so resume from it unless the rank range was exhausted.
    is_range_exhausted = F.col("offered") < F.col("free")
    return (
        pools.join(progress, _POOL, "left")
        .fillna(0, ["offered", "filled"])
        .select(
            *_POOL,
            "lots",
            "length",
            (F.col("free") - F.col("filled")).alias("free"),
            F.when(is_range_exhausted, F.col("last_rank") + 1)
            .otherwise(F.col("last_asked"))
            .alias("next_rank"),
            F.when(is_range_exhausted, 0)
            .otherwise(F.col("last_holds"))
            .alias("next_holds"),
        )
        .filter((F.col("free") > 0) & (F.col("next_rank") <= F.col("length")))
    )


def _with_prefix_sum_by_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each pool, in rank order.

    The sum is computed across rank blocks first and then within each block, so no task holds an entire pool.
    """
    block_offsets = (
        df.groupBy(*_POOL, "block")
        .agg(F.sum(value_col).alias("total"))
        .select(
            *_POOL,
            "block",
            _exclusive_prefix_sum(
                "total", Window.partitionBy(*_POOL).orderBy("block")
            ).alias("offset"),
        )
    )
    sum_in_block = _exclusive_prefix_sum(
        value_col, Window.partitionBy(*_POOL, "block").orderBy("trader_rank")
    )
    return df.join(block_offsets, [*_POOL, "block"]).withColumn(
        "before", F.col("offset") + sum_in_block
    )


def _exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _rank_block(rank_col: str) -> Column:
    return F.floor((F.col(rank_col) - 1) / _RANKS_PER_BLOCK)
