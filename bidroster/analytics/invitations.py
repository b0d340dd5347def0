"""Reports on the outcomes of invitations generated from past snapshots.

Whether a trader was invited depends only on the auction's run and category. These reports therefore aggregate by run
and category before joining the ranked lists, instead of exploding every auction into its twenty invitations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.aggregates import sum_if
from bidroster.functions.times import DAY, utc_date
from bidroster.operators.advice import invitations
from bidroster.operators.bids import BID_KEY, get_trader_vehicle_pairs
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ranking import LIST_SIZE, rank_top_traders
from bidroster.operators.snapshots import (
    RUN_TIMESTAMP_COL,
    explode_ranked_lists,
    join_run_as_of,
)
from bidroster.operators.vehicles import parse_vehicles
from bidroster.storage.scratch import materialize

RESPONSE_WINDOW = 3 * DAY
_LIST_KEYS = [RUN_TIMESTAMP_COL, "category"]
_LIST_ENTRY_KEYS = [*_LIST_KEYS, "trader_id"]


def find_responses(
    bids: DataFrame, auctions: DataFrame, response_window: int = RESPONSE_WINDOW
) -> DataFrame:
    """Return the first bid's `delay` for each auction and trader who bid within `response_window` of its opening."""
    delay = F.col("bid_time") - F.col("opened_second")
    return (
        skew_safe_join(bids, auctions, "vehicle_id")
        .filter(delay.between(0, response_window))
        .groupBy(*auctions.columns, "trader_id")
        .agg(F.min(delay).alias("delay"))
    )


def filter_listed_trader_bids(bids: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated bids of traders on any list, the only bids that can be responses to an invitation.

    If the snapshot history is small enough to broadcast, Spark filters out other traders' bids before deduplicating.
    """
    listed_traders = explode_ranked_lists(snapshots).select("trader_id").distinct()
    return skew_safe_join(
        bids.select(*BID_KEY).distinct(), listed_traders, "trader_id", "left_semi"
    )


def compute_conversion(
    auctions: DataFrame, snapshots: DataFrame, bids: DataFrame
) -> DataFrame:
    """Compute acceptance rate and mean response delay by category and list rank. `bids` may contain duplicates."""
    auctions_with_run = materialize(
        join_run_as_of(auctions, snapshots).select(
            "vehicle_id", "opened_second", *_LIST_KEYS
        )
    )
    invitation_counts = auctions_with_run.groupBy(*_LIST_KEYS).agg(
        F.count("*").alias("invited")
    )
    response_totals = (
        find_responses(filter_listed_trader_bids(bids, snapshots), auctions_with_run)
        .groupBy(*_LIST_ENTRY_KEYS)
        .agg(F.count("*").alias("accepted"), F.sum("delay").alias("delay"))
    )
    return (
        explode_ranked_lists(snapshots)
        .join(response_totals, _LIST_ENTRY_KEYS, "left")
        .fillna(0, ["accepted"])
        .join(invitation_counts, _LIST_KEYS)
        .groupBy("category", "list_rank")
        .agg(
            F.sum("invited").alias("n_invited"),
            F.sum("accepted").alias("n_accepted"),
            (F.sum("accepted") / F.sum("invited")).alias("acceptance_rate"),
            F.try_divide(F.sum("delay"), F.sum("accepted")).alias("mean_delay_seconds"),
        )
    )


def find_overlooked_traders(
    auctions: DataFrame,
    snapshots: DataFrame,
    bids: DataFrame,
    list_size: int = LIST_SIZE,
) -> DataFrame:
    """Return the traders per category who most often bid without an invitation. `bids` may contain duplicates."""
    auctions_with_run = join_run_as_of(
        auctions.filter(F.isnotnull("category")), snapshots, how="left"
    )
    n_uninvited = sum_if(F.isnull("list_rank"), F.col("count"))
    scores = (
        skew_safe_join(get_trader_vehicle_pairs(bids), auctions_with_run, "vehicle_id")
        .groupBy(*_LIST_ENTRY_KEYS)
        .count()
        .join(explode_ranked_lists(snapshots), _LIST_ENTRY_KEYS, "left")
        .groupBy("category", "trader_id")
        .agg(F.sum("count").alias("n_auctions"), n_uninvited.alias("n_uninvited"))
    )
    return rank_top_traders(
        scores.filter(F.col("n_uninvited") > 0), list_size, by=("n_uninvited",)
    )


def count_daily_invitations(auctions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count invitations and their distinct categories per trader and day."""
    grouped_auctions = join_run_as_of(auctions, snapshots).groupBy(
        *_LIST_KEYS, utc_date("opened_second").alias("invite_day")
    )
    return (
        grouped_auctions.count()
        .join(explode_ranked_lists(snapshots), _LIST_KEYS)
        .groupBy("trader_id", "invite_day")
        .agg(
            F.sum("count").alias("n_invitations"),
            F.count_distinct("category").alias("n_categories"),
        )
    )


def compute_invitation_corrections(
    messages: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the 'invite' and 'withdraw' actions needed for vehicles whose category was corrected.

    The correction is the latest message with a non-null category, joined to the list in effect when it was sent.
    Traders on both that list and the original one need no `action` and are omitted.
    """
    message = F.struct("sent_at", "message_id", "category")
    corrected_vehicles = (
        parse_vehicles(messages)
        .filter(F.isnotnull("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(
            F.min(message).alias("first"),
            F.max(F.when(F.isnotnull("category"), message)).alias("last"),
        )
        .filter(~F.col("first.category").eqNullSafe(F.col("last.category")))
    )
    action_messages = corrected_vehicles.select(
        "vehicle_id",
        F.col("first.category").alias("announced_category"),
        F.col("last.category").alias("corrected_category"),
        F.explode(
            F.create_map(F.lit("withdraw"), "first", F.lit("invite"), "last")
        ).alias("action", "message"),
    )
    return (
        invitations(
            action_messages.select("*", "message.sent_at", "message.category"),
            snapshots,
        )
        .groupBy("vehicle_id", "announced_category", "corrected_category", "trader_id")
        .agg(
            (F.count("*") == 1).alias("on_one_list"), F.first("action").alias("action")
        )
        .filter("on_one_list")
        .drop("on_one_list")
    )
