"""Join announced vehicles to the traders listed for their category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.operators.joins import skew_safe_join
from bidroster.operators.snapshots import (
    RUN_TIMESTAMP_COL,
    explode_ranked_lists,
    run_epoch_seconds,
    join_run_as_of,
)


def build_advice_message() -> Column:
    """Build the JSON payload sent to subscribers. The `vehicle_id` key is omitted when null."""
    return F.to_json(
        F.struct("vehicle_id", "category_top_traders"), {"ignoreNullFields": "true"}
    ).alias("value")


def _select_advice_columns(matched_df: DataFrame) -> DataFrame:
    return matched_df.select(
        "message_id",
        "vehicle_id",
        "category",
        "category_top_traders",
        run_epoch_seconds(),
    )


def advise(vehicles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Inner join parsed messages to the snapshot on exact category, returning one row per match."""
    return _select_advice_columns(vehicles.join(snapshot, "category"))


def advise_as_of(vehicles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Like `advise`, but use the latest snapshot as of the time each message was sent."""
    return _select_advice_columns(
        join_run_as_of(vehicles, snapshots).join(
            snapshots, [RUN_TIMESTAMP_COL, "category"]
        )
    )


def get_unmatched_messages(
    vehicles: DataFrame, snapshot: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the parsed messages that `advise` drops, each with a `reason`. `snapshots` is the full history."""
    ranked_categories = snapshots.select(
        "category", F.lit(True).alias("was_ranked")
    ).distinct()
    reason = (
        F.when(~F.col("is_object"), "not_object")
        .when(F.isnull("category"), "no_category")
        .when(F.col("was_ranked"), "not_in_latest")
        .otherwise("never_ranked")
    )
    unmatched_df = vehicles.join(snapshot, "category", "left_anti")
    return skew_safe_join(unmatched_df, ranked_categories, "category", "left").select(
        *vehicles.columns, reason.alias("reason")
    )


def invitations(auctions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per auction and trader listed for its category at opening time, with the trader's `list_rank`."""
    invitations_df = skew_safe_join(
        join_run_as_of(auctions, snapshots),
        explode_ranked_lists(snapshots),
        [RUN_TIMESTAMP_COL, "category"],
    )
    return invitations_df.select(*auctions.columns, "trader_id", "list_rank")
