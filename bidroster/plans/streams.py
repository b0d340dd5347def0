"""Plans that replay the stored messages and bids through the streaming jobs and return their output tables.

Input is replayed in chunks. The job stops after each chunk and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from bidroster.plans.replay import (
    split_bids_by_delivery,
    create_empty_source,
    split_messages_by_arrival,
    replay,
    scratch_history,
)
from bidroster.sources.schemas import DELIVERED_BIDS_SCHEMA
from bidroster.sources.tables import Tables
from bidroster.storage.scratch import create_scratch_folder
from bidroster.streaming.auctions import EarlyBidsJob, QuietAuctionsJob
from bidroster.streaming.bids import BidIngestJob, LiveRankingJob
from bidroster.streaming.invitations import CappedInvitationsJob
from bidroster.streaming.vehicles import VehicleArrivalsJob, VehicleRegistryJob


def vehicle_registry_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each vehicle."""
    job = VehicleRegistryJob(messages=create_empty_source(spark), **_folders(spark))
    replay(
        spark,
        job,
        {job.messages: split_messages_by_arrival(Tables(spark, data_dir).messages)},
    )
    return job.registry.read(spark)


def vehicle_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct vehicles per category in one-hour windows that slide every 15 minutes."""
    job = VehicleArrivalsJob(messages=create_empty_source(spark), **_folders(spark))
    replay(
        spark,
        job,
        {job.messages: split_messages_by_arrival(Tables(spark, data_dir).messages)},
    )
    return job.counts.read(spark)


def invitation_daily_cap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invitations granted under a cap of five per trader per day."""
    tables = Tables(spark, data_dir)
    with scratch_history(spark, tables.snapshots) as history:
        job = CappedInvitationsJob(
            messages=create_empty_source(spark), history=history, **_folders(spark)
        )
        replay(spark, job, {job.messages: split_messages_by_arrival(tables.messages)})
    return job.granted.read(spark)


def bids_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated bids that were delivered within two days of being placed."""
    job = BidIngestJob(
        bids=create_empty_source(spark, DELIVERED_BIDS_SCHEMA), **_folders(spark)
    )
    replay(spark, job, {job.bids: split_bids_by_delivery(Tables(spark, data_dir).bids)})
    return job.clean.read(spark)


def top_traders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking published after the last micro-batch of bids."""
    tables = Tables(spark, data_dir)
    job = LiveRankingJob(
        bids=create_empty_source(spark, DELIVERED_BIDS_SCHEMA),
        traders=tables.traders,
        **_folders(spark),
    )
    replay(spark, job, {job.bids: split_bids_by_delivery(tables.bids)})
    return job.rankings.read_last(spark)


def early_bids_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle message to the bids placed on that vehicle within the following hour."""
    tables = Tables(spark, data_dir)
    job = EarlyBidsJob(
        messages=create_empty_source(spark),
        bids=create_empty_source(spark, DELIVERED_BIDS_SCHEMA),
        **_folders(spark),
    )
    replay(
        spark,
        job,
        {
            job.messages: split_messages_by_arrival(tables.messages),
            job.bids: split_bids_by_delivery(tables.bids),
        },
    )
    return job.matches.read(spark)


def quiet_auction_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts still active after the replay for auctions with no bids in their first six hours."""
    tables = Tables(spark, data_dir)
    job = QuietAuctionsJob(
        messages=create_empty_source(spark),
        bids=create_empty_source(spark, DELIVERED_BIDS_SCHEMA),
        **_folders(spark),
    )
    replay(
        spark,
        job,
        {
            job.messages: split_messages_by_arrival(tables.messages),
            job.bids: split_bids_by_delivery(tables.bids),
        },
    )
    return job.alerts(spark)


def _folders(spark: SparkSession) -> dict[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return {"path": f"{scratch_dir}/tables", "checkpoint": f"{scratch_dir}/checkpoint"}
