"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from bidroster.functions.times import instant
from bidroster.jobs import backfill as scheduled_runs
from bidroster.jobs.bid_history import merge_bid_file
from bidroster.jobs.compaction import DeliveryStore
from bidroster.jobs.erasure import TraderStores
from bidroster.jobs.quarantine import quarantine_bids
from bidroster.jobs.ranking import RankingSettings, run_ranking
from bidroster.jobs.trader_dimension import TraderDimension
from bidroster.plans.catalog import PLANS, parameters
from bidroster.sources.json_lines import read_trader_file
from bidroster.sources.schemas import DELIVERED_BIDS_SCHEMA
from bidroster.sources.streams import FolderSource, KafkaTopic, Source
from bidroster.sources.tables import Tables
from bidroster.storage.bid_store import BidStore
from bidroster.storage.history import SnapshotHistory
from bidroster.storage.pieces import PieceStore
from bidroster.streaming.auctions import EarlyBidsJob, QuietAuctionsJob
from bidroster.streaming.bids import BidIngestJob, LiveRankingJob
from bidroster.streaming.invitations import CappedInvitationsJob
from bidroster.streaming.runtime import StreamingJob
from bidroster.streaming.service import AdviceSettings, build_advice_job
from bidroster.streaming.vehicles import VehicleArrivalsJob, VehicleRegistryJob
from bidroster.validation import require_non_blank

STREAMING_JOBS = {
    "registry": VehicleRegistryJob,
    "arrivals": VehicleArrivalsJob,
    "invitations": CappedInvitationsJob,
    "bids": BidIngestJob,
    "ranking": LiveRankingJob,
    "early-bids": EarlyBidsJob,
    "quiet-auctions": QuietAuctionsJob,
}


def rank(options: Namespace) -> None:
    """Rank traders from a bid file and a trader file, and append the ranked lists to the history."""
    settings = RankingSettings(
        options.bids,
        options.traders,
        options.list_size,
        _history(options),
        options.strict,
        options.max_turnover,
    )
    run_time = run_ranking(
        _create_session(options, settings.history), settings, options.at
    )
    print(f"stored the run of epoch second {run_time} in {settings.history.name}")


def advise(options: Namespace) -> None:
    """Respond to each vehicle announcement with the latest ranked list for its category."""
    settings_kwargs = {
        field.name: getattr(options, field.name)
        for field in fields(AdviceSettings)
        if field.name != "history"
    }
    settings = AdviceSettings(history=_history(options), **settings_kwargs)
    spark = _create_session(options, settings.history)
    _run_stream(spark, build_advice_job(spark, settings), options)


def follow(options: Namespace) -> None:
    """Keep a table up to date from the announcement stream, the bid stream, or both."""
    require_non_blank(store=options.store)
    job_class = STREAMING_JOBS[options.job]
    job_fields = {field.name for field in fields(job_class)}
    history = _history(options) if "history" in job_fields else None
    spark = _create_session(options, history)
    input_factories = {
        "messages": lambda: _build_announcement_source(options),
        "bids": lambda: FolderSource(options.bid_folder, DELIVERED_BIDS_SCHEMA),
        "traders": lambda: read_trader_file(spark, options.traders),
        "history": lambda: history,
    }
    paths = {
        "path": f"{options.store}/tables",
        "checkpoint": f"{options.store}/checkpoint",
    }
    _run_stream(
        spark,
        job_class(
            **paths,
            **{
                name: input_factories[name]()
                for name in job_fields & input_factories.keys()
            },
        ),
        options,
    )


def backfill(options: Namespace) -> None:
    """Backfill the 12-hourly runs missing from the history, each using the bids delivered by its run time."""
    history = _history(options)
    tables = Tables(_create_session(options, history), options.tables)
    n_backfilled = scheduled_runs.backfill(
        tables.bids,
        tables.traders,
        history,
        options.first_run,
        options.last_run,
        options.list_size,
    )
    print(f"computed {n_backfilled} missing runs for {history.name}")


def load_bids(options: Namespace) -> None:
    """Load the valid records of a bid file and quarantine the rest with their source lines and rejection reasons."""
    rejected_bids = quarantine_bids(
        _create_session(options), options.bids, options.valid, options.quarantine
    )
    rejected_bids.groupBy("reason").count().orderBy("reason").show(truncate=False)


def merge_bids(options: Namespace) -> None:
    """Insert the bids from a file that are not yet in the clean bid history."""
    inserted_bids = merge_bid_file(
        _create_session(options),
        BidStore(options.store),
        options.bids,
        options.delivered,
    )
    print(f"inserted {inserted_bids.count()} bids")


def update_traders(options: Namespace) -> None:
    """Upsert a full trader file into the trader table and deactivate traders missing from the file."""
    spark = _create_session(options)
    dimension = TraderDimension(options.store)
    dimension.apply(read_trader_file(spark, options.traders))
    print(f"{dimension.read(spark).filter('is_active').count()} traders are active")


def compact_bids(options: Namespace) -> None:
    """Add any new deliveries to a bid store, then compact all its deliveries into weekly segments."""
    store = DeliveryStore(_create_session(options), options.store)
    if options.bid_folder is not None:
        store.add(
            store.spark.read.schema(DELIVERED_BIDS_SCHEMA).parquet(options.bid_folder)
        )
    store.compact()
    _clean_up_store(store)


def erase_traders(options: Namespace) -> None:
    """Erase traders from the stored bids, trader records and ranking history."""
    stores = TraderStores(_create_session(options), options.store)
    if options.tables is not None and not stores.pieces():
        tables = Tables(stores.spark, options.tables)
        stores.fill(tables.bids, tables.traders, tables.snapshots)
    erasure_report = stores.erase(stores.spark.read.parquet(options.ids))
    erasure_report.groupBy("store_name").sum("n_before", "n_after").orderBy(
        "store_name"
    ).show()
    _clean_up_store(stores)


def report(options: Namespace) -> None:
    """Run a plan over a folder of tables, and show its result or write it as Parquet."""
    plan = PLANS[options.plan]
    settings = dict(_parse_plan_setting(plan, assignment) for assignment in options.set)
    result = plan(_create_session(options), options.tables, **settings)
    if options.output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(options.output)


def plans(options: Namespace) -> None:
    """List the plans that `report` can run, with their parameters."""
    for name, plan in PLANS.items():
        print(
            f"{name}({', '.join(parameters(plan))})\n    {inspect.getdoc(plan).splitlines()[0]}"
        )


def _parse_plan_setting(
    plan: Callable[..., DataFrame], assignment: str
) -> tuple[str, bool | float | int]:
    """Parse 'name=value' into a name and a typed value. Epoch-second parameters also accept an ISO timestamp."""
    name, _, raw_value = assignment.partition("=")
    param_types = parameters(plan)
    if name not in param_types:
        raise ValueError(
            f"{plan.__name__} has no parameter {name!r}, only {list(param_types)}"
        )
    if param_types[name] is bool:
        if raw_value not in ("true", "false"):
            raise ValueError(f"{name} must be true or false")
        return name, raw_value == "true"
    is_timestamp = param_types[name] is int and "-" in raw_value[1:]
    return name, instant(raw_value) if is_timestamp else param_types[name](raw_value)


def _clean_up_store(store: PieceStore) -> None:
    for path in store.remove_replaced():
        print(f"no longer in use, and yours to delete: {path}")


def _build_announcement_source(options: Namespace) -> Source:
    if options.source_folder is None:
        return KafkaTopic(options.kafka, options.vehicle_topic, from_latest=False)
    return FolderSource(options.source_folder)


def _run_stream(spark: SparkSession, job: StreamingJob, options: Namespace) -> None:
    if options.catch_up:
        job.catch_up(spark)
    else:
        job.start(spark, processingTime=options.every or "0 seconds").awaitTermination()


def _history(options: Namespace) -> SnapshotHistory:
    return SnapshotHistory(options.database, options.table, options.location)


def _create_session(
    options: Namespace, history: SnapshotHistory | None = None
) -> SparkSession:
    """Create the SparkSession. A history with no location needs the Hive metastore for other applications to find it."""
    builder = SparkSession.builder.appName(f"bidroster {options.name}")
    if options.master:
        builder = builder.master(options.master)
    needs_metastore = history is not None and history.location is None
    return builder.config(
        "spark.sql.catalogImplementation", "hive" if needs_metastore else "in-memory"
    ).getOrCreate()
