"""The options of each command. Those that differ between deployments can also come from environment variables."""

from argparse import ArgumentParser
from collections.abc import Callable, Mapping

from bidroster.cli import commands
from bidroster.functions.times import instant
from bidroster.operators.ranking import LIST_SIZE
from bidroster.plans.catalog import PLANS
from bidroster.storage.history import SnapshotHistory
from bidroster.streaming.service import ADVICE_TOPIC, VEHICLE_TOPIC

# The environment variable that stands in for each option.
OPTION_ENV_VARS = {
    "--master": "SPARK_MASTER",
    "--bids": "BIDS_BATCH",
    "--traders": "TRADERS_BATCH",
    "--kafka": "KAFKA_BOOTSTRAP_SERVERS",
    "--vehicle-topic": "TOPIC_VEHICLE_AUCTION",
    "--advice-topic": "TOPIC_TRADERS_ADVICE",
    "--checkpoint": "TRADERS_ADVICE_CHECKPOINT_DIR",
}

_BID_FILE_HELP = "JSON-lines bid file or folder"
_TRADER_FILE_HELP = "JSON-lines trader file or folder"
_STARTING_OFFSETS_HELP = "where a first start begins: by default at the latest, but --once and --retry read a folder whole"


def build_parser(environment: Mapping[str, str]) -> ArgumentParser:
    """A parser whose result names the function to run as `command`."""
    parser = ArgumentParser(
        prog="bidroster", description="Whom to invite to each vehicle auction."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")

    def setting(
        target: ArgumentParser, flag: str, text: str, default: str | None = None
    ) -> None:
        variable = OPTION_ENV_VARS[flag]
        target.add_argument(
            flag,
            default=environment.get(variable, default),
            help=f"{text} (or ${variable})",
        )

    def command(
        function: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        added = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        setting(added, "--master", "Spark master, where spark-submit does not set it")
        for add_options in option_groups:
            add_options(added)
        return added

    rank = command(commands.rank, _add_list_size, _add_history)
    setting(rank, "--bids", _BID_FILE_HELP)
    setting(rank, "--traders", _TRADER_FILE_HELP)
    rank.add_argument(
        "--at",
        type=instant,
        help="UTC time of the run, by default now; give it to make retries safe",
    )
    rank.add_argument(
        "--strict",
        action="store_true",
        help="fail on a ten-character timestamp that is no integer",
    )
    rank.add_argument(
        "--max-turnover",
        type=float,
        help="do not publish if a greater share of the places would go",
    )

    advise = command(commands.advise, _add_history, _add_streaming)
    setting(advise, "--kafka", "Kafka brokers")
    setting(advise, "--vehicle-topic", "topic to read", VEHICLE_TOPIC)
    setting(advise, "--advice-topic", "topic to write", ADVICE_TOPIC)
    setting(
        advise,
        "--checkpoint",
        "folder for the job's progress; by default it follows from the other settings",
    )
    advise.add_argument(
        "--sink-folder", help="write the advice to this folder instead of Kafka"
    )
    advise.add_argument(
        "--start", choices=("latest", "earliest"), help=_STARTING_OFFSETS_HELP
    )
    variant = advise.add_mutually_exclusive_group()
    variant.add_argument(
        "--dead-letters", help="folder for the messages that get no advice"
    )
    variant.add_argument(
        "--once", action="store_true", help="answer each vehicle and category only once"
    )
    variant.add_argument(
        "--retry",
        action="store_true",
        help="hold a message without a list for up to three days",
    )

    follow = command(commands.follow, _add_history, _add_streaming)
    follow.add_argument(
        "job", choices=commands.STREAMING_JOBS, help="which table to keep up to date"
    )
    setting(follow, "--kafka", "Kafka brokers")
    setting(follow, "--vehicle-topic", "topic to read", VEHICLE_TOPIC)
    setting(follow, "--traders", _TRADER_FILE_HELP)
    follow.add_argument(
        "--bid-folder", help="folder in which Parquet files of bid deliveries arrive"
    )
    follow.add_argument(
        "--store", required=True, help="folder for the job's tables and its checkpoint"
    )

    backfill = command(commands.backfill, _add_list_size, _add_tables, _add_history)
    backfill.add_argument(
        "--first-run", type=instant, required=True, help="UTC time of the first run"
    )
    backfill.add_argument(
        "--last-run", type=instant, required=True, help="UTC time of the last run"
    )

    load = command(commands.load_bids)
    setting(load, "--bids", _BID_FILE_HELP)
    load.add_argument("--valid", required=True, help="new folder for the valid records")
    load.add_argument(
        "--quarantine", required=True, help="new folder for the rejected records"
    )

    merge = command(commands.merge_bids)
    setting(merge, "--bids", _BID_FILE_HELP)
    merge.add_argument(
        "--delivered",
        type=instant,
        required=True,
        help="UTC time at which the file arrived",
    )
    merge.add_argument("--store", required=True, help="folder of the clean bid history")

    update = command(commands.update_traders)
    setting(update, "--traders", _TRADER_FILE_HELP)
    update.add_argument("--store", required=True, help="folder of the trader table")

    compact = command(commands.compact_bids)
    compact.add_argument(
        "--bid-folder", help="Parquet files of whole bid deliveries to add first"
    )
    compact.add_argument(
        "--store",
        required=True,
        help="folder of the deliveries and the compacted weeks",
    )

    erase = command(commands.erase_traders)
    erase.add_argument(
        "--ids",
        required=True,
        help="Parquet table with the trader_id of everyone to erase",
    )
    erase.add_argument("--store", required=True, help="folder of the three stores")
    erase.add_argument(
        "--tables",
        help="folder of tables to copy into the stores if they are empty; it stays as it is",
    )

    report = command(commands.report, _add_tables)
    report.add_argument(
        "plan",
        choices=PLANS,
        metavar="plan",
        help="one of those that the command `plans` lists",
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )
    report.add_argument("--output", help="new folder for the result")

    command(commands.plans)
    return parser


def _add_list_size(target: ArgumentParser) -> None:
    target.add_argument(
        "list_size", nargs="?", type=int, default=LIST_SIZE, help="traders per list"
    )


def _add_tables(target: ArgumentParser) -> None:
    target.add_argument(
        "--tables",
        required=True,
        help="folder that holds bids.parquet, traders.parquet and the rest",
    )


def _add_history(target: ArgumentParser) -> None:
    target.add_argument(
        "--database",
        default=SnapshotHistory.database,
        help="database of the snapshot history",
    )
    target.add_argument(
        "--table", default=SnapshotHistory.table, help="table of the snapshot history"
    )
    target.add_argument(
        "--location",
        help="keep the history in this folder instead of the Hive metastore",
    )


def _add_streaming(target: ArgumentParser) -> None:
    target.add_argument(
        "--source-folder",
        help="read Parquet files of messages from this folder instead of Kafka",
    )
    pace = target.add_mutually_exclusive_group()
    pace.add_argument(
        "--every", help="time between batches, such as '5 minutes'; by default none"
    )
    pace.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )
