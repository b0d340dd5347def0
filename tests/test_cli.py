"""Tests for the CLI, run in-process against the shared test SparkSession."""

import pytest

from bidroster.cli import main
from bidroster.cli.commands import STREAMING_JOBS
from bidroster.plans.catalog import PLANS
from bidroster.storage.batches import BatchTable
from bidroster.streaming.advice import DEAD_LETTERS_SCHEMA
from bidroster.streaming.runtime import StreamingJob
from tests.support import (
    T0,
    make_bid_line,
    format_trader_list,
    messages,
    create_raw_bids,
    rows,
    write_text_file,
    trader,
    make_trader_line,
    vehicle,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a command and returns its stdout, with bid and trader file paths in the environment."""
    # The last bid line is deliberately truncated to simulate a malformed record.
    bid_lines = [
        make_bid_line(T0, 1, 1),
        make_bid_line(T0, 1, 2),
        make_bid_line(T0, 2, 1),
        make_bid_line(T0, 2, 2)[:30],
    ]
    env = {
        "BIDS_BATCH": write_text_file(tmp_path / "bids.json", bid_lines),
        "TRADERS_BATCH": write_text_file(
            tmp_path / "traders.json",
            [make_trader_line(1, "Van"), make_trader_line(2, "Van")],
        ),
    }

    def run_command(*args):
        main([str(arg) for arg in args], env)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def in_history(history):
    return "--database", history.database, "--location", history.location


def test_advise_emits_ranked_traders(spark, run, in_history, tmp_path):
    message_rows = [(1, T0, 1, "Van"), (2, T0, 1, "Van"), (3, T0, 2, "Quad")]
    messages(spark, message_rows).write.parquet(str(tmp_path / "in"))

    def run_advise(sink_name, *options):
        folder_args = (
            "--source-folder",
            tmp_path / "in",
            "--sink-folder",
            tmp_path / sink_name,
        )
        checkpoint_args = "--checkpoint", tmp_path / f"{sink_name}-checkpoint"
        run(
            "advise",
            "--catch-up",
            "--start",
            "earliest",
            *in_history,
            *folder_args,
            *checkpoint_args,
            *options,
        )
        return rows(
            BatchTable(str(tmp_path / sink_name), "category_top_traders string").read(
                spark
            )
        )

    assert f"epoch second {T0}" in run("rank", 1, "--at", "2025-03-03", *in_history)
    assert (
        run_advise("each", "--dead-letters", tmp_path / "dead")
        == [(format_trader_list(1),)] * 2
    )
    assert rows(
        BatchTable(str(tmp_path / "dead"), DEAD_LETTERS_SCHEMA).read(spark), "reason"
    ) == [("never_ranked",)]
    assert run_advise("once", "--once") == [(format_trader_list(1),)]


@pytest.mark.parametrize("variant", [["--start", "earliest"], ["--once"]])
def test_restart_with_default_checkpoint_processes_messages_exactly_once(
    spark, run, in_history, tmp_path, capsys, variant
):
    folder_args = "--source-folder", tmp_path / "in", "--sink-folder", tmp_path / "out"
    run("rank", *in_history)
    for run_num in (1, 2):
        messages(spark, [(run_num, T0, run_num, "Van")]).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        # Each application has its own scratch directory, so the streaming checkpoint must not be stored there.
        spark.sparkContext.setCheckpointDir(str(tmp_path / f"scratch-{run_num}"))
        run("advise", "--catch-up", *variant, *in_history, *folder_args)
    with pytest.raises(SystemExit):
        run(
            "advise",
            "--catch-up",
            *variant,
            *in_history,
            *folder_args,
            "--checkpoint",
            tmp_path / "new",
        )

    assert "another checkpoint" in capsys.readouterr().err
    assert rows(BatchTable(str(tmp_path / "out"), "vehicle_id string").read(spark)) == [
        (vehicle(1),),
        (vehicle(2),),
    ]


def test_load_merge_and_update_commands_ingest_input_files(spark, run, tmp_path):
    assert "malformed" in run(
        "load-bids",
        "--valid",
        tmp_path / "valid",
        "--quarantine",
        tmp_path / "quarantine",
    )
    assert spark.read.parquet(str(tmp_path / "valid")).count() == 3
    for inserted_count in (3, 0):
        assert f"inserted {inserted_count}" in run(
            "merge-bids", "--store", tmp_path / "bids", "--delivered", "2025-03-04"
        )
    assert "2 traders are active" in run(
        "update-traders", "--store", tmp_path / "traders"
    )


def test_follow_ranking_streams_bids_from_folder(spark, run, tmp_path):
    create_raw_bids(spark, [(T0, 2, 1)]).write.parquet(str(tmp_path / "in"))
    run(
        "follow",
        "ranking",
        "--bid-folder",
        tmp_path / "in",
        "--store",
        tmp_path / "live",
        "--catch-up",
    )
    rankings_table = BatchTable(
        str(tmp_path / "live/tables/rankings"), "trader_id string, trader_rank int"
    )
    assert rows(rankings_table.read_last(spark)) == [(trader(2), 1)]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_every_streaming_job_can_be_configured_from_cli_options(
    run, in_history, monkeypatch, name
):
    started_jobs = []
    monkeypatch.setattr(
        StreamingJob, "catch_up", lambda job, spark: started_jobs.append(type(job))
    )
    run(
        "follow",
        name,
        "--kafka",
        "broker",
        "--bid-folder",
        "in",
        "--store",
        "out",
        "--catch-up",
        *in_history,
    )
    assert started_jobs == [STREAMING_JOBS[name]]


def test_missing_runs_are_backfilled(run, in_history, awkward_dir):
    date_range_args = "--first-run", "2025-03-10", "--last-run", "2025-03-11"
    assert "computed 3 missing runs" in run(
        "backfill", "--tables", awkward_dir, *date_range_args, *in_history
    )


def test_report_accepts_numeric_and_timestamp_parameters(
    spark, run, awkward_dir, tmp_path
):
    param_args = "--set", "list_size=2", "--set", "as_of=2025-03-03T01:00+01:00"
    run(
        "report",
        "top_traders_recency_weighted",
        "--tables",
        awkward_dir,
        "--output",
        tmp_path / "out",
        *param_args,
    )
    expected = rows(
        PLANS["top_traders_recency_weighted"](spark, awkward_dir, as_of=T0, list_size=2)
    )
    assert expected and rows(spark.read.parquet(str(tmp_path / "out"))) == expected


def test_every_plan_is_listed_with_its_description(run):
    lines = run("plans").splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(PLANS)
    assert all(line.endswith(".") for line in lines[1::2])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["rank", "--bids", " "], "blank settings: bids_path"),
        (["advise"], "blank settings: bootstrap_servers"),
        (
            ["advise", "--kafka", "broker", "--advice-topic", ""],
            "blank settings: topic",
        ),
        (["advise", "--kafka", "broker"], "holds no snapshot"),
        (
            [
                "backfill",
                "--tables",
                "x",
                "--first-run",
                "2025-03-04",
                "--last-run",
                "tomorrow",
            ],
            "invalid instant",
        ),
    ],
)
def test_misconfigured_job_exits_with_error_message(
    run, in_history, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments, *in_history)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err


def test_subsequent_compaction_reports_replaced_week_partition(spark, run, tmp_path):
    def deliver_and_compact(delivered_at):
        create_raw_bids(spark, [(T0, 1, 1)], delivered_at).write.parquet(
            str(tmp_path / str(delivered_at))
        )
        return run(
            "compact-bids",
            "--bid-folder",
            tmp_path / str(delivered_at),
            "--store",
            tmp_path / "store",
        )

    assert deliver_and_compact(T0) == ""
    assert [
        line.rpartition("/")[2] for line in deliver_and_compact(T0 + 1).splitlines()
    ] == ["week=2025-03-03"]


def test_subsequent_erasure_reports_files_still_containing_trader(
    spark, run, tmp_path, sample_dir
):
    def run_erasure(dir_name, condition):
        spark.read.parquet(f"{sample_dir}/traders.parquet").filter(
            condition
        ).write.parquet(str(tmp_path / dir_name))
        return run(
            "erase-traders",
            "--ids",
            tmp_path / dir_name,
            "--store",
            tmp_path / "store",
            "--tables",
            sample_dir,
        )

    assert "yours to delete" not in run_erasure("first", "trader_id LIKE 'a%'")
    assert run_erasure("second", "trader_id LIKE 'b%'").count("yours to delete") == 3
