"""Build the advice job from deployment settings such as topic names and folder paths."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from bidroster.sources.streams import FolderSource, KafkaTopic, Sink, Source
from bidroster.storage.batches import BatchTable
from bidroster.storage.history import SnapshotHistory
from bidroster.streaming.advice import (
    ADVICE_SCHEMA,
    DEAD_LETTERS_SCHEMA,
    DEDUPLICATED_ADVICE_SCHEMA,
    AdviceJob,
    DeduplicatedAdviceJob,
)
from bidroster.streaming.retries import RetryingAdviceJob
from bidroster.streaming.runtime import StreamingJob

# Kafka topics on which the marketplace publishes vehicle announcements and consumes advice.
VEHICLE_TOPIC = "vehicle.auction"
ADVICE_TOPIC = "vehicle.auction.traders.advice"


@dataclass(frozen=True, kw_only=True)
class AdviceSettings:
    """Source and sink settings for the advice job. A folder, if set, replaces the corresponding Kafka topic.

    `dead_letters`, `once` and `retry` select a job variant and are mutually exclusive. `start` is the starting offset
    for the first run, 'latest' or 'earliest'. It defaults to 'latest', except that `once` and `retry` default to
    'earliest' for a folder source.
    """

    history: SnapshotHistory = SnapshotHistory()
    kafka: str | None = None
    vehicle_topic: str = VEHICLE_TOPIC
    advice_topic: str = ADVICE_TOPIC
    source_folder: str | None = None
    sink_folder: str | None = None
    checkpoint: str | None = None
    start: str | None = None
    dead_letters: str | None = None
    once: bool = False
    retry: bool = False

    def __post_init__(self) -> None:
        if self.start not in (None, "latest", "earliest"):
            raise ValueError("start must be latest or earliest")
        if self.once + self.retry + (self.dead_letters is not None) > 1:
            raise ValueError("dead_letters, once and retry exclude each other")

    @property
    def source(self) -> Source:
        """The streaming source of vehicle announcements."""
        if self.source_folder is None:
            return KafkaTopic(
                self.kafka, self.vehicle_topic, from_latest=self.start != "earliest"
            )
        starting_offset = self.start or (
            "earliest" if self.once or self.retry else "latest"
        )
        return FolderSource(self.source_folder, from_latest=starting_offset == "latest")

    @property
    def sink(self) -> Sink:
        """The sink that advice is written to."""
        if self.sink_folder is None:
            return KafkaTopic(self.kafka, self.advice_topic)
        return BatchTable(
            self.sink_folder, DEDUPLICATED_ADVICE_SCHEMA if self.once else ADVICE_SCHEMA
        )


def build_advice_job(spark: SparkSession, settings: AdviceSettings) -> StreamingJob:
    """Build the job variant selected by `settings`, ready to start or resume."""
    job_kwargs = {
        "messages": settings.source,
        "sink": settings.sink,
        "history": settings.history,
    }
    job_kwargs["checkpoint"] = (
        _get_default_checkpoint_path(spark, settings)
        if settings.checkpoint is None
        else settings.checkpoint
    )
    if settings.once:
        return DeduplicatedAdviceJob(**job_kwargs)
    if settings.retry:
        return RetryingAdviceJob(**job_kwargs)
    dead_letters = (
        None
        if settings.dead_letters is None
        else BatchTable(settings.dead_letters, DEAD_LETTERS_SCHEMA)
    )
    return AdviceJob(**job_kwargs, dead_letters=dead_letters)


def _get_default_checkpoint_path(spark: SparkSession, settings: AdviceSettings) -> str:
    """Derive the checkpoint path from configuration alone, so that it is stable across restarts."""
    if settings.sink_folder is not None:
        return f"{settings.sink_folder}/_checkpoint"
    parent_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or settings.history.location
    )
    if not parent_dir:
        raise ValueError(
            "name a checkpoint, or give the history a location, or set spark.checkpoint.dir"
        )
    return f"{parent_dir.rstrip('/')}/traders-advice"
