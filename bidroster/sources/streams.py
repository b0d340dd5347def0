"""Streaming sources and sinks: Kafka topics and their file-based substitutes."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.sources import schemas
from bidroster.storage import files
from bidroster.validation import require_non_blank

_KAFKA_PARTITION_BITS = 16
# By default Spark ignores files over a week older than the newest one, which can skip moved or restored files.
UNLIMITED_FILE_AGE = "3650000d"


class Source(Protocol):
    """An input of a streaming job."""

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the streaming DataFrame for the job whose checkpoint location is `checkpoint`."""


class Sink(Protocol):
    """An output to which a streaming job appends its micro-batches."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch. The same batch may be written again after a crash."""


@dataclass(frozen=True)
class FolderSource:
    """A streaming source that reads Parquet files as they arrive in a directory.

    With `from_latest`, files that exist when the job first starts are skipped; this is only supported for jobs with one
    source and no state store. If `max_bytes_per_batch` is None, each micro-batch reads all pending files.
    """

    path: str
    schema: str = schemas.MESSAGES_SCHEMA
    from_latest: bool = False
    max_bytes_per_batch: int | None = 64 * 1024**3

    def __post_init__(self) -> None:
        require_non_blank(path=self.path)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the directory's files, oldest first, with no limit on file age."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        stream = reader.parquet(self.path)
        start_marker = f"{checkpoint}/start-position-taken"
        if self.from_latest and not files.exists(spark, start_marker):
            # No-op batches record the backlog's file names in the checkpoint without opening the files.
            noop_writer = stream.writeStream.foreachBatch(
                lambda df, batch_id: None
            ).trigger(availableNow=True)
            noop_writer.start(checkpointLocation=checkpoint).awaitTermination()
        files.touch(spark, start_marker)
        return stream


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of JSON messages, used as a source or at-least-once sink. Needs Spark's Kafka connector on the classpath.

    With `from_latest`, a job's first run starts from the latest offsets. `connector` is the Spark data source format;
    set it to the provider's class name if a bundled jar does not register the short name.
    """

    bootstrap_servers: str
    topic: str
    from_latest: bool = True
    max_messages_per_batch: int = 10_000_000
    connector: str = "kafka"

    def __post_init__(self) -> None:
        require_non_blank(bootstrap_servers=self.bootstrap_servers, topic=self.topic)

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the topic. `message_id` packs offset and partition, so it is unique and increases within a partition."""
        records = (
            spark.readStream.format(self.connector)
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "latest" if self.from_latest else "earliest")
            .option("maxOffsetsPerTrigger", self.max_messages_per_batch)
            .load()
        )
        message_id = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
        return records.select(
            message_id.alias("message_id"), F.col("timestamp").alias("sent_at"), "value"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Publish the `value` of each row to the topic."""
        writer = df.select("value").write.format(self.connector).mode("append")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).option(
            "topic", self.topic
        ).save()
