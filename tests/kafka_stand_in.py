"""A fake data source with the options and schema of Spark's Kafka connector, so that tests run without a broker.

`kafka.bootstrap.servers` points to a folder. Input topics are text files in it, and output topics are subfolders of
text files.
"""

from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def register_fake_kafka(spark):
    """Register the fake Kafka data source and return its format name."""

    # Local classes are pickled by value, so Spark workers do not need to import the tests package.
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topic = Path(options["kafka.bootstrap.servers"], options["subscribe"])
            self.from_latest = options["startingOffsets"] == "latest"

        def records(self):
            sent_at = datetime(2025, 3, 3, tzinfo=UTC)
            return [
                (0, offset, sent_at, value)
                for offset, value in enumerate(self.topic.read_bytes().splitlines())
            ]

        def initialOffset(self):
            return {"offset": len(self.records()) if self.from_latest else 0}

        def read(self, start):
            records = self.records()
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records()[start["offset"] : end["offset"]])

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.topic = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, iterator):
            self.topic.mkdir(exist_ok=True)
            (self.topic / uuid4().hex).write_text(
                "".join(f"{value}\n" for (value,) in iterator), encoding="utf-8"
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


def read_sent_messages(topic_dir):
    """Return the messages written to a topic's folder, sorted."""
    return sorted(
        line
        for path in topic_dir.iterdir()
        for line in path.read_text(encoding="utf-8").splitlines()
    )
