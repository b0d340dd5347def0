"""A bid history that writes each delivery as its own segment and later compacts them into weekly segments."""

import json
from collections import Counter
from collections.abc import Collection
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.functions.times import utc_monday
from bidroster.operators.bids import BID_KEY, delivered_second, filter_valid_bids
from bidroster.storage import files
from bidroster.storage.batches import create_empty_df
from bidroster.storage.pieces import PieceStore

_SCHEMA = "bid_time long, trader_id string, vehicle_id string, week_start date, first_delivered long, n_copies long"
_DELIVERY, _WEEK = "delivery", "week"
# This sort order clusters equal ids, which improves compression both on disk and in downstream shuffles.
_SORT_COLUMNS = ["vehicle_id", "trader_id", "bid_time"]
# Number of vehicle hash buckets used to count each week's rows. Ten-character timestamps span fewer than 18,200 weeks,
# so the number of counts is bounded regardless of the number of bids.
_BUCKETS_PER_WEEK = 128
# Within these bounds, a compaction runs one task per configured shuffle partition.
_FEWEST_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 2_000_000

# Row counts keyed by (week start, bucket).
BucketSizes = Counter[tuple[date, int]]


class DeliveryStore(PieceStore):
    """A bid store that counts each valid row exactly once, whether compaction is complete, running or interrupted."""

    def add(self, raw_bids: DataFrame) -> None:
        """Store the valid rows of complete deliveries, skipping any delivery that has already been stored."""
        # Rebalancing coalesces a small delivery into one file and splits a large one across many.
        rebalanced_bids = pack_ids(
            filter_valid_bids(raw_bids, delivered_second())
        ).hint("rebalance", "delivered_second")
        bids = rebalanced_bids.select(
            *BID_KEY,
            utc_monday("bid_time").alias("week_start"),
            F.col("delivered_second").alias("first_delivered"),
            F.lit(1).cast("long").alias("n_copies"),
        )
        written_segments = self._write(bids, _DELIVERY, F.col("first_delivered"))
        existing_segments = self.pieces()
        self.commit(
            {
                name: path
                for name, path in written_segments.items()
                if name not in existing_segments
            }
        )

    def read(self) -> DataFrame:
        """Return one row per bid, with the Monday of its bid week, its earliest delivery and its number of copies."""
        segments = self.pieces()
        bids = self._read([path for path in segments.values() if path])
        return _merge_duplicate_bids(bids) if _filter_delivery_paths(segments) else bids

    def compact(self) -> None:
        """Replace the delivery segments, and the weekly segments they overlap, with new weekly segments."""
        self.commit(self.write_weeks())

    def write_weeks(self) -> dict[str, str | None]:
        """Stage the weekly segments for `compact` and return the changes to commit. Readers do not see staged data."""
        segments = self.pieces()
        delivery_paths = _filter_delivery_paths(segments)
        if not delivery_paths:
            return {}
        delivered_bids = self._read(delivery_paths.values())
        week_key = F.col("week_start").cast("string")
        bucket_sizes = _count_bucket_sizes(delivered_bids)
        affected_weeks = {f"{_WEEK}={week_start}" for week_start, _ in bucket_sizes}
        compacted_bids = self._read(
            [segments[week] for week in affected_weeks & segments.keys()]
        )
        # A single shuffle co-locates duplicate bids and splits each week into a number of files that suits its size.
        repartitioned_bids = _repartition_evenly(
            delivered_bids.union(compacted_bids),
            bucket_sizes + _count_bucket_sizes(compacted_bids),
        )
        return dict.fromkeys(delivery_paths) | self._write(
            _merge_duplicate_bids(repartitioned_bids, "task").drop("task"),
            _WEEK,
            week_key,
        )

    def _read(self, paths: Collection[str]) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, _SCHEMA)
        )

    def _write(
        self, df: DataFrame, partition_col: str, partition_value: Column
    ) -> dict[str, str]:
        """Write one segment per `partition_value`, with one file for each Spark partition that holds its rows."""
        folder = self.new_folder()
        sorted_df = unpack_ids(
            df.withColumn(partition_col, partition_value).sortWithinPartitions(
                partition_col, *_SORT_COLUMNS
            )
        )
        sorted_df.write.mode("append").partitionBy(partition_col).parquet(
            folder, compression=files.COMPRESSION
        )
        return {
            path.rpartition("/")[2]: path
            for path in files.list_folders(self.spark, folder, f"{partition_col}=*")
        }


def _filter_delivery_paths(segments: dict[str, str | None]) -> dict[str, str]:
    return {
        name: path
        for name, path in segments.items()
        if path and name.startswith(_DELIVERY)
    }


def _vehicle_bucket() -> Column:
    return F.pmod(F.hash("vehicle_id"), F.lit(_BUCKETS_PER_WEEK))


def _count_bucket_sizes(bids: DataFrame) -> BucketSizes:
    counts = bids.groupBy("week_start", _vehicle_bucket()).count().collect()
    return Counter({(week_start, bucket): size for week_start, bucket, size in counts})


def _repartition_evenly(bids: DataFrame, bucket_sizes: BucketSizes) -> DataFrame:
    """Pack the ids and repartition by `task`, assigned by ordering the buckets by week and splitting into equal ranges.

    A row's offset within its bucket is a hash of the full bid key. Duplicates are therefore co-located, a typical
    vehicle's bids stay together, and a hot vehicle's bids spread across many tasks. `repartitionByRange` would need an
    extra scan of the data to do the same.
    """
    spark = bids.sparkSession
    total_rows = bucket_sizes.total()
    sorted_buckets = sorted(bucket_sizes.items())
    rows_per_partition = ceil(
        total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    rows_per_task = min(
        max(rows_per_partition, _FEWEST_ROWS_PER_TASK), _MOST_ROWS_PER_TASK
    )
    bucket_ranges = [
        {
            "week_start": str(week_start),
            "bucket": bucket,
            "start": end - size,
            "size": size,
        }
        for ((week_start, bucket), size), end in zip(
            sorted_buckets, accumulate(size for _, size in sorted_buckets), strict=True
        )
    ]
    # Unlike `createDataFrame`, a literal does not start Python workers on the executors.
    schema = "array<struct<week_start date, bucket int, start long, size long>>"
    bucket_lookup = spark.tvf.inline(
        F.from_json(F.lit(json.dumps(bucket_ranges)), schema)
    )
    bucketed_bids = bids.withColumn("bucket", _vehicle_bucket()).join(
        F.broadcast(bucket_lookup), ["week_start", "bucket"]
    )
    row_offset = F.col("start") + F.pmod(F.xxhash64(*BID_KEY), "size")
    bids_with_task = bucketed_bids.select(
        *bids.columns, F.floor(row_offset / rows_per_task).cast("int").alias("task")
    )
    repartitioned_bids = pack_ids(bids_with_task.drop("week_start")).repartitionById(
        ceil(total_rows / rows_per_task), "task"
    )
    return repartitioned_bids.withColumn("week_start", utc_monday("bid_time"))


def _merge_duplicate_bids(bids: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate bids, keeping the earliest delivery time and summing the copy counts.

    The shuffle uses the full bid key, so a busy week or trader does not cause skew. No shuffle is needed if the input
    is already partitioned by `partition_cols`, whose values must be the same for all duplicates of a bid.
    """
    grouped_bids = bids.groupBy(*BID_KEY, "week_start", *partition_cols)
    return grouped_bids.agg(
        F.min("first_delivered").alias("first_delivered"),
        F.sum("n_copies").alias("n_copies"),
    )
