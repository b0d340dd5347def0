"""Persistent table of validated, deduplicated bids."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.ids import pack_ids, unpack_ids
from bidroster.operators.bids import BID_KEY
from bidroster.storage.scratch import cached
from bidroster.storage.weekly_log import WeeklyLog, is_in_weeks, count_rows_per_week

_MOST_BROADCAST_HASHES = 1_000_000


class BidStore(WeeklyLog):
    """Stores each bid once, with its first delivery time.

    A duplicate has the same timestamp as its original, so a merge reads only the weeks present in the incoming bids.
    This detects arbitrarily late duplicates without a watermark and without keeping the history in a state store.
    """

    def __init__(self, path: str):
        schema = "bid_time bigint, trader_id string, vehicle_id string, first_delivered bigint"
        super().__init__(path, schema, "bid_time")

    def merge(self, bids: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Insert the `bids` that are not stored yet and return the rows this batch added. The input must be distinct.

        `batch_id` defaults to the next ID. Reusing an ID returns that batch as it was originally stored.
        Bids already deduplicated on packed IDs are joined without another shuffle. IDs are always stored as strings.
        """
        spark, bids = bids.sparkSession, pack_ids(bids)
        if batch_id is None:
            batch_id = self.batches.last_id(spark) + 1
        if self.batches.last_id(spark, batch_id) in (-1, batch_id):
            self.append(bids, batch_id)
        else:
            with cached(bids):
                self.append(
                    bids.join(
                        self._possible_repeats(bids, batch_id - 1), BID_KEY, "left_anti"
                    ),
                    batch_id,
                )
        return self.read_batches(spark, [batch_id])

    def _possible_repeats(self, bids: DataFrame, max_batch_id: int) -> DataFrame:
        """Return a superset of the stored bids that `bids` duplicates, with packed IDs.

        To avoid shuffling whole weeks for a few late bids, the weeks with the fewest incoming bids are prefiltered by a
        broadcast semi join on those bids' hashes, up to the broadcast limit. The remaining weeks are returned in full.
        """
        spark = bids.sparkSession
        counts_by_week = count_rows_per_week(bids, "bid_time")
        weeks = sorted(
            self.weeks(spark, max_batch_id) & counts_by_week.keys(),
            key=counts_by_week.get,
        )
        num_sparse_weeks = sum(
            total <= _MOST_BROADCAST_HASHES
            for total in accumulate(map(counts_by_week.get, weeks))
        )
        sparse_weeks = weeks[:num_sparse_weeks]
        dense_weeks = weeks[num_sparse_weeks:]
        key_hash = F.xxhash64(
            F.col("bid_time").cast("bigint"), "trader_id", "vehicle_id"
        )
        incoming_hashes = unpack_ids(
            bids.filter(is_in_weeks("bid_time", sparse_weeks))
        ).select(key_hash.alias("hash"))
        prefiltered_bids = self.read(spark, sparse_weeks, max_batch_id).join(
            F.broadcast(incoming_hashes), key_hash == F.col("hash"), "left_semi"
        )
        return pack_ids(
            prefiltered_bids.union(self.read(spark, dense_weeks, max_batch_id))
        )
