"""Rankings and review queues based on staff reviews of trader accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidroster.functions.texts import normalise_spelling
from bidroster.operators.joins import skew_safe_join
from bidroster.operators.ranking import LIST_SIZE, rank_top_traders

# Conclusive verdicts. Any other verdict is ignored.
CLEARED = "cleared"
OFFENCES = ("sham", "scripted")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest conclusive verdict for each `trader_id` as an `is_offender` flag.

    Ties on review time go to the highest `review_id`. An inconclusive review does not override an earlier verdict.
    """
    verdict = normalise_spelling("verdict")
    conclusive_reviews = reviews.filter(
        F.isnotnull("trader_id") & verdict.isin(CLEARED, *OFFENCES)
    )
    is_offender = F.max_by(verdict != CLEARED, F.struct("reviewed_at", "review_id"))
    return conclusive_reviews.groupBy("trader_id").agg(is_offender.alias("is_offender"))


def rank_without_offenders(
    trader_values: DataFrame, verdicts: DataFrame, list_size: int = LIST_SIZE
) -> DataFrame:
    """Filter out offenders, then rank the remaining traders by `category_value`.

    `is_reviewed` distinguishes cleared traders from those without a verdict.
    """
    eligible_traders = trader_values.join(verdicts, "trader_id", "left").filter(
        ~F.col("is_offender").eqNullSafe(True)
    )
    return rank_top_traders(
        eligible_traders.select(
            *trader_values.columns, F.isnotnull("is_offender").alias("is_reviewed")
        ),
        list_size,
    )


def build_review_queue(rings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return accounts without a verdict in rings with an offender, plus the `offender_share` among reviewed members."""
    members = rings.join(verdicts, "trader_id", "left")
    ring_stats = members.groupBy("ring_id").agg(
        F.count_if("is_offender").alias("n_offenders"),
        F.avg(F.col("is_offender").cast("int")).alias("offender_share"),
    )
    pending_members = skew_safe_join(
        members.filter(F.isnull("is_offender")),
        ring_stats.filter(F.col("n_offenders") > 0),
        "ring_id",
    )
    return pending_members.select(
        "trader_id", "ring_id", "ring_size", "n_offenders", "offender_share"
    )
