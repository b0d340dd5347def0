"""Trust and distrust spread over the links between hosts. Only built-in functions are used.

Trust is a PageRank that restarts at trusted hosts and follows links, for good hosts seldom link to bad ones (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust restarts at blocked hosts and follows links backwards, for a host cannot
help who links to it but chooses what it links to (Krishnan and Raj, 2006).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.operators.joins import skew_safe_join
from bidroster.storage.scratch import IterationCheckpointer, cached, materialize
from bidroster.validation import require_positive

# The host in the href of an anchor. A link without one stays on its own host.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]+)"""
)
_WALKS = ("trust", "distrust")
_NODE_KEYS = ["walk", "host"]
_SALTED_NODE_KEYS = [*_NODE_KEYS, "lane"]


def ascii_lower(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_url_part(url: Column | str, group: int) -> Column:
    """What follows the first `://`: 1 is the host, up to `/`, `?` or `#`, and 2 the path, up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """For different hosts `source` and `target`, the number of pages of one that link to the other, as `weight`.

    A page without a host or without html has no links. Repeated rows each count.
    """
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), ascii_lower
        )
    )
    links = pages.select(
        ascii_lower(extract_url_part("url", 1)).alias("source"),
        F.explode(targets).alias("target"),
    )
    between_hosts = links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    )
    return between_hosts.groupBy("source", "target").agg(F.count("*").alias("weight"))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    lane_links: int = 250_000,
) -> DataFrame:
    """The `trust` and `distrust` of every `host` that either reaches. Each sums to 1, or to 0 if it has no seed.

    `links` is as from `host_links`; rows with a null or without a positive weight are ignored. `seeds` has a `host`
    and its weights `trust` and `distrust` as a place to restart. A walk also restarts at a dead end.

    Both walks advance in one join per iteration, and each iteration is written to shared storage. The links are
    partitioned once and stay in place; those of a hub lie in lanes of about `lane_links`, which all get its score.
    """
    require_positive(iterations=iterations, lane_links=lane_links)
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    arcs = materialize(_build_walk_edges(links))
    lanes = F.ceil(F.count("*") / lane_links).alias("lanes")
    senders = materialize(
        arcs.groupBy(*_NODE_KEYS).agg(F.sum("weight").alias("total"), lanes)
    )
    weights = (
        seeds.filter(F.isnotnull("host"))
        .unpivot("host", list(_WALKS), "walk", "score")
        .filter(F.col("score") > 0)
    )
    summed = weights.groupBy(*_NODE_KEYS).agg(
        F.sum("score").cast("double").alias("score")
    )
    restarts = materialize(
        summed.join(senders, _NODE_KEYS, "left").select(*_NODE_KEYS, "lanes", "score")
    )

    # What a dead end loses would return to the seeds in proportion, so scaling once at the end accounts for it.
    scores, steps = restarts, IterationCheckpointer()
    with cached(
        _with_salted_edge_shares(arcs, senders)
        .repartition(*_SALTED_NODE_KEYS)
        .sortWithinPartitions(*_SALTED_NODE_KEYS)
    ) as shares:
        for _ in range(iterations):
            sent = scores.select(
                *_NODE_KEYS,
                F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
                "score",
            )
            passed_on = damping * F.col("share") * F.col("score")
            received = restarts.union(
                shares.join(sent, _SALTED_NODE_KEYS).select(
                    "walk", "receiver", "lanes", passed_on
                )
            )
            scores = steps.advance(
                received.groupBy(*_NODE_KEYS, "lanes").agg(
                    F.sum("score").alias("score")
                )
            )
    totals = dict(scores.groupBy("walk").sum("score").collect())
    own = {
        walk: F.sum(F.when(F.col("walk") == walk, F.col("score")).otherwise(0.0))
        for walk in _WALKS
    }
    return scores.groupBy("host").agg(
        *((own[walk] / totals.get(walk, 1.0)).alias(walk) for walk in _WALKS)
    )


def _build_walk_edges(links: DataFrame) -> DataFrame:
    """Each link forwards for trust and backwards for distrust, from `host` to `receiver`."""
    ways = (
        F.struct(
            F.lit(walk).alias("walk"),
            F.col(sender).alias("host"),
            F.col(receiver).alias("receiver"),
        )
        for walk, sender, receiver in (
            ("trust", "source", "target"),
            ("distrust", "target", "source"),
        )
    )
    sound = (
        links.select("source", "target", "weight").dropna().filter(F.col("weight") > 0)
    )
    return sound.select(F.inline(F.array(*ways)), "weight")


def _with_salted_edge_shares(arcs: DataFrame, senders: DataFrame) -> DataFrame:
    """Each arc's `lane` and `share` of its sender's score, and its receiver's number of `lanes`, if it has any."""
    lane = F.pmod(F.xxhash64("receiver"), F.col("lanes"))
    share = F.col("weight") / F.col("total")
    sent = skew_safe_join(arcs, senders, _NODE_KEYS).select(
        *_NODE_KEYS, lane.alias("lane"), share.alias("share"), "receiver"
    )
    receivers = senders.select("walk", F.col("host").alias("receiver"), "lanes")
    return skew_safe_join(sent, receivers, ["walk", "receiver"], "left")
