"""Filter URLs by allow and block rules, falling back to trust scores from the host link graph."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.llm.link_graph import (
    ascii_lower,
    extract_host_links,
    propagate_trust,
    extract_url_part,
)
from bidroster.llm.lookups import broadcast_if_small, null_safe_join
from bidroster.storage.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Rule matching depends only on the host and on `head`, the path truncated to the length of the longest rule prefix.
_MATCH_KEYS = ["host", "head"]


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a small allowlist and blocklist."""
    allow_rules, block_rules = (
        spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(rules)).cast("array<string>")).alias("rule"),
            F.lit(verdict).alias("verdict"),
        )
        for rules, verdict in ((allow, ALLOW), (block, BLOCK))
    )
    return allow_rules.union(block_rules)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    max_distrust_ratio: float = 2.0,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict`, and its host's `trust` and `distrust`.

    `rules` can be any size. Each row has a `rule` such as `example.org/news/` and a `verdict` of allow or block; other
    rows are ignored. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, and block wins ties. Each host's trust and distrust are seeded with the fractions of its pages
    that rules allow and block, then propagated over `links`, which default to the links in the pages' HTML. A page
    with no matching rule is blocked if its host's distrust exceeds `max_distrust_ratio` times its trust, so a host
    with neither score is allowed.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Duplicate rows are counted
    separately. Only built-in functions are used, and the HTML is read once and never shuffled.
    """
    urls = pages.select(
        "page_id",
        ascii_lower(extract_url_part("url", 1)).alias("host"),
        extract_url_part("url", 2).alias("path"),
    )
    urls_with_rules = materialize(_with_matching_rule(urls, rules))
    verdict_fractions = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    seeds = (
        urls_with_rules.groupBy("host")
        .agg(*verdict_fractions)
        .toDF("host", "trust", "distrust")
    )
    host_scores = materialize(
        propagate_trust(
            extract_host_links(pages) if links is None else links,
            seeds,
            damping,
            iterations,
        )
    )
    fallback_verdict = F.when(
        F.col("distrust") > max_distrust_ratio * F.col("trust"), BLOCK
    ).otherwise(ALLOW)
    scored = null_safe_join(
        urls_with_rules, broadcast_if_small(host_scores), ["host"]
    ).fillna(0.0, ["trust", "distrust"])
    return scored.withColumn("verdict", F.coalesce("verdict", fallback_verdict))


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `verdict`. URLs with the same match keys are matched only once."""
    domain = ascii_lower(F.substring_index("rule", "/", 1))
    prefix = F.regexp_extract("rule", "(?s)/.*", 0)
    parsed_rules, metrics = materialize_with_metrics(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (domain != ""))
        .select(domain.alias("domain"), prefix.alias("prefix"), "rule", "verdict")
        .distinct(),
        depth=F.max(F.size(F.split("domain", r"\."))),
        reach=F.max(F.length("prefix")),
    )
    keyed_urls = urls.withColumn("head", F.left("path", F.lit(metrics["reach"] or 0)))
    matches = _find_matching_rules(
        keyed_urls.select(*_MATCH_KEYS).distinct(), parsed_rules, metrics["depth"] or 1
    )
    best_rule = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    best_matches = materialize(
        matches.groupBy(*_MATCH_KEYS)
        .agg(best_rule)
        .select(*_MATCH_KEYS, "best.rule", "best.verdict")
    )
    return null_safe_join(
        keyed_urls, broadcast_if_small(best_matches), _MATCH_KEYS
    ).drop("head")


def _find_matching_rules(
    url_keys: DataFrame, rules: DataFrame, max_depth: int
) -> DataFrame:
    """Join each `host` and `head` to all of its matching rules.

    Each `head` is truncated to every prefix length used by its domains' rules, and the results are used as join keys.
    A host with a million blocked paths therefore needs a few lookups per URL instead of a million comparisons.
    """
    prefix_lengths = materialize(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )
    domains = url_keys.withColumn(
        "domain", F.explode(_domain_suffixes("host", max_depth))
    )
    candidates = null_safe_join(
        domains, broadcast_if_small(prefix_lengths), ["domain"], "inner"
    ).filter(F.col("length") <= F.length("head"))
    prefixes = candidates.withColumn("prefix", F.left("head", "length"))
    return null_safe_join(
        prefixes, broadcast_if_small(rules), ["domain", "prefix"], "inner"
    )


def _domain_suffixes(host_col: str, max_depth: int) -> Column:
    """Return the host's domain suffixes with up to `max_depth` labels, which may include the host itself."""
    return F.array_distinct(
        F.array(
            *(
                F.substring_index(host_col, ".", -n_labels)
                for n_labels in range(1, max_depth + 1)
            )
        )
    )
