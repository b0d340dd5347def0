"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.llm.lookups import (
    IDENTITY,
    broadcast_if_small,
    identity_columns,
    null_safe_join,
)
from bidroster.operators.ordering import add_row_number
from bidroster.storage.scratch import materialize
from bidroster.validation import require_positive

Weights = Mapping[str | None, float] | Sequence[float]

# In Spark regexes, only the six ASCII whitespace characters act as word delimiters.
_WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each document's `size`, and each source's `source_size`, `target`, sampling `rate` and `seed`."""

    sizes: DataFrame
    sources: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (sampled words), `source` and `copies` per document."""
        doc_plan = null_safe_join(self.sizes, self.sources, ["source"]).withColumn(
            "copies", _sample_copy_count(F.col("seed"))
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return doc_plan.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def emit(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs`, unchanged, once per sampled copy. Sources missing from the plan are dropped."""
        keyed_docs = docs.select(
            F.struct("*").alias("row"), *identity_columns(), "source"
        )
        exploded_copies = F.explode(
            F.array_repeat(F.lit(True), _sample_copy_count(F.col("seed")).cast("int"))
        )
        return (
            null_safe_join(keyed_docs, self.sources, ["source"], "inner")
            .select("row", exploded_copies)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    n_seeds: int = 16,
) -> MixPlan:
    """Allocate `budget` times the corpus word count across sources by weight, and compute each source's sampling rate.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources
    in code point order. Null counts as a source and sorts last. Targets are capped at `max_rate` times the source size,
    and the excess is redistributed to the other sources. Null texts have no words, and a source with no words has rate 0.

    Each document is sampled floor(rate) times, plus once more with probability equal to the rate's fractional part.
    Sampling hashes a seed with the id and text, so it is deterministic and treats duplicate rows identically. A few
    long documents can push a small source far off target, so each source uses the closest-fitting of `n_seeds` seeds.
    """
    require_positive(n_seeds=n_seeds)
    if (
        not weights
        or min(
            budget,
            max_rate,
            *(weights.values() if isinstance(weights, Mapping) else weights)
        )
        < 0
    ):
        raise ValueError(
            "there must be weights, and no weight, budget or rate may be negative"
        )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    doc_sizes = materialize(
        docs.select(*identity_columns(), "source", word_count.alias("size"))
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_sources = materialize(_with_source_weights(source_sizes, weights))

    max_words = F.col("source_size") * float(max_rate)
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(weighted_sources, budget, max_words),
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    rates = weighted_sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    seeds = range(seed * n_seeds, (seed + 1) * n_seeds)
    return MixPlan(
        doc_sizes,
        broadcast_if_small(materialize(_with_best_seed(doc_sizes, rates, seeds))),
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked_sources = add_row_number(
        sources.withColumn("corpus", F.lit(0)),
        ["corpus"],
        [F.asc_nulls_last("source")],
        "place",
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        *sources.columns,
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        )
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_words: Column
) -> float:
    """Compute the words per unit of weight by water-filling, redistributing the excess from capped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _with_best_seed(doc_sizes: DataFrame, rates: DataFrame, seeds: range) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        abs_error = F.abs(
            F.sum(F.col("size") * _sample_copy_count(seed)) - F.col("target")
        )
        return F.struct(abs_error.alias("miss"), seed.alias("seed"))

    best_seed = F.array_min(
        F.array(*(evaluate_seed(F.lit(seed).cast("long")) for seed in seeds))
    )["seed"]
    return (
        null_safe_join(doc_sizes, broadcast_if_small(rates), ["source"])
        .groupBy(*rates.columns)
        .agg(best_seed.alias("seed"))
    )


def _sample_copy_count(seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(seed, *IDENTITY), 11) / float(1 << 53)
    return F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("long")
