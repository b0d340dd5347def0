"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed to shared storage, so losing an executor
never recomputes an earlier stage. All stages except the last preserve their input columns. The first stage drops null,
empty and letterless texts and the second drops duplicate rows, but every stage accepts such rows, as documented by its
operator. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from bidroster.llm import queries
from bidroster.llm.exact_dedup import drop_exact_duplicates
from bidroster.llm.language import filter_by_language
from bidroster.llm.simhash import drop_near_duplicates
from bidroster.storage.scratch import IterationCheckpointer

# Keep a text if one language is at least as likely as all others combined, or if two languages cover nearly all of it.
MIN_LANGUAGE_SCORE = 0.5
MIN_LANGUAGE_PAIR_SCORE = 0.9


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one or two of the corpus's labelled languages."""
    model = queries.train_language_model(docs)
    return filter_by_language(
        docs, model, MIN_LANGUAGE_SCORE, min_pair_score=MIN_LANGUAGE_PAIR_SCORE
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source's weight. Copies keep the original document ID."""
    return queries.build_mix_plan(docs).emit(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy to a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, deleting each checkpoint once the next is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the pieces and their places")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.tables
    ).write.parquet(options.output)
