"""The operators with their production settings, applied to a corpus directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidroster.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    quality,
    simhash,
    url_filter,
    warc,
)
from bidroster.llm.tokens import resolve_tokenizer_path
from bidroster.storage.scratch import materialize, create_scratch_folder

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Assigned round-robin to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPETITIONS = 2

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

TOXIC, POOR, GOOD = GRADES = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages` or `labels`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from training. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read back each page's payload size, digest and revisit target."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).select(
        F.col("headers")[warc.PAGE_ID_FIELD].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *(
            F.coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    return language.fit_language_model(docs.filter(~held_out()))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, prediction score and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.with_language(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def build_mix_plan(docs: DataFrame) -> mixing.MixPlan:
    """Plan a source mix with a budget of 1.5 times the corpus word count, sampling each document at most twice."""
    return mixing.plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPETITIONS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the number of words sampled from it."""
    return build_mix_plan(read_table(spark, data_dir, "documents")).report()


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a training sequence, replacing its token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def compute_url_verdicts(pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the rules above and the host link graph."""
    return url_filter.classify_urls(
        pages,
        url_filter.build_rule_table(pages.sparkSession, ALLOWED_URLS, BLOCKED_URLS),
        links,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, comparing whitespace-normalised text."""
    return exact_dedup.find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine the `toxic` and `quality` flags into one `grade`, which is null if a required flag is missing."""
    non_toxic_grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = toxic, 1 = poor, 2 = good) and whether it is likely to be good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = labels_to_grades(read_table(spark, data_dir, "labels")).filter(
        ~held_out()
    )
    predictions = quality.with_quality(
        docs, quality.fit_quality_model(docs, train_labels, len(GRADES)), min_grade=GOOD
    )
    return predictions.select(
        "doc_id", "keep", "expected_grade", "tail_probability", held_out()
    )
