"""Small corpora in synthetic languages, and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "pe", "si"],
    "bb": ["str", "ung", "ech", "öl", "zw", "ick", "ta"],
    "cc": ["жу", "ра", "ни", "то", "лё", "ка"],
}
# Names that collide with the operators' internal columns, plus one that looks like a nested struct field.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "digest",
    "run",
    "fingerprint",
    "kept",
    "rate",
    "seed",
    "item",
    "_their_doc_id",
    "a.b",
]


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (-5, None, "aa", "web"),
    (-4, "", None, "web"),
    (-3, " \t\r\n", "aa", None),
    (-2, "12 + 3 = 15!", "bb", None),
    (None, generate_text("no id", 30), "aa", "books"),
    (None, generate_text("no id either", 30), "aa", "books"),
    (None, generate_text("repeated", 40), "aa", "web"),
    (-1, generate_text("repeated", 40), "aa", "web"),
    (-1, generate_text("repeated", 40), "aa", "web"),
    (-1, generate_text("same id, other text", 40, "cc"), "cc", "web"),
    (2**62, generate_text("very long", 40_000, "bb"), "bb", "books"),
    (2**62 + 1, "Kä\N{NO-BREAK SPACE}lo \N{AUTOMOBILE}\x00\x1c MI\x0bta", "aa", "Ünï"),
    (None, None, None, None),
]


def add_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, records):
    """Create a multi-partition documents DataFrame from `records`, with the conflicting columns added."""
    return add_conflicting_columns(
        create_df(spark, records, DOCUMENTS_SCHEMA).repartition(5)
    )


def as_given(record):
    """Return the row that `documents` produces for `record`, including the conflicting columns."""
    return (*record, *CONFLICTING_COLUMNS)


def smallest(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
