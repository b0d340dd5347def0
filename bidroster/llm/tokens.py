"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidroster.llm.workers import (
    BATCH_BYTES,
    Batches,
    map_arrow_partitions,
    slice_batches,
)

ID_BYTES = 4

_WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_LENGTH = 32
# Latin letters, optionally followed by ASCII digits and punctuation.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]++)([!-@\[-`{-~]*)")
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_PROBE_TEXT = "The  Ünïcode\tFOX's\n\nstraße, isn't it?! Año12... (café) a-b 1,5\r\nàí' e\u0301 \u0301x 日本語 the end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def broadcast_vocabulary(spark: SparkSession, vocabulary_file: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast its contents to the executors."""
    return spark.sparkContext.broadcast(
        Path(vocabulary_file).read_text(encoding="utf-8")
    )


def sanitise_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for an `Encoder`, converting null texts to empty and replacing invalid UTF-8."""
    return docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )


def encode_documents(
    docs: DataFrame, vocabulary_file: str, specials_as_text: bool = False
) -> DataFrame:
    """Tokenize each full text and return `doc_id` and `ids`, serialized by `as_bytes`. No special tokens are added.

    A null text has no ids. A special token's string is encoded as that token unless `specials_as_text` is set.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)
    texts = sanitise_texts(docs)

    def encode_partition(batches: Batches) -> Batches:
        return Encoder.shared(vocabulary.value, specials_as_text).encode_batches(
            batches
        )

    return map_arrow_partitions(
        texts, encode_partition, f"doc_id {texts.dtypes[0][1]}, ids binary"
    )


class Encoder:
    """Tokenizer wrapper that produces identical ids, several times faster if the tokenizer ignores whitespace and case.

    Such a tokenizer encodes a word independently of its context, so each distinct word in a batch is encoded once. The
    first words seen, which include the frequent ones, are cached. A probe text determines if this fast path applies.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self.by_word = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._whole(_PROBE_TEXT)

    @classmethod
    @lru_cache(maxsize=1)
    def shared(cls, tokenizer_json: str, specials_as_text: bool) -> "Encoder":
        """Return this worker's cached encoder, so that successive tasks reuse it and its word cache."""
        return cls(tokenizer_json, specials_as_text)

    def encode_batches(self, batches: Batches) -> Batches:
        """Encode batches from `sanitise_texts` into small batches of `doc_id` and `ids`."""
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": self.encode(batch["text"])}
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, serialized by `as_bytes`."""
        if self.by_word:
            return self._word_by_word(texts)
        return pa.array([self._whole(text) for text in texts.to_pylist()], pa.binary())

    def _whole(self, text: str) -> bytes:
        return as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        get_cached = self._known.get
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            [get_cached(word) or self._word(word) for word in distinct_words],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def _word(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is not None:
            return ids
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if plain_match is None:
            ids = self._whole(word)
        elif (letters := plain_match[1].lower()) != word:
            return self._word(letters) + self._word(plain_match[2])
        else:
            byte_level_word = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = as_bytes([token.id for token in self._merge(byte_level_word)])
        if len(self._known) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids
