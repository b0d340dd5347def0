"""Language identification with a byte-level GRU. Per-byte probabilities are mean-pooled to classify each text."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.llm import gru
from bidroster.llm.lookups import broadcast_if_small
from bidroster.llm.workers import apply_arrow_udf, encode_utf8
from bidroster.operators.ordering import top_n_per_group
from bidroster.storage.scratch import materialize
from bidroster.validation import require_positive

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, second_lang: string, second_score: double>"
)

# Texts are split into windows for batched inference. Each window has context on both sides, whose output is discarded.
_WINDOW_BYTES = 256
_CONTEXT_BYTES = 16
_SCORES_PER_STEP = 4096

_EXCERPT_BYTES = 512
_CROP_BYTES = 64
_CROPS_PER_UPDATE = 96
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Model size is independent of corpus size."""

    languages: tuple[str, ...]
    network: gru.Network


def fit_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_examples: int = 100_000,
    n_units: int = 8,
    n_updates: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` columns, skipping rows with a null `lang` or no letters.

    The network has `n_units` hidden units per direction and is trained on a bounded sample: one excerpt of up to 512
    bytes from at most `per_language` documents per language, capped at `max_examples` in total. Sampling is hash-based,
    so the model does not depend on row order or partitioning. With no training examples, it always predicts `und`.
    """
    require_positive(
        per_language=per_language,
        max_examples=max_examples,
        n_units=n_units,
        n_updates=n_updates,
    )
    examples = (
        _sample_excerpts(docs, per_language, seed)
        .orderBy("place", "lang")
        .limit(max_examples)
        .collect()
    )
    languages = tuple(sorted({example.lang for example in examples}))
    rng = np.random.default_rng(seed)
    network = gru.init_network(n_units, max(len(languages), 1), rng)
    if len(languages) > 1:
        language_to_index = {
            language: index for index, language in enumerate(languages)
        }
        labels = np.array([language_to_index[example.lang] for example in examples])
        texts = _Texts.of(
            pa.array([example.excerpt for example in examples], pa.binary())
        )
        gru.train(
            network,
            _random_crops(texts, labels, rng),
            np.linspace(_LEARNING_RATE, 0, n_updates, False),
        )
    return LanguageModel(languages, network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its probability `score`, averaged over all bytes of `text`.

    Texts that are null or contain no letters get `und` with a score of 0. Ties are broken by language code, in code
    point order. Rows are scored independently without a shuffle, so duplicate rows get identical results.
    """
    prediction = _predict_top_languages(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    min_pair_score: float | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all trained languages) with a score of at least `min_score`.

    A text split evenly between two languages scores below 0.5 even if both halves are unambiguous. If `min_pair_score`
    is set, a row is also kept when its top two languages are both allowed and their combined score meets that threshold.
    """
    prediction = _predict_top_languages(model)
    allowed_languages = list(model.languages if languages is None else languages)
    is_confident = prediction["score"] >= min_score
    if min_pair_score is not None:
        pair_score = prediction["score"] + prediction["second_score"]
        is_confident |= prediction["second_lang"].isin(allowed_languages) & (
            pair_score >= min_pair_score
        )
    return docs.filter(prediction["lang"].isin(allowed_languages) & is_confident)


def language_spans(text: Column | str, model: LanguageModel) -> Column:
    """Return single-language byte spans as `start`, `end` (exclusive) and `lang`. A null text has no spans."""
    return apply_arrow_udf(
        partial(_predict_spans_batch, model),
        "array<struct<start: long, end: long, lang: string>>",
        encode_utf8(text),
    )


def _has_letter(column_name: str) -> Column:
    return F.col(column_name).rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, per_language: int, seed: int) -> DataFrame:
    """Return the `lang`, `excerpt` and per-language rank (`place`) of each sampled document.

    Each language is downsampled map-side to about twice its quota, which keeps the shuffle small for any corpus size.
    """
    labelled_docs = docs.filter(F.isnotnull("lang")).select("doc_id", "text", "lang")
    docs_with_counts = labelled_docs.join(
        broadcast_if_small(materialize(labelled_docs.groupBy("lang").count())), "lang"
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = F.pmod(
        sample_hash, F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    excerpts = docs_with_counts.filter(
        (F.pmod(sample_hash, F.col("count")) < 2 * per_language) & _has_letter("text")
    ).select(
        "lang",
        sample_hash.alias("draw"),
        F.substring(encode_utf8("text"), start + 1, _EXCERPT_BYTES).alias("excerpt"),
    )
    return top_n_per_group(excerpts, ["lang"], ["draw"], per_language, "place")


def _predict_top_languages(model: LanguageModel) -> Column:
    """Return a struct column with the top two languages for `text` and their scores."""
    undetermined = F.struct(*map(F.lit, (UNDETERMINED, 0.0) * 2)).cast(
        _PREDICTION_SCHEMA
    )
    if not model.languages:
        return undetermined
    return F.when(
        _has_letter("text"),
        apply_arrow_udf(
            partial(_pool_predictions, model), _PREDICTION_SCHEMA, encode_utf8("text")
        ),
    ).otherwise(undetermined)


@dataclass(frozen=True)
class _Texts:
    """A batch of texts stored as one contiguous byte buffer with start and end offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Texts":
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8), offsets[:-1], offsets[1:]
        )

    def symbols(
        self, text_indices: np.ndarray, window_starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return one column of `length` bytes per window, padding positions outside the window's source text."""
        positions = window_starts + np.arange(length)[:, None]
        symbols = self.data.take(positions, mode="clip").astype(np.intp)
        symbols[
            (positions < self.starts[text_indices])
            | (positions >= self.ends[text_indices])
        ] = gru.PADDING
        return symbols


def _random_crops(
    texts: _Texts, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of symbols and per-byte labels. About half the crops are spliced with another at a random offset.

    A network trained only on monolingual crops would keep predicting the previous language long after a switch.
    """
    while True:
        text_indices = rng.integers(len(labels), size=_CROPS_PER_UPDATE)
        max_offsets = np.maximum(
            texts.ends[text_indices] - texts.starts[text_indices] - _CROP_BYTES, 0
        )
        symbols = texts.symbols(
            text_indices,
            texts.starts[text_indices] + rng.integers(max_offsets + 1),
            _CROP_BYTES,
        )
        splice_mask = np.arange(_CROP_BYTES)[:, None] >= rng.integers(
            1, 2 * _CROP_BYTES, len(text_indices)
        )
        yield tuple(
            np.where(splice_mask, np.roll(array, 1, axis=-1), array)
            for array in (symbols, labels[text_indices])
        )


def _predict_windows(
    model: LanguageModel, texts: _Texts
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of text indices, window starts and (byte, class, window) probabilities, with padding zeroed."""
    n_windows = -((texts.starts - texts.ends) // _WINDOW_BYTES)
    all_text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    window_indices = (
        np.arange(len(all_text_indices))
        - (np.cumsum(n_windows) - n_windows)[all_text_indices]
    )
    all_window_starts = texts.starts[all_text_indices] + _WINDOW_BYTES * window_indices
    batch_size = max(_SCORES_PER_STEP // max(len(model.languages), 4), 1)
    for i in range(0, len(all_text_indices), batch_size):
        text_indices = all_text_indices[i : i + batch_size]
        window_starts = all_window_starts[i : i + batch_size]
        symbols = texts.symbols(
            text_indices,
            window_starts - _CONTEXT_BYTES,
            _WINDOW_BYTES + 2 * _CONTEXT_BYTES,
        )
        probs = gru.predict_probabilities(model.network, symbols)[
            _CONTEXT_BYTES:-_CONTEXT_BYTES
        ]
        probs *= (symbols[_CONTEXT_BYTES:-_CONTEXT_BYTES] != gru.PADDING).astype(
            probs.dtype
        )[:, None, :]
        yield text_indices, window_starts, probs


def _pool_predictions(model: LanguageModel, batch: pa.Array) -> pa.Array:
    # UNDETERMINED is appended with zero probability so that a single-language model still has a second prediction.
    texts = _Texts.of(batch)
    language_codes = pa.array([*model.languages, UNDETERMINED])
    prob_sums = np.zeros((len(batch), len(language_codes)))
    for text_indices, _, probs in _predict_windows(model, texts):
        np.add.at(prob_sums[:, :-1], text_indices, probs.sum(axis=0).T)
    scores = np.minimum(
        prob_sums / np.maximum(texts.ends - texts.starts, 1)[:, None], 1
    ).round(5)
    fields = []
    for language_indices in np.argsort(-prob_sums, kind="stable").T[:2]:
        fields += [
            language_codes.take(language_indices),
            pa.array(scores[np.arange(len(batch)), language_indices]),
        ]
    return pa.StructArray.from_arrays(
        fields, ["lang", "score", "second_lang", "second_score"]
    )


def _predict_spans_batch(model: LanguageModel, batch: pa.Array) -> pa.Array:
    texts = _Texts.of(batch)
    labels = np.zeros(len(texts.data), np.min_scalar_type(len(model.languages)))
    for text_indices, window_starts, probs in _predict_windows(model, texts):
        positions = window_starts + np.arange(_WINDOW_BYTES)[:, None]
        in_bounds = positions < texts.ends[text_indices]
        labels[positions[in_bounds]] = probs.argmax(axis=1)[in_bounds]

    def labels_to_spans(text_labels: np.ndarray) -> list[tuple[int, int, str]]:
        boundaries = np.flatnonzero(
            np.diff(text_labels.astype(np.int32), prepend=-1, append=-1)
        ).tolist()
        language_codes = model.languages or (UNDETERMINED,)
        return [
            (start, end, language_codes[text_labels[start]])
            for start, end in pairwise(boundaries)
        ]

    spans = [
        labels_to_spans(labels[start:end])
        for start, end in zip(texts.starts, texts.ends, strict=True)
    ]
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
        ),
    )
