"""Language identification with averaged subword embeddings and a linear softmax (based on Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed character n-grams. The model is trained with stochastic
gradient descent on a bounded sample, and applied to full texts in one pass without a shuffle. Confidence is
calibrated on held-out examples, and texts below a confidence threshold are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm import batches
from curbflow.llm.documents import text_or_empty
from curbflow.llm.expressions import nested_literal

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.7
MAX_EXAMPLES = 8000
EXAMPLE_CHARACTERS = 1000

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_DIMENSIONS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_CHARACTERS = 2**16

_TRAINING_STEPS = 1000
_EXAMPLES_PER_STEP = 16
_LEARNING_RATE = 1.0
_EXCERPT_CHARACTERS = (8, 160)
_CALIBRATION_EVERY = 5
_CALIBRATION_EXCERPTS = 4000


@dataclass(frozen=True)
class LanguageModel:
    """Model weights (16 MB regardless of corpus size) and calibration parameters.

    Logits are scaled by ``sharpness * n / (n + half_trust)`` for a text of ``n`` n-grams, because a mean over a
    few n-grams is weaker evidence than the same mean over many.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 1.0

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_trust))[:, None]
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    example_characters: int = EXAMPLE_CHARACTERS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    The sample has at most ``max_examples`` distinct texts, balanced across languages, each cut to an excerpt of at
    most ``example_characters``. Sampling is by text hash, so it is independent of partitioning and ids.
    """
    examples = _sample_examples(docs, max_examples, example_characters)
    languages = tuple(sorted({lang for lang, _ in examples}))
    texts_by_language = [
        [text for lang, text in examples if lang == language] for language in languages
    ]
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        embeddings=np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32),
        output=rng.normal(size=(_DIMENSIONS, len(languages))).astype(np.float32),
    )
    if len(languages) < 2:
        return model
    train_texts = [
        [text for n, text in enumerate(texts, 1) if n % _CALIBRATION_EVERY]
        for texts in texts_by_language
    ]
    holdout_texts = [
        texts[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY] or texts
        for texts in texts_by_language
    ]
    _fit_sgd(model, train_texts, rng)
    return _calibrate(
        model,
        *_sample_excerpts(
            holdout_texts, _CALIBRATION_EXCERPTS, example_characters, rng
        ),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full ``text``.

    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. All other texts get one of
    the model's languages, with ties broken alphabetically, and are rejected if they score below ``min_confidence``.
    N-grams unseen in training carry no signal, so text in an unknown script is rejected. A model trained with no
    labelled text always predicts ``und`` and rejects only texts with no letters.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> batches.Columns:
        local_model = broadcast_model.value
        logits, counts = _mean_logits(local_model, texts.to_pylist())
        if not local_model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), counts == 0
        probabilities = local_model.probabilities(logits, counts)
        predictions = np.where(
            counts > 0, probabilities.argmax(axis=1), len(local_model.languages)
        )
        scores = np.where(counts > 0, probabilities.max(axis=1), 0.0)
        return (
            pa.array([*local_model.languages, UNDETERMINED]).take(predictions),
            scores,
            (counts == 0) | (scores < min_confidence),
        )

    return batches.with_computed_columns(
        docs,
        predict,
        [text_or_empty()],
        "lang_pred string, score double, rejected boolean",
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter out rows rejected by ``identify_language``, leaving the input columns unchanged."""
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), model, min_confidence
    )
    return predictions.filter(~F.col("rejected")).select("row.*")


def _sample_examples(
    docs: DataFrame, max_examples: int, example_characters: int
) -> list[tuple[str, str]]:
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    text_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    text_counts = dict(
        text_counts.orderBy(F.desc("texts"), "lang").limit(max_examples).collect()
    )
    if not text_counts:
        return []
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    rank = hash_fraction * F.try_element_at(
        nested_literal(text_counts, "map<string, long>"), F.col("lang")
    )
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - example_characters + 1, F.lit(1)),
        )
        + 1
    )
    sampled = labelled.select(
        rank.alias("rank"),
        "lang",
        F.substring("text", start, example_characters).alias("text"),
    )
    sampled = sampled.filter(
        F.col("rank") <= max_examples / len(text_counts)
    ).distinct()
    return [
        (row.lang, row.text)
        for row in sampled.orderBy("rank", "lang", "text").limit(max_examples).collect()
    ]


def _sample_excerpts(
    texts_by_language: list[list[str]],
    count: int,
    max_length: int,
    rng: np.random.Generator,
) -> tuple[list[str], np.ndarray]:
    """Return random excerpts of varying length and their labels, sampling languages uniformly."""
    labels = rng.integers(len(texts_by_language), size=count)
    lengths = np.geomspace(_EXCERPT_CHARACTERS[0], max_length, count).astype(int)
    excerpts = []
    for label, length, (index_fraction, start_fraction) in zip(
        labels, lengths, rng.random((count, 2))
    ):
        text = texts_by_language[label][
            int(index_fraction * len(texts_by_language[label]))
        ]
        start = int(start_fraction * max(len(text) - length + 1, 0))
        excerpts.append(text[start : start + length])
    return excerpts, labels


def _fit_sgd(
    model: LanguageModel, texts_by_language: list[list[str]], rng: np.random.Generator
) -> None:
    """Update the weights in place to minimise cross-entropy, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output = model.output
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _TRAINING_STEPS, endpoint=False, dtype=np.float32
    ):
        excerpts, labels = _sample_excerpts(
            texts_by_language, _EXAMPLES_PER_STEP, _EXCERPT_CHARACTERS[1], rng
        )
        code_points, offsets = _to_letter_code_points(excerpts)
        positions, buckets = map(np.concatenate, zip(*_hash_char_ngrams(code_points)))
        unique_buckets, column_indices = np.unique(buckets, return_inverse=True)
        frequencies = np.zeros((len(excerpts), len(unique_buckets)), np.float32)
        np.add.at(
            frequencies,
            (np.searchsorted(offsets, positions, side="right") - 1, column_indices),
            1,
        )
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        hidden = frequencies @ embeddings[unique_buckets]
        error = _softmax(hidden @ output)
        error[np.arange(len(labels)), labels] -= 1
        embeddings[unique_buckets] -= learning_rate * frequencies.T @ (error @ output.T)
        output -= learning_rate / len(labels) * hidden.T @ error


def _calibrate(
    model: LanguageModel, excerpts: list[str], labels: np.ndarray
) -> LanguageModel:
    """Grid search for the logit scaling that minimises negative log-likelihood."""
    logits, counts = _mean_logits(model, excerpts)

    def loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    grid = product(np.geomspace(0.125, 4, 21), np.geomspace(1, 256, 9))
    return min(
        (
            replace(model, sharpness=sharpness, half_trust=half_trust)
            for sharpness, half_trust in grid
        ),
        key=loss,
    )


def _mean_logits(
    model: LanguageModel, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logits and n-gram count. With few languages it is cheaper to apply the output layer first."""
    project_first = len(model.languages) < _DIMENSIONS
    lookup_table = (
        model.output.T @ model.embeddings.T
        if project_first
        else np.ascontiguousarray(model.embeddings.T)
    )
    code_points, offsets = _to_letter_code_points(texts)
    sums = np.zeros((len(lookup_table), len(texts)))
    counts = np.zeros(len(texts))
    for start in range(0, offsets[-1], _BATCH_CHARACTERS):
        for positions, buckets in _hash_char_ngrams(
            code_points[start : start + _BATCH_CHARACTERS + max(_NGRAM_ORDERS)]
        ):
            bounds = np.searchsorted(positions, offsets - start)
            non_empty = np.flatnonzero(np.diff(bounds))
            counts += np.diff(bounds)
            sums[:, non_empty] += np.add.reduceat(
                lookup_table.take(buckets, axis=1),
                bounds[non_empty],
                axis=1,
                dtype=np.float64,
            )
    means = sums.T / np.maximum(counts, 1)[:, None]
    return means if project_first else means @ model.output, counts


def _to_letter_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and each text's start offset. Non-letters map to 0."""
    lowercased = [f" {text.lower()}" for text in texts]
    code_points = np.frombuffer(
        ("".join(lowercased) + " " * max(_NGRAM_ORDERS)).encode("utf-32-le"), np.uint32
    )
    return code_points * _letter_lookup_table()[code_points], batches.sizes_to_offsets(
        np.array([len(text) for text in lowercased], np.int64)
    )


def _hash_char_ngrams(
    code_points: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the positions and hash buckets of n-grams within words, including word boundaries."""
    count = len(code_points) - max(_NGRAM_ORDERS)
    in_word = code_points != 0
    hashes = code_points[:count] * _HASH_MULTIPLIER
    is_valid = in_word[:count] | in_word[1 : count + 1]
    for order in _NGRAM_ORDERS:
        last_char_slice = slice(order - 1, order - 1 + count)
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + code_points[last_char_slice] + order
        ) * _HASH_MULTIPLIER
        positions = np.flatnonzero(is_valid)
        yield positions, hashes[positions] >> np.uint32(32 - _BUCKET_BITS)
        is_valid = is_valid & in_word[last_char_slice]


@cache
def _letter_lookup_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
