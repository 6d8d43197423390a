"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document vector is the
mean of its feature embeddings, with each feature type weighted equally so that the many n-grams don't
dominate the words. A softmax layer maps this vector to class probabilities. Both layers are trained jointly
by stochastic gradient descent. Case and punctuation are preserved because they help identify low-quality text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import (
    TextBuffer,
    build_byte_table,
    segment_offsets,
    mix64,
    segment_sums,
)
from waymark.llm.frames import wrap_in_struct
from waymark.llm.training import bounded_sample, with_score

_CASE_PRESERVING_TABLE = build_byte_table(lower_case=False)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. ``max_examples`` and ``max_bytes`` limit the labelled training sample.

    Character n-grams are computed over UTF-8 bytes and can be up to 7 bytes long. On a small sample, training
    continues beyond ``epochs`` until at least ``min_steps`` examples have been processed.
    """

    hash_bits: int = 19
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 8_000
    max_bytes: int = 48 << 20
    epochs: int = 2
    min_steps: int = 3_000
    embedding_rate: float = 100.0
    output_rate: float = 0.05
    seed: int = 0


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the flattened embedding indices of all texts and the feature count per text."""

    def to_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - settings.hash_bits).view(np.int64)

    buffer = TextBuffer(texts, _CASE_PRESERVING_TABLE)
    starts, lengths, n_words = buffer.words()
    word_hashes = buffer.hashes(starts, lengths)
    yield to_indices(word_hashes), n_words

    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[segment_offsets(n_words)[:-1][n_words > 0]] = 0
    # Hashing the difference maps all repeated-word bigrams to one index, so repetition is learned for any word.
    yield to_indices(mix64(word_hashes - prev_hashes)), n_words

    # An n-gram starts either inside a text or on the space preceding it.
    n_starts = buffer.sizes - (TextBuffer.PADDING - 1)
    spans = np.column_stack([n_starts, buffer.sizes - n_starts]).ravel()
    windows = buffer.windows()[np.repeat(np.tile([True, False], len(n_starts)), spans)]
    for n in settings.char_ngrams:
        yield to_indices(
            (windows & (1 << 8 * n) - 1 | n << 56) * _HASH_MULTIPLIER
        ), n_starts


def _feature_weights(
    text: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding indices of a single text and their weights in the document vector."""
    groups = [
        np.unique(indices.astype(np.int32), return_counts=True)
        for indices, _ in _extract_features(text, settings)
    ]
    indices, inverse = np.unique(
        np.concatenate([indices for indices, _ in groups]), return_inverse=True
    )
    weights = np.concatenate(
        [counts / (counts.sum() * len(groups)) for _, counts in groups]
    )
    return indices, np.bincount(inverse, weights).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(0))
    return weights / weights.sum(0)


@dataclass(frozen=True)
class SubwordModel:
    """A classifier with an embedding table (hash buckets x dimensions) and a softmax layer (classes x dimensions)."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    n_examples: int

    def scorer(self, label: int = 1) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that predicts the probability of ``label`` for each text.

        Both layers are linear, so their product is precomputed.
        """
        settings = self.settings
        bias = self.bias
        feature_logits = (self.output @ self.embeddings.T).astype(np.float64)

        def predict_proba(texts: pa.Array) -> np.ndarray:
            mean_logits = [
                [
                    segment_sums(class_logits[indices], counts) / np.maximum(counts, 1)
                    for class_logits in feature_logits
                ]
                for indices, counts in _extract_features(texts, settings)
            ]
            return _softmax(np.mean(mean_logits, 0) + bias[:, None])[label]

        return predict_proba


def fit_subword_model(
    examples: pa.Table, settings: QualitySettings = QualitySettings()
) -> SubwordModel:
    """Minimise cross-entropy on (text, label) rows using per-example SGD with linear learning rate decay to 0."""
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.hash_bits, settings.dimensions), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1, dtype=np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (len(bias), settings.dimensions)
    ).astype(np.float32)

    n_epochs = max(settings.epochs, -(-settings.min_steps // max(len(labels), 1)))
    order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(n_epochs)]
    ).tolist()
    for step, example_idx in enumerate(order):
        indices, weights = _feature_weights(texts.slice(example_idx, 1), settings)
        vectors = embeddings.take(indices, 0)
        doc_vector = weights @ vectors
        grad = _softmax(output_weights @ doc_vector + bias)
        grad[labels[example_idx]] -= 1
        grad *= 1 - step / len(order)
        embeddings[indices] = vectors - np.outer(
            weights, settings.embedding_rate * grad @ output_weights
        )
        output_weights -= settings.output_rate * np.outer(grad, doc_vector)
        bias -= settings.output_rate * grad
    return SubwordModel(settings, embeddings, output_weights, bias, len(labels))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SubwordModel:
    """Fit a model on a bounded sample of the labelled documents. Labels are zero-based; null means unlabelled.

    Features come from the text only. With no training examples, both classes are equally likely for every text.
    """
    labels = labels.select(id_col, label_col)
    return fit_subword_model(
        bounded_sample(
            docs, labels, settings.max_examples, settings.max_bytes, id_col, text_col
        ),
        settings,
    )


def score_quality(
    docs: DataFrame,
    model: SubwordModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Score every row, including duplicates, with the probability that its full text has label 1.

    Null text is scored as an empty string. Other columns pass through; an existing ``score_col`` is overwritten.
    """
    return with_score(docs, model.scorer(), text_col, score_col)


def filter_by_quality(
    docs: DataFrame, model: SubwordModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. A model trained on no examples keeps all rows."""
    if not model.n_examples:
        return docs
    return (
        score_quality(wrap_in_struct(docs, text=F.col(text_col)), model)
        .filter(F.col("score") >= threshold)
        .select("row.*")
    )
