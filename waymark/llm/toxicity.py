"""A toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderators label toxic texts but rarely label non-toxic ones. Given the class prior (the fraction of toxic
texts), the loss on the negative class can still be estimated as the loss on unlabelled texts minus the
contribution of the positives among them. Overfitting drives this estimate below zero, so the non-negative
estimator clips it at zero and takes a gradient ascent step whenever that happens.

The model is linear in hashed words and word prefixes, with two weights per feature. The presence weight keeps
an explicit insult from being diluted by the surrounding text. The density weight keeps words that occasionally
appear in non-toxic texts from causing false positives on long documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import (
    TextBuffer,
    build_byte_table,
    iter_chunks,
    distinct_per_segment,
    find_run_starts,
    mix64,
    segment_sums,
)
from waymark.llm.frames import broadcast_with_code, text_or_empty
from waymark.llm.training import bounded_sample, aggregate_vector, with_score
from waymark.runtime import materialize

_WORD_BYTE_TABLE = build_byte_table(
    lower_case=True,
    separators=bytes(code for code in range(128) if not chr(code).isalnum()),
)
# One occurrence has a density of 1 in a text with this many distinct words, approaching 2 in the shortest texts.
_PIVOT_WORDS = 100
# Densities are summed as integer multiples of this unit, so totals do not depend on partitioning.
_DENSITY_UNIT = 2.0**-24
_COPY_SLOTS = 1 << 21


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. ``max_examples`` and ``max_bytes`` limit each of the two samples.

    A feature is selected only if its density is higher in toxic texts than in unlabelled ones by a margin of
    ``confidence`` standard errors. ``stems`` lists the word prefix lengths in bytes. ``dropout`` is the fraction
    of features masked at each step, since unseen texts have fewer in-vocabulary features than training examples.
    """

    stems: tuple[int, ...] = (4, 5, 6, 7)
    max_examples: int = 10_000
    max_bytes: int = 48 << 20
    confidence: float = 3.0
    steps: int = 300
    learning_rate: float = 0.1
    penalty: float = 2e-4
    dropout: float = 0.2
    seed: int = 0


class _FeatureMatches(NamedTuple):
    """Sparse features in text order: vocabulary indices, (presence, density) values and match counts per text."""

    places: np.ndarray
    values: np.ndarray
    counts: np.ndarray


class _Features:
    """Hashed word and prefix features for a batch of texts. Consecutive repeats of a word count once."""

    def __init__(self, texts: pa.Array, prefix_lengths: tuple[int, ...]):
        self._chunk = TextBuffer(texts, _WORD_BYTE_TABLE)
        self._stems = prefix_lengths
        self._starts, self._lengths, n_words = self._chunk.words()
        self._words = self._chunk.hashes(self._starts, self._lengths)
        self._owners = np.repeat(np.arange(len(texts)), n_words)
        self._density = (
            2
            * _PIVOT_WORDS
            / (_PIVOT_WORDS + distinct_per_segment(self._words.copy(), n_words)[1])
        )

    def _kinds(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (hashes, text indices) of all occurrences, first for whole words and then for each prefix length."""
        run_starts = find_run_starts(self._words, self._owners)
        yield self._words[run_starts], self._owners[run_starts]
        for length in self._stems:
            eligible = run_starts[self._lengths[run_starts] >= length]
            yield mix64(
                self._chunk.hashes(
                    self._starts[eligible], np.full(len(eligible), length)
                )
            ), self._owners[eligible]

    def once_per_text(self) -> Iterator[np.ndarray]:
        for hashes, text_indices in self._kinds():
            yield distinct_per_segment(hashes, np.bincount(text_indices))[0]

    def hits(self, vocabulary: np.ndarray) -> _FeatureMatches:
        """Return the features found in a sorted vocabulary."""
        padded_vocabulary = np.append(vocabulary, np.uint64(0))
        flat_indices = []
        for hashes, text_indices in self._kinds():
            feature_indices = np.searchsorted(vocabulary, hashes)
            is_match = padded_vocabulary[feature_indices] == hashes
            flat_indices.append(
                text_indices[is_match] * len(padded_vocabulary)
                + feature_indices[is_match]
            )
        flat_indices, occurrences = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_indices, feature_indices = np.divmod(flat_indices, len(padded_vocabulary))
        values = np.column_stack(
            [np.ones(len(flat_indices)), occurrences * self._density[text_indices]]
        )
        return _FeatureMatches(
            feature_indices,
            values,
            np.bincount(text_indices, minlength=len(self._density)),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a presence weight and a density weight for each feature hash in a sorted vocabulary."""

    stems: tuple[int, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        feature_indices, values, counts = _Features(texts, self.stems).hits(
            self.vocabulary
        )
        return _sigmoid(
            segment_sums((self.weights[feature_indices] * values).sum(1), counts)
            + self.bias
        )


def _iter_feature_chunks(
    sample: pa.Table, prefix_lengths: tuple[int, ...]
) -> Iterator[_Features]:
    return (
        _Features(chunk["text"], prefix_lengths)
        for chunk in iter_chunks(sample.to_batches())
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on ``text``, shuffling only the texts that are potential duplicates.

    Duplicate hashes are mapped to at most ``_COPY_SLOTS`` buckets, which bounds the size of the broadcast.
    """
    digest = F.xxhash64("text")
    duplicates = texts.groupBy(digest.alias("digest")).count().filter("count > 1")
    buckets = F.broadcast(
        materialize(
            duplicates.select(
                F.pmod("digest", F.lit(_COPY_SLOTS)).alias("slot")
            ).distinct()
        )
    )
    in_bucket = F.pmod(digest, F.lit(_COPY_SLOTS)) == F.col("slot")
    return texts.join(buckets, in_bucket, "left_anti").union(
        texts.join(buckets, in_bucket, "left_semi").distinct()
    )


def _corpus_density(
    corpus: DataFrame, hashes: np.ndarray, prefix_lengths: tuple[int, ...]
) -> tuple[np.ndarray, int]:
    """Return the total density of each of the sorted ``hashes`` in the ``text`` column, and the number of texts."""
    broadcast_hashes = broadcast_with_code(corpus.sparkSession, hashes)

    def accumulate_density(totals: np.ndarray, chunk: pa.RecordBatch) -> None:
        hits = _Features(chunk["text"], prefix_lengths).hits(broadcast_hashes.value)
        np.add.at(
            totals,
            hits.places,
            np.rint(hits.values[:, 1] / _DENSITY_UNIT).astype(np.int64),
        )
        # The extra element after the last feature holds the text count.
        totals[-1] += len(chunk)

    totals = aggregate_vector(corpus, accumulate_density, len(hashes) + 1)
    return totals[:-1] * _DENSITY_UNIT, int(totals[-1])


def _select_discriminative_features(
    toxic: pa.Table, unlabelled: pa.Table | DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, ...]:
    """Return the features with higher density in toxic texts, and a lower bound on each log density ratio."""

    def total_density(texts: pa.Table | DataFrame) -> tuple[np.ndarray, int]:
        if isinstance(texts, DataFrame):
            return _corpus_density(texts, hashes, settings.stems)
        chunk_hits = (
            features.hits(hashes)
            for features in _iter_feature_chunks(texts, settings.stems)
        )
        return sum(
            np.bincount(hits.places, hits.values[:, 1], len(hashes))
            for hits in chunk_hits
        ), len(texts)

    hash_arrays = (
        hashes
        for features in _iter_feature_chunks(toxic, settings.stems)
        for hashes in features.once_per_text()
    )
    hashes, doc_frequency = np.unique(
        np.concatenate(list(hash_arrays)), return_counts=True
    )
    hashes = hashes[doc_frequency > 1]
    (toxic_density, n_toxic), (unlabelled_density, n_unlabelled) = total_density(
        toxic
    ), total_density(unlabelled)
    std_error = np.sqrt(1 / toxic_density + 1 / (unlabelled_density + 1))
    lift = (
        np.log(toxic_density / n_toxic * n_unlabelled / (unlabelled_density + 1))
        - settings.confidence * std_error
    )
    return hashes[lift > 0], lift[lift > 0]


def risk_gradients(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to each example's margin, using sigmoid loss.

    If the estimated negative-class risk is below zero, return the gradient of that estimate's negation instead.
    """
    scores = _sigmoid(margins)
    pos_weights = np.where(is_toxic, prior / is_toxic.sum(), 0.0)
    neg_weights = np.where(is_toxic, 0.0, 1 / (~is_toxic).sum()) - pos_weights
    return (
        scores
        * (1 - scores)
        * (neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights)
    )


def fit_positive_unlabelled(
    toxic: pa.Table,
    unlabelled: pa.Table,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    corpus: DataFrame | None = None,
) -> ToxicityModel:
    """Fit a model on two tables of ``text`` by minimising the non-negative risk with full-batch Adam.

    If ``corpus`` is given (the ``text`` DataFrame that ``unlabelled`` samples), feature selection uses all of it.
    """
    bias = np.log(np.clip(prior, 1e-6, 1) / np.clip(1 - prior, 1e-6, 1))
    if not len(toxic) or not len(unlabelled):
        return ToxicityModel(
            settings.stems, np.zeros(0, np.uint64), np.zeros((0, 2)), bias
        )
    vocabulary, lift = _select_discriminative_features(
        toxic, unlabelled if corpus is None else corpus, settings
    )
    chunk_hits = (
        chunk.hits(vocabulary)
        for sample in (toxic, unlabelled)
        for chunk in _iter_feature_chunks(sample, settings.stems)
    )
    feature_indices, values, counts = map(np.concatenate, zip(*chunk_hits))
    is_toxic = np.arange(len(counts)) < len(toxic)

    # Scale values by lift, so that features with stronger evidence are regularized less.
    values = (values * lift[feature_indices, None]).ravel()
    weight_indices = (2 * feature_indices[:, None] + [0, 1]).ravel()
    counts = 2 * counts
    rng = np.random.default_rng(settings.seed)
    params = np.append(np.zeros(2 * len(lift)), bias)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, settings.steps + 1):
        masked = values * (rng.random(len(weight_indices)) >= settings.dropout)
        margin_grads = risk_gradients(
            segment_sums(params[weight_indices] * masked, counts) + params[-1],
            is_toxic,
            prior,
        )
        weight_grads = np.bincount(
            weight_indices, np.repeat(margin_grads, counts) * masked, 2 * len(lift)
        )
        gradient = np.append(
            weight_grads + settings.penalty * params[:-1], margin_grads.sum()
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        params -= (
            settings.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return ToxicityModel(
        settings.stems,
        vocabulary,
        params[:-1].reshape(-1, 2) * lift[:, None],
        params[-1],
    )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on two bounded samples: the documents whose ids are in ``confirmed``, and all documents.

    The second sample is used only for gradient steps; feature frequencies are computed over all of ``docs``.

    ``prior`` is the fraction of toxic texts in ``docs``. The text is the only model input. Rows with a null id are
    ignored and identical texts are deduplicated. With no confirmed examples, the model always predicts the prior.
    """

    def sample_docs(id_source: DataFrame) -> pa.Table:
        labels = id_source.select(id_col, F.lit(1))
        return bounded_sample(
            docs, labels, settings.max_examples, settings.max_bytes, id_col, text_col
        )

    corpus = _deduplicate_texts(
        docs.filter(F.col(id_col).isNotNull()).select(
            text_or_empty(text_col).alias("text")
        )
    )
    return fit_positive_unlabelled(
        sample_docs(confirmed), sample_docs(docs), prior, settings, corpus
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each row's full text; 0.5 or higher means toxic.

    Null text is scored as an empty string. Duplicate rows and other columns are preserved, and an existing
    ``score_col`` is replaced. Empty input returns an empty result.
    """
    return with_score(docs, model.probability, text_col, score_col)
