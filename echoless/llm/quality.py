"""Score quality with a factorization machine (Rendle, 2010).

Each document is a sparse vector of hashed words, binned structural statistics and metadata. Every
feature has a weight and a small vector of latent factors, and each pairwise interaction is the
inner product of two factor vectors. The effect of a feature such as "many symbols" can therefore
depend on the words it occurs with. The sum over all pairs takes linear time, because it equals
0.5 * (square of the sum - sum of the squares). Scoring is map-only and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_lists,
)
from echoless.llm.frames import annotate, scan, sanitize_text
from echoless.llm.training import Adam, SampleLimit, labelled_sample, sigmoid
from echoless.llm.words import Words

# Byte classes whose relative frequencies describe a text's structure.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!?",
    b"#$%&*+/<=>@\\^_`{|}~",
    b"\n",
)
_BYTE_TO_CLASS = bytes(
    next((n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class), 0)
    for byte in range(256)
)

# Feature index layout: word hash buckets, then statistic bins, then metadata buckets.
_WORD_BITS = 15
_STATISTICS = len(_BYTE_CLASSES) + 6
_BINS = 12
_METADATA_BUCKETS = 1 << 10
_BIN_OFFSET = 1 << _WORD_BITS
_METADATA_OFFSET = _BIN_OFFSET + _STATISTICS * (_BINS + 1)
_NUM_FEATURES = _METADATA_OFFSET + _METADATA_BUCKETS

_BATCH, _STEPS, _L2_PENALTY = 64, 300, 1e-3


@dataclass(frozen=True)
class SparseRows:
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray  # (n_features,)
    factors: np.ndarray  # (rank, n_features)

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and its weighted sum for each factor."""

        def weighted_sums(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
            return segment_sums(coefficients[rows.features] * values, rows.offsets)

        factor_sums = np.array(
            [weighted_sums(factor, rows.values) for factor in self.factors]
        )
        sum_of_squares = weighted_sums(
            np.square(self.factors).sum(axis=0), np.square(rows.values)
        )
        interactions = 0.5 * (np.square(factor_sums).sum(axis=0) - sum_of_squares)
        return (
            self.bias + weighted_sums(self.weights, rows.values) + interactions,
            factor_sums,
        )

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, len(self.weights)).astype(
                self.weights.dtype
            )

        logits, factor_sums = self.logits(rows)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        row_idx = parent_indices(rows.offsets)
        entry_grads = d_logits[row_idx] * rows.values
        sum_terms = np.array(
            [
                sum_by_feature(entry_grads * factor_sum[row_idx])
                for factor_sum in factor_sums
            ]
        )
        self_terms = self.factors * sum_by_feature(entry_grads * rows.values)
        return [d_logits.sum(), sum_by_feature(entry_grads), sum_terms - self_terms]


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    metadata: tuple[str, ...]


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    sample_limit: SampleLimit = SampleLimit(rows=10_000, text_bytes=48 << 20),
) -> QualityModel:
    """Train on a bounded sample of the documents listed in ``labels`` (``doc_id``, ``label``).

    ``metadata`` lists SQL expressions over the document columns. Each is a categorical feature,
    with null as its own category. With no training examples, every document scores 0.5.
    """

    def vectorize(
        texts: pa.Array, labels: pa.Array, categories: pa.Array, sample_keys: pa.Array
    ) -> list:
        rows = _build_feature_vectors(texts, categories)
        features, values = (
            to_lists(flat, rows.offsets) for flat in (rows.features, rows.values)
        )
        return [features, values, labels, sample_keys]

    with_categories = documents.select(
        "doc_id", "text", _hash_metadata(metadata).alias("categories")
    )
    examples = labelled_sample(with_categories, labels, sample_limit, "categories")
    schema = "features array<int>, values array<float>, label int, draw long"
    table = scan(examples, vectorize, schema).toArrow().sort_by("draw")
    features, offsets = from_lists(table["features"].combine_chunks())
    values, _ = from_lists(table["values"].combine_chunks())
    rows = SparseRows(features.to_numpy(), values.to_numpy(), offsets)
    return QualityModel(_fit(rows, table["label"].to_numpy(), rank), tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column with the predicted probability of label 1.

    Each row is scored independently on its full text and metadata, regardless of its id. Null or
    empty text is scored as having no words and all-zero statistics.
    """

    def score_batch(texts: pa.Array, categories: pa.Array) -> list[np.ndarray]:
        logits, _ = model.machine.logits(_build_feature_vectors(texts, categories))
        return [sigmoid(logits.astype(float))]

    return annotate(
        documents,
        score_batch,
        "quality double",
        sanitize_text(),
        _hash_metadata(model.metadata),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        F.hash(F.lit(n), F.expr(expr).cast("string")) for n, expr in enumerate(metadata)
    )
    return F.array(*(F.pmod(h, F.lit(_METADATA_BUCKETS)) for h in hashes)).cast(
        "array<int>"
    )


def _build_feature_vectors(texts: pa.Array, categories: pa.ListArray) -> SparseRows:
    """Build a sparse feature vector for each text.

    Words are weighted by the square root of their relative term frequency. Each statistic is
    linearly interpolated between two adjacent bins.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    buckets = (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    term_keys = np.sort(parent_indices(words.offsets) << _WORD_BITS | buckets)
    runs = run_offsets(term_keys)
    term_keys = term_keys[runs[:-1]]
    term_offsets = np.searchsorted(runs, words.offsets)
    term_freqs = np.diff(runs) / n_words[term_keys >> _WORD_BITS]

    scaled = _BINS * _structural_features(words, hashes, term_freqs, term_offsets).clip(
        0, 1 - 1e-9
    )
    lower_bins = _BIN_OFFSET + (_BINS + 1) * np.arange(_STATISTICS) + scaled.astype(int)
    metadata = _METADATA_OFFSET + categories.flatten().to_numpy().reshape(
        len(texts), -1
    )
    fixed_features = np.hstack([lower_bins, lower_bins + 1, metadata])
    fixed_values = np.hstack([1 - scaled % 1, scaled % 1, np.ones(metadata.shape)])

    ends = np.repeat(term_offsets[1:], fixed_features.shape[1])
    return SparseRows(
        np.insert(term_keys & (_BIN_OFFSET - 1), ends, fixed_features.ravel()),
        np.insert(np.sqrt(term_freqs, dtype=np.float32), ends, fixed_values.ravel()),
        term_offsets + fixed_features.shape[1] * np.arange(len(term_offsets)),
    )


def _structural_features(
    words: Words, hashes: np.ndarray, term_freqs: np.ndarray, term_offsets: np.ndarray
) -> np.ndarray:
    """Return a row of statistics on a 0-1 scale per text. Square roots spread out small ratios."""
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_starts)
    classes = np.frombuffer(bytearray(words.data).translate(_BYTE_TO_CLASS), np.uint8)
    classes[words.text_starts[1:] - 1] = 0
    positions = np.flatnonzero(classes != 0)
    classes, class_offsets = classes[positions], np.searchsorted(
        positions, words.text_starts
    )
    lengths = words.ends - words.starts
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    small_ratios = [
        *(
            segment_sums(classes == n + 1, class_offsets, int) / n_bytes
            for n in range(len(_BYTE_CLASSES))
        ),
        segment_sums(repeats_previous, words.offsets, int) / n_words,
        segment_sums(np.square(term_freqs), term_offsets),
    ]
    return np.column_stack(
        [
            *np.sqrt(small_ratios),
            np.log1p(words.counts) / math.log(100_000),
            segment_sums(lengths, words.offsets) / n_words / 16,
            segment_sums(lengths <= 3, words.offsets, int) / n_words,
            np.diff(term_offsets) / n_words,
        ]
    )


def _fit(rows: SparseRows, labels: np.ndarray, rank: int) -> FactorizationMachine:
    rng = np.random.default_rng(0)
    seen = np.bincount(rows.features, minlength=_NUM_FEATURES) > 0
    factors = (rng.normal(0, 0.05, (rank, _NUM_FEATURES)) * seen).astype(np.float32)
    model = FactorizationMachine(
        np.zeros((), np.float32), np.zeros_like(factors[0]), factors
    )
    parameters = model.bias, model.weights, model.factors
    optimizer = Adam(parameters)
    for step in range(_STEPS if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH)
        gradients = model.gradients(rows.take(batch), labels[batch])
        regularized = [
            gradient + _L2_PENALTY * p for gradient, p in zip(gradients, parameters)
        ]
        optimizer.step(regularized, rate=0.03 * (1 - step / _STEPS))
    return model
