"""Score toxicity with multiple-instance learning and locate the toxic sentences.

A document is a bag of sentences and is toxic if any sentence is. Per-sentence logistic scores are
combined by noisy-OR into a document score (Viola, Platt and Zhang, "Multiple Instance Boosting for
Object Detection", 2005). Only document-level labels are needed. Once one sentence explains a label,
the others are no longer pushed toward it, which is how the model learns to localize toxicity.

The features are hashed words and word stems. Spark counts them over the training sample and selects
the *cues*: features far more frequent in toxic documents. Scoring is map-only, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    run_offsets,
    segment_sums,
    to_lists,
    to_structs,
)
from echoless.llm.frames import annotate, scan, sanitize_text
from echoless.llm.training import Adam, SampleLimit, labelled_sample, sigmoid
from echoless.llm.words import Words

_STEM_BYTES = (4, 6)
# A cue must reach this lift in toxic versus clean documents and pass a G-test at p = 0.01.
_MIN_LIFT, _MIN_EVIDENCE = 3.0, 6.63
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray  # feature hashes
    weights: np.ndarray  # non-negative contribution of each cue to the sentence logit
    bias: float  # logit of a sentence without cues
    leak: float  # logit of a document being toxic when none of its sentences is


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    max_cues: int = 20_000,
    l1_penalty: float = 0.25,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``).

    ``l1_penalty`` controls the sparsity of the weights. No cues are selected unless both classes
    are present. With no examples at all, the model scores every document as clean.
    """
    examples = labelled_sample(documents, labels, sample_limit)
    cues = _find_cues(examples, max_cues)

    def build_bags(texts: pa.Array, *extra_columns: pa.Array) -> list:
        words = Words.of(texts)
        sentence_starts, offsets = _split_sentences(words)
        sentence_idx, cue_idx = _cues_in_sentences(words, sentence_starts, cues)
        entries = to_structs(sentence=sentence_idx, cue=cue_idx)
        return [
            np.diff(offsets),
            to_lists(entries, np.searchsorted(sentence_idx, offsets)),
            *extra_columns,
        ]

    schema = "sentences int, entries array<struct<sentence: int, cue: int>>, label int, draw long"
    return _fit(
        scan(examples, build_bags, schema).toArrow().sort_by("draw"), cues, l1_penalty
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending``, the sentences scoring at or above the threshold.

    Each offending sentence has a ``score`` and code point offsets ``start`` and ``end``. Each row
    is scored independently on its full text, regardless of its id. Null or empty texts have no
    sentences and get the minimum possible score.
    """

    def score_batch(texts: pa.Array) -> list:
        words = Words.of(texts)
        sentence_starts, offsets = _split_sentences(words)
        sentence_idx, cue_idx = _cues_in_sentences(words, sentence_starts, model.cues)
        logits = model.bias + np.bincount(
            sentence_idx, model.weights[cue_idx], len(sentence_starts) - 1
        )
        hazard = segment_sums(_softplus(logits), offsets) + _softplus(model.leak)

        scores = sigmoid(logits)
        flagged_idx = np.flatnonzero(scores >= sentence_threshold)
        flagged_offsets = np.searchsorted(flagged_idx, offsets)
        text_idx = parent_indices(flagged_offsets)
        offending = to_structs(
            start=words.characters_before(
                text_idx, words.starts[sentence_starts[flagged_idx]]
            ),
            end=words.characters_before(
                text_idx, words.ends[sentence_starts[flagged_idx + 1] - 1]
            ),
            score=scores[flagged_idx],
        )
        return [-np.expm1(-hazard), to_lists(offending, flagged_offsets)]

    schema = "toxicity double, offending array<struct<start: long, end: long, score: double>>"
    return annotate(documents, score_batch, schema, sanitize_text())


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Return the negative log probability of *not* being toxic, which is additive under noisy-OR."""
    return np.logaddexp(0.0, logits)


def _split_sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as word offsets, and text boundaries as sentence offsets."""
    data = np.frombuffer(words.data, np.uint8)
    is_boundary = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    sentence_starts = np.append(
        0, np.searchsorted(words.starts, np.flatnonzero(is_boundary))
    )
    sentence_starts = sentence_starts[is_run_start(sentence_starts)]
    return sentence_starts, np.searchsorted(sentence_starts, words.offsets)


def _hash_word_features(words: Words) -> np.ndarray:
    """Return one row per word, containing the word hash and its stem hashes."""
    stem_hashes = (words.hashes(length) + np.uint64(length) for length in _STEM_BYTES)
    return np.column_stack([words.hashes(), *stem_hashes]).view(np.int64)


def _cues_in_sentences(
    words: Words, sentence_starts: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of every cue occurrence, in text order."""
    features = _hash_word_features(words)
    cue_idx = pc.index_in(features.ravel(), value_set=pa.array(cues))
    match_idx = np.flatnonzero(cue_idx.is_valid().to_numpy(zero_copy_only=False))
    sentence_idx = (
        np.searchsorted(sentence_starts, match_idx // features.shape[1], "right") - 1
    )
    return sentence_idx, cue_idx.take(match_idx).to_numpy()


def _find_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    def count_doc_frequencies(texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        sorted_features = (
            np.sort(rows, None)
            for rows in np.split(_hash_word_features(words), words.offsets[1:-1])
        )
        distinct_features = [
            features[is_run_start(features)] for features in sorted_features
        ]
        features = np.concatenate(distinct_features)
        is_toxic = np.repeat(labels.to_numpy(), list(map(len, distinct_features)))
        order = np.argsort(features)
        feature_offsets = run_offsets(features[order])
        toxic_counts = segment_sums(is_toxic[order], feature_offsets)
        return [
            features[order[feature_offsets[:-1]]],
            toxic_counts,
            np.diff(feature_offsets) - toxic_counts,
        ]

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    label = F.col("label")
    n_toxic, n_clean = examples.agg(
        F.count_if(label == 1), F.count_if(label == 0)
    ).first()
    if not (n_toxic and n_clean):
        return np.empty(0, np.int64)
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    pooled_rate = (toxic_count + clean_count) / (n_toxic + n_clean)
    g_statistic = sum(
        g_test_term(count, pooled_rate * total)
        + g_test_term(total - count, (1 - pooled_rate) * total)
        for count, total in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    schema = "feature long, toxic long, clean long"
    cues = (
        scan(
            examples.select("text", "label"),
            count_doc_frequencies,
            schema,
            slice_bytes=2 << 20,
        )
        .groupBy("feature")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter(
            (toxic_count / n_toxic >= _MIN_LIFT * clean_count / n_clean)
            & (g_statistic >= _MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_cues)
    )
    return cues.toArrow()["feature"].to_numpy()


def _fit(bags: pa.Table, cues: np.ndarray, l1_penalty: float) -> ToxicityModel:
    """Maximize the likelihood of the document labels. Sentences without cues enter only as counts."""
    is_toxic = bags["label"].to_numpy() == 1
    entries, offsets = from_lists(bags["entries"].combine_chunks())
    cue_idx = entries.field("cue").to_numpy()
    entry_bag_idx = parent_indices(offsets)
    sentence_offsets = run_offsets(entry_bag_idx, entries.field("sentence").to_numpy())
    sentence_idx = parent_indices(sentence_offsets)
    bag_idx = entry_bag_idx[sentence_offsets[:-1]]
    n_with_cues = np.bincount(bag_idx, minlength=len(bags))
    n_without_cues = bags["sentences"].to_numpy() - n_with_cues
    bag_offsets = lengths_to_offsets(n_with_cues)

    weights = np.ones(len(cues))
    bias = np.array(-7.0)
    leak = np.array(-4.0)
    optimizer = Adam([weights, bias, leak])
    for step in range(_TRAINING_STEPS):
        logits = bias + segment_sums(weights[cue_idx], sentence_offsets)
        hazard = (
            segment_sums(_softplus(logits), bag_offsets)
            + n_without_cues * _softplus(bias)
            + _softplus(leak)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[bag_idx] * sigmoid(logits)
        gradients = (
            np.bincount(cue_idx, logit_grad[sentence_idx], len(cues)) + l1_penalty,
            logit_grad.sum() + hazard_grad @ n_without_cues * sigmoid(bias),
            hazard_grad.sum() * sigmoid(leak),
        )
        optimizer.step(gradients, rate=0.3 * (1 - step / _TRAINING_STEPS))
        weights.clip(0, None, out=weights)
    return ToxicityModel(
        cues[weights > 0], weights[weights > 0], float(bias), float(leak)
    )
