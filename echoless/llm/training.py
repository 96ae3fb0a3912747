"""Shared classifier training utilities: bounded sampling and an optimizer."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.llm.frames import materialize_and_clean_shuffle, sanitize_text


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text bytes of a training sample. Texts are never truncated.

    Rows are selected in hash order, so the sample is independent of the physical data layout.
    """

    rows: int = 20_000
    text_bytes: int = 128 << 20


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit,
    *extra_columns: str,
) -> DataFrame:
    """Return a sample with ``text``, ``label``, ``extra_columns`` and the sampling key ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 and rows with a null id are
    ignored. Examples are deduplicated by text, and conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_limit.rows)
    )
    examples = (
        documents.select("doc_id", "text", *extra_columns)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64(sanitize_text()).alias("draw"))
        .agg(
            F.max(
                F.struct("label", *extra_columns, sanitize_text().alias("text"))
            ).alias("example")
        )
        .select(
            "example.text",
            "example.label",
            *(f"example.{name}" for name in extra_columns),
            "draw",
        )
    )
    return take_bounded_sample(materialize_and_clean_shuffle(examples), sample_limit)


def take_bounded_sample(examples: DataFrame, sample_limit: SampleLimit) -> DataFrame:
    """Return the rows with the smallest ``draw`` values, up to the row and byte limits.

    Rows with the same ``draw`` count once toward the limits. The input is scanned twice.
    """
    sizes = examples.select("draw", F.octet_length("text").alias("size")).distinct()
    candidates = sizes.orderBy("draw").limit(sample_limit.rows).toArrow()
    n_selected = np.searchsorted(
        np.cumsum(candidates["size"].to_numpy()), sample_limit.text_bytes, "right"
    )
    cutoff = candidates["draw"][n_selected - 1].as_py() if n_selected else None
    return examples.filter(F.col("draw") <= F.lit(cutoff))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
