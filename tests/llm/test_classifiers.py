import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoless.llm import queries
from echoless.llm.quality import (
    FactorizationMachine,
    SparseRows,
    score_quality,
    train_quality,
)
from echoless.llm.toxicity import score_toxicity, train_toxicity
from echoless.llm.training import SampleLimit, labelled_sample
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# A made-up word serves as a placeholder for toxic language.
INSULT = "Go away, you grumblewort"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def story(seed: int, is_toxic: bool) -> str:
    sentences = [
        random_text(10 * seed + n, 6, vocabulary=50).replace("w1", "é")
        for n in range(6)
    ]
    sentences[seed % 6] = INSULT if is_toxic else "Go away, you dear"
    return ". ".join(sentences)


def test_locates_toxic_sentences_from_document_level_labels(spark):
    documents = make_documents_df(
        spark, ((n, story(n, n % 5 == 0)) for n in range(100, 300))
    )
    labels = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(100, 300)])
    model = train_toxicity(with_clashing_columns(documents), labels)

    toxic_rows = [(70, story(1003, True)), (71, f"{random_text(1, 60_000)}\n{INSULT}")]
    held_out_df = make_documents_df(
        spark, [*edge_case_rows(), (69, story(1002, False)), *toxic_rows]
    )
    rows = score_toxicity(with_clashing_columns(held_out_df), model).collect()
    assert len(rows) == held_out_df.count()
    for row in rows:
        assert (row.toxicity > 0.5) == (
            row.doc_id in (70, 71)
        ) and 0 <= row.toxicity <= 1
        sentences = [row.text[span.start : span.end] for span in row.offending]
        assert sentences == [INSULT] * (row.doc_id in (70, 71))
    assert rows[0].toxicity == rows[1].toxicity == min(row.toxicity for row in rows)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array(0.3), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    rows = SparseRows(
        np.array([0, 2, 4, 1, 2]), rng.normal(size=5), np.array([0, 3, 3, 5])
    )
    entries = list(zip(rows.features, rows.values))
    expected = [
        0.3
        + sum(model.weights[n] * x for n, x in row)
        + sum(
            model.factors[:, m] @ model.factors[:, n] * x * y
            for (m, x), (n, y) in combinations(row, 2)
        )
        for row in (entries[:3], [], entries[3:])
    ]
    assert model.logits(rows)[0] == pytest.approx(expected)

    labels = np.array([1, 0, 0])
    gradient = model.gradients(rows, labels)[2][1, 2]
    loss_before = np.logaddexp(0, model.logits(rows)[0] * (1 - 2 * labels)).mean()
    model.factors[1, 2] += 1e-6
    loss_after = np.logaddexp(0, model.logits(rows)[0] * (1 - 2 * labels)).mean()
    assert (loss_after - loss_before) / 1e-6 == pytest.approx(gradient, rel=1e-3)


def test_quality_model_learns_nonlinear_feature_interaction(spark):
    rows = [(n, "recipe " * 3 if n % 2 else "sonnet " * 3) for n in range(400)]
    documents = make_documents_df(
        spark, ((n, text + random_text(n, 3)) for n, text in rows)
    )
    documents = with_clashing_columns(documents).withColumn(
        "site", F.expr("doc_id % 4 < 2")
    )
    true_labels = {n: int(n % 2 == (n % 4 < 2)) for n in range(400)}
    model = train_quality(
        documents, make_labels_df(spark, list(true_labels.items())[:300]), ["site"]
    )
    held_out_rows = score_quality(documents.filter("doc_id >= 300"), model).collect()
    assert all((row.quality > 0.5) == true_labels[row.doc_id] for row in held_out_rows)

    edge_case_df = make_documents_df(spark, edge_case_rows()).withColumn(
        "site", F.lit(None)
    )
    scores = [row.quality for row in score_quality(edge_case_df, model).collect()]
    assert len(scores) == len(edge_case_rows()) and scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (5, 1)], [(0, 0), (5, 0)]])
def test_training_handles_empty_and_single_class_labels(spark, labels):
    documents = make_documents_df(spark, edge_case_rows()[:8])
    expected = max([0, *dict(labels).values()])
    toxicity_model = train_toxicity(documents, make_labels_df(spark, labels))
    quality_model = train_quality(documents, make_labels_df(spark, labels))
    for row in score_quality(
        score_toxicity(documents, toxicity_model), quality_model
    ).collect():
        assert round(row.toxicity) == round(row.quality) == expected
    assert score_quality(
        score_toxicity(make_documents_df(spark, []), toxicity_model), quality_model
    ).isEmpty()


def test_sample_respects_limits_and_ignores_invalid_labels(spark):
    documents = make_documents_df(
        spark, [*((n, f"text {n:05}") for n in range(50)), (1, "text 00001")]
    )
    edge_case_labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]
    )
    assert [
        row[:2]
        for row in labelled_sample(documents, edge_case_labels, SampleLimit()).collect()
    ] == [("text 00001", 1)]
    labels = make_labels_df(spark, [(n, 0) for n in range(50)])
    assert labelled_sample(documents, labels, SampleLimit(rows=9)).count() == 9
    assert labelled_sample(documents, labels, SampleLimit(text_bytes=45)).count() == 4


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_per_class_recall_on_held_out_documents(
    spark, data_root, query, label, threshold
):
    data_dir = data_root / "sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = query(spark, str(data_dir)).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    recalls = [
        np.mean(
            [
                row.predicted == value
                for row in rows
                if row.held_out and row[label] == value
            ]
        )
        for value in (0, 1)
    ]
    assert min(recalls) > 0.85 and max(recalls) > 0.98
