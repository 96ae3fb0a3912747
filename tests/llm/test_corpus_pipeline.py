import re
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from echoless.llm import queries
from echoless.llm.byte_bpe import Vocabulary
from echoless.llm.pieces import tokenizer_file
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sorted_row_reprs,
    with_clashing_columns,
)

ITEM = random_text(-1000, 20)
PASSAGE = random_text(-2000, 60)


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows) -> str:
        documents = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        # A made-up word serves as a placeholder for toxic language.
        is_toxic = F.col("text").contains("grumblewort").cast("int").alias("toxic")
        tables = {
            "documents": with_clashing_columns(documents),
            "labels": documents.select("doc_id", is_toxic, F.lit(1).alias("quality")),
            "benchmark": make_documents_df(spark, [(1, ITEM)], "item_id"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_all_stages_and_keeps_clean_rows(spark, corpus_of):
    clean_rows = [
        *edge_case_rows()[:-2],
        *((n, random_text(n, 40)) for n in range(100, 200)),
        (200, PASSAGE),
    ]
    rows_to_drop = [
        *((n, f"{random_text(n, 20)}. You grumblewort.") for n in range(300, 330)),
        (51, "twice"),
        (400, random_text(100, 40)),
        (401, random_text(101, 39)),
        (402, " ".join(random_text(0, 60_000).split()[900:990])),
        (403, f"{random_text(403, 30)} {ITEM[:90].upper()}"),
    ]
    duplicate_passage_row = (500, f"{random_text(500, 30)}\n{PASSAGE}\nThe end.")
    result = corpus_pipeline.run(
        spark, corpus_of([*clean_rows, *rows_to_drop, duplicate_passage_row])
    ).collect()

    tokens = Vocabulary.read(tokenizer_file(queries.BYTE_BPE_RANKS)).tokens
    actual = [
        (r.doc_id, b"".join(map(tokens.get, r.token_ids)).decode(), r.n_chars)
        for r in result
    ]
    expected = [*clean_rows, (500, f"{random_text(500, 30)}\nThe end.")]
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        (doc_id, text or "", None if text is None else len(text))
        for doc_id, text in expected
    )
    assert all(
        r.lossless and (r.toxicity, r.removed) == ("toxicity", "removed")
        for r in result
    )


def test_handles_empty_corpus(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).isEmpty()


def test_readme_example_runs(spark, corpus_dir):
    tables = ("documents", "labels", "benchmark")
    namespace = {
        name: spark.read.parquet(f"{corpus_dir}/{name}.parquet") for name in tables
    }
    readme = (files("echoless.llm") / "README.md").read_text("utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert 100 < namespace["clean"].count() < namespace["documents"].count()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.unigram_token_counts,
        queries.quality_scores,
        queries.token_store_round_trip,
    ],
)
def test_handles_corpus_with_only_null_and_empty_texts(spark, corpus_of, query):
    result = query(spark, corpus_of([(1, None), (2, ""), (3, "")]))
    assert sorted(row.doc_id for row in result.collect()) == [1, 2, 3]
