"""Turn raw documents into clean, deduplicated token ids for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a corpus directory as described in
``echoless.llm.queries``. All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm import byte_bpe
from echoless.llm.decontamination import drop_contaminated
from echoless.llm.frames import (
    materialize_and_clean_shuffle,
    sanitize_text,
    unique_temp_name,
)
from echoless.llm.jaccard_join import drop_near_duplicates
from echoless.llm.pieces import tokenizer_file
from echoless.llm.queries import BYTE_BPE_RANKS, TOXICITY_THRESHOLD, training_labels
from echoless.llm.suffix_dedup import remove_repeats
from echoless.llm.toxicity import score_toxicity, train_toxicity
from echoless.sources.captures import read_capture


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop documents it scores as toxic."""
    training_docs = read_capture(spark, sf_dir, "documents")
    model = train_toxicity(training_docs, training_labels(spark, sf_dir, "toxic"))
    row_col = unique_temp_name()
    scored = score_toxicity(docs.select("text", F.struct("*").alias(row_col)), model)
    return scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select(f"{row_col}.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    row_col = unique_temp_name()
    metadata = F.struct("*").dropFields("text").alias(row_col)
    deduplicated = remove_repeats(docs.select("doc_id", "text", metadata))
    is_modified = F.col("n_removed_words") > 0
    overrides = {
        "text": F.col("text"),
        "n_chars": F.when(is_modified, F.length("text")).otherwise(
            F.col(row_col)["n_chars"]
        ),
    }
    columns = (
        overrides.get(name, F.col(row_col)[name]).alias(name) for name in docs.columns
    )
    return deduplicated.filter(~is_modified | F.col("text").rlike(r"\S")).select(
        *columns
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_capture(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(BYTE_BPE_RANKS))
    return (
        byte_bpe.encode(docs, vocabulary, round_trip=True)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("lossless", F.col("decoded") == sanitize_text().cast("binary"))
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_capture(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
