"""Queries that run the operators on a corpus directory. Each takes ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Vocabularies are read from $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm import byte_bpe
from echoless.llm.decontamination import find_contamination
from echoless.llm.html_extraction import extract_main_text, train_block_labeller
from echoless.llm.jaccard_join import similarity_classes
from echoless.llm.pieces import tokenizer_file
from echoless.llm.quality import score_quality, train_quality
from echoless.llm.suffix_dedup import remove_repeats
from echoless.llm.token_counts import UnigramModel, count_tokens
from echoless.llm.token_store import Encoder, TokenStore, with_checksums
from echoless.llm.top_k import is_finite, top_k
from echoless.llm.toxicity import score_toxicity, train_toxicity
from echoless.sources.captures import read_capture, repartition_for_parallelism
from echoless.sources.folders import create_workspace

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n : n + width - 1], ' ')
                FOR n IN range(1, len(words) - width + 2)]) AS stretch
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), occurrences AS (
    SELECT document.id, item.id AS item_id,
        unnest(range(document.start, document.start + document.width)) AS word
    FROM stretches document JOIN stretches item USING (stretch)
    WHERE item.is_item AND NOT document.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.components, candidate.components)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram overlap with a benchmark item."""
    benchmark = read_capture(spark, data_dir, "benchmark")
    contamination = find_contamination(_read_documents(spark, data_dir), benchmark)
    item_ids_str = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_str, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate."""
    pages = read_capture(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_for_parallelism(pages), train_block_labeller(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize to steps of 1/256 and find every 50th vector's top 5 neighbours by inner product."""
    quantized = F.transform(
        "embedding", lambda x: F.when(is_finite(x), F.floor(256 * x.cast("double")))
    )
    vectors = read_capture(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    model = UnigramModel.read(tokenizer_file(SENTENCE_PIECES))
    token_counts = count_tokens(_read_documents(spark, data_dir), model)
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard threshold 0.8 over word 5-grams."""
    return similarity_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on an 80% split of the labels."""
    documents = _read_documents(spark, data_dir)
    labels = training_labels(spark, data_dir, "quality")
    model = train_quality(documents, labels, metadata=["floor(log2(n_chars))"])
    return _select_predictions(
        score_quality(documents, model), "quality", QUALITY_THRESHOLD
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file(BYTE_BPE_RANKS))
    encoded = byte_bpe.encode(
        _read_documents(spark, data_dir), vocabulary, round_trip=True
    )
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and flag offending sentences, training on an 80% split of the labels."""
    documents = _read_documents(spark, data_dir)
    model = train_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    scored = score_toxicity(documents, model)
    return _select_predictions(scored, "toxicity", TOXICITY_THRESHOLD, "offending")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = remove_repeats(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a new store, then read back each document's offset and checksum."""
    encoder = Encoder.read(tokenizer_file(WORD_BPE_TOKENIZER), end_id=1, by_word=True)
    store = TokenStore(create_workspace(spark, "tokens"))
    store.write(read_capture(spark, data_dir, "documents"), encoder)
    return with_checksums(store.read()).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents that are not held out."""
    labels = read_capture(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_capture(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, *extra_cols: str
) -> DataFrame:
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
        *extra_cols,
    )
