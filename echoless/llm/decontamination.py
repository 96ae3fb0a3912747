"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into windows, each a set of word shingles with their positions. If a
document span must contain ``required`` of a window's ``n`` shingles, it contains at least one of
any ``n - required + 1`` (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins
in Data Cleaning", 2006). Only that many are used as join keys, choosing the rarest in the corpus.
Length and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008) prune the candidates, and the rest are verified against the actual words.

Document text is scanned once and never shuffled. A size-capped Bloom filter drops shingles that are
not in the benchmark before the join. Exceeding its capacity makes the join larger but does not
affect correctness.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
    to_structs,
)
from echoless.llm.frames import (
    document_key,
    merge_spans,
    scan,
    materialize_and_clean_shuffle,
    total_span_length,
    split_by_id_filter,
    sanitize_text,
    unique_temp_name,
)
from echoless.llm.words import FOLDED_WORD_PATTERN, Words, ngram_hashes

# The Bloom filter allocates a 64-bit cell per shingle, clamped to these limits (0.5 to 32 MB).
_MIN_FILTER_CELLS = 1 << 16
_MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark item's window to a document span of the same length.

    The span must contain at least the fraction ``containment`` of the window's shingles, each
    within ``drift`` words of its expected position. The defaults require an exact match of ten
    consecutive words. An item forms a single window if ``window_words`` is None or exceeds its
    length.
    """

    window_words: int | None = 10
    shingle_words: int = 5
    containment: float = 1.0
    drift: int = 0

    def __post_init__(self):
        too_short = (
            self.window_words is not None and self.window_words < self.shingle_words
        )
        if (
            too_short
            or self.shingle_words < 1
            or self.drift < 0
            or not 0 < self.containment <= 1
        ):
            raise ValueError(f"impossible rule: {self}")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for every input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. ``spans`` are the word index ranges that
    match a window, ``n_hit`` is their total length, and ``item_ids`` are the sorted matching ids.

    Rows with null or duplicate ids are each evaluated on their own text, regardless of length. Null
    or empty text has no words and, as a benchmark item, no windows. Items with a null id contribute
    to ``spans`` but not to ``item_ids``, and duplicate ids are listed once. An empty benchmark
    produces no matches.
    """
    scanned, windows, matches = _match_benchmark(documents, benchmark, rule)
    matched_items = (
        matches.select("document", "window")
        .join(windows.select("window", "item_id"), "window")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    contamination = merge_spans(matches.drop("window")).join(matched_items, "document")
    return (
        scanned.select("document", "n_words")
        .join(materialize_and_clean_shuffle(contamination), "document", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", total_span_length("spans"))
        .select("document.doc_id", "n_words", "n_hit", "spans", "item_ids")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    _, _, matches = _match_benchmark(documents, benchmark, rule)
    key_col = unique_temp_name()
    contaminated = materialize_and_clean_shuffle(
        matches.select(F.col("document").alias(key_col)).distinct()
    )
    candidate_docs, clean_docs = split_by_id_filter(
        documents, contaminated.select(f"{key_col}.doc_id")
    )
    return clean_docs.union(
        candidate_docs.join(contaminated, document_key() == F.col(key_col), "left_anti")
    )


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    windows = materialize_and_clean_shuffle(_build_item_windows(benchmark, rule))
    total_shingles, max_shingles, widths = windows.agg(
        F.sum("n"), F.max("n"), F.collect_set("width")
    ).first()
    scanned = materialize_and_clean_shuffle(
        _scan_shingles(
            documents, _build_bloom_filter(windows, total_shingles or 0), sorted(widths)
        )
    )
    docs_with_hits = scanned.filter(F.size("hits") > 0).dropDuplicates(["document"])
    hits = docs_with_hits.select("document", "n_words", F.inline("hits"))
    distinct_windows = windows.drop("item_id").dropDuplicates(["window"])
    candidates = _find_candidates(
        hits,
        materialize_and_clean_shuffle(_select_prefix_shingles(distinct_windows, hits)),
        rule.drift,
    )
    return (
        scanned,
        windows,
        materialize_and_clean_shuffle(
            _verify_candidates(candidates, hits, max_shingles or 1, rule.drift)
        ),
    )


def _build_item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Split items into distinct sliding windows, each with ``n`` shingles of ``width`` words."""
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(FOLDED_WORD_PATTERN), 0).alias(
        "words"
    )
    n_words = F.size("words")
    length, width = (
        F.least(n_words, F.lit(n)) for n in (rule.window_words, rule.shingle_words)
    )
    shingles = F.transform(
        F.sequence(F.lit(1), n_words - width + 1),
        lambda start: F.array_join(F.slice("words", start, width), " "),
    )
    containment = F.lit(rule.containment).cast("decimal(10, 9)")
    return (
        benchmark.select("item_id", words)
        .filter(n_words > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .select("item_id", F.slice("words", F.col("first"), length).alias("words"))
        .distinct()
        .select(
            "item_id",
            F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("window"),
            shingles.alias("shingles"),
            width.alias("width"),
            (n_words - width + 1).alias("n"),
        )
        .withColumn("required", F.ceil(containment * F.col("n")).cast("int"))
    )


def _bloom_indices_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        masks |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return (hashes & np.uint64(n_cells - 1)).view(np.int64), masks.view(np.int64)


def _build_bloom_filter(windows: DataFrame, n_shingles: int) -> np.ndarray:
    n_cells = min(
        max(_MIN_FILTER_CELLS, 1 << n_shingles.bit_length()), _MAX_FILTER_CELLS
    )

    def hash_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        hashes = words.hashes()
        starts = words.offsets[:-1]
        by_width = [
            ngram_hashes(hashes, n)[starts[words.counts == n]]
            for n in set(words.counts)
        ]
        return _bloom_indices_and_masks(np.concatenate(by_width), n_cells)

    masks = scan(
        windows.select(F.explode("shingles")), hash_batch, "cell int, bits long"
    )
    cell_masks = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(n_cells, np.int64)
    bloom[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom


def _scan_shingles(
    documents: DataFrame, bloom: np.ndarray, widths: list[int]
) -> DataFrame:
    """Return each row's ``hits``: the position and text of shingles that pass the Bloom filter."""

    def scan_batch(texts: pa.Array, keys: pa.Array) -> list:
        words = Words.of(texts)
        hashes = words.hashes()
        is_hit = np.zeros((len(hashes), len(widths)), bool)
        for width_index, width in enumerate(widths):
            starts, _ = words.gram_starts(width)
            cells, masks = _bloom_indices_and_masks(
                ngram_hashes(hashes, width)[starts], len(bloom)
            )
            is_hit[starts[bloom[cells] & masks == masks], width_index] = True
        hit_starts, width_index = np.nonzero(is_hit)
        width = np.array(widths, int)[width_index]
        offsets = np.searchsorted(hit_starts, words.offsets)
        word_indices = concat_ranges(hit_starts, width)
        lengths = words.ends[word_indices] - words.starts[word_indices]
        word_bytes = np.frombuffer(words.letters, np.uint8)[
            concat_ranges(words.starts[word_indices], lengths)
        ]
        word_strings = to_binary(word_bytes, lengths_to_offsets(lengths)).cast(
            pa.string()
        )
        hits = to_structs(
            position=hit_starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
            shingle=pc.binary_join(
                to_lists(word_strings, lengths_to_offsets(width)), " "
            ),
        )
        return [keys, words.counts, to_lists(hits, offsets)]

    schema = (
        "document struct<doc_id: long, text_hash: long>, n_words long, "
        "hits array<struct<position: long, shingle: string>>"
    )
    keyed_docs = documents.select(
        sanitize_text().alias("text"), document_key().alias("document")
    )
    return scan(keyed_docs, scan_batch, schema)


def _select_prefix_shingles(windows: DataFrame, hits: DataFrame) -> DataFrame:
    """Select each window's rarest shingles such that any match must contain at least one."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "place"
    )
    exploded_shingles = F.posexplode("shingles").alias("place", "shingle")
    return (
        windows.select("window", "n", "required", exploded_shingles)
        .join(hits.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter("rank <= n - required + 1 AND count IS NOT NULL")
        .select("window", "place", "shingle")
        .join(windows, "window")
    )


def _find_candidates(hits: DataFrame, prefixes: DataFrame, drift: int) -> DataFrame:
    """Generate candidate document-window pairs, with ``origin`` as the starting word index."""
    doc_position = F.col("position")
    window_position = F.col("place")
    n_doc_shingles = F.col("n_words") - F.col("width") + 1
    max_overlap_before = F.least(window_position, doc_position + drift)
    max_overlap_after = F.least(
        F.col("n") - window_position, n_doc_shingles - doc_position + drift
    )
    origins = F.sequence(
        doc_position - window_position - drift, doc_position - window_position + drift
    )
    return (
        hits.join(prefixes, "shingle")
        .filter(n_doc_shingles + 2 * drift >= F.col("required"))
        .filter(max_overlap_before + max_overlap_after >= F.col("required"))
        .withColumn("origin", F.explode(origins))
        .filter((doc_position - F.col("origin")).between(0, F.col("n") - 1))
        .select("document", "window", "origin", "shingles", "width", "n", "required")
    )


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, max_shingles: int, drift: int
) -> DataFrame:
    """Keep candidates with enough matching shingles and return the span covering those shingles.

    Hits are bucketed by position. Each candidate is joined only to the hits in its own bucket and
    the next, so the cost per candidate doesn't grow with document length.
    """

    def to_bucket(position_col: str) -> Column:
        return F.floor(F.col(position_col) / max_shingles)

    def is_match(hit: Column, shingle: Column, window_position: Column) -> Column:
        offset = hit.position - F.col("origin")
        in_range = offset.between(0, F.col("n") - 1) & (
            F.abs(offset - window_position) <= drift
        )
        return in_range & (hit.shingle == shingle)

    def count_matches(hit_array: Column) -> Column:
        return F.size(
            F.filter(
                "shingles",
                lambda s, p: F.exists(hit_array, lambda hit: is_match(hit, s, p)),
            )
        )

    bucketed_hits = (
        hits.withColumn(
            "section",
            F.explode(F.array(to_bucket("position") - 1, to_bucket("position"))),
        )
        .groupBy("document", "section")
        .agg(F.collect_list(F.struct("position", "shingle")).alias("nearby"))
    )
    matched_positions = F.filter(
        "nearby", lambda hit: count_matches(F.array(hit)) > 0
    ).position
    return (
        candidates.withColumn("section", to_bucket("origin"))
        .repartition("document", "section")
        .dropDuplicates(["document", "section", "window", "origin"])
        .join(bucketed_hits, ["document", "section"])
        .filter(count_matches(F.col("nearby")) >= F.col("required"))
        .withColumn("matched", matched_positions)
        .select(
            "document",
            "window",
            F.array_min("matched").alias("start"),
            (F.array_max("matched") + F.col("width")).alias("end"),
        )
    )
