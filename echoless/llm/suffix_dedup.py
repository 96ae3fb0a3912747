"""Remove passages that already appear in an earlier document, using a sparse suffix array.

A *window* is ``min_words`` consecutive words. Its minimiser, or *seed*, is the shorter n-gram in it
with the smallest hash, and its *anchor* is the position where that seed starts (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Identical windows have
their anchor at the same offset, and neighbouring windows usually share an anchor, so only about one
suffix in twenty needs to be indexed.

Suffixes whose seed occurs more than once are sorted and compared with their neighbours, which
extends matches to the right. Sorting by the reversed preceding words extends matches to the left.
Suffixes that match far enough on both sides share a window, whether or not they are adjacent.

All suffixes of a seed must be in the same partition. To avoid skew, the windows of very frequent
seeds are sorted individually instead, after a map-side combine. Both paths give the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    from_binary,
    from_lists,
    mix64,
    is_run_start,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
    to_structs,
)
from echoless.llm.frames import (
    annotate,
    ddl_to_arrow_schema,
    document_key,
    select_texts_with_ids,
    merge_spans,
    apply_per_group,
    scan,
    materialize_and_clean_shuffle,
    total_span_length,
    split_by_id_filter,
    sanitize_text,
    unique_temp_name,
)
from echoless.llm.words import VERBATIM_TABLE, Words, ngram_hashes

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_REMOVED_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SUFFIX_SCHEMA = (
    "seed long, suffix binary, before binary, doc_id long, text_hash long, position int, "
    "min_lead int, max_lead int"
)
# A window of a frequent seed. Windows shuffled to the same task are packed into one binary value.
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("repeat", "?"),
    ]
)
_WINDOWS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class RepeatRule:
    """Settings for passage deduplication.

    Any run of ``min_words`` consecutive words is removed if it also appears in a document with a
    smaller id. With ``within_documents``, an earlier occurrence in the same document also counts.
    ``frequent_seed`` only selects how a seed's suffixes are sorted and never affects the result.
    """

    min_words: int = 50
    within_documents: bool = False
    frequent_seed: int = 1000

    def __post_init__(self):
        if self.min_words < 2:
            raise ValueError("a passage has at least two words")

    @property
    def seed_words(self) -> int:
        return math.ceil(self.min_words / 3)

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets (leads) within a window."""
        return self.min_words - self.seed_words + 1


def remove_repeats(documents: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``n_removed_words`` and ``removed``.

    ``removed`` lists the passages as code point ranges in the original text. Each passage's
    trailing whitespace is removed with it. Words are delimited by ASCII whitespace and compared by
    hash, preserving case and punctuation.

    Every row is kept and its full text is processed, regardless of length. Null, empty and short
    texts are left unchanged, as are rows with a null id, which are excluded from matching. Rows
    that share an id count as one document, so duplicate rows do not match each other.
    """
    key_col = unique_temp_name()
    spans = unique_temp_name()
    original_text_col = unique_temp_name()
    repeats = materialize_and_clean_shuffle(
        merge_spans(_find_repeated_spans(documents, rule))
    ).toDF(key_col, spans)
    candidates, unaffected = split_by_id_filter(
        documents, repeats.select(f"{key_col}.doc_id")
    )
    with_spans = candidates.join(repeats, document_key() == F.col(key_col), "left")
    with_spans = with_spans.withColumn(original_text_col, F.col("text"))
    deduplicated = (
        annotate(
            with_spans,
            _remove_spans,
            f"text string, removed {_REMOVED_SPANS_TYPE}",
            sanitize_text(),
            F.col(spans),
        )
        .withColumn(
            "text",
            F.when(F.col(spans).isNull(), F.col(original_text_col)).otherwise(
                F.col("text")
            ),
        )
        .withColumn("n_removed_words", F.zeroifnull(total_span_length(spans)))
        .drop(key_col, spans, original_text_col)
    )
    defaults = {
        "removed": F.array().cast(_REMOVED_SPANS_TYPE),
        "n_removed_words": F.lit(0).cast("long"),
    }
    return unaffected.withColumns(defaults).union(deduplicated)


def _find_repeated_spans(documents: DataFrame, rule: RepeatRule) -> DataFrame:
    """Return repeated word ranges as (``document``, ``start``, ``end``) rows, which may overlap."""

    def extract_seeds(texts: pa.Array, *key_columns: pa.Array) -> list:
        anchors = _Anchors.of(texts, rule)
        offsets = np.searchsorted(anchors.text, np.arange(len(texts) + 1))
        return [*key_columns, to_lists(anchors.seed, offsets)]

    texts = select_texts_with_ids(documents)
    seeds = materialize_and_clean_shuffle(
        scan(texts, extract_seeds, "doc_id long, text_hash long, seeds array<long>")
    )
    anchors = seeds.select(
        *_DOCUMENT_KEY_COLUMNS, F.posexplode("seeds").alias("anchor", "seed")
    )
    repeated_seeds = materialize_and_clean_shuffle(
        anchors.groupBy("seed").count().filter("count > 1")
    )
    is_frequent = F.col("count") > rule.frequent_seed
    candidate_anchors = materialize_and_clean_shuffle(
        anchors.join(repeated_seeds, "seed")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.collect_set(F.when(~is_frequent, F.col("anchor"))).alias("rare"),
            F.collect_set(F.when(is_frequent, F.col("anchor"))).alias("frequent"),
        )
    )
    prefiltered, _ = split_by_id_filter(documents, candidate_anchors)
    candidates = materialize_and_clean_shuffle(
        select_texts_with_ids(prefiltered).join(
            candidate_anchors, _DOCUMENT_KEY_COLUMNS
        )
    )

    spans = _find_repeats_by_suffix(candidates.filter("size(rare) > 0"), rule)
    if (
        n_frequent_anchors := repeated_seeds.filter(is_frequent)
        .agg(F.sum("count"))
        .first()[0]
    ):
        spans = spans.union(
            _find_repeats_by_window(
                candidates.filter("size(frequent) > 0"), n_frequent_anchors, rule
            )
        )
    return spans.select(
        F.struct(*_DOCUMENT_KEY_COLUMNS).alias("document"), "start", "end"
    )


@dataclass(frozen=True)
class _Anchors:
    """The anchors of a batch of texts, in order."""

    hashes: np.ndarray  # hashes of all words in the batch
    word: np.ndarray  # each anchor's index into hashes
    text: np.ndarray  # index of the text that contains the anchor
    position: np.ndarray  # the anchor's word position in that text
    seed: np.ndarray
    min_lead: np.ndarray  # the anchor's offset in its last window
    max_lead: np.ndarray  # the anchor's offset in its first window

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        rule: RepeatRule,
        anchor_indices: pa.ListArray | None = None,
    ) -> "_Anchors":
        """Compute all anchors, or only those listed in ``anchor_indices`` for each text."""
        words = Words.of(texts, VERBATIM_TABLE)
        hashes = words.hashes()
        seeds = ngram_hashes(hashes, rule.seed_words)
        # Pack the position into the low bits so that ties resolve to the leftmost smallest seed.
        minimisers = seeds << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
        covered = 1
        while covered < rule.leads:
            step = min(covered, rule.leads - covered)
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            covered += step
        window_starts, _ = words.gram_starts(rule.min_words)
        window_anchors = minimisers[window_starts].astype(np.uint32).astype(np.int64)

        runs = run_offsets(window_anchors)
        offsets = np.searchsorted(window_anchors[runs[:-1]], words.offsets)
        selected = np.arange(len(runs) - 1)
        text_idx = parent_indices(offsets)
        if anchor_indices is not None:
            flat_indices, list_offsets = from_lists(anchor_indices)
            text_idx = parent_indices(list_offsets)
            selected = offsets[text_idx] + flat_indices.to_numpy()
        word_idx = window_anchors[runs[selected]]
        leads = (
            word_idx - window_starts[runs[selected + 1] - 1],
            word_idx - window_starts[runs[selected]],
        )
        return cls(
            hashes,
            word_idx,
            text_idx,
            word_idx - words.offsets[text_idx],
            seeds[word_idx].view("i8"),
            *leads,
        )


def _find_repeats_by_suffix(candidates: DataFrame, rule: RepeatRule) -> DataFrame:
    schema = ddl_to_arrow_schema(_SPAN_SCHEMA)

    def extract_suffixes(
        texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array, anchor_indices
    ) -> list:
        anchors = _Anchors.of(texts, rule, anchor_indices)
        word_hashes = anchors.hashes.astype(np.uint32)

        def gather_context(offsets: np.ndarray, lengths: np.ndarray) -> pa.Array:
            rows = word_hashes.take(anchors.word[:, None] + offsets, mode="clip")
            rows *= np.arange(len(offsets)) < lengths[:, None]
            return to_binary(
                rows.tobytes(), np.arange(len(rows) + 1) * len(offsets) * rows.itemsize
            )

        return [
            anchors.seed,
            gather_context(
                np.arange(rule.min_words), rule.min_words - anchors.min_lead
            ),
            gather_context(-np.arange(1, rule.leads), anchors.max_lead),
            doc_ids.take(anchors.text),
            text_hashes.take(anchors.text),
            anchors.position,
            anchors.min_lead,
            anchors.max_lead,
        ]

    def match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_seed(batches):
            yield pa.record_batch(_extend_matches(batch, rule), schema)

    suffixes = scan(
        candidates.select("text", *_DOCUMENT_KEY_COLUMNS, "rare"),
        extract_suffixes,
        _SUFFIX_SCHEMA,
    )
    sorted_suffixes = suffixes.repartition("seed").sortWithinPartitions(
        "seed", "suffix"
    )
    return sorted_suffixes.mapInArrow(match_suffixes, _SPAN_SCHEMA)


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        seeds = batch["seed"].to_numpy()
        if last_seed_start := np.searchsorted(seeds, seeds[-1]):
            yield batch[:last_seed_start]
        pending = [batch[last_seed_start:]]
    yield from pending


def _extend_matches(suffixes: pa.RecordBatch, rule: RepeatRule) -> list[np.ndarray]:
    """Return the span covering each sorted suffix's windows that also occur earlier, if any."""
    names = "seed", *_DOCUMENT_KEY_COLUMNS, "position", "min_lead", "max_lead"
    seed, doc_id, text_hash, position, min_lead, max_lead = (
        suffixes[n].to_numpy() for n in names
    )
    left_order = pc.sort_indices(
        suffixes, [("seed", "ascending"), ("before", "ascending")]
    )
    right_lcp = _common_prefix_lengths(suffixes["suffix"]) * ~is_run_start(seed)
    left_lcp = _common_prefix_lengths(suffixes["before"].take(left_order))
    left_rank = np.argsort(left_order.to_numpy())
    order_key = _occurrence_order(doc_id, position, rule)

    min_match_lead, max_match_lead = np.full((2, len(seed)), -1)
    for lead in range(rule.leads):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        right_group = np.cumsum(right_lcp < rule.min_words - lead)[rows]
        left_group = np.cumsum(left_lcp < lead)[left_rank[rows]]
        repeats = rows[
            _has_earlier_occurrence(
                right_group * (len(seed) + 1) + left_group, order_key[rows]
            )
        ]
        min_match_lead[repeats[min_match_lead[repeats] < 0]] = lead
        max_match_lead[repeats] = lead
    spans = (
        doc_id,
        text_hash,
        position - max_match_lead,
        position - min_match_lead + rule.min_words,
    )
    return [column[min_match_lead >= 0] for column in spans]


def _common_prefix_lengths(sorted_values: pa.Array) -> np.ndarray:
    rows = np.frombuffer(from_binary(sorted_values)[0], np.uint32).reshape(
        len(sorted_values), -1
    )
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def _occurrence_order(
    doc_id: np.ndarray, position: np.ndarray, rule: RepeatRule
) -> np.ndarray:
    """Return an order key for each occurrence; smaller keys count as earlier."""
    if not rule.within_documents:
        return doc_id
    return np.unique(doc_id, return_inverse=True)[1] << 32 | position


def _has_earlier_occurrence(
    content_key: np.ndarray, order_key: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries whose content key also occurs with a smaller order key."""
    order = np.argsort(content_key)
    runs = run_offsets(content_key[order])
    earliest = np.empty_like(order_key)
    earliest[order] = np.repeat(
        np.minimum.reduceat(order_key[order], runs[:-1]), np.diff(runs)
    )
    return order_key > earliest


def _find_repeats_by_window(
    candidates: DataFrame, n_anchors: int, rule: RepeatRule
) -> DataFrame:
    """Find the repeated spans of frequent seeds by comparing window hashes.

    Repeats already detected map-side are partitioned by document id. Only the remaining windows
    are partitioned by content hash.
    """
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, math.ceil(n_anchors * rule.leads / _WINDOWS_PER_TASK))

    def mark_repeats(windows: np.ndarray) -> np.ndarray:
        order_key = _occurrence_order(windows["doc_id"], windows["start"], rule)
        return windows["repeat"] | _has_earlier_occurrence(windows["hash"], order_key)

    def extract_windows(
        texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array, anchor_indices
    ) -> list:
        anchors = _Anchors.of(texts, rule, anchor_indices)
        counts = anchors.max_lead - anchors.min_lead + 1
        windows = np.zeros(counts.sum(), _WINDOW_DTYPE)
        window_starts = concat_ranges(anchors.word - anchors.max_lead, counts)
        windows["hash"] = ngram_hashes(anchors.hashes, rule.min_words)[window_starts]
        windows["doc_id"] = np.repeat(doc_ids.to_numpy()[anchors.text], counts)
        windows["text_hash"] = np.repeat(text_hashes.to_numpy()[anchors.text], counts)
        windows["start"] = concat_ranges(anchors.position - anchors.max_lead, counts)
        windows["repeat"] = mark_repeats(windows)
        doc_id_hashes = mix64(windows["doc_id"].astype(np.uint64))
        task_ids = np.where(
            windows["repeat"], doc_id_hashes, windows["hash"]
        ) % np.uint64(n_tasks)
        order = np.argsort(task_ids, kind="stable")
        runs = run_offsets(task_ids[order])
        packed_windows = to_binary(
            windows[order].tobytes(), runs * _WINDOW_DTYPE.itemsize
        )
        return [task_ids[order][runs[:-1]], packed_windows]

    def match_windows(packed_windows: pa.RecordBatch) -> list[np.ndarray]:
        windows = np.frombuffer(
            from_binary(packed_windows["windows"])[0], _WINDOW_DTYPE
        )
        repeats = windows[mark_repeats(windows)]
        order = np.lexsort([repeats[name] for name in ("start", "text_hash", "doc_id")])
        doc_id, text_hash, start = (
            repeats[name][order] for name in (*_DOCUMENT_KEY_COLUMNS, "start")
        )
        span_id = np.cumsum(np.diff(start, prepend=0) > rule.min_words)
        runs = run_offsets(doc_id, text_hash, span_id)
        first, last = runs[:-1], runs[1:] - 1
        return [
            doc_id[first],
            text_hash[first],
            start[first],
            start[last] + rule.min_words,
        ]

    unique_candidates = candidates.select(
        "text", *_DOCUMENT_KEY_COLUMNS, "frequent"
    ).dropDuplicates(_DOCUMENT_KEY_COLUMNS)
    packed_windows = scan(
        unique_candidates,
        extract_windows,
        "task long, windows binary",
        slice_bytes=4 << 20,
    )
    return apply_per_group(packed_windows, ["task"], match_windows, _SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    words = Words.of(texts, VERBATIM_TABLE)
    flat_spans, offsets = from_lists(spans)
    text_idx = parent_indices(offsets)
    start_word, end_word = (
        words.offsets[text_idx] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    line_feeds = words.text_starts[1:] - 1
    start = words.starts[start_word]
    end = words.ends[end_word - 1]
    whitespace_end = np.minimum(
        np.append(words.starts, len(words.data))[end_word], line_feeds[text_idx]
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[line_feeds] = False
    for low, high in zip(start, whitespace_end):
        keep_mask[low:high] = False
    n_removed_bytes = np.append(0, np.cumsum(whitespace_end - start))[
        offsets
    ] + np.arange(len(offsets))
    remaining_texts = to_binary(
        np.frombuffer(words.data, np.uint8)[keep_mask],
        words.text_starts - n_removed_bytes,
    )
    removed = to_structs(
        start=words.characters_before(text_idx, start),
        end=words.characters_before(text_idx, end),
    )
    return [remaining_texts, to_lists(removed, offsets)]
