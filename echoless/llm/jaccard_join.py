"""Self-join documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH.

1. Documents with identical sets are deduplicated to one representative, regardless of their count.
2. Representatives are shuffled by band hash. A bucket is identified by its smallest id, the *hub*.
   Buckets with the same hub form a group, so a text is shuffled per group rather than per band.
3. Groups are split into blocks of bounded size. Each pair of blocks is a tile, which verifies its
   candidate pairs on their full sets as one matrix product. A pair is assigned to the hub of the
   first band in which it collides, so it is emitted once.

Bucket sizes are not capped, and candidate pairs are never materialized as rows. Only the compute is
quadratic in a group's distinct texts, and tiles distribute it across the cluster. When only
similarity classes are needed, oversized groups (``crowds``) avoid that cost too: comparing adjacent
blocks connects most members, and only those outside the largest class are compared with all others.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    mix64,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_lists,
)
from echoless.llm.frames import (
    select_texts_with_ids,
    apply_per_group,
    scan,
    materialize_and_clean_shuffle,
    split_by_id_filter,
    unique_temp_name,
)
from echoless.llm.words import Words, ngram_hashes
from echoless.operators.components import connected_components, min_component_labels
from echoless.operators.skew import get_first_per_key

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_TILE_KEY_COLUMNS = ["hub", "low", "high"]

# Approximate maximum number of n-grams and members per block.
_BLOCK_GRAMS, _BLOCK_MEMBERS = 1 << 19, 1 << 10
# Groups that would fit in memory are still split into a few small blocks for parallelism.
# A group that needs more than _SMALL_BLOCKS blocks is considered oversized.
_SMALL_BLOCK_MEMBERS, _SMALL_BLOCKS = 128, 12
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardRule:
    """Link two documents if the Jaccard similarity of their n-gram sets is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below it are never linked. N-grams are compared by 64-bit hash.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and rows per band.

        Uses the most rows per band that still meet the target recall, to minimize candidate pairs.
        """
        if self.gram_words < 1 or not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"impossible rule: {self}")
        if self.threshold == 1:
            return 1, self.max_hashes
        for rows_per_band in range(self.max_hashes, 0, -1):
            band_miss_prob = 1 - self.threshold**rows_per_band
            if 1 - band_miss_prob ** (self.max_hashes // rows_per_band) >= self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, band_miss_prob)),
                    rows_per_band,
                )
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def similarity_classes(
    documents: DataFrame, rule: JaccardRule = JaccardRule(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``representative_id`` for every row.

    A class is a connected component of the similarity graph, identified by its smallest id.
    ``n_links`` counts the other rows linked to this one, including duplicates, and is omitted if
    ``count_links`` is False. The representative is the smallest id with the same n-gram set.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated; one with too few words becomes a single n-gram. Texts without words, including
    null and empty ones, have no links. Rows with a null id have no links and a null class.
    Repeated rows count as duplicates. Different texts with the same id belong to the same class.
    """
    candidates = _Candidates.of(documents, rule)

    def summarize_tile(tile: pa.RecordBatch) -> list:
        src, dst, _ = _verify_tile_pairs(tile, rule)
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(
            np.r_[src, dst], np.r_[copies[dst], copies[src]], len(tile)
        )
        linked_rows = np.flatnonzero(link_counts)
        roots = min_component_labels(len(tile), src, dst)[linked_rows]
        key_columns = (tile[name].take(linked_rows) for name in _DOCUMENT_KEY_COLUMNS)
        return [*key_columns, tile["doc_id"].take(roots), link_counts[linked_rows]]

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        schema = "doc_id long, text_hash long, root long, links long"
        return materialize_and_clean_shuffle(
            apply_per_group(tiles, _TILE_KEY_COLUMNS, summarize_tile, schema)
        )

    def find_components(summaries: DataFrame) -> DataFrame:
        return connected_components(
            summaries.select("doc_id", "root").toDF("one", "other")
        )

    summaries = verify_tiles(candidates.tiles(whole_crowds=count_links))
    classes = find_components(summaries)
    if not count_links and not candidates.crowds.isEmpty():
        classes = find_components(
            summaries.union(verify_tiles(candidates.tiles_of_outsiders(classes)))
        )

    link_counts = summaries.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sum("links").alias("links")
    )
    linked_sets = (
        candidates.sets.join(link_counts, _DOCUMENT_KEY_COLUMNS, "left")
        .join(classes, F.col("doc_id") == F.col("name"), "left")
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .filter("n_links > 0 OR group_name IS NOT NULL")
        .select(
            "fingerprint",
            F.col("doc_id").alias("representative_id"),
            "group_name",
            "n_links",
        )
    )
    null_id_rows = documents.filter(F.col("doc_id").isNull()).select(
        F.col("doc_id").cast("long")
    )
    return (
        candidates.sketches.select("doc_id", "fingerprint")
        .join(materialize_and_clean_shuffle(linked_sets), "fingerprint", "left")
        .unionByName(null_id_rows, allowMissingColumns=True)
        .select(
            "doc_id",
            F.coalesce("group_name", "representative_id", "doc_id").alias("class_id"),
            *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
            F.coalesce("representative_id", "doc_id").alias("representative_id"),
        )
    )


def similar_pairs(documents: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Return linked representatives as ``doc_id``, a larger ``other_id`` and ``similarity``."""

    def find_pairs(tile: pa.RecordBatch) -> list:
        src, dst, similarity = _verify_tile_pairs(tile, rule)
        ids = tile["doc_id"].to_numpy()
        return [
            np.minimum(ids[src], ids[dst]),
            np.maximum(ids[src], ids[dst]),
            similarity,
        ]

    tiles = _Candidates.of(documents, rule).tiles()
    return apply_per_group(
        tiles,
        _TILE_KEY_COLUMNS,
        find_pairs,
        "doc_id long, other_id long, similarity double",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep one unchanged row per class, the one with the smallest id, plus all null-id rows."""
    classes = similarity_classes(documents, rule, count_links=False)
    duplicate_ids = materialize_and_clean_shuffle(
        classes.groupBy("doc_id")
        .agg(F.expr("any(doc_id != class_id) AS is_later"), F.count("*").alias("rows"))
        .filter("is_later OR rows > 1")
    )
    row_col = unique_temp_name()
    packed = documents.select("doc_id", F.struct("*").alias(row_col))
    possible_duplicates, unaffected = split_by_id_filter(
        packed.filter("doc_id IS NOT NULL"), duplicate_ids
    )
    canonical_rows = possible_duplicates.join(
        duplicate_ids.filter("is_later"), "doc_id", "left_anti"
    )
    deduplicated = get_first_per_key(
        canonical_rows, ["doc_id"], [F.xxhash64(F.col(row_col)["text"])]
    )
    return (
        unaffected.union(deduplicated)
        .union(packed.filter("doc_id IS NULL"))
        .select(f"{row_col}.*")
    )


def _ngram_hash_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct n-gram hashes as a flat array with per-text offsets."""
    words = Words.of(texts)
    hashes, counts = words.hashes(), words.counts
    ngrams = np.resize(ngram_hashes(hashes, ngram_size), len(hashes))
    short_rows = np.flatnonzero((counts > 0) & (counts < ngram_size))
    positional_hashes = hashes[
        concat_ranges(words.offsets[short_rows], counts[short_rows])
    ]
    positional_hashes += concat_ranges(1, counts[short_rows]).view(np.uint64)
    ngrams[words.offsets[short_rows]] = segment_sums(
        mix64(positional_hashes), lengths_to_offsets(counts[short_rows])
    )

    sizes = np.minimum(counts, np.maximum(counts - ngram_size + 1, 1))
    sorted_ngrams = (
        np.sort(ngrams[start : start + size])
        for start, size in zip(words.offsets, sizes)
    )
    sets = [values[is_run_start(values)] for values in sorted_ngrams]
    return np.concatenate(sets), lengths_to_offsets(np.fromiter(map(len, sets), int))


def _compute_sketches(documents: DataFrame, rule: JaccardRule) -> DataFrame:
    bands, rows_per_band = rule.banding()
    multipliers = (
        mix64(np.arange(1, bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def kernel(texts: pa.Array, *key_columns: pa.Array) -> list:
        ngrams, offsets = _ngram_hash_sets(texts, rule.gram_words)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hashes32 = mix64(ngrams).astype(np.uint32)
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        buckets = mix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
        for row in minhashes.reshape(rows_per_band, bands, len(starts)):
            buckets = mix64(buckets + row)
        sets = np.split(ngrams, offsets[1:-1])
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        bucket_lists = to_lists(
            buckets.T.ravel().view(np.int64), lengths_to_offsets(bands * (sizes > 0))
        )
        return [*key_columns, pa.array(fingerprints, pa.binary()), sizes, bucket_lists]

    schema = "doc_id long, text_hash long, fingerprint binary, n_grams long, buckets array<long>"
    return scan(select_texts_with_ids(documents), kernel, schema)


@dataclass(frozen=True)
class _Candidates:
    sketches: DataFrame  # MinHash sketches of all rows with a non-null id
    sets: (
        DataFrame  # one representative per n-gram set, with its row count in ``copies``
    )
    members: (
        DataFrame  # representatives that share a bucket, one row per group (``hub``)
    )
    texts: DataFrame  # ``members`` joined with their texts
    large_groups: DataFrame  # hubs of the groups with ``blocks`` > 1

    @classmethod
    def of(cls, documents: DataFrame, rule: JaccardRule) -> "_Candidates":
        """Build the LSH candidate groups for the documents.

        Identical sets and buckets are aggregated before each shuffle. They are joined back with
        equi-joins on materialized tables, so Spark can split skewed partitions.
        """
        sketches = materialize_and_clean_shuffle(_compute_sketches(documents, rule))
        representative = F.min(
            F.struct(*_DOCUMENT_KEY_COLUMNS, "n_grams", "buckets")
        ).alias("first")
        sets = materialize_and_clean_shuffle(
            sketches.filter("n_grams > 0")
            .groupBy("fingerprint")
            .agg(representative, F.count("*").alias("copies"))
            .select("fingerprint", "first.*", "copies")
        )
        colliding = materialize_and_clean_shuffle(
            _with_hubs(sets, bands=rule.banding()[0])
        )
        prefiltered, _ = split_by_id_filter(documents, colliding)
        texts = (
            select_texts_with_ids(prefiltered)
            .dropDuplicates(_DOCUMENT_KEY_COLUMNS)
            .join(colliding, _DOCUMENT_KEY_COLUMNS)
        )
        exploded_hubs = F.explode(F.array_distinct(F.array_compact("hubs")))
        members = colliding.withColumn("hub", exploded_hubs)
        n_small_blocks = F.least(
            F.ceil(F.count("*") / _SMALL_BLOCK_MEMBERS), F.lit(_SMALL_BLOCKS)
        )
        n_blocks = F.greatest(F.ceil(F.sum(_block_weight())), n_small_blocks).alias(
            "blocks"
        )
        large_groups = materialize_and_clean_shuffle(
            members.groupBy("hub").agg(n_blocks).filter("blocks > 1")
        )
        return cls(
            sketches,
            sets,
            members,
            texts.withColumn("hub", exploded_hubs),
            large_groups,
        )

    @property
    def crowds(self) -> DataFrame:
        return self.large_groups.filter(F.col("blocks") > _SMALL_BLOCKS)

    def tiles(self, whole_crowds: bool = True) -> DataFrame:
        """Build a tile for every pair of blocks in each group.

        If ``whole_crowds`` is False, blocks in oversized groups are paired only with themselves
        and adjacent blocks.
        """
        n_blocks = F.coalesce("blocks", F.lit(1))
        block = F.col("block")
        neighbours = F.sequence(
            F.greatest(block - 1, F.lit(0)), F.least(block + 1, n_blocks - 1)
        )
        compare_all = F.lit(whole_crowds) | (n_blocks <= _SMALL_BLOCKS)
        partners = F.when(compare_all, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
            neighbours
        )
        return _dealt(
            self.texts.join(self.large_groups, "hub", "left"),
            _assign_block(n_blocks),
            partners,
        )

    def tiles_of_outsiders(self, classes: DataFrame) -> DataFrame:
        """Build tiles for each oversized group, skipping pairs within its largest known class."""

        def label_oversized_groups(rows: DataFrame) -> DataFrame:
            joined = rows.join(self.crowds, "hub").join(
                classes, F.expr("doc_id = name"), "left"
            )
            return joined.withColumn("class_id", F.coalesce("group_name", "doc_id"))

        multi_class_groups = materialize_and_clean_shuffle(
            label_oversized_groups(self.members)
            .groupBy("hub", "class_id")
            .agg(F.sum(_block_weight()).alias("share"))
            .groupBy("hub")
            .agg(
                F.max_by("class_id", "share").alias("main_class"),
                F.ceil(F.sum("share") - F.max("share")).alias("outer_blocks"),
            )
            .filter("outer_blocks > 0")
        )
        in_main_class, n_main_blocks, n_outer_blocks = map(
            F.expr, ("class_id = main_class", "blocks", "outer_blocks")
        )
        block = F.when(
            in_main_class, n_outer_blocks + _assign_block(n_main_blocks)
        ).otherwise(_assign_block(n_outer_blocks))
        partners = F.sequence(
            F.lit(0),
            n_outer_blocks + F.when(in_main_class, 0).otherwise(n_main_blocks) - 1,
        )
        return _dealt(
            label_oversized_groups(self.texts).join(multi_class_groups, "hub"),
            block,
            partners,
        )


def _with_hubs(sets: DataFrame, bands: int) -> DataFrame:
    """Return the sets that share a bucket, with per-band ``hubs`` (null if no collision)."""
    exploded_buckets = F.posexplode("buckets").alias("band", "bucket")
    banded = sets.select(*_DOCUMENT_KEY_COLUMNS, "n_grams", "copies", exploded_buckets)
    hubs = materialize_and_clean_shuffle(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    all_bands = F.sequence(F.lit(0), F.lit(bands - 1))
    return (
        banded.join(hubs, "bucket")
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "n_grams", "copies")
        .agg(F.map_from_entries(F.collect_list(F.struct("band", "hub"))).alias("hubs"))
        .withColumn(
            "hubs", F.transform(all_bands, lambda band: F.try_element_at("hubs", band))
        )
    )


def _block_weight() -> Column:
    return F.least(
        F.greatest(F.col("n_grams") / _BLOCK_GRAMS, F.lit(1 / _BLOCK_MEMBERS)), F.lit(1)
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(*_DOCUMENT_KEY_COLUMNS), n_blocks)


def _dealt(members: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each member to every tile formed by its block and one of the partner blocks."""
    return (
        members.withColumn("block", block)
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            *_TILE_KEY_COLUMNS,
            "block",
            *_DOCUMENT_KEY_COLUMNS,
            "copies",
            "hubs",
            "text",
        )
    )


def _verify_tile_pairs(
    tile: pa.RecordBatch, rule: JaccardRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarities of the links assigned to this tile."""
    hub, low, high = (tile[name][0].as_py() for name in _TILE_KEY_COLUMNS)
    block = tile["block"].to_numpy()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    ngrams, offsets = _ngram_hash_sets(tile["text"], rule.gram_words)
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(ngrams, offsets, left, right)
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    is_similar = similarity >= rule.threshold
    row, column = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)

    hubs = tile["hubs"].flatten()
    in_bucket = hubs.is_valid().to_numpy(zero_copy_only=False).reshape(len(tile), -1)
    hubs = hubs.fill_null(0).to_numpy().reshape(len(tile), -1)
    src, dst = left[row], right[column]
    has_collided, is_assigned = np.zeros((2, len(src)), bool)
    for band_hubs, has_hub in zip(hubs.T, in_bucket.T):
        collides = has_hub[src] & has_hub[dst] & (band_hubs[src] == band_hubs[dst])
        is_assigned |= collides & ~has_collided & (band_hubs[src] == hub)
        has_collided |= collides
        if has_collided.all():
            break
    return src[is_assigned], dst[is_assigned], similarity[row, column][is_assigned]


def _intersection_sizes(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left and right set pair. Not valid for self-pairs."""
    order = np.argsort(ngrams)
    doc_freqs = np.diff(run_offsets(ngrams[order]))
    set_indices = parent_indices(offsets)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = column_offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(offsets) - 1, len(batch_offsets) - 1), np.float32)
        incidence[
            set_indices[batch_offsets[0] : batch_offsets[-1]],
            parent_indices(batch_offsets),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
