"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, so neither side has to fit in
memory. Each (block, shard) pair forms a tile, which multiplies the two matrices and selects each
query's top k without a full sort. The partial results are then merged by tree aggregation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from echoless.llm.arrays import (
    from_lists,
    parent_indices,
    concat_ranges,
    to_lists,
    to_structs,
)
from echoless.llm.frames import apply_per_group, materialize_and_clean_shuffle

_INT64_INFO = np.iinfo(np.int64)
# Dot products of integer vectors are exact in float64 if both squared norms are below this limit.
_FLOAT64_EXACT_LIMIT = 2.0**52
_SCORE_BATCH_SIZE = 1 << 20
_MIN_SHARD_ROWS = 256


@dataclass(frozen=True)
class TilingConfig:
    """Number of vector components per tile side, and number of partial results per merge."""

    side_components: int = 1 << 21
    fan_in: int = 32


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Ties go to the smaller id, and
    ``exclude_self`` drops matches with the query's own id. If both inputs have integer embeddings,
    scores are exact longs clamped to the int64 range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. A query
    returns fewer than ``k`` rows if there are too few candidates, and no rows if there are none.
    """
    if k < 1 or tiling.fan_in < 2:
        raise ValueError("k must be at least 1, and the fan-in at least 2")
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        materialize_and_clean_shuffle(_prepare_vectors(df, element_type))
        for df in inputs
    )
    n_blocks, n_shards = _choose_grid_shape(queries, candidates, tiling)

    tiles = _dealt(
        queries, "block", n_blocks, "shard", n_shards, is_query=True
    ).unionByName(
        _dealt(candidates, "shard", n_shards, "block", n_blocks, is_query=False)
    )
    # Store the id's bitwise complement so a descending sort breaks ties by the smaller id.
    schema = f"query_id long, shard int, best array<struct<score: {element_type}, id_complement: long>>"
    results = apply_per_group(
        tiles, ["block", "shard"], lambda t: _search_tile(t, k, exclude_self), schema
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k)
    while n_shards > 1:
        parent_shard = F.floor(F.col("shard") / tiling.fan_in).alias("shard")
        results = results.groupBy("query_id", parent_shard).agg(merged.alias("best"))
        n_shards = math.ceil(n_shards / tiling.fan_in)
    return results.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.bitwise_not("col.id_complement").alias("vec_id"),
        F.col("col.score"),
    )


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    min_embedding = F.min(F.col("embedding").cast(f"array<{element_type}>")).alias(
        "embedding"
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_embedding
    )


def _choose_grid_shape(
    queries: DataFrame, candidates: DataFrame, tiling: TilingConfig
) -> tuple[int, int]:
    """Return the smallest block and shard counts that fit in memory while utilizing all cores."""
    size_aggs = F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))
    (n_queries, n_candidates), dims = zip(
        *(df.agg(*size_aggs).first() for df in (queries, candidates))
    )
    rows_per_side = max(1, tiling.side_components // max(1, *dims))
    n_blocks = max(1, math.ceil(n_queries / rows_per_side))
    cores_per_block = queries.sparkSession.sparkContext.defaultParallelism // n_blocks
    parallelism = min(cores_per_block, n_candidates // _MIN_SHARD_ROWS)
    return n_blocks, max(1, parallelism, math.ceil(n_candidates / rows_per_side))


def _dealt(
    vectors: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
    is_query: bool,
) -> DataFrame:
    return vectors.select(
        "*",
        F.lit(is_query).alias("is_query"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int").alias(bucket_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )


def _search_tile(tile: pa.RecordBatch, k: int, exclude_self: bool) -> list:
    tile = tile.sort_by("vec_id")
    components, offsets = from_lists(tile["embedding"])
    components = components.to_numpy()
    lengths = np.diff(offsets)
    matrix = np.zeros((len(tile), lengths.max()), components.dtype)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = components
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    ids = tile["vec_id"].to_numpy()
    query_ids = ids[is_query]
    candidate_ids = ids[~is_query]

    query_idx, candidate_idx, scores = _top_k_dot_products(
        matrix[is_query], matrix[~is_query], k + exclude_self
    )
    order = np.lexsort((-candidate_idx, scores, -query_idx))[::-1]
    if exclude_self:
        order = order[
            query_ids[query_idx[order]] != candidate_ids[candidate_idx[order]]
        ]
    order = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
    top_matches = to_structs(
        score=scores[order], id_complement=~candidate_ids[candidate_idx[order]]
    )
    list_offsets = np.searchsorted(query_idx[order], np.arange(len(query_ids) + 1))
    return [
        query_ids,
        tile["shard"][: len(query_ids)],
        to_lists(top_matches, list_offsets),
    ]


def _top_k_dot_products(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return row, column and score of each query's top ``k`` dot products; ties go to lower columns."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0, candidates.dtype))]
    if k := min(k, len(candidates)):
        score_fn = _make_dot_product_fn(candidates)
        batch_size = max(1, _SCORE_BATCH_SIZE // len(candidates))
        for batch_start in range(0, len(queries), batch_size):
            scores = score_fn(queries[batch_start : batch_start + batch_size])
            kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
            is_above = scores > kth_score
            is_tied = scores == kth_score
            remaining_slots = k - is_above.sum(axis=1, keepdims=True)
            row, column = np.nonzero(
                is_above | (is_tied & (is_tied.cumsum(1, np.int32) <= remaining_slots))
            )
            results.append((batch_start + row, column, scores[row, column]))
    return [np.concatenate(parts) for parts in zip(*results)]


def _make_dot_product_fn(candidates: np.ndarray):
    """Return a function that computes dot products between queries and the given candidates."""
    float_candidates = candidates.astype(float).T
    if candidates.dtype.kind == "f":
        return lambda queries: np.nan_to_num(queries @ float_candidates, copy=False)

    def exceeds_exact_limit(vectors: np.ndarray) -> np.ndarray:
        return np.square(vectors, dtype=float).sum(axis=1) >= _FLOAT64_EXACT_LIMIT

    def saturating_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(object) @ right.astype(object).T).clip(
            _INT64_INFO.min, _INT64_INFO.max
        )

    is_large_candidate = exceeds_exact_limit(candidates)
    float_candidates[:, is_large_candidate] = 0

    def compute_scores(queries: np.ndarray) -> np.ndarray:
        is_large_query = exceeds_exact_limit(queries)
        scores = (
            np.where(is_large_query[:, None], 0.0, queries) @ float_candidates
        ).astype(np.int64)
        if is_large_candidate.any():
            scores[:, is_large_candidate] = saturating_dot(
                queries, candidates[is_large_candidate]
            )
        if is_large_query.any():
            scores[is_large_query] = saturating_dot(queries[is_large_query], candidates)
        return scores

    return compute_scores
