"""Find the dedup window start times of hot keys without shuffling their rows to one partition.

Only a key's distinct timestamps matter, so its rows are first aggregated into a *timeline*: one
row per block of a few seconds, holding that block's sorted timestamps.

Contiguous time ranges can't be processed in parallel, because any timestamp near the start of a
range could be the one retained. Timelines are partitioned by phase (timestamp modulo TTL) instead.
Each TTL-length period is divided into the same bands, and a block is one band of one period. A
window ends in the band in which it started, so the next retained timestamp is either in that band
or the first of a block. Each band can therefore compute its candidate window starts independently:
the first timestamp of each block, and its chain of successors. These chains quickly merge or leave
the band, so few candidates remain regardless of the row count, and the TTL deduplication scan runs
over only those.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.times import SECOND_MS
from echoless.operators.skew import hot_key_filter
from echoless.operators.window_walk import (
    TtlWindowScanner,
    partition_and_sort_by_key,
    require_non_null_times,
)

_BANDS = 32
_MIN_BLOCK_MS = SECOND_MS
_MAX_BLOCK_MS = 10 * SECOND_MS


def find_window_starts(
    rows: DataFrame, keys: Sequence[str], clock: str, ttl_ms: int
) -> DataFrame:
    """Return the keys and ``clock`` timestamp of each window start. The TTL must be positive."""
    width_ms = min(max(math.ceil(ttl_ms / _BANDS), _MIN_BLOCK_MS), _MAX_BLOCK_MS)
    phase = F.pmod(F.unix_millis(clock), F.lit(ttl_ms))
    band = (phase - phase % width_ms).alias("_band")
    block = (F.unix_millis(clock) - phase % width_ms).alias("_block")
    candidates_df = _prune_timelines(
        _build_timelines(rows, keys, clock, band, block), keys, ttl_ms
    )
    starts_df = _openings(candidates_df, keys, ttl_ms).select(
        *keys, F.explode("_instants")
    )
    return starts_df.toDF(*keys, clock).withColumn(clock, F.timestamp_micros(clock))


def count_survivors(
    rows: DataFrame, keys: Sequence[str], clock: str, ttls_ms: Sequence[int]
) -> DataFrame:
    """Return each key's row count (``rows``) and array of retained counts per TTL (``survivors``).

    Non-skewed keys need a single scan for all TTLs. Bands depend on the TTL, so hot keys are
    repartitioned for each one. The input is read more than once.
    """
    is_hot = hot_key_filter(rows, keys)
    if is_hot is None:
        return _scan_survivor_counts(rows, keys, clock, ttls_ms)
    hot_df = rows.filter(is_hot)
    tagged_df = hot_df.select(*keys, F.lit(0).alias("_ttl"))
    for ttl in {ttl for ttl in ttls_ms if ttl > 0}:
        tagged_df = tagged_df.union(
            find_window_starts(hot_df, keys, clock, ttl).select(*keys, F.lit(ttl))
        )
    row_count, *survivor_counts = (
        F.count_if(F.col("_ttl") == max(ttl, 0)) for ttl in [0, *ttls_ms]
    )
    hot_counts_df = tagged_df.groupBy(*keys).agg(row_count, F.array(*survivor_counts))
    return _scan_survivor_counts(rows.filter(~is_hot), keys, clock, ttls_ms).union(
        hot_counts_df
    )


def _scan_survivor_counts(
    rows: DataFrame, keys: Sequence[str], clock: str, ttls_ms: Sequence[int]
) -> DataFrame:
    keys, ttls_ms = list(keys), [0, *ttls_ms]

    def append_counts(key_batch: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(totals) + 1, dtype=np.int32) * (len(ttls_ms) - 1)
        survivor_counts = pa.ListArray.from_arrays(offsets, totals[:, 1:].ravel())
        counts_batch = key_batch.append_column("rows", pa.array(totals[:, 0]))
        return counts_batch.append_column("survivors", survivor_counts)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanners = {
            i: TtlWindowScanner(ttl) for i, ttl in enumerate(ttls_ms) if ttl > 0
        }
        last_key = None
        last_totals = np.zeros((1, len(ttls_ms)), np.int64)
        for batch in batches:
            require_non_null_times(batch[clock])
            micros = batch[clock].cast(pa.int64()).to_numpy()
            key_starts = np.flatnonzero(batch["_starts_key"])
            # The first row carries over the running totals for the previous batch's last key.
            counts = np.vstack(
                [last_totals, np.ones((len(batch), len(ttls_ms)), np.int64)]
            )
            for ttl_index, scanner in scanners.items():
                counts[1:, ttl_index] = scanner.survivors(micros, key_starts)
            totals = np.add.reduceat(counts, np.append(0, key_starts + 1))
            key_batch = batch.select(keys).take(key_starts)
            if last_key is not None:
                key_batch = pa.concat_batches([last_key, key_batch])
            yield append_counts(key_batch[:-1], totals[-len(key_batch) : -1])
            last_key = key_batch[-1:]
            last_totals = totals[-1:]
        if last_key is not None:
            yield append_counts(last_key, last_totals)

    sorted_df = partition_and_sort_by_key(rows.select(*keys, clock), keys, [clock])
    count_cols = F.expr("bigint(NULL) AS rows"), F.lit(None).cast(
        "array<bigint>"
    ).alias("survivors")
    return sorted_df.mapInArrow(
        aggregate_partition, sorted_df.select(*keys, *count_cols).schema
    )


def _build_timelines(
    rows: DataFrame, keys: Sequence[str], clock: str, *block: Column
) -> DataFrame:
    timestamps = F.sort_array(F.collect_set(F.unix_micros(clock)))
    return rows.groupBy(*keys, *block).agg(timestamps.alias("_instants"))


def _prune_timelines(
    timelines: DataFrame, keys: Sequence[str], ttl_ms: int
) -> DataFrame:
    """Filter each timeline to the timestamps that could start a window."""
    ttl_micros = ttl_ms * 1000

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_ends = no_windows = np.empty(0, np.int64)
        for batch in batches:
            micros, offsets, band_starts = _unpack_timelines(batch)
            candidate_mask = np.zeros(len(micros), bool)
            candidate_mask[offsets[:-1]] = True
            # Timestamps before the first band start belong to the previous batch's last band.
            for band_index, (start, stop) in enumerate(
                pairwise([0, *band_starts, len(micros)])
            ):
                band_times = micros[start:stop]
                band_mask = candidate_mask[start:stop]
                _mark_successors(
                    band_times,
                    band_mask,
                    no_windows if band_index else window_ends,
                    ttl_micros,
                )
                window_ends = band_times[band_mask] + ttl_micros
            blocks = batch.drop_columns(["_instants", "_starts_key"])
            yield blocks.append_column(
                "_instants", _pack_timelines(micros, offsets, candidate_mask)
            )

    return partition_and_sort_by_key(
        timelines, [*keys, "_band"], ["_block"]
    ).mapInArrow(prune_partition, timelines.schema)


def _mark_successors(
    times: np.ndarray, mask: np.ndarray, open_ends: np.ndarray, ttl: int
) -> None:
    """Mark the first timestamp at or after each window end, updating ``mask`` in place.

    Starts from ``open_ends`` and the windows of already marked timestamps, then repeats for each
    newly marked timestamp.
    """
    window_ends = np.append(open_ends, times[mask] + ttl)
    while len(window_ends):
        next_indices = np.unique(np.searchsorted(times, window_ends))
        next_indices = next_indices[next_indices < len(times)]
        window_ends = times[next_indices[~mask[next_indices]]] + ttl
        mask[next_indices] = True


def _openings(timelines: DataFrame, keys: Sequence[str], ttl_ms: int) -> DataFrame:
    """Return each block's keys, with ``_instants`` filtered to window start times."""
    keys = list(keys)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TtlWindowScanner(ttl_ms)
        for batch in batches:
            micros, offsets, key_starts = _unpack_timelines(batch)
            window_starts = _pack_timelines(
                micros, offsets, scanner.survivors(micros, key_starts)
            )
            yield batch.select(keys).append_column("_instants", window_starts)

    sorted_df = partition_and_sort_by_key(timelines, keys, ["_block"])
    return sorted_df.mapInArrow(
        scan_partition, sorted_df.select(*keys, "_instants").schema
    )


def _unpack_timelines(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's flattened timestamps, block offsets and key start indices."""
    require_non_null_times(batch["_block"])
    offsets = np.append(0, np.cumsum(batch["_instants"].value_lengths()))
    key_starts = offsets[np.flatnonzero(batch["_starts_key"])]
    return batch["_instants"].flatten().to_numpy(), offsets, key_starts


def _pack_timelines(
    micros: np.ndarray, offsets: np.ndarray, keep: np.ndarray
) -> pa.Array:
    """Regroup the timestamps selected by ``keep`` into one list per original block."""
    filtered_offsets = np.append(0, keep.cumsum())[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(filtered_offsets, micros[keep])
