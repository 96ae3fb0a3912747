"""The sequential step of TTL deduplication: scan sorted Arrow batches for surviving rows."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_key_hash`` if missing, so the sort compares numbers, not long common key prefixes."""
    return (
        rows
        if "_key_hash" in rows.columns
        else rows.withColumn("_key_hash", F.xxhash64(*keys))
    )


def key_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Build a per-key window for ``with_key_hash`` output. Its uses share one shuffle and sort."""
    return Window.partitionBy("_key_hash", *keys).orderBy(*order)


def partition_and_sort_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Partition by key, sort by ``order``, and flag each key's first row with ``_starts_key``."""
    is_key_start = F.row_number().over(key_window(keys, order)) == 1
    return (
        with_key_hash(rows, keys)
        .withColumn("_starts_key", is_key_start)
        .drop("_key_hash")
    )


def require_non_null_times(times: pa.Array) -> None:
    if times.null_count:
        raise ValueError(
            "the clock of a dedup must not be null; filter or fill such rows first"
        )


class TtlWindowScanner:
    """Applies the TTL rule to one partition of ``partition_and_sort_by_key``, batch by batch."""

    def __init__(self, ttl_ms: int):
        self._ttl = ttl_ms * 1000
        self._window_end = 0

    def survivors(self, micros: np.ndarray, key_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that survive deduplication.

        Rows before the first key start belong to the previous batch's last key.
        """
        is_survivor = np.zeros(len(micros), bool)
        is_survivor[key_starts] = True
        starts = np.append(0, key_starts + 1)
        stops = np.append(key_starts, len(micros))
        window_ends = np.append(self._window_end, micros[key_starts] + self._ttl)
        # Most keys fit in their first window. For the rest, binary search for each next survivor.
        exceeds_ttl = (starts < stops) & (micros[stops - 1] >= window_ends)
        times = memoryview(micros)
        for start, stop, end in np.column_stack([starts, stops, window_ends])[
            exceeds_ttl
        ].tolist():
            while (start := bisect_left(times, end, start, stop)) < stop:
                is_survivor[start] = True
                end = times[start] + self._ttl
        if is_survivor.any():
            self._window_end = micros[is_survivor][-1] + self._ttl
        return is_survivor
