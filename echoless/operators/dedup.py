"""Deduplication with a time to live (TTL).

Per key and in time order, the first row is kept (the survivor) and opens a window of one TTL. Rows
within the window are duplicates and don't extend it. The first row at or after its end is the next
survivor.

Each survivor depends on the previous one, which neither built-in windows nor ``dropDuplicates`` can
express. There are two exact strategies, chosen per key:

* Regular keys are shuffled once and sorted, and their timestamps are scanned in Arrow batches.
* A hot key is never shuffled to a single task. ``find_window_starts`` computes its window start
  times in parallel, and these are joined back to the rows in their existing partitions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.times import period_number, overlapping_periods, plus_millis
from echoless.operators.skew import (
    get_first_per_key,
    hot_key_filter,
    null_safe_join_condition,
)
from echoless.operators.timelines import find_window_starts
from echoless.operators.window_walk import (
    TtlWindowScanner,
    partition_and_sort_by_key,
    key_window,
    require_non_null_times,
    with_key_hash,
)
from echoless.sources.folders import stash


@dataclass(frozen=True)
class DedupRule:
    """Configuration that defines which rows are duplicates.

    Rows are grouped by ``keys`` using null-safe equality. ``clock`` is a non-null timestamp column,
    and ``tie_break`` orders rows with equal timestamps. A TTL of zero or less drops nothing.
    """

    keys: tuple[str, ...]
    clock: str
    ttl_ms: int
    tie_break: tuple[str, ...] = ()

    @property
    def window_end(self) -> Column:
        return plus_millis(self.clock, self.ttl_ms)


def deduplicate(
    df: DataFrame,
    rule: DedupRule,
    state: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """Drop duplicates and return the remaining rows unchanged, in time order within each key.

    ``state`` holds the windows of earlier survivors, as returned by ``open_windows``. A row that
    predates such a survivor is dropped only if it is less than one TTL older. ``df`` is read more
    than once, so ``stash`` it if it is expensive to compute. ``total`` is its estimated row count.
    """
    _validate_clock_type(df, rule)
    if rule.ttl_ms <= 0:
        return df if state is None else _join_windows(df, rule, state, "left_anti")
    is_hot = hot_key_filter(df, rule.keys, total)
    if is_hot is None:
        return _scan_survivors(df, rule, state)
    hot_df = df.filter(is_hot)
    if state is not None:
        # Materialize the few hot-key windows so Spark knows they are small enough to broadcast.
        hot_df = _join_windows(hot_df, rule, stash(state.filter(is_hot)), "left_anti")
    regular_df = _scan_survivors(df.filter(~is_hot), rule, state)
    return regular_df.unionByName(
        _deduplicate_hot_keys(hot_df, rule).orderBy(rule.clock)
    )


def label_duplicates(
    df: DataFrame, rule: DedupRule, kept: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_duplicate`` and ``kept`` columns without dropping any rows.

    ``kept`` is a struct with the timestamp and the named columns of the survivor whose window
    contains the row; a survivor gets its own values. Of identical rows, at most one survives.
    """
    _validate_clock_type(df, rule)
    annotated = df.withColumn("kept", F.struct(rule.clock, *kept))
    if rule.ttl_ms <= 0:
        return annotated.withColumn("is_duplicate", F.lit(False))
    is_hot = hot_key_filter(df, rule.keys)
    if is_hot is None:
        return _scan_labels(annotated, rule)
    hot_df = _label_hot_keys(annotated.filter(is_hot), rule)
    return _scan_labels(annotated.filter(~is_hot), rule).unionByName(hot_df)


def open_windows(
    survivors: DataFrame, rule: DedupRule, as_of: Column, state: DataFrame | None = None
) -> DataFrame:
    """Return the keys, ``opened_at`` and ``expires_at`` of all windows that end after ``as_of``.

    If ``as_of`` is null (no time has been observed yet), no window expires.
    """
    opened_at = F.col(rule.clock).alias("opened_at")
    windows = survivors.select(
        *rule.keys, opened_at, rule.window_end.alias("expires_at")
    )
    if state is not None:
        windows = windows.unionByName(state)
    return windows.filter(F.coalesce(F.col("expires_at") > as_of, F.lit(True)))


def find_suppressed_rows(
    df: DataFrame, rule: DedupRule, windows: DataFrame
) -> DataFrame:
    """Return the rows that the given open windows suppress as duplicates."""
    candidates = df.filter(
        F.col(rule.clock) < windows.select(F.max("expires_at")).scalar()
    )
    return _join_windows(candidates, rule, windows, "left_semi")


def _validate_clock_type(df: DataFrame, rule: DedupRule) -> None:
    if (actual_type := dict(df.dtypes).get(rule.clock)) != "timestamp":
        raise TypeError(
            f"the clock {rule.clock} must be a timestamp column, not {actual_type}"
        )


def _survivor_mask(
    scanner: TtlWindowScanner, batch: pa.RecordBatch, time_col: str
) -> np.ndarray:
    require_non_null_times(batch[time_col])
    key_starts = np.flatnonzero(batch["_starts_key"])
    return scanner.survivors(batch[time_col].cast(pa.int64()).to_numpy(), key_starts)


def _scan_survivors(
    df: DataFrame, rule: DedupRule, state: DataFrame | None
) -> DataFrame:
    time_col = rule.clock
    ttl_ms = rule.ttl_ms
    columns = df.columns

    @F.arrow_udf("boolean")
    def is_survivor(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = TtlWindowScanner(ttl_ms)
        for batch in batches:
            yield pa.array(
                _survivor_mask(
                    scanner, pa.RecordBatch.from_struct_array(batch), time_col
                )
            )

    order_by = [time_col, *rule.tie_break]
    if state is not None:
        # Union and sort the windows with the rows to avoid shuffling the rows again for a join.
        start = _overlap_start(rule).alias(time_col)
        end = F.col("expires_at").alias("_closed_until")
        combined = df.unionByName(
            state.select(*rule.keys, start, end), allowMissingColumns=True
        )
        order_by.insert(1, "_is_row")
        running_window = key_window(rule.keys, order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        df = (
            combined.withColumn("_is_row", F.isnull("_closed_until"))
            .transform(with_key_hash, rule.keys)
            .withColumn("_closed_until", F.max("_closed_until").over(running_window))
            .filter(
                F.col("_is_row")
                & ~(F.col(time_col) < F.col("_closed_until")).eqNullSafe(True)
            )
        )
    # The scanner must see every row. Unlike a filter, a generator blocks predicate pushdown.
    kept = F.when(
        is_survivor(F.struct(time_col, "_starts_key")), F.array(F.struct(*columns))
    )
    return partition_and_sort_by_key(df, rule.keys, order_by).select(F.inline(kept))


def _scan_labels(annotated: DataFrame, rule: DedupRule) -> DataFrame:
    time_col, ttl_ms = rule.clock, rule.ttl_ms

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TtlWindowScanner(ttl_ms)
        last_kept = None
        for batch in batches:
            is_survivor = _survivor_mask(scanner, batch, time_col)
            initial_kept = batch["kept"][:1] if last_kept is None else last_kept
            survivors = pa.concat_arrays(
                [initial_kept, batch["kept"].filter(is_survivor)]
            )
            kept = survivors.take(is_survivor.cumsum())
            last_kept = kept[-1:]
            labelled = batch.drop_columns(["kept", "_starts_key"]).append_column(
                "kept", kept
            )
            yield labelled.append_column("is_duplicate", pa.array(~is_survivor))

    sorted_df = partition_and_sort_by_key(
        annotated, rule.keys, [time_col, *rule.tie_break]
    )
    schema = sorted_df.withColumnRenamed("_starts_key", "is_duplicate").schema
    return sorted_df.mapInArrow(label_batches, schema)


def _deduplicate_hot_keys(df: DataFrame, rule: DedupRule) -> DataFrame:
    window_starts = find_window_starts(df, rule.keys, rule.clock, rule.ttl_ms)
    join_keys = [*rule.keys, rule.clock]
    candidates = df.alias("row").join(
        stash(window_starts).alias("opening"),
        null_safe_join_condition(join_keys, "row", "opening"),
        "left_semi",
    )
    return get_first_per_key(candidates, join_keys, [rule.clock, *rule.tie_break])


def _label_hot_keys(annotated: DataFrame, rule: DedupRule) -> DataFrame:
    # Materialized row IDs distinguish a survivor from rows that are identical to it.
    df = stash(annotated.withColumn("_id", F.monotonically_increasing_id()))
    # A window overlaps at most two TTL-sized periods, so a row has at most two candidate windows.
    periods = overlapping_periods(F.col(rule.clock), rule.window_end, rule.ttl_ms)
    range_cols = rule.window_end.alias("_end"), F.explode(periods).alias("_period")
    windows = _deduplicate_hot_keys(df, rule).select(
        *rule.keys, "kept", "_id", *range_cols
    )
    row_time = F.col(f"row.{rule.clock}")
    in_window = (
        null_safe_join_condition(rule.keys, "row", "open")
        & (period_number(row_time, rule.ttl_ms) == F.col("_period"))
        & (row_time >= F.col(f"open.kept.{rule.clock}"))
        & (row_time < F.col("_end"))
    )
    joined = df.drop("kept").alias("row").join(stash(windows).alias("open"), in_window)
    is_duplicate = (F.col("row._id") != F.col("open._id")).alias("is_duplicate")
    return joined.select("row.*", "open.kept", is_duplicate).drop("_id")


def _overlap_start(rule: DedupRule, opened_at: str = "opened_at") -> Column:
    """Return the earliest timestamp whose TTL window would overlap one opened at ``opened_at``."""
    return F.timestamp_micros(F.unix_micros(opened_at) - max(0, rule.ttl_ms * 1000 - 1))


def _join_windows(
    df: DataFrame, rule: DedupRule, windows: DataFrame, how: str
) -> DataFrame:
    row_time = F.col(f"row.{rule.clock}")
    in_range = (row_time >= _overlap_start(rule, "open.opened_at")) & (
        row_time < F.col("open.expires_at")
    )
    is_suppressed = null_safe_join_condition(rule.keys, "row", "open") & in_range
    return df.alias("row").join(windows.alias("open"), is_suppressed, how)
