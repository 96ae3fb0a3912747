"""Skew-aware per-key operators that stay parallel when one key has a large share of the rows.

Operators that detect hot keys scan their input more than once. Pass a table, a cached micro-batch
or a DataFrame materialized with ``stash``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.sources.folders import stash

# Session config key and default for the row count at which a key is split.
HOT_KEY_ROWS = "spark.echoless.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# A hot key must also hold this share of all rows, so there are at most about 10,000 of them.
_MIN_HOT_SHARE = 0.0001
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Hot keys are split into blocks of 2**16 rows.
_BLOCK_BITS = 16


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count at which work that would run in a single task is split."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def hot_key_filter(
    df: DataFrame, keys: Sequence[str], total: int | None = None
) -> Column | None:
    """Return a predicate matching all rows of the hot keys, or None if there are no hot keys.

    Hot keys are estimated from a sample of at most about a million keys and identified by hash.
    The predicate only chooses between exact plans, so a miss or a collision can't change a result.
    Pass the row count as ``total``, even if approximate, to avoid counting the input.
    """
    min_rows = get_hot_key_threshold(df)
    total = df.count() if total is None else total
    if total < min_rows:
        return None
    threshold = max(min_rows, total * _MIN_HOT_SHARE)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hashes = [
        row.hash
        for row in counts.filter(F.col("count") >= threshold * fraction).collect()
    ]
    return key_hash.isin(hashes) if hashes else None


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. Spark prunes the other rows in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def null_safe_join_condition(keys: Sequence[str], left: str, right: str) -> Column:
    """Build a null-safe equi-join condition between two DataFrame aliases."""
    return reduce(
        and_, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys)
    )


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join ``df`` to a lookup table that has at most one row per join key.

    The lookup rows for hot keys are broadcast to avoid shuffling those keys. The broadcast stays
    small because it has one row per hot key and the number of hot keys is bounded.
    """
    is_hot = hot_key_filter(df, keys)
    if is_hot is None:
        return df.join(lookup, keys, "left")
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), keys, "left"
    )
    return df.filter(~is_hot).join(lookup, keys, "left").unionByName(hot_joined)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    combine: Callable[[str], Column],
    value: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add the column ``name``, aggregating ``value`` over the key's preceding rows (null if none).

    ``combine`` is ``F.sum``, ``F.max`` or ``F.min``. A window partitioned by key would put a hot
    key in one task. Instead, its rows are split into consecutive blocks, each seeded with the
    aggregate of the preceding blocks. Pass ``block`` if you have an expression that is
    non-decreasing in ``order`` and bounds the rows per block. Otherwise hot keys are detected and
    split by sampling, which requires few ties in ``order``.
    """
    with_value = df.withColumn(name, value)
    if block is not None:
        return _aggregate_across_blocks(
            with_value.withColumn("_block", block), keys, order, name, combine
        )
    is_hot = hot_key_filter(df, keys)
    running_agg = combine(name).over(_preceding_rows_window(keys, order))
    if is_hot is None:
        return with_value.withColumn(name, running_agg)
    partitioned = with_value.filter(is_hot).repartitionByRange(*keys, *order)
    block = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    blocks = stash(
        partitioned.sortWithinPartitions(*keys, *order).withColumn("_block", block)
    )
    hot_aggregated = _aggregate_across_blocks(blocks, keys, order, name, combine)
    return (
        with_value.filter(~is_hot)
        .withColumn(name, running_agg)
        .unionByName(hot_aggregated)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of the ``order`` columns of the key's previous row, if any."""
    return with_running_aggregate(
        df, keys, order, "previous", F.max, F.struct(*order), block
    )


def _aggregate_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    combine: Callable[[str], Column],
) -> DataFrame:
    block_seeds = (
        df.groupBy(*keys, "_block")
        .agg(combine(name).alias(name))
        .withColumn(name, combine(name).over(_preceding_rows_window(keys, ["_block"])))
    )
    block_window = _preceding_rows_window([*keys, "_block"], ["_is_row", *order])
    return (
        df.withColumn("_is_row", F.lit(True))
        .unionByName(
            block_seeds.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(name, combine(name).over(block_window))
        .filter("_is_row")
        .drop("_is_row", "_block")
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
