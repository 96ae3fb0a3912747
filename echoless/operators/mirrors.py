"""Match records to their copies on another feed without a pairwise join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.functions.times import period_number, overlapping_periods, plus_millis
from echoless.operators.skew import hot_key_filter
from echoless.sources.folders import stash

_PERIODS_PER_BLOCK = 8


def find_unmatched_records(
    records: DataFrame, mirrors: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Return the records with no same-key mirror on another ``feed`` within ``tolerance_ms``.

    A key's mirrors within one period of ``tolerance_ms`` cover a single contiguous time interval.
    Records are joined to these intervals by time block, which bounds the comparisons per record.
    """
    block_ms = tolerance_ms * _PERIODS_PER_BLOCK
    is_match = (
        (F.col("record_key") == F.col("mirror_key"))
        & (period_number("arrival_time", block_ms) == F.col("block"))
        & (F.col("feed") != F.col("mirror_feed"))
        & F.col("arrival_time").between(F.col("first"), F.col("last"))
    )

    def build_intervals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                "record_key", "feed", period_number("arrival_time", tolerance_ms)
            )
            .agg(
                plus_millis(F.min("arrival_time"), -tolerance_ms).alias("first"),
                plus_millis(F.max("arrival_time"), tolerance_ms).alias("last"),
            )
            .selectExpr(
                "record_key AS mirror_key", "feed AS mirror_feed", "first", "last"
            )
            .withColumn(
                "block", F.explode(overlapping_periods("first", "last", block_ms))
            )
        )

    is_hot = hot_key_filter(records, ["record_key"])
    if is_hot is None:
        return records.join(build_intervals(mirrors), is_match, "left_anti")
    # Materialize the few hot-key intervals so Spark knows they are small enough to broadcast.
    hot_df = records.filter(is_hot).join(
        stash(build_intervals(mirrors.filter(is_hot))), is_match, "left_anti"
    )
    regular_df = records.filter(~is_hot).join(
        build_intervals(mirrors.filter(~is_hot)), is_match, "left_anti"
    )
    return regular_df.unionByName(hot_df)
