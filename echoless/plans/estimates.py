"""Sketch-based approximate queries that don't require full deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.times import DAY_MS, HOUR_MS, millis_between, period_start
from echoless.model import FEED_POSITION
from echoless.operators.sketches import (
    distinct_sketch,
    build_bloom_filter,
    probe_bloom_filter,
)
from echoless.operators.skew import with_previous_row
from echoless.plans.inputs import (
    read_feed_records,
    parse_valid_records,
    materialize_feed_records,
)
from echoless.sources.captures import read_capture, read_messages
from echoless.sources.folders import create_workspace
from echoless.sources.tables import AppendTable

DELAY_PERMILLES = (500, 900, 990, 999)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per hour, per day and overall by merging stored hourly HLL sketches."""
    records = read_feed_records(spark, data_dir, "record_key", "arrival_time")
    sketch_table = AppendTable(create_workspace(spark, "hourly-sketches"))
    sketch_table.append_next(
        records.groupBy(period_start("arrival_time", HOUR_MS).alias("hour")).agg(
            F.count("*").alias("records"), distinct_sketch("record_key").alias("sketch")
        )
    )
    grain = (
        F.when(F.isnull("day"), "all").when(F.isnull("hour"), "day").otherwise("hour")
    )
    return (
        sketch_table.read()
        .withColumn("day", period_start("hour", DAY_MS))
        .rollup("day", "hour")
        .agg(
            F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch")
        )
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            "records",
            F.hll_sketch_estimate("sketch").alias("approx_keys"),
        )
    )


def approx_repeat_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay between a key's consecutive records, within and across feeds."""
    records = materialize_feed_records(spark, data_dir)
    with_previous = with_previous_row(
        records, ["record_key"], ["arrival_time", *FEED_POSITION]
    )
    duplicate_type = F.when(
        F.col("previous.feed") == F.col("feed"), "same_feed"
    ).otherwise("cross_feed")
    delay_ms = millis_between("previous.arrival_time", "arrival_time")
    quantiles = F.percentile_approx(
        delay_ms, [p / 1000 for p in DELAY_PERMILLES], _QUANTILE_ACCURACY
    )
    quantile_map = F.map_from_arrays(F.lit(list(DELAY_PERMILLES)), quantiles)
    return (
        with_previous.filter(F.isnotnull("previous"))
        .groupBy(duplicate_type.alias("kind"))
        .agg(F.count("*").alias("repeats"), quantile_map.alias("quantiles"))
        .select("kind", "repeats", F.explode("quantiles").alias("permille", "delay_ms"))
        .select("kind", "permille", "repeats", "delay_ms")
    )


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys of feed b against a stored Bloom filter of all archived IDs."""
    bloom_table = AppendTable(create_workspace(spark, "archive-filter"))
    bloom_table.append_next(
        build_bloom_filter(read_capture(spark, data_dir, "auth_archive"), "id")
    )
    records = parse_valid_records({"b": read_messages(spark, data_dir, "feed_b")})
    key_counts = records.groupBy("record_key").agg(F.count("*").alias("records"))
    return probe_bloom_filter(
        key_counts, "record_key", bloom_table.read(), "maybe_archived"
    )
