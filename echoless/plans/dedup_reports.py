"""Deduplication reports: duplicate rates, false positives and negatives, and state sizing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    millis_between,
    period_number,
    period_start,
    plus_millis,
)
from echoless.model import FEED_POSITION, KEY_MEMBER
from echoless.operators.components import connected_components
from echoless.operators.dedup import deduplicate, label_duplicates
from echoless.operators.ingest import get_payload_key
from echoless.operators.skew import with_previous_row
from echoless.operators.timelines import count_survivors
from echoless.plans.inputs import (
    FEED_RULE,
    KEYED_POSITION,
    read_feed_records,
    materialize_feed_records,
)
from echoless.sources.folders import stash

SWEEP_TTL_SECONDS = (0, 1, 60, 300, 3_600, 86_400)


def duplicate_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates per feed and hour, split into same-feed retries and cross-feed copies."""
    labelled = label_duplicates(
        materialize_feed_records(spark, data_dir), FEED_RULE, kept=["feed"]
    )
    is_duplicate = F.col("is_duplicate")
    is_same_feed = F.col("kept.feed") == F.col("feed")
    return labelled.groupBy(
        "feed", period_start("arrival_time", HOUR_MS).alias("hour_start")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(~is_duplicate).alias("survivors"),
        F.count_if(is_duplicate & is_same_feed).alias("same_feed_duplicates"),
        F.count_if(is_duplicate & ~is_same_feed).alias("cross_feed_duplicates"),
        (F.count_if(is_duplicate) / F.count("*")).alias("duplicate_rate"),
    )


def ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deduplication results for several TTLs on the same historical data."""
    records = stash(read_feed_records(spark, data_dir, "record_key", "arrival_time"))
    ttls_ms = [seconds * SECOND_MS for seconds in SWEEP_TTL_SECONDS]
    per_key = count_survivors(records, ["record_key"], "arrival_time", ttls_ms)

    def build_ttl_metrics(ttl_index: int, ttl_seconds: int) -> Column:
        survivors = F.col("survivors")[ttl_index]
        return F.struct(
            F.lit(ttl_seconds).cast("bigint").alias("ttl_seconds"),
            F.coalesce(F.sum(survivors), F.lit(0)).alias("survivors"),
            F.coalesce(F.sum(F.col("rows") - survivors), F.lit(0)).alias("dropped"),
            F.count_if(survivors > 1).alias("repeated_keys"),
        )

    metrics = F.array(
        *(build_ttl_metrics(*setting) for setting in enumerate(SWEEP_TTL_SECONDS))
    )
    return per_key.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def dedup_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dedup state size, in keys and key bytes, at each minute boundary."""
    survivors = deduplicate(materialize_feed_records(spark, data_dir), FEED_RULE)
    first_minute = period_number(plus_millis("arrival_time", -1), MINUTE_MS) + 1
    last_minute = period_number(plus_millis(FEED_RULE.window_end, -1), MINUTE_MS)
    return (
        survivors.groupBy(first_minute.alias("first"), last_minute.alias("last"))
        .agg(
            F.count("*").alias("keys"),
            F.sum(F.octet_length("record_key")).alias("bytes"),
        )
        .withColumn("minute", F.explode(F.sequence("first", "last")))
        .groupBy(F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("at_time"))
        .agg(F.sum("keys").alias("live_keys"), F.sum("bytes").alias("key_bytes"))
    )


def hot_keys(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the top keys by record count, with their share of records and peak per-minute count."""
    records = read_feed_records(spark, data_dir, "record_key", "arrival_time")
    # The rollup's grand total has a null key and the highest record count, so it ranks first.
    ranking = F.struct(
        (-F.col("records")).alias("rank"), "record_key", "records", "peak"
    )
    top_keys = (
        records.groupBy("record_key", period_number("arrival_time", MINUTE_MS))
        .count()
        .rollup("record_key")
        .agg(F.sum("count").alias("records"), F.max("count").alias("peak"))
        .orderBy(F.desc("records"), "record_key")
        .limit(top_n + 1)
        .agg(F.sort_array(F.collect_list(ranking)).alias("leaders"))
    )
    total = F.get("leaders", 0)["records"].alias("total")
    return (
        top_keys.select(total, F.posexplode("leaders").alias("place", "leader"))
        .filter("place > 0")
        .select(
            "place",
            "leader.record_key",
            "leader.records",
            (F.col("leader.records") / F.col("total")).alias("share"),
            F.col("leader.peak").alias("peak_minute_records"),
        )
    )


def wrongly_suppressed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible false positives: dropped records with no key or another authorization id."""
    labelled = label_duplicates(
        _records_with_ids(spark, data_dir), FEED_RULE, kept=["auth_id"]
    )
    kept_id = F.col("kept.auth_id")
    reason = F.when(F.col("keyless"), "keyless").when(
        F.col("auth_id") != kept_id, "other_id"
    )
    return labelled.filter(F.col("is_duplicate") & reason.isNotNull()).select(
        *FEED_POSITION,
        "record_key",
        reason.alias("reason"),
        "auth_id",
        kept_id.alias("kept_auth_id"),
    )


def leaked_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authorizations retained more than once because of a different key or an expired TTL."""
    survivors = deduplicate(
        _records_with_ids(spark, data_dir).drop("keyless"), FEED_RULE
    )
    with_auth_id = stash(survivors.filter(F.col("auth_id") != ""))
    order = ["arrival_time", *FEED_POSITION, "record_key"]
    with_previous = with_previous_row(with_auth_id, ["auth_id"], order)
    is_same_key = F.col("previous.record_key") == F.col("record_key")
    return with_previous.filter(F.isnotnull("previous")).select(
        *FEED_POSITION,
        "auth_id",
        millis_between("previous.arrival_time", "arrival_time").alias("gap_ms"),
        F.when(is_same_key, "ttl_passed").otherwise("other_key").alias("cause"),
    )


def link_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys and ids into connected components to find aliases that per-key dedup misses."""
    edge_cols = F.col("record_key").alias("one"), get_payload_key().alias("other")
    edges = read_feed_records(spark, data_dir, *edge_cols, members=[KEY_MEMBER])
    components = connected_components(edges.filter("one != '' AND other != ''"))
    return components.withColumnRenamed("name", "alias_name")


def sample_whole_keys(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Sample keys by hash with all their records, so dedup behaves as on the full dataset."""
    normalized_hash = F.xxhash64("record_key") / 2.0**64 + 0.5
    return read_feed_records(spark, data_dir, *KEYED_POSITION).filter(
        normalized_hash < fraction
    )


def _records_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    is_keyless = (F.col("key_source") == "default").alias("keyless")
    auth_id = get_payload_key().alias("auth_id")
    return materialize_feed_records(
        spark, data_dir, is_keyless, auth_id, members=[KEY_MEMBER]
    )
