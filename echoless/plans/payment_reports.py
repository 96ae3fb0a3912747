"""Business metrics over deduplicated authorizations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.times import MINUTE_MS, utc_day
from echoless.operators.dedup import label_duplicates
from echoless.operators.payments import (
    is_approved,
    is_declined,
    find_duplicate_charges,
    sum_charged,
    with_recent_attempts,
)
from echoless.plans.inputs import EVENT_RULE, distinct_events, read_event_table
from echoless.sources.folders import stash


def daily_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily approved amounts per merchant and how much duplicates would overstate them."""
    is_duplicate = F.col("is_duplicate")
    return (
        label_duplicates(read_event_table(spark, data_dir), EVENT_RULE)
        .groupBy(utc_day("event_time").alias("event_day"), "merchant_id", "currency")
        .agg(
            F.count_if(~is_duplicate).alias("authorizations"),
            F.count_if(is_duplicate).alias("duplicates"),
            sum_charged(~is_duplicate).alias("approved_amount"),
            sum_charged(is_duplicate).alias("overstated_amount"),
        )
    )


def approval_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rate and mean risk by country and device, with subtotals and a grand total."""
    grain = F.when(F.grouping_id() == 3, "all").when(F.grouping_id() == 1, "country")
    metrics = (
        distinct_events(spark, data_dir)
        .rollup("country", "device_type")
        .agg(
            grain.otherwise("device").alias("grain"),
            F.count("*").alias("authorizations"),
            F.count_if(is_approved()).alias("approved"),
            F.count_if(is_declined()).alias("declined"),
            (F.count_if(is_approved()) / F.count("*")).alias("approval_rate"),
            F.avg("risk_score").alias("mean_risk"),
        )
    )
    return metrics.select("grain", *metrics.drop("grain").columns)


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments repeated under a new authorization ID within five minutes."""
    return find_duplicate_charges(read_event_table(spark, data_dir), 5 * MINUTE_MS)


def card_bin_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authorization with its card BIN's trailing five-minute attempt and decline counts."""
    events = distinct_events(spark, data_dir).select(
        "auth_id", "event_time", "card_bin", "status"
    )
    with_counts = with_recent_attempts(stash(events), "card_bin", 5 * MINUTE_MS)
    return with_counts.select(
        "auth_id", "event_time", "card_bin", "attempts", "declines"
    )
