"""Payment metrics over authorizations in the event table schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.times import millis_between, period_start, plus_millis
from echoless.operators.dedup import DedupRule, label_duplicates
from echoless.operators.skew import skew_aware_left_join
from echoless.sources.folders import stash

# Authorizations that match on these columns are the same payment, regardless of their IDs.
PAYMENT_CONTENT_COLUMNS = ("merchant_id", "card_bin", "currency", "amount")

_WINDOWS_PER_BLOCK = 12


def is_approved() -> Column:
    return F.col("status") == "APPROVED"


def is_declined() -> Column:
    return F.col("status") == "DECLINED"


def has_finite_amount() -> Column:
    return F.abs("amount") < float("inf")


def is_charge() -> Column:
    """Check whether an authorization is approved and has a positive, finite amount."""
    return is_approved() & (F.col("amount") > 0) & has_finite_amount()


def sum_charged(condition: Column | None = None) -> Column:
    """Sum the charge amounts, optionally filtered by ``condition``; other rows count as 0."""
    is_included = is_charge() if condition is None else is_charge() & condition
    return F.sum(F.when(is_included, F.col("amount")).otherwise(0.0))


def find_duplicate_charges(events: DataFrame, window_ms: int) -> DataFrame:
    """Return charges that duplicate a payment under a new ID, each with the original's ID."""
    grouped_charges = events.filter(is_charge()).groupBy(
        *PAYMENT_CONTENT_COLUMNS, "auth_id"
    )
    first_charges = stash(grouped_charges.agg(F.min("event_time").alias("event_time")))
    rule = DedupRule(PAYMENT_CONTENT_COLUMNS, "event_time", window_ms, ("auth_id",))
    return (
        label_duplicates(first_charges, rule, kept=["auth_id"])
        .filter("is_duplicate")
        .select(
            *first_charges.columns,
            F.col("kept.auth_id").alias("original_auth_id"),
            millis_between("kept.event_time", "event_time").alias("gap_ms"),
        )
    )


def with_recent_attempts(events: DataFrame, key: str, window_ms: int) -> DataFrame:
    """Add per-key ``attempts`` and ``declines`` counts over the sliding window ending at each row.

    Each row emits a +1 delta at its event time and a -1 delta one window later; a running sum of
    the deltas gives the counts. The sum is partitioned by time block to split up hot keys, so a row
    whose window extends into the next block emits another +1 at that block's start.
    """
    block_ms = window_ms * _WINDOWS_PER_BLOCK
    window_start = F.col("event_time")
    window_end = plus_millis("event_time", window_ms)
    start_block = period_start(window_start, block_ms)
    end_block = period_start(window_end, block_ms)

    def make_delta(time: Column, sign: int) -> Column:
        return F.struct(time.alias("event_time"), F.lit(sign).alias("sign"))

    carryover = F.when(end_block != start_block, make_delta(end_block, 1))
    deltas = F.array(make_delta(window_start, 1), make_delta(window_end, -1), carryover)
    net_deltas = (
        events.select(
            key, is_declined().alias("declined"), F.inline(F.array_compact(deltas))
        )
        .groupBy(key, "event_time")
        .agg(
            F.sum("sign").alias("attempts"),
            F.sum(F.when(F.col("declined"), F.col("sign")).otherwise(0)).alias(
                "declines"
            ),
        )
    )
    running_window = Window.partitionBy(key, start_block).orderBy("event_time")
    counts = net_deltas.withColumns(
        {c: F.sum(c).over(running_window) for c in ("attempts", "declines")}
    )
    return skew_aware_left_join(events, counts, [key, "event_time"])
