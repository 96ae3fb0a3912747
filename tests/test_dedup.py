import math
import random
from dataclasses import replace
from datetime import timedelta
from operator import itemgetter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from echoless.operators import timelines
from echoless.operators.dedup import (
    DedupRule,
    deduplicate,
    label_duplicates,
    open_windows,
)
from echoless.operators.timelines import count_survivors, find_window_starts
from tests.support.rows import (
    UTC_TIMESTAMP,
    assert_same_rows,
    timestamp_at,
    build_arrow_table,
    collect_tuples,
)
from tests.support.rules import EPOCH, assign_dedup_windows

RULE = DedupRule(("key",), "time", 300_000, ("id",))

# Case name -> (input arrival times, arrival times left after deduplication), in milliseconds.
CASES = {
    "exact boundary": ([0, 299_999, 300_000], [0, 300_000]),
    "duplicates don't extend the window": ([0, 200_000, 400_000], [0, 400_000]),
    "windows aren't aligned": ([299_000, 301_000], [299_000]),
    "each survivor opens the next": (
        [0, 400_000, 600_000, 700_000],
        [0, 400_000, 700_000],
    ),
    "chain": ([0, 200_000, 299_999, 300_000, 400_000, 600_000], [0, 300_000, 600_000]),
    "tie": ([5, 5], [5]),
}

arrivals_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot"] * 6 + [None, None, "", "a", "A"]), st.integers(-40, 40)
    ),
    min_size=40,
    max_size=120,
)
fast_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def create_dataframe(spark, rows, key_type=None):
    schema = pa.schema(
        {"key": key_type or pa.string(), "time": UTC_TIMESTAMP, "id": pa.int64()}
    )
    return spark.createDataFrame(build_arrow_table(rows, schema))


def build_rows_with_ids(arrivals):
    return [
        (key, timestamp_at(seconds * 1000), n)
        for n, (key, seconds) in enumerate(arrivals)
    ]


def deduplicate_brute_force(rows, ttl_ms):
    sorted_rows = sorted(rows, key=itemgetter(1, 2))
    ttl = timedelta(milliseconds=ttl_ms)
    return assign_dedup_windows(
        sorted_rows, itemgetter(0), itemgetter(1), lambda _: ttl
    )


def test_deduplicates_known_cases_with_repeated_rows(spark, either_size):
    rows = [
        (name, timestamp_at(ms), 0)
        for name, (arrivals_ms, _) in CASES.items()
        for ms in arrivals_ms
    ] * 6
    expected = [
        (name, timestamp_at(ms), 0)
        for name, (_, expected_ms) in CASES.items()
        for ms in expected_ms
    ]
    assert_same_rows(
        collect_tuples(deduplicate(create_dataframe(spark, rows), RULE)), expected
    )
    labelled_df = label_duplicates(create_dataframe(spark, rows), RULE)
    assert_same_rows(
        collect_tuples(
            labelled_df.filter("NOT is_duplicate").select("key", "time", "id")
        ),
        expected,
    )


@fast_settings
@given(sent=arrivals_strategy, ttl_ms=st.sampled_from([7_000, 1, 25_000]))
def test_labels_reference_retained_row_of_each_window(spark, either_size, sent, ttl_ms):
    rows = build_rows_with_ids(sent)
    labelled_df = label_duplicates(
        create_dataframe(spark, rows), replace(RULE, ttl_ms=ttl_ms), kept=["id"]
    )
    expected = [
        (row[2], retained[2], row is not retained)
        for row, retained in deduplicate_brute_force(rows, ttl_ms)
    ]
    assert_same_rows(
        collect_tuples(labelled_df.select("id", "kept.id", "is_duplicate")), expected
    )


@fast_settings
@given(sent=arrivals_strategy, cut=st.integers(10, 30))
def test_incremental_dedup_matches_single_batch(spark, either_size, sent, cut):
    rule = replace(RULE, ttl_ms=9_000)
    rows = sorted(build_rows_with_ids(sent), key=itemgetter(1, 2))
    first_batch_df = deduplicate(create_dataframe(spark, rows[:cut]), rule)
    state_df = open_windows(first_batch_df, rule, F.lit(rows[cut - 1][1]))
    second_batch_df = deduplicate(create_dataframe(spark, rows[cut:]), rule, state_df)
    expected = [
        row
        for row, retained in deduplicate_brute_force(rows, rule.ttl_ms)
        if row is retained
    ]
    assert_same_rows(
        collect_tuples(first_batch_df) + collect_tuples(second_batch_df), expected
    )
    assert_same_rows(
        collect_tuples(deduplicate(create_dataframe(spark, expected), rule)), expected
    )


@pytest.mark.parametrize("ttl_ms", [0, 1_000])
def test_open_window_keeps_expiry_when_ttl_is_reduced(spark, either_size, ttl_ms):
    state_df = open_windows(
        create_dataframe(spark, [("k", timestamp_at(0), 0)]),
        RULE,
        F.lit(timestamp_at(0)),
    )
    rows = [("k", timestamp_at(seconds * 1000), 0) for seconds in range(280, 302)]
    deduped_df = deduplicate(
        create_dataframe(spark, rows), replace(RULE, ttl_ms=ttl_ms), state_df
    )
    assert_same_rows(collect_tuples(deduped_df), rows[-2:])


@pytest.mark.parametrize("ttl_ms", [0, -5])
def test_non_positive_ttl_keeps_all_rows(spark, ttl_ms):
    df = create_dataframe(spark, [("k", timestamp_at(0), 0)] * 3)
    rule = replace(RULE, ttl_ms=ttl_ms)
    assert deduplicate(df, rule).count() == 3
    assert label_duplicates(df, rule).filter("is_duplicate").count() == 0


def test_null_nan_and_signed_zero_each_form_one_key(spark, either_size):
    keys = [None, math.nan, 0.0, -0.0] * 15
    df = create_dataframe(
        spark, [(key, timestamp_at(n), n) for n, key in enumerate(keys)], pa.float64()
    )
    assert sorted(row.id for row in deduplicate(df, RULE).collect()) == [0, 1, 2]


def test_rejects_null_and_timezone_naive_timestamps(spark, either_size):
    df = create_dataframe(
        spark, [("k", timestamp_at(n), n) for n in range(20)] + [("k", None, 20)]
    )
    with pytest.raises(PySparkException, match="must not be null"):
        deduplicate(df, RULE).count()
    with pytest.raises(TypeError, match="timestamp_ntz"):
        deduplicate(df.withColumn("time", F.col("time").cast("timestamp_ntz")), RULE)


def test_preserves_extra_columns_of_any_type(spark, either_size):
    df = create_dataframe(
        spark, [("k", timestamp_at(n), n) for n in range(20)]
    ).selectExpr(
        "*",
        "array(struct(id, X'ff' AS raw)) AS nested",
        "map('a', 1.50) AS m",
        "int(NULL) AS gap",
    )
    assert collect_tuples(deduplicate(df, RULE).drop("time")) == collect_tuples(
        df.filter("id = 0").drop("time")
    )


def test_expired_window_does_not_evict_newer_window(spark):
    state_df = open_windows(
        create_dataframe(
            spark, [("k", timestamp_at(0), 0), ("gone", timestamp_at(0), 1)]
        ),
        RULE,
        F.lit(timestamp_at(0)),
    )
    next_batch_df = create_dataframe(spark, [("k", timestamp_at(300_000), 2)])
    updated_state_df = open_windows(
        next_batch_df, RULE, F.lit(timestamp_at(300_000)), state_df
    )
    assert collect_tuples(updated_state_df) == [
        ("k", timestamp_at(300_000), timestamp_at(600_000))
    ]


@pytest.mark.parametrize("ttl_ms", [700, 7_000, 64_001, 900_000])
def test_window_starts_match_brute_force_at_any_density(spark, as_if_large, ttl_ms):
    rng, rows = random.Random(ttl_ms), []
    for key, rows_per_ttl in {"sparse": 2, "busy": 40, "dense": 600}.items():
        time = EPOCH - timedelta(milliseconds=3 * ttl_ms)
        for _ in range(rows_per_ttl * 25):
            gap_ms = (
                rng.expovariate(rows_per_ttl / ttl_ms)
                * rng.choices([1, 200], [999, 1])[0]
            )
            time += timedelta(milliseconds=gap_ms)
            rows.append((key, time, 0))
    expected = [
        row[:2]
        for row, retained in deduplicate_brute_force(rows, ttl_ms)
        if row is retained
    ]
    assert_same_rows(
        collect_tuples(
            find_window_starts(create_dataframe(spark, rows), ["key"], "time", ttl_ms)
        ),
        expected,
    )


def test_hot_key_timestamps_are_pruned_before_sequential_scan(spark, monkeypatch):
    candidate_counts = []
    original_openings = timelines._openings

    def openings_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.agg(F.sum(F.size("_instants"))).first()[0]
        )
        return original_openings(candidates_df, *args)

    monkeypatch.setattr(timelines, "_openings", openings_spy)
    hot_key_df = spark.range(1_000_000).selectExpr(
        "'hot' AS key", "timestamp_micros(pmod(xxhash64(id), 3600000000)) AS time"
    )
    assert find_window_starts(hot_key_df, ["key"], "time", 300_000).count() == 12
    assert candidate_counts[0] < 3_000


def test_counts_retained_rows_for_multiple_ttls(spark, either_size):
    df = create_dataframe(
        spark, build_rows_with_ids([("k", seconds) for seconds in range(200)] * 2)
    )
    counts_df = count_survivors(df, ["key"], "time", [0, 1_000, 1_001, 60_000, 1_000])
    assert collect_tuples(counts_df) == [("k", 400, [400, 200, 100, 4, 200])]


def test_payloads_stay_in_jvm_and_downstream_filters_do_not_affect_dedup(spark):
    rows = [
        ("k", timestamp_at(0), "first"),
        ("k", timestamp_at(1_000), "second"),
        ("k", timestamp_at(1_500), "repeat"),
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp, payload string")
    deduped_df = deduplicate(df, DedupRule(("key",), "time", ttl_ms=1_000))
    assert deduped_df.schema == df.schema
    assert collect_tuples(deduped_df.filter("payload != 'second'")) == rows[:1]
    plan = deduped_df._jdf.queryExecution().optimizedPlan().toString()
    [arrow_node] = [line for line in plan.splitlines() if "Arrow" in line]
    assert "payload" not in arrow_node
