"""Tests that skew-aware operators return the same results as their standard equivalents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from echoless.operators.components import connected_components
from echoless.operators.dedup import DedupRule, deduplicate
from echoless.operators.percentiles import exact_percentiles
from echoless.operators.sketches import (
    key_counts,
    build_bloom_filter,
    probe_bloom_filter,
    merge_frequency_summaries,
)
from echoless.operators.skew import (
    hot_key_filter,
    skew_aware_left_join,
    with_running_aggregate,
)
from tests.support.rows import assert_same_rows, collect_tuples


def create_skewed_dataframe(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id", "if(id % 3 = 0, NULL, id div 4) AS key", "timestamp_millis(id) AS time"
    )


def test_hot_key_filter_matches_only_hot_keys(spark):
    df = create_skewed_dataframe(spark, 600_000)
    assert collect_tuples(
        df.filter(hot_key_filter(df, ["key"])).select("key").distinct()
    ) == [(None,)]
    assert hot_key_filter(df, ["id"]) is None


def test_hot_key_dedup_is_exact_with_default_threshold(spark):
    deduped_df = deduplicate(
        create_skewed_dataframe(spark, 600_000), DedupRule(("key",), "time", 1_000)
    )
    hot_ids = sorted(row.id for row in deduped_df.filter("key IS NULL").collect())
    assert hot_ids == list(range(0, 600_000, 1_002))
    assert deduped_df.filter("key IS NOT NULL").count() == 150_000


@pytest.mark.parametrize("block", [None, "id div 10"])
@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregate_matches_window_function(spark, as_if_large, combine, block):
    df = create_skewed_dataframe(spark, 300)
    value = F.expr("nullif(id * 37 % 11, 0)")
    block = F.expr(block) if block else None
    actual_df = with_running_aggregate(
        df, ["key"], ["id"], "so_far", combine, value, block
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(df.withColumn("so_far", combine(value).over(preceding_window))),
    )


def test_skew_aware_join_matches_standard_left_join(spark, as_if_large):
    df = create_skewed_dataframe(spark, 300).selectExpr(
        "id", "if(id < 150, nvl(key, 7), key) AS key"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        collect_tuples(skew_aware_left_join(df, lookup_df, ["key"])),
        collect_tuples(df.join(lookup_df, "key", "left")),
    )


def test_percentiles_are_exact_over_any_range(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(10**n), 10**n) for n in range(18) for _ in range(20)],
        "tied": [7] * 99 + [8],
        None: [-1],
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k string, v bigint"
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    expected = [
        (key, len(values), sum(v < 0 for v in values))
        + tuple(
            sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for p in percentiles.values()
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_tuples(exact_percentiles(df, ["k"], "v", percentiles)), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(50)] * 2
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("alone", "alone")]
    component_rows = collect_tuples(
        connected_components(
            spark.createDataFrame(chain + star + cycle, ["one", "other"])
        )
    )
    assert Counter(row[1:] for row in component_rows) == {
        ("c000", 301): 301,
        ("hub", 51): 51,
        ("x", 3): 3,
    }
    assert len({row[0] for row in component_rows}) == len(component_rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "if(id = 0, '', string(id)) AS key")
    bloom_filter_df = build_bloom_filter(keys_df.filter("id < 20000"), "key")
    matches_df = probe_bloom_filter(keys_df, "key", bloom_filter_df, "maybe").filter(
        "maybe"
    )
    assert matches_df.filter("id < 20000").count() == 20_000
    assert matches_df.filter("id >= 20000").count() < 100
    assert bloom_filter_df.count() < 7_000


def test_frequency_summary_stays_within_size_and_error_bounds(spark):
    df = spark.range(9_000).selectExpr(
        "'g' AS g", "if(id % 3 = 0, 'hot', string(id % 700)) AS k"
    )
    summary_df = merge_frequency_summaries(key_counts(df, "g", "k"), "g", "k", 20)
    merged_df = merge_frequency_summaries(
        summary_df.unionByName(key_counts(df, "g", "k")), "g", "k", 20
    )
    counts = {key: count for _, key, count in collect_tuples(merged_df)}
    assert len(counts) <= 21
    assert counts[None] == 18_000
    assert 6_000 - 18_000 / 20 <= counts["hot"] <= 6_000
