"""Exact percentiles of large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.operators.skew import null_safe_join_condition


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the ``total`` row count, the count of ``negatives`` and named percentiles per key.

    ``value_col`` must contain non-null integers. Percentile p is the value at rank
    ceil(p * total / 100). No task sorts a whole group: a histogram locates the bin containing each
    rank, and only those bins are sorted. Bin width grows with the square root of the value, which
    bounds both the number of bins and their width.
    """
    binned = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("bin", F.floor(F.signum(value_col) * F.sqrt(F.abs(value_col))))
    )
    group_window = Window.partitionBy(*keys)
    bin_size = F.col("size")
    rank_in_bin = F.expr("(percent * total + 99) div 100 - before")
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum(bin_size).over(group_window),
                "negatives": F.sum(
                    F.when(F.col("bin") < 0, bin_size).otherwise(0)
                ).over(group_window),
                "before": F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size,
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place", rank_in_bin)
        .filter(F.col("place").between(1, bin_size))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    percentile_aggs = (
        F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        binned.alias("counted")
        .join(
            target_bins.alias("wanted"),
            null_safe_join_condition([*keys, "bin"], "counted", "wanted"),
        )
        .select("counted.*", "total", "negatives", "percent", "place")
        .withColumn("reached", cumulative_count)
        .filter("reached >= place")
        .groupBy(*keys, "total", "negatives")
        .agg(*percentile_aggs)
    )
