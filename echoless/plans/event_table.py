"""Inspecting and maintaining the stored event table."""

from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.times import HOUR_MS, millis_between, period_number
from echoless.model import EVENT_COLUMNS, EVENT_DETAILS, EVENT_SORT_KEY
from echoless.operators.conform import parse_events
from echoless.operators.ingest import drop_tombstones
from echoless.operators.maintenance import (
    latest_events,
    find_missing_rows,
    summarize_events,
)
from echoless.plans.inputs import read_event_table, quarantine_rejects
from echoless.sources.captures import read_messages
from echoless.sources.folders import create_workspace, short_lived_stashes, stash
from echoless.sources.tables import AppendTable, MergeTable


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the event table."""
    return summarize_events(read_event_table(spark, data_dir))


def earliest_events(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the earliest rows by event time, using the other columns as tiebreakers."""
    return (
        read_event_table(spark, data_dir)
        .orderBy("event_time", "auth_id", *EVENT_DETAILS)
        .limit(rows)
    )


def preview_events(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows of the event table, without the cost of a sort."""
    return read_event_table(spark, data_dir).limit(rows)


def write_sorted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table in sort-key order and return each row with its file and row index."""
    table = AppendTable(create_workspace(spark, "sorted-table"), EVENT_SORT_KEY)
    table.append_clustered(
        read_event_table(spark, data_dir), F.col("_metadata.row_index")
    )
    return _read_with_file_positions(table)


def recluster_event_table(
    spark: SparkSession, data_dir: str, file_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Append one batch per hour of the day and recluster into disjoint key ranges twice a day.

    The last batch is then replayed, which is a no-op. Return each row with its file and row index.
    """
    table = AppendTable(create_workspace(spark, "reclustered"), EVENT_SORT_KEY)
    hour_of_day = F.pmod(period_number("event_time", HOUR_MS), F.lit(24))
    with short_lived_stashes():
        events = stash(
            read_event_table(spark, data_dir).withColumn("hour", hour_of_day), ("hour",)
        )
        hours = sorted(
            hour for (hour,) in events.select("hour").distinct().collect()
        ) or [0]

        def append_hour(hour: int) -> None:
            table.append(events.filter(F.col("hour") == hour).drop("hour"), hour)

        for _, half_day in groupby(hours, lambda hour: hour < 12):
            for hour in half_day:
                append_hour(hour)
            table.recluster(file_bytes)
        append_hour(hours[-1])
    return _read_with_file_positions(table)


def event_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event table's string columns for nulls, empty or padded values and case variants."""
    events = read_event_table(spark, data_dir)
    string_columns = [name for name, dtype in events.dtypes if dtype == "string"]
    value, count = F.col("value"), F.col("count")
    normalized_value = F.translate(
        F.trim(value), ascii_lowercase, ascii_uppercase
    ).alias("folded")
    metrics = {
        "null_rows": F.when(value.isNull(), count),
        "empty_rows": F.when(value == "", count),
        "padded_rows": F.when(value != F.trim(value), count),
        "distinct_values": F.when(value.isNotNull(), 1),
    }
    # Add a zero count per column so that it appears in the output even if the table is empty.
    zero_counts = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(string_columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        events.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name", normalized_value)
        .agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
            F.max(F.length(value)).alias("length"),
        )
        .groupBy("column_name")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics),
            F.count("folded").alias("distinct_folded"),
            F.max("length").alias("max_length"),
        )
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate authorizations and the conflicting columns where dedup would lose data."""

    def flag_conflict(column_name: str) -> Column:
        is_partly_null = F.count(column_name).between(1, F.count("*") - 1)
        return F.when(
            is_partly_null | (F.min(column_name) != F.max(column_name)), column_name
        )

    return (
        read_event_table(spark, data_dir)
        .groupBy(*EVENT_COLUMNS)
        .count()
        .groupBy("auth_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            millis_between(F.min("event_time"), F.max("event_time")).alias("span_ms"),
            F.concat_ws(",", *map(flag_conflict, EVENT_COLUMNS[1:])).alias("differing"),
        )
        .filter("copies > 1")
    )


def upsert_latest_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one batch per data centre, keeping the latest row for each authorization."""
    events = read_event_table(spark, data_dir)
    table = MergeTable(
        create_workspace(spark, "latest-authorizations"), latest_events, ["auth_id"]
    )
    is_north = F.col("dc").eqNullSafe("NORTH")
    for batch in (events.filter(is_north), events.filter(~is_north)):
        table.merge(batch, table.next_batch())
    return table.read()


def merge_missing_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table with the authorizations found only in feed b."""
    workspace = create_workspace(spark, "repair")
    table = AppendTable(workspace / "authorizations", EVENT_SORT_KEY)
    table.append_next(read_event_table(spark, data_dir))

    messages = drop_tombstones(read_messages(spark, data_dir, "feed_b"))
    candidates = quarantine_rejects(parse_events(messages), workspace)
    arrival_order = ["arrival_time", "partition_id", "msg_offset"]
    missing = find_missing_rows(candidates, table.read(), ["auth_id"], arrival_order)
    table.append_next(missing.select(*EVENT_COLUMNS))
    return table.read_with_batch().select(
        *EVENT_COLUMNS, (F.col("batch") > 0).alias("inserted")
    )


def _read_with_file_positions(table: AppendTable) -> DataFrame:
    row_index = F.col("_metadata.row_index").alias("row_no")
    return table.read().select(*EVENT_COLUMNS, "_metadata.file_name", row_index)
