"""Tests for tables, workspaces and the database writer."""

import math
import uuid
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from echoless.sources import captures, key_ranges, tables
from echoless.sources.folders import Folder, estimate_input_bytes, create_workspace
from echoless.sources.tables import AppendTable, MergeTable, SnapshotTable, writing_as
from tests.support.rows import collect_tuples


def failing(spark):
    return spark.range(4).selectExpr(
        "if(id = 3, raise_error('made up failure'), id) AS id"
    )


def test_batch_append_is_idempotent_and_atomic(spark, work):
    table = AppendTable(work / "table")
    table.append(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.append(failing(spark), 1)
    AppendTable(table.folder).append(spark.range(100), 0)
    assert table.read().count() == 2
    table.append(spark.range(3), 1)
    stored_rows = collect_tuples(table.read_with_batch().select("id", "batch"))
    assert sorted(stored_rows) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]


def test_recluster_preserves_rows_and_writes_disjoint_key_ranges(
    spark, work, monkeypatch
):
    table, other_writer = (AppendTable(work / "table", ["id"]) for _ in range(2))
    for batch_id in (0, 2):
        table.append(spark.range(batch_id, 3_000, 3, 1), batch_id)
    with writing_as("other"):
        other_writer.append(spark.range(1, 3_000, 3, 1), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        table.recluster()
    assert table.read().count() == 3_000

    [obsolete_path] = table.recluster(file_bytes=4_000)
    assert (
        "writer=other" in obsolete_path
        and Path(obsolete_path).exists()
        and table.batches() == []
    )
    files = table.read().inputFiles()
    file_ranges_df = (
        table.read().groupBy("_metadata.file_name").agg(F.min("id"), F.max("id"))
    )
    ranges = sorted(row[1:] for row in collect_tuples(file_ranges_df))
    assert len(ranges) > 1 and all(prev[1] < curr[0] for prev, curr in pairwise(ranges))
    other_writer.append(spark.range(5), 2)
    assert table.recluster() == [] and table.read().inputFiles() == files
    other_writer.append(spark.range(1), 1)
    other_writer.append_next(spark.range(1))
    assert other_writer.read().count() == 3_002


def test_recluster_limits_rows_per_sort_task_for_compressible_data(
    spark, work, monkeypatch
):
    df = spark.range(20_000).selectExpr(
        "id * 7 % 20000 AS key", "repeat('x', 10000) AS text"
    )
    table = AppendTable(work / "table", ["key"])
    table.append_next(df)
    original_sort = type(df).sortWithinPartitions
    partition_sizes = []

    def sort_spy(unsorted_df, *sort_cols):
        partition_counts_df = unsorted_df.groupBy(F.spark_partition_id()).count()
        partition_sizes.extend(count for _, count in partition_counts_df.collect())
        return original_sort(unsorted_df, *sort_cols)

    monkeypatch.setattr(type(df), "sortWithinPartitions", sort_spy)
    table.recluster()
    assert max(partition_sizes) < 10_000
    assert len(table.read().inputFiles()) == 1
    is_sorted_and_intact = "key = _metadata.row_index AND text = repeat('x', 10000)"
    assert (
        table.read().filter(is_sorted_and_intact).count()
        == table.read().count()
        == 20_000
    )


def test_chunked_sort_preserves_values_order_and_file_size(
    spark, work, monkeypatch, configure
):
    monkeypatch.setattr(key_ranges, "SORT_BYTES", 30_000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    # The invalid UTF-8 bytes are synthetic test data.
    df = spark.range(1_500, numPartitions=2).selectExpr(
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN 'é' ELSE md5(string(id)) END AS key",
        "timestamp_micros(id * 100000000000001 - 62000000000000000) AS time",
        "double(array('NaN', '-0.0', '-inf', NULL)[int(id % 4)]) AS `amount.net`",
        "if(id % 7 = 0, NULL, named_struct('tags', map('a', array(id, NULL)))) AS nested",
        "string(X'FF00') AS broken",
        "X'80' AS raw",
    )
    table = AppendTable(work / "table", ["key"])
    for batch_id in range(2):
        table.append(df, batch_id)
    table.recluster(file_bytes=math.ceil(estimate_input_bytes(table.read()) / 3))

    stored_df = table.read()
    assert stored_df.dtypes == df.dtypes
    hex_cols = [F.hex(F.col(f"`{name}`").cast("string")) for name in df.columns]
    assert Counter(stored_df.select(hex_cols).collect()) == Counter(
        2 * df.select(hex_cols).collect()
    )
    rows_in_file_order = sorted(
        stored_df.select("_metadata.file_name", "_metadata.row_index", "key").collect()
    )
    keys = [row.key or "" for row in rows_in_file_order]
    assert keys == sorted(keys)
    assert len({row.file_name for row in rows_in_file_order}) == 3


def test_recluster_handles_empty_table(spark, work):
    table = AppendTable(work / "table", ["id"])
    table.append_next(spark.range(0))
    assert table.recluster() == [] and table.read().count() == 0


def test_failed_merge_leaves_table_unchanged(spark, work):
    table = MergeTable(work / "table", lambda df: df.distinct())
    table.merge(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.merge(failing(spark), 1)
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]


def test_large_merge_table_stays_current_with_infrequent_compaction(
    spark, work, monkeypatch
):
    monkeypatch.setattr(tables, "REWRITE_BYTES", 0)
    table = MergeTable(work, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    compacted_versions = set()
    for batch_id in range(9):
        batch_df = spark.range(0, 5_000, 1, 1).selectExpr(
            f"if(id = 0, 0, xxhash64(id, {batch_id})) AS id"
        )
        for _ in range(2):
            table.merge(batch_df.selectExpr("id", "1L AS n"), batch_id)
        assert collect_tuples(table.read().filter("id = 0")) == [(0, batch_id + 1)]
        compacted_versions.update((work / "merged").names())
    assert table.read().count() == 9 * 4_999 + 1
    assert 3 <= len(compacted_versions) <= 4
    assert "batch=1" not in (work / "waiting").names()


def test_snapshot_cleanup_only_removes_versions_from_current_run(spark, work):
    SnapshotTable(work / "table").replace(spark.range(1), 0)
    table = SnapshotTable(work / "table")
    for batch_id in range(1, 5):
        table.replace(spark.range(batch_id + 1), batch_id)
    assert table.batches() == [0, 3, 4]
    assert (table.before(4).count(), table.read().count()) == (4, 5)


def test_clustered_append_splits_hot_key_across_files(spark, work, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table = AppendTable(work / "table", ["key"])
    table.append_clustered(
        spark.range(1_000).withColumn("key", F.lit("hot")), F.col("id")
    )
    assert len(table.read().inputFiles()) > 1


@pytest.mark.parametrize(("files_per_core", "is_shuffled"), [(0, True), (1, False)])
def test_repartitions_only_unbalanced_scans(
    spark, work, monkeypatch, files_per_core, is_shuffled
):
    monkeypatch.setattr(captures, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(captures, "_SCANT_TASK_BYTES", 1)
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 10_000, 1, max(1, files_per_core * cores)).write.parquet(
        (work / "t").path
    )
    df = spark.read.parquet((work / "t").path)
    assert (captures.repartition_for_parallelism(df) is not df) == (
        is_shuffled and cores > 1
    )


def test_workspaces_get_unique_paths_under_checkpoint_dir(spark):
    first_path, second_path = (create_workspace(spark, "job").path for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_workspace(SimpleNamespace(conf={}, sparkContext=spark_context), "job")


def create_flaky_dataframe(spark, marker_dir: Path, num_failures: int):
    """Return a DataFrame whose last row raises on its first `num_failures` evaluations."""

    @F.udf("string")
    def flaky_name_udf(row_id):
        if row_id == 3 and len(list(marker_dir.iterdir())) < num_failures:
            (marker_dir / uuid.uuid4().hex).touch()
            raise OSError("made up failure")
        return f"n{row_id}"

    return spark.range(4, numPartitions=4).withColumn("name", flaky_name_udf("id"))
