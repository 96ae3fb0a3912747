"""Readers for captures: folders with one Parquet file or dataset per recorded topic or table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.model import (
    ARCHIVE_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_SCHEMA,
    REGISTRY_SCHEMA,
)
from echoless.sources.folders import estimate_input_bytes

SCHEMAS = {
    "feed_a": MESSAGE_SCHEMA,
    "feed_b": MESSAGE_SCHEMA,
    "load_feed": MESSAGE_SCHEMA,
    "avro_feed": MESSAGE_SCHEMA,
    "detail_feed": MESSAGE_SCHEMA,
    "auth_events": EVENT_SCHEMA,
    "auth_archive": ARCHIVE_SCHEMA,
    "offset_log": OFFSET_SCHEMA,
    "schema_registry": REGISTRY_SCHEMA,
}

# Minimum on-disk size that justifies a separate parsing task.
MIN_TASK_BYTES = 512 * 1024
# Between these per-core input sizes, it is worth checking whether the scan already uses all cores.
_SCANT_TASK_BYTES = 4 * 1024 * 1024
_AMPLE_TASK_BYTES = 128 * 1024 * 1024


def capture_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one capture table, inferring its schema if it is not listed in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(capture_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured topic, repartitioning it for parallel parsing if needed."""
    return repartition_for_parallelism(read_capture(spark, data_dir, name))


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a table only if it has too few row groups to use all cores.

    A row group can't be split, and parsing or encoding a row costs far more than shuffling it.
    """
    input_bytes = estimate_input_bytes(rows) or 0
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, input_bytes // MIN_TASK_BYTES)
    if num_tasks < 2 or input_bytes > cores * _AMPLE_TASK_BYTES:
        return rows
    if (
        input_bytes > cores * _SCANT_TASK_BYTES
        and _largest_task_share(rows) * cores < 1.5
    ):
        return rows
    return rows.repartition(num_tasks, "_metadata.row_index")


def _largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Counting reads only file metadata."""
    partition_counts = rows.groupBy(F.spark_partition_id()).count()
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0] or 0.0
