"""Range-partition and sort a table, keeping each task's sort small regardless of range size.

Sorting rows takes ten or more times their on-disk size. Large ranges are therefore sorted in
slices, which are shuffled to the writing task as compressed blocks.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# Target uncompressed size of each task's sort.
SORT_BYTES = 64 * 1024 * 1024

# Approximate sort memory per row and per field, excluding variable-length values.
_ROW_BYTES, _FIELD_BYTES = 32, 8


def range_partition_and_sort(
    rows: DataFrame, num_ranges: int, key: Sequence[str], tie_breaker: Column
) -> DataFrame:
    """Range-partition the rows into ``num_ranges`` partitions, each sorted by key."""
    slices_per_range = max(
        1, math.ceil(_uncompressed_bytes(rows) / num_ranges / SORT_BYTES)
    )
    sliced = rows.repartitionByRange(num_ranges * slices_per_range, *key, tie_breaker)
    if key:
        sliced = sliced.sortWithinPartitions(*key)
    return (
        sliced
        if slices_per_range == 1
        else _concat_adjacent_partitions(sliced, num_ranges, slices_per_range)
    )


def _uncompressed_bytes(rows: DataFrame) -> int:
    variable_bytes = (
        F.coalesce(F.octet_length(rows[i].cast("string")), F.lit(0))
        for i, field in enumerate(rows.schema)
        if not isinstance(field.dataType, BooleanType | DatetimeType | NumericType)
    )
    fixed_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("bigint")
    return rows.agg(F.sum(sum(variable_bytes, fixed_bytes))).first()[0] or 0


def _concat_adjacent_partitions(
    sliced: DataFrame, num_ranges: int, slices_per_range: int
) -> DataFrame:
    """Concatenate each range's partitions in order; ``coalesce`` would group them by locality."""
    # Unlike Parquet, mapInArrow does not support dots in column names.
    renamed = sliced.toDF(*(f"_{i}" for i in range(len(sliced.columns))))
    return (
        renamed.mapInArrow(_compress, "block binary")
        .withColumn(
            "range", F.expr(f"int(spark_partition_id() div {slices_per_range})")
        )
        .withColumn("place", F.monotonically_increasing_id())
        .repartitionById(num_ranges, "range")
        .sortWithinPartitions("place")
        .mapInArrow(_decompress, renamed.schema)
        .toDF(*sliced.columns)
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        block = pa.BufferOutputStream()
        with pa.ipc.new_stream(block, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [block.getvalue().to_pybytes()]})


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py(), options=options)
