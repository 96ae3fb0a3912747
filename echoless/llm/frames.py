"""DataFrame utilities shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from echoless.llm.arrays import run_offsets
from echoless.session import session_setting
from echoless.sources.folders import stash

# A kernel takes one Arrow array per input column and returns one array per output column.
Kernel = Callable[..., Sequence[np.ndarray | pa.Array]]

# Approximate input size per kernel call, to bound memory usage. Longer texts are never split.
SLICE_BYTES = 1 << 19

# Maximum number of rows in the id bitmap. Each row holds two longs.
_ID_FILTER_CELLS = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a composite key of id and text hash that is comparable even when the id is null."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash())


def select_texts_with_ids(documents: DataFrame) -> DataFrame:
    """Select ``text``, ``doc_id`` and ``text_hash`` for rows with a non-null id."""
    with_ids = documents.where(F.col("doc_id").isNotNull())
    return with_ids.select(
        sanitize_text().alias("text"), F.col("doc_id").cast("long"), _text_hash()
    )


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def unique_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stash(rows)


def split_by_id_filter(
    documents: DataFrame, lookup_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches against ``lookup_ids``.

    This prefilter keeps most texts out of the shuffle of an exact join. The ids are mapped to a
    fixed-size bitmap, so the false positive rate grows with their count. Null is treated as an id.
    """
    cell_index = F.pmod(
        F.shiftright(F.zeroifnull("doc_id"), 6), F.lit(_ID_FILTER_CELLS)
    )
    bit_mask = F.expr("shiftleft(1L, int(zeroifnull(doc_id) & 63))")
    cell_col = unique_temp_name()
    bits_col = unique_temp_name()
    bitmap = F.broadcast(
        lookup_ids.groupBy(cell_index.alias(cell_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    may_match = (cell_index == F.col(cell_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return documents.join(bitmap, may_match, "semi"), documents.join(
        bitmap, may_match, "anti"
    )


def annotate(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using a kernel that returns one value per row for each.

    Only ``inputs`` are sent to Python. The first must be the large text or list column, as it
    determines how batches are sliced.
    """
    _limit_arrow_batches(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _iter_slices(batch.flatten(), slice_bytes):
                yield _to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on the result doesn't re-evaluate the kernel.
    kernel_udf = F.arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    temp_col = unique_temp_name()
    packed = rows.withColumn(temp_col, kernel_udf(F.struct(*inputs)))
    return packed.withColumns(
        {field: F.col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def scan(
    rows: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to all columns, emitting any number of rows. The text column must be first."""
    _limit_arrow_batches(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _iter_slices(batch.columns, slice_bytes):
                yield _to_record_batch(kernel(*columns), arrow_schema)

    return rows.mapInArrow(apply_kernel, schema)


def apply_per_group(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel to each group as a single record batch. Group sizes must be bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(group: pa.Table) -> pa.Table:
        [batch] = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(kernel(batch), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(apply_kernel, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per document."""
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    By default Spark sends 10,000 texts to Python per batch, with several off-heap copies. The
    limit is read at execution time, so it has to stay set.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def _iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    sizes = length_fn(columns[0]).fill_null(0).to_numpy()
    for start, end in pairwise(run_offsets(np.cumsum(sizes) // slice_bytes)):
        yield [column[start:end] for column in columns]
    pa.default_memory_pool().release_unused()


def _to_record_batch(
    columns: Sequence[np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)
