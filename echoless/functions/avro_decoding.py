"""Decode Avro messages in the Schema Registry wire format into typed columns.

Spark's ``from_avro`` requires an optional module and accepts only one writer schema. This decoder
is vectorized over Arrow batches: it reads one field at a time across all messages that share a
schema, tracking a read offset per message.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from echoless.functions.avro_schema import AvroType

# A zero magic byte followed by the 4-byte schema id.
HEADER_BYTES = 5


def framed_schema_id(message: Column) -> Column:
    """Extract the unsigned schema id, or null if the header is missing or invalid."""
    has_header = (F.length(message) >= HEADER_BYTES) & (
        F.substring(message, 1, 1) == b"\0"
    )
    return F.when(
        has_header, F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("bigint")
    )


def decode_message(
    message: Column, schema_id: Column, schemas: Mapping[int, AvroType]
) -> Column:
    """Decode a message into a struct with one field per schema, named by ``record_name``.

    Only the field for the message's writer schema is populated. All fields are null if the payload
    can't be decoded. Trailing bytes after the record are ignored.
    """
    names = [record_name(writer_id) for writer_id in schemas]
    fields = [
        StructField(name, s.spark_type) for name, s in zip(names, schemas.values())
    ]

    @F.arrow_udf(StructType(fields).simpleString())
    def decode_avro(messages: pa.Array, schema_ids: pa.Array) -> pa.Array:
        reader = _AvroBatchReader(messages)
        schema_ids = schema_ids.fill_null(-1).to_numpy()
        records = []
        for writer_id, schema in schemas.items():
            schema_mask = schema_ids == writer_id
            decoded = _read(reader, np.flatnonzero(schema_mask), schema)
            records.append(
                _scatter(decoded, schema_mask, keep=schema_mask & reader.intact)
            )
        return pa.StructArray.from_arrays(records, names)

    return decode_avro(message, schema_id)


def record_name(schema_id: int) -> str:
    return f"schema_{schema_id}"


class _AvroBatchReader:
    """Vectorized reader that tracks one offset per message.

    Reads take row indices in ascending order and advance the offsets of those rows. Reading
    malformed data clears the row's ``intact`` flag and returns a placeholder.
    """

    def __init__(self, messages: pa.Array):
        messages = messages.cast(pa.large_binary())
        _, offsets, data = messages.buffers()
        bounds = np.frombuffer(offsets, np.int64)[messages.offset :][
            : len(messages) + 1
        ]
        self.data = np.frombuffer(data or b"\0", np.uint8)
        self.position = bounds[:-1] + HEADER_BYTES
        self.end = bounds[1:]
        self.intact = np.ones(len(messages), bool)

    def require(self, rows: np.ndarray, values: np.ndarray, low, high) -> np.ndarray:
        """Mark rows outside ``[low, high]`` as corrupt; return the values, zeroed if corrupt."""
        self.intact[rows] &= (low <= values) & (values <= high)
        return np.where(self.intact[rows], values, 0)

    def advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        starts = self.position[rows]
        self.position[rows] += self.require(rows, sizes, 0, self.end[rows] - starts)
        return starts

    def numbers(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        byte_offsets = self.advance(rows, width)[:, None] + np.arange(width)
        return self.data.take(byte_offsets, mode="clip").view(dtype).ravel()

    def varints(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self.numbers(rows[pending], "u1")
            zigzag[pending] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > 127]
            if not len(pending):
                break
        self.intact[rows[pending]] = False
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag.astype(np.int64) & 1
        )

    def slices(self, rows: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        """Read a byte slice per row by viewing the buffer as alternating gaps and slices."""
        bounds = np.column_stack([self.advance(rows, sizes), self.position[rows]])
        buffers = [None, pa.py_buffer(np.append(0, bounds)), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), bounds.size, buffers)
        return segments.take(np.arange(1, bounds.size, 2)).cast(pa.binary())


def _read(reader: _AvroBatchReader, rows: np.ndarray, avro_type: AvroType) -> pa.Array:
    match avro_type.kind:
        case "boolean":
            return pa.array(reader.require(rows, reader.numbers(rows, "u1"), 0, 1) == 1)
        case "int":
            ints = reader.require(rows, reader.varints(rows), -(2**31), 2**31 - 1)
            return pa.array(ints.astype(np.int32))
        case "long":
            return pa.array(reader.varints(rows))
        case "float":
            return pa.array(reader.numbers(rows, "<f4"))
        case "double":
            return pa.array(reader.numbers(rows, "<f8"))
        case "bytes":
            return reader.slices(rows, reader.varints(rows))
        case "fixed":
            return reader.slices(rows, avro_type.size)
        case "string":
            return _read_text(reader, rows)
        case "enum":
            indices = reader.require(
                rows, reader.varints(rows), 0, len(avro_type.symbols) - 1
            )
            return pa.array(avro_type.symbols).take(indices)
        case "record":
            fields = [_read(reader, rows, field.type) for field in avro_type.fields]
            return pa.StructArray.from_arrays(fields, avro_type.field_names)
        case "array":
            blocks = _read_blocks(
                reader, rows, lambda idx: [_read(reader, idx, avro_type.item)]
            )
            return pa.ListArray.from_arrays(*blocks)
        case "map":
            blocks = _read_blocks(
                reader,
                rows,
                lambda idx: [
                    _read_text(reader, idx),
                    _read(reader, idx, avro_type.item),
                ],
            )
            return pa.MapArray.from_arrays(*blocks)
        case "union":
            return _read_union(reader, rows, avro_type)
    return pa.nulls(len(rows), pa.bool_())


def _read_text(reader: _AvroBatchReader, rows: np.ndarray) -> pa.Array:
    data = reader.slices(rows, reader.varints(rows))
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([raw.decode("utf-8", "replace") for raw in data.to_pylist()])


def _read_blocks(
    reader: _AvroBatchReader,
    rows: np.ndarray,
    read_item: Callable[[np.ndarray], list[pa.Array]],
) -> list[pa.Array]:
    """Read arrays or maps into offsets and item columns. Iteration n reads each row's nth item."""
    remaining = np.zeros(len(rows), np.int64)
    pending = np.arange(len(rows))
    parent_chunks, items = [], []
    while not items or len(pending):
        at_header = pending[remaining[pending] == 0]
        counts = reader.require(
            rows[at_header], reader.varints(rows[at_header]), -(2**31), 2**31
        )
        # A negative count is followed by the size of the block in bytes.
        reader.varints(rows[at_header[counts < 0]])
        remaining[at_header] = np.abs(counts)
        pending = pending[(remaining[pending] > 0) & reader.intact[rows[pending]]]
        parent_chunks.append(pending)
        items.append(read_item(rows[pending]))
        remaining[pending] -= 1
    parent_idx = np.concatenate(parent_chunks)
    offsets = np.append(
        0, np.bincount(parent_idx, minlength=len(rows)).cumsum()
    ).astype(np.int32)
    sort_idx = np.argsort(parent_idx, kind="stable")
    return [
        pa.array(offsets),
        *(pa.concat_arrays(chunks).take(sort_idx) for chunks in zip(*items)),
    ]


def _read_union(
    reader: _AvroBatchReader, rows: np.ndarray, union: AvroType
) -> pa.Array:
    tags = reader.require(rows, reader.varints(rows), 0, len(union.branches) - 1)
    members, is_null = [], np.zeros(len(rows), bool)
    for tag, branch in enumerate(union.branches):
        mask = tags == tag
        if branch.kind == "null":
            is_null = mask
        else:
            members.append(_scatter(_read(reader, rows[mask], branch), mask, keep=mask))
    if len(members) == 1:
        return members[0]
    return pa.StructArray.from_arrays(
        members, union.spark_type.names, mask=pa.array(is_null)
    )


def _scatter(values: pa.Array, target_mask: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Scatter values to the positions set in ``target_mask``, with null where ``keep`` is false."""
    return values.take(pa.array(target_mask.cumsum() - 1, mask=~keep))
