"""Tokenize each distinct piece of text once per worker, as words repeat far more than texts do."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from echoless.llm.arrays import (
    read_uint64,
    from_binary,
    from_lists,
    mix64,
    to_binary,
    to_lists,
)

# Both return a list of integers for each piece.
Compute = Callable[[list[bytes]], pa.ListArray]
Memo = Callable[[pa.LargeBinaryArray], pa.ListArray]

# Larger than the default slice, so each batch has more uncached pieces and more shared prefixes.
PIECE_SLICE_BYTES = 1 << 20
_MEMO_BYTES, _SLOT_BITS = 80 << 20, 22

# Text is split between two bytes that share a flag: ASCII whitespace after a visible character, or
# a comma or period after an ASCII letter.
_GAP, _STOP = 1, 2
_SPLIT_AFTER_FLAGS = bytes(
    _GAP * (b in b" \t\n\r") + _STOP * (b in b",.") for b in range(256)
)
_SPLIT_BEFORE_FLAGS = bytes(
    _GAP * (b > 0x20) + _STOP * bytes([b]).isalpha() for b in range(256)
)
# UTF-8 lead bytes of all non-ASCII whitespace characters, keyed by encoded length.
_UNICODE_SPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceMemo:
    """Cache that maps each piece to a list of integers, calling ``compute`` only for misses.

    The cache is direct-mapped: a piece's hash selects one candidate entry, and a byte comparison
    confirms the hit. The whole cache is cleared once it exceeds its size limit.
    """

    def __init__(self, compute: Compute):
        self._compute = compute
        self._entry_of_slot: np.ndarray | None = None

    def __call__(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        if (
            self._entry_of_slot is None
            or self._pieces.nbytes + self._results.nbytes > _MEMO_BYTES
        ):
            self._entry_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
            self._pieces, self._results = _ListBuffer(np.uint8), _ListBuffer(np.int32)
            self._learn(pa.array([b""], pa.large_binary()))
        slots = _hash_slots(pieces)
        entries = self._entry_of_slot[slots]
        cached = self._pieces.as_binary()
        misses = pc.indices_nonzero(
            pc.not_equal(cached.take(entries), pieces)
        ).to_numpy()

        encoded = pieces.take(misses).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        entries[misses] = len(cached) + np.argsort(order)[encoded.indices.to_numpy()]
        self._entry_of_slot[slots[misses]] = entries[misses]
        self._learn(encoded.dictionary.take(order))
        return self._results.as_lists().take(entries)

    def _learn(self, new_pieces: pa.LargeBinaryArray) -> None:
        data, offsets = from_binary(new_pieces)
        self._pieces.extend(np.frombuffer(data, np.uint8), offsets)
        results = self._compute(new_pieces.to_numpy(zero_copy_only=False).tolist())
        self._results.extend(*from_lists(results))


def shared_memo(spark: SparkSession, compute: Compute) -> Memo:
    """Return a cache that persists while a Python worker keeps running tasks of the same query.

    ``compute`` holds a vocabulary, so it is also deserialized once per worker instead of per task.
    """
    broadcast = spark.sparkContext.broadcast({"compute": cloudpickle.dumps(compute)})

    def cached_compute(pieces: pa.LargeBinaryArray) -> pa.ListArray:
        if "memo" not in (worker_state := broadcast.value):
            worker_state["memo"] = PieceMemo(cloudpickle.loads(worker_state["compute"]))
        return worker_state["memo"](pieces)

    return cached_compute


class _ListBuffer:
    """An append-only buffer of lists with zero-copy Arrow views."""

    def __init__(self, dtype: type):
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(1, np.int32)
        self._count = 0

    @property
    def nbytes(self) -> int:
        return 4 * self._count + int(self._offsets[self._count]) * self._values.itemsize

    def extend(self, values: np.ndarray | pa.Array, offsets: np.ndarray) -> None:
        def grow_and_write(
            buffer: np.ndarray, start: int, items: np.ndarray | pa.Array
        ) -> np.ndarray:
            if (end := start + len(items)) > len(buffer):
                existing = buffer[:start]
                buffer = np.empty(2 * end, buffer.dtype)
                buffer[:start] = existing
            buffer[start:end] = items
            return buffer

        used = int(self._offsets[self._count])
        self._values = grow_and_write(self._values, used, values)
        self._offsets = grow_and_write(self._offsets, self._count, used + offsets)
        self._count += len(offsets) - 1

    def as_lists(self) -> pa.ListArray:
        return to_lists(self._values, self._offsets[: self._count + 1])

    def as_binary(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)


def _hash_slots(pieces: pa.LargeBinaryArray) -> np.ndarray:
    """Map each piece to a cache slot by hashing its first and last eight bytes."""
    data, offsets = from_binary(pieces)
    padded = data.to_pybytes() + bytes(8)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), 8)
    head, tail = (
        read_uint64(padded, pos, lengths) for pos in (starts, offsets[1:] - lengths)
    )
    return (mix64(mix64(head) + tail) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[bytes], np.ndarray]
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split the texts and return the pieces along with each text's offset into them.

    ``find_boundaries`` returns a mask of the bytes at which a piece starts.
    """
    data, text_starts = from_binary(texts)
    is_boundary = np.append(find_boundaries(data.to_pybytes()), True)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, text_starts)


def word_cuts(data: bytes) -> np.ndarray:
    """Return a mask of word-end boundaries that no pre-tokenizer match or lookaround crosses."""
    before = np.frombuffer(data.translate(_SPLIT_BEFORE_FLAGS), np.uint8)
    after = np.frombuffer(data.translate(_SPLIT_AFTER_FLAGS), np.uint8)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = before[:-1] & after[1:]
    values = np.frombuffer(data, np.uint8)
    for length, lead_bytes in _UNICODE_SPACE_LEAD_BYTES.items():
        for lead_byte in lead_bytes:
            is_boundary[length:] &= values[:-length] != lead_byte
    return is_boundary


def encode_by_word(texts: pa.Array, memo: Memo) -> pa.ListArray:
    """Return each text's token ids, using ``memo`` to encode one word at a time."""
    words, word_offsets = split_texts(texts, word_cuts)
    ids, id_offsets = from_lists(memo(words))
    return to_lists(ids, id_offsets[word_offsets])
