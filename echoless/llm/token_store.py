"""Store token ids as Parquet list columns, sorted by ``doc_id`` and addressable by position.

A store has two tables. ``documents`` is range-partitioned by id into shards of one file each; a
row holds its token ids and their offset within the shard. ``shards`` records each shard's global
start offset, so shards can be written in parallel without a sequential pass over all documents.

Row groups and pages are small and indexed, and counts and offsets are separate columns. Reads by
document or position skip irrelevant pages, and metadata-only reads never scan token data.
"""

import math
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from echoless.llm.arrays import from_lists, lengths_to_offsets, to_lists
from echoless.llm.frames import annotate, scan, sanitize_text
from echoless.llm.pieces import PIECE_SLICE_BYTES, PieceMemo, encode_by_word, word_cuts
from echoless.operators.skew import with_running_aggregate
from echoless.sources.folders import Folder, estimate_input_bytes

_DOCUMENT_SCHEMA = (
    "doc_id long, shard int, n_tokens long, token_ids array<int>, shard_offset long"
)
_SHARD_SCHEMA = "shard int, shard_tokens long, shard_start long"

_MIN_SHARD_BYTES = 1 << 20
_SHARD_BLOCK_BITS = 12
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Encoder:
    """Wraps a ``tokenizers`` tokenizer and its end-of-document token id.

    ``by_word`` encodes each distinct word once per shard, which is many times faster. It is exact
    for tokenizers that pre-tokenize on whitespace and punctuation and add no prefix.
    """

    tokenizer: Tokenizer
    end_id: int
    by_word: bool = False

    @classmethod
    def read(cls, path: str, end_id: int, by_word: bool = False) -> "Encoder":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, end_id, by_word)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))

    def encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode words, concatenating those the tokenizer will re-split to amortize call overhead."""
        data = b"".join(words)
        byte_offsets = lengths_to_offsets(np.fromiter(map(len, words), int))
        continues_batch = np.append(word_cuts(data), False)[byte_offsets]
        continues_batch[::_WORDS_PER_CALL] = False
        char_offsets = lengths_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            byte_offsets
        ]
        ids, token_positions = [], [np.empty(0, int)]
        for batch_start, batch_end in pairwise(np.flatnonzero(~continues_batch)):
            text = data[byte_offsets[batch_start] : byte_offsets[batch_end]].decode()
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), int)
            token_positions.append(
                char_offsets[batch_start] + starts.clip(0, len(text) - 1)
            )
        offsets = np.searchsorted(np.concatenate(token_positions), char_offsets)
        return to_lists(np.array(ids, np.int32), offsets)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet sizing and encoding options. Counts, offsets and document ids are always delta-encoded."""

    token_encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_input_bytes: int = 128 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.token_encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown token encoding {self.token_encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.token_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    folder: Folder

    def write(
        self,
        documents: DataFrame,
        encoder: Encoder,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize and write the documents. The folder must not already contain a store.

        Texts are shuffled once, to range-partition them by id. Every row is stored untruncated.
        Null or empty texts contain only the end-of-document id. Null ids sort first, and duplicate
        ids are ordered by text hash. Empty input produces an empty store.
        """
        memo = PieceMemo(encoder.encode_words)
        tokens_per_shard = Counter()

        def encode_batch(texts: pa.Array, doc_ids: pa.Array, shards: pa.Array) -> list:
            token_lists = (
                encode_by_word(texts, memo)
                if encoder.by_word
                else encoder.encode_texts(texts)
            )
            ids, offsets = from_lists(token_lists)
            terminated_ids = np.insert(ids.to_numpy(), offsets[1:], encoder.end_id)
            offsets += np.arange(len(offsets))
            shard_offsets = tokens_per_shard[shard := shards[0].as_py()] + offsets[:-1]
            tokens_per_shard[shard] += offsets[-1]
            return [
                doc_ids,
                shards,
                np.diff(offsets),
                to_lists(terminated_ids, offsets),
                shard_offsets,
            ]

        encoded = scan(
            _shard_documents(documents, layout),
            encode_batch,
            _DOCUMENT_SCHEMA,
            PIECE_SLICE_BYTES,
        )
        encoded.write.options(**layout.writer_options()).parquet(
            self._path("documents")
        )

        by_shard = self._table("documents", _DOCUMENT_SCHEMA).groupBy("shard")
        totals = by_shard.agg(F.sum("n_tokens").alias("shard_tokens"))
        shard_tokens = F.col("shard_tokens")
        block = F.shiftright("shard", _SHARD_BLOCK_BITS)
        shard_starts = with_running_aggregate(
            totals, [], ["shard"], "shard_start", F.sum, shard_tokens, block
        )
        shard_starts.fillna({"shard_start": 0}).write.parquet(self._path("shards"))

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._placed(
            self._table("documents", _DOCUMENT_SCHEMA),
            self._table("shards", _SHARD_SCHEMA),
        )

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like ``read``, but return only the tokens at global positions ``[start, end)``."""
        shard = F.col("shard")
        shard_start = F.col("shard_start")
        overlaps = (shard_start < end) & (shard_start + F.col("shard_tokens") > start)
        shards = self._table("shards", _SHARD_SCHEMA).filter(overlaps)
        min_shard, max_shard, max_start = shards.agg(
            F.min(shard), F.max(shard), F.max(shard_start)
        ).first()
        before_end = (shard < F.lit(max_shard)) | (
            F.col("shard_offset") < end - F.lit(max_start)
        )
        df = self._table("documents", _DOCUMENT_SCHEMA).filter(
            shard.between(min_shard, max_shard) & before_end
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        sliced_columns = {
            "start": slice_start,
            "n_tokens": slice_length,
            "token_ids": ids,
        }
        return (
            self._placed(df, shards)
            .filter(slice_length > 0)
            .withColumns(sliced_columns)
        )

    def _path(self, table: str) -> str:
        return (self.folder / table).path

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(self._path(name))

    @staticmethod
    def _placed(documents: DataFrame, shards: DataFrame) -> DataFrame:
        start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
        return documents.join(shards, "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )


def with_checksums(df: DataFrame) -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of ``token_ids`` as little-endian unsigned 32-bit integers."""

    def compute_checksums(token_lists: pa.ListArray) -> list[np.ndarray]:
        ids, offsets = from_lists(token_lists)
        ids_by_row = np.split(ids.to_numpy().astype("<u4"), offsets[1:-1])
        return [np.fromiter(map(zlib.crc32, ids_by_row), np.int64)]

    return annotate(df, compute_checksums, "ids_crc32 long", F.col("token_ids"))


def _shard_documents(documents: DataFrame, layout: StorageLayout) -> DataFrame:
    """Return ``text``, ``doc_id`` and the shard id, with one sorted shard per partition."""
    df = documents.select(sanitize_text().alias("text"), F.col("doc_id").cast("long"))
    df = df.withColumn("text_hash", F.xxhash64("text"))
    # The last sort key acts as a salt, so heavily duplicated rows can span multiple partitions.
    df = df.withColumn("copy", F.spark_partition_id())
    sort_keys = "doc_id", "text_hash", "copy"
    if (input_bytes := estimate_input_bytes(documents)) is None:
        partitioned = df.repartitionByRange(*sort_keys)
    else:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, input_bytes // _MIN_SHARD_BYTES)
        n_shards = max(
            1, parallelism, math.ceil(input_bytes / layout.shard_input_bytes)
        )
        partitioned = df.repartitionByRange(n_shards, *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).select(
        "text", "doc_id", F.spark_partition_id()
    )
