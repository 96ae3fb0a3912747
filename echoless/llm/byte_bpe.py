"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning it encodes to the same two tokens in isolation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Of all tokens that could end a prefix, exactly one is therefore compatible
with the last token before it. A table of that token per prefix determines the encoding of every
prefix, and appending bytes never invalidates an entry.

Encoding, decoding and editing are row-wise transformations and require no shuffle.
"""

import base64
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    segment_sums,
    to_binary,
    to_lists,
)
from echoless.llm.frames import annotate, sanitize_text
from echoless.llm.pieces import PIECE_SLICE_BYTES, Compute, encode_by_word, shared_memo

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18


class Vocabulary:
    """BPE tokens indexed by rank. Each is a single byte or a merge of two lower-ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ranks = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(self.ranks) < 256:
            raise ValueError("every byte must be a token")
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token)
                self.ranks[token] = rank
        self.by_id = pa.array(
            map(self.tokens.get, range(max(self.tokens) + 1)), pa.large_binary()
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order. At each step, a merge across the token boundary must
        not take priority over the one just undone. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], math.inf)
            >= rank_limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            pair = self.ranks.get(token[:split_index]), self.ranks.get(
                token[split_index:]
            )
            if None not in pair and self.stay_apart(*pair):
                return pair
        raise ValueError(f"{token!r} is no merge of two tokens of lower rank")


class PrefixTable:
    """An incrementally updated table of the last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._data = b""
        self._last: list[int] = []
        self._fits: dict[tuple[int, int], bool] = {}

    def append(self, suffix: bytes) -> None:
        self._data = data = self._data + suffix
        last_tokens = self._last
        get_rank = self._vocabulary.ranks.get
        pair_cache = self._fits
        for end in range(len(last_tokens) + 1, len(data) + 1):
            for start in range(end - 1, 0, -1):
                if (token := get_rank(data[start:end])) is not None:
                    pair = last_tokens[start - 1], token
                    if (compatible := pair_cache.get(pair)) or (
                        compatible is None and self._test(pair)
                    ):
                        break
            else:
                token = get_rank(data[:end])
            last_tokens.append(token)

    def rewrite(self, data: bytes) -> None:
        """Replace the data, recomputing only the entries after the common prefix."""
        prefix_length = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_length += 1
        self._data = data[:prefix_length]
        del self._last[prefix_length:]
        self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        ids = []
        end = len(self._data)
        tokens = self._vocabulary.tokens
        while end:
            ids.append(token := self._last[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def _test(self, pair: tuple[int, int]) -> bool:
        if len(self._fits) >= _PAIR_CACHE_SIZE:
            self._fits.clear()
        self._fits[pair] = compatible = self._vocabulary.stay_apart(*pair)
        return compatible


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full text, without special tokens.

    With ``round_trip``, also add ``decoded`` (see ``decode``) in the same pass. Rows are encoded
    independently, regardless of id or length. Null or empty text produces no tokens.
    """
    cache = shared_memo(documents.sparkSession, _make_word_encoder(vocabulary))
    tokens_by_id = vocabulary.by_id

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encode_by_word(texts, cache)
        return [ids, _decode(ids, tokens_by_id)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return annotate(
        documents, encode_batch, schema, sanitize_text(), slice_bytes=PIECE_SLICE_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes that ``token_ids`` decodes to.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    ids = F.col("token_ids")
    tokens_by_id = vocabulary.by_id
    return annotate(
        encoded, lambda batch: [_decode(batch, tokens_by_id)], "decoded binary", ids
    )


def apply_text_edit(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update ``token_ids`` as if the text's code points ``[start, end)`` had been replaced.

    Only the words around the edit are re-encoded, but the result matches ``encode`` on the edited
    text. The ids must come from ``encode``. Positions are clamped to the text, and a null position
    means the end of the text. A null array or replacement is treated as empty.
    """
    cache = shared_memo(encoded.sparkSession, _make_word_encoder(vocabulary))
    tokens = [
        vocabulary.tokens.get(rank, b"") for rank in range(max(vocabulary.tokens) + 1)
    ]
    char_counts = np.array(
        [sum(byte & 0xC0 != 0x80 for byte in token) for token in tokens]
    )
    starts_with_whitespace = np.array([token[:1] in (b" ", b"\n") for token in tokens])
    ends_with_visible_ascii = np.array([b"!" <= token[-1:] <= b"~" for token in tokens])

    def split_around_edit(ids: np.ndarray, start: int, end: int, new_text: str):
        positions = lengths_to_offsets(char_counts[ids])
        start = min(max(start, 0), positions[-1])
        end = max(start, end)
        boundaries = 1 + np.flatnonzero(
            ends_with_visible_ascii[ids[:-1]] & starts_with_whitespace[ids[1:]]
        )
        first = boundaries[positions[boundaries] < start].max(initial=0)
        last = boundaries[positions[boundaries] > end].min(initial=len(ids))
        old_text = b"".join(tokens[token] for token in ids[first:last]).decode()
        edited_text = (
            old_text[: start - positions[first]]
            + new_text
            + old_text[end - positions[first] :]
        )
        return ids[:first], edited_text, ids[last:]

    def edit_batch(id_lists: pa.ListArray, *edit_columns: pa.Array) -> list[pa.Array]:
        ids, offsets = from_lists(id_lists)
        rows = np.split(ids.to_numpy(), offsets[1:-1])
        prefixes, edited_texts, suffixes = zip(
            *map(
                split_around_edit,
                rows,
                *(column.to_pylist() for column in edit_columns),
            )
        )
        reencoded = encode_by_word(pa.array(edited_texts), cache).to_numpy(
            zero_copy_only=False
        )
        return [
            pa.array(
                [np.concatenate(parts) for parts in zip(prefixes, reencoded, suffixes)]
            )
        ]

    bounds = (F.coalesce(bound.cast("long"), F.lit(2**62)) for bound in (start, end))
    new_text = F.coalesce(F.make_valid_utf8(replacement), F.lit(""))
    return annotate(
        encoded,
        edit_batch,
        "token_ids array<int>",
        F.col("token_ids"),
        *bounds,
        new_text,
    )


def append(encoded: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Update ``token_ids`` as if ``suffix`` had been appended to the text."""
    return apply_text_edit(encoded, vocabulary, F.lit(None), F.lit(None), suffix)


def _decode(id_lists: pa.ListArray, tokens_by_id: pa.Array) -> pa.Array:
    ids, offsets = from_lists(id_lists)
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens_by_id)))
    tokens = tokens_by_id.take(pc.if_else(in_range, ids, None))
    data, byte_offsets = from_binary(
        tokens.fill_null(b"") if tokens.null_count else tokens
    )
    has_unknown_id = segment_sums(
        tokens.is_null().to_numpy(zero_copy_only=False), offsets
    )
    return pc.if_else(has_unknown_id, None, to_binary(data, byte_offsets[offsets]))


def _make_word_encoder(vocabulary: Vocabulary) -> Compute:
    """Build the encoder for words missing from the cache.

    The cache passes them in sorted order, so consecutive words reuse prefix table entries.
    """
    table = PrefixTable(vocabulary)
    pattern = regex.compile(SPLIT_PATTERN)

    def encode_words(words: list[bytes]) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words:
            for match in pattern.findall(word.decode()):
                table.rewrite(match.encode())
                ids += table.ids()
            offsets.append(len(ids))
        return to_lists(np.array(ids, np.int32), np.array(offsets))

    return encode_words
