"""Split a batch of texts into words and hash them without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echoless.llm.arrays import (
    read_uint64,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Translation tables map word bytes to their normalized form and delimiter bytes to zero.
# Case-folded words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
).lower()
FOLDED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Verbatim words are delimited by ASCII spaces and control characters.
VERBATIM_TABLE = bytes(b if b > 0x20 else 0 for b in range(256))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch."""

    data: bytes  # concatenated UTF-8 texts, each terminated by a newline
    text_starts: np.ndarray  # byte offset of each text, followed by the total length
    letters: (
        bytes  # data mapped through the translation table, padded with eight zero bytes
    )
    starts: np.ndarray  # start byte offset of each word
    ends: np.ndarray  # exclusive end byte offset of each word
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = CASE_FOLD_TABLE) -> "Words":
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        buffer, text_starts = from_binary(terminated_texts)
        data = buffer.to_pybytes()
        normalized = data.translate(translation_table) + bytes(8)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != 0, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            text_starts,
            normalized,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = mix64(read_uint64(self.letters, self.starts, lengths))
        long_word_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_blocks)
        block_offsets = 8 * concat_ranges(1, n_blocks)
        blocks = read_uint64(
            self.letters,
            self.starts[word_idx] + block_offsets,
            lengths[word_idx] - block_offsets,
        )
        hashes[long_word_idx] += segment_sums(
            mix64(mix64(blocks) + block_offsets.view(np.uint64)),
            lengths_to_offsets(n_blocks),
        )
        return hashes

    def gram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each n-gram within a text, and per-text offsets into them."""
        counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def characters_before(
        self, text_idx: np.ndarray, byte_pos: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        if not len(byte_pos):
            return byte_pos
        continuation_pos = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        start = self.text_starts[text_idx]
        return (
            byte_pos
            - start
            - np.searchsorted(continuation_pos, byte_pos)
            + np.searchsorted(continuation_pos, start)
        )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each sliding window of ``n`` consecutive words."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        window_size += step
    return hashes
