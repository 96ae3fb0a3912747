"""Compute unigram tokenizer token counts without materializing the tokens.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts its
distinct pre-tokens into a trie and computes one forward (Viterbi) score per node. A pre-token's
terminal node holds its token count. No shuffle is required.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from echoless.llm.arrays import segment_sums, to_lists
from echoless.llm.frames import annotate, sanitize_text
from echoless.llm.pieces import PIECE_SLICE_BYTES, split_texts, shared_memo

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    scores: dict[str, float]  # log probability of each piece
    byte_fallback: (
        bool  # encode unknown characters as bytes; otherwise each run is one token
    )
    normalizer: SentencePieceProcessor

    @classmethod
    def read(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model. Its pieces must not span word boundaries.

        BPE models store ranks instead of probabilities. These are converted using Zipf's law, so
        token counts only approximate those of the original BPE encoder.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in piece_ids}
        if any(_SPACE in piece.lstrip(_SPACE) for piece in scores):
            raise ValueError(f"{path} has pieces that span words")
        if all(score.is_integer() for score in scores.values()):
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = dict(
                zip(scores, np.log(weights / weights.sum(), dtype=np.float32).tolist())
            )
        return cls(scores, any(map(processor.is_byte, ids)), processor)


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the length of the text's most likely segmentation.

    A pre-token is a word with its leading spaces. Ties between segmentations are broken in favor
    of the longer final piece. Each row is counted independently, regardless of its id or length.
    Null or empty texts have zero tokens.
    """
    memo = shared_memo(documents.sparkSession, _TrieCounter(model))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        normalized = map(
            model.normalizer.normalize, texts.cast(pa.binary()).to_pylist()
        )
        pre_tokens, offsets = split_texts(
            pa.array(normalized, pa.large_binary()), _find_pre_token_starts
        )
        return [
            np.diff(offsets),
            segment_sums(memo(pre_tokens).flatten().to_numpy(), offsets, np.int64),
        ]

    schema = "n_pre_tokens long, n_tokens long"
    return annotate(
        documents, count_batch, schema, sanitize_text(), slice_bytes=PIECE_SLICE_BYTES
    )


def _find_pre_token_starts(data: bytes) -> np.ndarray:
    values, (first, second, third) = (
        np.frombuffer(data + bytes(2), np.uint8),
        _SPACE.encode(),
    )
    is_space = (values[:-2] == first) & (values[1:-1] == second) & (values[2:] == third)
    is_space[3:] &= ~is_space[:-3]
    return is_space


class _TrieCounter:
    """Computes token counts for a batch of distinct pre-tokens."""

    def __init__(self, model: UnigramModel):
        self._byte_fallback = model.byte_fallback
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Index every suffix of each piece so the backward search can stop at the first miss.
        suffixes = (
            piece[start:] for piece in model.scores for start in range(1, len(piece))
        )
        self._scores = dict.fromkeys(suffixes, -math.inf) | model.scores

    def __call__(self, pre_tokens: list[bytes]) -> pa.ListArray:
        children: dict[int, int] = (
            {}
        )  # keyed by packed (parent node id, code point); the root is 0
        forward_scores = [0.0]
        counts = [0]
        unknown_nodes = set()
        terminal_counts = []
        get_score, neg_inf = self._scores.get, -math.inf
        for word in map(bytes.decode, pre_tokens):
            path = [node := 0]
            for end, character in enumerate(word, 1):
                parent = node
                node = children.setdefault(
                    node << 21 | ord(character), len(forward_scores)
                )
                if node == len(forward_scores):
                    best_score, count = neg_inf, 0
                    for start in range(end - 1, -1, -1):
                        if (score := get_score(word[start:end])) is None:
                            break
                        if (score := score + forward_scores[path[start]]) >= best_score:
                            best_score, count = score, counts[path[start]] + 1
                    fallback_score = forward_scores[parent] + self._unknown_score
                    if fallback_score > best_score:
                        best_score, count = fallback_score, counts[parent]
                        count += self._unknown_tokens(
                            character, parent in unknown_nodes
                        )
                        unknown_nodes.add(node)
                    forward_scores.append(best_score)
                    counts.append(count)
                path.append(node)
            terminal_counts.append(counts[node])
        return to_lists(
            np.array(terminal_counts, np.int32), np.arange(len(terminal_counts) + 1)
        )

    def _unknown_tokens(self, character: str, follows_unknown: bool) -> int:
        return (
            len(character.encode()) if self._byte_fallback else int(not follows_unknown)
        )
