import struct

import pytest
from sentencepiece import SentencePieceProcessor

from echoless.llm import queries
from echoless.llm.pieces import tokenizer_file
from echoless.llm.token_counts import UnigramModel, count_tokens
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    sorted_row_reprs,
    with_clashing_columns,
)

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def write_unigram_model(path, scores: dict[str, float], byte_fallback: bool) -> str:
    """Write the scored pieces as a unigram model that SentencePiece can load for encoding."""

    def encode_field(tag: bytes, payload: bytes) -> bytes:
        return tag + bytes([len(payload)]) + payload

    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{n:02X}>", 0.0, BYTE) for n in range(256 * byte_fallback)]
    fields = [
        encode_field(
            b"\n",
            encode_field(b"\n", piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    ]
    trainer_spec = encode_field(b"\x12", b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer_spec = encode_field(
        b"\x1a", encode_field(b"\n", b"identity") + b"\x20\x00"
    )
    path.write_bytes(b"".join([*fields, trainer_spec, normalizer_spec]))
    return str(path)


@pytest.fixture(scope="module")
def given_model():
    return UnigramModel.read(tokenizer_file(queries.SENTENCE_PIECES))


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_match_sentencepiece(
    spark, tmp_path, given_model, corpus_texts, byte_fallback
):
    # Multiples of 0.5 sum exactly in SentencePiece's float32 arithmetic and produce many ties.
    scores = {
        piece: round(2 * score) / 2 for piece, score in given_model.scores.items()
    }
    path = write_unigram_model(tmp_path / "unigram.model", scores, byte_fallback)
    processor = SentencePieceProcessor(model_file=path)
    rows = [*edge_case_rows(), *corpus_texts.items()]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    counts_df = count_tokens(documents_df, UnigramModel.read(path))
    assert sorted_row_reprs(
        counts_df.select("doc_id", "n_tokens").collect()
    ) == sorted_row_reprs(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text in rows
    )


def test_handles_empty_input(spark, given_model):
    assert count_tokens(make_documents_df(spark, []), given_model).isEmpty()


def test_rejects_pieces_that_span_words(tmp_path):
    with pytest.raises(ValueError, match="span words"):
        UnigramModel.read(
            write_unigram_model(tmp_path / "model", {"a": -1.5, "a▁a": -2.5}, False)
        )


def test_corpus_token_counts_approximate_native_bpe_counts(
    spark, corpus_dir, corpus_texts, given_model
):
    rows = queries.unigram_token_counts(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    bpe_token_count = sum(
        len(given_model.normalizer.encode(text)) for text in corpus_texts.values()
    )
    assert sum(row.n_tokens for row in rows) == pytest.approx(bpe_token_count, rel=0.08)
