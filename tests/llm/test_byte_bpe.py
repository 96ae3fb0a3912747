from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from echoless.llm import byte_bpe, queries
from echoless.llm.pieces import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    sorted_row_reprs,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(tokenizer_file(queries.BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aeth =0é\n", max_size=30).map(str.encode) | st.binary(max_size=9))
)
def test_prefix_table_matches_tiktoken_after_rewrite_and_append(
    vocabulary, library, chunks
):
    table = byte_bpe.PrefixTable(vocabulary)
    for prefix, suffix in zip(chunks, chunks[1:]):
        table.rewrite(b"t" + prefix)
        assert table.ids() == library._encode_single_piece(b"t" + prefix)
        table.append(suffix)
        assert table.ids() == library._encode_single_piece(b"t" + prefix + suffix)


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, library):
    documents = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents, vocabulary), vocabulary)
    actual = decoded_df.select("doc_id", "token_ids", "decoded", "key").collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "key")
        for doc_id, text in edge_case_rows()
    )
    assert byte_bpe.encode(
        make_documents_df(spark, []), vocabulary, round_trip=True
    ).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, -1], [64, None], [10**6]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in byte_bpe.decode(encoded_df, vocabulary).collect()]
    assert decoded == [b"", b"", b"a", None, None, None]


def test_edits_and_appends_match_full_reencoding(spark, vocabulary, library):
    cases = [
        (text, library.encode_ordinary(text), start, start + length, replacement)
        for text in EDGE_CASE_TEXTS[1:10]
        for start in range(0, len(text) + 2, 2)
        for length, replacement in [(0, "s"), (1, ""), (3, " \n"), (2, "é 'll ")]
    ]
    schema = "text string, token_ids array<int>, start int, end int, new string"
    df = spark.createDataFrame(cases, schema).coalesce(1)
    for row in byte_bpe.apply_text_edit(
        df, vocabulary, df.start, df.end, df.new
    ).collect():
        edited_text = row.text[: row.start] + row.new + row.text[row.end :]
        assert row.token_ids == library.encode_ordinary(edited_text)
    for row in byte_bpe.append(df, vocabulary, F.col("new")).collect():
        assert row.token_ids == library.encode_ordinary(row.text + row.new)


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merge"):
        byte_bpe.Vocabulary({bytes([n]): n for n in range(256)} | {b"abc": 256})


def test_corpus_round_trip(spark, corpus_dir, corpus_texts, library):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    actual = queries.byte_bpe_round_trip(spark, corpus_dir).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)
