import struct
import zlib
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest

from echoless.llm import queries
from echoless.llm.pieces import tokenizer_file
from echoless.llm.token_store import Encoder, StorageLayout, TokenStore
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    sorted_row_reprs,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.read(
        tokenizer_file(queries.WORD_BPE_TOKENIZER), end_id=1, by_word=True
    )


def encode_text(encoder: Encoder, text: str | None) -> list[int]:
    return [
        *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
        encoder.end_id,
    ]


@pytest.mark.parametrize(
    "name, by_word",
    [
        (queries.WORD_BPE_TOKENIZER, True),
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
    ],
)
def test_stores_edge_case_rows_in_order_with_contiguous_offsets(
    spark, work, name, by_word
):
    encoder = Encoder.read(tokenizer_file(name), 7, by_word)
    store = TokenStore(work)
    store.write(
        with_clashing_columns(make_documents_df(spark, edge_case_rows())), encoder
    )
    rows = store.read().orderBy("start").collect()
    assert sorted_row_reprs(
        (row.doc_id, row.token_ids) for row in rows
    ) == sorted_row_reprs(
        (doc_id, encode_text(encoder, text)) for doc_id, text in edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row.doc_id for row in rows[1:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_empty_input_creates_empty_store(spark, work, encoder):
    store = TokenStore(work)
    store.write(make_documents_df(spark, []), encoder)
    assert store.read().isEmpty() and store.read_range(0, 10).isEmpty()


@pytest.mark.parametrize(
    "choice, encoding",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_pushdown_and_range_reads(
    spark, work, tmp_path, encoder, corpus_dir, corpus_texts, choice, encoding
):
    store = TokenStore(work)
    layout = StorageLayout(
        choice, shard_input_bytes=100_000, row_group_bytes=30_000, page_rows=4
    )
    store.write(spark.read.parquet(f"{corpus_dir}/documents.parquet"), encoder, layout)
    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    doc_id_stats = [group.column(0).statistics for group in row_groups]
    assert all(earlier.max < later.min for earlier, later in pairwise(doc_id_stats))
    for group in row_groups:
        assert group.column(0).has_column_index and group.column(3).has_offset_index
        assert encoding in group.column(3).encodings

    metadata_df = store.read().filter("doc_id = 7").select("start", "n_tokens")
    plan = metadata_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan

    token_stream = [
        n
        for _, text in sorted(corpus_texts.items())
        for n in encode_text(encoder, text)
    ]
    for start, end in [
        (5, 6),
        (1000, len(token_stream) - 1000),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        rows = store.read_range(start, end).orderBy("start").collect()
        assert [n for row in rows for n in row.token_ids] == token_stream[start:end]


def test_corpus_round_trip(spark, corpus_dir, corpus_texts, encoder):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = encode_text(encoder, text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    actual = queries.token_store_round_trip(spark, corpus_dir).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)
