import math
from fractions import Fraction

import duckdb
import pytest

from echoless.llm import decontamination, queries
from echoless.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sorted_row_reprs,
    with_clashing_columns,
    split_words,
)

ITEM = random_text(1, 30)
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (10, ITEM.upper().replace(" ", ", ")),
    (2, "Écoute: two"),
    (3, "one two three four five six seven"),
    (4, "a b " * 5),
    (5, None),
    (6, "..."),
    (None, "nameless"),
]
DOCUMENTS = [
    (100, f"Before. {ITEM} after {ITEM}"),
    (101, " ".join(ITEM.split()[3:12])),
    (102, " ".join(ITEM.split()[3:13])),
    (103, " ".join([*ITEM.split()[:14], "inserted", *ITEM.split()[14:]])),
    (104, "écoute two; Écoute TWO"),
    (105, "one two three four five six, and one two three four five six seven"),
    (106, "b a " * 5),
    (107, "b a " * 9),
    (108, "the nameless item"),
    (108, "the nameless item"),
    (108, "clean"),
    (None, ITEM),
]


def brute_force(documents, items, rule: OverlapRule):
    def make_shingles(words: list[str]) -> list[tuple]:
        width = min(len(words), rule.shingle_words)
        return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]

    for doc_id, text in documents:
        words, hit_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, item_words in (
            (n, split_words(t)) for n, t in items if split_words(t)
        ):
            window_length = min(len(item_words), rule.window_words or len(item_words))
            for item_start in range(len(item_words) - window_length + 1):
                window = make_shingles(
                    item_words[item_start : item_start + window_length]
                )
                width, num_shingles = len(window[0]), len(window)
                for doc_start in range(-num_shingles, len(words)):
                    matches = [
                        (window_pos, doc_pos)
                        for window_pos, shingle in enumerate(window)
                        for drift in range(-rule.drift, rule.drift + 1)
                        if max(0, doc_start)
                        <= (doc_pos := doc_start + window_pos + drift)
                        < doc_start + num_shingles
                        and tuple(words[doc_pos : doc_pos + width]) == shingle
                    ]
                    if len(dict(matches)) >= math.ceil(
                        Fraction(str(rule.containment)) * num_shingles
                    ):
                        doc_positions = [doc_pos for _, doc_pos in matches]
                        hit_positions.update(
                            range(min(doc_positions), max(doc_positions) + width)
                        )
                        matched_item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            matched_item_ids - {None}
        )


def run_find_contamination(spark, documents, items, rule=OverlapRule()):
    benchmark = with_clashing_columns(make_documents_df(spark, items, "item_id"))
    corpus = with_clashing_columns(make_documents_df(spark, documents))
    for row in find_contamination(corpus, benchmark, rule).collect():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        yield row.doc_id, row.n_words, row.n_hit, hit_positions, row.item_ids


@pytest.mark.parametrize(
    "rule",
    [
        OverlapRule(),
        OverlapRule(None, 5, 0.8, drift=2),
        OverlapRule(6, 2, 0.6, drift=1),
    ],
)
def test_find_contamination_matches_brute_force(spark, rule):
    items = ITEMS + [(20 + n, random_text(n, 12, vocabulary=2)) for n in range(3)]
    documents = DOCUMENTS + [
        (200 + n, random_text(n, 60, vocabulary=2 + n % 3)) for n in range(8)
    ]
    expected = sorted_row_reprs(brute_force(documents, items, rule))
    assert (
        sorted_row_reprs(run_find_contamination(spark, documents, items, rule))
        == expected
    )


def test_saturated_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    expected = sorted_row_reprs(brute_force(DOCUMENTS, ITEMS, OverlapRule()))
    assert sorted_row_reprs(run_find_contamination(spark, DOCUMENTS, ITEMS)) == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    expected = [
        (doc_id, len(split_words(text)), 0, [], []) for doc_id, text in edge_case_rows()
    ]
    assert sorted_row_reprs(
        run_find_contamination(spark, edge_case_rows(), [])
    ) == sorted_row_reprs(expected)
    assert not list(run_find_contamination(spark, [], ITEMS))


def test_only_contaminated_rows_are_dropped(spark):
    rows = [*DOCUMENTS, (300, f"{random_text(7, 60_000)} {ITEM}"), (301, None)]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(documents, make_documents_df(spark, ITEMS, "item_id"))
    assert clean_df.columns == documents.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [101, 106, 108, 301]


def test_corpus_contamination_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)
