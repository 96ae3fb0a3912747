import re

import pytest

from echoless.llm import queries
from echoless.llm.suffix_dedup import RepeatRule, remove_repeats
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sorted_row_reprs,
    with_clashing_columns,
)

WORD_AND_GAP = re.compile(r"([^\x00-\x20]+)[\x00-\x20]*")


def brute_force(rows, rule: RepeatRule):
    """Remove repeated passages by tracking the first occurrence of each word n-gram."""

    def iter_ngrams(doc_id, text):
        words = WORD_AND_GAP.findall(text or "") if doc_id is not None else []
        for start in range(len(words) - rule.min_words + 1):
            position = doc_id, start * rule.within_documents
            yield start, position, " ".join(words[start : start + rule.min_words])

    first_seen = {}
    for _, position, ngram in (
        occurrence for row in rows for occurrence in iter_ngrams(*row)
    ):
        first_seen[ngram] = min(position, first_seen.get(ngram, position))
    for doc_id, text in rows:
        repeat_starts = [
            start
            for start, position, ngram in iter_ngrams(doc_id, text)
            if position > first_seen[ngram]
        ]
        removed_indices = {
            i for start in repeat_starts for i in range(start, start + rule.min_words)
        }
        matches, spans = list(WORD_AND_GAP.finditer(text or "")), []
        for i in sorted(removed_indices):
            start = spans.pop()[0] if i - 1 in removed_indices else matches[i].start()
            spans.append((start, matches[i].end(1)))
        if removed_indices:
            retained_words = (
                match[0] for i, match in enumerate(matches) if i not in removed_indices
            )
            text = text[: matches[0].start()] + "".join(retained_words)
        yield doc_id, text, len(removed_indices), spans


def normalize_result(result_df):
    rows = result_df.select("doc_id", "text", "n_removed_words", "removed").collect()
    return sorted_row_reprs(
        (*row[:3], [tuple(span) for span in row.removed]) for row in rows
    )


@pytest.mark.parametrize(
    "rule",
    [
        RepeatRule(12, frequent_seed=10**6),
        RepeatRule(12, frequent_seed=1),
        RepeatRule(9, within_documents=True, frequent_seed=150),
        RepeatRule(2),
    ],
)
def test_sparse_suffixes_find_all_repeated_ngrams(spark, configure, rule):
    # A tiny vocabulary produces repeats of many lengths with varied overlaps.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rows = [
        (n, random_text(n, 8 * abs(n), vocabulary=2 + n % 2)) for n in range(-5, 40)
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), rule)
    assert normalize_result(result_df) == sorted_row_reprs(brute_force(rows, rule))


def test_handles_edge_case_rows_and_min_words_boundary(spark):
    passage = random_text(9, 50).replace("w", "é")
    rows = [
        *edge_case_rows(),
        *((n, f"😀 {random_text(n, 9)}\n{passage}\n\nend{n}") for n in range(100, 130)),
        *[(99, f" {passage} ")] * 2,
        (None, passage),
        (100 + 2**26, None),
        (200, passage.replace(" ", "\n ")),
        (200, passage.partition(" ")[2]),
        (201, f"{random_text(0, 60_000)[-900:]} tail"),
    ]
    rule = RepeatRule(frequent_seed=20)
    result_df = remove_repeats(
        with_clashing_columns(make_documents_df(spark, rows)), rule
    )
    assert normalize_result(result_df.filter("seed = 'seed'")) == sorted_row_reprs(
        brute_force(rows, rule)
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_corpus_result_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = list(brute_force(corpus_texts.items(), RepeatRule()))
    assert any(row[2] for row in expected)
    assert normalize_result(
        queries.repeated_passages_removed(spark, corpus_dir)
    ) == sorted_row_reprs(expected)
