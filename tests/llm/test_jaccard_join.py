import random
from itertools import combinations

import pytest

from echoless.llm import jaccard_join, queries
from echoless.llm.jaccard_join import (
    JaccardRule,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sorted_row_reprs,
    with_clashing_columns,
    split_words,
)


def find_similar_pairs(texts: dict[int, str]) -> list[tuple[int, int, float]]:
    tokenized = {
        doc_id: words for doc_id, text in texts.items() if (words := split_words(text))
    }
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for n, w in tokenized.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    pairs = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def brute_force(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    classes, edges = {n: n for n in texts}, find_similar_pairs(texts)
    for left_id, right_id, _ in edges:
        low, high = sorted((classes[left_id], classes[right_id]))
        classes = {n: low if label == high else label for n, label in classes.items()}
    return [(n, classes[n], sum(n in edge[:2] for edge in edges)) for n in texts]


@pytest.fixture(scope="module")
def families() -> dict[int, str]:
    """Build a near-duplicate cluster, a long chain, exact duplicates and pairs at the threshold."""
    rng = random.Random(3)
    base = random_text(1, 90).split()
    chain = random_text(2, 400).split()
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    for variant in range(70):
        changed = {rng.randrange(90) for _ in range(rng.randint(1, 3))}
        texts.append(
            " ".join(f"v{variant}" if n in changed else w for n, w in enumerate(base))
        )
    texts += [" ".join(base)] * 60 + [random_text(4, size) for size in (104, 84, 67)]
    texts += [
        "Two words",
        "two, WORDS!",
        "words two",
        *(random_text(n, 30) for n in range(10, 20)),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_classes_and_link_counts_match_brute_force(
    spark, families, either_size, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_MEMBERS", 16)
    classes_df = similarity_classes(make_documents_df(spark, families.items())).drop(
        "representative_id"
    )
    assert sorted_row_reprs(classes_df.collect()) == sorted_row_reprs(
        brute_force(families)
    )


def test_skips_pairs_within_dominant_class_when_not_counting_links(
    spark, families, monkeypatch
):
    tile_row_counts = []
    assign_tiles = jaccard_join._dealt

    def assign_tiles_and_count(*args):
        tile_row_counts.append(
            (tiles_df := assign_tiles(*args)).filter("doc_id >= 1000").count()
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_dealt", assign_tiles_and_count)
    monkeypatch.setattr(jaccard_join, "_BLOCK_MEMBERS", 8)
    monkeypatch.setattr(jaccard_join, "_SMALL_BLOCKS", 2)
    texts = families | {n: f"{random_text(5, 200)} form{n}" for n in range(1000, 1400)}
    classes_df = similarity_classes(
        make_documents_df(spark, texts.items()), count_links=False
    )
    expected = [row[:2] for row in brute_force(texts)]
    assert sorted_row_reprs(
        classes_df.drop("representative_id").collect()
    ) == sorted_row_reprs(expected)
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 400 * 400 / 8 / 4


def test_pairs_of_representatives_are_listed_once(spark, families):
    pairs = find_similar_pairs(families)
    duplicate_ids = {right_id for _, right_id, similarity in pairs if similarity == 1}
    expected = [pair for pair in pairs if duplicate_ids.isdisjoint(pair[:2])]
    assert any(similarity == 0.8 for *_, similarity in expected)
    actual = similar_pairs(make_documents_df(spark, families.items())).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1, 0.9)]
)
def test_lsh_banding_meets_target_recall(threshold, recall):
    bands, rows_per_band = JaccardRule(threshold=threshold, recall=recall).banding()
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (60, "no id"), (61, random_text(0, 59_000)), (62, None)]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    linked = {
        (50, random_text(0, 60_000)): (50, 1),
        rows[-2]: (50, 1),
        (51, "twice"): (51, 1),
    }
    expected = [(row[0], *linked.get(row, (row[0], 0))) for row in rows]
    actual = similarity_classes(documents_df).drop("representative_id").collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted_row_reprs(
        deduplicated_df.select("doc_id").collect()
    ) == sorted_row_reprs({r[:1] for r in rows} - {(61,)})


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_corpus_classes_match_brute_force(spark, corpus_dir, corpus_texts):
    actual = queries.near_duplicate_classes(spark, corpus_dir).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(brute_force(corpus_texts))
