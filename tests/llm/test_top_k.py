import math
import random

import duckdb
import pytest

from echoless.llm import queries
from echoless.llm.top_k import TilingConfig, top_k
from tests.llm.support import sorted_row_reprs, with_clashing_columns


def brute_force(query_rows, candidate_rows, k, exclude_self):
    def get_valid_vectors(vectors) -> dict:
        non_null = [(n, v) for n, v in vectors if None not in (n, v) and None not in v]
        return dict(
            sorted(
                ((n, v) for n, v in non_null if all(map(math.isfinite, v))),
                reverse=True,
            )
        )

    for query_id, query in get_valid_vectors(query_rows).items():
        scores = {
            vec_id: max(
                -(2**63), min(2**63 - 1, sum(x * y for x, y in zip(query, vector)))
            )
            for vec_id, vector in get_valid_vectors(candidate_rows).items()
            if not (exclude_self and vec_id == query_id)
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(1)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(side_components=32, fan_in=3)]
)
def test_integer_search_is_exact_regardless_of_tiling(spark, tiling):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-1, 1) for _ in range(4)]) for n in range(-20, 60)]
    rows += [(70, None), (71, [1, None]), (None, [9] * 4), (72, []), (73, [2])] + rows[
        :3
    ]
    rows += [(5, [-7])]
    rows += [
        (80, [2**31 + 1, 1]),
        (81, [2**31 + 1, 0]),
        (82, [2**62, 5]),
        (-(2**63), [-(2**62)]),
    ]
    query_rows = rows[::9] + rows[-12:]
    candidates_df = with_clashing_columns(make_vectors_df(spark, rows))
    result_df = top_k(
        make_vectors_df(spark, query_rows), candidates_df, 5, True, tiling
    )
    assert sorted_row_reprs(result_df.collect()) == sorted_row_reprs(
        brute_force(query_rows, rows, 5, True)
    )


def test_handles_float_vectors_with_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, 2.0]),
        (2, [-1.5, 0.25]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, rows, "float")
    actual = top_k(vectors_df, vectors_df, 5, exclude_self=False).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        brute_force(rows, rows, 5, False)
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k(empty_df, single_row_df, 3).isEmpty()
    )
    assert top_k(single_row_df, single_row_df, 3).isEmpty()


def test_corpus_search_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert expected
    assert sorted_row_reprs(
        queries.nearest_vectors(spark, corpus_dir).collect()
    ) == sorted_row_reprs(expected)
