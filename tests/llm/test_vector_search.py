"""Check exact and quantised vector search against brute force, and verify their pruning bounds."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from lossbook.llm import queries, vector_tiles
from lossbook.llm.exact_search import exact_top_k, search_tile, segment_statistics
from lossbook.llm.quantised_search import (
    Quantised,
    estimate_products,
    nearest_neighbours,
)
from lossbook.llm.quantised_search import search_tile as search_quantised_tile
from lossbook.operators.frames import create_small_df
from tests.support import assert_same_rows

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf]),
    (None, [9.0, 9.0]),
]


def table(spark, rows, element_type="double"):
    return create_small_df(
        spark,
        [(*row, "x") for row in rows],
        f"vec_id long, embedding array<{element_type}>, score string",
    )


def inner_product(one, other):
    total = 0
    for a, b in zip(one, other):
        total += a * b
    return total


def brute_force(query_rows, rows, k, score_fn=inner_product):
    results = []
    for query_id, query in query_rows:
        hits = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(hits[:k], 1)
        ]
    return sorted(results)


def collect_hits(hits_df):
    return sorted(map(tuple, hits_df.collect()))


def test_segment_bounds_hold_and_tighten():
    vectors = np.random.default_rng(0).normal(size=(50, 37))
    bounds = [
        segment_statistics(vectors, length) @ segment_statistics(vectors, length).T
        for length in (32, 8, 2, 1)
    ]
    assert all(
        (coarse >= fine - 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert np.allclose(bounds[-1], vectors @ vectors.T)


def test_quantisation_errors_stay_within_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.standard_cauchy((200, 48)) * 10.0 ** rng.integers(-6, 6, (200, 1))
    estimates, error_bounds = estimate_products(
        Quantised.of(vectors), Quantised.of(vectors)
    )
    assert (np.abs(estimates - vectors @ vectors.T) <= error_bounds).all()


def test_bounds_prune_most_candidates():
    random_walks = np.random.default_rng(2).normal(size=(1000, 64)).cumsum(axis=1)
    fifth_best = np.sort(random_walks[:20] @ random_walks.T)[:, -5]
    segment_hits = search_tile(
        False,
        (32, 8, 2),
        random_walks[:20],
        random_walks,
        np.ones((20, 1000), bool),
        fifth_best,
    )
    quantised_hits = search_quantised_tile(
        5,
        1.0,
        random_walks[:20],
        random_walks,
        np.ones((20, 1000), bool),
        np.full(20, -np.inf),
    )
    assert 100 <= len(segment_hits[0]) < 200 and 100 <= len(quantised_hits[0]) < 200


def test_integer_search_is_exact_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "PANEL_QUERIES", 10)
    # The narrow range of component values produces many tied scores.
    rows = list(
        enumerate(np.random.default_rng(3).integers(-2, 3, (9000, 9)).tolist(), -100)
    )
    hits_df = exact_top_k(
        table(spark, rows[::300], "long"), table(spark, rows, "long"), k=5
    )
    assert collect_hits(hits_df) == brute_force(rows[::300], rows, 5)


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    rows = [
        (1, [2**31, 2**31, 1]),
        (2, [2**31, 2**31 - 1, 1]),
        (3, [2**31, 2**31 - 1, 2]),
        (4, [2**33, -(2**33)]),
    ]
    assert collect_hits(
        exact_top_k(table(spark, rows[:1], "long"), table(spark, rows, "long"), k=3)
    ) == brute_force(rows[:1], rows, 3)
    with pytest.raises(PythonException, match="does not fit in 64 bits"):
        exact_top_k(
            table(spark, rows[:1], "long"), table(spark, [(5, [2**32])], "long"), k=1
        ).collect()


def test_search_by_distance_is_exact(spark):
    rows = list(
        enumerate(
            np.random.default_rng(4).normal(size=(900, 20)).cumsum(axis=1).tolist()
        )
    )
    hits_df = exact_top_k(
        table(spark, rows[::90]), table(spark, rows), k=3, metric="squared_distance"
    )
    expected = brute_force(rows[::90], rows, 3, lambda a, b: -math.dist(a, b) ** 2)
    assert collect_hits(hits_df) == [
        (*hit, pytest.approx(-score)) for *hit, score in expected
    ]


def test_neighbours_have_full_recall_when_a_third_of_vectors_are_identical(spark):
    vectors = np.random.default_rng(5).normal(size=(9000, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert collect_hits(
        nearest_neighbours(table(spark, rows[::401]), table(spark, rows), 20)
    ) == brute_force(rows[::401], rows, 20)


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_handles_edge_case_rows(spark, search):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [-1.0, 0.5, 7.0])]
    zero_rows = [(4, [0.0, -0.0]), (5, [])]
    vectors_df = table(
        spark,
        [*valid_rows, *zero_rows, *INVALID_VECTORS, valid_rows[0], (2, [4.0, 4.0])],
    )
    searchable_rows = valid_rows + zero_rows * (search is exact_top_k)
    assert collect_hits(search(vectors_df, vectors_df, 10)) == brute_force(
        searchable_rows, searchable_rows, 10
    )
    for small_df in (table(spark, []), table(spark, valid_rows[:1])):
        assert search(small_df, small_df, 10).isEmpty()


@pytest.mark.parametrize("query", [queries.top_inner_products, queries.nearest_vectors])
def test_sample_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            queries.get_reference_sql(query.__name__)
        ).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)


def test_skips_duplicate_vectors_that_cannot_reach_top_k(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-9, 10, (900, 8))
    vectors[::3] = 9
    vectors_df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )

    def score_all(queries, candidates, allowed, _):
        assert np.count_nonzero((candidates == 9).all(axis=1)) <= 4
        return *np.nonzero(allowed), (queries @ candidates.T)[allowed]

    hits_df = vector_tiles.search_in_tiles(
        vectors_df.where("vec_id < 30"), vectors_df, 3, score_all
    ).orderBy("query_id", "rank")
    rankings = [
        np.argsort(-vectors @ vectors[query_id], kind="stable")
        for query_id in range(30)
    ]
    expected = [
        vec_id
        for query_id, ranking in enumerate(rankings)
        for vec_id in ranking[ranking != query_id][:3]
    ]
    assert [row.vec_id for row in hits_df.collect()] == expected
