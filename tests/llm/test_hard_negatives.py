"""Tests for hard negative mining and score-bound pruning against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.llm import hard_negatives, queries
from lossbook.llm.hard_negatives import (
    SegmentIndex,
    Tile,
    mine_hard_negatives,
    add_segment_summaries,
)
from lossbook.operators.frames import create_small_df
from tests.llm.corpora import query_duckdb
from tests.support import assert_same_rows


def vectors(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, label int, embedding array<long>"
    ).repartition(3)


def random_walk_vectors(num_vectors: int, seed: int = 0) -> np.ndarray:
    return (
        np.random.default_rng(seed).integers(-9, 10, (num_vectors, 64)).cumsum(axis=1)
    )


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    triplets = []
    for anchor, label, vector in (row for row in rows if row[0] % every == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), key, lbl)
            for key, lbl, other in rows
        )
        for pos_score, pos_id in [
            (-score, key)
            for score, key, lbl in scored
            if lbl == label and key != anchor
        ][:5]:
            negs = [
                (key, -s)
                for s, key, lbl in scored
                if lbl != label and 30 * pos_score <= -100 * s <= 90 * pos_score
            ]
            triplets += [
                (anchor, pos_id, rank, key, pos_score, score)
                for rank, (key, score) in enumerate(negs[:10], 1)
            ]
    return sorted(triplets)


def test_partitioned_mining_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PANEL_ANCHORS", 8)
    matrix = random_walk_vectors(5000)
    # Duplicate one vector across a third of the rows to force tied scores.
    matrix[::3] = matrix[1]
    rows = [(key, key % 7, vector) for key, vector in enumerate(matrix.tolist())]
    result_df = mine_hard_negatives(
        vectors(spark, rows).withColumn("bands", F.lit(1)), F.col("vec_id") % 200 == 0
    )
    assert sorted(result_df.collect()) == brute_force(rows, 200)


def test_label_pruning_preserves_all_positives(spark):
    # Covers several anchor blocks, one skewed label with a third of the rows, and many small labels spanning tiles.
    matrix = np.random.default_rng(2).integers(-3, 4, (1300, 3)).tolist()
    rows = [
        (key, key % 3 and key * 7 % 211 - 100, vector)
        for key, vector in enumerate(matrix)
    ]
    assert sorted(
        mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 2 == 0).collect()
    ) == brute_force(rows, 2)


def test_bounds_prune_most_pairs_and_keep_all_in_score_band(spark):
    matrix = random_walk_vectors(600)
    df = add_segment_summaries(
        vectors(
            spark, [(key, 0, vector) for key, vector in enumerate(matrix.tolist())]
        ),
        (32, 8, 2),
    )
    tile = Tile.of(df.toArrow().sort_by("vec_id").combine_chunks().to_batches()[0])
    scores = matrix @ matrix.T
    for quantiles in ([0.7, 0.75], [0.995, 1.0]):
        lower, upper = np.quantile(scores, quantiles, axis=1, method="nearest")
        candidate_mask = tile.within_reach(
            tile, np.ones(scores.shape, bool), lower, upper
        )
        in_band = (scores >= lower[:, None]) & (scores <= upper[:, None])
        assert candidate_mask[in_band].all() and candidate_mask.mean() < 0.08
        assert np.array_equal(
            tile.scores(tile, candidate_mask, lower, upper),
            [*np.nonzero(in_band), scores[in_band]],
        )


@pytest.mark.parametrize("largest", [90, 2**12, 2**26])
def test_rounding_does_not_prune_pairs_on_band_boundary(spark, largest):
    # Constant segments have zero deviation, so both bounds equal the score.
    matrix = (
        np.random.default_rng(1)
        .integers(-largest, largest, (120, 32))
        .repeat(32, axis=1)
    )
    df = add_segment_summaries(
        vectors(
            spark, [(key, 0, vector) for key, vector in enumerate(matrix.tolist())]
        ),
        (32, 8, 2),
    )
    tile = Tile.of(df.toArrow().sort_by("vec_id").combine_chunks().to_batches()[0])
    scores = matrix @ matrix.T
    for band in scores:
        all_pairs = np.ones(scores.shape, bool)
        in_band = scores == band[:, None]
        for candidate_mask in (
            all_pairs,
            tile.within_reach(tile, all_pairs.copy(), band, band),
        ):
            assert np.array_equal(
                tile.scores(tile, candidate_mask, band, band),
                [*np.nonzero(in_band), scores[in_band]],
            )


def test_handles_invalid_rows_band_boundaries_and_scores_beyond_double_precision(spark):
    large = 2**30 + 1
    rows = [
        (0, 0, [1]),
        (1, 0, [10, 5]),
        (2, 0, []),
        (3, 0, [-10]),
        (100, 2, [0, 0, large]),
        (101, 2, [0, 0, large]),
    ]
    rows += [(key + 20, 1, [key]) for key in range(-5, 12)] + [
        (200, 9, [1]),
        (102, 1, [0, 0, large // 2 + 1]),
    ]
    invalid_rows = [
        (None, 1, [5]),
        (50, None, [5]),
        (51, 1, None),
        (52, 1, [5, None]),
        (1, 0, [11]),
        rows[8],
    ]
    actual = sorted(
        mine_hard_negatives(
            vectors(spark, rows + invalid_rows), F.col("vec_id") % 100 == 0
        ).collect()
    )
    assert actual == brute_force(rows, 100)
    assert [row.negative_score for row in actual if row.positive_id == 1] == [
        9,
        8,
        7,
        6,
        5,
        4,
        3,
    ]


def test_persisted_index_supports_different_anchors_and_returns_full_triplets(
    spark, at_scale, tmp_path
):
    matrix = random_walk_vectors(200).tolist()
    rows = [(key, key % 3, vector) for key, vector in enumerate(matrix)]
    SegmentIndex.write(
        vectors(spark, [*rows, rows[0], (500, None, [1])]),
        str(tmp_path / "index"),
        (16, 4),
    )
    index = SegmentIndex.open(spark, str(tmp_path / "index"))
    assert sorted(index.mine(F.col("vec_id") % 70 == 0).collect()) == brute_force(
        rows, 70
    )
    expected = [
        (*row, matrix[row[0]], matrix[row[1]], matrix[row[3]])
        for row in brute_force(rows, 50)
    ]
    assert (
        sorted(index.triplets(index.mine(F.col("vec_id") % 50 == 0)).collect())
        == expected
    )


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    assert mine_hard_negatives(vectors(spark, []), F.lit(True)).isEmpty()
    with pytest.raises(OverflowError):
        mine_hard_negatives(vectors(spark, [(0, 0, [2**40])]), F.lit(True))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        queries.get_reference_sql("hard_negatives"), sample_dir, "embeddings"
    )
    assert_same_rows(queries.hard_negatives(spark, sample_dir), expected)
