"""Exact top-k search, pruned by multi-resolution segment statistics.

Split two vectors into segments of ``w`` components, with means ``m`` and standard deviations ``s``. Then

    squared distance >= w * sum((m1 - m2)^2 + (s1 - s2)^2)

or, equivalently, their inner product is at most ``w * sum(m1 * m2 + s1 * s2)``. Shorter segments
give tighter bounds at a higher cost. Bounds are applied from coarse to fine, and only pairs that could
still beat a query's k-th best score are scored exactly.
"""

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import nonzero_indices
from lossbook.llm.vector_tiles import pair_sums, search_in_tiles

METRICS = ("inner_product", "squared_distance")

# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.02
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Neither metric can overflow 64 bits while the sum of the two squared norms is below this limit.
_MAX_SAFE_SQUARED_NORM = 2**61


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segment_lengths: Sequence[int] = (32, 8, 2),
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product or lowest squared distance for each query.

    The result does not depend on ``segment_lengths``. See :func:`~lossbook.llm.vector_tiles.search_in_tiles` for
    the schema, tie-breaking and handling of invalid rows. Integer vectors are scored in 64-bit integers. A score
    that overflows fails its task with an ``OverflowError`` instead of wrapping around.
    """
    if metric not in METRICS:
        raise ValueError(f"The metric must be one of {', '.join(METRICS)}")
    by_distance = metric == "squared_distance"
    top_k_df = search_in_tiles(
        queries,
        candidates,
        k,
        functools.partial(search_tile, by_distance, segment_lengths),
    )
    return top_k_df.withColumn("score", F.abs("score")) if by_distance else top_k_df


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their inner product bounds that of the vectors."""
    segments = np.pad(
        vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % segment_length)]
    ).reshape(-1, segment_length)
    means = segments @ np.full(segment_length, 1 / segment_length)
    sum_sq_deviations = np.square(segments - means[:, None]) @ np.ones(segment_length)
    return np.column_stack(
        [means * np.sqrt(segment_length), np.sqrt(sum_sq_deviations)]
    ).reshape(len(vectors), -1)


def search_tile(
    by_distance: bool,
    segment_lengths: Sequence[int],
    queries: np.ndarray,
    candidates: np.ndarray,
    alive: np.ndarray,
    floor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score the pairs in one tile that pass every bound. Distances are negated so that higher is better."""
    query_sq_norms, candidate_sq_norms = (
        np.square(vectors, dtype=float).sum(axis=1) for vectors in (queries, candidates)
    )
    # The inner product threshold is the sum of a per-query term and a per-candidate term.
    norm_weight = (0.5 if by_distance else 0.0) - _ROUNDING_TOLERANCE
    query_thresholds = (
        floor / 2 if by_distance else floor
    ) + norm_weight * query_sq_norms
    candidate_offsets = norm_weight * candidate_sq_norms

    def prune_pairs(left: np.ndarray, right: np.ndarray) -> None:
        left = np.column_stack([left, np.ones(len(left))])
        right = np.column_stack([right, -candidate_offsets])
        if _is_dense(alive):
            alive[:] &= left @ right.T >= query_thresholds[:, None]
        else:
            rows, columns = nonzero_indices(alive)
            alive[rows, columns] = (
                pair_sums(left, right, rows, columns) >= query_thresholds[rows]
            )

    for length in segment_lengths:
        prune_pairs(
            segment_statistics(queries, length), segment_statistics(candidates, length)
        )
    # If many pairs remain, prune with a full matrix product. The rest are rescored pairwise so identical pairs tie.
    if _is_dense(alive):
        prune_pairs(queries, candidates)
    rows, columns = nonzero_indices(alive)
    term_fn = (lambda a, b: -np.square(a - b)) if by_distance else np.multiply
    scores = pair_sums(queries, candidates, rows, columns, term_fn)
    if (
        scores.dtype.kind == "i"
        and query_sq_norms.max() + candidate_sq_norms.max() >= _MAX_SAFE_SQUARED_NORM
    ):
        float_scores = pair_sums(
            queries.astype(float), candidates.astype(float), rows, columns, term_fn
        )
        if (np.abs(float_scores - scores) >= _MAX_SAFE_SQUARED_NORM).any():
            raise OverflowError("A score does not fit in 64 bits")
    return rows, columns, scores


def _is_dense(alive: np.ndarray) -> bool:
    return np.count_nonzero(alive) > _DENSITY_THRESHOLD * alive.size
