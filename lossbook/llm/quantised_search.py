"""Nearest neighbour search using a block matrix join over int8-quantised vectors.

Each vector ``x`` is a scale times an int8 code, plus a residual ``e``. Multiplying the codes in a tile estimates all
its inner products, and by Cauchy-Schwarz each error is at most ``|e1| * |x2| + |x1 - e1| * |e2|``. Only
pairs whose upper bound reaches their query's k-th best lower bound are rescored in double precision.
"""

import functools
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.vector_tiles import pair_sums, search_in_tiles

_MAX_QUANTISED_VALUE = 127
# Residual norms are padded by this fraction of the vector norm to cover rounding error in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, caution: float = 1.0
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, scored exactly on the original vectors.

    Zero vectors are excluded. See :func:`~lossbook.llm.vector_tiles.search_in_tiles` for the columns, tie-breaking
    and other edge cases.

    Args:
        caution: Fraction of the worst-case error bound to apply. At 1 no neighbour can be missed; lower values
            rescore fewer pairs but may reduce recall.
    """

    def drop_zero_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select("vec_id", F.col("embedding").cast("array<double>"))
        return vectors.where(F.exists("embedding", lambda x: x != 0))

    return search_in_tiles(
        drop_zero_vectors(queries),
        drop_zero_vectors(candidates),
        k,
        functools.partial(search_tile, k, caution),
    )


class Quantised(NamedTuple):
    """Vectors approximated as ``scales * codes``, with the norms of the original vectors and of their residuals."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    residues: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        norms = np.linalg.norm(vectors, axis=1)
        return cls(
            codes,
            scales,
            norms,
            np.linalg.norm(vectors - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE * norms,
        )


def estimate_products(
    left: Quantised, right: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairwise inner products estimated from the codes, and an error bound for each."""
    # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    estimates = np.outer(left.scales, right.scales)
    estimates *= left.codes.astype(dtype) @ right.codes.astype(dtype).T
    errors = np.column_stack([left.residues, left.norms + left.residues]) @ np.vstack(
        [right.norms, right.residues]
    )
    return estimates, errors


def search_tile(
    k: int,
    caution: float,
    queries: np.ndarray,
    candidates: np.ndarray,
    allowed: np.ndarray,
    floor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute exact scores for the pairs in one tile that the error bounds cannot prune."""
    estimates, errors = estimate_products(
        Quantised.of(queries), Quantised.of(candidates)
    )
    errors *= caution
    estimates[~allowed] = -np.inf
    if len(candidates) >= k:
        floor = np.maximum(floor, np.partition(estimates - errors, -k, axis=1)[:, -k])
    rows, columns = np.nonzero(allowed & (estimates + errors >= floor[:, None]))
    return rows, columns, pair_sums(queries, candidates, rows, columns)
