"""Block matrix top-k join shared by both vector searches.

Queries are hash-partitioned by ``panel`` and candidates by ``lane``. Each task loads one query partition and
scans one candidate partition in tiles, keeping a top-``k`` heap per query. This bounds memory, avoids a
broadcast, and emits only each partition's best pairs. The partial results are then combined with a heap merge.
"""

import heapq
import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lossbook.llm.arrays import flatten_list_column, concat_ranges, run_bounds
from lossbook.llm.tasks import map_batches, map_groups

PANEL_QUERIES = 16_384
TILE_QUERIES = 512
TILE_CANDIDATES = 2048
# Start each partition with a small tile, because few pairs can be pruned until the heaps are full.
_FIRST_TILE_CANDIDATES = 128
_MAX_LANE_SIZE = 1 << 22
_PAIR_BATCH_SIZE = 2048

# Takes queries, candidates, a mask of eligible pairs and a minimum score per query.
# Returns the query index, candidate index and exact score of every pair that cannot be pruned.
TileSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def pair_sums(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    term=np.multiply,
) -> np.ndarray:
    """Sum the element-wise ``term`` for each selected pair, in a fixed order so that equal pairs tie exactly."""
    totals = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        totals[chunk] = term(left[rows[chunk]], right[columns[chunk]]).cumsum(axis=1)[
            :, -1
        ]
    return totals


def search_in_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, search_fn: TileSearch
) -> DataFrame:
    """Return each query's top ``k`` candidates by score, excluding its own id and breaking ties by smaller id.

    Both inputs need ``vec_id`` and ``embedding``. Rows with a null id or without a finite vector are dropped.
    Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Scores are longs
    if both inputs hold integers, otherwise doubles. Other columns are ignored, and an empty input yields no rows.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_panels = max(1, math.ceil(queries.count() / PANEL_QUERIES))
    num_candidates = candidates.count()
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_lanes = max(
        1,
        min(num_candidates // (2 * TILE_CANDIDATES), shuffle_partitions // num_panels),
        math.ceil(num_candidates / _MAX_LANE_SIZE),
    )

    def bucket_and_replicate(
        df: DataFrame,
        num_buckets: int,
        num_replicas: int,
        bucket_col: str,
        replica_col: str,
    ) -> DataFrame:
        valid_df = df.where(
            F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
        )
        vector = (
            F.min(F.col("embedding")).cast(f"array<{numeric_type}>").alias("embedding")
        )
        return (
            valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(vector)
            .select(
                "*",
                F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).alias(bucket_col),
                F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
                    replica_col
                ),
                F.lit(int(bucket_col == "lane")).alias("is_candidate"),
            )
        )

    combined_df = bucket_and_replicate(
        queries, num_panels, num_lanes, "panel", "lane"
    ).unionByName(
        bucket_and_replicate(candidates, num_lanes, num_panels, "lane", "panel")
    )
    # Hash partitioning would skew the tasks, and Spark would coalesce small but compute-heavy partitions.
    partitioned_df = combined_df.repartitionById(
        num_panels * num_lanes, (F.col("panel") * num_lanes + F.col("lane")).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "panel", "lane", "is_candidate", "vec_id"
    )
    partial_schema = f"query_id long, ids array<long>, scores array<{numeric_type}>"
    partial_df = map_batches(
        sorted_df, lambda batches: _search_lanes(batches, k, search_fn), partial_schema
    )
    output_schema = f"query_id long, rank int, vec_id long, score {numeric_type}"
    return map_groups(
        partial_df,
        ["query_id"],
        lambda rows, bounds: _merge_lanes(rows, bounds, k),
        output_schema,
    )


class _TopKHeaps:
    """Per-query min-heaps holding the top ``k`` candidates seen so far."""

    def __init__(self, rows: pa.RecordBatch, k: int, search_fn: TileSearch) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows)
        self._k, self._search = k, search_fn
        self._heaps = [[] for _ in self._ids]
        self._floor = np.full(len(rows), -np.inf)
        self._tile = _FIRST_TILE_CANDIDATES

    def meet(self, rows: pa.RecordBatch) -> None:
        while len(rows):
            tile = rows.slice(0, self._tile)
            rows = rows.slice(self._tile)
            self._tile = min(4 * self._tile, TILE_CANDIDATES)
            ids = tile["vec_id"].to_numpy()
            vectors = _to_matrix(tile, self._vectors.shape[1])
            # Duplicate vectors tie and ties break by id, so keep the first k, plus one in case of a self-match.
            eligible_indices = _limit_duplicates(vectors, self._k + 1)
            ids = ids[eligible_indices]
            vectors = vectors[eligible_indices]
            for start in range(0, len(self._ids), TILE_QUERIES):
                chunk = slice(start, start + TILE_QUERIES)
                queries = np.pad(
                    self._vectors[chunk],
                    [(0, 0), (0, vectors.shape[1] - self._vectors.shape[1])],
                )
                query_indices, candidate_indices, scores = self._search(
                    queries, vectors, self._ids[chunk, None] != ids, self._floor[chunk]
                )
                self._offer(start + query_indices, ids[candidate_indices], scores)

    def best(self) -> Sequence:
        ranked = [sorted(heap, reverse=True) for heap in self._heaps]
        return (
            self._ids,
            [[~key for _, key in row] for row in ranked],
            [[score for score, _ in row] for row in ranked],
        )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        selected = np.flatnonzero(scores >= self._floor[query_indices])
        selected = selected[
            np.lexsort((ids[selected], -scores[selected], query_indices[selected]))
        ]
        bounds = run_bounds(query_indices[selected])
        selected = selected[
            concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), self._k))
        ]
        # Use the bitwise complement of the id so that larger ids rank lower on ties.
        for query_idx, score, key in zip(
            query_indices[selected].tolist(),
            scores[selected].tolist(),
            (~ids[selected]).tolist(),
        ):
            heap = self._heaps[query_idx]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, key)
            )
            if len(heap) == self._k:
                self._floor[query_idx] = heap[0][0]


def _to_matrix(rows: pa.RecordBatch, min_width: int = 1) -> np.ndarray:
    values, bounds = flatten_list_column(rows["embedding"])
    lengths = np.diff(bounds)
    matrix = np.zeros((len(rows), max(min_width, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted row indices of the first ``max_copies`` occurrences of each distinct vector."""
    row_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    bounds = run_bounds(row_bytes[order])
    return np.sort(
        order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), max_copies))]
    )


def _search_lanes(
    batches: Iterator[pa.RecordBatch], k: int, search_fn: TileSearch
) -> Iterator[Sequence]:
    def iter_runs() -> Iterator[tuple]:
        for batch in batches:
            panel, lane, is_candidate = (
                batch[name].to_numpy() for name in ("panel", "lane", "is_candidate")
            )
            for start, stop in itertools.pairwise(
                run_bounds(panel, lane, is_candidate)
            ):
                yield (panel[start], lane[start]), is_candidate[start], batch.slice(
                    start, stop - start
                )

    for _, runs in itertools.groupby(iter_runs(), key=lambda run: run[0]):
        query_batches, heaps = [], None
        for _, is_candidate, rows in runs:
            if not is_candidate:
                query_batches.append(rows)
            elif query_batches:
                heaps = heaps or _TopKHeaps(
                    pa.concat_batches(query_batches), k, search_fn
                )
                heaps.meet(rows)
        if heaps:
            yield heaps.best()


def _merge_lanes(
    rows: pa.RecordBatch, bounds: np.ndarray, k: int
) -> Iterator[Sequence]:
    query_ids, ids, scores = (column.to_pylist() for column in rows.columns)
    ranked = []
    for start, stop in itertools.pairwise(bounds):
        merged = heapq.merge(
            *map(zip, ids[start:stop], scores[start:stop]),
            key=lambda hit: (-hit[1], hit[0]),
        )
        ranked += [
            (query_ids[start], rank, *hit)
            for rank, hit in enumerate(itertools.islice(merged, k), 1)
        ]
    if ranked:
        yield list(zip(*ranked))
