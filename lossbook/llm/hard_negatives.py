"""Hard negative mining for contrastive training, with pruning based on segment summaries.

Each vector is stored with the mean ``m`` and standard deviation ``s`` of its segments, at several segment lengths.
Over a segment of ``w`` components, an inner product lies within ``w * (m1 * m2 +/- s1 * s2)``. A hard negative must
score within a band, neither too low to be informative nor so high that it may be mislabelled, so both bounds can prune
pairs. Pruning runs from long segments to short ones, and only the remaining candidates are scored exactly.

Anchors are hash-partitioned into panels and all rows into shards (``lanes``). Each task holds one panel and streams
one shard, so memory is bounded, nothing is broadcast, and only the shard's top-k results are emitted. The search for
positives sorts both sides by label, so anchors skip rows with other labels without scoring them.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    lengths_to_bounds,
    to_list_column,
    flatten_list_column,
    parent_indices,
    nonzero_indices,
    concat_ranges,
    run_bounds,
)
from lossbook.llm.tasks import map_batches
from lossbook.llm.vector_tiles import is_finite_vector
from lossbook.operators.frames import union_all
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

PANEL_ANCHORS = 16_384
SEGMENT_LENGTHS = (32, 8, 2)

_ANCHORS_PER_BLOCK = 256
_TILE_ROWS = 1024
# Start with small tiles, because little can be pruned until each band has k results.
_FIRST_TILE_ROWS = 64
_PAIR_BATCH_SIZE = 8192
_MAX_SHARD_SIZE = 1 << 22
# Above this fraction of candidate pairs, a full matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.02
# Bounds are summed in float32. Each term's rounding error is below this fraction of the product of the norms.
_ROUNDING_TOLERANCE = 2**-22
_MAX_SCORE = 2**62


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
) -> DataFrame:
    """For each anchor and each of its top positives, return the top negatives within that positive's score band.

    Input rows have an integer ``vec_id``, ``label`` and ``embedding``. A row's score is its inner product with the
    anchor. Rows are ranked by descending score, with ties broken by the smaller id. Positives are other rows with the
    anchor's label, and negatives have a different label. A positive that scores below zero has an empty band.
    If fewer rows qualify than requested, all of them are returned.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    (label, vector). Shorter vectors are zero-padded. Other columns are ignored, and empty input gives empty output.

    Args:
        is_anchor: A predicate on ``vec_id`` and ``label`` that selects the anchors.
        band_percent: The minimum and maximum score of a negative, as a percentage of the positive's score.
        segment_lengths: Segment lengths in descending order. They do not affect the result.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Raises:
        OverflowError: If vector norms are so large that a score might not fit in 64 bits.
    """

    def mine() -> DataFrame:
        index = SegmentIndex(materialize(add_segment_summaries(rows, segment_lengths)))
        return index.mine(is_anchor, positives, negatives, band_percent)

    return materialize_steps(rows.sparkSession, mine)


class SegmentIndex(NamedTuple):
    """An index of vectors and their segment summaries, reusable across anchors and score bands."""

    table: DataFrame

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    ) -> "SegmentIndex":
        """Write an index to a new directory, filtering and deduplicating rows as in :func:`mine_hard_negatives`."""
        add_segment_summaries(rows, segment_lengths).write.parquet(path)
        return cls.open(rows.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SegmentIndex":
        """Load an index saved by :meth:`write`."""
        return cls(spark.read.parquet(path))

    def triplets(self, mined_df: DataFrame) -> DataFrame:
        """Join the ``anchor``, ``positive`` and ``negative`` vectors onto mined rows, splitting skewed join keys."""
        triplets_df = mined_df = materialize(mined_df)
        for role, salt_role in (
            ("anchor", "negative"),
            ("positive", "anchor"),
            ("negative", "anchor"),
        ):
            vectors_df = self.table.select("vec_id", "embedding").toDF(
                f"{role}_id", role
            )
            triplets_df = skew_join(
                triplets_df,
                vectors_df,
                f"{role}_id",
                spread_by=f"{salt_role}_id",
                probe=mined_df,
            )
        return triplets_df

    def mine(
        self,
        is_anchor: Column,
        positives: int = 5,
        negatives: int = 10,
        band_percent: tuple[int, int] = (30, 90),
    ) -> DataFrame:
        """Mine hard negatives from the indexed rows. See :func:`mine_hard_negatives`."""

        def percent_of_score(percent: int) -> Column:
            return F.col("score").cast("decimal(19, 0)") * percent / 100

        table = self.table
        anchors_df = self.table.where(is_anchor)
        row_count, anchor_count, max_norm = table.agg(
            F.count("*"), F.count_if(is_anchor), F.max("norm")
        ).first()
        if (max_norm or 0) ** 2 >= _MAX_SCORE:
            raise OverflowError(
                f"A vector of length {max_norm:.3g} is too long to be scored in 64 bits"
            )
        layout = _Layout.of(table, row_count, anchor_count)

        unbounded = _build_band_struct(
            F.lit(0), F.lit(0), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE)
        )
        positives_df = layout.best_in_bands(
            anchors_df.withColumn("bands", F.array(unbounded)),
            positives,
            same_label=True,
        )
        min_score = F.ceil(percent_of_score(band_percent[0]))
        max_score = F.floor(percent_of_score(band_percent[1]))
        band = _build_band_struct(F.col("vec_id"), F.col("score"), min_score, max_score)
        bands_df = (
            positives_df.where(min_score <= max_score)
            .groupBy("anchor_id")
            .agg(F.collect_list(band).alias("bands"))
        )
        anchor_bands_df = materialize(
            anchors_df.join(bands_df.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
        )
        return layout.best_in_bands(
            anchor_bands_df, negatives, same_label=False
        ).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )


def add_segment_summaries(rows: DataFrame, segment_lengths: Sequence[int]) -> DataFrame:
    """Drop invalid rows, deduplicate by id, and add ``norm`` and one :func:`summaries` column per segment length."""
    typed_df = rows.select(
        *[F.col(name).cast("long") for name in ("vec_id", "label")], "embedding"
    )
    valid_df = typed_df.where(is_finite_vector(F.col("embedding"))).dropna()
    min_record = F.min(
        F.struct("label", F.col("embedding").cast("array<long>").alias("embedding"))
    ).alias("least")
    deduplicated_df = (
        valid_df.groupBy("vec_id").agg(min_record).select("vec_id", "least.*")
    )

    def summarise_batch(batch: pa.RecordBatch) -> Sequence:
        values, bounds = flatten_list_column(batch["embedding"])
        norms = np.sqrt(
            np.bincount(
                parent_indices(bounds), np.square(values, dtype=float), len(batch)
            )
        )
        return (
            *batch.columns,
            norms,
            *[
                to_list_column(*summaries(values, bounds, length))
                for length in segment_lengths
            ],
        )

    level_fields = [
        f"level_{level} array<float>" for level in range(len(segment_lengths))
    ]
    schema = ", ".join(
        ["vec_id long, label long, embedding array<long>, norm double", *level_fields]
    )
    return map_batches(
        deduplicated_df, lambda batches: map(summarise_batch, batches), schema
    )


def summaries(
    values: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved segment means and standard deviations, scaled by ``sqrt(length)``, and per-vector bounds."""
    segment_bounds = lengths_to_bounds(-(-np.diff(bounds) // length))
    padded = np.zeros((segment_bounds[-1], length))
    padded.ravel()[
        concat_ranges(length * segment_bounds[:-1], np.diff(bounds))
    ] = values
    stats = np.column_stack([padded.mean(axis=1), padded.std(axis=1)]) * math.sqrt(
        length
    )
    return stats.astype(np.float32).ravel(), 2 * segment_bounds


class Tile(NamedTuple):
    """A batch of indexed rows in matrix form. ``levels`` holds the :func:`summaries` for each segment length."""

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Tile":
        levels = [
            _to_matrix(rows[name])
            for name in rows.schema.names
            if name.startswith("level_")
        ]
        return cls(
            *[rows[name].to_numpy() for name in ("vec_id", "label", "norm")],
            _to_matrix(rows["embedding"]),
            levels,
        )

    def part(self, rows: slice) -> "Tile":
        """Return a slice of the rows as a new tile."""
        return Tile(
            *[field[rows] for field in self[:-1]],
            [level[rows] for level in self.levels],
        )

    def within_reach(
        self,
        other: "Tile",
        mask: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> np.ndarray:
        """Prune ``mask`` in place to pairs whose bounds overlap the band of their row in this tile at every level."""
        for left, right in zip(self.levels, other.levels):
            tolerance = (
                _ROUNDING_TOLERANCE * left.shape[1] * self.norms * other.norms.max()
            )
            # Negating a row's means turns its upper bound into the negated lower bound.
            negated = left * np.resize(np.float32([-1, 1]), left.shape[1])
            for stats, threshold in (
                (left, min_scores - tolerance),
                (negated, -max_scores - tolerance),
            ):
                if _is_dense(mask):
                    mask &= (
                        _all_inner_products(stats, right)
                        >= threshold.astype(np.float32)[:, None]
                    )
                else:
                    rows, columns = nonzero_indices(mask)
                    mask[rows, columns] = (
                        _selected_inner_products(stats, right, rows, columns)
                        >= threshold[rows]
                    )
        return mask

    def scores(
        self,
        other: "Tile",
        mask: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> np.ndarray:
        """Return the row, column and exact score of each pair in ``mask`` that scores within its row's band."""
        # No partial sum exceeds the product of the norms, so a float with enough mantissa bits for it is exact.
        max_norm_product = self.norms.max() * other.norms.max()
        if _is_dense(mask) and max_norm_product < 2**52:
            dtype = np.float32 if max_norm_product < 2**23 else np.float64
            all_scores = _all_inner_products(
                self.vectors.astype(dtype), other.vectors.astype(dtype)
            )
            in_band = (all_scores >= min_scores.astype(dtype)[:, None]) & (
                all_scores <= max_scores.astype(dtype)[:, None]
            )
            rows, columns = nonzero_indices(mask & in_band)
            return np.stack([rows, columns, all_scores[rows, columns].astype(np.int64)])
        rows, columns = nonzero_indices(mask)
        scores = _selected_inner_products(self.vectors, other.vectors, rows, columns)
        return np.stack([rows, columns, scores])[
            :, (scores >= min_scores[rows]) & (scores <= max_scores[rows])
        ]


def _build_band_struct(*fields: Column) -> Column:
    names = "positive_id", "positive_score", "least", "greatest"
    return F.struct(
        *[
            field.cast("long").alias(name)
            for field, name in zip(fields, names, strict=True)
        ]
    )


class _Layout(NamedTuple):
    """The indexed rows and the partitioning of the search into anchor panels and row shards (``lanes``)."""

    table: DataFrame
    panels: int
    lanes: int

    @classmethod
    def of(cls, table: DataFrame, size: int, anchor_count: int) -> "_Layout":
        num_partitions = int(
            table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_panels = max(1, math.ceil(anchor_count / PANEL_ANCHORS))
        return cls(
            table,
            num_panels,
            max(
                1,
                min(size // _TILE_ROWS, num_partitions // num_panels),
                math.ceil(size / _MAX_SHARD_SIZE),
            ),
        )

    def best_in_bands(
        self, anchors_df: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``vec_id``, ``score`` and ``rank`` of the top ``k`` rows in each of the anchors' ``bands``."""
        num_panels, num_shards = self.panels, self.lanes
        panel, shard = (
            F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
            for count in (num_panels, num_shards)
        )
        queries_df = anchors_df.withColumn(
            "task",
            F.explode(F.sequence(panel * num_shards, (panel + 1) * num_shards - 1)),
        )
        candidates_df = self.table.withColumn(
            "task",
            F.explode(
                F.sequence(shard, F.lit(num_panels * num_shards - 1), F.lit(num_shards))
            ),
        )
        # With hash partitioning, Spark would coalesce partitions that are small in bytes but expensive to compute.
        partitioned_df = union_all([queries_df, candidates_df]).repartitionById(
            num_panels * num_shards, "task"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            F.col("bands").isNull(), *(["label"] if same_label else []), "vec_id"
        )
        schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        shard_top_k_df = map_batches(
            sorted_df, lambda batches: _search_shard(batches, k, same_label), schema
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "positive_id").orderBy(
                F.desc("score"), "vec_id"
            )
        )
        return shard_top_k_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, same_label: bool
) -> Iterator[Sequence]:
    """Find a shard's top ``k`` rows per band. Anchors must come first, and competing rows must be sorted by id."""
    blocks = []
    for batch in batches:
        anchor_count = len(batch) - batch["bands"].null_count
        for start, stop in itertools.pairwise(
            [*range(0, anchor_count, _ANCHORS_PER_BLOCK), anchor_count]
        ):
            blocks.append(_AnchorBlock(batch.slice(start, stop - start), k))
        for start in range(anchor_count, len(batch), _TILE_ROWS):
            tile = Tile.of(batch.slice(start, _TILE_ROWS))
            for block in blocks:
                block.meet(tile, same_label)
    return (block.found() for block in blocks)


class _AnchorBlock:
    """A block of anchors with the running top-k rows for each of their bands."""

    def __init__(self, rows: pa.RecordBatch, k: int) -> None:
        self._anchors, self._k = Tile.of(rows), k
        *self._positives, min_scores, self._greatest = (
            field.to_numpy() for field in rows["bands"].flatten().flatten()
        )
        self._least = min_scores.copy()
        self._bounds = lengths_to_bounds(rows["bands"].value_lengths().to_numpy())
        self._best = np.zeros((3, 0), np.int64)
        self._step = _FIRST_TILE_ROWS

    def meet(self, tile: Tile, same_label: bool) -> None:
        start = 0
        stop = len(tile.ids)
        labels = self._anchors.labels
        if same_label:
            start = tile.labels.searchsorted(labels[0])
            stop = tile.labels.searchsorted(labels[-1], "right")
        while start < stop:
            self._score(
                tile.part(slice(start, min(start + self._step, stop))), same_label
            )
            start, self._step = start + self._step, min(4 * self._step, _TILE_ROWS)

    def found(self) -> Sequence:
        band_idx, ids, scores = self._best
        return (
            self._anchors.ids[parent_indices(self._bounds)[band_idx]],
            *[field[band_idx] for field in self._positives],
            ids,
            scores,
        )

    def _score(self, tile: Tile, same_label: bool) -> None:
        anchors = self._anchors
        band_starts = self._bounds[:-1]
        min_scores = np.minimum.reduceat(self._least, band_starts)
        max_scores = np.maximum.reduceat(self._greatest, band_starts)
        eligible_mask = ((anchors.labels[:, None] == tile.labels) == same_label) & (
            anchors.ids[:, None] != tile.ids
        )
        candidate_mask = anchors.within_reach(
            tile, eligible_mask, min_scores, max_scores
        )
        anchor_idx, row_idx, scores = anchors.scores(
            tile, candidate_mask, min_scores, max_scores
        )

        band_counts = np.diff(self._bounds)[anchor_idx]
        band_idx = concat_ranges(band_starts[anchor_idx], band_counts)
        pair_idx = parent_indices(lengths_to_bounds(band_counts))
        in_band = (scores[pair_idx] >= self._least[band_idx]) & (
            scores[pair_idx] <= self._greatest[band_idx]
        )
        self._keep_best(
            np.stack([band_idx, tile.ids[row_idx[pair_idx]], scores[pair_idx]])[
                :, in_band
            ]
        )

    def _keep_best(self, candidates: np.ndarray) -> None:
        band_idx, ids, scores = merged = np.hstack([self._best, candidates])
        order = np.lexsort((ids, -scores, band_idx))
        runs = run_bounds(band_idx[order])
        self._best = merged[
            :, order[concat_ranges(runs[:-1], np.minimum(np.diff(runs), self._k))]
        ]
        # Later rows have larger ids and lose ties, so they must exceed the k-th score once a band has k results.
        kth_idx = order[runs[:-1][np.diff(runs) >= self._k] + self._k - 1]
        self._least[band_idx[kth_idx]] = scores[kth_idx] + 1


def _to_matrix(column: pa.Array) -> np.ndarray:
    values, bounds = flatten_list_column(column)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _is_dense(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size


def _all_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products, treating the narrower matrix as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _selected_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the selected pairs in batches of bounded size."""
    width = min(left.shape[1], right.shape[1])
    batches = [
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(rows) + 1, _PAIR_BATCH_SIZE)
    ]
    return np.concatenate(
        [
            np.einsum(
                "ij,ij->i", left[rows[batch], :width], right[columns[batch], :width]
            )
            for batch in batches
        ]
    )
