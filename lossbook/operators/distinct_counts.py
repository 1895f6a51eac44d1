"""Exact distinct counts that can be stored, rolled up and merged.

Distinct counts are not additive: a policy with movements in two months is still one policy. Ids are therefore
dictionary-encoded as dense integers, and each group stores them as bitmaps, one per non-empty bucket of 32,768 values.
Groups are merged with a bitwise OR. The merge is idempotent, so reloading a row has no effect, and it runs per bucket,
so no task ever holds all ids of a group.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.frames import union_all
from lossbook.operators.ordered import add_dense_index
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize


class DistinctCells(NamedTuple):
    """A dictionary mapping each ``id`` to a dense ``number``, and a ``bitmap`` of ids per group and ``bucket``."""

    numbers: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_col: str,
        group_cols: Sequence[str],
        earlier: "DistinctCells | None" = None,
    ):
        """Build bitmaps of the non-null ``id_col`` values per group, merged with an ``earlier`` load if given."""
        pairs = materialize(
            df.select(F.col(id_col).alias("id"), *group_cols)
            .dropna(subset="id")
            .distinct()
        )
        # Index ids in order of their first group, so that each group spans few buckets.
        new_ids = pairs.groupBy("id").agg(F.min(F.struct(*group_cols)).alias("home"))
        offset = 1
        if earlier is not None:
            new_ids = new_ids.join(earlier.numbers, "id", "left_anti")
            offset = earlier.numbers.count() + 1
        new_entries = add_dense_index(new_ids, ["home", "id"], "number").select(
            "id", (F.col("number") + offset).alias("number")
        )
        id_mapping = (
            new_entries if earlier is None else earlier.numbers.union(new_entries)
        )

        encoded = skew_join(
            pairs.withColumn("group", F.struct(*group_cols)),
            id_mapping,
            "id",
            spread_by="group",
            how="inner",
        )
        buckets = encoded.groupBy(
            *group_cols, F.bitmap_bucket_number("number").alias("bucket")
        )
        bitmaps = buckets.agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
        )
        if earlier is not None:
            combined = union_all([earlier.cells, bitmaps])
            bitmaps = combined.groupBy(*group_cols, "bucket").agg(
                F.bitmap_or_agg("bitmap").alias("bitmap")
            )
        return cls(id_mapping, bitmaps)


def count_distinct(
    bitmaps: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count distinct ids per group from bitmaps, at their original grain or any coarser one."""
    bucket_counts = bitmaps.groupBy(*group_cols, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("bitmap")).alias(output_col)
    )
    return bucket_counts.groupBy(*group_cols).agg(F.sum(output_col).alias(output_col))
