"""Interleave data sources according to target weights.

Each source's documents are shuffled, concatenated and split into fixed-size blocks, which are then scheduled by
:mod:`lossbook.llm.pfair`. These steps use only ids and sizes; texts are joined to their positions at the end.

Source data stays in Spark. Only the distinct (weight, size) pairs are collected to the driver: fewer than
``sqrt(2 * n)`` for ``n`` blocks with default weights, and otherwise at most one per weight.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.values import null_to_zero, integer_divide, sum_columns
from lossbook.llm.pfair import Stream, schedule_blocks
from lossbook.llm.tasks import unique_column_name
from lossbook.operators.frames import create_small_df
from lossbook.operators.ordered import add_dense_index
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

Weights = Mapping[str | None, float | Fraction]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    budget: int | None = None,
    size: Column | None = None,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Schedule all documents so that, after every slot, each source is less than one block from its target share.

    No document is used twice. An exhausted source leaves the schedule, and its weight is redistributed to the others.
    A null source is treated as a separate source. Duplicate rows and rows with null ids are ordinary documents, and
    null text is treated as empty. Other columns are ignored, and empty input gives empty output.

    Args:
        weights: Relative weights by ``source``, treated as exact fractions. Defaults to the square root of each
            source's size, which downweights large sources.
        budget: The maximum size of the mix, rounded up to a whole block. By default there is no limit.
        size: The document size that weights and budget refer to, by default the text length in characters.
            Nulls and values below 1 count as 1.

    Returns:
        One row per document and ``block`` it spans: ``doc_id``, ``source``, the ``start`` and ``length`` of
        that part, the source's ``target_weight``, the block's ``release``, ``deadline`` and ``slot``, the part's
        ``position`` in the mix, and ``in_mix``. ``in_mix`` is false beyond the budget and for sources with no weight,
        whose schedule columns are null.
    """

    def build_parts() -> DataFrame:
        parts_df = _build_scheduled_parts(docs, weights, budget, size, block_size, seed)
        return parts_df.select(
            "identity.doc_id", "identity.source", *parts_df.drop("identity").columns
        )

    return materialize_steps(docs.sparkSession, build_parts)


def sort_by_mix_order(
    docs: DataFrame,
    weights: Weights | None = None,
    budget: int | None = None,
    size: Column | None = None,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows of documents that start within the :func:`mix_sources` mix, sorted by start position.

    Documents are not split, so a source can exceed its share by one block plus one of its documents. Rows with the
    same id, source and text stay together at their earliest position.
    """
    spark = docs.sparkSession
    key_col = unique_column_name(docs, "identity")
    position_col = unique_column_name(docs, "position")

    def get_start_positions() -> DataFrame:
        first_parts_df = _build_scheduled_parts(
            docs, weights, budget, size, block_size, seed
        ).where(F.col("in_mix") & (F.col("start") == 0))
        return (
            first_parts_df.groupBy("identity")
            .agg(F.min("position"))
            .toDF(key_col, position_col)
        )

    positions_df = materialize_steps(spark, get_start_positions)
    (max_position,), num_partitions = positions_df.agg(
        F.max(position_col)
    ).first(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined_df = (
        docs.withColumn(key_col, _build_row_key(seed))
        .join(positions_df, key_col)
        .drop(key_col)
    )
    # Positions are evenly distributed, so the partition ranges are known. Sampling for them would run the join twice.
    partitioned_df = joined_df.repartitionById(
        num_partitions,
        integer_divide(
            F.col(position_col), (max_position or 0) // num_partitions + 1
        ).cast("int"),
    )
    return partitioned_df.sortWithinPartitions(position_col).drop(position_col)


def _build_row_key(seed: int) -> Column:
    """Build a document's join key, with its shuffle-order hash first. Using a struct makes the join null-safe."""
    source = F.col("source").cast("string").alias("source")
    return F.struct(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "doc_id", source
    )


def _build_scheduled_parts(
    docs: DataFrame,
    weights: Weights | None,
    budget: int | None,
    size: Column | None,
    block_size: int,
    seed: int,
) -> DataFrame:
    size = F.greatest(
        (F.length("text") if size is None else size).cast("long"), F.lit(1)
    )
    sizes_df = materialize(
        docs.select(_build_row_key(seed).alias("identity"), size.alias("size"))
    )
    sizes_df = sizes_df.withColumn("origin", F.struct("identity.source"))
    num_blocks = integer_divide(F.sum("size") + block_size - 1, block_size).alias(
        "blocks"
    )
    members_df, streams = _group_sources_into_streams(
        sizes_df.groupBy("origin").agg(num_blocks), weights
    )
    slots_df = skew_join(
        materialize(schedule_blocks(docs.sparkSession, streams)),
        members_df,
        "member",
        spread_by="block",
    )

    offset, block = F.col("offset"), F.col("block")
    spanned_blocks = F.sequence(
        integer_divide(offset, block_size),
        integer_divide(offset + F.col("size") - 1, block_size),
    )
    start = F.greatest(offset, block * block_size)
    end = F.least(offset + F.col("size"), (block + 1) * block_size)
    in_mix = (
        F.col("slot").isNotNull()
        if budget is None
        else F.col("slot") * block_size < budget
    )
    parts_df = _add_cumulative_offsets(sizes_df).withColumn(
        "block", F.explode(spanned_blocks)
    )
    return parts_df.join(slots_df, ["origin", "block"], "left").select(
        "identity",
        (start - offset).alias("start"),
        (end - start).alias("length"),
        "target_weight",
        "block",
        "release",
        "deadline",
        "slot",
        (F.col("slot") * block_size + start % block_size).alias("position"),
        in_mix.eqNullSafe(True).alias("in_mix"),
    )


def _group_sources_into_streams(
    sources_df: DataFrame, weights: Weights | None
) -> tuple[DataFrame, list[Stream]]:
    """Return each weighted source's ``member`` index and ``target_weight``, and the streams in member order."""
    spark = sources_df.sparkSession
    if weights is None:
        sources_df, level_weights = sources_df.withColumn("level", F.lit(0)), None
    else:
        exact_weights = {
            name: Fraction(str(weight))
            for name, weight in weights.items()
            if weight > 0
        }
        common_denominator = math.lcm(
            *[weight.denominator for weight in exact_weights.values()]
        )
        level_weights = [
            int(weight * common_denominator) for weight in exact_weights.values()
        ]
        levels_df = create_small_df(
            spark, enumerate(exact_weights), "level int, source string"
        )
        # Small enough to broadcast: one row per supplied weight.
        sources_df = sources_df.join(
            F.broadcast(levels_df.select("level", F.struct("source").alias("origin"))),
            "origin",
        )

    indexed_df = add_dense_index(
        materialize(sources_df), ["level", "blocks", "origin"], "member"
    )
    groups = sorted(indexed_df.groupBy("level", "blocks").count().collect())
    streams = [
        Stream(
            (
                math.isqrt(num_blocks << 32)
                if level_weights is None
                else level_weights[level]
            ),
            num_blocks,
            count,
        )
        for level, num_blocks, count in groups
    ]
    total_weight = sum(stream.weight * stream.members for stream in streams)
    rows = [
        (row.level, row.blocks, stream.weight / total_weight)
        for row, stream in zip(groups, streams)
    ]
    # Small enough to broadcast: one row per stream.
    weights_df = F.broadcast(
        create_small_df(spark, rows, "level int, blocks long, target_weight double")
    )
    return (
        materialize(
            indexed_df.join(weights_df, ["level", "blocks"]).select(
                "member", "origin", "target_weight"
            )
        ),
        streams,
    )


def _add_cumulative_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add ``offset``, the total size of the same source's preceding documents in shuffled order.

    Rows are range-partitioned evenly regardless of source size. Only a partition's first source can have rows in
    earlier partitions.
    """
    range_cols = ["origin", "identity.draw"]
    partitioned_df = materialize(
        sizes_df.repartitionByRange(*range_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("slice")
    ) - F.col("size")
    offsets_df = (
        partitioned_df.groupBy("origin", "slice")
        .agg(*sum_columns("size"))
        .select("origin", "slice", partition_offset.alias("earlier"))
    )
    # Small enough to broadcast: at most one row per shuffle partition.
    nonzero_offsets_df = F.broadcast(offsets_df.where(F.col("earlier") > 0))
    partition_window = Window.partitionBy("origin", "slice").orderBy("identity", "size")
    local_offset = F.sum("size").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    return partitioned_df.join(
        nonzero_offsets_df, ["origin", "slice"], "left"
    ).withColumn("offset", null_to_zero("earlier") + local_offset)
