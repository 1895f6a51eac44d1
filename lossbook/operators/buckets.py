"""Co-locate each policy and its claims in the same bucket so that they join without a shuffle.

Bucketing alone would reintroduce skew: all claims of a fleet policy would land in one bucket and be read by one
task. Claims of the few hot policies are therefore stored in a separate partition. It is written by all tasks and read
without a bucketed scan, and only its aggregates or its policies, a few rows in either case, are broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import quoted
from lossbook.functions.values import null_to_zero, sum_columns, total
from lossbook.operators.skew import key_hash, find_hot_keys, is_broadcastable, skew_join

BUCKET_KEY, HOT_POLICY = "policy_id", "hot_policy"
# Target in-memory size of a bucket during a sort or join, which is many times its compressed size on disk.
BUCKET_BYTES = 256 << 20

# The largest power of two that Spark accepts by default.
_MAX_BUCKETS = 1 << 16
# In-memory size per value, excluding variable-length data, and overhead per row during a sort.
_VALUE_BYTES, _ROW_BYTES = 8, 32


def bucket_count(*tables: DataFrame) -> int:
    """Return a power-of-two count that limits each bucket, across all tables, to about ``BUCKET_BYTES`` in memory."""
    min_buckets = math.ceil(sum(map(_uncompressed_bytes, tables)) / BUCKET_BYTES)
    return min(1 << max(min_buckets - 1, 1).bit_length(), _MAX_BUCKETS)


def _uncompressed_bytes(rows: DataFrame) -> int:
    variable_bytes = [
        null_to_zero(F.octet_length(quoted(name)))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(_ROW_BYTES + _VALUE_BYTES * len(rows.columns)).cast("long")
    return rows.agg(total(sum(variable_bytes, fixed_bytes))).first()[0]


def flag_hot_policies(
    claims: DataFrame, buckets: int, probe: DataFrame | None = None
) -> DataFrame:
    """Add ``hot_policy``, which is true for the fewer than ``2 * buckets`` policies that fill over half a bucket.

    ``probe`` is an optional, cheaper-to-compute DataFrame with the same policy keys, used to detect hot keys.
    """
    probe = claims if probe is None else probe
    hot_keys = (
        {} if is_broadcastable(probe) else find_hot_keys(probe, [BUCKET_KEY], buckets)
    )
    return claims.withColumn(
        HOT_POLICY, key_hash([BUCKET_KEY]).isin(*hot_keys) if hot_keys else F.lit(False)
    )


def repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition so that each bucket is written as one file by one task, with hot rows spread across all tasks."""
    key = F.col(BUCKET_KEY)
    if HOT_POLICY in rows.columns:
        key = F.when(F.col(HOT_POLICY), F.col("claim_id")).otherwise(key)
    return rows.repartition(buckets, key)


def split_skewed_rows(rows: DataFrame, key: str = BUCKET_KEY) -> list[DataFrame]:
    """Split bucketed claims into regular and hot rows to avoid skew when grouping by ``key``; leave other inputs whole."""
    if key != BUCKET_KEY or HOT_POLICY not in rows.columns:
        return [rows]
    is_hot = F.col(HOT_POLICY).eqNullSafe(True)
    # The value is unchanged, but Spark no longer treats it as the bucket column.
    return [
        rows.where(~is_hot),
        rows.where(is_hot).withColumn(key, F.array_max(F.array(key))),
    ]


def join_parent(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    probe: DataFrame | None = None
) -> DataFrame:
    """Join bucketed claims to their policies by bucket; otherwise use :func:`~lossbook.operators.skew.skew_join`."""
    if key != BUCKET_KEY or HOT_POLICY not in rows.columns:
        return skew_join(rows, parent, key, spread_by=spread_by, how=how, probe=probe)
    is_hot = F.col(HOT_POLICY).eqNullSafe(True)
    # Wrap the key in an array: grouping by the key itself would trigger a bucketed scan of the hot rows.
    hot_ids = (
        rows.where(is_hot)
        .select(F.array(key).alias("key"))
        .distinct()
        .select(F.col("key")[0].alias(key))
    )
    hot_parents = parent.join(F.broadcast(hot_ids), key, "left_semi")
    bucket_joined = rows.where(~is_hot).join(parent, key, how)
    joined = bucket_joined.union(
        rows.where(is_hot).join(F.broadcast(hot_parents), key, how)
    )
    return joined.select(*rows.columns, *parent.drop(key).columns)


def join_totals(
    parent: DataFrame,
    parent_key: str,
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add per-key sums of ``columns`` to ``parent``, or nulls if unmatched. Bucketed claims are not shuffled."""
    parent_key_col = F.col(quoted(parent_key))
    totals_struct = F.struct(*sum_columns(*columns))
    if key != BUCKET_KEY or HOT_POLICY not in rows.columns:
        totals = (
            rows.groupBy(quoted(key))
            .agg(*sum_columns(*columns))
            .withColumnRenamed(key, "_key")
        )
        return parent.join(totals, parent_key_col == F.col("_key"), "left").drop("_key")
    is_hot = F.col(HOT_POLICY).eqNullSafe(True)
    bucketed_totals = (
        rows.where(~is_hot).groupBy(key).agg(totals_struct).toDF("_key", "_totals")
    )
    hot_totals = (
        rows.where(is_hot)
        .groupBy(F.array(key))
        .agg(totals_struct)
        .toDF("_hot_key", "_hot_totals")
    )
    joined = parent.join(bucketed_totals, parent_key_col == F.col("_key"), "left")
    joined = joined.join(
        F.broadcast(hot_totals), parent_key_col == F.col("_hot_key")[0], "left"
    )
    # All claims of a policy have the same hot flag, so at most one of the two joins matches.
    merged_totals = F.coalesce("_totals", "_hot_totals")
    return joined.select(
        *map(quoted, parent.columns),
        *[merged_totals[name].alias(name) for name in columns]
    )
