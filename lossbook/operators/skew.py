"""Join utilities that mitigate data skew by salting hot keys.

A fleet policy or a group customer can account for a third of a table. Aggregations handle this with
map-side partial aggregation, but a join would shuffle all of that key's rows to one task.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config: keys with fewer rows than this threshold are not worth salting.
HOT_KEY_ROWS_SETTING = "spark.lossbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_PROBES_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 16

_probing_enabled = ContextVar("probing", default=True)


@contextmanager
def without_probing() -> Iterator[None]:
    """Disable hot key sampling jobs while building plans that may never run. Skew is left to Spark's skew join."""
    token = _probing_enabled.set(False)
    try:
        yield
    finally:
        _probing_enabled.reset(token)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, including null keys. A collision only causes an infrequent key to be treated as hot."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> dict[int, int]:
    """Return the salt count for each key that would fill over half a partition (by default, a shuffle partition).

    Keys are identified by :func:`key_hash`, most frequent first. Row counts are estimated from a small sample
    of the key columns. The estimate only affects how work is distributed, never the query result.
    """
    if not _probing_enabled.get():
        return {}
    conf = df.sparkSession.conf
    num_partitions = num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _PROBES_PER_HOT_KEY / min_rows)
    sample_df = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .select(key_hash(keys).alias("key"))
    )
    frequent_keys = (
        sample_df.rollup("key").count().where(F.col("count") >= min_rows * fraction)
    )
    # Fewer than 2 * num_partitions keys can each exceed half a partition. The first row is the rollup total.
    key_counts = dict(
        frequent_keys.orderBy(F.desc("count")).take(2 * num_partitions + 1)
    )
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(_SALTS_PER_PARTITION * row_count / rows_per_partition)
        for key, row_count in key_counts.items()
        if row_count > rows_per_partition / 2
    }


def salt_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salt values for each row's key, or 1 if the key is not hot."""
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(list(hot_keys.values()))
    )
    return F.when(
        key_hash(keys).isin(*hot_keys), salts_by_key[key_hash(keys)]
    ).otherwise(1)


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key, salting hot keys.

    If either side is small, this is a plain join, and Spark broadcasts based on its own size estimate.
    Otherwise a short sampling job runs eagerly to detect hot keys. Their fact rows are salted, and only
    their dimension rows are replicated for each salt value. The salt is hash-based, so it is
    deterministic across task retries.

    Args:
        spread_by: The fact column hashed to derive the salt. It should vary within a key, such as a row id.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        probe: A DataFrame to sample instead of ``facts``, with the same key distribution but cheaper to compute.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    probe = facts if probe is None else probe
    hot_keys = (
        {}
        if is_broadcastable(probe) or is_broadcastable(dimension)
        else find_hot_keys(probe, join_keys)
    )
    if hot_keys:
        num_salts = salt_count(join_keys, hot_keys)
        salted_facts = facts.withColumn("_piece", F.pmod(F.hash(spread_by), num_salts))
        replicated_dimension = dimension.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined_df = salted_facts.join(
            replicated_dimension, [*join_keys, "_piece"], how
        ).drop("_piece")
    else:
        joined_df = facts.join(dimension, join_keys, how)
    return joined_df.select(
        *facts.columns,
        *[name for name in joined_df.columns if name not in facts.columns],
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Collect and broadcast a narrow aggregate if it has at most ``max_rows`` rows; otherwise return it unchanged.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side of a join
    before the actual size is known.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
