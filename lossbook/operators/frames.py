"""General helpers for combining and reshaping DataFrames."""

import functools
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_CONCURRENT_ACTIONS = 4


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow, so Spark knows its size and launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in input order. If an action fails, waits for the others before raising.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. The output keeps the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fill_periods(
    sparse_df: DataFrame, keys: Sequence[str], last: Column, first: Column | None = None
) -> DataFrame:
    """Zero-fill missing periods in totals grouped by ``keys`` and ``period``.

    Each group runs from ``first``, by default its own earliest period, through ``last``. The input is
    already aggregated, so each window partition has at most one row per period.
    """
    period = F.col("period")
    window = Window.partitionBy(*keys).orderBy(period)
    start = (
        period
        if first is None
        else F.when(F.lag(period).over(window).isNull(), first).otherwise(period)
    )
    spans = sparse_df.withColumns(
        {"_start": start, "_stop": F.coalesce(F.lead(period).over(window) - 1, last)}
    )
    dense_df = spans.withColumn("_period", F.explode(F.sequence("_start", "_stop")))
    amount_cols = [name for name in sparse_df.columns if name not in (*keys, "period")]
    return dense_df.select(
        *keys,
        F.col("_period").alias("period"),
        *[
            F.when(F.col("_period") == period, F.col(name)).otherwise(0).alias(name)
            for name in amount_cols
        ],
    )
