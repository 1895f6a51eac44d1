"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.llm.arrays import batch_bounds, run_bounds
from lossbook.sources.files import join_path, write_bytes
from lossbook.sources.workspace import get_checkpoint_dir

# Target bytes of text that a task processes at once. A single text larger than this is not split.
SLICE_BYTES = 4 << 20

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors through the checkpoint directory."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was submitted as a --py-files archive and executors already have it.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = join_path(
        get_checkpoint_dir(spark), "lossbook", f"code-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)


def select_corpus_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in itertools.pairwise(batch_bounds(sizes, slice_bytes)):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to each slice of rows. The ``text`` column must not contain nulls."""
    return map_batches(
        df, lambda batches: map(func, text_slices(batches, slice_bytes)), schema
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from slices of ``text``, replacing existing columns with the same names.

    Only ``text`` is sent to the Python worker. The other columns stay in the JVM.
    """
    ship_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        slices = text_slices(
            [pa.record_batch({"text": texts.fill_null("")})], slice_bytes
        )
        return pa.concat_batches(
            [_to_record_batch(func(batch["text"]), arrow_schema) for batch in slices]
        ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it twice.
    udf_result = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()(
        F.col("text").cast("string")
    )
    temp_col = unique_column_name(docs, "added")
    return (
        docs.withColumn(temp_col, udf_result)
        .withColumns({name: F.col(temp_col)[name] for name in spark_schema.names})
        .drop(temp_col)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str | StructType,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to batches of complete groups, passing it the sorted rows and the group bounds.

    Unlike ``applyInArrow``, this has no per-group overhead. Keys must be non-null integers, and the caller
    must ensure that every group is small.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending = []
        for batch in filter(len, batches):
            buffered = pa.concat_batches([*pending, batch])
            bounds = run_bounds(*[buffered[key].to_numpy() for key in keys])[:-1]
            if len(bounds) > 1:
                yield from func(buffered.slice(0, bounds[-1]), bounds)
            pending = [buffered.slice(bounds[-1])]
        for buffered in pending:
            yield from func(buffered, np.array([0, len(buffered)]))

    return map_batches(sorted_df, process_partition, schema)
