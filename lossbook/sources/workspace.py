"""Storage locations and helpers for scratch tables, job output and error reports.

Unless a job is given another location, it writes under ``spark.checkpoint.dir``. That directory
is shared across the cluster, so results survive executor loss.
"""

import itertools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lossbook.sources.files import join_path, temporary_folder

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The running job's scratch directory. Stored in the session config so that all of the job's threads can see it.
_JOB_SCRATCH = "spark.lossbook.jobScratch"
_reused_scratch: ContextVar[tuple[str, Iterator[int]] | None] = ContextVar(
    "reused_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossbook-"))
    return sc.getCheckpointDir()


def get_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's directory under ``output_dir``, or a unique one under the checkpoint directory if unset."""
    if output_dir is not None:
        return join_path(output_dir, job_name)
    return join_path(
        get_checkpoint_dir(spark), "lossbook", f"{job_name}-{uuid.uuid4().hex}"
    )


def store(rows: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    path = join_path(folder, name)
    rows.write.mode("overwrite").options(**options).parquet(path)
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table on shared storage and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the join planner accurate size statistics.
    """
    spark = rows.sparkSession
    # Have Spark delete shuffle files when the query ends. Otherwise they accumulate until garbage collection.
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        if scratch_context := _reused_scratch.get():
            scratch_dir, counter = scratch_context
            return store(rows, scratch_dir, str(next(counter)), **options)
        return store(rows, _get_scratch_dir(spark), uuid.uuid4().hex, **options)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    with temporary_folder(spark, _get_scratch_dir(spark)) as temp_dir:
        with reusing_scratch(temp_dir):
            df = build_df()
        return materialize(df)


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """Give a job a new scratch directory that is deleted on exit. Results must be saved within the block."""
    previous_dir = spark.conf.get(_JOB_SCRATCH, "")
    with temporary_folder(spark, _get_scratch_dir(spark)) as temp_dir:
        spark.conf.set(_JOB_SCRATCH, temp_dir)
        try:
            yield
        finally:
            spark.conf.set(_JOB_SCRATCH, previous_dir)


def _get_scratch_dir(spark: SparkSession) -> str:
    return spark.conf.get(_JOB_SCRATCH, None) or join_path(
        get_checkpoint_dir(spark), "lossbook", "scratch"
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Use at least ``partitions`` shuffle partitions within the block. AQE coalesces any small ones."""
    with setting(
        spark,
        _SHUFFLE_PARTITIONS,
        str(max(partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))),
    ):
        yield


@contextmanager
def reusing_scratch(folder: str) -> Iterator[None]:
    """Number scratch tables from 0 under ``folder``, so that each run overwrites the previous run's tables."""
    token = _reused_scratch.set((folder, itertools.count()))
    try:
        yield
    finally:
        _reused_scratch.reset(token)


def report_errors(rows: DataFrame, folder: str, name: str) -> int:
    """Write invalid rows to ``<folder>/errors/<name>`` and return the row count, logging it if nonzero."""
    errors_dir = join_path(folder, "errors")
    count = store(rows, errors_dir, name).count()
    if count:
        log.error("%s: %d rows, listed in %s", name, count, join_path(errors_dir, name))
    return count
