"""Exactly-once stream ingestion into live tables, tolerating late and duplicate rows.

There is no watermark, because late data must not be dropped, and no unbounded deduplication state on the
executors. Each micro-batch is deduplicated against the stored ids and committed atomically with its
batch id, so replaying a batch after a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.frames import create_small_df
from lossbook.sources.files import exists, join_path
from lossbook.sources.workspace import materialize, reusing_scratch
from lossbook.streaming.tables import LiveTables

# Maximum files per micro-batch, so that a large backlog is processed in separately committed batches.
FILES_PER_BATCH = 2_000


class SettingsChangedError(ValueError):
    """A stream was resumed with settings that differ from those used to build its tables."""


def follow(
    stream_df: DataFrame,
    id_column: str,
    update: Callable[[LiveTables, DataFrame], None],
    job_dir: str,
    every: str | None = None,
    settings: Mapping[str, object] | None = None,
    opening: Callable[[LiveTables], None] | None = None,
) -> LiveTables:
    """Call ``update`` with each deduplicated micro-batch, resuming from the checkpoint in ``job_dir``.

    Args:
        id_column: Deduplication key. Rows with the same id are assumed to be identical.
        every: Processing-time trigger interval, such as ``"1 minute"``. If omitted, process all available
            input and return.
        settings: Other parameters the tables depend on. Resuming with different values raises an error.
        opening: Callback that initializes the tables before the first batch. Committed once, separately.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = join_path(job_dir, "progress")
    if exists(spark, job_dir) and not exists(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new batches would be taken for old ones; use a new folder"
        )
    settings = {name: str(value) for name, value in (settings or {}).items()}
    if (
        stored_settings := LiveTables(spark, job_dir).notes.get("settings", settings)
    ) != settings:
        raise SettingsChangedError(
            f"{job_dir} was built with {stored_settings}, not {settings}; use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = LiveTables(spark, job_dir)
        if tables.version and batch_id <= tables.notes["batch"]:
            return
        if batch_id > tables.notes.get("batch", -1) + 1:
            raise FileNotFoundError(
                f"The tables in {job_dir} lack the batches before {batch_id}; use a new folder"
            )
        if opening and not tables.version:
            opening(tables)
            tables.notes |= {"batch": -1, "settings": settings}
            tables.commit()
        with reusing_scratch(join_path(job_dir, "scratch")):
            deduplicated_df = materialize(
                _deduplicate_batch(batch_df, id_column, tables)
            )
            tables.append("seen", deduplicated_df.select(id_column))
            update(tables, deduplicated_df)
        tables.notes |= {"batch": batch_id, "settings": settings}
        tables.commit()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(**trigger).start().awaitTermination()
    # Process an empty batch so that the tables exist even if no input has arrived yet.
    process_batch(create_small_df(spark, [], stream_df.schema), -1)
    return LiveTables(spark, job_dir)


def _deduplicate_batch(
    batch_df: DataFrame, id_column: str, tables: LiveTables
) -> DataFrame:
    """Drop duplicates within the batch and rows whose ids appeared in earlier batches.

    The lookup is limited to the batch's id range. Ids are stored sorted, so when they increase over time,
    Parquet min/max statistics let the scan skip older data.
    """
    deduplicated_df = batch_df.distinct()
    if "seen" in tables:
        min_id, max_id = batch_df.agg(F.min(id_column), F.max(id_column)).first()
        deduplicated_df = deduplicated_df.join(
            tables.read("seen").where(F.col(id_column).between(min_id, max_id)),
            id_column,
            "left_anti",
        )
    return deduplicated_df.select(*batch_df.columns).sortWithinPartitions(id_column)
