"""Streaming job over the policy system's change feed."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.job import job
from lossbook.operators.feed import to_policy_versions, get_latest_versions
from lossbook.sources.inputs import stream_input
from lossbook.sources.workspace import get_job_dir
from lossbook.streaming.intake import FILES_PER_BATCH, follow
from lossbook.streaming.tables import LiveTables


@job
def stream_policy_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest version of each changed policy, handling out-of-order messages.

    A voided policy is retained as a tombstone, so that an older, late-arriving message cannot restore it. When
    rerun with the same ``output_dir``, the job resumes from its checkpoint.
    """
    versions = to_policy_versions(
        stream_input(spark, data_dir, "policy_feed", files_per_batch)
    )

    def upsert_batch(tables: LiveTables, batch_df: DataFrame) -> None:
        if tables.version:
            batch_df = batch_df.unionByName(
                tables.matching("table", batch_df.select("policy_id").distinct())
            )
        tables.upsert("table", get_latest_versions(batch_df), "policy_id")

    return follow(
        versions,
        "feed_seq",
        upsert_batch,
        get_job_dir(spark, output_dir, "policy_versions"),
        every,
    ).read()
