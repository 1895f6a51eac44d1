"""Jobs that process the policy system's change feed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lossbook.job import job
from lossbook.operators import feed
from lossbook.operators.frames import union_all
from lossbook.sources.inputs import input_schema, read_input, require_columns
from lossbook.sources.snapshots import Snapshots
from lossbook.sources.workspace import get_job_dir, materialize

log = logging.getLogger(__name__)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    require_columns(spark, data_dir, "policy_feed")
    return read_input(spark, data_dir, "policy_feed")


@job
def ingest_policy_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cast feed messages to the policy schema, writing valid ones to ``accepted`` and the rest to ``quarantined``.

    Returns the deduplicated messages read back from both tables, with ``problem`` set for invalid ones.
    """
    schema = input_schema("policies")
    snapshots = Snapshots(spark, get_job_dir(spark, output_dir, "typed_policy_feed"))
    typed_df = materialize(
        feed.typed_ingest(
            _read_feed(spark, data_dir).distinct(), schema, feed.REQUIRED_FIELDS
        )
    )
    snapshots.publish(
        {"accepted": feed.accepted(typed_df), "quarantined": feed.quarantined(typed_df)}
    )
    accepted_df = snapshots.read("accepted")
    quarantined_df = snapshots.read("quarantined")
    log.info(
        "Policy feed: %d messages accepted, %d quarantined",
        accepted_df.count(),
        quarantined_df.count(),
    )
    return union_all([accepted_df, quarantined_df]).select(
        "feed_seq", *schema.names, "problem"
    )


@job
def upsert_policies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge new, amended and voided policies from the feed into the policy table.

    The merged ``policies`` and the ``quarantined`` messages are published atomically, so an interrupted
    run leaves the previous snapshot intact.
    """
    typed_df = feed.typed_ingest(_read_feed(spark, data_dir), input_schema("policies"))
    messages_df = feed.validate_for_merge(typed_df)
    snapshots = Snapshots(spark, get_job_dir(spark, output_dir, "merged_policies"))
    snapshots.publish(
        {
            "policies": feed.merge_policies(
                read_input(spark, data_dir, "policies"), feed.accepted(messages_df)
            ),
            "quarantined": feed.quarantined(messages_df)
            .select("original.*", "problem")
            .distinct(),
        }
    )
    output_columns = [
        "policy_id",
        "customer_id",
        "line_of_business",
        "inception_date",
        "written_premium",
        "broker",
    ]
    return snapshots.read("policies").select(*output_columns, "outcome", "feed_seq")
