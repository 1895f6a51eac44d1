"""Parse the policy system's change data capture (CDC) feed and merge it into the policies table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.functions.text import parse_strictly, tidy
from lossbook.functions.values import sum_columns
from lossbook.operators.merging import full_outer_join_changes

# A policy cannot be booked without these fields.
REQUIRED_FIELDS = ("policy_id", "inception_date", "written_premium")

# Message fields included in the latest-versions table.
VERSION_FIELDS = ("customer_id", "line_of_business", "broker", "written_premium")


def typed_ingest(
    raw_df: DataFrame, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Parse the string columns named in ``schema``; other columns pass through.

    A field that cannot be parsed becomes null. ``problem`` names the first field that is unparsable,
    or required and missing, and ``original`` holds the raw row.
    """
    cleaned_df = raw_df.withColumns(
        {
            "original": F.struct(*raw_df.columns),
            **{name: tidy(name) for name in schema.names},
        }
    )
    parsed_df = cleaned_df.withColumns(
        {
            field.name: parse_strictly(F.col(field.name), field.dataType)
            for field in schema
        }
    )

    def flag_invalid_field(name: str) -> Column:
        expects_value = (
            F.lit(True)
            if name in required
            else tidy(F.col("original")[name]).isNotNull()
        )
        return F.when(F.col(name).isNull() & expects_value, name)

    return parsed_df.withColumn(
        "problem", F.coalesce(*map(flag_invalid_field, schema.names))
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed_df.where(F.col("problem").isNull()).drop("original", "problem")


def quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with both their parsed and raw values."""
    return parsed_df.where(F.col("problem").isNotNull())


def _is_void() -> Column:
    return tidy("change_kind").eqNullSafe("void")


def validate_for_merge(parsed_df: DataFrame) -> DataFrame:
    """Recompute ``problem`` for a merge: check only required fields, and only the policy id for a void."""
    key, *value_cols = REQUIRED_FIELDS
    first_missing_col = F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in value_cols]
    )
    return parsed_df.withColumn(
        "problem", F.when(F.col(key).isNull(), key).when(~_is_void(), first_missing_col)
    )


def _latest(columns: Collection[str]) -> Column:
    """Return a struct of a policy's latest change. Partial aggregation reduces hot keys before the shuffle."""
    return F.max_by(F.struct(*columns), F.struct("changed_at", "feed_seq")).alias(
        "latest"
    )


def get_latest_changes(messages: DataFrame) -> DataFrame:
    """Return the latest parsed message for each policy, with a ``voided`` flag."""
    flagged = messages.withColumn("voided", _is_void())
    return flagged.groupBy("policy_id").agg(_latest(flagged.columns)).select("latest.*")


def merge_policies(policies: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply each policy's latest parsed message: a void deletes the policy, anything else upserts it.

    ``outcome`` and ``feed_seq`` record the change applied to each policy. The merge is idempotent:
    replaying the same messages leaves the policy data unchanged.
    """
    value_cols = [
        name
        for name in policies.columns
        if name not in ("policy_id", "outcome", "feed_seq")
    ]
    flagged = messages.withColumn("voided", _is_void())
    latest_changes = flagged.groupBy("policy_id").agg(
        _latest([*value_cols, "feed_seq", "voided"])
    )
    joined = full_outer_join_changes(policies, latest_changes, "policy_id")
    latest = F.col("latest")
    is_unchanged = latest.isNull()
    return joined.where(is_unchanged | ~latest.voided).select(
        "policy_id",
        *[
            F.when(is_unchanged, F.col(name)).otherwise(latest[name]).alias(name)
            for name in value_cols
        ],
        F.when(is_unchanged, "kept")
        .when(F.col("stored"), "updated")
        .otherwise("inserted")
        .alias("outcome"),
        latest.feed_seq.alias("feed_seq"),
    )


def to_policy_versions(messages: DataFrame) -> DataFrame:
    """Convert each raw message to a policy version, dropping messages without a policy id."""
    versions = messages.select(
        tidy("policy_id").alias("policy_id"),
        "feed_seq",
        "changed_at",
        *[tidy(name).alias(name) for name in VERSION_FIELDS],
        _is_void().alias("voided"),
        F.lit(1).cast("long").alias("version_count"),
    )
    return versions.where(F.col("policy_id").isNotNull())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each policy's latest version and version count. Results can be unioned and re-aggregated."""
    latest = _latest(["feed_seq", "changed_at", *VERSION_FIELDS, "voided"])
    aggregated = versions.groupBy("policy_id").agg(
        latest, *sum_columns("version_count")
    )
    return aggregated.select("policy_id", "latest.*", "version_count")
