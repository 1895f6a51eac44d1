"""Streaming jobs over the claim ledger.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import LARGE_LOSS_THRESHOLD, VALUATION_DATE
from lossbook.book import Book
from lossbook.functions.dates import utc_date
from lossbook.functions.money import ratio
from lossbook.functions.values import sum_columns, totals
from lossbook.job import job
from lossbook.operators import ledger
from lossbook.operators.frames import union_all
from lossbook.operators.skew import skew_join
from lossbook.sources.files import path_fingerprint
from lossbook.sources.inputs import input_path, read_input, stream_input
from lossbook.sources.workspace import get_job_dir, materialize
from lossbook.streaming.intake import FILES_PER_BATCH, follow
from lossbook.streaming.tables import LiveTables


def _policy_table_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the policy table's files for change detection."""
    _, modified_at, file_count, size_bytes = path_fingerprint(
        spark, input_path(data_dir, "policies")
    )
    return f"{file_count} files of {size_bytes} bytes, changed at {modified_at}"


def _lookup_policies(
    tables: LiveTables, policies: DataFrame, fingerprint: str, keys_df: DataFrame
) -> DataFrame:
    """Return the rows of ``policies`` that match ``keys_df``, or a superset of them.

    The first batch reads the full source table. Later batches use key lookups on a bucketed copy, written once.
    """
    if not tables.version:
        return policies
    if tables.notes.get("policies") != fingerprint:
        tables.replace("policies", policies, key="policy_id")
        tables.notes["policies"] = fingerprint
    return tables.matching("policies", keys_df)


@job
def stream_movement_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each ledger booking exactly once, quarantining those without a known policy.

    Returns monthly control totals, read back from the ``accepted`` and ``quarantined`` tables.
    """
    movements = stream_input(spark, data_dir, "claim_movements", files_per_batch)
    policies = read_input(spark, data_dir, "policies").select("policy_id")
    fingerprint = _policy_table_fingerprint(spark, data_dir)
    reason = F.when(F.col("policy_id").isNull(), "missing_policy_id").when(
        F.col("unknown"), "unknown_policy"
    )

    def ingest_batch(tables: LiveTables, batch_df: DataFrame) -> None:
        # Anti-join only the distinct ids against policies, so the full batch joins just the small set of unknown ids.
        policy_ids = batch_df.select("policy_id").dropna().distinct()
        unknown_ids = materialize(
            policy_ids.join(
                _lookup_policies(tables, policies, fingerprint, policy_ids),
                "policy_id",
                "left_anti",
            )
        )
        flagged_df = skew_join(
            batch_df,
            unknown_ids.withColumn("unknown", F.lit(True)),
            "policy_id",
            spread_by="movement_id",
        )
        classified_df = flagged_df.select(*batch_df.columns, reason.alias("reason"))
        tables.append(
            "accepted", classified_df.where(F.col("reason").isNull()).drop("reason")
        )
        tables.append("quarantined", classified_df.where(F.col("reason").isNotNull()))

    tables = follow(
        movements,
        "movement_id",
        ingest_batch,
        get_job_dir(spark, output_dir, "movement_ingest"),
        every,
    )
    ingested_df = union_all(
        tables.read(name).withColumn("destination", F.lit(name))
        for name in ("accepted", "quarantined")
    )
    by_month = ingested_df.groupBy(
        F.trunc(utc_date("booked_at"), "month").alias("booked_month"), "destination"
    )
    counts = [
        F.count("*").alias("movement_count"),
        F.count_distinct("claim_id").alias("claim_count"),
    ]
    return by_month.agg(*counts, *totals(*ledger.CHANGE_COLUMNS))


@job
def stream_loss_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the booked loss ratio by line of business and underwriting year.

    Premium is valued once, when the table is initialized. Later batches only add their bookings, so resuming
    with a different valuation date or a changed policy table raises an error.
    """
    group_columns = ["line_of_business", "underwriting_year"]
    policies = Book.open(spark, data_dir, valuation_date).policies()
    movements = stream_input(spark, data_dir, "claim_movements", files_per_batch)
    bookings_to_date = ledger.booked_before(
        movements, valuation_date + timedelta(days=1)
    )
    changes = bookings_to_date.select(
        "movement_id", "policy_id", ledger.incurred_change().alias("incurred_loss")
    )
    policy_groups = policies.select("policy_id", *group_columns)
    fingerprint = _policy_table_fingerprint(spark, data_dir)

    def update_loss_ratios(tables: LiveTables, batch_df: DataFrame) -> None:
        policy_totals = batch_df.groupBy("policy_id").agg(
            F.count("*").alias("movement_count"), *sum_columns("incurred_loss")
        )
        enriched_df = policy_totals.join(
            _lookup_policies(tables, policy_groups, fingerprint, policy_totals),
            "policy_id",
        )
        combined_df = union_all(
            [tables.read() if tables.version else policies, enriched_df]
        )
        group_totals = combined_df.groupBy(*group_columns).agg(
            *sum_columns("earned_premium"), *totals("movement_count", "incurred_loss")
        )
        tables.replace(
            "table",
            group_totals.withColumn(
                "loss_ratio", ratio("incurred_loss", "earned_premium")
            ),
        )

    job_dir = get_job_dir(spark, output_dir, "booked_loss_ratio")
    settings = {"valuation_date": valuation_date, "policies": fingerprint}
    return follow(
        changes, "movement_id", update_loss_ratios, job_dir, every, settings
    ).read()


@job
def stream_large_loss_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = LARGE_LOSS_THRESHOLD,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain one alert per claim whose running incurred loss has reached the large-loss threshold.

    Each claim is updated from its stored running total. Its history is reprocessed only for an out-of-order
    booking, which can change or retract an alert. Resuming with a different threshold raises an error.
    """
    movements = stream_input(spark, data_dir, "claim_movements", files_per_batch)
    bookings = movements.select(
        "movement_id",
        "claim_id",
        "policy_id",
        "booked_at",
        "paid_change",
        "reserve_change",
    )

    def update_alerts(tables: LiveTables, batch_df: DataFrame) -> None:
        claim_bookings = batch_df
        previously_alerted = None
        if tables.version:
            earliest_bookings = batch_df.groupBy("claim_id").agg(
                F.min(F.struct(*ledger.BOOKING_ORDER)).alias("earliest")
            )
            existing_claims = materialize(
                tables.matching("claims", earliest_bookings).join(
                    earliest_bookings, "claim_id"
                )
            )
            is_in_order = F.col("earliest") > F.col("last")
            history_df = tables.matching(
                "history", existing_claims.where(~is_in_order), spread_by="movement_id"
            )
            claim_bookings = materialize(
                union_all(
                    [
                        batch_df,
                        history_df,
                        ledger.compact_history(existing_claims.where(is_in_order)),
                    ]
                )
            )
            previously_alerted = existing_claims.where(F.col("alert").isNotNull())

        alerts = materialize(ledger.large_loss_alerts(claim_bookings, threshold))
        retracted_alerts = (
            None
            if previously_alerted is None
            else previously_alerted.join(alerts, "claim_id", "left_anti")
        )
        tables.upsert("table", alerts, "claim_id", retracted_alerts)
        alert_structs = alerts.select(
            "claim_id", F.struct(*alerts.drop("claim_id").columns).alias("alert")
        )
        tables.upsert(
            "claims",
            ledger.running_totals(claim_bookings).join(
                alert_structs, "claim_id", "left"
            ),
            "claim_id",
        )
        tables.append("history", batch_df, key="claim_id")

    job_dir = get_job_dir(spark, output_dir, "large_loss_alerts")
    return follow(
        bookings, "movement_id", update_alerts, job_dir, every, {"threshold": threshold}
    ).read()


@job
def stream_ledger_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count late-arriving bookings per day, updating past days as late data arrives."""
    movements = stream_input(spark, data_dir, "claim_movements", files_per_batch)
    bookings = movements.select(
        "movement_id", "booked_at", "received_at", "paid_change", "reserve_change"
    )

    def update_freshness(tables: LiveTables, batch_df: DataFrame) -> None:
        arrival_metrics = ledger.to_arrival_metrics(batch_df)
        combined_df = (
            tables.read().unionByName(arrival_metrics)
            if tables.version
            else arrival_metrics
        )
        tables.replace("table", ledger.daily_freshness(combined_df))

    job_dir = get_job_dir(spark, output_dir, "ledger_freshness")
    return follow(bookings, "movement_id", update_freshness, job_dir, every).read()
