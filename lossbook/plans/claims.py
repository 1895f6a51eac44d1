"""Reports and extracts from the loss run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book, read_table
from lossbook.functions.values import total, totals
from lossbook.job import job
from lossbook.language.vocabulary import look_up_phrases, value_entries
from lossbook.operators import claims, duplicates, losses
from lossbook.operators.audit import audit_sample
from lossbook.sources.csv_files import write_csv
from lossbook.sources.inputs import read_input
from lossbook.sources.workspace import get_job_dir

NO_BROKER = "(none)"


@job
def loss_run(
    spark: SparkSession,
    data_dir: str,
    *,
    where: str = "claim_status = 'Open'",
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """List claims matching a SQL predicate (open claims by default), with region, dates and amounts."""
    return claims.loss_run(
        Book.open(spark, data_dir, valuation_date).claims(regional=True), where
    )


@job
def loss_run_for_region(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "UK",
    valuation_date: date = VALUATION_DATE,
    questions_dir: str | None = None,
) -> DataFrame:
    """List claims for a region name or synonym. The result is empty if the region is not in the vocabulary.

    Use ``questions_dir`` to locate the vocabulary when ``data_dir`` lacks one, as with a published book.
    """
    book = Book.open(spark, data_dir, valuation_date)
    vocabulary = read_input(spark, questions_dir or data_dir, "vocabulary")
    regions = value_entries(vocabulary).where(F.col("field_name") == "region")
    _, canonical_name = look_up_phrases(regions, [region]).get(region, (None, None))
    return claims.loss_run(
        book.claims(regional=True), F.col("region") == F.lit(canonical_name)
    )


@job
def export_broker_loss_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export open claims as CSV partitioned by broker, and return totals computed from the written files."""
    book = Book.open(spark, data_dir, valuation_date)
    open_claims = claims.apply_valuation_cutoff(
        book.raw("claims"), valuation_date
    ).where(F.col("claim_status") == "Open")
    joined_df = claims.attach_policy_terms(
        open_claims, book.raw("policies"), ["broker"], how="left"
    )
    export_df = joined_df.withColumn(
        "broker", F.when(F.col("broker") != "", F.col("broker")).otherwise(NO_BROKER)
    )

    job_dir = get_job_dir(spark, output_dir, "broker_loss_runs")
    csv_df = write_csv(
        export_df, job_dir, "open_claims", filed_by=["broker", "claim_id"]
    )
    note_chars = total(F.length("loss_note")).alias("note_chars")
    return csv_df.groupBy("broker").agg(
        F.count("*").alias("claim_count"), *totals(*claims.AMOUNT_COLUMNS), note_chars
    )


@job
def claims_per_policy(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate claims by their recorded policy id, including ids that match no policy."""
    return claims.aggregate_claims_by_policy(
        Book.open(spark, data_dir, valuation_date).claims()
    )


@job
def severity_by_cause(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Report average claim severity by cause of loss, with the underlying claim counts."""
    view = Book.open(spark, data_dir, valuation_date).claims_view()
    return view.query(
        ["Claim Count", "Large Loss Count", "Incurred Loss", "Average Severity"],
        ["Cause of Loss"],
    )


@job
def reserve_recovery_position(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Report paid losses, case reserves and recoveries by loss year and cause of loss."""
    amount_measures = [
        "Incurred Loss",
        "Paid Loss",
        "Case Reserves",
        "Recovery Amount",
        "Net Incurred Loss",
    ]
    view = Book.open(spark, data_dir, valuation_date).claims_view()
    return view.query(
        ["Claim Count", *amount_measures, "Open Reserve Ratio"],
        ["Loss Year", "Cause of Loss"],
    )


@job
def largest_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """List the ``k`` largest claims per line of business and loss year, with their share of the group's losses."""
    return losses.largest_claims(Book.open(spark, data_dir, valuation_date).claims(), k)


@job
def open_claims_ageing(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Report open claims and reserves by handler and age band to identify stale reserves."""
    return losses.open_claims_ageing(
        Book.open(spark, data_dir, valuation_date).claims(), valuation_date
    )


@job
def approx_severity_quantiles(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate median and tail severity quantiles per line and loss year, which the mean does not capture."""
    return losses.severity_quantiles(
        Book.open(spark, data_dir, valuation_date).claims()
    )


@job
def catastrophe_events(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Group weather claims into three-day events per region, to find large losses made of many small claims."""
    book = Book.open(spark, data_dir, valuation_date)
    return losses.catastrophe_events(book.claims(), book.policies(regional=True))


@job
def duplicate_claim_groups(
    spark: SparkSession, data_dir: str, *, max_days: int = 2, max_euros: int = 100
) -> DataFrame:
    """Group likely duplicate claims for the same loss, which would overstate the loss ratio."""
    return duplicates.duplicate_claim_groups(
        read_table(spark, data_dir, "claims"), max_days, max_euros
    )


@job
def claims_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    one_in: int = 50,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Draw a reproducible audit sample: all large losses plus a weighted random sample of the other claims."""
    return audit_sample(
        Book.open(spark, data_dir, valuation_date).claims(), seed, one_in
    )
