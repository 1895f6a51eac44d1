"""Claim ledger jobs: loss run roll-forward, status history and loss development."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import LOSS_RUN_EXTRACTED_AT, VALUATION_DATE
from lossbook.book import Book
from lossbook.functions.dates import instant
from lossbook.job import job
from lossbook.operators import activity, development, ledger
from lossbook.operators.claims import AMOUNT_COLUMNS
from lossbook.sources.inputs import read_input
from lossbook.sources.snapshots import Snapshots
from lossbook.sources.workspace import get_job_dir, store


@job
def roll_forward_loss_run(
    spark: SparkSession,
    data_dir: str,
    *,
    extracted_at: datetime = LOSS_RUN_EXTRACTED_AT,
    output_dir: str | None = None
) -> DataFrame:
    """Update the loss run with the claim movements booked since it was extracted.

    The merged ``loss_run`` and its ``ledger_position`` are published in one snapshot. Every run starts
    from the extract rather than the previous output, so the job is idempotent and still picks up
    late-arriving movements.
    """
    new_movements_df = ledger.booked_since(
        read_input(spark, data_dir, "claim_movements"), extracted_at
    )
    snapshots = Snapshots(spark, get_job_dir(spark, output_dir, "rolled_loss_run"))
    snapshots.publish(
        {
            "loss_run": ledger.apply_movements(
                read_input(spark, data_dir, "claims"), new_movements_df
            ),
            "ledger_position": ledger.ledger_position(new_movements_df).withColumn(
                "applied_from", instant(extracted_at)
            ),
        }
    )
    return snapshots.read("loss_run").select(
        "claim_id", "policy_id", "claim_status", *AMOUNT_COLUMNS, "outcome"
    )


@job
def loss_run_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Rebuild each claim's end-of-day status and amounts on ``as_of`` from the ledger, for audits and period closes."""
    movements_df = read_input(spark, data_dir, "claim_movements")
    return ledger.claim_balances(
        ledger.booked_before(movements_df, as_of + timedelta(days=1))
    )


@job
def claim_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each claim's effective-dated status history, for point-in-time queries of open claims."""
    history_df = ledger.status_history(read_input(spark, data_dir, "claim_movements"))
    return store(history_df, get_job_dir(spark, output_dir, "status_history"), "spells")


@job
def reserve_development(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Split this year's change in incurred loss between new claims and revised estimates."""
    book = Book.open(spark, data_dir, valuation_date)
    return development.reserve_development(
        book.claims(), book.raw("claim_movements"), valuation_date
    )


@job
def loss_ratio_development(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Track each underwriting year's loss ratio by quarter, to separate real changes from timing effects."""
    book = Book.open(spark, data_dir, valuation_date)
    return development.loss_ratio_development(
        book.policies(), book.raw("claim_movements"), valuation_date
    )


@job
def loss_triangle(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Build a loss triangle of reported claims and their amounts by development quarter."""
    book = Book.open(spark, data_dir, valuation_date)
    return development.loss_triangle(
        book.claims(), book.raw("claim_movements"), valuation_date
    )


@job
def chain_ladder_ibnr(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate each loss year's ultimate loss and IBNR reserve using the chain-ladder method."""
    book = Book.open(spark, data_dir, valuation_date)
    return development.chain_ladder(
        book.claims(), book.raw("claim_movements"), valuation_date
    )


@job
def approx_active_policies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of policies and claims with ledger activity per month, per year and overall.

    The ledger is scanned once to build monthly sketches, which are stored and then merged for longer periods.
    """
    sketches_df = activity.monthly_sketches(
        read_input(spark, data_dir, "claim_movements")
    )
    return activity.estimate_active_counts(
        store(
            sketches_df,
            get_job_dir(spark, output_dir, "ledger_activity"),
            "monthly_sketches",
        )
    )
