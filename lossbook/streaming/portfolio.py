"""Incremental maintenance of portfolio measures from the policy feed and the claim ledger.

In addition to the measures, the stream stores one row per claim and one account per policy id. Both are aggregated
using only sum and max, so results are independent of arrival order and batch size. An account holds the policy's latest
terms and claim totals. It exists even if the policy does not, so a late-arriving policy picks up its earlier claims.
Each batch reads only the affected claims and accounts, retracts the old account values from the measures, and adds
the new ones.
"""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import LOSS_RUN_EXTRACTED_AT, NEXT_VALUATION_DATE
from lossbook.book import Book
from lossbook.functions.money import TOTAL
from lossbook.functions.values import total
from lossbook.job import job
from lossbook.operators import feed, ledger
from lossbook.operators.frames import run_concurrently, union_all
from lossbook.operators.metric_view import MetricView, column_name
from lossbook.operators.policies import enrich_policies, value_policies
from lossbook.operators.running_measures import apply_cell_changes, view_from_cells
from lossbook.operators.views import PORTFOLIO
from lossbook.sources.files import path_fingerprint
from lossbook.sources.inputs import input_path, input_schema, stream_input
from lossbook.sources.workspace import get_job_dir, materialize
from lossbook.streaming.intake import FILES_PER_BATCH, follow
from lossbook.streaming.tables import LiveTables

_BOOTSTRAP_TABLES = ("policies", "claims", "insureds", "country_regions")
_LOSS_COLUMNS = ("claim_count", "incurred_loss")
_POLICY_COLUMNS = (
    *map(column_name, PORTFOLIO.dimensions),
    *[name for name in PORTFOLIO.additive if name not in _LOSS_COLUMNS],
)
# Messages and bookings share one change id space. Offset message ids past every possible booking id to avoid collisions.
_FIRST_MESSAGE = Decimal(2**64)


@job
def maintain_portfolio_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = NEXT_VALUATION_DATE,
    extracted_at: datetime = LOSS_RUN_EXTRACTED_AT,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the stored portfolio measures from policy changes and claim bookings.

    Amending a policy moves its premium and claims to its new group; voiding it removes them. Invalid messages are
    written to ``quarantined``. When rerun with the same ``output_dir``, the job resumes from its checkpoint, and raises
    an error if the bootstrap tables or dates have changed.
    """
    messages = stream_input(spark, data_dir, "policy_feed", files_per_batch)
    bookings = ledger.booked_since(
        stream_input(spark, data_dir, "claim_movements", files_per_batch), extracted_at
    )
    changes = union_all(
        [
            messages.select(
                (F.col("feed_seq") + _FIRST_MESSAGE).alias("change_id"),
                F.struct("*").alias("message"),
            ),
            bookings.select(
                F.col("movement_id").alias("change_id"), F.struct("*").alias("booking")
            ),
        ]
    )
    fingerprints = {
        name: path_fingerprint(spark, input_path(data_dir, name))[1:]
        for name in _BOOTSTRAP_TABLES
    }
    settings = {
        "valuation_date": valuation_date,
        "extracted_at": extracted_at,
        **fingerprints,
    }
    updater = _PortfolioUpdater(Book.open(spark, data_dir, valuation_date))
    job_dir = get_job_dir(spark, output_dir, "portfolio")
    follow(
        changes,
        "change_id",
        updater.update,
        job_dir,
        every,
        settings,
        opening=updater.open,
    )
    return load_live_portfolio(spark, job_dir).query(
        list(PORTFOLIO.measures), list(PORTFOLIO.dimensions)
    )


def load_live_portfolio(spark: SparkSession, job_dir: str) -> MetricView:
    """Load the portfolio view as of the last committed batch. It can be queried at any grain."""
    return view_from_cells(PORTFOLIO, LiveTables(spark, job_dir).read("measures"))


@dataclass(frozen=True)
class _PortfolioUpdater:
    book: Book

    def open(self, tables: LiveTables) -> None:
        """Bootstrap the tables from the initial book snapshot, which is not read again."""
        book = self.book
        claims_extract = self.book.raw("claims")
        # The extract's policy assignment overrides the ledger's. Losses after the valuation date get no policy.
        assigned_policy_id = F.when(
            F.col("loss_date") <= book.valuation_date, F.col("policy_id")
        )
        assignment = _policy_assignment(
            True,
            F.lit(None).cast("timestamp"),
            F.lit(None).cast("long"),
            assigned_policy_id,
        )
        claims = claims_extract.select(
            "claim_id", assignment, F.col("incurred_loss").cast(TOTAL)
        )
        null_change_columns = {
            "changed_at": F.lit(None).cast("timestamp"),
            "feed_seq": F.lit(None).cast("long"),
        }
        policies = book.policies(regional=True).withColumns(
            {**null_change_columns, "voided": F.lit(False)}
        )
        customers = book.customers().select("customer_id", "country", "region")
        run_concurrently(
            lambda: tables.replace(
                "measures",
                apply_cell_changes(PORTFOLIO, book.portfolio_view(regional=True).rows),
            ),
            lambda: tables.replace("customers", customers, "customer_id"),
            lambda: tables.upsert("claims", claims, "claim_id"),
            lambda: tables.upsert(
                "accounts",
                _merge_accounts(_policy_versions(policies), _signed_losses(claims, 1)),
                "policy_id",
            ),
        )

    def update(self, tables: LiveTables, batch_df: DataFrame) -> None:
        """Apply one batch of new messages and bookings."""
        messages, bookings = (
            batch_df.dropna(subset=kind).select(f"{kind}.*")
            for kind in ("message", "booking")
        )
        validated_messages = feed.validate_for_merge(
            feed.typed_ingest(messages, input_schema("policies"))
        )
        latest_changes = materialize(
            feed.get_latest_changes(feed.accepted(validated_messages))
        )
        customers = tables.matching(
            "customers", latest_changes.select("customer_id").distinct()
        )
        amended_policies = enrich_policies(
            value_policies(latest_changes, self.book.valuation_date), customers
        )

        assignment = F.when(
            F.col("policy_id").isNotNull(),
            _policy_assignment(
                False, *map(F.col, (*ledger.BOOKING_ORDER, "policy_id"))
            ),
        )
        movements = bookings.select(
            "claim_id",
            assignment.alias("owner"),
            ledger.incurred_change().alias("incurred_loss"),
        )
        claim_deltas = materialize(_merge_claims(movements))
        old_claims = materialize(tables.matching("claims", claim_deltas))
        new_claims = materialize(_merge_claims(old_claims, claim_deltas))

        account_deltas = materialize(
            _merge_accounts(
                _policy_versions(amended_policies),
                _signed_losses(new_claims, 1),
                _signed_losses(old_claims, -1),
            )
        )
        old_accounts = materialize(tables.matching("accounts", account_deltas))
        new_accounts = materialize(_merge_accounts(old_accounts, account_deltas))
        cells = apply_cell_changes(
            PORTFOLIO,
            _to_portfolio_rows(new_accounts),
            _to_portfolio_rows(old_accounts),
            tables.read("measures"),
        )
        run_concurrently(
            lambda: tables.replace("measures", cells),
            lambda: tables.upsert("claims", new_claims, "claim_id"),
            lambda: tables.upsert("accounts", new_accounts, "policy_id"),
            lambda: tables.append(
                "quarantined",
                feed.quarantined(validated_messages).select("original.*", "problem"),
            ),
        )


def _policy_assignment(
    from_extract: bool, booked_at: Column, movement_id: Column, policy_id: Column
) -> Column:
    """Build a claim's policy assignment struct, ordered so that ``max`` prefers the extract, then the latest booking."""
    sort_columns = [
        F.lit(from_extract).alias("extracted"),
        booked_at.alias("booked_at"),
        movement_id.alias("movement_id"),
    ]
    return F.struct(*sort_columns, policy_id.alias("policy_id")).alias("owner")


def _merge_claims(*dfs: DataFrame) -> DataFrame:
    total_incurred = total("incurred_loss").cast(TOTAL).alias("incurred_loss")
    return (
        union_all(dfs)
        .groupBy("claim_id")
        .agg(F.max("owner").alias("owner"), total_incurred)
    )


def _signed_losses(claims: DataFrame, sign: int) -> DataFrame:
    signed_df = claims.select(
        "owner.policy_id", F.lit(sign), sign * F.col("incurred_loss")
    ).toDF("policy_id", *_LOSS_COLUMNS)
    return signed_df.dropna(subset="policy_id")


def _policy_versions(policies: DataFrame) -> DataFrame:
    policies_with_count = policies.withColumn("policy_count", F.lit(1))
    return policies_with_count.select(
        "policy_id",
        F.struct("changed_at", "feed_seq", "voided", *_POLICY_COLUMNS).alias("latest"),
    )


def _merge_accounts(*dfs: DataFrame) -> DataFrame:
    loss_totals = total("claim_count"), total("incurred_loss").cast(TOTAL)
    return (
        union_all(dfs)
        .groupBy("policy_id")
        .agg(F.max("latest"), *loss_totals)
        .toDF("policy_id", "latest", *_LOSS_COLUMNS)
    )


def _to_portfolio_rows(accounts: DataFrame) -> DataFrame:
    """Convert accounts with an existing, non-voided policy to source rows for the portfolio view."""
    return accounts.where(~F.col("latest.voided")).select("latest.*", *_LOSS_COLUMNS)
