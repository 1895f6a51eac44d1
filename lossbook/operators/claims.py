"""Claim transformations, from loss notices to the valued loss run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.basis import LARGE_LOSS_THRESHOLD, RECOVERABLE_CAUSES, SEASONAL_FACTORS
from lossbook.functions.dates import days_until
from lossbook.functions.text import business_key
from lossbook.functions.values import clamp, null_to_zero, sum_columns
from lossbook.operators.buckets import join_parent
from lossbook.operators.ordered import add_dense_index

AMOUNT_COLUMNS = ("paid_loss", "case_reserve", "incurred_loss", "recovery_amount")

LOSS_RUN_COLUMNS = (
    "claim_id",
    "policy_id",
    "region",
    "country",
    "line_of_business",
    "loss_date",
    "report_date",
    "cause_of_loss",
    "claim_status",
    *AMOUNT_COLUMNS,
)

_REGISTER_COLUMNS = (
    "policy_id",
    "line_of_business",
    "loss_date",
    "report_date",
    "claim_handler",
)


def attach_policy_terms(
    df: DataFrame,
    policies: DataFrame,
    term_columns: Sequence[str],
    *,
    row_id: str = "claim_id",
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join the given policy columns onto each row, replacing any existing columns with the same names."""
    policy_terms = policies.select("policy_id", *term_columns)
    return join_parent(
        df.drop(*term_columns),
        policy_terms,
        "policy_id",
        spread_by=row_id,
        how=how,
        probe=probe,
    )


def enrich_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the policy's customer, country and region. Orphan claims are kept, with nulls in these columns."""
    return attach_policy_terms(
        claims, policies, ["customer_id", "country", "region"], how="left"
    )


def add_claim_dates(notices: DataFrame) -> DataFrame:
    """Derive ``loss_date`` from policy inception, and ``report_date`` from the lag in whole, non-negative days."""
    lag = F.col("report_lag_days").cast("int")
    dated = notices.withColumn(
        "loss_date", F.date_add("inception_date", "loss_offset_days")
    )
    return dated.withColumn(
        "report_date", F.date_add("loss_date", F.when(lag < 0, 0).otherwise(lag))
    )


def apply_valuation_cutoff(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Keep losses that occurred on or before the valuation date, even if they were reported after it."""
    return claims.where(F.col("loss_date") <= valuation_date)


def assign_claim_ids(claims: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign gapless claim IDs starting at ``CLM-3000000``. ``order_by`` must be a unique key."""
    indexed = add_dense_index(claims, order_by, "claim_id")
    return indexed.withColumn(
        "claim_id", business_key("claim_id", "CLM-", offset=3_000_000)
    )


def prepare_notices(notices: DataFrame, policies: DataFrame) -> DataFrame:
    """Deduplicate notices and add line of business, dates and handler. Flag unmatched ones as ``unknown_policy``."""
    deduped = notices.select(
        "notice_id", "policy_id", "loss_offset_days", "report_lag_days", "handler_no"
    ).distinct()
    known_policies = policies.withColumn("unknown_policy", F.lit(False))
    term_columns = ["line_of_business", "inception_date", "unknown_policy"]
    dated = add_claim_dates(
        attach_policy_terms(
            deduped,
            known_policies,
            term_columns,
            row_id="notice_id",
            how="left",
            probe=notices,
        )
    )
    handler = F.when(
        F.col("handler_no") >= 0,
        business_key("handler_no", "Handler-", offset=1, width=2),
    )
    with_handler = dated.withColumn("claim_handler", handler).fillna(
        {"unknown_policy": True}
    )
    return with_handler.select("notice_id", *_REGISTER_COLUMNS, "unknown_policy")


def register(dated_notices: DataFrame, valuation_date: date) -> DataFrame:
    """Assign claim IDs to notified losses that occurred by the valuation date, ordered by policy and notice ID."""
    with_claim_id = assign_claim_ids(
        apply_valuation_cutoff(dated_notices, valuation_date),
        ["policy_id", "notice_id"],
    )
    return with_claim_id.select("notice_id", "claim_id", *_REGISTER_COLUMNS)


def split_paid_reserve(notices: DataFrame) -> DataFrame:
    """Add status, paid loss and reserve. Closed claims are paid in full; open claims use ``paid_share``."""
    incurred = F.col("incurred_loss")
    is_closed = F.col("closed")
    paid = F.when(is_closed, incurred).otherwise(
        F.round(incurred * null_to_zero("paid_share"), 2)
    )
    with_paid = notices.withColumns(
        {
            "claim_status": F.when(is_closed, "Closed").otherwise("Open"),
            "paid_loss": paid,
        }
    )
    return with_paid.withColumn("case_reserve", incurred - F.col("paid_loss"))


def apply_recovery(
    notices: DataFrame, causes: Sequence[str] = RECOVERABLE_CAUSES
) -> DataFrame:
    """Add ``recovery_amount``. The recovery rate applies only to the given causes of loss."""
    rate = null_to_zero(
        F.when(F.col("cause_of_loss").isin(*causes), F.col("recovery_rate"))
    )
    return notices.withColumn(
        "recovery_amount", F.round(F.col("incurred_loss") * rate, 2)
    )


def net_incurred(claims: DataFrame) -> DataFrame:
    """Add ``net_incurred_loss``, the incurred loss after recoveries."""
    return claims.withColumn(
        "net_incurred_loss", F.col("incurred_loss") - F.col("recovery_amount")
    )


def flag_large_loss(
    claims: DataFrame, threshold: int = LARGE_LOSS_THRESHOLD
) -> DataFrame:
    """Add ``large_loss_flag``, based on the incurred loss before recoveries."""
    return claims.withColumn("large_loss_flag", F.col("incurred_loss") >= threshold)


def value_claims(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Apply the valuation date cutoff, and add net loss, the large-loss flag and ``loss_year``."""
    valued = flag_large_loss(
        net_incurred(apply_valuation_cutoff(claims, valuation_date))
    )
    return valued.withColumn("loss_year", F.year("loss_date"))


def aggregate_claims_by_policy(claims: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the claim count, amount totals and any extra aggregates per ``policy_id``.

    Joining this result to policies, instead of the raw claims, avoids double-counting premium and avoids skew.
    """
    return claims.groupBy("policy_id").agg(
        F.count("*").alias("claim_count"), *sum_columns(*AMOUNT_COLUMNS), *extra_aggs
    )


def seasonal_weight(
    claims: DataFrame, factors: Sequence[float] = SEASONAL_FACTORS
) -> DataFrame:
    """Add the loss month's seasonal factor, and that factor relative to the peak month."""
    month = F.month("loss_date")
    factor = F.element_at(F.lit(list(factors)), month)
    return claims.withColumns(
        {
            "month_no": month,
            "seasonal_factor": factor,
            "seasonal_weight": factor / max(factors),
        }
    )


def claim_ageing(claims: DataFrame, as_of: date) -> DataFrame:
    """Add the days since the report date, and a heuristic probability that a claim of that age is closed.

    The probability starts at 35% and rises 50 points a year. It is 25 points lower for slow-settling Liability claims.
    """
    age = days_until(as_of, "report_date")
    long_tail_offset = F.when(F.col("line_of_business") == "Liability", 0.25).otherwise(
        0.0
    )
    return claims.withColumns(
        {
            "age_days": age,
            "closure_score": clamp(0.35 + age / 730 - long_tail_offset, 0.1, 0.95),
        }
    )


def loss_run(claims: DataFrame, condition: Column | str) -> DataFrame:
    """Return enriched claims that match a condition, with their dates, status and amounts."""
    return claims.where(condition).select(*LOSS_RUN_COLUMNS)
