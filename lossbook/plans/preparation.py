"""Row-level data preparation jobs: region mapping, valuation, pricing and claim registration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book
from lossbook.job import job
from lossbook.operators import claims, policies
from lossbook.sources.inputs import read_input
from lossbook.sources.workspace import get_job_dir, report_errors, store


@job
def map_region(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Map each insured to a sales region, and report those with an unmapped country as errors."""
    customers_df = (
        Book.open(spark, data_dir)
        .customers()
        .select("customer_id", "country", "region", "unknown_country")
    )
    report_errors(
        customers_df.where("unknown_country"),
        get_job_dir(spark, output_dir, "regions"),
        "unknown_countries",
    )
    return customers_df


@job
def prepare_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Value each policy as of ``valuation_date``, and report those with an unknown customer as errors."""
    job_dir = get_job_dir(spark, output_dir, "valued_policies")
    columns = [
        "underwriting_year",
        "expiry_date",
        "earned_premium",
        "policy_status",
        "country",
        "region",
    ]
    valued_df = Book.open(spark, data_dir, valuation_date).policies(regional=True)
    stored_df = store(
        valued_df.select("policy_id", "customer_id", *columns, "unknown_customer"),
        job_dir,
        "policies",
    )
    report_errors(
        stored_df.where("unknown_customer").select("policy_id", "customer_id"),
        job_dir,
        "unknown_customers",
    )
    return stored_df.drop("customer_id")


@job
def price_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each submission's policy ID, commission, other expense, sum insured and deductible."""
    submissions_df = read_input(spark, data_dir, "policy_submissions")
    rate_columns = [
        "commission_adj",
        "expense_adj",
        "limit_multiple",
        "deductible_rate",
    ]
    priced_df = policies.price(
        submissions_df.select(
            "policy_no", "line_of_business", "written_premium", *rate_columns
        ).distinct()
    )
    term_columns = [
        "commission_amount",
        "other_expense_amount",
        "sum_insured",
        "deductible",
    ]
    return priced_df.select("policy_no", "policy_id", *term_columns)


@job
def premium_schedule(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Spread every policy's written premium over the months of its cover that have begun."""
    return Book.open(spark, data_dir, valuation_date).premiums()


@job
def register_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Assign dates and gapless claim numbers to loss notices; report those with no matching policy as errors."""
    job_dir = get_job_dir(spark, output_dir, "claim_register")
    notices_df, policies_df = (
        read_input(spark, data_dir, table) for table in ("claim_notices", "policies")
    )
    dated_df = store(
        claims.prepare_notices(notices_df, policies_df), job_dir, "dated_notices"
    )
    report_errors(
        dated_df.where("unknown_policy").select("notice_id", "policy_id"),
        job_dir,
        "unknown_policies",
    )
    return claims.register(dated_df, valuation_date)


@job
def split_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each notified loss into paid and reserve, and derive its recovery, net loss and large-loss flag."""
    input_columns = [
        "cause_of_loss",
        "incurred_loss",
        "closed",
        "paid_share",
        "recovery_rate",
    ]
    return (
        read_input(spark, data_dir, "claim_notices")
        .select("notice_id", *input_columns)
        .distinct()
        .transform(claims.split_paid_reserve)
        .transform(claims.apply_recovery)
        .transform(claims.net_incurred)
        .transform(claims.flag_large_loss)
        .drop(*input_columns)
    )


@job
def enrich_claims(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Enrich each claim with its customer, country, region, net loss and large-loss flag."""
    added_columns = [
        "customer_id",
        "country",
        "region",
        "net_incurred_loss",
        "large_loss_flag",
    ]
    return (
        Book.open(spark, data_dir, valuation_date)
        .claims(regional=True)
        .select("claim_id", "policy_id", *added_columns)
    )


@job
def claim_ageing(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compute each claim's age and heuristic closure probability as of the valuation date."""
    ageing_df = claims.claim_ageing(
        Book.open(spark, data_dir, valuation_date).claims(), valuation_date
    )
    return ageing_df.select("claim_id", "claim_status", "age_days", "closure_score")


@job
def seasonal_weight(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Weight each claim by the seasonal factor of its loss month, relative to the peak month."""
    weighted_df = claims.seasonal_weight(
        Book.open(spark, data_dir, valuation_date).claims()
    )
    return weighted_df.select(
        "claim_id", "month_no", "seasonal_factor", "seasonal_weight"
    )
