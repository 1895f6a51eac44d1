"""Customer and policy transformations: regions, pricing, valuation and the monthly premium schedule."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook import basis
from lossbook.functions.dates import days_until, period_index
from lossbook.functions.money import prorate
from lossbook.functions.text import business_key
from lossbook.functions.values import clamp, lookup_constant, null_to_zero
from lossbook.operators.skew import skew_join


def map_region(insureds: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Add each insured's sales region. Unmapped countries keep a null region and are flagged ``unknown_country``."""
    region_lookup = country_regions.select(
        "country", "region", F.lit(False).alias("unknown_country")
    )
    return skew_join(
        insureds, region_lookup, "country", spread_by="customer_id"
    ).fillna({"unknown_country": True})


def enrich_policies(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's country and region, flagging unmatched policies as ``unknown_customer``."""
    customer_dim = customers.select(
        "customer_id", "country", "region", F.lit(False).alias("unknown_customer")
    )
    return skew_join(
        policies, customer_dim, "customer_id", spread_by="policy_id"
    ).fillna({"unknown_customer": True})


def days_on_cover(as_of: date | Column) -> Column:
    """Return the number of days of the policy term elapsed at ``as_of``."""
    return clamp(F.datediff(F.lit(as_of), "inception_date"), 0, basis.TERM_DAYS)


def earned_at(as_of: date | Column) -> Column:
    """Return the premium earned at ``as_of``, prorated daily."""
    return prorate("written_premium", days_on_cover(as_of), basis.TERM_DAYS)


def monthly_premium() -> Column:
    """A twelfth of the written premium. Rounding differences are not made up in any month."""
    return prorate("written_premium", 1, basis.TERM_MONTHS)


def scheduled_months(valuation_date: date) -> Column:
    """Return how many of the twelve policy months have started, counting from the inception month."""
    return clamp(
        period_index(valuation_date) - period_index("inception_date") + 1,
        0,
        basis.TERM_MONTHS,
    )


def add_policy_term(policies: DataFrame) -> DataFrame:
    """Add ``underwriting_year`` and ``expiry_date``."""
    expiry = F.date_add("inception_date", basis.TERM_DAYS)
    return policies.withColumns(
        {"underwriting_year": F.year("inception_date"), "expiry_date": expiry}
    )


def earn_premium(policies: DataFrame, valuation_date: date) -> DataFrame:
    """Add ``earned_premium``. Cancellation only affects the status, so cancelled policies continue to earn."""
    return policies.withColumn("earned_premium", earned_at(valuation_date))


def policy_status(policies: DataFrame, valuation_date: date) -> DataFrame:
    """Add ``policy_status``. A policy that expires on the valuation date is still active."""
    is_expired = days_until(valuation_date, "inception_date") > basis.TERM_DAYS
    status = (
        F.when(F.col("cancelled"), "Cancelled")
        .when(is_expired, "Expired")
        .otherwise("Active")
    )
    return policies.withColumn("policy_status", status)


def value_policies(policies: DataFrame, valuation_date: date) -> DataFrame:
    """Add the policy term, earned premium and status as of the valuation date."""
    return policy_status(
        earn_premium(add_policy_term(policies), valuation_date), valuation_date
    )


def add_commission(submissions: DataFrame) -> DataFrame:
    """Add ``commission_amount`` using the line's rate plus the agreed adjustment, clamped to the allowed range."""
    base_rate = lookup_constant(
        "line_of_business", basis.COMMISSION_BY_LINE, basis.STANDARD_COMMISSION
    )
    clamped_rate = clamp(
        base_rate + null_to_zero("commission_adj"), *basis.COMMISSION_RANGE
    )
    return submissions.withColumn(
        "commission_amount", F.round(F.col("written_premium") * clamped_rate, 2)
    )


def add_other_expense(submissions: DataFrame) -> DataFrame:
    """Add ``other_expense_amount`` using the standard rate plus its adjustment, clamped to the allowed range."""
    clamped_rate = clamp(
        F.lit(basis.STANDARD_EXPENSE) + null_to_zero("expense_adj"),
        *basis.EXPENSE_RANGE,
    )
    return submissions.withColumn(
        "other_expense_amount", F.round(F.col("written_premium") * clamped_rate, 2)
    )


def add_policy_limits(submissions: DataFrame) -> DataFrame:
    """Add ``sum_insured`` and ``deductible`` as multiples of the written premium, rounded to whole euros."""
    written_premium = F.col("written_premium")
    return submissions.withColumns(
        {
            "sum_insured": F.round(written_premium * F.col("limit_multiple"), 0),
            "deductible": F.round(written_premium * F.col("deductible_rate"), 0),
        }
    )


def price(submissions: DataFrame) -> DataFrame:
    """Derive policy terms from submissions: business key, commission, other expense, sum insured and deductible."""
    keyed_df = submissions.withColumn(
        "policy_id", business_key("policy_no", "POL-", offset=2_000_000, width=7)
    )
    return add_policy_limits(add_other_expense(add_commission(keyed_df)))


def explode_months(df: DataFrame, valuation_date: date) -> DataFrame:
    """Explode each row into one row per ``earned_month`` of its term that has started by the valuation date."""
    offsets = F.slice(
        F.lit(list(range(basis.TERM_MONTHS))), 1, scheduled_months(valuation_date)
    )
    start_month_df = df.withColumn("earned_month", F.trunc("inception_date", "month"))
    exploded_df = start_month_df.withColumn("_offset", F.explode(offsets))
    return exploded_df.withColumn(
        "earned_month", F.add_months("earned_month", "_offset")
    ).drop("_offset")


def premium_schedule(policies: DataFrame, valuation_date: date) -> DataFrame:
    """Allocate each policy's premium in equal twelfths, returning one row per policy and month."""
    monthly_df = explode_months(
        policies.withColumn("earned_premium_month", monthly_premium()), valuation_date
    )
    return monthly_df.select(
        "policy_id",
        "earned_month",
        "line_of_business",
        "region",
        "earned_premium_month",
    )
