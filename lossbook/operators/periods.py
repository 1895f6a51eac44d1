"""Earned premium by calendar period and loss ratios by accident period.

Policies are aggregated by inception month before being exploded into months, which avoids
generating twelve schedule rows per policy.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.basis import TARGET_LOSS_RATIOS, TERM_DAYS, TERM_MONTHS, Targets
from lossbook.functions.dates import QUARTER, period_end, period_index, period_start
from lossbook.functions.money import ratio, round_ratio, target_ratio
from lossbook.functions.values import null_to_zero, sum_columns, total, totals
from lossbook.operators.claims import aggregate_claims_by_policy
from lossbook.operators.frames import fill_periods, union_all
from lossbook.operators.policies import (
    earned_at,
    explode_months,
    monthly_premium,
    scheduled_months,
)

# Maximum number of calendar quarters that an annual policy term can overlap.
_MAX_QUARTERS_PER_TERM = TERM_MONTHS // QUARTER + 1


def earned_premium_series(
    policies_df: DataFrame, by: Sequence[str], valuation_date: date
) -> DataFrame:
    """Return the scheduled policy count and earned premium per ``earned_month`` and group."""
    cohorts_df = policies_df.groupBy(
        F.trunc("inception_date", "month").alias("inception_date"), *by
    ).agg(
        F.count("*").alias("policy_count"),
        F.sum(monthly_premium()).alias("earned_premium"),
    )
    schedule_df = explode_months(cohorts_df, valuation_date)
    return schedule_df.groupBy("earned_month", *by).agg(
        *sum_columns("policy_count", "earned_premium")
    )


def monthly_amounts(
    policies_df: DataFrame,
    claims_df: DataFrame,
    by: Sequence[str],
    valuation_date: date,
) -> DataFrame:
    """Union premium and loss rows per ``month`` and group for downstream aggregation."""
    premiums_df = earned_premium_series(
        policies_df, by, valuation_date
    ).withColumnRenamed("earned_month", "month")
    losses_df = claims_df.groupBy(
        F.trunc("loss_date", "month").alias("month"), *by
    ).agg(
        *sum_columns("incurred_loss"),
        total("incurred_loss", ~F.col("large_loss_flag")).alias("attritional_loss"),
    )
    return union_all([premiums_df, losses_df])


def period_loss_ratio(
    policies_df: DataFrame,
    claims_df: DataFrame,
    grains: Sequence[str],
    by: Sequence[str],
    valuation_date: date,
) -> DataFrame:
    """Return incurred losses divided by scheduled premium per accident ``month``, ``quarter`` or ``year``."""
    if not grains or set(grains) - {"month", "quarter", "year"}:
        raise ValueError(
            f"Premium is scheduled by the month, so it cannot be reported by {list(grains)}"
        )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in grains
    ]
    amounts_df = monthly_amounts(policies_df, claims_df, by, valuation_date).select(
        "*", F.inline(F.array(*periods))
    )
    totals_df = amounts_df.groupBy("grain", "period_start", *by).agg(
        *totals("earned_premium", "incurred_loss")
    )
    return totals_df.withColumn("loss_ratio", ratio("incurred_loss", "earned_premium"))


def rolling_loss_ratio(
    policies_df: DataFrame,
    claims_df: DataFrame,
    by: Sequence[str],
    valuation_date: date,
    months: int = 12,
) -> DataFrame:
    """Return the trailing loss ratio, with and without large losses, as a gap-filled monthly series."""
    amount_cols = ["earned_premium", "incurred_loss", "attritional_loss"]
    amounts_df = monthly_amounts(policies_df, claims_df, by, valuation_date)
    monthly_df = amounts_df.groupBy(*by, period_index("month").alias("period")).agg(
        *totals(*amount_cols)
    )
    trailing_window = (
        Window.partitionBy(*by).orderBy("period").rowsBetween(1 - months, 0)
    )
    filled_df = fill_periods(monthly_df, by, last=period_index(valuation_date))
    return filled_df.withColumns(
        {name: F.sum(name).over(trailing_window) for name in amount_cols}
    ).select(
        *by,
        period_start("period").alias("end_month"),
        "earned_premium",
        "incurred_loss",
        ratio("incurred_loss", "earned_premium").alias("loss_ratio"),
        ratio("attritional_loss", "earned_premium").alias("attritional_ratio"),
    )


def quarter_underperformers(
    policies_df: DataFrame,
    claims_df: DataFrame,
    valuation_date: date,
    targets: Targets = TARGET_LOSS_RATIOS,
) -> DataFrame:
    """Return the line and region segments whose quarter-to-date loss ratio exceeds their target or the book's ratio."""
    quarter_start = valuation_date.replace(
        month=(valuation_date.month - 1) // QUARTER * QUARTER + 1, day=1
    )
    first_month = period_index("inception_date")
    last_month = F.least(first_month + TERM_MONTHS - 1, period_index(valuation_date))
    earned_months = (
        last_month - F.greatest(first_month, period_index(quarter_start)) + 1
    )
    earned_premium = F.when(
        first_month.isNotNull() & (earned_months > 0), monthly_premium() * earned_months
    )

    quarter_claims_df = claims_df.where(
        F.col("loss_date").between(quarter_start, valuation_date)
    )
    segments_df = (
        policies_df.withColumn("earned_premium", earned_premium)
        .join(aggregate_claims_by_policy(quarter_claims_df), "policy_id", "left")
        .groupBy("line_of_business", "region")
        .agg(*totals("earned_premium", "incurred_loss"))
    )
    window = Window.partitionBy()
    ratios_df = segments_df.withColumns(
        {
            "loss_ratio": round_ratio(ratio("incurred_loss", "earned_premium"), 4),
            "book_loss_ratio": round_ratio(
                ratio(
                    F.sum("incurred_loss").over(window),
                    F.sum("earned_premium").over(window),
                ),
                4,
            ),
            "target": target_ratio(targets),
        }
    )
    over_target = F.col("loss_ratio") > F.col("target")
    over_book = F.col("loss_ratio") > F.col("book_loss_ratio")
    reason = (
        F.when(over_target & over_book, "both")
        .when(over_target, "target")
        .when(over_book, "book")
    )
    return ratios_df.withColumn("reason", reason).where(
        (F.col("earned_premium") > 0) & F.col("reason").isNotNull()
    )


def premium_by_quarter(
    policies_df: DataFrame, by: Sequence[str], end_date: date
) -> DataFrame:
    """Return ``written`` and ``earned`` premium and the closing unexpired policy count per quarter (``period``).

    A policy's balances only change in the quarters that its term overlaps. These are aggregated by
    inception-quarter cohort, so one pass over the policies covers any number of quarters. The last
    quarter is cut off at ``end_date``.
    """
    next_quarter_starts = [
        F.add_months("cohort", QUARTER * (age + 1))
        for age in range(_MAX_QUARTERS_PER_TERM)
    ]
    quarter_ends = [
        F.least(F.date_sub(start, 1), F.lit(end_date)) for start in next_quarter_starts
    ]
    expiry_date = F.date_add("inception_date", TERM_DAYS)
    cohorts_df = (
        policies_df.where(F.col("inception_date") <= end_date)
        .withColumn("cohort", F.trunc("inception_date", "quarter"))
        .groupBy(*by, "cohort")
        .agg(
            total("written_premium").alias("written"),
            F.array(*[total(earned_at(end)) for end in quarter_ends]).alias("earned"),
            F.array(*[F.count_if(expiry_date >= end) for end in quarter_ends]).alias(
                "unexpired"
            ),
        )
    )
    age = F.col("age")
    return (
        cohorts_df.select("*", F.posexplode("earned").alias("age", "earned_by_then"))
        .withColumn("period", period_index("cohort", QUARTER) + age)
        .where(F.col("period") <= period_index(end_date, QUARTER))
        .groupBy(*by, "period")
        .agg(
            total("written", age == 0).alias("written"),
            total(
                F.col("earned_by_then") - null_to_zero(F.get("earned", age - 1))
            ).alias("earned"),
            total(F.col("unexpired")[age]).alias("unexpired_policies"),
        )
    )


def value_quarters(policies_df: DataFrame, quarter_ends: Sequence[date]) -> DataFrame:
    """Return written, earned and unearned premium per line as of each given calendar quarter end."""
    keys = ["line_of_business"]
    end_date = max(quarter_ends)
    cumulative_window = Window.partitionBy(*keys).orderBy("period")
    written = F.sum("written").over(cumulative_window)
    earned = F.sum("earned").over(cumulative_window)
    quarterly_df = fill_periods(
        premium_by_quarter(policies_df, keys, end_date),
        keys,
        last=period_index(end_date, QUARTER),
    ).select(
        period_end("period", QUARTER).alias("quarter_end"),
        *keys,
        written.alias("written_to_date"),
        earned.alias("earned_to_date"),
        (written - earned).alias("unearned_premium"),
        F.col("earned").alias("earned_in_quarter"),
        "unexpired_policies",
    )
    return quarterly_df.where(F.col("quarter_end").isin(*quarter_ends))


def reconcile_earning_methods(
    policies_df: DataFrame, valuation_date: date
) -> DataFrame:
    """Compare daily pro rata earned premium with the monthly (1/12) schedule, per line and inception month."""
    earned_df = policies_df.dropna(
        subset=["inception_date", "written_premium"]
    ).withColumns(
        {
            "daily_earned": earned_at(valuation_date),
            "scheduled_earned": monthly_premium() * scheduled_months(valuation_date),
        }
    )
    cohorts_df = earned_df.groupBy(
        "line_of_business", F.trunc("inception_date", "month").alias("inception_month")
    ).agg(
        F.count("*").alias("policy_count"),
        F.count_if(F.col("daily_earned") != F.col("scheduled_earned")).alias(
            "differing_policies"
        ),
        *sum_columns("daily_earned", "scheduled_earned"),
    )
    return cohorts_df.withColumn(
        "gap", F.col("scheduled_earned") - F.col("daily_earned")
    )
