"""Loss development: triangles, chain ladder projections and year-to-date reserve movement.

Movements are aggregated per claim and period before they are joined to the loss run, so each claim
contributes at most one row per period to the join, however many movements it has.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.dates import (
    QUARTER,
    YEAR,
    instant,
    period_end,
    period_index,
    period_start,
    utc_date,
)
from lossbook.functions.money import ratio
from lossbook.functions.values import ColumnOrName, total, totals
from lossbook.operators.frames import fill_periods, union_all
from lossbook.operators.ledger import (
    CHANGE_COLUMNS,
    booked_before,
    deduplicate_movements,
    incurred_change,
)
from lossbook.operators.periods import premium_by_quarter


def _bookings_to_date(
    movements: DataFrame, valuation_date: date, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate movements booked by the valuation date. Select periods instead of timestamps for a smaller shuffle."""
    return deduplicate_movements(
        booked_before(movements, valuation_date + timedelta(days=1)), *columns
    )


def cumulative_development(
    claims: DataFrame, movements: DataFrame, period_months: int, valuation_date: date
) -> DataFrame:
    """Compute cumulative totals per line, loss period (``origin``) and ``age``, from age 0 to the valuation date.

    Movements booked before their loss period are assigned to age 0.
    """
    booked_period = period_index(utc_date("booked_at"), period_months).alias("booked")
    per_claim = (
        _bookings_to_date(
            movements, valuation_date, "claim_id", booked_period, *CHANGE_COLUMNS
        )
        .groupBy("claim_id", "booked")
        .agg(*totals(*CHANGE_COLUMNS))
        .withColumn(
            "first_booked", F.min("booked").over(Window.partitionBy("claim_id"))
        )
    )
    cohort_keys = ["line_of_business", "origin"]
    origin = F.col("origin")
    incremental = (
        claims.withColumn("origin", period_index("loss_date", period_months))
        .join(per_claim, "claim_id", "left")
        .groupBy(
            *cohort_keys, F.greatest(F.col("booked") - origin, F.lit(0)).alias("period")
        )
        .agg(
            F.count_if(F.col("booked") == F.col("first_booked")).alias(
                "reported_claims"
            ),
            total("paid_change").alias("paid_to_date"),
            (total("paid_change") + total("reserve_change")).alias("incurred_to_date"),
            total("recovery_change").alias("recovered_to_date"),
        )
    )
    gap_filled = fill_periods(
        incremental,
        cohort_keys,
        first=F.lit(0),
        last=period_index(valuation_date, period_months) - origin,
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("period")
    running_totals = [
        F.sum(name).over(cumulative_window).alias(name)
        for name in incremental.drop(*cohort_keys, "period").columns
    ]
    return gap_filled.select(
        *cohort_keys, F.col("period").alias("age"), *running_totals
    )


def loss_triangle(
    claims: DataFrame, movements: DataFrame, valuation_date: date
) -> DataFrame:
    """Return cumulative reported claims and paid, incurred and recovered amounts by loss quarter and age in quarters."""
    triangle = cumulative_development(claims, movements, QUARTER, valuation_date)
    dated = triangle.withColumn("origin", period_start("origin", QUARTER))
    return dated.withColumnsRenamed({"origin": "loss_quarter", "age": "age_quarters"})


def chain_ladder(
    claims: DataFrame, movements: DataFrame, valuation_date: date
) -> DataFrame:
    """Project ultimate losses per line and loss year using volume-weighted development factors.

    A factor defaults to 1 when there is no data to estimate it, so there is no tail beyond the oldest year.
    """
    incurred = F.col("incurred_to_date")
    next_incurred = F.col("year_later")
    age_window = Window.partitionBy("line_of_business", "origin").orderBy("age")
    triangle = cumulative_development(claims, movements, YEAR, valuation_date)
    # At each age, at most one loss year has no next value: the one on the latest diagonal.
    age_factors = (
        triangle.withColumn("year_later", F.lead(incurred).over(age_window))
        .groupBy("line_of_business", "age")
        .agg(
            ratio(
                F.sum(next_incurred), total(incurred, next_incurred.isNotNull())
            ).alias("factor"),
            F.max(F.when(next_incurred.isNull(), F.col("origin"))).alias("loss_year"),
            F.max(F.when(next_incurred.isNull(), incurred)).alias("latest_incurred"),
        )
    )
    age_desc_window = Window.partitionBy("line_of_business").orderBy(F.desc("age"))
    projected = age_factors.withColumn(
        "factor_to_ultimate",
        F.product(F.coalesce("factor", F.lit(1.0))).over(age_desc_window),
    )
    ultimate = F.col("latest_incurred") * F.col("factor_to_ultimate")
    return projected.where(F.col("loss_year").isNotNull()).select(
        "line_of_business",
        "loss_year",
        "latest_incurred",
        "factor_to_ultimate",
        ultimate.alias("ultimate_loss"),
        (ultimate - F.col("latest_incurred")).alias("ibnr"),
    )


def loss_ratio_development(
    policies: DataFrame, movements: DataFrame, valuation_date: date
) -> DataFrame:
    """Compute the loss ratio per line and underwriting year as of every quarter end.

    Each ratio is cumulative booked incurred loss divided by cumulative earned premium.
    """
    cohort_keys = ["line_of_business", "underwriting_year"]
    quarter = period_index(utc_date("booked_at"), QUARTER).alias("period")
    booked_losses = (
        _bookings_to_date(
            movements,
            valuation_date,
            "policy_id",
            quarter,
            incurred_change().alias("incurred"),
        )
        .groupBy("policy_id", "period")
        .agg(*totals("incurred"))
        .join(policies.select("policy_id", *cohort_keys), "policy_id")
    )
    combined = union_all(
        [premium_by_quarter(policies, cohort_keys, valuation_date), booked_losses]
    )
    quarterly_totals = combined.groupBy(*cohort_keys, "period").agg(
        *totals("earned", "incurred")
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("period")
    earned = F.sum("earned").over(cumulative_window)
    incurred = F.sum("incurred").over(cumulative_window)
    return fill_periods(
        quarterly_totals, cohort_keys, last=period_index(valuation_date, QUARTER)
    ).select(
        *cohort_keys,
        F.least(period_end("period", QUARTER), F.lit(valuation_date)).alias(
            "valued_at"
        ),
        earned.alias("earned_premium"),
        incurred.alias("incurred_loss"),
        ratio(incurred, earned).alias("loss_ratio"),
    )


def reserve_development(
    claims: DataFrame, movements: DataFrame, valuation_date: date
) -> DataFrame:
    """Split the valuation year's change in incurred loss into new claims and development on known claims."""
    booked_this_year = F.col("booked_at") >= instant(date(valuation_date.year, 1, 1))
    is_this_year = F.col("this_year")
    per_claim = (
        _bookings_to_date(
            movements,
            valuation_date,
            "claim_id",
            booked_this_year.alias("this_year"),
            *CHANGE_COLUMNS,
        )
        .groupBy("claim_id")
        .agg(
            F.bool_or(~is_this_year).alias("known"),
            total(incurred_change(), ~is_this_year).alias("opening_incurred"),
            total(incurred_change(), is_this_year).alias("moved"),
            total("paid_change", is_this_year).alias("paid_in_year"),
            total("recovery_change", is_this_year).alias("recovered_in_year"),
        )
    )
    is_known = F.col("known")
    incurred_delta = F.col("moved")
    cohorts = claims.join(per_claim, "claim_id").groupBy(
        "line_of_business", "loss_year"
    )
    return cohorts.agg(
        *totals("opening_incurred"),
        total(incurred_delta, is_known).alias("known_development"),
        total(incurred_delta, ~is_known).alias("new_incurred"),
        (total("opening_incurred") + total(incurred_delta)).alias("closing_incurred"),
        *totals("paid_in_year", "recovered_in_year"),
        F.count_if(is_known & (incurred_delta > 0)).alias("strengthened"),
        F.count_if(is_known & (incurred_delta < 0)).alias("released"),
    )
