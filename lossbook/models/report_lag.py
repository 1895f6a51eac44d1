"""Reporting lag model for estimating incurred but not reported (IBNR) claim counts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.dates import days_until
from lossbook.functions.values import sum_columns

# Minimum number of claims required to fit a line.
MIN_CLAIMS = 30

# Search bounds for the mean lag, in days.
LAG_RANGE = (1.0, 1000.0)

_BISECTION_STEPS = 64


def fit_report_lag(
    claims: DataFrame, valuation_date: date, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Fit an exponential reporting lag per line by maximum likelihood, correcting for right truncation.

    A loss that occurred ``window`` days ago is observed only if its lag is at most ``window``, so the
    observed mean is biased low. The likelihood peaks where the expected truncated lag equals the
    observed lag. That expectation increases with the mean, so it can be solved by bisection. The search
    runs over one entry per calendar day and line, regardless of the number of claims.
    """
    reported_claims = claims.where(
        F.col("report_date").between(F.col("loss_date"), valuation_date)
    )
    daily_counts = F.sort_array(F.collect_list(F.struct("window", "claim_count")))
    line_stats = (
        reported_claims.groupBy(
            "line_of_business", days_until(valuation_date, "loss_date").alias("window")
        )
        .agg(
            F.count("*").alias("claim_count"),
            F.sum(F.datediff("report_date", "loss_date")).alias("lag_days"),
        )
        .groupBy("line_of_business")
        .agg(*sum_columns("claim_count", "lag_days"), daily_counts.alias("days"))
        .where(F.col("claim_count") >= min_claims)
    )

    def sum_over_claims(func: Callable[[Column], Column]) -> Column:
        """Sum ``func`` over a line's claims, applied to the number of days on which each could be reported."""
        return F.aggregate(
            "days",
            F.lit(0.0),
            lambda acc, day: acc + day.claim_count * func(day.window + 1),
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        mean = (bounds[0] + bounds[1]) / 2
        expected_days = sum_over_claims(
            lambda num_days: 1 / F.expm1(1 / mean) - num_days / F.expm1(num_days / mean)
        )
        return F.when(
            expected_days >= F.col("lag_days"), F.array(bounds[0], mean)
        ).otherwise(F.array(mean, bounds[1]))

    final_bounds = F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_STEPS),
        F.lit(list(LAG_RANGE)),
        bisect_bounds,
    )
    return line_stats.withColumn("fitted_lag", final_bounds[0]).select(
        "line_of_business",
        "claim_count",
        (F.col("lag_days") / F.col("claim_count")).alias("observed_lag"),
        "fitted_lag",
        sum_over_claims(
            lambda num_days: -1 / F.expm1(-num_days / F.col("fitted_lag"))
        ).alias("ultimate_claims"),
    )
