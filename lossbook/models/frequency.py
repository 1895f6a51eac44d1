"""Claim frequency models by rating factor, customer and season.

Exposure is summed in whole days to keep totals exact, and is reported in policy years.
"""

import itertools
import json
import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lossbook.basis import TERM_DAYS
from lossbook.functions.dates import period_end, period_index, period_start
from lossbook.functions.values import null_to_zero, totals
from lossbook.models.solvers import MAX_STEPS, NotConvergedError, fit_marginal_totals
from lossbook.operators.claims import attach_policy_terms, aggregate_claims_by_policy
from lossbook.operators.frames import null_safe_join, create_small_df, union_all
from lossbook.operators.policies import days_on_cover
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize, materialize_steps

RATING_FACTORS = ("line_of_business", "segment", "industry")
# Levels are free text. Up to this many bytes are collected to the driver, where the fit needs far fewer passes.
LEVEL_BYTES_HELD = 1 << 20

_BYTES_PER_LEVEL = 32


class FrequencyFit(NamedTuple):
    """Actual and expected claims per rating cell, and the fitted factor for each level."""

    cells: DataFrame
    factors: DataFrame


def _policy_experience(
    policies: DataFrame, claims: DataFrame, valuation_date: date
) -> DataFrame:
    """Return policies with positive exposure, adding their ``days`` on cover and ``claim_count``."""
    exposed_policies = policies.withColumn("days", days_on_cover(valuation_date)).where(
        F.col("days") > 0
    )
    return exposed_policies.join(
        aggregate_claims_by_policy(claims), "policy_id", "left"
    )


def fit_frequency(
    policies: DataFrame, claims: DataFrame, insureds: DataFrame, valuation_date: date
) -> FrequencyFit:
    """Fit a multiplicative Poisson model of claims per policy year on line, segment and industry.

    Totals per rating cell are sufficient statistics, so the input is scanned once. The cells stay
    distributed, and the levels are collected to the driver only if they are small enough.
    """
    cells = materialize(
        _policy_experience(policies, claims, valuation_date)
        .groupBy("customer_id", "line_of_business")
        .agg(*totals("days", "claim_count"))
        .join(insureds, "customer_id", "left")
        .groupBy(*RATING_FACTORS)
        .agg((F.sum("days") / TERM_DAYS).alias("exposure"), *totals("claim_count"))
    )
    unpivoted_df = cells.unpivot(
        ["exposure", "claim_count"], list(RATING_FACTORS), "rating_factor", "level"
    )
    levels = unpivoted_df.groupBy("rating_factor", "level").agg(
        *totals("exposure", "claim_count")
    )
    (size_bytes,) = levels.agg(
        F.sum(null_to_zero(F.octet_length("level")) + _BYTES_PER_LEVEL)
    ).first()
    fitted_df, factors = (
        _fit_few(cells, levels.collect())
        if (size_bytes or 0) <= LEVEL_BYTES_HELD
        else _fit_iterative_scaling(cells)
    )
    return FrequencyFit(
        fitted_df.withColumn(
            "expected_frequency", F.col("expected_claims") / F.col("exposure")
        ),
        factors,
    )


def _fit_few(cells: DataFrame, levels: list[Row]) -> FrequencyFit:
    """Solve for all factors jointly on the driver. Each pass over the cells collects one total per level."""
    spark = cells.sparkSession
    exposure, actual = np.reshape([level[2:] for level in levels], (-1, 2)).T
    indexed_df = cells
    for name in RATING_FACTORS:
        index_rows = [
            (level.level, idx)
            for idx, level in enumerate(levels)
            if level.rating_factor == name
        ]
        indexed_df = null_safe_join(
            indexed_df,
            create_small_df(spark, index_rows, f"{name} string, {name}_no int"),
            [name],
        )
    index_cols = [F.col(f"{name}_no") for name in RATING_FACTORS]
    indexed_df = materialize(indexed_df)

    # Levels without claims get a factor of 0 and are excluded from the solver.
    active_indices = np.flatnonzero(actual)

    def to_factors(log_factors: np.ndarray) -> list[float]:
        return np.bincount(active_indices, np.exp(log_factors), len(levels)).tolist()

    def expected_claims(log_factors: np.ndarray) -> Column:
        factors = F.from_json(
            F.lit(json.dumps(to_factors(log_factors))), "array<double>"
        )
        return math.prod([factors[idx] for idx in index_cols], start=F.col("exposure"))

    def compute_expected_totals(log_factors: np.ndarray) -> np.ndarray:
        exploded_df = indexed_df.select(
            expected_claims(log_factors).alias("claims"),
            F.explode(F.array(*index_cols)).alias("level"),
        )
        return np.array(
            [
                claims
                for _, claims in sorted(
                    exploded_df.groupBy("level").sum("claims").collect()
                )
            ]
        )[active_indices]

    # Start each level at its relative frequency, splitting the overall log frequency evenly across rating factors.
    overall_log_frequency = (
        math.log(actual.sum() / exposure.sum()) if len(active_indices) else 0
    )
    initial_guess = np.log(
        actual[active_indices] / exposure[active_indices]
    ) - overall_log_frequency * (1 - 1 / len(RATING_FACTORS))
    log_factors = fit_marginal_totals(
        compute_expected_totals,
        actual[active_indices],
        initial_guess,
        len(RATING_FACTORS),
    )
    fitted_df = indexed_df.select(
        *cells.columns, expected_claims(log_factors).alias("expected_claims")
    )
    factor_rows = [
        (*level[:2], factor)
        for level, factor in zip(levels, to_factors(log_factors), strict=True)
    ]
    return FrequencyFit(
        fitted_df,
        create_small_df(
            spark, factor_rows, "rating_factor string, level string, factor double"
        ),
    )


def _fit_iterative_scaling(cells: DataFrame) -> FrequencyFit:
    """Run iterative proportional fitting until every level is within 0.05% or 0.005 claims of its actual count."""
    factor_cols = {name: f"{name}_factor" for name in RATING_FACTORS}
    expected = math.prod(map(F.col, factor_cols.values()), start=F.col("exposure"))
    agg_exprs = F.sum("claim_count").alias("actual"), F.sum(expected).alias("expected")
    exceeds_tolerance = F.abs(F.col("expected") - F.col("actual")) > F.greatest(
        5e-4 * F.col("actual"), F.lit(5e-3)
    )

    def scale_until_converged() -> DataFrame:
        df = cells.withColumns(dict.fromkeys(factor_cols.values(), F.lit(1.0)))
        converged_factors = set()
        for name in itertools.islice(
            itertools.cycle(RATING_FACTORS), len(RATING_FACTORS) * MAX_STEPS
        ):
            # Wrap the join key in a struct to make the join null-safe.
            keyed_df = df.withColumns(
                {"level": F.struct(name), "cell": F.xxhash64(*RATING_FACTORS)}
            )
            levels = materialize(keyed_df.groupBy("level").agg(*agg_exprs))
            if not levels.where(exceeds_tolerance).isEmpty():
                factor = F.col(factor_cols[name]) * null_to_zero(
                    F.try_divide("actual", "expected")
                )
                adjusted_df = skew_join(
                    keyed_df, levels, "level", spread_by="cell"
                ).withColumn(factor_cols[name], factor)
                df = materialize(adjusted_df.select(df.columns))
                converged_factors = set()
            converged_factors.add(name)
            if len(converged_factors) == len(RATING_FACTORS):
                return df
        raise NotConvergedError(
            f"Expected totals are still off after {MAX_STEPS} passes per rating factor"
        )

    fitted_df = materialize_steps(cells.sparkSession, scale_until_converged)
    factor_dfs = [
        fitted_df.select(F.lit(name), name, column)
        for name, column in factor_cols.items()
    ]
    factors = union_all(
        df.toDF("rating_factor", "level", "factor") for df in factor_dfs
    ).distinct()
    return FrequencyFit(
        fitted_df.select(*cells.columns, expected.alias("expected_claims")), factors
    )


def credibility_frequency(
    policies: DataFrame, claims: DataFrame, valuation_date: date
) -> DataFrame:
    """Blend each customer's claim frequency with the portfolio's using Bühlmann-Straub credibility.

    Claim counts are assumed to be Poisson, so the within-customer variance equals the portfolio frequency.
    Any excess is treated as between-customer variance; if there is none, credibility is 0.
    """
    exposure = F.col("exposure")
    count = F.col("claim_count")
    customers = materialize(
        _policy_experience(
            policies.where(F.col("customer_id").isNotNull()), claims, valuation_date
        )
        .groupBy("customer_id")
        .agg(*totals("days", "claim_count"))
        .withColumn("exposure", F.col("days") / TERM_DAYS)
    )
    total_exposure = F.sum("days") / TERM_DAYS
    mean = F.sum(count) / total_exposure
    sum_of_squares = F.sum(count / exposure * count) - mean * F.sum(count)
    dof = F.count("*") - 1
    between_variance = F.try_divide(
        sum_of_squares - dof * mean,
        total_exposure - F.sum(exposure * exposure) / total_exposure,
    )
    structural_params = F.struct(
        mean.alias("mean"),
        F.when((dof > 0) & (between_variance > 0), mean / between_variance).alias("k"),
    )

    portfolio = F.col("book")
    credibility = F.col("credibility")
    customers_with_params = customers.withColumn(
        "book", customers.agg(structural_params).scalar()
    )
    return customers_with_params.withColumn(
        "credibility", null_to_zero(exposure / (exposure + portfolio.k))
    ).select(
        "customer_id",
        exposure,
        count,
        credibility,
        (credibility * count / exposure + (1 - credibility) * portfolio.mean).alias(
            "blended_frequency"
        ),
    )


def forecast_monthly_claims(
    policies: DataFrame, claims: DataFrame, valuation_date: date
) -> DataFrame:
    """Forecast each line's claim counts over the next twelve months for policies already written.

    A calendar month's rate is its claims per exposure day over all past years. Policies are aggregated
    by inception date before their terms are exploded into months.
    """
    line = F.col("line_of_business")
    inception = F.col("inception_date")
    period = F.col("period")
    last_day = F.date_add(inception, TERM_DAYS - 1)
    cohorts = policies.where(inception.isNotNull()).groupBy(line, inception).count()
    # A policy term overlaps every calendar month, so each line gets all twelve.
    cohort_months = cohorts.withColumn(
        "period", F.explode(F.sequence(period_index(inception), period_index(last_day)))
    )
    start = F.greatest(inception, period_start(period))
    end = F.least(last_day, period_end(period))
    past_days = F.greatest(
        F.datediff(F.least(end, F.lit(valuation_date)), start) + 1, F.lit(0)
    )
    next_month = period_index(valuation_date) + 1
    future_days = F.when(
        period.between(next_month, next_month + 11), F.datediff(end, start) + 1
    )
    exposure_df = cohort_months.select(
        line,
        period,
        (past_days * F.col("count")).alias("past_days"),
        (future_days * F.col("count")).alias("exposure_days"),
    )

    claims_with_terms = attach_policy_terms(
        claims, policies, ["line_of_business", "inception_date"]
    )
    covered_claims = claims_with_terms.where(
        F.col("loss_date").between(inception, last_day)
    )
    losses_df = covered_claims.select(
        line, period_index("loss_date").alias("period"), F.lit(1).alias("claims")
    )

    forecast_period = next_month + F.pmod(period - next_month, 12)
    monthly_totals = (
        union_all([exposure_df, losses_df])
        .groupBy(line, forecast_period.alias("period"))
        .agg(*totals("claims", "past_days", "exposure_days"))
    )
    line_window = Window.partitionBy(line)
    rate = F.try_divide("claims", "past_days")
    overall_rate = F.try_divide(
        F.sum("claims").over(line_window), F.sum("past_days").over(line_window)
    )
    return monthly_totals.select(
        line,
        period_start(period).alias("forecast_month"),
        rate.alias("daily_rate"),
        F.try_divide(rate, overall_rate).alias("seasonal_factor"),
        "exposure_days",
        (rate * F.col("exposure_days")).alias("expected_claims"),
    )
