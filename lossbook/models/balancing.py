"""Constrained loss calibration, where the per-line factors cannot be computed directly from totals."""

import functools
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.basis import TARGET_LOSS_RATIOS, Targets
from lossbook.functions.money import target_ratio
from lossbook.functions.values import lookup_constant, total
from lossbook.models.solvers import RowTotals, fit_row_factors
from lossbook.operators.claims import attach_policy_terms, aggregate_claims_by_policy
from lossbook.operators.frames import create_small_df
from lossbook.sources.workspace import materialize

# Upper bound on the calibration factor applied to losses.
MAX_FACTOR = 1000


def calibrate_line_and_region(
    policies: DataFrame, claims: DataFrame, targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Scale positive losses by a line factor and a region factor, grouped by policy line and region.

    Each line meets its target while each region keeps its share of the losses. If no such factors
    exist, ``converged`` is false and ``calibrated_loss`` is null.
    """
    losses = aggregate_claims_by_policy(claims.where(F.col("incurred_loss") > 0))
    cells = materialize(
        policies.where(F.col("line_of_business").isin(*targets))
        .join(losses, "policy_id", "left")
        .groupBy("line_of_business", "region")
        .agg(
            F.sum("incurred_loss").cast("double").alias("incurred_loss"),
            (total("earned_premium") * target_ratio(targets))
            .cast("double")
            .alias("wanted"),
        )
    )
    cells_with_losses = cells.dropna(subset="incurred_loss").drop("wanted")
    # Safe to collect: at most one row per target line.
    line_totals = sorted(
        cells.groupBy("line_of_business")
        .sum("incurred_loss", "wanted")
        .dropna()
        .collect()
    )
    lines, (incurred, target_losses) = [row[0] for row in line_totals], np.reshape(
        [row[1:] for row in line_totals], (-1, 2)
    ).T

    calibrated_loss = F.lit(None).cast("double")
    factors = None
    if lines and (target_losses > 0).all():
        growth = float(target_losses.sum() / incurred.sum())
        factors = fit_row_factors(
            functools.partial(
                _allocate_region_losses, cells_with_losses, lines, growth
            ),
            target_losses,
            start=target_losses / incurred,
        )
    if factors is not None:
        # Each window partition has at most one row per target line.
        region_window = Window.partitionBy("region")
        scaled_loss = F.col("incurred_loss") * lookup_constant(
            "line_of_business", dict(zip(lines, factors.tolist(), strict=True))
        )
        calibrated_loss = (
            growth
            * F.sum("incurred_loss").over(region_window)
            * scaled_loss
            / F.sum(scaled_loss).over(region_window)
        )
    return cells_with_losses.withColumns(
        {"calibrated_loss": calibrated_loss, "converged": F.lit(factors is not None)}
    )


def _allocate_region_losses(
    cells: DataFrame, lines: Sequence[str], growth: float, factors: np.ndarray
) -> RowTotals:
    """Scale each region's losses by ``growth`` and allocate them to its lines in proportion to loss times factor."""
    line_idx = F.array_position(F.lit(lines), F.col("line_of_business")).cast("int") - 1
    factor = F.lit(factors.tolist())[line_idx]
    region_window = Window.partitionBy("region")
    scaled_loss = F.col("incurred_loss") * factor
    line_losses = [
        F.sum(F.when(line_idx == i, scaled_loss).otherwise(0)).over(region_window)
        for i in range(len(lines))
    ]
    allocated_df = cells.select(
        line_idx.alias("line"),
        (growth * F.sum("incurred_loss").over(region_window)).alias("total"),
        (
            line_idx
            == F.min_by(line_idx, F.struct(-factor, line_idx)).over(region_window)
        ).alias("leads"),
        F.array(
            *[loss / F.sum(scaled_loss).over(region_window) for loss in line_losses]
        ).alias("shares"),
    )
    shares = F.col("shares")
    cross_products = [
        F.sum(F.col("total") * shares[F.col("line")] * shares[i])
        for i in range(len(lines))
    ]
    line_totals = np.array(
        sorted(
            allocated_df.groupBy("line")
            .agg(total("total", F.col("leads")), *cross_products)
            .collect()
        )
    )
    return RowTotals(line_totals[:, 2:], line_totals[:, 1])


def calibrate_within_limits(
    policies: DataFrame, claims: DataFrame, targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Find the smallest factor per line that meets the target with each claim capped at its sum insured.

    The total loss is a concave, piecewise linear function of the factor. Each pass over the claims
    finds the linear segment at the current factor and solves it exactly. This never overshoots, and
    converges, usually within a few passes, once no further claim reaches its limit.
    """
    target_policies = policies.where(F.col("line_of_business").isin(*targets))
    # Safe to collect: at most one row per target line, here and in every iteration.
    earned_premiums = (
        target_policies.groupBy("line_of_business")
        .agg(total("earned_premium"))
        .collect()
    )
    target_losses = {
        line: Fraction(str(targets[line])) * Fraction(premium)
        for line, premium in earned_premiums
    }

    policy_cols = ["line_of_business", "sum_insured"]
    positive_claims = claims.where(F.col("incurred_loss") > 0)
    claims_with_limits = materialize(
        attach_policy_terms(positive_claims, target_policies, policy_cols).select(
            "incurred_loss", *policy_cols
        )
    )

    results = []
    pending_factors = dict.fromkeys(target_losses, Fraction(0))
    while pending_factors:
        factors, pending_factors = pending_factors, {}
        for line, (capped, uncapped) in _linear_segments(
            claims_with_limits, factors
        ).items():
            calibrated_loss = capped + uncapped * factors[line]
            target_reached = calibrated_loss >= target_losses[line]
            if target_reached or factors[line] == MAX_FACTOR:
                results.append(
                    (
                        line,
                        float(target_losses[line]),
                        float(factors[line]),
                        float(calibrated_loss),
                        target_reached,
                    )
                )
            else:
                pending_factors[line] = (
                    min((target_losses[line] - capped) / uncapped, MAX_FACTOR)
                    if uncapped
                    else MAX_FACTOR
                )
    schema = "line_of_business string, target_loss double, factor double, calibrated_loss double, reached boolean"
    return create_small_df(policies.sparkSession, results, schema)


def _linear_segments(
    claims: DataFrame, factors: Mapping[str, Fraction]
) -> dict[str, tuple[Fraction, Fraction]]:
    """Return, per line at its factor, the total limit of capped claims and the incurred loss of uncapped claims."""
    line = F.col("line_of_business")
    limit = F.col("sum_insured")
    scaled_loss = F.col("incurred_loss") * lookup_constant(
        line, {name: float(factor) for name, factor in factors.items()}
    )
    is_capped = ((limit > 0) & (limit <= scaled_loss)).eqNullSafe(True)
    claims_by_line = claims.where(line.isin(*factors)).groupBy(line)
    segments = claims_by_line.agg(
        total(limit, is_capped), total("incurred_loss", ~is_capped)
    ).collect()
    return {
        name: (Fraction(capped), Fraction(uncapped))
        for name, capped, uncapped in segments
    }
