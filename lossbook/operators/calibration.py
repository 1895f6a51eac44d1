"""Rescale losses so that each line of business matches its target loss ratio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.basis import TARGET_LOSS_RATIOS, Targets
from lossbook.functions.money import rescale, target_ratio
from lossbook.functions.values import sum_columns
from lossbook.operators.claims import AMOUNT_COLUMNS, flag_large_loss, net_incurred
from lossbook.operators.frames import union_all


def totals_by_lob(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Sum earned premium and incurred loss per line, using each table's own ``line_of_business`` column."""
    inputs = [
        policies.select("line_of_business", "earned_premium"),
        claims.select("line_of_business", "incurred_loss"),
    ]
    return (
        union_all(inputs)
        .groupBy("line_of_business")
        .agg(*sum_columns("earned_premium", "incurred_loss"))
    )


def calibration_factors(
    policies: DataFrame, claims: DataFrame, targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Compute the factor that scales each line's losses to its target loss ratio, defaulting to 1 if undefined."""
    lob_totals = totals_by_lob(policies, claims).withColumn(
        "target", target_ratio(targets)
    )
    target_loss = (F.col("target") * F.col("earned_premium")).cast("double")
    factor = F.try_divide(target_loss, F.col("incurred_loss").cast("double"))
    return lob_totals.withColumn("factor", F.coalesce(factor, F.lit(1.0)))


def apply_factors(claims: DataFrame, factors: DataFrame) -> DataFrame:
    """Multiply each claim's amounts by its line's factor from :func:`calibration_factors`.

    Amounts are rounded independently, so paid plus reserve may differ from incurred by a cent.
    """
    target_loss = F.col("target") * F.col("earned_premium")
    valid_factors = factors.where(
        target_loss.isNotNull() & (F.col("incurred_loss") != 0)
    ).select(
        "line_of_business",
        F.col("factor").alias("_factor"),
        target_loss.alias("_wanted"),
        F.col("incurred_loss").alias("_actual"),
    )
    rescale_args = [F.col(name) for name in valid_factors.columns[1:]]
    # Safe to broadcast: at most one row per target.
    joined = claims.join(F.broadcast(valid_factors), "line_of_business", "left")
    scaled_amounts = {
        name: F.coalesce(rescale(name, *rescale_args), F.col(name))
        for name in AMOUNT_COLUMNS
    }
    return joined.withColumns(scaled_amounts).select(*claims.columns)


def calibrate_losses(
    policies: DataFrame,
    claims: DataFrame,
    targets: Targets = TARGET_LOSS_RATIOS,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Rescale all claims, then derive net loss and the large-loss flag from the new amounts.

    The claims are read twice. Pass the same claims before any joins as ``measured_on`` to compute totals from those.
    """
    factors = calibration_factors(
        policies, claims if measured_on is None else measured_on, targets
    )
    return flag_large_loss(net_incurred(apply_factors(claims, factors)))
