"""Claim severity model: a lognormal distribution per cause, with one inflation trend per line."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.dates import days_until
from lossbook.functions.values import null_to_zero

# Minimum number of claims required to fit a line.
MIN_CLAIMS = 30


def fit_severity(
    claims: DataFrame, valuation_date: date, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Fit ``ln(incurred_loss) = mu + trend * t`` by least squares, with ``t`` in years relative to the valuation date.

    Each cause has its own ``mu``, so a shift in the mix of causes is not mistaken for inflation. The fit
    is a pooled within-cause regression, which needs only the central moments of each cause.
    """
    time = -days_until(valuation_date, "loss_date") / 365
    log_loss = F.log("incurred_loss")
    count = F.count("*")
    # Prevent rounding error in the merged moments from producing a slope when a cause's losses share one date.
    has_multiple_dates = (F.min("loss_date") < F.max("loss_date")).cast("int")
    cause_stats = (
        claims.where(F.col("incurred_loss") > 0)
        .groupBy("line_of_business", "cause_of_loss")
        .agg(
            count.alias("claim_count"),
            F.avg(time).alias("mean_time"),
            F.avg(log_loss).alias("mean_size"),
            (F.var_pop(time) * count * has_multiple_dates).alias("time_squares"),
            (F.covar_pop(time, log_loss) * count * has_multiple_dates).alias(
                "products"
            ),
            (F.var_pop(log_loss) * count).alias("size_squares"),
        )
    )
    pooled = {
        name: F.sum(name).over(Window.partitionBy("line_of_business"))
        for name in ("claim_count", "time_squares", "products", "size_squares")
    }
    trend = null_to_zero(F.try_divide(pooled["products"], pooled["time_squares"]))
    residual_sum_of_squares = F.greatest(
        pooled["size_squares"] - trend * pooled["products"], F.lit(0.0)
    )
    fitted_df = cause_stats.select(
        "line_of_business",
        "cause_of_loss",
        "claim_count",
        (F.col("mean_size") - trend * F.col("mean_time")).alias("mu"),
        trend.alias("trend"),
        F.sqrt(residual_sum_of_squares / pooled["claim_count"]).alias("sigma"),
        pooled["claim_count"].alias("line_claims"),
    )
    return fitted_df.where(F.col("line_claims") >= min_claims).drop("line_claims")
