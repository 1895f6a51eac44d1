"""Claim closure probability by age, fitted as a lookup table of closure rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.claims import claim_ageing
from lossbook.operators.skew import skew_join

# Grouping keys from coarsest to finest. Each cell's rate is shrunk towards that of its parent cell.
LEVELS = (
    ("age_band",),
    ("age_band", "line_of_business"),
    ("age_band", "line_of_business", "size_band"),
)

# Weight of the parent cell's rate, as a pseudo-count of claims.
PRIOR_WEIGHT = 10


def prepare_closure_cases(claims: DataFrame, as_of: date) -> DataFrame:
    """Return reported claims with status Open or Closed, adding their age, bands and heuristic closure score."""
    valid_claims = claims.where(
        F.col("report_date").isNotNull() & F.col("claim_status").isin("Open", "Closed")
    )
    return claim_ageing(valid_claims, as_of).withColumns(
        {
            "closed": F.col("claim_status") == "Closed",
            # Log-scale bins: two per doubling of age, and two per order of magnitude of loss.
            "age_band": F.floor(2 * F.log2(F.greatest("age_days", F.lit(0)) + 8)),
            "size_band": F.floor(2 * F.log10("incurred_loss")),
        }
    )


def _cell_key(level: int) -> Column:
    return F.to_json(F.struct(F.lit(level).alias("level"), *LEVELS[level]))


def fit_closure(train_df: DataFrame) -> DataFrame:
    """Estimate the closure ``rate`` of each ``cell`` at every level in one pass over the training claims.

    The coarsest level is shrunk towards the heuristic score, which acts as the fallback for sparse data.
    """
    cells = train_df.groupBy(*LEVELS[-1]).agg(
        F.count("*").alias("claims"),
        F.count_if("closed").alias("closures"),
        F.sum("closure_score").alias("by_rule"),
    )
    coarsest_window = Window.partitionBy(*LEVELS[0])
    rate = F.sum("by_rule").over(coarsest_window) / F.sum("claims").over(
        coarsest_window
    )
    rates = []
    for level, keys in enumerate(LEVELS):
        cell_window = Window.partitionBy(*keys)
        rate = (F.sum("closures").over(cell_window) + PRIOR_WEIGHT * rate) / (
            F.sum("claims").over(cell_window) + PRIOR_WEIGHT
        )
        rates.append(F.struct(_cell_key(level).alias("cell"), rate.alias("rate")))
    rates_df = cells.select(F.array(*rates).alias("rates")).select(F.inline("rates"))
    return rates_df.groupBy("cell").agg(F.max("rate").alias("rate"))


def predict_closure(claims: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``closure_probability`` from each claim's finest matching cell, falling back to the heuristic score."""
    predictions = claims.withColumn("closure_probability", F.col("closure_score"))
    for level in range(len(LEVELS)):
        joined_df = skew_join(
            predictions.withColumn("cell", _cell_key(level)),
            model,
            "cell",
            spread_by="claim_id",
        )
        predictions = joined_df.withColumn(
            "closure_probability", F.coalesce("rate", "closure_probability")
        ).drop("cell", "rate")
    return predictions


def closure_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of the heuristic baseline."""
    label = F.col("closed").cast("double")
    return predictions.agg(
        F.count("*").alias("claims"),
        F.avg((F.col("closure_probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("closure_score") - label) ** 2).alias("rule_error"),
    )
