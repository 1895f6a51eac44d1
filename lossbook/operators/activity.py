"""Approximate distinct counts of policies and claims with ledger activity, from mergeable monthly sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.dates import utc_date

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def monthly_sketches(movements: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of policy and claim IDs per UTC month. Duplicate movements have no effect."""

    def build_sketch(name: str) -> Column:
        # Hash the IDs first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )

    by_month = movements.groupBy(F.trunc(utc_date("booked_at"), "month").alias("month"))
    return by_month.agg(
        build_sketch("policy_id").alias("policies"),
        build_sketch("claim_id").alias("claims"),
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ID counts per month, per year and overall, using only :func:`monthly_sketches` output."""
    period_starts = F.create_map(
        F.lit("month"),
        F.col("month"),
        F.lit("year"),
        F.trunc("month", "year"),
        F.lit("all"),
        F.lit(None),
    )
    periods = sketches.select(
        "policies", "claims", F.explode(period_starts).alias("grain", "period_start")
    )
    return periods.groupBy("grain", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("policies")).alias("policy_count"),
        F.hll_sketch_estimate(F.hll_union_agg("claims")).alias("claim_count"),
    )
