"""Customer-level aggregates: loss experience, and distinct customer counts for every grouping set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.money import ratio
from lossbook.functions.values import null_to_zero, sum_columns
from lossbook.operators.claims import aggregate_claims_by_policy
from lossbook.operators.frames import union_all
from lossbook.operators.metric_view import MetricView
from lossbook.operators.performance import all_groupings

CUBE_DIMENSIONS = ("line_of_business", "region", "underwriting_year", "broker")


def account_loss_experience(
    insureds: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Aggregate premium and losses per insured, with zeros for insureds that have no policies.

    Each side is pre-aggregated by the join key, so neither join is skewed.
    """
    open_claim_count = F.count_if(F.col("claim_status") == "Open").alias("open_claims")
    per_policy = aggregate_claims_by_policy(
        claims, open_claim_count, F.max("loss_date").alias("last_loss_date")
    )
    metrics = [
        "policy_count",
        "claim_count",
        "open_claims",
        "earned_premium",
        "incurred_loss",
    ]
    per_customer = (
        policies.withColumn("policy_count", F.lit(1))
        .join(per_policy, "policy_id", "left")
        .groupBy("customer_id")
        .agg(*sum_columns(*metrics), F.max("last_loss_date").alias("last_loss_date"))
    )
    accounts = insureds.join(per_customer, "customer_id", "left").withColumns(
        {m: null_to_zero(m) for m in metrics}
    )
    loss_ratio = ratio("incurred_loss", "earned_premium").alias("loss_ratio")
    return accounts.select("customer_id", *metrics, loss_ratio, "last_loss_date")


def kpi_cube(view: MetricView, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the governed loss ratio and distinct customer count for every subset of :data:`CUBE_DIMENSIONS`.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with values 8, 4, 2 and 1 in dimension order.
    """
    measures = ["policy_count", "earned_premium", "incurred_loss", "loss_ratio"]
    slices = view.slices(measures, all_groupings(CUBE_DIMENSIONS)).withColumnRenamed(
        "grouping", "rolled_up"
    )
    metrics = [measures[0], "customer_count", *measures[1:]]
    combined = union_all([slices, _count_customers_per_slice(policies, customers)])
    cube = combined.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        *[F.max(name).alias(name) for name in metrics]
    )
    return cube.fillna({"customer_count": 0})


def _count_customers_per_slice(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct customers without shuffling sixteen copies of every policy.

    Distinct dimension combinations are repartitioned by customer once, then rolled up within each partition.
    Each customer has one region, so counts are additive across regions.
    """
    policy_dimensions = [name for name in CUBE_DIMENSIONS if name != "region"]
    combinations = (
        policies.where(F.col("customer_id").isNotNull())
        .select("customer_id", *policy_dimensions)
        .distinct()
    )
    regions = customers.select("customer_id", "region")
    with_region = combinations.repartition("customer_id").join(
        regions, "customer_id", "left"
    )
    customer_slices = _expand_grouping_sets(
        with_region.withColumn("rolled_up", F.lit(0)), policy_dimensions
    ).distinct()
    per_region = customer_slices.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("customer_count")
    )
    return (
        _expand_grouping_sets(per_region, ["region"])
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_columns("customer_count"))
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one per grouping set of ``dimensions``, with rolled-up dimensions set to null."""
    for name in dimensions:
        bit = 1 << CUBE_DIMENSIONS[::-1].index(name)
        df = df.withColumn("_bit", F.explode(F.lit([0, bit])))
        dimension_value = F.when(F.col("_bit") == 0, F.col(name))
        df = df.withColumns(
            {name: dimension_value, "rolled_up": F.col("rolled_up") + F.col("_bit")}
        ).drop("_bit")
    return df
