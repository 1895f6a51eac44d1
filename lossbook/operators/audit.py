"""Deterministic stratified sampling of the loss run for audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.values import integer_divide
from lossbook.operators.frames import null_safe_join
from lossbook.operators.skew import broadcast_if_small

# Claims are counted in 2 ** _BUCKET_BITS hash ranges per line of business.
_BUCKET_BITS = 14


def audit_sample(claims: DataFrame, seed: int, one_in: int = 50) -> DataFrame:
    """Sample every large loss, and exactly one in ``one_in`` of each line's other claims, rounded up.

    ``weight`` is the number of claims that a sampled claim represents. Each claim ID is hashed with the
    seed, and the lowest hashes in each line are selected. Counts per hash range identify the buckets
    that contain selected claims, so only those buckets are shuffled and no line needs a full sort.
    """
    output_columns = ["claim_id", "line_of_business", "incurred_loss"]
    is_large = F.col("large_loss_flag").eqNullSafe(True)
    large_losses = claims.where(is_large).select(
        *output_columns, F.lit("large").alias("stratum"), F.lit(1.0).alias("weight")
    )

    claim_hash = F.xxhash64(F.lit(seed).cast("long"), "claim_id")
    bucket_keys = ["line_of_business", "bucket"]
    candidates = claims.where(~is_large).select(
        *output_columns,
        claim_hash.alias("ticket"),
        F.shiftright(claim_hash, 64 - _BUCKET_BITS).alias("bucket"),
    )
    lob_window = Window.partitionBy("line_of_business")
    population = F.sum("count").over(lob_window)
    bucket_stats = (
        candidates.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            population.alias("population"),
            integer_divide(population + one_in - 1, one_in).alias("winners"),
            (F.sum("count").over(lob_window.orderBy("bucket")) - F.col("count")).alias(
                "ahead"
            ),
        )
    )
    selected_buckets = broadcast_if_small(
        bucket_stats.where(F.col("ahead") < F.col("winners"))
    )

    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", "claim_id")
    )
    ranked = null_safe_join(candidates, selected_buckets, bucket_keys).withColumn(
        "place", rank
    )
    sampled = ranked.where(F.col("place") <= F.col("winners")).select(
        *output_columns,
        F.lit("attritional").alias("stratum"),
        (F.col("population") / F.col("winners")).alias("weight"),
    )
    return large_losses.unionByName(sampled)
