"""Estimate the sampling uncertainty of loss ratios by bootstrapping the policies in each group."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.money import ratio
from lossbook.functions.values import sum_columns
from lossbook.sources.workspace import materialize

# Smaller groups get no interval: the bootstrap is unreliable with too few policies.
MIN_POLICIES = 200

_AMOUNT_COLUMNS = ("incurred_loss", "earned_premium")
_WEIGHT_BATCH_SIZE = 1 << 18


def loss_ratio_interval(
    portfolio: DataFrame, by: Sequence[str], num_resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return each group's loss ratio with its bootstrap standard error and 5th and 95th percentiles.

    Uses a Poisson bootstrap: each resample gives every policy a Poisson(1) weight. This approximates sampling
    with replacement while treating policies independently, so a group of any size can be spread across all tasks.

    Args:
        portfolio: One row per policy, with ``earned_premium`` and ``incurred_loss``.
    """
    group_key = F.to_json(F.struct(*by)).alias("group")
    policy_hash = F.xxhash64(F.lit(seed), "policy_id").alias("ticket")
    policies = materialize(
        portfolio.where(F.col("earned_premium") > 0).select(
            *by, group_key, policy_hash, *_AMOUNT_COLUMNS
        )
    )

    resampled_ratio = F.try_divide(*map(F.sum, _AMOUNT_COLUMNS)).alias("ratio")
    resamples = (
        _bootstrap_partial_sums(policies, num_resamples)
        .groupBy("group", "redraw")
        .agg(resampled_ratio)
    )
    # One value per resample. Sort before summing so that floating-point results are identical across runs.
    ratios = F.sort_array(F.collect_list("ratio"))
    stats = resamples.groupBy("group").agg(
        ratios.alias("ratios"), F.percentile("ratio", [0.05, 0.95]).alias("range")
    )
    mean = F.try_divide(
        F.aggregate("ratios", F.lit(0.0), lambda acc, x: acc + x), F.size("ratios")
    )
    sum_of_squares = F.aggregate(
        "ratios", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) ** 2
    )
    metrics = {
        "standard_error": F.sqrt(F.try_divide(sum_of_squares, F.size("ratios") - 1)),
        "low": F.col("range")[0],
        "high": F.col("range")[1],
    }
    group_totals = policies.groupBy(*by, "group").agg(
        F.count("*").alias("policy_count"), *sum_columns(*_AMOUNT_COLUMNS)
    )
    return group_totals.join(stats.withColumn("mean", mean), "group").select(
        *by,
        "policy_count",
        ratio(*_AMOUNT_COLUMNS).alias("loss_ratio"),
        *[
            F.when(F.col("policy_count") >= MIN_POLICIES, metric).alias(name)
            for name, metric in metrics.items()
        ],
    )


def _bootstrap_partial_sums(policies: DataFrame, num_resamples: int) -> DataFrame:
    """Compute partial sums per ``group`` and ``redraw``, in whole cents so that doubles add them exactly."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    # Multiply-shift hashing: the top bits of a policy's hash times a random odd number give its uniform draw.
    multipliers = (
        np.random.default_rng(0).integers(1 << 63, size=num_resamples, dtype=np.uint64)
        * 2
        + 1
    )
    chunk_size = max(1, _WEIGHT_BATCH_SIZE // num_resamples)

    # Nested so that it is pickled by value and executors need not import this package.
    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, hashes = batch["group"].dictionary_encode(), batch[
                "ticket"
            ].to_numpy().view(np.uint64)
            cents = np.array(
                [batch[name].fill_null(0).to_numpy() for name in _AMOUNT_COLUMNS]
            )
            for group_index, group_key in enumerate(groups.dictionary):
                row_indices = np.flatnonzero(groups.indices.to_numpy() == group_index)
                chunks = np.split(
                    row_indices, range(chunk_size, len(row_indices), chunk_size)
                )
                sums = sum(
                    cents[:, chunk]
                    @ weight_lookup[np.outer(hashes[chunk], multipliers) >> 48]
                    for chunk in chunks
                )
                yield pa.record_batch(
                    [
                        pa.repeat(group_key, num_resamples),
                        np.arange(num_resamples),
                        *sums,
                    ],
                    ["group", "redraw", *_AMOUNT_COLUMNS],
                )

    amounts_in_cents = [
        (F.col(name) * 100).cast("double").alias(name) for name in _AMOUNT_COLUMNS
    ]
    sorted_policies = policies.select(
        "group", "ticket", *amounts_in_cents
    ).sortWithinPartitions("group")
    return sorted_policies.mapInArrow(
        compute_weighted_sums,
        "group string, redraw long, incurred_loss double, earned_premium double",
    )
