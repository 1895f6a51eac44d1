"""Check sketches, audit sampling and bootstrap intervals against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from lossbook.book import Book
from lossbook.job import as_report
from lossbook.models.uncertainty import loss_ratio_interval
from lossbook.operators.activity import estimate_active_counts
from lossbook.operators.audit import audit_sample
from lossbook.operators.losses import SEVERITY_QUANTILES
from lossbook.plans import claims, ledger, models
from lossbook.sources.inputs import read_input
from tests.support import assert_same_rows, rows_by_key, records

parametrize_books = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


@parametrize_books
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for claim in (
        as_report(Book.open(spark, data_dir).claims())
        .dropna(subset="incurred_loss")
        .collect()
    ):
        groups[claim.line_of_business, claim.loss_date.year].append(claim.incurred_loss)
    estimates = rows_by_key(
        claims.approx_severity_quantiles(spark, data_dir),
        "line_of_business",
        "loss_year",
    )
    assert set(estimates) == set(groups)
    for key, amounts in groups.items():
        assert estimates[key]["claim_count"] == len(amounts)
        for name, probability in SEVERITY_QUANTILES.items():
            estimate = estimates[key][name]
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.001) * len(amounts) - 1
            )


@parametrize_books
def test_active_counts_are_within_tolerance_and_match_stored_sketches(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    movements_by_period = defaultdict(list)
    for movement in records(read_input(spark, data_dir, "claim_movements")):
        month = movement["booked_at"].date().replace(day=1)
        for period in [
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ]:
            movements_by_period[period].append(movement)
    result = ledger.approx_active_policies(spark, data_dir, output_dir=tmp_path)
    estimates = rows_by_key(result, "grain", "period_start")
    assert set(estimates) == set(movements_by_period)
    for period, movements in movements_by_period.items():
        for entity in ("policy", "claim"):
            exact_count = len(
                {movement[f"{entity}_id"] for movement in movements} - {None}
            )
            assert estimates[period][f"{entity}_count"] == approx(
                exact_count, rel=0.03, abs=1
            )
    assert_same_rows(
        estimate_active_counts(
            spark.read.parquet(str(tmp_path / "ledger_activity/monthly_sketches"))
        ),
        result,
    )


@parametrize_books
def test_audit_sample_selects_all_large_losses_and_lowest_hashes_per_line(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    population = Book.open(spark, data_dir).claims()
    expected = {}
    claim_ids_by_line = defaultdict(list)
    for claim in population.orderBy(
        F.xxhash64(F.lit(9).cast("long"), "claim_id")
    ).collect():
        if claim.large_loss_flag:
            expected[claim.claim_id] = ("large", 1)
        else:
            claim_ids_by_line[claim.line_of_business].append(claim.claim_id)
    for ranked_ids in claim_ids_by_line.values():
        sample_size = math.ceil(len(ranked_ids) / 50)
        expected |= dict.fromkeys(
            ranked_ids[:sample_size], ("attritional", len(ranked_ids) / sample_size)
        )

    sample = claims.claims_audit_sample(spark, data_dir, seed=9)
    assert {
        key: (row["stratum"], row["weight"])
        for key, row in rows_by_key(sample, "claim_id").items()
    } == expected
    assert_same_rows(as_report(audit_sample(population.repartition(5), seed=9)), sample)


def test_audit_sample_has_exact_size_and_is_uniform_with_dense_hash_buckets(spark):
    population = spark.range(200_001).selectExpr(
        "string(id) AS claim_id",
        "'Motor' AS line_of_business",
        "id AS incurred_loss",
        "false AS large_loss_flag",
    )
    sample_a, sample_b = (
        {row.incurred_loss for row in audit_sample(population, seed).collect()}
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 4_001
    assert len(sample_a & sample_b) == approx(4_001 / 50, abs=40)
    for decile, count in Counter(loss // 20_001 for loss in sample_a).items():
        assert count == approx(400, abs=80), decile


@parametrize_books
def test_bootstrap_interval_agrees_with_delta_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for policy in (
        as_report(Book.open(spark, data_dir).portfolio_view().rows)
        .where("earned_premium > 0")
        .collect()
    ):
        groups[policy.line_of_business, policy.underwriting_year].append(
            (policy.incurred_loss, policy.earned_premium)
        )
    intervals = rows_by_key(
        models.loss_ratio_interval(spark, data_dir),
        "line_of_business",
        "underwriting_year",
    )
    assert set(intervals) == set(groups)
    for key, row in intervals.items():
        incurred, earned = np.array(groups[key]).T
        ratio = incurred.sum() / earned.sum()
        standard_error = np.linalg.norm(incurred - ratio * earned) / earned.sum()
        assert (row["policy_count"], row["loss_ratio"]) == (len(earned), approx(ratio))
        if len(earned) < 200:
            assert (row["standard_error"], row["low"], row["high"]) == (
                None,
                None,
                None,
            )
        else:
            assert row["standard_error"] == approx(standard_error, rel=0.15)
            assert 0.8 < (ratio - row["low"]) / standard_error < 2.6
            assert 0.8 < (row["high"] - ratio) / standard_error < 2.6


def test_large_group_bootstrap_matches_naive_resampling_regardless_of_partitioning(
    spark,
):
    portfolio = spark.range(60_000).select(
        F.col("id").cast("string").alias("policy_id"),
        F.lit("Motor").alias("line"),
        (F.col("id") % 90 + 10).alias("earned_premium"),
        F.when(F.col("id") % 7 == 0, F.col("id") % 500)
        .otherwise(0)
        .alias("incurred_loss"),
    )
    result = loss_ratio_interval(portfolio, ["line"]).first()
    assert loss_ratio_interval(portfolio.repartition(3), ["line"]).first() == result

    incurred, earned = (
        portfolio.select("incurred_loss", "earned_premium").toPandas().to_numpy().T
    )
    rng = np.random.default_rng(6)
    ratios = [
        incurred[indices].sum() / earned[indices].sum()
        for indices in rng.integers(60_000, size=(300, 60_000))
    ]
    assert result.standard_error == approx(np.std(ratios), rel=0.15)
