"""Test fitted models and iterative solvers against brute force, their defining equations or holdout claims."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from lossbook.basis import TARGET_LOSS_RATIOS, VALUATION_DATE
from lossbook.book import Book
from lossbook.job import as_report
from lossbook.models import cause, solvers
from lossbook.models.frequency import RATING_FACTORS
from lossbook.plans import calibration, models
from lossbook.sources.inputs import read_input
from tests.books import FIVE_POLICY_BOOK, generate_edge_case_book, rows
from tests.support import assert_same_rows, rows_by_key, records

parametrize_books = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def load_pandas_frames(spark, data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the valued policies and the claims inner-joined to them as pandas DataFrames."""
    book = Book.open(spark, data_dir)
    policies = as_report(book.policies(regional=True)).toPandas()
    claims = as_report(book.claims().drop("line_of_business")).toPandas()
    return policies, claims.merge(policies, on="policy_id")


def filter_calibration_claims(claims: pd.DataFrame) -> pd.DataFrame:
    return claims[
        (claims.incurred_loss > 0) & claims.line_of_business.isin(TARGET_LOSS_RATIOS)
    ]


def target_loss(policies: pd.DataFrame, line: str) -> float:
    return (
        float(TARGET_LOSS_RATIOS[line])
        * policies[policies.line_of_business == line].earned_premium.sum()
    )


@parametrize_books
def test_calibration_meets_line_targets_and_preserves_region_shares(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    policies, claims = load_pandas_frames(spark, data_dir)
    cells = (
        calibration.calibrate_line_and_region(spark, data_dir)
        .toPandas()
        .fillna({"region": "none"})
    )
    eligible = filter_calibration_claims(claims).fillna({"region": "none"})
    keys = ["line_of_business", "region"]
    assert cells.set_index(keys).incurred_loss.to_dict() == approx(
        eligible.groupby(keys).incurred_loss.sum().to_dict()
    )
    assert cells.converged.all()
    for line, calibrated in (
        cells.groupby("line_of_business").calibrated_loss.sum().items()
    ):
        assert calibrated == approx(target_loss(policies, line), rel=1e-9)
    regions = cells.groupby("region")[["incurred_loss", "calibrated_loss"]].sum()
    assert list((regions / regions.sum()).calibrated_loss) == approx(
        list((regions / regions.sum()).incurred_loss)
    )


def balance(table: np.ndarray, row_totals: np.ndarray) -> np.ndarray | None:
    column_totals = table.sum(axis=0) * row_totals.sum() / table.sum()

    def compute_shares(factors: np.ndarray) -> np.ndarray:
        return table * factors[:, None] / (factors @ table)

    def compute_row_totals(factors: np.ndarray) -> solvers.RowTotals:
        dominant_rows = ((table > 0) * factors[:, None]).argmax(axis=0)
        overlaps = compute_shares(factors) * column_totals @ compute_shares(factors).T
        return solvers.RowTotals(
            overlaps, np.bincount(dominant_rows, column_totals, len(table))
        )

    row_factors = solvers.fit_row_factors(
        compute_row_totals, row_totals, row_totals / table.sum(axis=1)
    )
    return None if row_factors is None else compute_shares(row_factors) * column_totals


def test_balancing_only_rescales_rows_and_columns():
    rng = np.random.default_rng(4)
    for _ in range(300):
        table = (
            rng.lognormal(10, 3, (4, 6)) * (rng.random((4, 6)) < 0.6)
            + np.eye(4, 6)
            + np.eye(4, 6, 2)
        )
        # Any rescaling that preserves the column shares gives row totals that are known to be feasible.
        expected = table * rng.lognormal(0, 2, (4, 1))
        expected *= 3 * table.sum(axis=0) / expected.sum(axis=0)
        fitted = balance(table, expected.sum(axis=1))
        assert fitted.sum(axis=1) == approx(expected.sum(axis=1), rel=1e-7)
        assert fitted == approx(expected, rel=1e-3, abs=1e-7 * expected.sum())


def test_balancing_reports_infeasible_targets(spark, five_policies_dir, inputs):
    assert balance(np.array([[1.0, 0.0], [1.0, 8.0]]), np.array([3.0, 7.0])) is None
    refunded = [
        {**policy, "written_premium": 0} for policy in FIVE_POLICY_BOOK["policies"]
    ]
    zero_premium_df = calibration.calibrate_line_and_region(
        spark, inputs(**{**FIVE_POLICY_BOOK, "policies": refunded})
    )
    assert (
        zero_premium_df.select("calibrated_loss", "converged").collect()
        == [(None, False)] * 2
    )
    # Each line's losses are in a separate region, so meeting both targets cannot preserve the region shares.
    cells = calibration.calibrate_line_and_region(spark, five_policies_dir)
    assert cells.select("calibrated_loss", "converged").collect() == [(None, False)] * 2


@parametrize_books
def test_calibration_within_limits_matches_bisection(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    policies, claims = load_pandas_frames(spark, data_dir)
    eligible = filter_calibration_claims(claims)
    result = rows_by_key(
        calibration.calibrate_within_limits(spark, data_dir), "line_of_business"
    )
    assert set(result) == set(eligible.line_of_business)
    for line, line_claims in eligible.groupby("line_of_business"):
        limits = line_claims.sum_insured.where(line_claims.sum_insured > 0, np.inf)
        target = target_loss(policies, line)
        low, high = 0.0, 1000.0
        for _ in range(80):
            middle = (low + high) / 2
            meets_target = (
                np.minimum(middle * line_claims.incurred_loss, limits).sum() >= target
            )
            low, high = (low, middle) if meets_target else (middle, high)
        cost = np.minimum(high * line_claims.incurred_loss, limits).sum()
        assert list(result[line].values()) == [
            line,
            approx(target),
            approx(high, rel=1e-9),
            approx(cost),
            high < 1000,
        ]


def test_calibration_within_limits_handles_boundary_cases(spark, inputs):
    policies = rows(
        "policy_id line_of_business inception_date written_premium sum_insured",
        ("meets", "Motor", "2020-01-01", 100, 72),
        ("misses", "Marine", "2020-01-01", 100, 57.99),
        ("refunded", "Property", "2020-01-01", -100, 10),
        ("unlimited", "Liability", "2020-01-01", 100, 0),
    )
    claims = [
        {
            "policy_id": policy["policy_id"],
            "loss_date": "2020-06-01",
            "incurred_loss": 7,
        }
        for policy in policies
    ]
    assert sorted(
        calibration.calibrate_within_limits(
            spark, inputs(policies=policies, claims=claims)
        ).collect()
    ) == [
        ("Liability", 69, 69 / 7, 69, True),
        ("Marine", 58, 1000, 57.99, False),
        ("Motor", 72, 72 / 7, 72, True),
        ("Property", -61, 0, 0, True),
    ]


@parametrize_books
def test_expected_claims_match_marginal_totals_and_saved_factors(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    cells = models.fit_claim_frequency(spark, data_dir, output_dir=tmp_path).toPandas()
    policies, claims = load_pandas_frames(spark, data_dir)
    exposed = policies[
        policies.inception_date.notna() & (policies.inception_date < VALUATION_DATE)
    ]
    exposure_days = sum(
        min((VALUATION_DATE - inception).days, 365)
        for inception in exposed.inception_date
    )
    assert cells.exposure.sum() == approx(exposure_days / 365)
    assert cells.claim_count.sum() == claims.policy_id.isin(exposed.policy_id).sum()

    factors = rows_by_key(
        spark.read.parquet(str(tmp_path / "frequency_model/factors")),
        "rating_factor",
        "level",
    )
    product = np.ones(len(cells))
    for factor_name in ("line_of_business", "segment", "industry"):
        level_totals = cells.groupby(factor_name, dropna=False)[
            ["claim_count", "expected_claims"]
        ].sum()
        assert list(level_totals.expected_claims) == approx(
            list(level_totals.claim_count), abs=1e-3
        )
        product *= [
            factors[factor_name, level]["factor"] for level in cells[factor_name]
        ]
    assert list(cells.expected_frequency) == approx(list(product))


def test_distributed_frequency_fit_matches_driver_fit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = rows_by_key(
        models.fit_claim_frequency(spark, awkward_dir), *RATING_FACTORS
    )
    monkeypatch.setattr("lossbook.models.frequency.LEVEL_BYTES_HELD", 0)
    monkeypatch.delattr("lossbook.models.frequency._fit_few")
    cells = rows_by_key(
        models.fit_claim_frequency(spark, awkward_dir, output_dir=tmp_path),
        *RATING_FACTORS,
    )
    factors = rows_by_key(
        spark.read.parquet(str(tmp_path / "frequency_model/factors")),
        "rating_factor",
        "level",
    )
    assert cells.keys() == expected.keys()
    for levels, cell in cells.items():
        assert cell["expected_claims"] == approx(
            expected[levels]["expected_claims"], rel=2e-3, abs=0.02
        )
        product = np.prod(
            [factors[level]["factor"] for level in zip(RATING_FACTORS, levels)]
        )
        assert cell["expected_frequency"] == approx(product)


def test_fit_with_diverging_factors_matches_totals_or_raises(monkeypatch):
    # Three cells over two factors. The fitted value for the zero-claim cell reaches 0 only in the limit.
    design = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 0, 1]])
    claims = np.array([900.0, 0.0, 4.0])

    def fit() -> np.ndarray:
        return solvers.fit_marginal_totals(
            lambda coef: np.exp(design @ coef) @ design, claims @ design, np.zeros(4), 2
        )

    assert np.exp(design @ fit()) == approx(claims, abs=2e-3)
    monkeypatch.setattr(solvers, "MAX_STEPS", 3)
    with pytest.raises(solvers.NotConvergedError):
        fit()


def test_report_lag_fit_maximises_likelihood_and_estimates_unreported_claims(
    spark, inputs
):
    rng = random.Random(5)
    simulated = [
        (rng.randrange(200), int(rng.expovariate(1 / 90))) for _ in range(4_000)
    ]
    reported = [(window, lag) for window, lag in simulated if lag <= window]
    edge_cases = {
        None: [(50, 0)] * 30,
        "today": [(0, 0)] * 30,
        "at last": [(9, 9)] * 30,
        "few": [(9, 1)] * 29,
    }
    claims = [
        {
            "line_of_business": line,
            "loss_date": VALUATION_DATE - timedelta(window),
            "report_date": VALUATION_DATE + timedelta(lag - window),
        }
        for line, delays in {"slow": simulated, **edge_cases}.items()
        for window, lag in [*delays, (5, -1)]
    ]
    fits = rows_by_key(
        models.fit_report_lag(spark, inputs(claims=claims)), "line_of_business"
    )
    slow = fits.pop("slow")
    assert {line: fit["fitted_lag"] for line, fit in fits.items()} == approx(
        {None: 1, "today": 1, "at last": 1000}
    )

    def cdf(days, mean):
        return 1 - math.exp(-(days + 1) / mean)

    def log_likelihood(mean):
        return sum(
            math.log((cdf(lag, mean) - cdf(lag - 1, mean)) / cdf(window, mean))
            for window, lag in reported
        )

    mean = slow["fitted_lag"]
    assert log_likelihood(mean) > max(
        log_likelihood(mean - 0.01), log_likelihood(mean + 0.01)
    )
    assert (slow["claim_count"], slow["observed_lag"]) == (
        len(reported),
        approx(np.mean([lag for _, lag in reported])),
    )
    assert slow["ultimate_claims"] == approx(
        sum(1 / cdf(window, mean) for window, _ in reported)
    )
    assert (mean, slow["ultimate_claims"]) == approx((90, len(simulated)), rel=0.1)


def test_severity_trend_is_zero_when_each_cause_has_one_loss_date(spark, inputs):
    claims = [
        {
            "cause_of_loss": f"cause {n % 3}",
            "loss_date": date(2021 + n % 3, 7, 7),
            "incurred_loss": n + 1,
        }
        for n in range(33)
    ]
    assert [
        row.trend
        for row in models.fit_claim_severity(spark, inputs(claims=claims)).collect()
    ] == [0.0] * 3


def test_closure_model_beats_baseline_on_holdout(spark, sample_dir, tmp_path):
    predictions = models.predict_claim_closure(spark, sample_dir, output_dir=tmp_path)
    holdout = predictions.join(
        read_input(spark, sample_dir, "claims"), "claim_id"
    ).toPandas()
    baseline = (
        0.35 + holdout.age_days / 730 - 0.25 * (holdout.line_of_business == "Liability")
    ).clip(0.1, 0.95)
    brier_scores = [
        ((probs - holdout.closed) ** 2).mean()
        for probs in (holdout.closure_probability, baseline)
    ]
    assert brier_scores[0] < 0.9 * brier_scores[1]
    assert spark.read.parquet(str(tmp_path / "closure_model/scores")).first() == approx(
        (len(holdout), *brier_scores)
    )


def test_cause_model_is_accurate_on_holdout_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    predictions = models.impute_cause_of_loss(spark, sample_dir, output_dir=tmp_path)
    matches = [
        row.predicted_cause == row.cause_of_loss
        for row in predictions.where("role = 'holdout'").collect()
    ]
    assert np.mean(matches) > 0.7
    assert spark.read.parquet(str(tmp_path / "cause_model/scores")).first() == approx(
        (len(matches), np.mean(matches))
    )

    uppercased_df = read_input(spark, sample_dir, "claims").withColumn(
        "loss_note", F.upper("loss_note")
    )
    loaded_model = PipelineModel.load(str(tmp_path / "cause_model/model"))
    rescored_df = cause.predict_cause(
        uppercased_df.where("cause_of_loss IS NULL"), loaded_model
    )
    columns = ["claim_id", "predicted_cause", "confidence"]
    assert_same_rows(
        rescored_df.select(columns),
        predictions.where("role = 'missing'").select(columns),
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, inputs):
    claims = generate_edge_case_book()["claims"]

    def relabel_holdout(claim):
        status = {"Open": "Closed", "Closed": "Open"}.get(claim["claim_status"])
        new_labels = {
            "claim_status": status,
            "cause_of_loss": None if claim["cause_of_loss"] is None else "Meteor",
        }
        return {**claim, **new_labels} if claim["claim_id"][-1] in "05" else claim

    data_dirs = [inputs(claims=claims), inputs(claims=map(relabel_holdout, claims))]
    closures = [
        models.predict_claim_closure(spark, data_dir).drop("closed")
        for data_dir in data_dirs
    ]
    causes = [
        models.impute_cause_of_loss(spark, data_dir).drop("cause_of_loss")
        for data_dir in data_dirs
    ]
    assert_same_rows(*closures)
    assert_same_rows(*causes)
    assert all(0 <= row["closure_probability"] <= 1 for row in records(closures[0]))
    assert all(
        row["predicted_cause"] is not None and 0 <= row["confidence"] <= 1
        for row in records(causes[0])
    )
    role_counts = Counter(row["role"] for row in records(causes[0]))
    assert role_counts["missing"] == sum(
        claim["cause_of_loss"] is None for claim in claims
    )


def test_models_handle_little_or_no_training_data(spark, inputs):
    holdout_claim = {
        "claim_id": "CLM-5",
        "report_date": "2026-01-31",
        "claim_status": "Open",
    }
    holdout_only_dir = inputs(claims=[holdout_claim])
    assert models.predict_claim_closure(spark, holdout_only_dir).collect() == [
        ("CLM-5", 0, False, 0.35)
    ]
    assert models.impute_cause_of_loss(spark, holdout_only_dir).collect() == [
        ("CLM-5", "missing", None, None, 0.0)
    ]
    single_cause_dir = inputs(
        claims=[holdout_claim, {"claim_id": "CLM-1", "cause_of_loss": "Fire"}]
    )
    assert models.impute_cause_of_loss(spark, single_cause_dir).collect() == [
        ("CLM-5", "missing", None, "Fire", 1.0)
    ]
