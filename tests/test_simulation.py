"""Tests that the synthetic loss run matches the moments of the distributions it is sampled from."""

import math
from datetime import date, timedelta

import numpy as np
from pytest import approx

from lossbook.basis import RECOVERABLE_CAUSES, SEASONAL_FACTORS
from lossbook.models.simulation import PROFILES
from lossbook.plans import models, publishing
from tests.books import FIVE_POLICY_BOOK
from tests.support import assert_same_rows, records


def test_frequency_seasonality_report_lag_and_severity_match_distributions(
    spark, inputs
):
    policies_per_line = 8000
    lines = [*PROFILES, "Cyber"]
    policies = [
        {"policy_id": f"p{n}", "line_of_business": line, "inception_date": "2023-01-01"}
        for n, line in enumerate(lines * policies_per_line)
    ]
    claims_pdf = models.simulate_loss_run(spark, inputs(policies=policies)).toPandas()
    months = np.array(
        [(date(2023, 1, 1) + timedelta(day)).month - 1 for day in range(365)]
    )
    accepted_share_by_month = np.bincount(months) * SEASONAL_FACTORS / 1.25 / 365
    log_shocks = np.log(np.linspace(8, 25, 1000))

    assert set(claims_pdf.line_of_business) == set(PROFILES)
    for line, group in claims_pdf.groupby("line_of_business"):
        profile = PROFILES[line]
        tolerance = 4 / math.sqrt(len(group))
        expected = policies_per_line * profile.frequency * accepted_share_by_month
        assert len(group) == approx(expected.sum(), rel=tolerance)
        assert (
            np.abs(np.bincount([day.month - 1 for day in group.loss_date]) - expected)
            < 4 * np.sqrt(expected)
        ).all()
        assert np.mean(
            [lag.days for lag in group.report_date - group.loss_date]
        ) == approx(profile.mean_lag - 0.5, rel=tolerance)
        log_loss = np.log(group.incurred_loss)
        assert log_loss.mean() == approx(
            profile.log_size + 0.012 * log_shocks.mean(), abs=tolerance * log_loss.std()
        )
        assert log_loss.var() == approx(
            profile.log_spread**2 + 0.012 * (log_shocks**2).mean(), rel=1.5 * tolerance
        )


def test_simulated_claims_are_deterministic_and_pass_certification(
    spark, inputs, tmp_path
):
    policies = [
        {**policy, "policy_id": f"p{n}"}
        for n, policy in enumerate(FIVE_POLICY_BOOK["policies"] * 100)
    ]
    simulated_df = models.simulate_loss_run(
        spark, inputs(policies=policies), seed=7, output_dir=tmp_path
    )
    assert_same_rows(
        simulated_df,
        models.simulate_loss_run(spark, inputs(policies=policies[::-1]), seed=7),
    )

    claims = records(
        spark.read.parquet(str(tmp_path / "simulated_loss_run/claims.parquet")).drop(
            "claim_no"
        )
    )
    assert {claim["claim_id"] for claim in claims} == {
        f"CLM-{3_000_000 + n}" for n in range(len(claims))
    }
    assert all(
        claim["cause_of_loss"] in PROFILES[claim["line_of_business"]].causes
        for claim in claims
    )
    assert (
        set()
        < {claim["cause_of_loss"] for claim in claims if claim["recovery_amount"]}
        <= set(RECOVERABLE_CAUSES)
    )
    report_df = publishing.certify_gold_tables(
        spark, inputs(**{**FIVE_POLICY_BOOK, "policies": policies, "claims": claims})
    )
    assert report_df.select("table_name", "row_count", "certified").first() == (
        "claims",
        len(claims),
        True,
    )
