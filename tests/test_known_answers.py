"""Check results for a five-policy book against hand-calculated values."""

from datetime import date
from decimal import Decimal

from pytest import approx, raises

from lossbook.book import Book
from lossbook.operators.calibration import calibrate_losses
from lossbook.operators.performance import kpis_by_lob
from lossbook.operators.quality import CLAIM_RULES, check_invariants
from lossbook.operators.views import mv_portfolio
from lossbook.plans import calibration, claims, periods, portfolio, preparation
from tests.support import rows_by_key, records


def test_earned_premium_is_prorated_daily(spark, five_policies_dir):
    policies = rows_by_key(
        preparation.prepare_policies(spark, five_policies_dir), "policy_id"
    )
    assert {
        key: (row["earned_premium"], row["policy_status"])
        for key, row in policies.items()
    } == {
        "a": (1200, "Expired"),
        "b": (1830, "Active"),
        "c": (2400, "Active"),
        "d": (500_000, "Cancelled"),
        "e": (0, "Active"),
    }
    assert policies["a"]["expiry_date"] == date(2024, 12, 31)


def test_earlier_valuation_date_reduces_earned_premium_and_claim_count(
    spark, five_policies_dir
):
    (totals,) = records(
        portfolio.portfolio_truth(
            spark, five_policies_dir, valuation_date=date(2023, 10, 20)
        )
    )
    # The only policy in force is 219 days (three fifths) into its term.
    assert (totals["loss_ratio"], totals["claims"]) == (0.8333, 1)


def test_premium_schedule_earns_one_twelfth_per_month(spark, five_policies_dir):
    month_counts = (
        preparation.premium_schedule(spark, five_policies_dir)
        .groupBy("policy_id", "earned_premium_month")
        .count()
    )
    expected = [
        ("a", 100, 12),
        ("b", 304.17, 6),
        ("c", 200, 12),
        ("d", 41666.67, 12),
        ("e", 100, 1),
    ]
    assert sorted(month_counts.collect()) == expected


def test_kpis_are_sorted_worst_first_with_null_ratios_last(spark, five_policies_dir):
    assert portfolio.kpis_by_lob(spark, five_policies_dir).collect() == [
        ("Liability", 1.0, 1.285, 2.0, 250_000),
        ("Motor", 0.693, 0.943, 1.5, 700),
        ("Property", 0.0, 0.25, 0.0, None),
        ("Marine", None, None, 0.0, None),
    ]


def test_portfolio_totals_and_worst_region(spark, five_policies_dir):
    assert portfolio.portfolio_truth(spark, five_policies_dir).collect() == [
        (0.9934, 1.2779, 5, 5)
    ]
    assert portfolio.worst_region(spark, five_policies_dir).collect() == [
        ("DACH", approx(499_999.99 / 502_400))
    ]


def test_large_loss_threshold_is_inclusive(spark, five_policies_dir):
    splits = rows_by_key(
        portfolio.attritional_vs_large(spark, five_policies_dir),
        "line_of_business",
        "underwriting_year",
    )
    liability = splits["Liability", 2023]
    assert (liability["large_incurred"], liability["attritional_incurred"]) == (
        250_000,
        249_999.99,
    )


def test_calibration_rounds_each_amount_independently(spark, five_policies_dir):
    calibrated = rows_by_key(
        calibration.calibrate_losses(spark, five_policies_dir), "claim_id"
    )
    assert [calibrated[key]["incurred_loss"] for key in ("k1", "k2", "k3")] == [
        519.43,
        415.54,
        1246.63,
    ]
    assert (calibrated["k2"]["paid_loss"], calibrated["k2"]["case_reserve"]) == (
        103.89,
        311.66,
    )
    assert not calibrated["k4"]["large_loss_flag"]


def test_calibrated_book_meets_target_loss_ratios_and_passes_claim_rules(
    spark, five_policies_dir
):
    book = Book.open(spark, five_policies_dir)
    calibrated = calibrate_losses(book.policies(), book.claims())
    loss_ratios = kpis_by_lob(mv_portfolio(book.policies(), calibrated)).select(
        "line_of_business", "loss_ratio"
    )
    assert loss_ratios.take(2) == [("Motor", 0.72), ("Liability", 0.69)]
    assert all(
        rule.passed for rule in check_invariants(calibrated, CLAIM_RULES).collect()
    )


def test_target_loss_ratios_are_configurable(spark, five_policies_dir):
    above_target = portfolio.above_target(
        spark, five_policies_dir, targets={"Motor": Decimal("0.6557")}
    )
    assert above_target.collect() == [(2024, "Motor", 0.75, 0.6557, 0.0943, 1)]
    calibrated = rows_by_key(
        calibration.calibrate_losses(spark, five_policies_dir, targets={"Motor": 0.7}),
        "claim_id",
    )
    assert (calibrated["k1"]["incurred_loss"], calibrated["k4"]["incurred_loss"]) == (
        505,
        250_000,
    )


def test_period_grains_must_be_whole_months(spark, five_policies_dir):
    yearly = periods.period_loss_ratio(spark, five_policies_dir, grains=["year"])
    assert (
        rows_by_key(yearly, "line_of_business", "period_start")[
            "Motor", date(2024, 1, 1)
        ]["loss_ratio"]
        == 0.75
    )
    with raises(ValueError, match="week"):
        periods.period_loss_ratio(spark, five_policies_dir, grains=["week"])


def test_loss_ratio_change_is_decomposed_into_three_effects(spark, five_policies_dir):
    (motor,) = portfolio.frequency_vs_severity(spark, five_policies_dir).collect()
    assert motor == (
        "Motor",
        2025,
        *[approx(x, abs=1e-6) for x in (-0.375, 0.625, -0.344262, -0.094262)],
        "severity",
    )


def test_partial_quarter_includes_only_months_to_date(spark, five_policies_dir):
    (row,) = records(
        periods.quarter_underperformers(
            spark, five_policies_dir, valuation_date=date(2024, 1, 31)
        )
    )
    assert (row["line_of_business"], row["earned_premium"], row["incurred_loss"]) == (
        "Liability",
        41666.67,
        250_000,
    )


def test_region_filter_accepts_synonyms(spark, five_policies_dir):
    def get_claim_ids(region):
        return set(
            rows_by_key(
                claims.loss_run_for_region(spark, five_policies_dir, region=region),
                "claim_id",
            )
        )

    assert (
        get_claim_ids("UK")
        == get_claim_ids("Britain")
        == get_claim_ids(" uk ")
        == {"k1", "k2", "k3"}
    )
    assert get_claim_ids("Nordics") == get_claim_ids("fleets") == set()
