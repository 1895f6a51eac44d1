"""Tests that compare reports with hand-calculated figures, focusing on edge cases."""

from datetime import date, datetime

from pytest import approx

from lossbook.plans import (
    claims,
    ledger,
    metrics,
    models,
    portfolio,
    preparation,
    quality,
)
from tests.books import FIVE_POLICY_BOOK, rows
from tests.support import rows_by_key

LEDGER = {
    "claims": rows(
        "claim_id line_of_business loss_date",
        ("old", "Motor", "2024-11-15"),
        ("late", "Motor", "2024-12-01"),
        ("new", "Motor", "2025-10-01"),
        ("future", "Motor", "2026-01-01"),
    ),
    "claim_movements": rows(
        "movement_id claim_id booked_at claim_status paid_change reserve_change recovery_change",
        (1, "old", "2024-09-30", "Open", None, 100, None),
        (2, "old", "2025-04-01", "Closed", 80, -100, 5),
        (2, "old", "2025-04-01", "Closed", 80, -100, 5),
        (3, "old", "2025-04-01", "Open", None, None, None),
        (4, "old", "2025-05-01", None, None, None, None),
        (5, "old", "2026-01-01", "Open", 999, None, None),
        (6, "late", "2025-03-31T23:59:59", "Open", None, 70, None),
        (7, "new", "2025-12-31", "Open", 10, 30, None),
        (8, "future", "2025-12-31", "Open", 1, None, None),
    ),
}


def values(df, *key_cols: str) -> dict:
    """Map each row's key to a list of its non-key column values."""
    return {
        key: [value for name, value in row.items() if name not in key_cols]
        for key, row in rows_by_key(df, *key_cols).items()
    }


def test_pricing_clamps_rates_and_rounds_halves_away_from_zero(spark, inputs):
    submissions = rows(
        "policy_no line_of_business written_premium commission_adj expense_adj limit_multiple deductible_rate",
        (1, "Marine", 100.20, None, None, 2.5, 0.005),
        (2, "marine", -100.10, None, -0.2, 5, None),
        (8_000_000, None, 1000, 0.5, 0.5, None, 0.0125),
        (4, "Liability", None, 0, 0, 1, 1),
    )
    assert values(
        preparation.price_submissions(
            spark, inputs(policy_submissions=submissions * 2)
        ),
        "policy_no",
    ) == {
        1: ["POL-2000001", 17.54, 11.02, 251, 1],
        2: ["POL-2000002", -15.02, -6.01, -501, None],
        8_000_000: ["POL-10000000", 250, 160, None, 13],
        4: ["POL-2000004", None, None, None, None],
    }


def test_notices_split_into_paid_reserve_and_recovery(spark, inputs):
    notices = rows(
        "notice_id cause_of_loss incurred_loss closed paid_share recovery_rate",
        (1, "Theft", 250_000, True, 0.5, 0.1),
        (2, "theft", 100.01, None, 0.5, 0.1),
        (3, "Cargo Theft", -0.05, False, None, 0.5),
        (4, "Fire", None, True, 0.5, 0.1),
    )
    assert values(
        preparation.split_claim_amounts(spark, inputs(claim_notices=notices * 2)),
        "notice_id",
    ) == {
        1: ["Closed", 250_000, 0, 25_000, 225_000, True],
        2: ["Open", 50.01, 50, 0, 100.01, False],
        3: ["Open", 0, -0.05, -0.03, -0.02, False],
        4: ["Closed", None, None, None, None, None],
    }


def test_executive_readout_compares_latest_year_with_prior_year(
    spark, five_policies_dir
):
    loss_ratio = 1200 / 1830
    assert values(
        portfolio.executive_readout(spark, five_policies_dir),
        "scope",
        "line_of_business",
    ) == {
        ("line", "Motor"): approx(
            [2025, loss_ratio, 0.75, 0.72, 1, 1200, loss_ratio + 0.25, "65.6%"]
        ),
        ("line", "Marine"): [2025, None, None, 0.58, 0, None, None, None],
        ("book", None): approx(
            [
                2025,
                loss_ratio,
                0.25,
                None,
                0.5,
                1200,
                loss_ratio + 1254.5 / 4850,
                "65.6%",
            ]
        ),
    }


def test_kpi_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_customers(
    spark, five_policies_dir
):
    cube = values(
        metrics.kpi_cube(spark, five_policies_dir),
        "rolled_up",
        "line_of_business",
        "region",
        "underwriting_year",
    )
    assert (
        cube[15, None, None, None]
        == cube[14, None, None, None]
        == approx([None, 5, 3, 505_430, 502_099.99, 502_099.99 / 505_430])
    )
    assert cube[11, None, "UK & Ireland", None] == approx(
        [None, 3, 2, 3030, 2100, 2100 / 3030]
    )
    assert cube[5, "Marine", None, 2025] == [None, 1, 1, 0, 0, None]


def test_year_over_year_change_is_null_after_missing_year(spark, inputs):
    policies = [
        {
            "policy_id": f"{year}",
            "inception_date": f"{year}-01-01",
            "written_premium": 100,
        }
        for year in (2021, 2023, 2024)
    ]
    losses = rows(
        "policy_id loss_date incurred_loss",
        ("2021", "2021-02-01", 75),
        ("2023", "2023-02-01", 50),
    )
    trend_df = portfolio.year_over_year(
        spark, inputs(policies=policies, claims=losses)
    ).drop("line_of_business", "broker")
    assert values(trend_df, "underwriting_year") == {
        2021: [0.75, None, None],
        2023: [0.5, None, None],
        2024: [0, 0.5, -0.5],
    }


def test_segment_drivers_reports_rank_and_loss_share(spark, five_policies_dir):
    drivers = values(
        portfolio.segment_drivers(spark, five_policies_dir), "dimension", "segment"
    )
    book_loss_ratio = 502_099.99 / 505_430
    assert drivers["line_of_business", "Motor"] == approx(
        [2100 / 3030, book_loss_ratio, 2100 / 502_099.99, 2]
    )
    assert drivers["line_of_business", "Marine"] == approx(
        [None, book_loss_ratio, 0, None]
    )
    assert (
        drivers["broker", None] == approx([book_loss_ratio, book_loss_ratio, 1, 1])
        and len(drivers) == 7
    )


def test_loss_triangle_has_no_gaps_and_includes_movements_before_loss_date(
    spark, inputs
):
    triangle_df = ledger.loss_triangle(spark, inputs(**LEDGER)).drop("line_of_business")
    assert values(triangle_df, "loss_quarter", "age_quarters") == {
        (date(2024, 10, 1), 0): [1, 0, 100, 0],
        (date(2024, 10, 1), 1): [2, 0, 170, 0],
        **{(date(2024, 10, 1), age): [2, 80, 150, 5] for age in (2, 3, 4)},
        (date(2025, 10, 1), 0): [1, 10, 40, 0],
    }


def test_chain_ladder_applies_prior_year_development_factor(spark, inputs):
    projected = values(ledger.chain_ladder_ibnr(spark, inputs(**LEDGER)), "loss_year")
    assert projected == {
        2024: approx(["Motor", 150, 1, 150, 0]),
        2025: approx(["Motor", 40, 1.5, 60, 20]),
    }


def test_reserve_development_separates_known_and_new_claims(spark, inputs):
    assert values(ledger.reserve_development(spark, inputs(**LEDGER)), "loss_year") == {
        2024: ["Motor", 100, -20, 70, 150, 80, 5, 0, 1],
        2025: ["Motor", 0, 0, 40, 40, 10, 0, 0, 0],
    }


def test_claim_closed_and_reopened_at_same_timestamp_has_three_status_periods(
    spark, inputs
):
    history_df = ledger.claim_status_history(spark, inputs(**LEDGER)).where(
        "claim_id = 'old'"
    )
    reopened_at = datetime(2025, 4, 1)
    assert values(history_df.drop("claim_id"), "spell_no") == {
        1: ["Open", datetime(2024, 9, 30), reopened_at, 1, False],
        2: ["Closed", reopened_at, reopened_at, 1, False],
        3: ["Open", reopened_at, None, 2, True],
    }


def test_long_storm_is_split_into_multiple_catastrophe_events(spark, inputs):
    losses = rows(
        "policy_id loss_date cause_of_loss incurred_loss",
        ("a", "2025-01-01", "Windstorm", 200_000),
        ("a", "2025-01-02", "Fire", 1),
        ("a", "2025-01-03", "Hail/Ice", 50_000),
        ("b", "2025-01-04", "Windstorm", None),
        ("unknown", "2025-01-04", "Windstorm", 1),
    )
    assert values(
        claims.catastrophe_events(
            spark, inputs(**{**FIVE_POLICY_BOOK, "claims": losses})
        ),
        "event_start",
    ) == {
        date(2025, 1, 1): ["UK & Ireland", date(2025, 1, 3), 2, 1, 250_000, True],
        date(2025, 1, 4): ["UK & Ireland", date(2025, 1, 4), 1, 1, 0, False],
    }


def test_credibility_blends_customer_and_book_frequency(spark, inputs):
    # Book claim frequency is 2 and between-customer variance is (8 - 2) / (2 - 1), so Z = 1 / (1 + 2 / 6).
    policies = rows(
        "policy_id customer_id inception_date",
        ("a", "calm", "2020-01-01"),
        ("b", "busy", "2020-01-01"),
    )
    data_dir = inputs(
        policies=policies, claims=[{"policy_id": "b", "loss_date": "2020-06-01"}] * 4
    )
    assert values(models.credibility_frequency(spark, data_dir), "customer_id") == {
        "calm": approx([1, 0, 0.75, 0.5]),
        "busy": approx([1, 4, 0.75, 3.5]),
    }


def test_forecast_applies_monthly_claim_rate_to_remaining_exposure_days(spark, inputs):
    policies = rows(
        "policy_id inception_date", ("a", "2023-01-01"), ("b", "2025-01-11")
    )
    losses = rows(
        "policy_id loss_date",
        ("a", "2023-01-05"),
        ("a", "2023-06-01"),
        ("a", "2024-01-01"),
    )
    forecast = values(
        models.forecast_monthly_claims(spark, inputs(policies=policies, claims=losses)),
        "forecast_month",
    )
    assert forecast[date(2026, 1, 1)] == approx([None, 1 / 52, 360 / 52, 10, 10 / 52])
    assert (
        forecast[date(2026, 6, 1)] == approx([None, 1 / 60, 6, 0, 0])
        and len(forecast) == 12
    )


def test_segment_account_cover_and_ageing_reports_on_five_policy_book(spark, inputs):
    edge_case_claims = rows(
        "claim_id policy_id line_of_business loss_date",
        ("early", "e", "Marine", "2025-12-30"),
        ("late", "a", None, "2024-12-31"),
        ("last day", "a", "Motor", "2024-12-30"),
    )
    data_dir = inputs(
        **{**FIVE_POLICY_BOOK, "claims": FIVE_POLICY_BOOK["claims"] + edge_case_claims}
    )
    top_segments_df = portfolio.top_segments(spark, data_dir, k=9).select(
        "position", "line_of_business", "policy_count"
    )
    assert sorted(top_segments_df.collect()) == [
        (1, "Liability", 1),
        (2, "Motor", 2),
        (3, "Property", 1),
    ]
    accounts = {
        row[0]: row[1:]
        for row in portfolio.account_loss_experience(spark, data_dir).collect()
    }
    assert accounts["c1"] == (
        2,
        5,
        1,
        1200,
        900,
        0.75,
        date(2025, 12, 30),
    ) and accounts["c4"][:3] == (0, 0, 0)
    assert sorted(quality.check_claim_cover(spark, data_dir).collect()) == [
        ("early", "before_cover", "e", -1),
        ("late", "after_cover", "a", 365),
        ("late", "line_differs", "a", 365),
    ]
    reserves = [
        row.case_reserve for row in claims.open_claims_ageing(spark, data_dir).collect()
    ]
    assert sorted(reserves) == [1000, 150_300]


def test_ledger_reports_point_in_time_loss_run_and_quarterly_booked_loss_ratio(
    spark, inputs
):
    movements = rows(
        "movement_id claim_id policy_id booked_at claim_status paid_change reserve_change",
        *[(1, "k1", "a", "2024-03-31T23:59:59", "Open", None, 600)] * 2,
        (2, "k1", None, "2024-04-01", "Closed", 300, -600),
        (3, "k2", "a", "2024-11-05", "Open", None, 300),
    )
    data_dir = inputs(**FIVE_POLICY_BOOK, claim_movements=movements)
    for as_of, expected in {
        date(2024, 3, 31): ("Open", 0, 600, 600),
        date(2024, 4, 1): ("Closed", 300, 0, 300),
    }.items():
        assert ledger.loss_run_as_of(spark, data_dir, as_of=as_of).collect() == [
            ("k1", "a", *expected, 0)
        ]
    quarterly_df = ledger.loss_ratio_development(spark, data_dir).where(
        "line_of_business = 'Motor'"
    )
    assert [row.loss_ratio for row in sorted(quarterly_df.collect())][:4] == approx(
        [600 / 295.89, 600 / 595.07, 600 / 897.53, 900 / 1200]
    )
