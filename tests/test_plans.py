"""Test physical plans for column pruning, predicate pushdown and shuffle counts."""

import re

from lossbook.book import Book
from lossbook.plans import claims, language, metrics, periods, portfolio, quality


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def columns_read(df) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", formatted_plan(df))
    ]


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", formatted_plan(df), re.MULTILINE))


def test_metric_query_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, at_scale
):
    report = portfolio.incurred_for_lob(spark, sample_dir)
    assert columns_read(report) == [
        {"policy_id", "line_of_business"},
        {"policy_id", "loss_date", "incurred_loss"},
    ]
    assert "EqualTo(line_of_business,Motor)" in formatted_plan(report)
    assert "LessThanOrEqual(loss_date,2025-12-31)" in formatted_plan(report)
    assert count_shuffles(report) == 3


def test_predicate_on_dimension_names_is_pushed_down(spark, sample_dir):
    report = (
        Book.open(spark, sample_dir)
        .claims_view()
        .query(["Paid Loss"], where="`Claim Status` = 'Open'")
    )
    assert columns_read(report) == [{"loss_date", "claim_status", "paid_loss"}]
    assert "EqualTo(claim_status,Open)" in formatted_plan(report)


def test_premium_measures_do_not_scan_claims(spark, sample_dir):
    report = (
        Book.open(spark, sample_dir)
        .portfolio_view()
        .query(["Written Premium"], ["Broker"])
    )
    assert columns_read(report) == [{"written_premium", "broker"}]


def test_period_ratios_need_no_join(spark, sample_dir):
    assert "Join" not in formatted_plan(periods.rolling_loss_ratio(spark, sample_dir))


def test_largest_claims_applies_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        formatted_plan(claims.largest_claims(spark, sample_dir)),
    )


def test_ledger_cutoff_is_pushed_down(spark, sample_dir):
    report = quality.reconcile_ledger(spark, sample_dir)
    assert "LessThan(booked_at," in formatted_plan(report)
    assert count_shuffles(report) == 2


def test_regions_are_joined_only_when_referenced(spark, sample_dir, at_scale):
    by_cause = metrics.mv_claims(
        spark, sample_dir, measures=["Paid Loss"], by=["Cause of Loss"]
    )
    assert (len(columns_read(by_cause)), count_shuffles(by_cause)) == (1, 1)
    by_line = metrics.mv_portfolio(
        spark, sample_dir, measures=["Loss Ratio"], by=["LOB"]
    )
    assert (len(columns_read(by_line)), count_shuffles(by_line)) == (2, 3)
    assert len(columns_read(language.query_in_own_words(spark, sample_dir))) == 2
    assert (
        len(
            columns_read(
                language.query_in_own_words(spark, sample_dir, only=["Britain"])
            )
        )
        == 4
    )
    assert (
        len(
            columns_read(
                metrics.mv_portfolio(spark, sample_dir, by=[], where="Region = 'DACH'")
            )
        )
        == 4
    )
