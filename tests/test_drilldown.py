"""Tests for foreign key join paths and follow-up questions. The questions and desks are synthetic test data."""

import pytest

from lossbook.book import Book
from lossbook.governance import gold
from lossbook.governance.keys import KeyConstraint, declare_foreign_key
from lossbook.job import as_report
from lossbook.operators.frames import create_small_df
from lossbook.operators.join_paths import JoinPathError, KeyGraph, ForeignKey
from lossbook.plans import metrics, portfolio, publishing, questions
from lossbook.sources.catalog import Namespace
from tests.support import assert_same_rows, rows_by_key, run_sql


def test_join_path_matches_manual_join_and_rejects_one_to_many(
    spark, awkward_dir, at_scale
):
    book = Book.open(spark, awkward_dir)
    by = ["industry", "segment", "country"]
    graph = gold.build_key_graph(book)
    expected = portfolio.metrics_by_customer(spark, awkward_dir)
    view = graph.extend(book.portfolio_view(), "policies", by)
    assert_same_rows(as_report(view.query(expected.columns[3:], by)), expected)
    assert (
        graph.describe("claims", "industry")
        == "claims -> policies -> customers.industry"
    )
    with pytest.raises(JoinPathError, match="claim_handler belongs to claims"):
        graph.extend(book.portfolio_view(), "policies", ["Claim Handler"])
    with pytest.raises(JoinPathError, match="No foreign key"):
        graph.safe_path("policies", "postcode")


def test_metric_view_jobs_group_and_filter_via_foreign_keys(
    spark, awkward_dir, at_scale
):
    expected = portfolio.metrics_by_customer(spark, awkward_dir)
    segment = expected.dropna(subset="segment").first().segment
    options = {
        "measures": expected.columns[3:],
        "by": ["Industry", "Country"],
        "where": f"Segment = '{segment}'",
    }
    expected_for_segment = expected.where(options["where"]).drop("segment")
    assert_same_rows(
        metrics.mv_portfolio(spark, awkward_dir, **options), expected_for_segment
    )

    by_broker_df = metrics.mv_claims(
        spark,
        awkward_dir,
        measures=["Claim Count"],
        by=["Broker"],
        where=options["where"],
    )
    reference_sql = f"""
        SELECT broker, count(*) AS claim_count
        FROM claims JOIN policies USING (policy_id) JOIN insureds USING (customer_id)
        WHERE loss_date <= DATE '2025-12-31' AND segment = '{segment}' GROUP BY broker"""
    assert not by_broker_df.isEmpty()
    assert_same_rows(by_broker_df, run_sql(reference_sql, awkward_dir))
    with pytest.raises(JoinPathError, match="cause_of_loss belongs to claims"):
        metrics.mv_portfolio(spark, awkward_dir, by=["Cause of Loss"])


def test_query_on_own_dimensions_does_not_join_parent_tables(spark, awkward_dir):
    report = metrics.mv_claims(
        spark, awkward_dir, by=["Loss Year"], where="`Claim Status` = 'Open'"
    )
    assert all("claims" in path for path in report.inputFiles())


def test_rejects_ambiguous_foreign_keys_to_same_parent(spark):
    schemas = {"trips": "origin int, goal int", "ports": "id int, sea string"}
    tables = {
        name: create_small_df(spark, [], schema) for name, schema in schemas.items()
    }
    graph = KeyGraph(
        tables.get,
        [ForeignKey("trips", column, "ports", "id") for column in ("origin", "goal")],
    )
    with pytest.raises(JoinPathError, match="Several foreign keys"):
        graph.safe_path("trips", "sea")


def test_new_foreign_key_is_used_unless_parent_has_duplicate_keys(
    spark, five_policies_dir, target, tmp_path
):
    publishing.certify_gold_tables(spark, five_policies_dir, **target)
    namespace = Namespace.open(spark, **target)
    zones = [("Germany", "Euro"), ("Ireland", "Euro"), ("United Kingdom", "Sterling")]
    namespace.write_table(
        create_small_df(spark, zones, "nation string, currency_zone string"),
        "currencies",
    )
    declare_foreign_key(
        namespace,
        "customers",
        KeyConstraint("fk_currency", "country", "currencies", "nation"),
    )
    desks = [("Motor", "North"), ("Motor", "South")]
    namespace.write_table(
        create_small_df(spark, desks, "line_of_business string, desk string"), "desks"
    )
    declare_foreign_key(
        namespace, "policies", KeyConstraint("fk_desk", "line_of_business", "desks")
    )

    texts = [
        "RESERVES BY CURRENCY ZONE",
        "EP except Sterling business",
        "EP by desk",
        "EP for France",
        "EP and LR",
    ]
    report = questions.answer_drilldown_questions(
        spark,
        five_policies_dir,
        questions=texts,
        as_stored=True,
        output_dir=str(tmp_path),
        **target,
    )
    assert sorted(report.collect()) == [
        (1, "answered", "Euro", 151_000),
        (1, "answered", "Sterling", 300),
        (2, "answered", None, 504_230),
        *[(question_id, "refused", None, None) for question_id in (3, 4, 5)],
    ]
    join_paths = dict(
        spark.read.parquet(str(tmp_path / "drilldown/answers"))
        .select("question_id", "path")
        .collect()
    )
    assert (
        join_paths[1] == "claims -> policies -> customers -> currencies.currency_zone"
    )
    refused_df = spark.read.parquet(str(tmp_path / "drilldown/errors/refused")).select(
        "question_id", "status"
    )
    assert dict(refused_df.collect()) == {
        3: "would_count_twice",
        4: "unknown_words",
        5: "too_many_figures",
    }


def test_follow_up_questions_inherit_unspecified_context(
    spark, five_policies_dir, tmp_path
):
    turns = [
        "Is that more claims or bigger claims?",
        "burn rate for fleets, this year against last year",
        "IS THIS DRIVEN BY FREQUENCY OR SEVERITY",
        "EP by line of business for the UK",
        "what about 2024",
        "And for the Nordics?",
        "now by country",
        "Are we making money after expenses?",
        "written premium",
        "Thanks!",
        "net EP",
        "And by region?",
    ]
    report = questions.hold_executive_dialogue(
        spark, five_policies_dir, turns=turns, output_dir=str(tmp_path)
    )
    answers = {
        key: (row["answer"], row["verdict"])
        for key, row in rows_by_key(report, "turn", "measure", "item").items()
    }
    assert answers == {
        (2, "loss_ratio", "2024"): (0.75, None),
        (2, "loss_ratio", "2025"): (1200 / 1830, None),
        (3, "frequency_effect", None): (-0.375, "severity"),
        (3, "severity_effect", None): (0.625, "severity"),
        (3, "premium_effect", None): (pytest.approx(1200 / 1830 - 1), "severity"),
        (4, "earned_premium", "Marine"): (0, None),
        (4, "earned_premium", "Motor"): (3030, None),
        (5, "earned_premium", "Motor"): (1200, None),
        (7, "earned_premium", "United Kingdom"): (1200, None),
        (8, "combined_ratio", "United Kingdom"): (1, "loss"),
        (9, "written_premium", None): (508_450, None),
    }
    refused_df = spark.read.parquet(str(tmp_path / "dialogue/errors/refused")).select(
        "question_id", "status"
    )
    assert dict(refused_df.collect()) == {
        **dict.fromkeys([1, 12], "nothing_to_refer_to"),
        **dict.fromkeys([6, 11], "unknown_words"),
        10: "no_known_measure",
    }
    severity_row = (
        spark.read.parquet(str(tmp_path / "dialogue/answers"))
        .where("measure = 'severity_effect'")
        .first()
    )
    assert severity_row.filters == "line_of_business = Motor, underwriting_year = 2025"
    assert (severity_row.answer_text, severity_row.definition) == (
        "62.5%",
        "Incurred loss over earned premium.",
    )
