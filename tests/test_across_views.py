"""Tests for multi-grain queries: measures are never double-counted, and joins that would fan out are rejected."""

import pytest

from lossbook.book import Book
from lossbook.governance import gold
from lossbook.operators.frames import create_small_df
from lossbook.operators.join_paths import JoinPathError, KeyGraph, ForeignKey
from lossbook.operators.metric_view import FieldNameError, MetricView, ViewDefinition
from lossbook.plans import publishing
from lossbook.plans.metrics import query_across_views
from tests.support import assert_same_rows, physical_plan


def test_customers_policies_and_claims_are_not_double_counted(spark, five_policies_dir):
    measures = ["Customer Count", "Policy Count", "EP", "reserves", "Large Loss Count"]
    assert sorted(
        query_across_views(
            spark, five_policies_dir, measures=measures, by=["Region"]
        ).collect()
    ) == [
        ("DACH", 1, 2, 502_400, 150_000, 1),
        ("France", 1, 0, None, None, None),
        ("UK & Ireland", 2, 3, 3030, 1300, 0),
    ]
    options = {
        "measures": ["Paid Loss", "Written Premium"],
        "by": ["LOB"],
        "where": "Country = 'United Kingdom'",
    }
    by_lob_df = query_across_views(spark, five_policies_dir, **options)
    assert sorted(by_lob_df.collect()) == [("Marine", None, 1200), ("Motor", 600, 1200)]


def test_bucketed_claims_are_aggregated_without_policy_id_shuffle(
    spark, awkward_dir, target, at_scale
):
    publishing.build_book(spark, awkward_dir, targets={}, buckets=4, **target)
    source = f"catalog:{target['schema']}"
    options = {"measures": ["Loss Ratio", "Paid Loss"], "by": ["Broker"]}
    report = query_across_views(spark, source, **options)
    assert "Exchange hashpartitioning(policy_id" not in physical_plan(report)
    assert_same_rows(report, query_across_views(spark, awkward_dir, **options))
    assert_same_rows(
        query_across_views(spark, source), query_across_views(spark, awkward_dir)
    )


def test_rejects_fan_out_joins_and_unknown_or_non_additive_measures(
    spark, five_policies_dir
):
    with pytest.raises(
        JoinPathError, match="a row of customers could count several times"
    ):
        query_across_views(spark, five_policies_dir, by=["Broker"])
    with pytest.raises(FieldNameError, match="No view has a measure 'Margin'"):
        query_across_views(spark, five_policies_dir, measures=["EP", "Margin"])

    book = Book.open(spark, five_policies_dir)
    graph = gold.build_key_graph(book)
    policies = book.portfolio_view()
    claims = book.claims_view()
    with pytest.raises(JoinPathError, match="No single way"):
        graph.borrow(claims, "claims", policies, "policies", ["EP"])
    with pytest.raises(JoinPathError, match="no additive columns"):
        graph.borrow(
            policies,
            "policies",
            claims.extend(measures={"Top": "max(paid_loss)"}),
            "claims",
            ["Top"],
        )


def test_rejects_rollup_to_parent_with_duplicate_keys(spark):
    tables = {
        "trips": spark.sql("SELECT 1 AS goal, 5 AS n"),
        "ports": create_small_df(spark, [[1], [1]], "id int"),
    }
    trips = MetricView(
        ViewDefinition("trips", "trips", {}, {"Trips": "sum(n)"}, additive=("n",)),
        tables["trips"],
    )
    ports = MetricView(
        ViewDefinition("ports", "ports", {}, {"Ports": "count(*)"}), tables["ports"]
    )
    with pytest.raises(JoinPathError, match="A key repeats"):
        KeyGraph(tables.get, [ForeignKey("trips", "goal", "ports", "id")]).borrow(
            ports, "ports", trips, "trips", ["Trips"]
        )
