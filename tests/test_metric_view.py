"""Tests for metric views: field names, filters, grains and stored definitions."""

import math
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lossbook.book import Book
from lossbook.job import as_report
from lossbook.operators.frames import create_small_df
from lossbook.operators.metric_view import FieldNameError, ViewDefinition
from lossbook.operators.performance import all_groupings
from lossbook.operators.quality import reconcile_views
from lossbook.operators.views import CLAIMS, PORTFOLIO, mv_portfolio
from lossbook.plans import metrics
from lossbook.sources.catalog import Namespace
from lossbook.sources.stored_views import (
    register_temp_view,
    load_temp_view,
    load_view,
    save_view,
)
from tests.support import assert_same_rows, rows_by_key

SALES = {
    "name": "mv_sales",
    "source": "sales",
    "comment": "It's a test: 100% {made up}, \\ and ${all}.",
    "dimensions": [
        {"name": "Shop", "expr": "upper(shop)"},
        {"name": "Is Big", "expr": "amount > 1"},
    ],
    "measures": [
        {"name": "Amount", "expr": "sum(amount)"},
        {"name": "Spellings", "expr": "count(DISTINCT shop)"},
    ],
}


@pytest.fixture
def sales_rows(spark):
    return create_small_df(
        spark, [("a", 1), ("A", 2), ("b", 4), (None, 8)], "shop string, amount int"
    )


@pytest.fixture
def sales(spark, sales_rows):
    return ViewDefinition.from_dict(SALES).bind(spark, sales=sales_rows)


def test_fields_can_share_names_with_source_columns(sales):
    result = sales.query(["amount", "SPELLINGS"], ["shop"], where="Shop = 'A'")
    assert result.columns == ["shop", "amount", "spellings"]
    assert result.collect() == [("A", 3, 2)]


@pytest.mark.parametrize(
    ("condition", "amount"),
    [
        ({"Shop": "B"}, 4),
        ({"Shop": ["A", None]}, 11),
        ({"Shop": None}, 8),
        ({"Shop": "A", "is_big": True}, 2),
        ({"Shop": []}, None),
        ("`Is Big` AND shop IS NOT NULL", 6),
        ("NOT is_big", 1),
    ],
)
def test_filters_apply_before_aggregation(sales, condition, amount):
    assert sales.query(["Amount"], where=condition).collect() == [(amount,)]


def test_filters_can_reference_only_dimensions(sales):
    assert sales.query(["Amount"], where=~F.col("is_big")).collect() == [(1,)]
    with pytest.raises(AnalysisException, match="amount"):
        sales.query(["Amount"], where="amount > 1")


def test_rejects_unknown_and_ambiguous_field_names(sales):
    with pytest.raises(FieldNameError, match="no measure 'Shop'"):
        sales.query(["Shop"])
    with pytest.raises(FieldNameError, match="no dimension 'Town'"):
        sales.query(["Amount"], where={"Town": "x"})
    with pytest.raises(FieldNameError, match="Ambiguous"):
        sales.query(["Amount"], ["Is Big", "is_big"])
    with pytest.raises(FieldNameError, match="Ambiguous"):
        ViewDefinition.from_dict({**SALES, "measures": SALES["measures"] * 2})
    with pytest.raises(FieldNameError, match="Ambiguous"):
        sales.extend(measures={"AMOUNT": "max(amount)"})
    with pytest.raises(FieldNameError, match="ambiguous"):
        sales.extend(synonyms={"size": "Amount", "Size": "Spellings"}).query(["size"])


def test_registering_a_temp_view_again_replaces_it(spark, sales):
    register_temp_view(sales)
    register_temp_view(
        replace(
            sales,
            definition=replace(sales.definition, measures={"Amount": "max(amount)"}),
        )
    )
    loaded = load_temp_view(spark, "mv_sales")
    assert loaded.definition.comment == SALES["comment"]
    assert loaded.query(["Amount"]).collect() == [(8,)]


def test_saved_view_preserves_definition_and_reflects_source_table_updates(
    spark, sales, sales_rows
):
    namespace = Namespace.open(spark)
    namespace.write_table(sales_rows, "takings")
    save_view(namespace, sales.definition, sales="takings")
    namespace.write_table(sales_rows.where("amount < 8"), "takings")
    loaded = load_view(namespace, "mv_sales")
    assert replace(loaded.definition, source="sales") == sales.definition
    assert loaded.query(["Amount"]).collect() == [(7,)]
    with pytest.raises(LookupError):
        load_view(namespace, "takings")


def test_custom_view_source_can_be_a_query_over_input_tables(spark, five_policies_dir):
    view = {
        "name": "mv_claimants",
        "source": "SELECT * FROM {claims} JOIN {policies} USING (policy_id, line_of_business)",
        "dimensions": {"Customer": "customer_id"},
        "measures": {"Claims": "count(*)"},
    }
    result = metrics.custom_metric_view(spark, five_policies_dir, view=view)
    assert sorted(result.collect()) == [("c1", 2), ("c2", 1), ("c3", 2)]


def test_slices_match_one_query_per_grain(spark, awkward_dir):
    book = Book.open(spark, awkward_dir)
    for view in (book.portfolio_view(), book.claims_view()):
        measures = list(view.definition.measures)
        grains = all_groupings(list(view.definition.dimensions)[:2])
        slices = as_report(view.slices(measures, grains))
        for index, grain in enumerate(grains):
            expected = as_report(view.query(measures, grain))
            assert_same_rows(
                slices.where(F.col("grouping") == index).select(*expected.columns),
                expected,
            )


@pytest.mark.parametrize(
    ("job", "definition"),
    [(metrics.mv_portfolio, PORTFOLIO), (metrics.mv_claims, CLAIMS)],
)
def test_subtotals_sum_to_grand_total_for_every_dimension(
    spark, awkward_dir, job, definition
):
    (grand_total,) = job(spark, awkward_dir, by=[]).collect()
    for dimension in definition.dimensions:
        groups = (
            load_temp_view(spark, definition.name)
            .query(["losses", "Claim Count"], [dimension])
            .collect()
        )
        assert math.isclose(
            sum(group.incurred_loss or 0 for group in groups), grand_total.incurred_loss
        )
        assert sum(group.claim_count for group in groups) == grand_total.claim_count


def test_additional_claims_do_not_change_premium(spark, awkward_dir):
    book = Book.open(spark, awkward_dir)
    doubled_claims_view = mv_portfolio(
        book.policies(), book.claims().union(book.claims())
    )
    premium_query = (["EP", "Written Premium", "Policy Count"], ["LOB"])
    assert_same_rows(
        doubled_claims_view.query(*premium_query),
        book.portfolio_view().query(*premium_query),
    )


def test_reconciliation_detects_premium_inflated_by_join_fan_out(
    spark, five_policies_dir
):
    book = Book.open(spark, five_policies_dir)
    view = book.portfolio_view()
    fanned_out = replace(
        view,
        rows=view.rows.join(book.claims().select("policy_id"), "policy_id", "left"),
    )
    reconciliation = reconcile_views(
        book.policies(), book.claims(), fanned_out, book.claims_view()
    )
    earned = rows_by_key(reconciliation, "measure")["earned_premium"]
    assert (earned["base_total"], earned["portfolio_total"], earned["reconciled"]) == (
        505_430,
        1_006_630,
        False,
    )
