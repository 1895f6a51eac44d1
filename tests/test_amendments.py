"""Tests that incremental amendments match a full rebuild's tables and summaries, and shuffle only the changes."""

import re

import pytest
from pyspark.sql import functions as F

from lossbook.book import Book
from lossbook.governance import gold
from lossbook.governance.amendments import amend_policies, replace_policy_rows
from lossbook.governance.summaries import SummarisedView
from lossbook.job import as_report
from lossbook.operators import feed
from lossbook.operators.views import CLAIMS, PORTFOLIO
from lossbook.plans import publishing
from lossbook.sources.catalog import Namespace
from lossbook.sources.constraints import QUARANTINE, Check, ConstraintError, Constraints
from lossbook.sources.inputs import input_schema, read_input
from lossbook.sources.stored_views import load_view
from tests.books import rows
from tests.support import assert_same_rows, physical_plan


def read_accepted_messages(spark, data_dir):
    typed_df = feed.typed_ingest(
        read_input(spark, data_dir, "policy_feed"), input_schema("policies")
    )
    return feed.accepted(feed.validate_for_merge(typed_df))


def store_book(spark, data_dir, target, views_to_summarise=()) -> Namespace:
    publishing.build_book(spark, data_dir, targets={}, buckets=4, **target)
    namespace = Namespace.open(spark, **target)
    gold.define_views(namespace)
    for view in views_to_summarise:
        SummarisedView(namespace, view.name).summarise({("Region",): 1}, count=1)
    return namespace


def test_out_of_order_batches_match_rebuilt_tables_and_summaries(
    spark, awkward_dir, target, at_scale, monkeypatch
):
    namespace = store_book(spark, awkward_dir, target, [PORTFOLIO, CLAIMS])
    messages = read_accepted_messages(spark, awkward_dir)
    layouts = {name: namespace.edition().tables[name].layout for name in gold.TABLES}
    monkeypatch.delattr(SummarisedView, "renew")
    for batch_filter in ("feed_seq % 3 > 0", "feed_seq % 3 < 2"):
        assert amend_policies(namespace, messages.where(batch_filter)) > 0
    version = namespace.edition().number
    assert (
        amend_policies(namespace, messages) == 0
        and namespace.edition().number == version
    )

    initial_book = Book.open(spark, awkward_dir)
    merged_df = feed.merge_policies(initial_book.raw("policies"), messages).select(
        *input_schema("policies").names
    )
    rebuilt = Book(
        lambda name: merged_df if name == "policies" else initial_book.raw(name)
    )
    expected_dfs = {
        "policies": rebuilt.policies(True),
        "claims": rebuilt.claims(True),
        "premiums": rebuilt.premiums(),
    }
    for name, expected in expected_dfs.items():
        assert_same_rows(namespace.read_table(name).select(*expected.columns), expected)
        assert namespace.edition().tables[name].layout == layouts[name]
    for view in (rebuilt.portfolio_view(True), rebuilt.claims_view(True)):
        name, measures = view.definition.name, list(view.definition.measures)
        for by in (["Region"], list(view.definition.dimensions)):
            actual, expected = SummarisedView(namespace, name).query(
                measures, by
            ), as_report(view.query(measures, by))
            assert all(f"/{name}_by_" in path for path in actual.inputFiles())
            assert_same_rows(as_report(actual), expected)
        # The stored view uses a bucketed join, which would miss any row written to the wrong bucket.
        assert_same_rows(
            as_report(load_view(namespace, name).query(measures, by)), expected
        )


def test_only_changed_rows_are_shuffled_into_buckets(
    spark, five_policies_dir, target, at_scale
):
    namespace = store_book(spark, five_policies_dir, target)
    changed_ids = spark.range(9).selectExpr("string(id) AS policy_id")
    for name in ("policies", "claims"):
        df = namespace.read_table(name)
        plan = physical_plan(
            replace_policy_rows(
                df, changed_ids, df.limit(0), namespace.edition().tables[name].layout
            )
        )
        # There are only narrow transformations between a shuffle and the next leaf node below it.
        shuffled_sources = re.findall(
            r"Exchange hashpartitioning\(policy_id.*?(Range|FileScan)", plan, re.DOTALL
        )
        assert set(shuffled_sources) == {"Range"} and "Bucketed: true" in plan


def test_amendments_enforce_constraints_and_are_reset_by_rebuild(
    spark, inputs, five_policies_dir, target
):
    def make_feed(*messages):
        columns = "feed_seq changed_at change_kind policy_id customer_id inception_date written_premium"
        return read_accepted_messages(
            spark, inputs(policy_feed=rows(columns, *messages))
        )

    def get_written_premium_by_region():
        view = SummarisedView(namespace, PORTFOLIO.name)
        assert view.is_summarised
        return dict(view.query(["Written Premium"], ["Region"]).collect())

    namespace = store_book(spark, five_policies_dir, target, [PORTFOLIO])
    checks = [
        Check("priced", "written_premium > 0"),
        Check("modest", "written_premium < 100000", QUARANTINE),
    ]
    namespace.constrain("policies", Constraints(checks=checks))
    with pytest.raises(ConstraintError, match="priced"):
        amend_policies(
            namespace,
            make_feed((1, "2026-01-02", "amend", "a", "c4", "2024-01-01", "0")),
        )
    assert get_written_premium_by_region() == {"UK & Ireland": 6050, "DACH": 502_400}

    customer_change_df = make_feed(
        (2, "2026-01-01", "amend", "a", "c4", "2024-01-01", "1000")
    )
    assert amend_policies(namespace, customer_change_df) == 1
    assert get_written_premium_by_region() == {
        "France": 1000,
        "UK & Ireland": 4850,
        "DACH": 2400,
    }
    assert (
        amend_policies(
            namespace, make_feed((3, "2026-01-01", "void", "c", None, None, None))
        )
        == 1
    )
    assert get_written_premium_by_region() == {"France": 1000, "UK & Ireland": 4850}
    assert namespace.read_table("policies_quarantine").select(
        "policy_id"
    ).collect() == [("d",)]
    assert (
        namespace.read_table("claims").where(F.col("region") == "France").count() == 2
    )

    publishing.build_book(spark, five_policies_dir, targets={}, **target)
    assert amend_policies(namespace, customer_change_df) == 1
    assert not SummarisedView(namespace, PORTFOLIO.name).is_summarised


def test_quarantined_policy_leaves_no_orphaned_premiums(
    spark, inputs, five_policies_dir, target
):
    namespace = store_book(spark, five_policies_dir, target)
    namespace.constrain(
        "policies",
        Constraints(checks=[Check("priced", "written_premium > 0", QUARANTINE)]),
    )
    columns = "feed_seq changed_at policy_id customer_id inception_date written_premium"
    data_dir = inputs(
        policy_feed=rows(columns, (1, "2026-01-01", "a", "c4", "2024-01-01", "-12"))
    )
    assert amend_policies(namespace, read_accepted_messages(spark, data_dir)) == 1
    remaining = {
        name: namespace.read_table(name).where("policy_id = 'a'")
        for name in ("policies", "premiums", "claims")
    }
    assert remaining["policies"].isEmpty() and remaining["premiums"].isEmpty()
    assert remaining["claims"].select("region").collect() == [(None,), (None,)]
