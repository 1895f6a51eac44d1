"""Tests that precomputed aggregates and ID bitmaps match fact table results without scanning the fact tables."""

from pyspark.sql import functions as F

from lossbook.governance import gold
from lossbook.governance.summaries import SummarisedView, choose_grains
from lossbook.job import as_report
from lossbook.operators.distinct_counts import DistinctCells, count_distinct
from lossbook.operators.views import PORTFOLIO
from lossbook.plans import metrics, publishing, summaries
from lossbook.sources.catalog import Namespace
from lossbook.sources.stored_views import load_view
from tests.books import generate_edge_case_book, rows
from tests.support import assert_same_rows

MEASURES = list(PORTFOLIO.measures)


def test_grains_are_chosen_by_marginal_benefit():
    sizes = {
        "abc": 1000,
        "ab": 100,
        "ac": 900,
        "bc": 300,
        "a": 10,
        "b": 20,
        "c": 40,
        "": 1,
    }
    demand = {"ab": 1, "a": 3, "b": 3, "c": 2}
    grain_stats = [
        {frozenset(dims): count for dims, count in counts.items()}
        for counts in (sizes, demand)
    ]
    assert choose_grains(*grain_stats, count=9) == [
        frozenset(dims) for dims in ("ab", "c", "a", "b")
    ]
    assert choose_grains(*grain_stats, count=1) == [frozenset("ab")]


def test_queries_route_to_smallest_summary_until_facts_change(
    spark, inputs, five_policies_dir, target
):
    phrases = (
        [("lob", None)] * 5
        + [("région", "fleets")] * 3
        + [("peril", "uk"), ("desk", None)]
    )
    question_log = rows(
        "question_id dimension_phrase filter_phrase",
        *[(n, *pair) for n, pair in enumerate(phrases)],
    )
    data_dir = inputs(**{**generate_edge_case_book(), "questions": question_log})
    report_df = summaries.summarise_for_demand(spark, data_dir, summaries=2, **target)
    assert sorted(
        report_df.select("grain", "request_count", "served_by").distinct().collect()
    ) == [
        ("", 1, "mv_portfolio_by_line_of_business"),
        ("line_of_business", 5, "mv_portfolio_by_line_of_business"),
        ("line_of_business region", 3, "mv_portfolio_by_line_of_business_and_region"),
    ]

    namespace = Namespace.open(spark, **target)
    summary_view = SummarisedView(namespace, PORTFOLIO.name)
    base_view = load_view(namespace, PORTFOLIO.name)
    for by, where in [
        ([], None),
        (["Region"], {"LOB": ["Motor", None]}),
        (["Broker", "Policy Status"], None),
    ]:
        result_df = summary_view.query(MEASURES, by, where)
        assert_same_rows(
            as_report(result_df), as_report(base_view.query(MEASURES, by, where))
        )
        assert all("/mv_portfolio_by_" in path for path in result_df.inputFiles())

    source = f"catalog:{target['schema']}"
    predicate = "`Line of Business` != 'Motor' OR region IS NULL"
    routed_df = metrics.mv_portfolio(spark, source, by=["LOB"], where=predicate)
    assert_same_rows(
        routed_df, as_report(base_view.query(MEASURES, ["LOB"], predicate))
    )
    assert {path.split("/")[-2] for path in routed_df.inputFiles()} == {
        "mv_portfolio_by_line_of_business_and_region"
    }
    fallback_df = metrics.mv_portfolio(
        spark, source, by=["LOB"], where="Industry IS NOT NULL"
    )
    assert not fallback_df.isEmpty() and not any(
        "/mv_portfolio_by_" in path for path in fallback_df.inputFiles()
    )

    publishing.build_book(spark, five_policies_dir, **target)
    assert (
        metrics.mv_portfolio(spark, source, measures=["Policy Count"], by=[]).first()[0]
        == 5
    )
    gold.define_views(namespace)
    stale_view = SummarisedView(namespace, PORTFOLIO.name)
    assert (
        stale_view.route(["LOB"]) == PORTFOLIO.name
        and stale_view.query(["Policy Count"]).first()[0] == 5
    )


def test_merged_bitmaps_roll_up_to_exact_distinct_counts(spark):
    # IDs span more than two bitmap buckets and repeat across groups, with one hot key and some nulls.
    facts_df = spark.range(200_000).selectExpr(
        "id AS row",
        "nullif(if(id % 3 = 0, 7, id * 31 % 70001), 5) AS policy",
        "id % 4 AS a",
        "nullif(id % 5, 0) AS b",
    )
    initial_cells = DistinctCells.of(
        facts_df.where("row < 60000"), "policy", ["a", "b"]
    )
    cells = DistinctCells.of(
        facts_df.where("row >= 40000"), "policy", ["a", "b"], earlier=initial_cells
    ).cells.cache()
    for by in ([], ["b"], ["a", "b"]):
        assert_same_rows(
            count_distinct(cells, by, "n"),
            facts_df.groupBy(*by).agg(F.count_distinct("policy").alias("n")),
        )
    cells.unpersist()


def test_active_policy_counts_deduplicate_overlapping_batches(spark, inputs, tmp_path):
    columns = "movement_id policy_id booked_at"
    batches = [(1, "a", "2025-01-05"), (2, "b", "2025-01-06")], [
        (2, "b", "2025-01-06"),
        (3, "a", "2025-02-01"),
    ]
    for batch in batches:
        data_dir = inputs(claim_movements=rows(columns, *batch))
        report_df = summaries.count_active_policies(
            spark, data_dir, output_dir=str(tmp_path)
        )
    counts = sorted((row.grain, row.policy_count) for row in report_df.collect())
    assert counts == [
        ("all", 2),
        ("month", 1),
        ("month", 2),
        ("quarter", 2),
        ("year", 2),
    ]
