"""Tests for publishing the book to a catalog: metadata, certification, reruns and failure recovery."""

from datetime import date

import pytest

from lossbook.governance import gold
from lossbook.job import as_report
from lossbook.plans import (
    calibration,
    metrics,
    periods,
    portfolio,
    preparation,
    publishing,
    quality,
)
from lossbook.plans import claims as claim_reports
from lossbook.sources.catalog import Namespace, use_namespace
from lossbook.sources.inputs import read_input
from lossbook.sources.published import Edition
from lossbook.sources.stored_views import load_view
from tests.books import FIVE_POLICY_BOOK, rows
from tests.support import add_file, assert_same_rows, rows_by_key


def metadata(namespace):
    return {name: namespace.describe_table(name) for name in namespace.list_tables()}


def stop(*_):
    raise InterruptedError


def test_use_namespace_is_idempotent_and_sets_current_schema(spark, target):
    try:
        namespace = use_namespace(spark, **target)
        assert namespace.write_table(spark.range(3), "numbers") == 3
        assert use_namespace(spark, target["schema"]).list_tables() == ["numbers"]
        assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 3
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_table_overwrite_replaces_schema_and_preserves_metadata(spark, target):
    namespace = Namespace.open(spark, **target)
    namespace.write_table(spark.range(3).selectExpr("id", "'x' AS dropped"), "numbers")
    namespace.annotate_table(
        "numbers",
        "It's counted",
        {"id": "The number", "dropped": "Gone"},
        {"domain": "Maths"},
    )
    assert (
        namespace.write_table(
            spark.range(5).selectExpr("true AS added", "id"), "numbers"
        )
        == 5
    )
    table_metadata = namespace.describe_table("numbers")
    assert table_metadata.column_types == {"added": "boolean", "id": "bigint"}
    assert (table_metadata.comment, table_metadata.column_comments) == (
        "It's counted",
        {"id": "The number"},
    )
    assert table_metadata.properties == {"domain": "Maths"}


def test_published_tables_match_standalone_job_outputs(spark, awkward_dir, target):
    publishing.build_book(spark, awkward_dir, **target)
    namespace = Namespace.open(spark, **target)
    expected_tables = [
        ("customers", preparation.map_region(spark, awkward_dir)),
        ("policies", preparation.prepare_policies(spark, awkward_dir)),
        ("premiums", preparation.premium_schedule(spark, awkward_dir)),
        (
            "claims",
            preparation.enrich_claims(spark, awkward_dir).drop(
                "net_incurred_loss", "large_loss_flag"
            ),
        ),
        ("claims", calibration.calibrate_losses(spark, awkward_dir)),
    ]
    for table, expected_df in expected_tables:
        assert_same_rows(
            as_report(namespace.read_table(table).select(*expected_df.columns)),
            expected_df,
        )


def test_build_overwrites_orphaned_files_of_dropped_table(
    spark, awkward_dir, five_policies_dir, target
):
    publishing.build_book(spark, awkward_dir, **target)
    spark.sql(f"DROP TABLE {target['schema']}.policies")
    summary = publishing.build_book(
        spark, five_policies_dir, strict=True, **target
    ).first()
    assert summary[:5] == (4, 5, 5, 43, 505_430)


def test_strict_build_fails_before_overwriting_tables(
    spark, awkward_dir, five_policies_dir, target
):
    publishing.build_book(spark, five_policies_dir, **target)
    with pytest.raises(gold.UnknownKeysError):
        publishing.build_book(spark, awkward_dir, strict=True, **target)
    assert portfolio.portfolio_truth(spark, target["location"]).first().policies == 5


def test_valid_book_is_certified_and_rerun_preserves_metadata(
    spark, five_policies_dir, target
):
    report_df = publishing.certify_gold_tables(
        spark, five_policies_dir, certified_by="Finance", **target
    )
    assert report_df.drop("table_comment").collect() == [
        ("claims", 5, None, "policies", 0, 0, True),
        ("customers", 4, "customer_id", None, 0, 0, True),
        ("policies", 5, "policy_id", "customers", 0, 0, True),
        ("premiums", 43, None, None, 0, 0, True),
    ]
    stored_metadata = metadata(Namespace.open(spark, **target))
    assert all(
        table.comment and table.properties["certified_by"] == "Finance"
        for table in stored_metadata.values()
    )
    assert sum(len(table.column_comments) for table in stored_metadata.values()) == 8
    assert (
        stored_metadata["claims"].properties["foreign_key.name"] == "fk_claims_policy"
    )

    for as_stored in (True, False):
        publishing.certify_gold_tables(
            spark,
            five_policies_dir,
            certified_by="Finance",
            as_stored=as_stored,
            **target,
        )
        assert metadata(Namespace.open(spark, **target)) == stored_metadata


def test_recertification_writes_and_validates_changed_inputs(spark, inputs, target):
    data_dir = inputs(**FIVE_POLICY_BOOK)
    publishing.certify_gold_tables(spark, data_dir, **target)
    add_file(
        data_dir,
        "claims",
        [{"claim_id": "orphan", "policy_id": "z", "loss_date": "2025-01-01"}],
    )
    report_df = publishing.certify_gold_tables(spark, data_dir, **target)
    assert report_df.select(
        "table_name", "row_count", "orphan_rows", "certified"
    ).first() == ("claims", 6, 1, False)


def test_refresh_is_atomic_and_idempotent(spark, inputs, target, monkeypatch):
    feed = rows(
        "feed_seq changed_at change_kind policy_id customer_id line_of_business inception_date written_premium",
        (1, "2026-01-05", "void", "c", None, None, None, None),
        (2, "2026-01-05", "new", "f", "c1", "Motor", "2026-01-20", "365"),
        (3, "2026-01-05", "amend", "a", "c1", "Motor", "soon", "1"),
    )
    ledger = rows(
        "movement_id claim_id policy_id booked_at reserve_change",
        (1, "k3", "b", "2026-01-31", 5000),
        (2, "k3", "b", "2026-02-01", 30),
        (3, "new", "f", "2026-03-01", 50),
    )
    post_valuation_claim = {
        "claim_id": "k6",
        "policy_id": "b",
        "loss_date": "2026-01-15",
        "incurred_loss": 4,
    }
    book = {
        **FIVE_POLICY_BOOK,
        "claims": [*FIVE_POLICY_BOOK["claims"], post_valuation_claim],
    }
    data_dir = inputs(**book, policy_feed=feed, claim_movements=ledger)
    namespace = Namespace.open(spark, **target)
    publishing.publish_governed_layer(spark, data_dir, **target)
    metadata_before = metadata(namespace)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Edition, "publish", stop)
        publishing.refresh_gold_tables(spark, data_dir, **target)
    assert (
        portfolio.portfolio_truth(spark, target["location"]).first().claims
        == namespace.read_table("claims").count()
        == 5
    )

    for _ in range(2):
        changes = rows_by_key(
            publishing.refresh_gold_tables(spark, data_dir, **target),
            "line_of_business",
            "underwriting_year",
        )
        assert list(changes["Motor", 2025].values())[2:8] == [
            1,
            1,
            1830,
            3030,
            1200,
            1234,
        ]
        assert list(changes["Motor", 2026].values())[2:] == [
            0,
            1,
            0,
            100,
            0,
            50,
            None,
            0.5,
        ]
        assert changes["Property", 2024]["closing_policies"] == 0
    assert metadata(namespace) == metadata_before
    assert load_view(namespace, "mv_claims").query(["Claim Count"]).first()[0] == 7
    assert (
        portfolio.portfolio_truth(
            spark, target["location"], valuation_date=date(2026, 4, 30)
        )
        .first()
        .claims
        == 7
    )


def test_reports_run_on_published_book_and_certification_preserves_calibration(
    spark, five_policies_dir, target
):
    publishing.build_book(spark, five_policies_dir, **target)
    publishing.certify_gold_tables(spark, five_policies_dir, as_stored=True, **target)
    published_dir = target["location"]
    loss_ratios_df = portfolio.kpis_by_lob(spark, published_dir).select(
        "line_of_business", "loss_ratio"
    )
    assert loss_ratios_df.take(2) == [("Motor", 0.72), ("Liability", 0.69)]
    assert portfolio.worst_region(spark, published_dir).first().region == "UK & Ireland"
    assert (
        portfolio.metrics_by_customer(spark, published_dir, by=["country"]).count() == 3
    )
    assert_same_rows(
        *[
            periods.earned_premium_series(spark, source)
            for source in (published_dir, five_policies_dir)
        ]
    )
    assert (
        claim_reports.loss_run_for_region(
            spark, published_dir, questions_dir=five_policies_dir
        ).count()
        == 3
    )
    for job in (
        periods.close_premium_quarters,
        quality.reconcile_earning_methods,
        metrics.custom_metric_view,
    ):
        assert_same_rows(job(spark, published_dir), job(spark, five_policies_dir))
    with pytest.raises(ValueError, match="is valued at 2025-12-31"):
        portfolio.kpis_by_lob(spark, published_dir, valuation_date=date(2024, 12, 31))


def test_interrupted_rebuild_preserves_previous_book(
    spark, five_policies_dir, awkward_dir, target, monkeypatch
):
    publishing.certify_gold_tables(spark, five_policies_dir, **target)
    namespace = Namespace.open(spark, **target)
    metadata_before = metadata(namespace)
    monkeypatch.setattr(gold, "premium_schedule", stop)
    with pytest.raises(InterruptedError):
        publishing.build_book(spark, awkward_dir, **target)
    assert [namespace.read_table(name).count() for name in gold.TABLES] == [4, 5, 5, 43]
    assert portfolio.portfolio_truth(spark, target["location"]).first()[2:] == (5, 5)
    assert metadata(namespace) == metadata_before


def test_domain_report_scans_only_externally_modified_tables(
    spark, five_policies_dir, target
):
    report_df = publishing.publish_domain(spark, five_policies_dir, **target)
    assert all("glossary" in path for path in report_df.inputFiles())
    insert_target = f"{target['schema']}.customers (customer_id, customer_since)"
    spark.sql(f"INSERT INTO {insert_target} VALUES ('c5', DATE '2025-12-30')")
    report_df = publishing.publish_domain(spark, five_policies_dir, **target)
    assert all(
        "glossary" in path or "customers" in path for path in report_df.inputFiles()
    )
    assert report_df.where("asset = 'customers'").first()[3:6] == (
        5,
        date(2025, 12, 30),
        1,
    )


def test_each_constraint_violation_type_blocks_certification(spark, inputs, target):
    invalid_claims = rows(
        "claim_id policy_id loss_date claim_status paid_loss case_reserve incurred_loss",
        ("orphan", "A", "2025-01-01", "Open", 1, 1, 2.01),
        ("breaks both rules", None, "2025-01-01", "Closed", 1, 1, 2.02),
        ("cannot be checked", "a", "2025-01-01", "Closed", 1, None, 9),
    )
    book = {
        **FIVE_POLICY_BOOK,
        "claims": invalid_claims,
        "insureds": [*FIVE_POLICY_BOOK["insureds"], {"country": "France"}],
        "policies": FIVE_POLICY_BOOK["policies"] * 2,
    }
    report = rows_by_key(
        publishing.certify_gold_tables(spark, inputs(**book), **target), "table_name"
    )
    assert [name for name, table in report.items() if table["certified"]] == [
        "premiums"
    ]
    assert (report["claims"]["orphan_rows"], report["claims"]["broken_rows"]) == (1, 1)


def test_sample_book_violation_counts_match_python_reference(spark, sample_dir):
    tables = ("insureds", "policies", "claims")
    insureds, policies, claims = (
        read_input(spark, sample_dir, table).collect() for table in tables
    )
    losses = [
        claim
        for claim in claims
        if claim.loss_date and claim.loss_date <= date(2025, 12, 31)
    ]

    def count_orphans(children, parents, join_key):
        valid_keys = {parent[join_key] for parent in parents} | {None}
        return sum(child[join_key] not in valid_keys for child in children)

    def violates_constraints(claim):
        incurred, paid, reserve = amounts = (
            claim.incurred_loss,
            claim.paid_loss,
            claim.case_reserve,
        )
        is_unbalanced = None not in amounts and abs(incurred - paid - reserve) * 100 > 1
        return is_unbalanced or (claim.claim_status == "Closed" and bool(reserve))

    report_df = publishing.certify_gold_tables(spark, sample_dir).where(
        "parent_table IS NOT NULL"
    )
    assert report_df.select(
        "table_name", "row_count", "orphan_rows", "broken_rows"
    ).collect() == [
        (
            "claims",
            len(losses),
            count_orphans(losses, policies, "policy_id"),
            sum(map(violates_constraints, losses)),
        ),
        (
            "policies",
            len(policies),
            count_orphans(policies, insureds, "customer_id"),
            0,
        ),
    ]


def test_tagging_preserves_comments_and_certification(spark, five_policies_dir, target):
    publishing.certify_gold_tables(spark, five_policies_dir, **target)
    before = metadata(Namespace.open(spark, **target))
    publishing.publish_domain(spark, five_policies_dir, domain="Finance", **target)
    assert sorted(
        publishing.publish_domain(spark, five_policies_dir, **target).collect()
    ) == [
        ("claims", "table", "Insurance", 5, date(2025, 12, 20), 11, 0, True, True),
        ("customers", "table", "Insurance", 4, date(2025, 12, 21), 10, 0, True, True),
        (
            "mv_claims",
            "metric_view",
            "Insurance",
            5,
            date(2025, 12, 20),
            11,
            0,
            False,
            True,
        ),
        (
            "mv_portfolio",
            "metric_view",
            "Insurance",
            5,
            date(2025, 12, 31),
            0,
            3,
            False,
            True,
        ),
        ("policies", "table", "Insurance", 5, date(2025, 12, 31), 0, 1, True, True),
        ("premiums", "table", "Insurance", 43, date(2025, 12, 1), 30, 1, True, True),
    ]
    after = metadata(Namespace.open(spark, **target))
    for name, table in before.items():
        assert (after[name].comment, after[name].column_comments) == (
            table.comment,
            table.column_comments,
        )


def test_build_resumes_after_catalog_loss(
    spark, five_policies_dir, target, monkeypatch, configure
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "certify_views", stop)
        publishing.publish_governed_layer(spark, five_policies_dir, **target)

    # Use a new schema at the same location to simulate a new session without a metastore.
    target = {**target, "schema": target["schema"] + "_again"}
    with monkeypatch.context() as patch:
        patch.setattr(gold, "write_book", stop)
        assert publishing.publish_governed_layer(
            spark, five_policies_dir, **target
        ).first()[:2] == ("Motor", 0.72)
    assets = metadata(Namespace.open(spark, **target))
    assert all(
        assets[name].comment and gold.is_certified(assets[name].properties)
        for name in gold.ASSETS
    )

    # Year partitions absent from the new data must be deleted, even with dynamic partition overwrite enabled.
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    monkeypatch.setattr(Edition, "spare_slot", lambda *_: 0)
    summary = publishing.build_book(
        spark, five_policies_dir, valuation_date=date(2024, 1, 1), **target
    ).first()
    assert (
        summary.claims
        == spark.read.parquet(target["location"] + "/claims").count()
        == 1
    )


def test_interrupted_build_resumes_and_rebuild_preserves_metadata(
    spark, five_policies_dir, target, monkeypatch
):
    writes, original_write_book = [], gold.write_book
    monkeypatch.setattr(
        gold, "write_book", lambda *args: writes.append(original_write_book(*args))
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "define_views", stop)
        publishing.publish_governed_layer(spark, five_policies_dir, **target)
    resumed_df = publishing.publish_governed_layer(spark, five_policies_dir, **target)
    assert len(writes) == 1
    assert resumed_df.select("line_of_business", "loss_ratio").take(2) == [
        ("Motor", 0.72),
        ("Liability", 0.69),
    ]

    namespace = Namespace.open(spark, **target)
    for asset in ("claims", "mv_claims"):
        namespace.set_properties(asset, {"retention": "10 years"})
    metadata_before = metadata(namespace)
    assert {asset.properties["domain"] for asset in metadata_before.values()} == {
        "Insurance"
    }
    assert all(
        gold.is_certified(metadata_before[name].properties) for name in gold.ASSETS
    )

    publishing.publish_governed_layer(spark, five_policies_dir, **target)
    assert len(writes) == 2
    assert metadata(namespace) == metadata_before

    publishing.build_book(
        spark, five_policies_dir, valuation_date=date(2024, 1, 1), **target
    )
    assert load_view(namespace, "mv_claims").query(["Claim Count"]).collect() == [(1,)]
    assert not any(
        gold.is_certified(namespace.properties(name)) for name in gold.ASSETS
    )
