"""Tests for reports on catalog tables: lookup by name, shuffle-free policy joins and skewed fleet policies."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from lossbook.book import Book
from lossbook.governance import gold
from lossbook.operators.claims import attach_policy_terms
from lossbook.operators.metric_view import FieldNameError
from lossbook.plans import catalog, portfolio, publishing
from lossbook.sources.catalog import Namespace
from lossbook.sources.inputs import MissingColumnsError
from lossbook.sources.stored_views import load_view
from tests.support import assert_same_rows, rows_by_key, physical_plan


def shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(df))


def test_policy_claim_join_is_bucketed_and_hot_key_is_split(
    spark, awkward_dir, target, at_scale, configure
):
    publishing.build_book(spark, awkward_dir, targets={}, buckets=4, **target)
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    namespace = Namespace.open(spark, **target)
    book = Book.in_catalog(spark, target["schema"])
    gold.define_views(namespace)

    report = portfolio.kpis_by_lob(spark, f"catalog:{target['schema']}")
    assert_same_rows(report, portfolio.kpis_by_lob(spark, awkward_dir))
    with_broker_df = attach_policy_terms(
        book.claims(), book.policies(), ["broker"], how="left"
    )
    for df in (
        report,
        load_view(namespace, "mv_portfolio").query(["Loss Ratio"], ["Broker"]),
        with_broker_df,
    ):
        assert "policy_id" not in shuffle_keys(df)
        scans = [
            line
            for line in physical_plan(df).splitlines()
            if re.search(r"FileScan parquet \S+claims", line)
        ]
        assert {"Bucketed: true" in scan for scan in scans} == {True, False}
        assert all(
            ("Bucketed: true" in scan) == ("NOT (hot_policy" in scan) for scan in scans
        )
    expected = book.claims().join(
        book.policies().select("policy_id", "broker"), "policy_id", "left"
    )
    assert_same_rows(with_broker_df, expected.select(*with_broker_df.columns))

    hot_key_rows = (
        book.claims()
        .where("hot_policy")
        .select("policy_id", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert {row.policy_id for row in hot_key_rows} == {"POL-1"} and len(
        {row.task for row in hot_key_rows}
    ) >= 4
    single_policy_df = (
        book.claims().where("policy_id = 'POL-7'").groupBy("policy_id").count()
    )
    assert "SelectedBucketsCount: 1 out of 4" in physical_plan(single_policy_df)


def test_unregistered_location_is_read_as_bucketed_tables(
    spark, five_policies_dir, target, at_scale, tmp_path
):
    publishing.build_book(spark, five_policies_dir, **target)
    source = f"catalog:{target['schema']}_copy={shutil.copytree(target['location'], tmp_path / 'a copy')}"
    for _ in range(2):
        report = portfolio.kpis_by_lob(spark, source)
        assert "policy_id" not in shuffle_keys(report)
        assert_same_rows(report, portfolio.kpis_by_lob(spark, target["location"]))
    with pytest.raises(ValueError, match="lies in .*a copy, not in"):
        Book.open(spark, f"catalog:{target['schema']}_copy={target['location']}")
    with pytest.raises(FileNotFoundError, match="No tables have been published"):
        Book.open(spark, f"catalog:unpublished={five_policies_dir}")
    assert not spark.catalog.databaseExists("unpublished")


def test_reports_are_saved_in_full_without_modifying_book_tables(
    spark, awkward_dir, target
):
    publishing.build_book(spark, awkward_dir, **target)
    namespace = Namespace.open(spark, **target)
    book_tables = dict(namespace.edition().tables)
    result = catalog.run_catalog_reports(
        spark, schema=target["schema"], reports=list(catalog.REPORTS)
    )

    assert spark.table("claims").count() == book_tables["claims"].row_count
    assert {
        name: namespace.edition().tables[name] for name in book_tables
    } == book_tables
    assert {
        key[0]
        for key in rows_by_key(result, "report", "item", "second_item", "third_item")
    } == set(catalog.REPORTS)
    for name in catalog.STANDARD_PACK:
        assert_same_rows(
            spark.table(f"report_{name}"),
            catalog.REPORTS[name].run(spark, target["location"]),
        )


def test_supports_table_name_overrides_and_reports_missing_inputs(
    spark, five_policies_dir, target
):
    schema = Namespace.open(spark, **target).schema
    initial_report = catalog.run_catalog_reports(
        spark, five_policies_dir, schema=schema, reports=["period_loss_ratio"]
    )
    assert (
        "period_loss_ratio",
        "month",
        "2025-03-01",
        "Property",
        0,
    ) in initial_report.collect()

    spark.sql(
        "CREATE VIEW motor AS SELECT * FROM policies WHERE line_of_business = 'Motor'"
    )
    spark.sql("CREATE VIEW thin AS SELECT * EXCEPT (paid_loss, region) FROM claims")
    with pytest.raises(
        MissingColumnsError,
        match="no table nowhere; thin lacks the columns paid_loss, region",
    ):
        catalog.report_on_catalog(
            spark, tables={"customers": "nowhere", "claims": "thin"}
        )
    with pytest.raises(FieldNameError, match="no report called margins"):
        catalog.report_on_catalog(spark, reports=["kpis_by_lob", "margins"])
    assert not spark.catalog.tableExists("report_kpis_by_lob")

    assert catalog.report_on_catalog(spark, reports=["kpis_by_lob"]).count() == 4
    table_names = {
        "policies": "motor",
        "claims": f"{schema}.claims",
        "customers": f"spark_catalog.{schema}.customers",
    }
    motor_report = catalog.report_on_catalog(
        spark, tables=table_names, reports=["kpis_by_lob"]
    )
    assert motor_report.collect() == [("kpis_by_lob", "Motor", None, None, 0.97)]
