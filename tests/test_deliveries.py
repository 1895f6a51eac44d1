"""Tests for overwriting tables: write validation, reader isolation and recovery after an interruption."""

import pytest
from pyspark.sql import functions as F

from lossbook.governance import gold
from lossbook.governance.deliveries import overwrite_tables, apply_deliveries
from lossbook.operators.frames import create_small_df
from lossbook.plans import catalog, publishing
from lossbook.sources.catalog import Namespace
from lossbook.sources.constraints import NullKeyError
from lossbook.sources.published import TableLayout
from lossbook.sources.stored_views import load_view
from tests.books import FIVE_POLICY_BOOK
from tests.support import add_file


def stop(*_):
    raise InterruptedError


def served(spark, target, name: str) -> list:
    return sorted(
        row.id
        for row in spark.sql(f"SELECT id FROM {target['schema']}.{name}").collect()
    )


def test_null_key_aborts_write_and_leaves_previous_version_readable(spark, target):
    namespace = Namespace.open(spark, **target)
    namespace.write_table(spark.range(3), "numbers")
    namespace.require_not_null("numbers", ["id"])
    trailing_null_df = spark.range(0, 1000, 1, 4).select(
        F.nullif("id", F.lit(999)).alias("id")
    )
    for invalid_df in (trailing_null_df, spark.range(3).toDF("other")):
        with pytest.raises(NullKeyError) as exc_info:
            namespace.write_table(invalid_df, "numbers")
        assert (exc_info.value.table, exc_info.value.column) == ("numbers", "id")
        assert served(spark, target, "numbers") == [0, 1, 2]

    # Open a new schema at the same location to simulate a new session without a metastore.
    with pytest.raises(NullKeyError):
        Namespace.open(
            spark, target["schema"] + "_again", target["location"]
        ).write_table(trailing_null_df, "numbers")


def test_readers_see_previous_snapshot_until_all_tables_are_written(spark, target):
    namespace = Namespace.open(spark, **target)
    layout = TableLayout(["odd"])
    for name in ("left", "right"):
        namespace.write_table(
            spark.range(2).withColumn("odd", F.col("id") % 2), name, layout
        )
    snapshot_df = namespace.read_table("left")
    with namespace.replacing() as transaction:
        for name in ("left", "right"):
            transaction.write(
                snapshot_df.where("odd = 1").withColumn("id", F.col("id") + 10),
                name,
                layout,
            )
            assert (
                served(spark, target, "left")
                == served(spark, target, "right")
                == [0, 1]
            )
    assert served(spark, target, "left") == served(spark, target, "right") == [11]
    assert snapshot_df.count() == 2


def test_recovers_from_interrupted_catalog_update(spark, target, monkeypatch):
    namespace = Namespace.open(spark, **target)
    for name in ("left", "right"):
        namespace.write_table(spark.range(1), name)
        namespace.annotate_table(
            name, "Kept", {"id": "It's \\ kept"}, {"certified": "true"}
        )
    with monkeypatch.context() as patch, pytest.raises(
        InterruptedError
    ), namespace.replacing() as transaction:
        patch.setattr(Namespace, "_attach", stop)
        for name in ("left", "right"):
            transaction.write(spark.range(2).withColumn("added", F.lit(1)), name)
    spark.sql(f"DROP TABLE {namespace.qualified('left')}")

    assert namespace.read_table("left").count() == 2
    assert namespace.catch_up() == ["left", "right"]
    for name in ("left", "right"):
        metadata = namespace.describe_table(name)
        assert (metadata.comment, metadata.column_comments) == (
            "Kept",
            {"id": "It's \\ kept"},
        )
        assert served(spark, target, name) == [0, 1] and metadata.properties == {
            "certified": "false"
        }


def test_managed_table_is_never_overwritten(spark, target):
    namespace = Namespace.open(spark, **target)
    spark.range(1).write.saveAsTable(namespace.qualified("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        namespace.write_table(spark.range(5), "theirs")
    assert served(spark, target, "theirs") == [0]


def test_each_delivery_is_atomic_and_recertifies_child_tables(spark, target):
    def make_customers(*ids):
        return create_small_df(spark, [[key] for key in ids], "customer_id string")

    def make_policies(*rows):
        return create_small_df(
            spark, rows, "policy_id string, customer_id string, written_premium double"
        )

    namespace = Namespace.open(spark, **target)
    deliveries = [
        {
            "customers": make_customers("c1"),
            "policies": make_policies(("a", "c1", 10), ("b", None, None)),
        },
        {
            "customers": make_customers("c1", "c2"),
            "policies": make_policies((None, "c1", 1), ("a", "c1", 1)),
        },
        {
            "policies": make_policies(
                ("a", "c1", 1), ("a", "C1", 2), ("a", "c1", 3)
            ).withColumn("note", F.lit("new"))
        },
        {"policies": make_policies(("a", "c1", 7))},
        {"customers": make_customers("c9")},
    ]
    assert apply_deliveries(namespace, deliveries).collect() == [
        (1, "customers", 1, 0, "stored", 1, None, 0, 0, True, None, None),
        (1, "policies", 2, 0, "stored", 2, 10, 0, 0, True, None, None),
        (
            2,
            "customers",
            2,
            0,
            "rejected",
            1,
            None,
            0,
            0,
            True,
            "policies",
            "policy_id",
        ),
        (2, "policies", 2, 1, "rejected", 2, 10, 0, 0, True, "policies", "policy_id"),
        (3, "policies", 3, 0, "stored", 3, 6, 1, 1, False, None, None),
        (4, "policies", 1, 0, "stored", 1, 7, 0, 0, True, None, None),
        (5, "customers", 1, 0, "stored", 1, None, 0, 0, True, None, None),
    ]
    metadata = namespace.describe_table("policies")
    assert metadata.comment and list(metadata.column_comments) == ["written_premium"]
    assert metadata.properties[
        "foreign_key.parent"
    ] == "customers" and not gold.is_certified(metadata.properties)


def test_certified_book_rejects_null_keys_from_any_job_and_preserves_bucketing(
    spark, inputs, target, tmp_path
):
    data_dir = inputs(**FIVE_POLICY_BOOK)
    namespace = Namespace.open(spark, **target)
    publishing.certify_gold_tables(spark, data_dir, **target)
    gold.define_views(namespace)
    add_file(data_dir, "policies", [{"customer_id": "c1"}])
    with pytest.raises(NullKeyError, match="policy_id of policies"):
        publishing.build_book(spark, data_dir, **target)
    delivery = f"policies={data_dir}/policies.parquet"
    report = catalog.replace_gold_tables(
        spark, data_dir, deliveries=[delivery], **target
    )
    assert report.collect() == [
        (1, "policies", 6, 1, "rejected", 5, 508_450, 0, 0, True)
    ]
    rejections_df = spark.read.parquet(
        f"{target['location']}/errors/rejected_deliveries"
    )
    assert rejections_df.collect() == [(1, "policies", "policy_id")]

    layout = namespace.edition().tables["claims"].layout
    overwrite_tables(
        namespace,
        {
            "claims": namespace.read_table("claims")
            .where("policy_id = 'a'")
            .drop("hot_policy")
        },
    )
    assert namespace.edition().tables["claims"].layout == layout
    assert (
        load_view(namespace, "mv_portfolio").query(["Incurred Loss"]).first()[0] == 900
    )
    assert gold.is_certified(namespace.properties("mv_portfolio"))
