"""Edition comparison: only changed rows are reported, and only mismatched hash ranges are joined."""

from pyspark.sql import functions as F

from lossbook.operators.frames import create_small_df
from lossbook.operators.hash_tree import (
    ComparisonSpec,
    HashedTable,
    differences,
    get_mismatched_leaf_rows,
)
from lossbook.plans.editions import compare_book_editions
from tests.books import FIVE_POLICY_BOOK, rows
from tests.support import assert_same_rows

SCHEMA = "id string, left string, right string, amount double"
COMPARISON = ComparisonSpec("id", ["right", "left", "amount"], "amount")


def test_small_diff_joins_few_rows_across_different_tree_depths(spark, tmp_path):
    unchanged = spark.range(50_000).selectExpr(
        "string(id)", "'x' AS left", "string(NULL) AS right", "id / 3 AS amount"
    )
    before = [
        ("swapped", "x", None, 1.0),
        ("zeroed", "x", "x", None),
        ("gone", None, None, None),
    ]
    after = [
        ("swapped", None, "x", 1.0),
        ("zeroed", "x", "X", 0.0),
        ("come", None, None, 2.0),
    ]
    before = unchanged.union(
        create_small_df(spark, [*before, ("noise", "", "", 0.3)], SCHEMA)
    )
    after = create_small_df(
        spark, [*after, ("noise", "", "", 0.1 + 0.2)], SCHEMA
    ).union(unchanged.repartition(3))
    old = HashedTable.save(COMPARISON, before, str(tmp_path), "old", leaf_rows=1)
    new = HashedTable.of(COMPARISON, after, leaf_rows=0.1)

    assert (old.root.leaf_bits, new.root.leaf_bits) == (18, 24)
    assert sorted(differences(old, new).collect()) == [
        ("come", "added", None, None, 2),
        ("gone", "removed", None, None, None),
        ("swapped", "changed", [("left", "x", None), ("right", None, "x")], 1, 1),
        ("zeroed", "changed", [("amount", None, "0.00"), ("right", "x", "X")], None, 0),
    ]
    assert all(
        join_input.count() < 10 for join_input in get_mismatched_leaf_rows(old, new)
    )
    assert not any(
        join_input.inputFiles() for join_input in get_mismatched_leaf_rows(old, old)
    )


def test_stale_hash_tree_is_ignored_after_rows_change(spark, tmp_path):
    table = create_small_df(spark, [("a", "x", "y", 1.0)], SCHEMA)
    saved = HashedTable.save(COMPARISON, table, str(tmp_path), "table")
    saved.rows.withColumn("id", F.lit("b")).write.mode("append").parquet(
        str(tmp_path / "table")
    )
    loaded = HashedTable.load(COMPARISON, spark, str(tmp_path), "table")
    assert differences(HashedTable.of(COMPARISON, table), loaded).collect() == [
        ("b", "added", None, None, 1)
    ]


def test_edition_diff_reconciles_totals_and_is_reproducible_from_stored_editions(
    spark, inputs, tmp_path
):
    feed = rows(
        "feed_seq changed_at change_kind policy_id inception_date written_premium",
        (1, "2026-01-05", "void", "c", None, None),
        (2, "2026-01-05", "new", "f", "2026-01-20", "365"),
    )
    bookings = (1, "k3", "2026-02-01", 30), (2, "k1", "2026-02-01", 0)
    ledger = rows("movement_id claim_id booked_at reserve_change", *bookings)
    data_dir = inputs(**FIVE_POLICY_BOOK, policy_feed=feed, claim_movements=ledger)
    editions_dir = tmp_path / "book_editions"
    report = compare_book_editions(spark, data_dir, output_dir=str(tmp_path))
    assert sorted(report.collect()) == [
        ("claims", "k3", "changed", "case_reserve,incurred_loss", 1200, 1230),
        ("policies", "c", "removed", None, 2400, None),
        ("policies", "f", "added", None, None, 365),
    ]
    summary = spark.read.parquet(str(editions_dir / "summary")).drop(
        "old_rows", "old_total", "new_rows", "new_total"
    )
    assert sorted(summary.collect()) == [
        ("claims", 0, 0, 1, 30, True),
        ("policies", 1, 1, 0, -2035, True),
    ]
    assert_same_rows(
        compare_book_editions(spark, old=data_dir, new=str(editions_dir / "new")),
        report,
    )
