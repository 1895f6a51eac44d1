"""Tests for output storage: safe overwrites, lossless round trips and resolving the shared checkpoint directory."""

import logging
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lossbook.operators.frames import create_small_df
from lossbook.plans import claims, ledger, periods, policy_feed, preparation
from lossbook.sources.csv_files import write_csv
from lossbook.sources.inputs import MissingColumnsError, input_schema
from lossbook.sources.snapshots import SLOTS, Snapshots
from lossbook.sources.workspace import get_checkpoint_dir
from tests.books import FIVE_POLICY_BOOK, rows
from tests.support import add_file, assert_same_rows, input_table, rows_by_key, records


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert (
        get_checkpoint_dir(make_fake_session("hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(None))


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    Snapshots(spark, tmp_path).publish({"one": spark.range(1), "two": spark.range(2)})
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        Snapshots(spark, tmp_path).publish({"one": spark.range(10), "two": failing_df})
    assert [
        Snapshots(spark, tmp_path).read(name).count() for name in ("one", "two")
    ] == [1, 2]


def test_snapshot_with_empty_version_file_is_ignored(spark, tmp_path):
    for row_count in (1, 2):
        Snapshots(spark, tmp_path).publish({"table": spark.range(row_count)})
    (tmp_path / "slot-1/version").write_bytes(b"")
    assert Snapshots(spark, tmp_path).read("table").count() == 1


def test_snapshots_can_derive_from_previous_version_and_reuse_slots(spark, tmp_path):
    Snapshots(spark, tmp_path).publish({"table": spark.range(1)})
    for _ in range(SLOTS + 1):
        snapshots = Snapshots(spark, tmp_path)
        snapshots.publish({"table": snapshots.read("table").union(spark.range(1))})
    assert Snapshots(spark, tmp_path).read("table").count() == SLOTS + 2
    assert len(list(tmp_path.glob("slot-*"))) == SLOTS


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.text("a é📞,\"\\\n\r\t#'", min_size=1), min_size=30))
@example(["\r\n", '""', '\\"', " ", "x" * 40_000])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    input_df = create_small_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "a string, n int, b string",
    )
    assert_same_rows(
        write_csv(input_df, tmp_path_factory.mktemp("csv"), "texts"), input_df
    )


def test_export_partitions_by_broker_and_overwrites_on_rerun(
    spark, awkward_dir, five_policies_dir, tmp_path
):
    def list_partition_dirs():
        return list(tmp_path.glob("broker_loss_runs/**/broker_folder=*"))

    broker_count = claims.export_broker_loss_runs(
        spark, awkward_dir, output_dir=tmp_path
    ).count()
    assert (
        len({partition_dir.name.lower() for partition_dir in list_partition_dirs()})
        == broker_count
    )
    assert (
        next(list_partition_dirs()[0].glob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith("claim_id,policy_id,")
    )

    rerun_df = claims.export_broker_loss_runs(
        spark, five_policies_dir, output_dir=tmp_path
    )
    assert rerun_df.select("broker", "claim_count").collect() == [("(none)", 3)]
    assert len(list_partition_dirs()) == 1


def test_closed_quarters_are_immutable_unless_revalued(
    spark, five_policies_dir, inputs, tmp_path
):
    def close_quarters(data_dir, **options):
        df = periods.close_premium_quarters(
            spark, data_dir, output_dir=tmp_path, **options
        )
        return dict(
            df.where("line_of_business = 'Liability'")
            .select("quarter_end", "written_to_date")
            .collect()
        )

    repriced_dir = inputs(
        policies=[
            {**policy, "written_premium": 7} for policy in FIVE_POLICY_BOOK["policies"]
        ]
    )
    assert (
        list(
            close_quarters(five_policies_dir, valuation_date=date(2023, 10, 5)).values()
        )
        == [500_000] * 3
    )

    premium_by_quarter = close_quarters(repriced_dir)
    assert len(premium_by_quarter) == 12
    assert (
        premium_by_quarter[date(2023, 9, 30)],
        premium_by_quarter[date(2023, 12, 31)],
    ) == (500_000, 7)
    assert close_quarters(repriced_dir, revalue=[date(2023, 6, 30)]) == {
        **premium_by_quarter,
        date(2023, 6, 30): 7,
    }

    (tmp_path / "premium_close/closed/2023-03-31").unlink()
    assert close_quarters(repriced_dir) == {
        **premium_by_quarter,
        date(2023, 3, 31): 7,
        date(2023, 6, 30): 7,
    }
    with pytest.raises(ValueError, match="Only quarter ends"):
        close_quarters(repriced_dir, revalue=[date(2023, 6, 29)])


def test_revalued_quarter_can_be_empty_and_stays_open_until_written(
    spark, inputs, tmp_path, monkeypatch
):
    def close_quarters(inception_date: str, **options) -> list:
        data_dir = inputs(
            policies=[{"inception_date": inception_date, "written_premium": 1000}]
        )
        df = periods.close_premium_quarters(
            spark,
            data_dir,
            valuation_date=date(2021, 6, 30),
            output_dir=tmp_path,
            **options,
        )
        return sorted(row.quarter_end.month for row in df.collect())

    def raise_interrupted(*_):
        raise InterruptedError

    assert close_quarters("2021-02-01") == [3, 6]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(periods, "store", raise_interrupted)
        close_quarters("2021-05-01", revalue=[date(2021, 3, 31)])
    assert close_quarters("2021-05-01") == [6]
    assert close_quarters("2021-02-01") == [6]


def test_roll_forward_reruns_apply_each_movement_exactly_once(spark, inputs, tmp_path):
    columns = "movement_id claim_id booked_at received_at paid_change"
    batch = rows(
        columns,
        (1, "k2", "2026-01-31T23:59", "2026-02-02", 1),
        (3, "k2", "2026-03-01", "2026-03-01", 20),
    )
    data_dir = inputs(claims=FIVE_POLICY_BOOK["claims"], claim_movements=batch)

    def compute_paid_loss():
        return rows_by_key(
            ledger.roll_forward_loss_run(spark, data_dir, output_dir=tmp_path),
            "claim_id",
        )["k2"]["paid_loss"]

    assert [compute_paid_loss(), compute_paid_loss()] == [120, 120]
    add_file(
        data_dir,
        "claim_movements",
        [*batch, *rows(columns, (2, "k2", "2026-02-01", "2026-04-01", 300))],
    )
    assert compute_paid_loss() == 420
    (position,) = records(
        Snapshots(spark, tmp_path / "rolled_loss_run").read("ledger_position")
    )
    assert (position["movement_count"], position["last_received_at"]) == (
        2,
        datetime(2026, 4, 1),
    )


def test_every_feed_message_is_either_accepted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    messages = rows_by_key(
        policy_feed.ingest_policy_feed(spark, awkward_dir, output_dir=tmp_path),
        "feed_seq",
    )
    snapshots = Snapshots(spark, tmp_path / "typed_policy_feed")
    accepted, quarantined = (
        rows_by_key(snapshots.read(name), "feed_seq")
        for name in ("accepted", "quarantined")
    )
    assert set(accepted) == {
        key for key, message in messages.items() if message["problem"] is None
    }
    assert set(quarantined) == set(messages) - set(accepted)
    assert "31/12/2025" in {
        message["original"]["inception_date"] for message in quarantined.values()
    }


def test_feed_missing_required_column_is_rejected(spark, tmp_path):
    pq.write_table(
        input_table("policy_feed", []).drop_columns("broker"),
        tmp_path / "policy_feed.parquet",
    )
    with pytest.raises(MissingColumnsError, match="broker"):
        policy_feed.ingest_policy_feed(spark, tmp_path)


def test_policy_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    def run_upsert(data_dir, output_dir):
        policy_feed.upsert_policies(spark, data_dir, output_dir=output_dir)
        return Snapshots(spark, output_dir / "merged_policies")

    first_run = run_upsert(awkward_dir, tmp_path / "once")
    assert first_run.read("quarantined").where(F.col("problem").isNull()).isEmpty()
    first_run.read("policies").write.parquet(str(tmp_path / "policies.parquet"))
    (tmp_path / "policy_feed.parquet").symlink_to(
        Path(awkward_dir) / "policy_feed.parquet"
    )
    second_run = run_upsert(tmp_path, tmp_path / "twice")
    columns = input_schema("policies").names
    assert_same_rows(
        second_run.read("policies").select(columns),
        first_run.read("policies").select(columns),
    )


@pytest.mark.parametrize(
    ("job", "listing"),
    [
        (preparation.map_region, "regions/errors/unknown_countries"),
        (preparation.prepare_policies, "valued_policies/errors/unknown_customers"),
        (preparation.register_claims, "claim_register/errors/unknown_policies"),
    ],
)
def test_unknown_keys_are_written_and_logged_as_errors(
    spark, inputs, tmp_path, caplog, job, listing
):
    data_dir = inputs(
        country_regions=rows("country region", ("France", "France")),
        insureds=rows("customer_id country", ("known", "France"), ("stray", "france")),
        policies=rows("policy_id customer_id", ("known", "known"), ("stray", None)),
        claim_notices=rows(
            "notice_id policy_id", (1, "known"), (2, "KNOWN"), (2, "KNOWN")
        ),
    )
    job(spark, data_dir, output_dir=tmp_path)
    assert spark.read.parquet(str(tmp_path / listing)).count() == 1
    assert any(
        entry.levelno == logging.ERROR and listing in entry.getMessage()
        for entry in caplog.records
    )
