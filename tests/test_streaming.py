"""Tests that streaming jobs match batch results regardless of micro-batch size, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from lossbook import crosscheck
from lossbook.job import all_jobs
from lossbook.streaming.intake import SettingsChangedError
from lossbook.streaming.ledger import (
    stream_large_loss_alerts,
    stream_loss_ratio,
    stream_movement_ingest,
)
from lossbook.streaming.policy_feed import stream_policy_versions
from lossbook.streaming.tables import LiveTables
from tests.books import FIVE_POLICY_BOOK, generate_edge_case_book, rows
from tests.support import add_file, assert_same_rows, run_sql

STREAMING_JOBS = {
    name: run for name, run in all_jobs().items() if name.startswith("stream_")
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    (commits_dir,) = output_dir.glob("*/progress/commits")
    last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batches_match_batch_result_after_replay_and_late_duplicates(
    spark, inputs, tmp_path, at_scale, name
):
    book = generate_edge_case_book(seed=11)
    table = "policy_feed" if name == "stream_policy_versions" else "claim_movements"
    batches = [book[table][start::3] for start in range(3)]
    data_dir = inputs(policies=book["policies"], **{table: batches[0]})

    def run_and_verify_stream():
        result_df = STREAMING_JOBS[name](
            spark, data_dir, output_dir=tmp_path, files_per_batch=1
        )
        assert_same_rows(
            result_df, run_sql(crosscheck.load_sql_statements()[name], data_dir)
        )

    add_file(data_dir, table, batches[1])
    run_and_verify_stream()
    delete_last_commit(tmp_path)
    add_file(data_dir, table, [])
    add_file(data_dir, table, batches[2] + batches[0])
    run_and_verify_stream()


def test_failure_between_write_and_commit_creates_no_duplicates(
    spark, inputs, tmp_path, monkeypatch
):
    feed = generate_edge_case_book()["policy_feed"]
    data_dir = inputs(policy_feed=feed[::2])
    stream_policy_versions(spark, data_dir, output_dir=tmp_path)
    add_file(data_dir, "policy_feed", feed[1::2])

    def raise_interrupted(*_, **__):
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(LiveTables, "commit", raise_interrupted)
        stream_policy_versions(spark, data_dir, output_dir=tmp_path)
    expected = run_sql(
        crosscheck.load_sql_statements()["stream_policy_versions"], data_dir
    )
    assert_same_rows(
        stream_policy_versions(spark, data_dir, output_dir=tmp_path), expected
    )


def test_resume_fails_when_tables_exist_without_checkpoint(spark, empty_dir, tmp_path):
    (tmp_path / "policy_versions/seen").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="progress is gone"):
        stream_policy_versions(spark, empty_dir, output_dir=tmp_path)


def test_micro_batch_io_stays_bounded_as_history_grows(
    spark, inputs, tmp_path, monkeypatch
):
    def make_messages(start_seq: int, count: int) -> list[dict]:
        sequence_numbers = range(start_seq, start_seq + count)
        return [
            {
                "feed_seq": n,
                "changed_at": "2025-01-01",
                "policy_id": f"p{n % 20_000}",
                "broker": f"b{n}",
            }
            for n in sequence_numbers
        ]

    def get_bytes_read() -> int:
        return sum(
            fs_stats.getBytesRead()
            for fs_stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def commit_and_measure(tables: LiveTables) -> None:
        original_commit(tables)
        io_metrics.append(
            (
                get_bytes_read(),
                len([*root.glob("s*/[0-9]*"), *root.glob("table/*")]),
                set(root.glob("table/0/*")),
            )
        )

    data_dir = inputs()
    root = tmp_path / "policy_versions"
    io_metrics = []
    original_commit = LiveTables.commit
    add_file(data_dir, "policy_feed", make_messages(0, 20_000))
    monkeypatch.setattr(LiveTables, "commit", commit_and_measure)
    stream_policy_versions(spark, data_dir, output_dir=tmp_path)
    for batch in range(20):
        add_file(data_dir, "policy_feed", make_messages(20_000 + batch, 1))
    stream_policy_versions(spark, data_dir, output_dir=tmp_path, files_per_batch=1)

    bytes_read, dir_counts, first_batch_files = zip(*io_metrics)
    assert bytes_read[20] - bytes_read[11] < 1.25 * (bytes_read[10] - bytes_read[1])
    assert (
        dir_counts[20] <= dir_counts[10] + 4
        and first_batch_files[20] == first_batch_files[0]
    )
    expected = run_sql(
        crosscheck.load_sql_statements()["stream_policy_versions"], data_dir
    )
    assert_same_rows(LiveTables(spark, root).read(), expected)


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    expected = {}
    for batch in range(9):
        tables = LiveTables(spark, tmp_path)
        keys = range(batch, 5000 if batch == 0 else batch + 2)
        updates_df = spark.range(keys.start, keys.stop).selectExpr(
            "id", f"{batch} AS batch"
        )
        tables.upsert(
            "table",
            updates_df,
            "id",
            withdrawn=spark.range(100 + batch, 101 + batch) if batch else None,
        )
        tables.commit()
        expected = {
            key: value for key, value in expected.items() if key != 100 + batch
        } | dict.fromkeys(keys, batch)
    assert dict(LiveTables(spark, tmp_path).read().collect()) == expected
    assert dict(tables.matching("table", spark.range(4, 200, 100)).collect()) == {4: 4}


def test_resume_with_changed_settings_is_rejected(spark, inputs, tmp_path):
    data_dir = inputs(policies=FIVE_POLICY_BOOK["policies"])
    stream_loss_ratio(
        spark, data_dir, valuation_date=date(2025, 9, 30), output_dir=tmp_path
    )
    with pytest.raises(SettingsChangedError, match="2025-09-30"):
        stream_loss_ratio(spark, data_dir, output_dir=tmp_path)
    add_file(data_dir, "policies", [{"policy_id": "new"}])
    with pytest.raises(SettingsChangedError, match="2 files"):
        stream_loss_ratio(
            spark, data_dir, valuation_date=date(2025, 9, 30), output_dir=tmp_path
        )
    stream_large_loss_alerts(spark, data_dir, output_dir=tmp_path)
    with pytest.raises(SettingsChangedError, match="threshold"):
        stream_large_loss_alerts(spark, data_dir, threshold=1, output_dir=tmp_path)


def test_new_movements_are_validated_against_current_policies(spark, inputs, tmp_path):
    data_dir = inputs()
    for n in range(3):
        add_file(data_dir, "policies", [{"policy_id": f"p{n}"}])
        add_file(
            data_dir, "claim_movements", [{"movement_id": n, "policy_id": f"p{n}"}]
        )
        stream_movement_ingest(spark, data_dir, output_dir=tmp_path)
    assert LiveTables(spark, tmp_path / "movement_ingest").read("accepted").count() == 3


def test_long_running_stream_updates_table_until_stopped(spark, inputs, tmp_path):
    feed = generate_edge_case_book()["policy_feed"]
    data_dir = inputs(policy_feed=feed[::2])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_policy_versions,
            spark,
            data_dir,
            output_dir=tmp_path,
            every="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data_dir, "policy_feed", feed[1::2])
            query.processAllAvailable()
            live_df = LiveTables(spark, tmp_path / "policy_versions").read()
            assert_same_rows(
                live_df,
                run_sql(
                    crosscheck.load_sql_statements()["stream_policy_versions"], data_dir
                ),
            )
        finally:
            query.stop()


def test_late_movements_update_and_retract_alerts(spark, inputs, tmp_path):
    columns = "movement_id claim_id booked_at reserve_change"
    on_time_movements = rows(
        columns,
        (10, "moved", "2025-03-01", 200_000),
        (11, "moved", "2025-04-01", 50_000),
        (20, "withdrawn", "2025-03-01", 250_000),
        (30, "stays", "2025-03-01", 300_000),
        (31, "stays", "2025-04-01", -299_000),
    )
    data_dir = inputs(claim_movements=on_time_movements)

    def run_and_collect_alerts():
        stream_large_loss_alerts(spark, data_dir, output_dir=tmp_path)
        return dict(
            LiveTables(spark, tmp_path / "large_loss_alerts")
            .read()
            .select("claim_id", "movement_id")
            .collect()
        )

    assert run_and_collect_alerts() == {"moved": 11, "withdrawn": 20, "stays": 30}
    late_movements = rows(
        columns, (9, "moved", "2025-01-01", 50_000), (19, "withdrawn", "2025-01-01", -1)
    )
    add_file(data_dir, "claim_movements", late_movements)
    assert run_and_collect_alerts() == {"moved": 10, "stays": 30}
    in_order_movements = rows(
        columns,
        (40, "withdrawn", "2025-05-01", 1),
        (41, "stays", "2025-05-01", 500_000),
    )
    add_file(data_dir, "claim_movements", in_order_movements)
    assert run_and_collect_alerts() == {"moved": 10, "withdrawn": 40, "stays": 30}
    expected = run_sql(
        crosscheck.load_sql_statements()["stream_large_loss_alerts"], data_dir
    )
    assert_same_rows(
        stream_large_loss_alerts(spark, data_dir, output_dir=tmp_path), expected
    )
