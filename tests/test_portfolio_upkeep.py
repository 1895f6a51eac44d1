"""Test incremental portfolio measures against a full rebuild, across batches, restarts and out-of-order input."""

import random

import pytest

from lossbook import crosscheck
from lossbook.streaming import portfolio
from lossbook.streaming.intake import SettingsChangedError
from lossbook.streaming.tables import LiveTables
from tests.books import FIVE_POLICY_BOOK, generate_edge_case_book, rows
from tests.support import add_file, assert_same_rows, run_sql

REBUILD_SQL = crosscheck.load_sql_statements()["maintain_portfolio_metrics"]
MESSAGE_COLUMNS = "feed_seq changed_at change_kind policy_id customer_id line_of_business inception_date written_premium"
BOOKING_COLUMNS = "movement_id claim_id policy_id booked_at reserve_change"


def stop(*_):
    raise InterruptedError


def test_policy_changes_propagate_to_claims_and_restart_is_idempotent(
    spark, inputs, tmp_path, monkeypatch
):
    unpriced = {
        "policy_id": "g",
        "customer_id": "c3",
        "line_of_business": "Property",
        "inception_date": "2024-12-31",
    }
    data_dir = inputs(
        **{**FIVE_POLICY_BOOK, "policies": [*FIVE_POLICY_BOOK["policies"], unpriced]}
    )
    portfolio_dir = str(tmp_path / "portfolio")

    def refresh_line_totals() -> dict:
        report = portfolio.maintain_portfolio_metrics(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_same_rows(report, run_sql(REBUILD_SQL, data_dir))
        df = portfolio.load_live_portfolio(spark, portfolio_dir).query(
            ["Written Premium", "Incurred Loss"], ["LOB"]
        )
        return {row.line_of_business: row[1:] for row in df.collect()}

    first_batch = rows(
        MESSAGE_COLUMNS,
        (1, "2026-01-09", "amend", "a", "c4", "Cyber", "2024-01-01", "1000"),
        (2, "2026-01-09", "void", "c", None, None, None, None),
        (3, "2026-01-09", "void", "e", None, None, None, None),
        (4, "2026-01-09", "amend", "b", "c2", "Cyber", "soon", "1"),
    )
    add_file(data_dir, "policy_feed", first_batch)
    bookings = rows(
        BOOKING_COLUMNS,
        (1, "k1", "b", "2026-02-01", 30),
        (2, "new", "b", "2026-02-02", 7),
    )
    add_file(data_dir, "claim_movements", bookings)
    totals = refresh_line_totals()
    assert (totals["Cyber"], totals["Motor"], totals["Property"]) == (
        (1000, 930),
        (3650, 1207),
        (None, 0),
    )
    assert "Marine" not in totals

    # Add a stale amendment, redelivered records, a reinstated policy, and a booking that reassigns a new claim to it.
    second_batch = [(5, "2026-01-01", "amend", "a", "c1", "Motor", "2024-01-01", "5")]
    second_batch += [(6, "2026-01-10", "new", "e", "c1", "Marine", "2026-01-01", "365")]
    add_file(
        data_dir, "policy_feed", [*first_batch, *rows(MESSAGE_COLUMNS, *second_batch)]
    )
    add_file(
        data_dir,
        "claim_movements",
        bookings + rows(BOOKING_COLUMNS, (3, "new", "e", "2026-02-03", 1)),
    )
    monkeypatch.setattr(portfolio._PortfolioUpdater, "open", stop)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(LiveTables, "commit", stop)
        refresh_line_totals()
    assert refresh_line_totals() == {
        **totals,
        "Motor": (3650, 1200),
        "Marine": (365, 8),
    }
    quarantined = LiveTables(spark, portfolio_dir).read("quarantined")
    assert quarantined.select("feed_seq", "problem").collect() == [
        (4, "inception_date")
    ]

    add_file(data_dir, "claims", [{"claim_id": "added"}])
    with pytest.raises(SettingsChangedError):
        refresh_line_totals()


def test_out_of_order_batches_match_full_rebuild(spark, inputs):
    book = generate_edge_case_book()
    rng = random.Random(0)
    changes = {
        name: rng.sample(book[name], len(book[name]))
        for name in ("policy_feed", "claim_movements")
    }
    data_dir = inputs(
        **{**book, **{name: shuffled[::3] for name, shuffled in changes.items()}}
    )
    for name, shuffled in changes.items():
        add_file(data_dir, name, shuffled[1::3])
        add_file(data_dir, name, shuffled[2::3])
    report = portfolio.maintain_portfolio_metrics(spark, data_dir, files_per_batch=1)
    assert_same_rows(report, run_sql(REBUILD_SQL, data_dir))
