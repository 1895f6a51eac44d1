"""Derive per-claim balances, history and alerts from the claim system's ledger of movements.

A movement may be delivered more than once. Deduplication uses an aggregation, so partial aggregation
reduces the duplicates before the shuffle.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.basis import LARGE_LOSS_THRESHOLD, ROUNDING_TOLERANCE
from lossbook.functions.dates import instant, utc_date
from lossbook.functions.money import MONEY, TOTAL
from lossbook.functions.values import ColumnOrName, null_to_zero, total, totals
from lossbook.operators.claims import AMOUNT_COLUMNS
from lossbook.operators.frames import union_all
from lossbook.operators.merging import full_outer_join_changes
from lossbook.operators.ordered import (
    Sequences,
    lead_value,
    previous,
    running_sum,
    sequence_sum,
)
from lossbook.operators.skew import broadcast_if_small, skew_join

CHANGE_COLUMNS = ("paid_change", "reserve_change", "recovery_change")
BOOKING_ORDER = ("booked_at", "movement_id")

# A movement is late if it arrives more than this many hours after it was booked.
LATE_AFTER_HOURS = 24


def deduplicate_movements(movements: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``movement_id`` and the given columns, dropping duplicate deliveries."""
    return movements.select("movement_id", *columns).distinct()


def booked_before(movements: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Return the movements booked before ``cutoff``. A date is treated as midnight UTC."""
    return movements.where(F.col("booked_at") < instant(cutoff))


def booked_since(movements: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Return the movements booked at or after ``cutoff``; the counterpart of :func:`booked_before`."""
    return movements.where(F.col("booked_at") >= instant(cutoff))


def incurred_change() -> Column:
    """Return a movement's change in incurred loss, excluding recoveries."""
    return null_to_zero("paid_change") + null_to_zero("reserve_change")


def _last_non_null(name: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*BOOKING_ORDER)))


def claim_balances(movements: DataFrame) -> DataFrame:
    """Aggregate movements into each claim's latest non-null policy and status and its total amounts."""
    return (
        deduplicate_movements(
            movements,
            "claim_id",
            "policy_id",
            "booked_at",
            "claim_status",
            *CHANGE_COLUMNS,
        )
        .groupBy("claim_id")
        .agg(
            *[
                _last_non_null(name).alias(name)
                for name in ("policy_id", "claim_status")
            ],
            total("paid_change").alias("paid_loss"),
            total("reserve_change").alias("case_reserve"),
            (total("paid_change") + total("reserve_change")).alias("incurred_loss"),
            total("recovery_change").alias("recovery_amount"),
        )
    )


def apply_movements(claims: DataFrame, movements: DataFrame) -> DataFrame:
    """Upsert claims from movements not yet in the loss run; ``outcome`` records the result for each claim.

    Claims without movements are left unchanged, including their nulls.
    """
    deltas = claim_balances(movements).select("claim_id", F.struct("*").alias("booked"))
    is_existing = F.col("stored")
    delta = F.col("booked")

    def apply_delta(amount_col: str) -> Column:
        return F.coalesce(
            (null_to_zero(amount_col) + delta[amount_col]).cast(MONEY), amount_col
        )

    merged = full_outer_join_changes(claims, deltas, "claim_id").withColumns(
        {
            **{amount_col: apply_delta(amount_col) for amount_col in AMOUNT_COLUMNS},
            "policy_id": F.when(is_existing, F.col("policy_id")).otherwise(
                delta.policy_id
            ),
            "claim_status": F.coalesce(delta.claim_status, "claim_status"),
            "outcome": F.when(delta.isNull(), "kept")
            .when(is_existing, "updated")
            .otherwise("inserted"),
        }
    )
    return merged.select(*claims.drop("outcome").columns, "outcome")


def ledger_position(movements: DataFrame) -> DataFrame:
    """Return one row with the distinct movement count and the id and timestamp high-water marks."""
    return movements.agg(
        F.count_distinct("movement_id").alias("movement_count"),
        F.max("movement_id").alias("last_movement_id"),
        F.max("booked_at").alias("last_booked_at"),
        F.max("received_at").alias("last_received_at"),
    )


def reconcile_ledger(claims: DataFrame, movements: DataFrame) -> DataFrame:
    """Return claims that are missing from either side, or whose amounts differ from their movement totals."""
    diff_cols = ("paid_gap", "reserve_gap", "recovery_gap")
    claim_amounts = claims.select(
        "claim_id", "paid_loss", "case_reserve", "recovery_amount", F.lit(True)
    )
    negated_changes = deduplicate_movements(
        movements, "claim_id", *CHANGE_COLUMNS
    ).select("claim_id", *map(F.negative, CHANGE_COLUMNS), F.lit(True))
    combined = union_all(
        [
            claim_amounts.toDF("claim_id", *diff_cols, "stored"),
            negated_changes.toDF("claim_id", *diff_cols, "booked"),
        ]
    )
    diffs = combined.groupBy("claim_id").agg(
        *totals(*diff_cols),
        *[F.count(name).alias(name) for name in ("stored", "booked")],
    )
    mismatch_reason = (
        F.when(F.col("booked") == 0, "no_movements")
        .when(F.col("stored") == 0, "no_claim")
        .when(F.greatest(*map(F.abs, diff_cols)) > ROUNDING_TOLERANCE, "amounts")
    )
    return diffs.select("claim_id", mismatch_reason.alias("problem"), *diff_cols).where(
        F.col("problem").isNotNull()
    )


def status_history(movements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per claim and run of consecutive movements with the same status."""
    status, one = F.col("claim_status"), F.lit(1)
    with_status = movements.where(status.isNotNull())
    deduplicated = deduplicate_movements(
        with_status, "claim_id", "booked_at", "claim_status"
    )
    status_changes = (
        Sequences.of(deduplicated, "claim_id", BOOKING_ORDER, probe=with_status)
        .scan(
            position=running_sum(one),
            bookings=sequence_sum(one),
            status_before=previous(status),
            closings=running_sum((status == "Closed").cast("int")),
        )
        .where(~status.eqNullSafe(F.col("status_before")))
        .scan(
            spell_no=running_sum(one),
            next_spell=lead_value(F.struct("booked_at", "position")),
        )
        .rows()
    )
    return status_changes.select(
        "claim_id",
        F.col("spell_no").cast("int"),
        status,
        F.col("booked_at").alias("valid_from"),
        F.col("next_spell.booked_at").alias("valid_to"),
        (
            F.coalesce("next_spell.position", F.col("bookings") + 1) - F.col("position")
        ).alias("movement_count"),
        ((status == "Open") & (F.col("closings") > 0)).alias("reopened"),
    )


def large_loss_alerts(
    movements: DataFrame, threshold: int = LARGE_LOSS_THRESHOLD
) -> DataFrame:
    """Return the movement at which each claim's running incurred loss first reached the threshold.

    ``movements`` must already be deduplicated. Only claims whose increases add up to the threshold can
    reach it, so the rest are filtered out before sorting.
    """
    change = F.col("change")
    changes = movements.select(
        "claim_id", "policy_id", *BOOKING_ORDER, incurred_change().alias("change")
    )
    per_claim = changes.groupBy("claim_id").agg(
        total(change, change > 0).alias("rises"), total(change).alias("now")
    )
    candidates = broadcast_if_small(
        per_claim.where(F.col("rises") >= threshold).drop("rises")
    )
    histories = skew_join(
        changes, candidates, "claim_id", spread_by="movement_id", how="inner"
    )
    cumulative = Sequences.of(histories, "claim_id", BOOKING_ORDER, probe=changes).scan(
        reached=running_sum(change)
    )
    alert = F.struct(
        "movement_id",
        "policy_id",
        "booked_at",
        F.col("reached").cast(TOTAL).alias("incurred_at_alert"),
        F.col("now").cast(TOTAL).alias("current_incurred"),
    )
    breaches = cumulative.rows().where(F.col("reached") >= threshold)
    first_breaches = breaches.groupBy("claim_id").agg(
        F.min_by(alert, F.struct(*BOOKING_ORDER)).alias("alert")
    )
    return first_breaches.select("claim_id", "alert.*")


def running_totals(movements: DataFrame) -> DataFrame:
    """Return each claim's ``incurred`` loss to date and the sort key of its ``last`` movement."""
    last_movement = F.max(F.struct(*BOOKING_ORDER)).alias("last")
    return movements.groupBy("claim_id").agg(
        F.sum(incurred_change()).cast(TOTAL).alias("incurred"), last_movement
    )


def compact_history(claims: DataFrame) -> DataFrame:
    """Compact each claim's history to one or two movements with the same ``alert`` and :func:`running_totals`."""
    incurred_at_alert = F.col("alert.incurred_at_alert")
    last_movement = F.col("last")
    alert_rows = claims.where(incurred_at_alert.isNotNull()).select(
        "claim_id", "alert.*", incurred_at_alert.alias("reserve_change")
    )
    with_remainder = claims.where(
        ~last_movement.movement_id.eqNullSafe(F.col("alert.movement_id"))
    )
    remainder_rows = with_remainder.select(
        "claim_id",
        "last.*",
        (F.col("incurred") - null_to_zero(incurred_at_alert)).alias("reserve_change"),
    )
    return union_all([alert_rows, remainder_rows]).select(
        "claim_id", "policy_id", *BOOKING_ORDER, "reserve_change"
    )


def to_arrival_metrics(movements: DataFrame) -> DataFrame:
    """Convert each movement to a row of freshness metrics, keyed by its UTC booking date."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("booked_at")
    is_late = delay_micros > LATE_AFTER_HOURS * 3_600_000_000
    return movements.select(
        utc_date("booked_at").alias("booked_day"),
        F.lit(1).alias("movement_count"),
        is_late.cast("int").alias("late_count"),
        (delay_micros < 0).cast("int").alias("early_count"),
        F.when(is_late, incurred_change()).alias("late_incurred"),
        F.col("received_at").alias("complete_at"),
    )


def daily_freshness(arrivals: DataFrame) -> DataFrame:
    """Aggregate arrival metrics per day. Results can be unioned and re-aggregated."""
    sum_exprs = totals("movement_count", "late_count", "early_count", "late_incurred")
    return arrivals.groupBy("booked_day").agg(
        *sum_exprs, F.max("complete_at").alias("complete_at")
    )
