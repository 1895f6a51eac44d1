"""Loss run analysis: largest claims, reserve ageing, claim severity and catastrophe events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.basis import LARGE_LOSS_THRESHOLD, WEATHER_CAUSES
from lossbook.functions.dates import days_until
from lossbook.functions.money import ratio
from lossbook.functions.values import totals
from lossbook.operators.frames import null_safe_join

SEVERITY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# The hours clause of catastrophe covers: losses within 72 hours are one event.
EVENT_DAYS = 3


def largest_claims(claims: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest claims per line and loss year, each with its share of that group's losses.

    Spark applies the rank limit in every task before the shuffle, so whole groups are never shuffled.
    """
    group_cols = ["line_of_business", "loss_year"]
    claims_with_loss = claims.where(F.col("incurred_loss").isNotNull())
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("incurred_loss"), "claim_id"
    )
    top_claims = claims_with_loss.withColumn(
        "position", F.row_number().over(window)
    ).where(F.col("position") <= k)
    group_totals = claims_with_loss.groupBy(*group_cols).agg(
        F.sum("incurred_loss").alias("group_incurred")
    )
    share = ratio("incurred_loss", "group_incurred").alias("loss_share")
    output_cols = [
        "position",
        "claim_id",
        "policy_id",
        "cause_of_loss",
        "incurred_loss",
    ]
    return null_safe_join(top_claims, group_totals, group_cols).select(
        *group_cols, *output_cols, share
    )


def open_claims_ageing(claims: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each handler's open claims by years since reporting, with each band's share of their reserves."""
    age_days = days_until(as_of, "report_date")
    age_band = (
        F.when(age_days.isNull(), "unknown")
        .when(age_days < 0, "not_yet_reported")
        .when(age_days < 365, "first_year")
        .when(age_days < 730, "second_year")
        .otherwise("older")
    )
    band_totals = (
        claims.where(F.col("claim_status") == "Open")
        .groupBy("claim_handler", age_band.alias("age_band"))
        .agg(F.count("*").alias("claim_count"), *totals("paid_loss", "case_reserve"))
    )
    handler_reserves = F.sum("case_reserve").over(Window.partitionBy("claim_handler"))
    return band_totals.withColumn(
        "reserve_share", ratio("case_reserve", handler_reserves)
    )


def severity_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate median and tail claim severity per line and loss year, using mergeable quantile sketches."""
    probabilities = list(SEVERITY_QUANTILES.values())
    quantiles = (
        claims.where(F.col("incurred_loss").isNotNull())
        .groupBy("line_of_business", "loss_year")
        .agg(
            F.count("*").alias("claim_count"),
            F.percentile_approx(
                F.col("incurred_loss").cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("sizes"),
        )
    )
    return quantiles.withColumns(
        {name: F.col("sizes")[i] for i, name in enumerate(SEVERITY_QUANTILES)}
    ).drop("sizes")


def catastrophe_events(
    claims: DataFrame,
    policies: DataFrame,
    causes: Sequence[str] = WEATHER_CAUSES,
    event_days: int = EVENT_DAYS,
) -> DataFrame:
    """Group each region's weather claims into non-overlapping events of ``event_days`` days.

    An event starts on the first loss date not covered by an earlier event, so selection is sequential.
    Totals are therefore precomputed in parallel for every candidate start date. A greedy pass then
    scans at most one candidate per calendar day, regardless of the number of claims.
    """
    weather_claims = claims.where(F.col("cause_of_loss").isin(*causes))
    per_policy = (
        weather_claims.withColumn(
            "day_of_event", F.explode(F.lit(list(range(event_days))))
        )
        .groupBy(
            "policy_id", F.date_sub("loss_date", "day_of_event").alias("event_start")
        )
        .agg(
            F.min("day_of_event").alias("first_day"),
            F.max("loss_date").alias("event_end"),
            F.count("*").alias("claim_count"),
            *totals("incurred_loss"),
        )
    )
    regions = policies.select("policy_id", "region").where(F.col("region").isNotNull())
    candidates = (
        per_policy.join(regions, "policy_id")
        .groupBy("region", "event_start")
        .agg(
            F.max("event_end").alias("event_end"),
            *totals("claim_count"),
            F.count("*").alias("policy_count"),
            *totals("incurred_loss"),
            F.min("first_day").alias("first_day"),
        )
        .where(F.col("first_day") == 0)
        .drop("first_day")
    )

    def append_if_no_overlap(events: Column, candidate: Column) -> Column:
        overlaps = (
            F.datediff(candidate.event_start, F.element_at(events, -1).event_start)
            < event_days
        )
        return F.when(overlaps, events).otherwise(F.concat(events, F.array(candidate)))

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct(*candidates.drop("region").columns))
    )
    selected = F.aggregate("calendar", F.slice("calendar", 1, 1), append_if_no_overlap)
    events = (
        candidates.groupBy("region")
        .agg(sorted_candidates.alias("calendar"))
        .select("region", F.inline(selected))
    )
    return events.withColumn(
        "large_event", F.col("incurred_loss") >= LARGE_LOSS_THRESHOLD
    )
