"""Performance reports on the portfolio view: KPIs, trends, target comparisons and segment drivers.

Each function aggregates first, so its windows and sorts process only one row per group.
"""

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.basis import TARGET_LOSS_RATIOS, Targets
from lossbook.functions.money import (
    format_percent,
    ratio,
    ratio_sql,
    round_ratio,
    target_ratio,
)
from lossbook.functions.values import ColumnOrName, null_to_zero
from lossbook.operators.metric_view import MetricView, column_name
from lossbook.operators.skew import skew_join
from lossbook.operators.views import EARNED, INCURRED, WRITTEN

YEAR = "underwriting_year"

# Relative tolerance for treating two effects as equal, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def order_by_measure(
    df: DataFrame, measure: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort by a measure in descending order with nulls last, breaking ties by the given columns."""
    return df.orderBy(*_ranking_order(measure, tie_breakers))


def _ranking_order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def _dimension_columns(view: MetricView, names: Sequence[str]) -> list[str]:
    return [column_name(view.definition.dimension(name)) for name in names]


def prior_year(value: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return a group's value for the previous underwriting year, or null if that year is missing."""
    prior_year_window = Window.partitionBy(*keys).orderBy(YEAR).rangeBetween(-1, -1)
    return F.when(F.col(YEAR).isNotNull(), F.first(value).over(prior_year_window))


def kpis_by_lob(view: MetricView) -> DataFrame:
    """Return rounded loss ratio, combined ratio, frequency and severity per line, highest loss ratio first."""
    kpis_df = view.query(
        ["Loss Ratio", "Combined Ratio", "Claim Frequency", "Claim Severity"],
        ["Line of Business"],
    )
    rounded_df = kpis_df.select(
        "line_of_business",
        round_ratio("loss_ratio", 3).alias("loss_ratio"),
        round_ratio("combined_ratio", 3).alias("combined_ratio"),
        round_ratio("claim_frequency", 3).alias("frequency"),
        round_ratio("claim_severity", 0).alias("severity"),
    )
    return order_by_measure(rounded_df, "loss_ratio", ["line_of_business"])


def top_segments(
    view: MetricView, measure: str, by: Sequence[str], k: int, show: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` groups by non-null ``measure``, with their ``position`` and the measures in ``show``."""
    segments_df = view.query([*show, measure], by)
    keys = segments_df.columns[: len(by)]
    measure_col = segments_df.columns[-1]
    top_df = order_by_measure(
        segments_df.where(F.col(measure_col).isNotNull()), measure_col, keys
    ).limit(k)
    return top_df.select(
        F.row_number()
        .over(Window.orderBy(*_ranking_order(measure_col, keys)))
        .alias("position"),
        "*",
    )


def year_over_year(view: MetricView, measure: str, by: Sequence[str]) -> DataFrame:
    """Return a measure per group and underwriting year, with ``prior_<measure>`` and ``change`` columns."""
    yearly_df = view.query([measure], [*by, YEAR])
    keys = yearly_df.columns[: len(by)]
    measure_col = yearly_df.columns[-1]
    comparison_df = yearly_df.withColumn(
        f"prior_{measure_col}", prior_year(measure_col, keys)
    )
    return comparison_df.withColumn(
        "change", F.col(measure_col) - F.col(f"prior_{measure_col}")
    )


def latest_year_kpis(view: MetricView, by: Sequence[str] = ()) -> DataFrame:
    """Return all measures for the latest underwriting year in the book."""
    yearly_df = view.query(list(view.definition.measures), [YEAR, *by])
    with_latest_df = yearly_df.withColumn(
        "_latest", F.max(YEAR).over(Window.partitionBy())
    )
    return with_latest_df.where(F.col(YEAR) == F.col("_latest")).drop("_latest")


def executive_readout(
    view: MetricView, targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Return the latest year's KPIs per line and for the book, with target and prior-year loss ratios."""
    measures = ["Loss Ratio", "Claim Frequency", "Claim Severity", "Combined Ratio"]
    yearly_df = view.slices(measures, [["Line of Business", YEAR], [YEAR]]).withColumns(
        {
            "prior_loss_ratio": prior_year(
                "loss_ratio", ["grouping", "line_of_business"]
            ),
            "latest": F.max(YEAR).over(Window.partitionBy("grouping")),
        }
    )
    return yearly_df.where(F.col(YEAR) == F.col("latest")).select(
        F.when(F.col("grouping") == 0, "line").otherwise("book").alias("scope"),
        "line_of_business",
        YEAR,
        "loss_ratio",
        "prior_loss_ratio",
        target_ratio(targets).alias("target"),
        F.col("claim_frequency").alias("frequency"),
        F.col("claim_severity").alias("severity"),
        "combined_ratio",
        format_percent("loss_ratio").alias("loss_ratio_text"),
    )


def above_target(view: MetricView, targets: Targets = TARGET_LOSS_RATIOS) -> DataFrame:
    """Return the lines above their target loss ratio, ranked by the gap within each underwriting year.

    The ratio is rounded before comparison so that a few cents cannot put a line over its target.
    """
    ratios_df = view.query(
        ["Loss Ratio"],
        [YEAR, "Line of Business"],
        where={"Line of Business": list(targets)},
    )
    rounded_ratio = round_ratio("loss_ratio", 4).cast("decimal(34,4)")
    comparison_df = ratios_df.withColumns(
        {"loss_ratio": rounded_ratio, "target": target_ratio(targets)}
    )
    above_target_df = comparison_df.withColumn(
        "gap", F.col("loss_ratio") - F.col("target")
    ).where(F.col("gap") > 0)
    return above_target_df.withColumn(
        "gap_rank", F.rank().over(Window.partitionBy(YEAR).orderBy(F.desc("gap")))
    )


def segment_drivers(view: MetricView, dimensions: Sequence[str]) -> DataFrame:
    """Compare each dimension value's loss ratio with the book's, and add its loss share and rank."""
    dimension_cols = _dimension_columns(view, dimensions)
    segments_df = view.slices(
        ["Loss Ratio", "Incurred Loss", "Earned Premium"],
        [[name] for name in dimension_cols],
    )
    # Summing the segments of any one dimension gives the book total.
    dimension_window = Window.partitionBy("grouping")
    book_incurred = F.sum("incurred_loss").over(dimension_window)
    rank = F.rank().over(dimension_window.orderBy(F.desc_nulls_last("loss_ratio")))
    return segments_df.select(
        F.lit(dimension_cols)[F.col("grouping")].alias("dimension"),
        F.coalesce(*[F.col(name).cast("string") for name in dimension_cols]).alias(
            "segment"
        ),
        "loss_ratio",
        ratio(book_incurred, F.sum("earned_premium").over(dimension_window)).alias(
            "book_loss_ratio"
        ),
        ratio("incurred_loss", book_incurred).alias("loss_share"),
        F.when(F.col("loss_ratio").isNotNull(), rank).alias("ratio_rank"),
    )


def frequency_vs_severity(view: MetricView, by: Sequence[str]) -> DataFrame:
    """Decompose each group's year-over-year loss ratio change into three additive effects.

    The loss ratio is frequency times severity divided by premium per policy. Each factor's prior-year
    value is replaced with its current value one at a time, in that order.
    """
    keys = _dimension_columns(view, by)
    yearly_df = view.query(
        ["Claim Frequency", "Claim Severity", "Earned Premium", "Policy Count"],
        [*by, YEAR],
    )
    factors = F.struct(
        F.col("claim_frequency").alias("frequency"),
        null_to_zero("claim_severity").alias("severity"),
        ratio("earned_premium", "policy_count").alias("premium"),
    )
    current, prior = F.col("now"), F.col("before")
    comparison_df = yearly_df.withColumn("now", factors).withColumn(
        "before", prior_year(current, keys)
    )
    effects_df = comparison_df.where(
        (current.premium != 0) & (prior.premium != 0)
    ).select(
        *keys,
        YEAR,
        ((current.frequency - prior.frequency) * prior.severity / prior.premium).alias(
            "frequency_effect"
        ),
        (current.frequency * (current.severity - prior.severity) / prior.premium).alias(
            "severity_effect"
        ),
        (
            current.frequency
            * current.severity
            * (1 / current.premium - 1 / prior.premium)
        ).alias("premium_effect"),
    )
    frequency = F.col("frequency_effect")
    severity = F.col("severity_effect")
    return effects_df.withColumns(
        {
            "ratio_change": frequency + severity + F.col("premium_effect"),
            "driver": F.when(
                F.abs(frequency) >= F.abs(severity) * (1 - _TIE_TOLERANCE), "frequency"
            ).otherwise("severity"),
        }
    )


def underwriting_profit(view: MetricView, by: Sequence[str]) -> DataFrame:
    """Return loss, expense and combined ratios per group, flagged ``profitable`` if the combined ratio is below 1."""
    ratios_df = view.query(["Loss Ratio", "Expense Ratio", "Combined Ratio"], by)
    return ratios_df.withColumn("profitable", F.col("combined_ratio") < 1)


def attritional_vs_large(view: MetricView, by: Sequence[str]) -> DataFrame:
    """Return the loss ratio with and without large losses, using the same earned premium for both."""
    attritional_sql = f"{INCURRED} - sum(large_incurred)"
    extra_measures = {
        "Large Loss Count": "sum(large_loss_count)",
        "Large Incurred": "sum(large_incurred)",
        "Attritional Incurred": attritional_sql,
        "Attritional Ratio": ratio_sql(attritional_sql, EARNED),
    }
    return view.extend(measures=extra_measures).query(
        ["Earned Premium", *extra_measures, "Loss Ratio"], by
    )


def loss_ratio_bases(view: MetricView, by: Sequence[str]) -> DataFrame:
    """Return the approved loss ratio with its paid, net and written-premium variants."""
    extra_measures = {
        "Paid Ratio": ratio_sql("sum(paid_loss)", EARNED),
        "Net Ratio": ratio_sql(f"{INCURRED} - sum(recovery_amount)", EARNED),
        "Written Ratio": ratio_sql(INCURRED, WRITTEN),
    }
    return view.extend(measures=extra_measures).query(
        ["Loss Ratio", *extra_measures], by
    )


def with_customer_dimensions(
    view: MetricView,
    customers_df: DataFrame,
    attributes: Sequence[str],
    probe: DataFrame | None = None,
) -> MetricView:
    """Add customer attributes as dimensions. They are null for policies with no matching customer.

    Pass the policies as ``probe`` to detect skewed customer keys more cheaply than from the view's rows.
    """
    lookup_df = customers_df.select("customer_id", *attributes)
    joined_df = skew_join(
        view.rows.drop(*attributes),
        lookup_df,
        "customer_id",
        spread_by="policy_id",
        probe=probe,
    )
    return replace(view, rows=joined_df).extend(
        dimensions={name: name for name in attributes}
    )


def all_groupings(dimensions: Sequence[str]) -> list[list[str]]:
    """Return all dimension subsets, indexed like ``grouping_id``: one bit per omitted dimension, last one lowest."""
    return [
        list(itertools.compress(dimensions, mask))
        for mask in itertools.product((1, 0), repeat=len(dimensions))
    ]
