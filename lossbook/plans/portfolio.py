"""Underwriting performance reports built on the portfolio view."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import TARGET_LOSS_RATIOS, VALUATION_DATE, Targets
from lossbook.book import Book
from lossbook.functions.money import round_ratio
from lossbook.governance.gold import build_key_graph
from lossbook.job import job
from lossbook.operators import accounts, performance
from lossbook.operators.pockets import find_pockets

LINE = "Line of Business"
REGION = "Region"
YEAR = "Underwriting Year"
BROKER = "Broker"
POCKET_ATTRIBUTES = (
    LINE,
    "Product",
    BROKER,
    YEAR,
    REGION,
    "Country",
    "Industry",
    "Segment",
)


@job
def kpis_by_lob(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Report loss ratio, combined ratio, claim frequency and severity per line of business, worst first."""
    return performance.kpis_by_lob(
        Book.open(spark, data_dir, valuation_date).portfolio_view()
    )


@job
def portfolio_truth(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return the portfolio-level ratios and counts that all other reports must reconcile to."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view()
    totals_df = view.query(
        ["Loss Ratio", "Combined Ratio", "Policy Count", "Claim Count"]
    ).fillna({"claim_count": 0})
    rounded_df = totals_df.withColumns(
        {name: round_ratio(name, 4) for name in ("loss_ratio", "combined_ratio")}
    )
    return rounded_df.withColumnsRenamed(
        {"policy_count": "policies", "claim_count": "claims"}
    )


@job
def overall_loss_ratio(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return the overall portfolio loss ratio, rounded to three decimal places."""
    totals_df = (
        Book.open(spark, data_dir, valuation_date)
        .portfolio_view()
        .query(["Loss Ratio"])
    )
    return totals_df.select(round_ratio("loss_ratio", 3).alias("overall_loss_ratio"))


@job
def combined_ratio_for_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Return the combined ratio for an underwriting year, or no rows if the year has no policies."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view()
    result_df = view.query(["Combined Ratio"], [YEAR], where={YEAR: year})
    return result_df.withColumn("combined_ratio", round_ratio("combined_ratio", 3))


@job
def incurred_for_lob(
    spark: SparkSession,
    data_dir: str,
    *,
    line: str = "Motor",
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Return the total incurred loss for a line of business, or no rows if the line has no policies."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view()
    return view.query(["Claim Count", "Incurred Loss"], [LINE], where={LINE: line})


@job
def worst_region(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return the region with the highest loss ratio."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view(regional=True)
    return performance.top_segments(
        view.where("Region IS NOT NULL"), "Loss Ratio", [REGION], k=1
    ).drop("position")


@job
def top_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Find the combinations of line, region and broker with the highest loss ratio."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view(regional=True)
    volume_measures = ["Policy Count", "Earned Premium", "Incurred Loss"]
    return performance.top_segments(
        view, "Loss Ratio", [LINE, REGION, BROKER], k, show=volume_measures
    )


@job
def latest_year_kpis(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return all portfolio measures for the latest underwriting year in the data."""
    return performance.latest_year_kpis(
        Book.open(spark, data_dir, valuation_date).portfolio_view()
    )


@job
def executive_readout(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS,
) -> DataFrame:
    """Build an executive summary comparing the current year with target and prior year, per line and overall."""
    return performance.executive_readout(
        Book.open(spark, data_dir, valuation_date).portfolio_view(), targets
    )


@job
def above_target(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS,
) -> DataFrame:
    """Rank, for each underwriting year, the lines whose loss ratio is above target."""
    return performance.above_target(
        Book.open(spark, data_dir, valuation_date).portfolio_view(), targets
    )


@job
def loss_ratio_by_region_year(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Break the loss ratio down by region and underwriting year."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view(regional=True)
    return view.query(["Earned Premium", "Incurred Loss", "Loss Ratio"], [REGION, YEAR])


@job
def year_over_year(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compare each broker's loss ratio per line with the previous underwriting year."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view()
    return performance.year_over_year(
        view, "Loss Ratio", [LINE, BROKER]
    ).withColumnRenamed("change", "ratio_change")


@job
def segment_drivers(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Identify loss ratio drivers by comparing each line, region and broker to the portfolio, with share and rank."""
    view = Book.open(spark, data_dir, valuation_date).portfolio_view(regional=True)
    return performance.segment_drivers(view, [LINE, REGION, BROKER])


@job
def frequency_vs_severity(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Decompose each line's yearly loss ratio change into frequency, severity and average premium effects."""
    return performance.frequency_vs_severity(
        Book.open(spark, data_dir, valuation_date).portfolio_view(), [LINE]
    )


@job
def underwriting_profit(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Report underwriting profit after expenses by broker and line of business."""
    return performance.underwriting_profit(
        Book.open(spark, data_dir, valuation_date).portfolio_view(), [BROKER, LINE]
    )


@job
def attritional_vs_large(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compute the loss ratio with and without large losses, to show the underlying trend."""
    return performance.attritional_vs_large(
        Book.open(spark, data_dir, valuation_date).portfolio_view(), [LINE, YEAR]
    )


@job
def loss_ratio_bases(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compare the approved loss ratio with the paid, net and written-premium variants used in other reports."""
    return performance.loss_ratio_bases(
        Book.open(spark, data_dir, valuation_date).portfolio_view(), [LINE, YEAR]
    )


@job
def metrics_by_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("industry", "segment", "country"),
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Aggregate portfolio measures by customer attributes, such as industry, segment and country."""
    book = Book.open(spark, data_dir, valuation_date)
    view = performance.with_customer_dimensions(
        book.portfolio_view(), book.raw("insureds"), by, probe=book.policies()
    )
    volume_measures = ["Policy Count", "Claim Count", "Earned Premium", "Incurred Loss"]
    return view.query([*volume_measures, "Loss Ratio", "Combined Ratio"], by)


@job
def account_loss_experience(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate each insured's premium and loss experience across all policies, for renewal and pricing."""
    book = Book.open(spark, data_dir, valuation_date)
    return accounts.account_loss_experience(
        book.raw("insureds"), book.policies(), book.claims()
    )


@job
def find_loss_pockets(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes: Sequence[str] = POCKET_ATTRIBUTES,
    k: int = 100,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Find the policy and customer attribute combinations with the most excess loss over the portfolio loss ratio."""
    book = Book.open(spark, data_dir, valuation_date)
    view = build_key_graph(book).extend(book.portfolio_view(), "policies", attributes)
    return find_pockets(view, attributes, k).pockets
