"""Jobs that overwrite catalog tables from deliveries and run reports against named catalog tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book
from lossbook.governance.deliveries import Delivery, apply_deliveries
from lossbook.governance.gold import DEFAULT_CERTIFIER
from lossbook.governance.progress import BuildProgress
from lossbook.job import job
from lossbook.operators import feed
from lossbook.operators.frames import run_concurrently, union_all
from lossbook.operators.metric_view import FieldNameError
from lossbook.plans import claims, periods, portfolio
from lossbook.plans.publishing import build_book, open_schema
from lossbook.sources.catalog import Namespace
from lossbook.sources.inputs import input_schema, read_input
from lossbook.sources.workspace import materialize, report_errors


class Report(NamedTuple):
    """A report job that needs only the book's four tables, along with its key columns and primary metric."""

    run: Callable[..., DataFrame]
    items: tuple[str, ...]
    figure: str


_LINE = "line_of_business"
_YEAR = "underwriting_year"

_STANDARD_REPORTS = (
    Report(portfolio.kpis_by_lob, (_LINE,), "combined_ratio"),
    Report(portfolio.loss_ratio_by_region_year, ("region", _YEAR), "loss_ratio"),
    Report(portfolio.segment_drivers, ("dimension", "segment"), "loss_share"),
    Report(
        portfolio.metrics_by_customer, ("industry", "segment", "country"), "loss_ratio"
    ),
    Report(portfolio.attritional_vs_large, (_LINE, _YEAR), "attritional_ratio"),
    Report(claims.severity_by_cause, ("cause_of_loss",), "average_severity"),
    Report(
        claims.reserve_recovery_position,
        ("loss_year", "cause_of_loss"),
        "case_reserves",
    ),
    Report(periods.period_loss_ratio, ("grain", "period_start", _LINE), "loss_ratio"),
)
_ON_DEMAND_REPORTS = (
    Report(portfolio.portfolio_truth, (), "loss_ratio"),
    Report(portfolio.overall_loss_ratio, (), "overall_loss_ratio"),
    Report(portfolio.combined_ratio_for_year, (_YEAR,), "combined_ratio"),
    Report(portfolio.incurred_for_lob, (_LINE,), "incurred_loss"),
    Report(portfolio.worst_region, ("region",), "loss_ratio"),
    Report(portfolio.top_segments, (_LINE, "region", "broker"), "loss_ratio"),
    Report(portfolio.latest_year_kpis, (_YEAR,), "loss_ratio"),
    Report(portfolio.executive_readout, ("scope", _LINE), "loss_ratio"),
    Report(portfolio.above_target, (_YEAR, _LINE), "gap"),
    Report(portfolio.year_over_year, (_LINE, "broker", _YEAR), "ratio_change"),
    Report(portfolio.frequency_vs_severity, (_LINE, _YEAR), "ratio_change"),
    Report(portfolio.underwriting_profit, ("broker", _LINE), "combined_ratio"),
    Report(portfolio.loss_ratio_bases, (_LINE, _YEAR), "paid_ratio"),
    Report(portfolio.account_loss_experience, ("customer_id",), "loss_ratio"),
    Report(claims.loss_run, ("claim_id",), "incurred_loss"),
    Report(claims.claims_per_policy, ("policy_id",), "incurred_loss"),
    Report(claims.largest_claims, (_LINE, "loss_year", "claim_id"), "incurred_loss"),
    Report(claims.open_claims_ageing, ("claim_handler", "age_band"), "case_reserve"),
    Report(
        periods.earned_premium_series,
        ("earned_month", _LINE, "region"),
        "earned_premium",
    ),
    Report(periods.rolling_loss_ratio, (_LINE, "end_month"), "loss_ratio"),
    Report(periods.quarter_underperformers, (_LINE, "region"), "loss_ratio"),
)
REPORTS = {
    report.run.__name__: report for report in (*_STANDARD_REPORTS, *_ON_DEMAND_REPORTS)
}
STANDARD_PACK = tuple(report.run.__name__ for report in _STANDARD_REPORTS)


def report_on_catalog(
    spark: SparkSession,
    schema: str | None = None,
    tables: Mapping[str, str] | None = None,
    reports: Sequence[str] = STANDARD_PACK,
    report_schema: str | None = None,
    valuation_date: date | None = None,
) -> DataFrame:
    """Run reports on a book in the catalog, write each to table ``report_<name>``, and return their primary metrics.

    Existing report tables are replaced together. See :meth:`Book.in_catalog` for ``schema`` and ``tables``.

    Args:
        report_schema: Target schema for the report tables. Defaults to the current schema after opening the book.
    """
    if unknown_reports := [name for name in reports if name not in REPORTS]:
        raise FieldNameError(
            f"There is no report called {', '.join(unknown_reports)}; there are {', '.join(REPORTS)}"
        )
    book = Book.in_catalog(spark, schema, tables, valuation_date)
    namespace = Namespace.open(spark, report_schema or spark.catalog.currentDatabase())
    selected_reports = {name: REPORTS[name] for name in reports}

    with (
        book.namespace or namespace
    ).shuffling_by_size(), namespace.replacing() as replacement:

        def make_write_task(name: str) -> Callable[[], DataFrame]:
            run = selected_reports[name].run
            return lambda: replacement.write(
                run(spark, book, valuation_date=book.valuation_date), f"report_{name}"
            )

        run_concurrently(*map(make_write_task, selected_reports))

    def read_metrics(name: str) -> DataFrame:
        _, keys, metric = selected_reports[name]
        labels = [F.col(key).cast("string") for key in keys] + [
            F.lit(None).cast("string")
        ] * (3 - len(keys))
        metrics_df = namespace.read_table(f"report_{name}").select(
            F.lit(name), *labels, F.col(metric).cast("double")
        )
        return metrics_df.toDF("report", "item", "second_item", "third_item", "figure")

    return union_all(map(read_metrics, selected_reports))


@job
def run_catalog_reports(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    schema: str | None = None,
    tables: Mapping | None = None,
    reports: Sequence[str] = STANDARD_PACK,
    report_schema: str | None = None,
    valuation_date: date | None = None,
) -> DataFrame:
    """Run the report pack on a book in the catalog, make its schema current, and write each report to a table.

    If ``data_dir`` is given, the book is built from it first. Otherwise, ``schema`` or ``tables`` identify an
    existing book in the catalog, which is read but not modified.
    """
    if data_dir is not None:
        schema = Namespace.open(spark, schema).schema
        build_book(
            spark,
            data_dir,
            schema=schema,
            valuation_date=valuation_date or VALUATION_DATE,
        )
    return report_on_catalog(
        spark, schema, tables, reports, report_schema, valuation_date
    )


@job
def replace_gold_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: Sequence[str] | None = None,
    schema: str | None = None,
    location: str | None = None,
    certified_by: str = DEFAULT_CERTIFIER,
) -> DataFrame:
    """Overwrite gold tables with each delivery in order, rejecting any delivery that contains a null key.

    A delivery is a ``table=path`` pair for a Parquet table, or comma-separated pairs that are applied together. By
    default, the insureds and policies in ``data_dir`` are loaded, followed by four combinations of the policies and
    their feed: all messages appended, valid messages appended, messages merged, and all messages appended again.
    """
    namespace = open_schema(spark, schema, location)
    BuildProgress(namespace).rewind()
    batches = (
        _feed_deliveries(spark, data_dir)
        if deliveries is None
        else [_read_delivery(spark, spec) for spec in deliveries]
    )
    report = apply_deliveries(namespace, batches, certified_by)
    rejections = (
        report.select("delivery", "rejected_table", "rejected_column")
        .dropna()
        .distinct()
    )
    report_errors(rejections, namespace.location, "rejected_deliveries")
    return report.drop("rejected_table", "rejected_column")


def _read_delivery(spark: SparkSession, spec: str) -> Delivery:
    return {
        name: spark.read.parquet(path)
        for name, path in (entry.split("=", 1) for entry in spec.split(","))
    }


def _feed_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    policies, messages = (
        read_input(spark, data_dir, name) for name in ("policies", "policy_feed")
    )
    typed_feed = materialize(
        feed.typed_ingest(
            messages.distinct(), input_schema("policies"), feed.REQUIRED_FIELDS
        )
    )
    appended_df = union_all(
        [policies, typed_feed.select("feed_seq", *policies.columns, "problem")]
    )
    merged_df = feed.merge_policies(
        policies, feed.accepted(feed.validate_for_merge(typed_feed))
    )
    snapshots = [
        policies,
        appended_df,
        appended_df.where("problem IS NULL").drop("problem"),
        merged_df,
        appended_df,
    ]
    return [
        {"customers": read_input(spark, data_dir, "insureds")},
        *[{"policies": df} for df in snapshots],
    ]
