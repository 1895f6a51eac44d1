"""Reports by calendar period, and the quarterly premium close."""

import calendar
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import TARGET_LOSS_RATIOS, VALUATION_DATE, Targets
from lossbook.book import Book, read_table
from lossbook.job import job
from lossbook.operators import periods
from lossbook.sources.files import exists, join_path, read_marker, write_marker
from lossbook.sources.workspace import get_job_dir, materialize, store

log = logging.getLogger(__name__)

FIRST_CLOSE = date(2021, 3, 31)
_CLOSED, _BEING_VALUED = 0, 1


@job
def earned_premium_series(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return the scheduled premium by month, line of business and region."""
    policies_df = Book.open(spark, data_dir, valuation_date).policies(regional=True)
    return periods.earned_premium_series(
        policies_df, ["line_of_business", "region"], valuation_date
    )


@job
def period_loss_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    grains: Sequence[str] = ("month", "quarter"),
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Compute each line's monthly and quarterly loss ratio: losses by loss date divided by the period's premium."""
    book = Book.open(spark, data_dir, valuation_date)
    return periods.period_loss_ratio(
        book.policies(), book.claims(), grains, ["line_of_business"], valuation_date
    )


@job
def rolling_loss_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 12,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Compute each line's rolling loss ratio, with and without large losses."""
    book = Book.open(spark, data_dir, valuation_date)
    return periods.rolling_loss_ratio(
        book.policies(), book.claims(), ["line_of_business"], valuation_date, months
    )


@job
def quarter_underperformers(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS,
) -> DataFrame:
    """List the lines and regions whose current-quarter loss ratio exceeds the target or the portfolio's."""
    book = Book.open(spark, data_dir, valuation_date)
    return periods.quarter_underperformers(
        book.policies(regional=True), book.claims(), valuation_date, targets
    )


def quarter_ends(first: date, last: date) -> list[date]:
    """Return the calendar quarter-end dates from ``first`` to ``last``, inclusive."""
    years = range(first.year, last.year + 1)
    months = (3, 6, 9, 12)
    end_dates = [
        date(year, month, calendar.monthrange(year, month)[1])
        for year in years
        for month in months
    ]
    return [end for end in end_dates if first <= end <= last]


@job
def close_premium_quarters(
    spark: SparkSession,
    data_dir: str,
    *,
    first_close: date = FIRST_CLOSE,
    valuation_date: date = VALUATION_DATE,
    revalue: Sequence[date] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Store written, earned and unearned premium per line at every quarter end.

    The output is partitioned by quarter. Closed quarters are skipped unless listed in
    ``revalue``, so a restart processes only the missing quarters.
    """
    quarters = quarter_ends(first_close, valuation_date)
    if not quarters or set(revalue) - set(quarters):
        raise ValueError(
            f"Only quarter ends from {first_close} to {valuation_date} can be valued"
        )
    job_dir = get_job_dir(spark, output_dir, "premium_close")
    table_path = join_path(job_dir, "quarters")
    marker_paths = {end: join_path(job_dir, "closed", str(end)) for end in quarters}

    def is_closed(end: date) -> bool:
        # An interrupted run can leave a partially committed partition, so also require the completion marker.
        return read_marker(spark, marker_paths[end]) == _CLOSED and exists(
            spark, join_path(table_path, f"quarter_end={end}")
        )

    pending_quarters = [end for end in quarters if end in revalue or not is_closed(end)]
    log.info("Valuing %d of %d quarters", len(pending_quarters), len(quarters))

    valuations_df = periods.value_quarters(
        read_table(spark, data_dir, "policies"), quarters
    )
    if pending_quarters:
        pending_df = materialize(
            valuations_df.where(F.col("quarter_end").isin(pending_quarters))
        )
        for end in pending_quarters:
            write_marker(spark, marker_paths[end], _BEING_VALUED)
        writer = pending_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("quarter_end").parquet(table_path)
        # Dynamic overwrite only replaces partitions that have rows, so write empty quarters explicitly.
        for end in set(pending_quarters) - {
            end for (end,) in pending_df.select("quarter_end").distinct().collect()
        }:
            store(
                pending_df.drop("quarter_end").limit(0),
                table_path,
                f"quarter_end={end}",
            )
        for end in pending_quarters:
            write_marker(spark, marker_paths[end], _CLOSED)
    stored_df = spark.read.schema(valuations_df.schema).parquet(table_path)
    return stored_df.where(F.col("quarter_end").isin(quarters)).select(
        *valuations_df.columns
    )
