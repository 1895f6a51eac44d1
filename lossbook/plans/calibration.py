"""Jobs that calibrate losses to the target loss ratio of each line of business."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import TARGET_LOSS_RATIOS, VALUATION_DATE, Targets
from lossbook.book import Book
from lossbook.job import job
from lossbook.models import balancing
from lossbook.operators import calibration
from lossbook.operators.claims import AMOUNT_COLUMNS


@job
def calibration_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Compute the factor that scales losses to the target loss ratio for each line of business."""
    book = Book.open(spark, data_dir, valuation_date)
    return calibration.calibration_factors(book.policies(), book.claims(), targets)


@job
def calibrate_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Rescale claims to each line's target loss ratio, preserving the shape of its loss distribution."""
    book = Book.open(spark, data_dir, valuation_date)
    calibrated = calibration.calibrate_losses(book.policies(), book.claims(), targets)
    return calibrated.select(
        "claim_id",
        "line_of_business",
        *AMOUNT_COLUMNS,
        "net_incurred_loss",
        "large_loss_flag"
    )


@job
def calibrate_line_and_region(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Calibrate every line to its target while preserving each region's share of the losses."""
    book = Book.open(spark, data_dir, valuation_date)
    return balancing.calibrate_line_and_region(
        book.policies(regional=True), book.claims(), targets
    )


@job
def calibrate_within_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS
) -> DataFrame:
    """Compute each line's calibration factor with rescaled claims capped at their policy's sum insured."""
    book = Book.open(spark, data_dir, valuation_date)
    return balancing.calibrate_within_limits(book.policies(), book.claims(), targets)
