"""Schemas and readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.sources.files import join_path

SCHEMAS = {
    "insureds": """
        customer_id string, customer_name string, industry string, segment string, country string,
        customer_since date""",
    "policies": """
        policy_id string, customer_id string, line_of_business string, product string, inception_date date,
        written_premium decimal(18,2), sum_insured decimal(18,2), deductible decimal(18,2),
        commission_amount decimal(18,2), other_expense_amount decimal(18,2), broker string,
        cancelled boolean""",
    "claims": """
        claim_id string, policy_id string, line_of_business string, loss_date date, report_date date,
        cause_of_loss string, claim_status string, paid_loss decimal(18,2), case_reserve decimal(18,2),
        incurred_loss decimal(18,2), recovery_amount decimal(18,2), claim_handler string, loss_note string""",
    "claim_movements": """
        movement_id bigint, claim_id string, policy_id string, booked_at timestamp, received_at timestamp,
        claim_status string, paid_change decimal(18,2), reserve_change decimal(18,2),
        recovery_change decimal(18,2)""",
    "policy_feed": """
        feed_seq bigint, changed_at timestamp, change_kind string, policy_id string, customer_id string,
        line_of_business string, product string, inception_date string, written_premium string,
        sum_insured string, deductible string, commission_amount string, other_expense_amount string,
        broker string, cancelled string""",
    "policy_submissions": """
        policy_no bigint, customer_id string, line_of_business string, product string, inception_date date,
        written_premium decimal(18,2), commission_adj decimal(5,4), expense_adj decimal(5,4),
        limit_multiple decimal(5,2), deductible_rate decimal(5,4), broker string""",
    "claim_notices": """
        notice_id bigint, policy_id string, loss_offset_days int, report_lag_days decimal(6,1),
        cause_of_loss string, incurred_loss decimal(18,2), closed boolean, paid_share decimal(5,4),
        recovery_rate decimal(5,4), handler_no int""",
    "questions": """
        question_id bigint, asked_at timestamp, asker string, question_text string, measure_phrase string,
        dimension_phrase string, filter_phrase string, helpful boolean""",
    "country_regions": "country string, region string",
    "vocabulary": "phrase string, field_name string, field_value string",
    "glossary": "term string, definition string, business_use string, synonyms string, linked_asset string",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


def input_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(data_dir, f"{name}.parquet")


def require_columns(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate that each table has all its declared columns, since Spark silently reads missing ones as null."""
    for name in names:
        actual_columns = {
            column.lower()
            for column in spark.read.parquet(input_path(data_dir, name)).columns
        }
        missing_columns = [
            column
            for column in input_schema(name).names
            if column not in actual_columns
        ]
        if missing_columns:
            raise MissingColumnsError(
                f"{name} lacks the columns {', '.join(missing_columns)}"
            )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a directory or a glob. A glob with one alternative also matches a single file.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
