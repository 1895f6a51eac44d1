"""Jobs that validate the input tables and reconcile the metrics derived from them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import LOSS_RUN_EXTRACTED_AT, VALUATION_DATE
from lossbook.book import Book, read_table
from lossbook.job import job
from lossbook.operators import ledger, periods, quality
from lossbook.operators.frames import union_all
from lossbook.sources.inputs import read_input

# Primary and foreign key columns, by table.
KEY_COLUMNS = {
    "insureds": ["customer_id"],
    "policies": ["policy_id", "customer_id"],
    "claims": ["claim_id", "policy_id"],
    "claim_movements": ["policy_id"],
    "policy_feed": ["policy_id", "customer_id"],
}

# The expected primary key of each table.
PRIMARY_KEYS = {
    "insureds": "customer_id",
    "policies": "policy_id",
    "policy_feed": "policy_id",
    "claim_movements": "movement_id",
}

# Child table, parent table and join key.
FOREIGN_KEYS = (
    ("claims", "policies", "policy_id"),
    ("policies", "insureds", "customer_id"),
    ("claim_movements", "claims", "claim_id"),
)


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the key columns of the book and its feeds, before key constraints are declared."""

    def check_table(table: str) -> DataFrame:
        null_counts = quality.check_not_null(
            read_input(spark, data_dir, table), KEY_COLUMNS[table]
        )
        return null_counts.select(F.lit(table).alias("table_name"), "*")

    return union_all(map(check_table, KEY_COLUMNS))


@job
def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that violate an expected primary key, distinguishing exact duplicates from conflicting rows."""

    def check_table(table: str, key: str) -> DataFrame:
        duplicates = quality.check_primary_key(
            read_input(spark, data_dir, table), [key]
        )
        key_value = F.col(key).cast("string").alias("key_value")
        return duplicates.select(
            F.lit(table).alias("table_name"), key_value, "row_count", "distinct_rows"
        )

    return union_all(check_table(table, key) for table, key in PRIMARY_KEYS.items())


@job
def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan records: claims without a policy, policies without a customer and movements without a claim."""

    def find_orphans(child_table: str, parent_table: str, key: str) -> DataFrame:
        child_df, parent_df = (
            read_input(spark, data_dir, table) for table in (child_table, parent_table)
        )
        orphans = quality.check_foreign_key(child_df, parent_df, [key])
        labelled_orphans = orphans.select(
            F.lit(child_table), key, F.lit(parent_table), "row_count"
        )
        return labelled_orphans.toDF(
            "child_table", "missing_key", "parent_table", "row_count"
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


@job
def check_invariants(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Count accounting rule violations across all claims and policies, regardless of date."""
    book = Book.open(spark, data_dir, valuation_date)
    claim_violations = quality.check_invariants(book.raw("claims"), quality.CLAIM_RULES)
    return claim_violations.unionByName(
        quality.check_invariants(book.policies(), quality.POLICY_RULES)
    )


@job
def check_claim_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims with a loss date outside their policy's year of cover, or a mismatched line of business."""
    return quality.check_claim_cover(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "policies")
    )


@job
def reconcile_views(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Reconcile both metric views against the base tables to detect double-counted premium and orphan claims."""
    book = Book.open(spark, data_dir, valuation_date)
    return quality.reconcile_views(
        book.policies(), book.claims(), book.portfolio_view(), book.claims_view()
    )


@job
def reconcile_earning_methods(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Explain the difference between premium earned daily and premium earned on the monthly schedule."""
    return periods.reconcile_earning_methods(
        read_table(spark, data_dir, "policies"), valuation_date
    )


@job
def reconcile_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    extracted_at: datetime = LOSS_RUN_EXTRACTED_AT
) -> DataFrame:
    """List claims where the loss run differs from the ledger as of the extract time."""
    movements_before_extract = ledger.booked_before(
        read_input(spark, data_dir, "claim_movements"), extracted_at
    )
    return ledger.reconcile_ledger(
        read_input(spark, data_dir, "claims"), movements_before_extract
    )
