"""Audit a data refresh by diffing two snapshots (editions) of the book."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import LOSS_RUN_EXTRACTED_AT
from lossbook.book import CATALOG_PREFIX, read_table
from lossbook.functions.values import total
from lossbook.job import job
from lossbook.operators import feed, ledger
from lossbook.operators.claims import AMOUNT_COLUMNS
from lossbook.operators.frames import run_concurrently, create_small_df, union_all
from lossbook.operators.hash_tree import ComparisonSpec, HashedTable, differences
from lossbook.sources.files import join_path
from lossbook.sources.inputs import input_schema, read_input
from lossbook.sources.workspace import get_job_dir, store

log = logging.getLogger(__name__)

_CHANGE_TYPES = ("added", "removed", "changed")


@job
def compare_book_editions(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    old: str | None = None,
    new: str | None = None,
    extracted_at: datetime = LOSS_RUN_EXTRACTED_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """List the policies and claims added, removed or changed between two snapshots, with the changed columns.

    ``old`` and ``new`` each identify a snapshot: a directory this job wrote, an input directory or a published book.
    An omitted snapshot is written first: ``old`` defaults to the book in ``data_dir``, and ``new`` to that book with
    the feed and ledger merged in. The ``differences`` output holds the old and new value of each changed column, and
    ``summary`` reconciles the changes against each table's row count and total amount.
    """
    if data_dir is None and None in (old, new):
        raise ValueError("Without a data folder, both editions must be named")
    job_dir, (policy_key, *policy_columns) = (
        get_job_dir(spark, output_dir, "book_editions"),
        input_schema("policies").names,
    )
    specs = {
        "policies": ComparisonSpec(policy_key, policy_columns, "written_premium"),
        "claims": ComparisonSpec(
            "claim_id", ["policy_id", "claim_status", *AMOUNT_COLUMNS], "incurred_loss"
        ),
    }

    def load_hashed_table(source: str | None, side: str, name: str) -> HashedTable:
        spec = specs[name]
        if source is None:
            df = read_input(spark, data_dir, name)
            df = (
                df
                if side == "old"
                else _refresh_table(df, data_dir, name, extracted_at)
            )
            return HashedTable.save(spec, df, join_path(job_dir, side), name)
        saved_table = (
            None
            if str(source).startswith(CATALOG_PREFIX)
            else HashedTable.load(spec, spark, source, name)
        )
        return saved_table or HashedTable.of(spec, read_table(spark, source, name))

    def load_snapshot(source: str | None, side: str) -> list[HashedTable]:
        return run_concurrently(
            *[lambda name=name: load_hashed_table(source, side, name) for name in specs]
        )

    snapshots = dict(
        zip(specs, zip(load_snapshot(old, "old"), load_snapshot(new, "new")))
    )
    diff_df = union_all(
        differences(*pair).withColumn("table_name", F.lit(name))
        for name, pair in snapshots.items()
    )
    stored_diff_df = store(diff_df, job_dir, "differences")
    for row in store(
        _summarise_changes(stored_diff_df, snapshots), job_dir, "summary"
    ).collect():
        log.log(
            logging.INFO if row.explained else logging.ERROR,
            "Between the editions: %s",
            row.asDict(),
        )
    changed_columns = F.array_join("values.column", ",").alias("changed_columns")
    return stored_diff_df.select(
        "table_name", "row_key", "change", changed_columns, "old_amount", "new_amount"
    )


def _refresh_table(
    df: DataFrame, data_dir: str, table_name: str, extracted_at: datetime
) -> DataFrame:
    spark = df.sparkSession
    if table_name == "claims":
        movements = ledger.booked_since(
            read_input(spark, data_dir, "claim_movements"), extracted_at
        )
        return ledger.apply_movements(df, movements).select(*df.columns)
    typed_feed = feed.typed_ingest(
        read_input(spark, data_dir, "policy_feed"), df.schema
    )
    return feed.merge_policies(
        df, feed.accepted(feed.validate_for_merge(typed_feed))
    ).select(*df.columns)


def _summarise_changes(
    diff_df: DataFrame, snapshots: Mapping[str, tuple[HashedTable, HashedTable]]
) -> DataFrame:
    """Return each table's old and new totals, counts by change type, and whether the changes reconcile the totals."""
    totals = create_small_df(
        diff_df.sparkSession,
        [(name, *old.totals, *new.totals) for name, (old, new) in snapshots.items()],
        "table_name string, old_rows long, old_total decimal(38,2), new_rows long, new_total decimal(38,2)",
    )
    change_counts = [
        F.count_if(F.col("change") == change_type).alias(change_type)
        for change_type in _CHANGE_TYPES
    ]
    amount_delta = (total("new_amount") - total("old_amount")).alias("amount_moved")
    by_table = union_all([totals, diff_df]).groupBy("table_name")
    summary_df = by_table.agg(
        *[F.max(name).alias(name) for name in totals.columns[1:]],
        *change_counts,
        amount_delta,
    )
    reconciliation_sql = (
        "old_rows + added - removed = new_rows AND old_total + amount_moved = new_total"
    )
    return summary_df.withColumn("explained", F.expr(reconciliation_sql))
