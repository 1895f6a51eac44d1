"""Job that builds the book with table constraints enforced on write."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book
from lossbook.governance import gold
from lossbook.governance.keys import enforce_keys
from lossbook.job import job
from lossbook.operators.frames import create_small_df
from lossbook.operators.metric_view import FieldNameError
from lossbook.operators.quality import (
    CLAIM_AMOUNT_RULES,
    CLAIM_RULES,
    POLICY_RULES,
    Rule,
)
from lossbook.operators.skew import without_probing
from lossbook.plans.publishing import certify_gold_tables, open_schema
from lossbook.sources.catalog import Namespace, quarantine_table_name
from lossbook.sources.constraints import FAIL, QUARANTINE, WARN, Check, Constraints


def _rule_to_check(rule: Rule) -> Check:
    return Check(
        rule.name,
        f"NOT ({rule.breach})",
        QUARANTINE if rule in CLAIM_AMOUNT_RULES else WARN,
    )


# Claims with inconsistent amounts are quarantined. Rows that are only unusual are written and counted as warnings.
STANDARD_CHECKS = {
    "customers": [Check("region_is_known", "region IS NOT NULL", WARN)],
    "policies": [
        Check("premium_is_positive", "written_premium > 0", WARN),
        *map(_rule_to_check, POLICY_RULES),
    ],
    "claims": [
        Check("claim_has_id", "claim_id IS NOT NULL", FAIL),
        *map(_rule_to_check, CLAIM_RULES),
    ],
}

_REPORT_SCHEMA = "table_name string, check_name string, action string, breaches long, stored_rows long, quarantined_rows long"


@job
def enforce_book_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Mapping | None = None,
    foreign_keys: bool = False,
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Declare check and unique key constraints on the book's tables, build it, and count violations per check.

    The constraints persist and apply to every later build, refresh and delivery. ``checks`` maps each table to entries
    with a ``name``, ``condition`` and ``action``: ``fail`` aborts the write, ``quarantine`` moves the row to
    ``<table>_quarantine``, and ``warn`` only counts it. With ``foreign_keys``, an orphan row also aborts the write.
    Amounts are stored uncalibrated, and all counts are collected during the writes.
    """
    checks_by_table = (
        STANDARD_CHECKS
        if checks is None
        else {name: [Check(**spec) for spec in checks[name]] for name in checks}
    )
    if unknown_tables := sorted(set(checks_by_table) - set(gold.TABLES)):
        raise FieldNameError(
            f"A book has no table {', '.join(unknown_tables)}; it has {', '.join(gold.TABLES)}"
        )
    namespace = open_schema(spark, schema, location)
    _create_missing_tables(namespace, Book.open(spark, data_dir, valuation_date))
    gold.store_table_metadata(namespace)
    for name in gold.TABLES:
        enforce_keys(namespace, name, foreign=foreign_keys)
        namespace.constrain(name, Constraints(checks=checks_by_table.get(name, ())))
    certify_gold_tables(
        spark, data_dir, schema=namespace.schema, valuation_date=valuation_date
    )
    return create_small_df(
        spark,
        [row for name in gold.TABLES for row in _count_violations(namespace, name)],
        _REPORT_SCHEMA,
    )


def _create_missing_tables(namespace: Namespace, book: Book) -> None:
    """Create any missing tables as empty tables, so that constraints can be declared on them."""
    with without_probing():
        table_dfs = (
            book.customers(),
            book.policies(regional=True),
            book.claims(regional=True),
            book.premiums(),
        )
    with namespace.replacing() as replacement:
        for name, df in zip(gold.TABLES, table_dfs, strict=True):
            if not namespace.has(name):
                replacement.write(df.limit(0), name)


def _count_violations(namespace: Namespace, name: str) -> list[Sequence]:
    tables = namespace.edition().tables
    checks = namespace.constraints(name).checks
    main_table = tables[name]
    quarantine_tables = (
        [tables[quarantine_table_name(name)]]
        if any(check.action == QUARANTINE for check in checks)
        else []
    )
    row_counts = main_table.row_count, sum(
        table.row_count for table in quarantine_tables
    )
    return [
        (
            name,
            check.name,
            check.action,
            sum(
                table.breaches[check.name] for table in [main_table, *quarantine_tables]
            ),
            *row_counts,
        )
        for check in checks
    ]
