"""Write, document, validate and certify the four gold tables of the published book.

Spark's catalog cannot enforce key constraints, so they are stored as table properties and validated against the data.
A table is certified only if it passes. Once a primary key is verified to have no nulls, writes reject null keys.
"""

import functools
import logging
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lossbook.basis import Targets
from lossbook.book import Book, PublishedBook
from lossbook.functions.money import ratio
from lossbook.functions.values import sum_columns, total, totals
from lossbook.governance.keys import KeyConstraint, get_foreign_keys, primary_key
from lossbook.operators.buckets import (
    BUCKET_KEY,
    HOT_POLICY,
    bucket_count,
    repartition_by_bucket,
    split_skewed_rows,
    flag_hot_policies,
)
from lossbook.operators.calibration import calibrate_losses
from lossbook.operators.claims import enrich_claims
from lossbook.operators.frames import run_concurrently, create_small_df, union_all
from lossbook.operators.join_paths import KeyGraph, ForeignKey
from lossbook.operators.policies import enrich_policies, premium_schedule
from lossbook.operators.quality import (
    CLAIM_AMOUNT_RULES,
    Rule,
    check_foreign_key,
    repeated_keys,
)
from lossbook.operators.views import CLAIMS, PORTFOLIO, portfolio_definition_for
from lossbook.sources.catalog import CERTIFIED, Namespace
from lossbook.sources.published import TableLayout
from lossbook.sources.stored_views import save_view
from lossbook.sources.workspace import report_errors, shuffling_into

log = logging.getLogger(__name__)

DEFAULT_CERTIFIER = "Portfolio Analytics"


@dataclass(frozen=True)
class GoldTable:
    """Definition of a published table. ``dated_by`` is the date column used to measure freshness."""

    name: str
    comment: str
    dated_by: str
    column_comments: Mapping[str, str] = field(default_factory=dict)
    primary_key: KeyConstraint | None = None
    foreign_key: KeyConstraint | None = None
    rules: tuple[Rule, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucketed: bool = False


GOLD_TABLES = (
    GoldTable(
        name="customers",
        comment="One row per insured business, with the industry, segment, country and region to slice the book by.",
        dated_by="customer_since",
        primary_key=KeyConstraint("pk_customers", "customer_id"),
    ),
    GoldTable(
        name="policies",
        comment="One row per annual policy, with its premium, expenses and status at the valuation date.",
        dated_by="inception_date",
        column_comments={
            "earned_premium": "The part of the premium that belongs to days already covered. Also called EP.",
            "written_premium": "The price agreed for the whole year of cover.",
            "line_of_business": "The kind of risk covered. Also called LOB or class of business.",
        },
        primary_key=KeyConstraint("pk_policies", "policy_id"),
        foreign_key=KeyConstraint(
            "fk_policy_customer", "customer_id", parent="customers"
        ),
        partition_by=("underwriting_year",),
        bucketed=True,
    ),
    GoldTable(
        name="claims",
        comment="One row per claim for a loss up to the valuation date. This table is the loss run.",
        dated_by="loss_date",
        column_comments={
            "incurred_loss": "Expected full cost before recoveries: paid plus reserved. Also called ultimate loss.",
            "paid_loss": "What has been paid out so far.",
            "case_reserve": "What the handler expects still to pay; 0 once closed. Also called outstanding or OS.",
            "recovery_amount": "What came back from salvage or from the party at fault.",
            "cause_of_loss": "What brought the loss about. Also called peril.",
        },
        foreign_key=KeyConstraint("fk_claims_policy", "policy_id", parent="policies"),
        rules=CLAIM_AMOUNT_RULES,
        partition_by=("loss_year", HOT_POLICY),
        bucketed=True,
    ),
    GoldTable(
        name="premiums",
        comment="One row per policy and month of cover that has begun, each with a twelfth of the premium.",
        dated_by="earned_month",
        partition_by=("earned_year",),
    ),
)
TABLES = {table.name: table for table in GOLD_TABLES}

# Source tables for each metric view. The first table determines the view's grain.
VIEW_TABLES = {PORTFOLIO.name: ("policies", "claims"), CLAIMS.name: ("claims",)}
ASSETS = (*TABLES, *VIEW_TABLES)


class UnknownKeysError(ValueError):
    """Raised when the book references unknown countries or customers."""


def write_book(
    namespace: Namespace,
    book: Book,
    targets: Targets | None,
    buckets: int | None = None,
) -> None:
    """Atomically replace the schema's four tables, calibrating claims to ``targets`` if provided.

    Readers see the previous book until all four tables are written, and an interrupted write leaves it intact. Each
    table is built from those already written to avoid recomputing joins.

    Args:
        buckets: Number of buckets for policies and claims, derived from their size by default. The write's joins and
            key checks use at least this many shuffle partitions, so task count grows with the book, not task size.
    """
    buckets = buckets or bucket_count(book.raw("policies"), book.raw("claims"))
    with shuffling_into(namespace.spark, buckets), namespace.replacing(
        book.valuation_date
    ) as replacement:

        def stage_table(
            rows: DataFrame, name: str, probe: DataFrame | None = None
        ) -> DataFrame:
            rows, layout = apply_table_layout(rows, name, buckets, probe)
            return replacement.write(rows, name, layout)

        def stage_claims() -> None:
            claims = enrich_claims(book.claims(), policies)
            if targets is not None:
                claims = calibrate_losses(
                    policies, claims, targets, measured_on=book.claims()
                )
            stage_table(claims, "claims", probe=book.claims())

        def stage_premiums() -> None:
            # Each policy file holds one underwriting year and earns in at most two years, so the largest table
            # needs no shuffle.
            stage_table(build_premiums_table(policies, book.valuation_date), "premiums")

        policies = stage_table(
            enrich_policies(
                book.policies(), stage_table(book.customers(), "customers")
            ),
            "policies",
        )
        run_concurrently(stage_claims, stage_premiums)
        withdraw_certification(namespace, VIEW_TABLES)


def build_premiums_table(policies: DataFrame, valuation_date: date) -> DataFrame:
    """Return the premium schedule for the given policies, with the ``earned_year`` partition column."""
    return premium_schedule(policies, valuation_date).withColumn(
        "earned_year", F.year("earned_month")
    )


def apply_table_layout(
    rows: DataFrame, name: str, buckets: int, probe: DataFrame | None = None
) -> tuple[DataFrame, TableLayout]:
    """Return the rows prepared for writing and the table's declared layout, limited to the columns present."""
    table = TABLES.get(name)
    if table is None:
        return rows, TableLayout()
    is_bucketed = bool(table.bucketed and buckets and BUCKET_KEY in rows.columns)
    if is_bucketed:
        rows = repartition_by_bucket(
            (
                flag_hot_policies(rows, buckets, probe)
                if HOT_POLICY in table.partition_by
                else rows
            ),
            buckets,
        )
    partition_by = [column for column in table.partition_by if column in rows.columns]
    return rows, (
        TableLayout(partition_by, BUCKET_KEY, buckets)
        if is_bucketed
        else TableLayout(partition_by)
    )


def withdraw_certification(namespace: Namespace, assets: Collection[str]) -> None:
    """Mark assets as uncertified before their source data is replaced, skipping any that are not in the schema."""
    for name in filter(namespace.has, assets):
        namespace.set_properties(name, {CERTIFIED: "false"})


def report_unknown_keys(
    namespace: Namespace, book: Book | None = None, strict: bool = False
) -> None:
    """Report customers with an unknown country and policies with an unknown customer.

    Checks the stored tables unless an unwritten ``book`` is provided. With ``strict``, raises ``UnknownKeysError``
    if any are found.
    """
    book = book or PublishedBook(namespace.read_table)
    unknown_countries = (
        book.customers().where("unknown_country").select("customer_id", "country")
    )
    unknown_customers = (
        book.policies(regional=True)
        .where("unknown_customer")
        .select("policy_id", "customer_id")
    )
    error_dfs = {
        "unknown_countries": unknown_countries,
        "unknown_customers": unknown_customers,
    }
    report_tasks = [
        functools.partial(report_errors, df, namespace.location, name)
        for name, df in error_dfs.items()
    ]
    counts = dict(zip(error_dfs, run_concurrently(*report_tasks)))
    if strict and any(counts.values()):
        raise UnknownKeysError(f"The book has unknown keys: {counts}")


def book_summary(
    customers: DataFrame, policies: DataFrame, claims: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Return a single row with each table's row count and the book-level ratios, including orphan claims."""
    premium_sums = sum_columns(
        "earned_premium", "written_premium", "commission_amount", "other_expense_amount"
    )
    table_totals = union_all(
        [
            customers.agg(F.count("*").alias("customers")),
            policies.agg(F.count("*").alias("policies"), *premium_sums),
            claims.agg(F.count("*").alias("claims"), *sum_columns("incurred_loss")),
            premiums.agg(F.count("*").alias("premiums")),
        ]
    )
    loss_ratio = ratio("incurred_loss", "earned_premium")
    expense_ratio = ratio(
        F.col("commission_amount") + F.col("other_expense_amount"), "written_premium"
    )
    return table_totals.agg(*sum_columns(*table_totals.columns)).select(
        *[table.name for table in GOLD_TABLES],
        "earned_premium",
        "incurred_loss",
        loss_ratio.alias("loss_ratio"),
        expense_ratio.alias("expense_ratio"),
        (loss_ratio + expense_ratio).alias("combined_ratio"),
    )


def store_table_metadata(
    namespace: Namespace, tables: Sequence[GoldTable] = GOLD_TABLES
) -> None:
    """Store each table's comment, key constraints and column comments, skipping missing columns."""
    for table in tables:
        keys = {"primary_key": table.primary_key, "foreign_key": table.foreign_key}
        properties = {
            name: value
            for kind, key in keys.items()
            if key
            for name, value in key.properties(kind).items()
        }
        existing_columns = namespace.read_table(table.name).columns
        comments = {
            column: text
            for column, text in table.column_comments.items()
            if column in existing_columns
        }
        namespace.annotate_table(table.name, table.comment, comments, properties)


def validate_tables(
    namespace: Namespace, names: Collection[str] = tuple(TABLES)
) -> DataFrame:
    """Validate tables against their stored key constraints and the book's data quality rules.

    Returns ``row_count``, ``null_keys``, ``repeated_keys``, ``orphan_rows`` and ``broken_rows`` for each table.
    """

    def build_validation_metrics(name: str) -> DataFrame:
        df = namespace.read_table(name)
        properties = namespace.properties(name)
        rules = TABLES[name].rules if name in TABLES else ()
        pk = primary_key(properties)
        violates_rule = functools.reduce(
            operator.or_, [rule.breached() for rule in rules], F.lit(False)
        )
        has_null_key = F.col(pk.column).isNull() if pk else F.lit(False)
        counts = {
            "row_count": F.count("*"),
            "broken_rows": F.count_if(violates_rule),
            "null_keys": F.count_if(has_null_key),
        }
        counts |= dict.fromkeys(["repeated_keys", "orphan_rows"], F.lit(0))
        metric_dfs = [df.agg(*[count.alias(name) for name, count in counts.items()])]
        if pk:
            metric_dfs.append(
                repeated_keys(df, [pk.column]).agg(F.count("*").alias("repeated_keys"))
            )
        for key in get_foreign_keys(properties):
            parent_df = df.limit(0)
            if namespace.has(key.parent):
                parent_df = (
                    namespace.read_table(key.parent)
                    .select(key.parent_column or key.column)
                    .toDF(key.column)
                )
            for split_df in split_skewed_rows(df, key.column):
                metric_dfs.append(
                    check_foreign_key(split_df, parent_df, [key.column]).agg(
                        total("row_count").alias("orphan_rows")
                    )
                )
        return union_all(metric_dfs).withColumn("table_name", F.lit(name))

    metrics_by_table = union_all(map(build_validation_metrics, names)).groupBy(
        "table_name"
    )
    return metrics_by_table.agg(
        *totals("row_count", "null_keys", "repeated_keys", "orphan_rows", "broken_rows")
    )


def validate_and_certify(
    namespace: Namespace, names: Collection[str], certified_by: str = DEFAULT_CERTIFIER
) -> list[Row]:
    """Validate the given tables, store their certification status, and return the validation results."""
    with namespace.shuffling_by_size():
        results = sorted(validate_tables(namespace, names).collect())
    for result in results:
        passed = (
            result.null_keys
            == result.repeated_keys
            == result.orphan_rows
            == result.broken_rows
            == 0
        )
        if not passed:
            log.warning("Not certified: %s", result.asDict())
        namespace.set_properties(
            result.table_name,
            {CERTIFIED: str(passed).lower(), "certified_by": certified_by},
        )
        if not result.null_keys and (
            key := primary_key(namespace.properties(result.table_name))
        ):
            namespace.require_not_null(result.table_name, [key.column])
    return results


def certify_tables(
    namespace: Namespace, certified_by: str = DEFAULT_CERTIFIER
) -> DataFrame:
    """Validate the book's tables, store their certification status, and report the resulting catalog metadata."""
    report = []
    for result in validate_and_certify(namespace, TABLES, certified_by):
        metadata = namespace.describe_table(result.table_name)
        report.append(
            (
                result.table_name,
                result.row_count,
                metadata.properties.get("primary_key.column"),
                metadata.properties.get("foreign_key.parent"),
                result.orphan_rows,
                result.broken_rows,
                is_certified(metadata.properties),
                metadata.comment,
            )
        )
    schema = """table_name string, row_count bigint, primary_key string, parent_table string, orphan_rows bigint,
        broken_rows bigint, certified boolean, table_comment string"""
    return create_small_df(namespace.spark, report, schema)


def is_certified(properties: Mapping[str, str]) -> bool:
    """Return whether an asset's stored properties mark it as certified."""
    return properties.get(CERTIFIED) == "true"


def load_key_graph(namespace: Namespace) -> KeyGraph:
    """Load a schema's key graph from its stored foreign keys. Certified primary keys are assumed to be unique."""
    properties_by_table = {
        name: namespace.properties(name) for name in namespace.list_tables()
    }
    foreign_keys = [
        (name, key)
        for name, properties in properties_by_table.items()
        for key in get_foreign_keys(properties)
    ]
    certified_keys = {
        name: primary_key(properties)
        for name, properties in properties_by_table.items()
        if is_certified(properties)
    }
    unique_keys = [(name, key.column) for name, key in certified_keys.items() if key]
    return KeyGraph(
        namespace.read_table,
        [
            _foreign_key_to_link(name, key)
            for name, key in foreign_keys
            if key.parent in properties_by_table
        ],
        unique_keys,
    )


def build_key_graph(book: Book) -> KeyGraph:
    """Build a book's key graph from the ``GOLD_TABLES`` foreign keys. Input table keys are assumed to be unique."""
    table_loaders = {
        "customers": book.customers,
        "policies": book.policies,
        "claims": book.claims,
    }
    foreign_keys = [
        _foreign_key_to_link(table.name, table.foreign_key)
        for table in GOLD_TABLES
        if table.foreign_key
    ]
    unique_keys = (
        []
        if isinstance(book, PublishedBook)
        else [(key.parent, key.parent_column) for key in foreign_keys]
    )
    return KeyGraph(lambda name: table_loaders[name](), foreign_keys, unique_keys)


def _foreign_key_to_link(table: str, key: KeyConstraint) -> ForeignKey:
    return ForeignKey(table, key.column, key.parent, key.parent_column or key.column)


def define_views(namespace: Namespace) -> None:
    """Create or replace both metric views on the stored tables."""
    for definition in (
        portfolio_definition_for(namespace.read_table("claims")),
        CLAIMS,
    ):
        save_view(
            namespace,
            definition,
            **{table: table for table in VIEW_TABLES[definition.name]},
        )


def tables_are_certified(namespace: Namespace, view: str) -> bool:
    """Return whether all of a metric view's source tables are marked as certified."""
    return all(is_certified(namespace.properties(table)) for table in VIEW_TABLES[view])


def certify_views(namespace: Namespace, certified_by: str = DEFAULT_CERTIFIER) -> None:
    """Certify each metric view whose source tables are all certified."""
    for view in VIEW_TABLES:
        passed = tables_are_certified(namespace, view)
        namespace.set_properties(
            view, {CERTIFIED: str(passed).lower(), "certified_by": certified_by}
        )
