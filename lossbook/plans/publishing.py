"""Jobs that publish the book to a catalog schema: tables, certification, metric views and domain.

``schema`` names the schema in the current catalog, and ``location`` sets the storage path for a new
schema. If no name is given, a job creates a new schema in the shared directory and modifies nothing else.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import (
    LOSS_RUN_EXTRACTED_AT,
    NEXT_VALUATION_DATE,
    TARGET_LOSS_RATIOS,
    VALUATION_DATE,
    Targets,
)
from lossbook.book import Book
from lossbook.governance import gold, refresh
from lossbook.governance.domain import DEFAULT_DOMAIN, tag_assets, trust_report
from lossbook.governance.progress import BuildProgress
from lossbook.job import job
from lossbook.language.glossary import build_draft_pages, get_rejected_terms
from lossbook.operators import feed
from lossbook.operators.buckets import bucket_count
from lossbook.operators.frames import run_concurrently, create_small_df
from lossbook.operators.ledger import booked_since
from lossbook.operators.performance import kpis_by_lob
from lossbook.operators.policies import explode_months
from lossbook.operators.views import PORTFOLIO
from lossbook.sources.catalog import Namespace
from lossbook.sources.files import path_fingerprint
from lossbook.sources.inputs import (
    input_path,
    input_schema,
    read_input,
    require_columns,
)
from lossbook.sources.stored_views import load_view
from lossbook.sources.workspace import report_errors, shuffling_into, store

log = logging.getLogger(__name__)

BOOK_INPUTS = ("insureds", "country_regions", "policies", "claims")
GLOSSARY_TABLE = "glossary_pages"


def _load_validated_book(
    spark: SparkSession, data_dir: str, valuation_date: date
) -> Book:
    require_columns(spark, data_dir, *BOOK_INPUTS)
    return Book.open(spark, data_dir, valuation_date)


def open_schema(
    spark: SparkSession, schema: str | None, location: str | None
) -> Namespace:
    """Open a schema and re-register any tables in its directory that are missing from the catalog.

    Without a metastore, every new session needs this. The data is preserved, but views, tags and
    certifications must be recreated. Stale catalog entries left by an interrupted job are also updated.
    """
    namespace = Namespace.open(spark, schema, location)
    if namespace.catch_up():
        BuildProgress(namespace).rewind(keep=1)
    return namespace


def open_book(
    spark: SparkSession,
    data_dir: str,
    schema: str | None,
    location: str | None,
    valuation_date: date,
) -> Namespace:
    """Open a schema and, if it has no book, write the uncalibrated book from ``data_dir`` with its metadata."""
    namespace = open_schema(spark, schema, location)
    if not _has_book(namespace):
        _replace_tables(
            namespace,
            _load_validated_book(spark, data_dir, valuation_date),
            targets=None,
        )
        gold.store_table_metadata(namespace)
    return namespace


def _has_book(namespace: Namespace) -> bool:
    return namespace.edition().valued_at is not None


def _replace_tables(
    namespace: Namespace,
    book: Book,
    targets: Targets | None,
    buckets: int | None = None,
) -> None:
    BuildProgress(namespace).rewind()
    gold.write_book(namespace, book, targets, buckets)


@job
def book_summary(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Preview a build without writing: return each table's row count and the book's ratios before calibration."""
    book = Book.open(spark, data_dir, valuation_date)
    policy_months = explode_months(book.raw("policies"), valuation_date)
    return gold.book_summary(
        book.raw("insureds"), book.policies(), book.claims(), policy_months
    )


@job
def build_book(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS,
    strict: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Write the valued, calibrated book as four tables and return its summary.

    Readers see the previous book until the new one is complete. Policies and claims are bucketed by policy;
    ``buckets`` defaults to a count based on their size. Unknown countries and customers are reported as errors; with
    ``strict`` they fail the job before anything is replaced.
    """
    book = _load_validated_book(spark, data_dir, valuation_date)
    namespace = Namespace.open(spark, schema, location)
    buckets = buckets or bucket_count(book.raw("policies"), book.raw("claims"))
    if strict:
        with shuffling_into(spark, buckets):
            gold.report_unknown_keys(namespace, book, strict=True)
    _replace_tables(namespace, book, targets, buckets)
    summary = gold.book_summary(*map(namespace.read_table, gold.TABLES))
    summary_row, _ = run_concurrently(
        summary.first, lambda: strict or gold.report_unknown_keys(namespace)
    )
    log.info("Book in %s: %s", namespace.schema, summary_row.asDict())
    return create_small_df(spark, [summary_row], summary.schema)


@job
def certify_gold_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
    certified_by: str = gold.DEFAULT_CERTIFIER,
    as_stored: bool = False,
) -> DataFrame:
    """Store descriptions and keys for the book's four tables, and certify those that pass their checks.

    By default the inputs are written first, without calibration. With ``as_stored``, the existing book in
    the schema is checked instead, whether or not it is calibrated.
    """
    namespace = open_schema(spark, schema, location)
    if not as_stored:
        _replace_tables(
            namespace,
            _load_validated_book(spark, data_dir, valuation_date),
            targets=None,
        )
    elif not _has_book(namespace):
        raise FileNotFoundError(f"{namespace.schema} holds no finished book")
    gold.store_table_metadata(namespace)
    return gold.certify_tables(namespace, certified_by)


@job
def publish_domain(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
    domain: str = DEFAULT_DOMAIN,
    owner: str | None = None,
) -> DataFrame:
    """Tag the book's tables and metric views with a domain, and return their trust report.

    Existing assets are only tagged. Missing ones are built first, and are not
    certified until they have been validated.
    """
    namespace = open_book(spark, data_dir, schema, location, valuation_date)
    if not all(map(namespace.has, gold.VIEW_TABLES)):
        gold.define_views(namespace)
    tag_assets(namespace, gold.ASSETS, domain, owner)
    return trust_report(
        namespace, read_input(spark, data_dir, "glossary"), valuation_date
    )


@job
def publish_governed_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
    targets: Targets = TARGET_LOSS_RATIOS,
    certified_by: str = gold.DEFAULT_CERTIFIER,
    domain: str = DEFAULT_DOMAIN,
    owner: str | None = None,
) -> DataFrame:
    """Run the full build, from raw tables to tagged assets, and return the published KPIs by line of business.

    A restart on the same inputs resumes at the first unfinished stage. A rebuild replaces the data and
    preserves comments, keys and tags.
    """
    book = _load_validated_book(spark, data_dir, valuation_date)
    namespace = open_schema(spark, schema, location)

    def import_glossary() -> None:
        report_errors(
            get_rejected_terms(book.raw("glossary")), namespace.location, "blank_terms"
        )
        namespace.write_table(build_draft_pages(book.raw("glossary")), GLOSSARY_TABLE)
        namespace.write_table(book.raw("glossary"), "glossary")

    stages = {
        "write tables": lambda: gold.write_book(namespace, book, targets),
        "report unknown keys": lambda: gold.report_unknown_keys(namespace),
        "describe tables": lambda: gold.store_table_metadata(namespace),
        "certify tables": lambda: gold.certify_tables(namespace, certified_by),
        "define metric views": lambda: gold.define_views(namespace),
        "certify metric views": lambda: gold.certify_views(namespace, certified_by),
        "import glossary": import_glossary,
        "tag assets": lambda: tag_assets(
            namespace, [*gold.ASSETS, GLOSSARY_TABLE, "glossary"], domain, owner
        ),
    }
    input_fingerprints = [
        path_fingerprint(spark, input_path(data_dir, name))
        for name in (*BOOK_INPUTS, "glossary")
    ]
    build_signature = (
        input_fingerprints,
        valuation_date,
        dict(targets),
        certified_by,
        domain,
        owner,
    )
    BuildProgress(namespace).run(build_signature, stages)
    return kpis_by_lob(load_view(namespace, PORTFOLIO.name))


@job
def refresh_gold_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    opening_date: date = VALUATION_DATE,
    valuation_date: date = NEXT_VALUATION_DATE,
    extracted_at: datetime = LOSS_RUN_EXTRACTED_AT,
    certified_by: str = gold.DEFAULT_CERTIFIER,
) -> DataFrame:
    """Roll the stored book forward to a new valuation date using the policy feed and ledger, and report the changes.

    The job is idempotent: every run uses the inputs as the opening book, which is written only if the schema has
    no book yet. The closing book replaces the stored one atomically. Neither book is calibrated.
    """
    book = _load_validated_book(spark, data_dir, opening_date)
    require_columns(spark, data_dir, "policy_feed", "claim_movements")
    namespace = open_schema(spark, schema, location)
    opening_tables = {"policies": book.policies(), "claims": book.claims()}
    buckets = bucket_count(book.raw("policies"), book.raw("claims"))
    if not _has_book(namespace):
        _replace_tables(namespace, book, targets=None, buckets=buckets)
        opening_tables = {
            name: namespace.edition().tables[name].read(spark, namespace.location)
            for name in opening_tables
        }
    gold.store_table_metadata(namespace)

    typed_feed = feed.typed_ingest(
        read_input(spark, data_dir, "policy_feed"), input_schema("policies")
    )
    messages = feed.validate_for_merge(typed_feed)
    quarantined_messages = (
        feed.quarantined(messages).select("original.*", "problem").distinct()
    )
    movements = booked_since(
        read_input(spark, data_dir, "claim_movements"), extracted_at
    )
    with shuffling_into(spark, buckets):
        report_errors(quarantined_messages, namespace.location, "quarantined_messages")
        closing_book = refresh.build_closing_book(
            book, opening_tables, feed.accepted(messages), movements, valuation_date
        )
    _replace_tables(namespace, closing_book, targets=None, buckets=buckets)
    closing_tables = {name: namespace.read_table(name) for name in opening_tables}
    gold.certify_tables(namespace, certified_by)
    if all(map(namespace.has, gold.VIEW_TABLES)):
        gold.define_views(namespace)
        gold.certify_views(namespace, certified_by)
    with shuffling_into(spark, buckets):
        return store(
            refresh.movement_report(opening_tables, closing_tables),
            namespace.location,
            "last_refresh",
        )
