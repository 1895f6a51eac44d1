"""The book of business: the raw tables as of a valuation date."""

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import VALUATION_DATE
from lossbook.operators.buckets import HOT_POLICY
from lossbook.operators.claims import enrich_claims, value_claims
from lossbook.operators.metric_view import MetricView
from lossbook.operators.policies import (
    enrich_policies,
    map_region,
    premium_schedule,
    value_policies,
)
from lossbook.operators.views import mv_claims, mv_portfolio
from lossbook.sources.catalog import Namespace
from lossbook.sources.inputs import MissingColumnsError, read_input
from lossbook.sources.published import Edition

# Prefix marking a job's source as a catalog schema rather than a directory.
CATALOG_PREFIX = "catalog:"

# Columns that reports require in each table of a published book.
PUBLISHED_COLUMNS = {
    "customers": "customer_id customer_name industry segment country region",
    "policies": """policy_id customer_id line_of_business product underwriting_year inception_date written_premium
        earned_premium commission_amount other_expense_amount broker country region policy_status""",
    "claims": """claim_id policy_id line_of_business loss_date report_date loss_year cause_of_loss claim_status
        paid_loss case_reserve incurred_loss recovery_amount net_incurred_loss large_loss_flag claim_handler country
        region""",
    "premiums": "policy_id line_of_business region earned_month earned_premium_month",
}
# Input tables that are renamed when published.
_PUBLISHED_NAMES = {"insureds": "customers"}


@dataclass(frozen=True)
class Book:
    """Derives the valued tables and metric views on demand, without persisting them.

    Country and region require a join to insureds (and, for claims, to policies) that Spark cannot
    optimize away, so they are included only when ``regional`` is set.

    Attributes:
        raw: Returns an input table by name, for example ``spark.table``.
        namespace: The schema that owns the book's tables, if any.
    """

    raw: Callable[[str], DataFrame]
    valuation_date: date = VALUATION_DATE
    namespace: Namespace | None = None

    @staticmethod
    def open(
        spark: SparkSession, source: "str | Book", valuation_date: date = VALUATION_DATE
    ) -> "Book":
        """Open a book from an input directory, a published book's directory, or ``catalog:<schema>``.

        Spark only uses a published book's bucketing when reading through a catalog. For sessions without a metastore,
        ``catalog:<schema>=<folder>`` first registers the directory's tables in the catalog.
        """
        book = _load_stored_book(spark, source)
        if book is None:
            return Book(
                functools.cache(functools.partial(read_input, spark, source)),
                valuation_date,
            )
        if book.valuation_date != valuation_date:
            raise ValueError(
                f"The book is valued at {book.valuation_date}, not at {valuation_date}"
            )
        return book

    @staticmethod
    def in_catalog(
        spark: SparkSession,
        schema: str | None = None,
        tables: Mapping[str, str] | None = None,
        valuation_date: date | None = None,
    ) -> "Book":
        """Open the published book in the session's current schema, switching to ``schema`` first if given.

        Args:
            tables: Name overrides for any of the four tables, as one-, two- or three-part identifiers.
            valuation_date: Defaults to the date recorded when the schema's book was built.

        Raises:
            MissingColumnsError: If any tables or columns are missing. The message lists all of them.
        """
        if schema is not None:
            spark.catalog.setCurrentDatabase(schema)
        namespace = Namespace.open(spark, spark.catalog.currentDatabase())
        namespace.catch_up()
        table_names = {name: name for name in PUBLISHED_COLUMNS} | dict(tables or {})
        errors = []
        for logical_name, name in table_names.items():
            if logical_name not in PUBLISHED_COLUMNS:
                errors.append(f"a book has no {logical_name}")
            elif not spark.catalog.tableExists(name):
                errors.append(f"there is no table {name}")
            elif missing := set(PUBLISHED_COLUMNS[logical_name].split()) - set(
                map(str.lower, spark.table(name).columns)
            ):
                errors.append(f"{name} lacks the columns {', '.join(sorted(missing))}")
        if errors:
            raise MissingColumnsError("; ".join(errors))
        table_dfs = {
            logical_name: spark.table(name)
            for logical_name, name in table_names.items()
        }

        def read(name: str) -> DataFrame:
            logical_name = _PUBLISHED_NAMES.get(name, name)
            return (
                table_dfs[logical_name]
                if logical_name in table_dfs
                else namespace.read_table(name)
            )

        valuation_date = (
            valuation_date or namespace.edition().valued_at or VALUATION_DATE
        )
        return PublishedBook(read, valuation_date, None if tables else namespace)

    def customers(self) -> DataFrame:
        """Return the insureds with their sales region."""
        return map_region(self.raw("insureds"), self.raw("country_regions"))

    def policies(self, regional: bool = False) -> DataFrame:
        """Return all policies with term, earned premium and status."""
        valued_df = value_policies(self.raw("policies"), self.valuation_date)
        return enrich_policies(valued_df, self.customers()) if regional else valued_df

    def valued_claims(self) -> DataFrame:
        """Return losses up to the valuation date, with net loss and the large-loss flag."""
        return value_claims(self.raw("claims"), self.valuation_date)

    def claims(self, regional: bool = False) -> DataFrame:
        """Return the valued claims."""
        return (
            enrich_claims(self.valued_claims(), self.policies(regional=True))
            if regional
            else self.valued_claims()
        )

    def premiums(self) -> DataFrame:
        """Return the monthly premium schedule."""
        return premium_schedule(self.policies(regional=True), self.valuation_date)

    def portfolio_view(self, regional: bool = False) -> MetricView:
        """Return the policy-grain metric view."""
        view = mv_portfolio(self.policies(regional), self.claims())
        return view if regional else _drop_region_dimension(view)

    def claims_view(self, regional: bool = False) -> MetricView:
        """Return the claim-grain metric view."""
        view = mv_claims(self.claims(regional))
        return view if regional else _drop_region_dimension(view)


class PublishedBook(Book):
    """A book backed by stored tables, with regions already joined and losses already calibrated."""

    def customers(self) -> DataFrame:
        return self.raw("customers")

    def policies(self, regional: bool = False) -> DataFrame:
        return self.raw("policies")

    def claims(self, regional: bool = False) -> DataFrame:
        return self.raw("claims")

    def premiums(self) -> DataFrame:
        return self.raw("premiums")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from an input directory or published book, for jobs that do not depend on a valuation date."""
    book = _load_stored_book(spark, data_dir)
    return read_input(spark, data_dir, name) if book is None else book.raw(name)


def _load_stored_book(spark: SparkSession, source: str | Book) -> Book | None:
    """Resolve a source to a book, or return None if it is a directory of input tables."""
    if isinstance(source, Book):
        return source
    if str(source).startswith(CATALOG_PREFIX):
        schema, _, location = source.removeprefix(CATALOG_PREFIX).partition("=")
        if location:
            Namespace.over(spark, schema, location)
        return Book.in_catalog(spark, schema)
    edition = Edition.current(spark, source)

    @functools.cache
    def read(name: str) -> DataFrame:
        if stored_table := edition.tables.get(_PUBLISHED_NAMES.get(name, name)):
            return stored_table.read(spark, source).drop(HOT_POLICY)
        raise FileNotFoundError(f"The book in {source} has no table {name}")

    return edition.valued_at and PublishedBook(read, edition.valued_at)


def references_region(*expressions: str | None) -> bool:
    """Return whether any dimension name or predicate may reference the region, requiring a regional view."""
    return any(
        "region" in expression.lower() for expression in expressions if expression
    )


def _drop_region_dimension(view: MetricView) -> MetricView:
    dimensions = {
        name: expression
        for name, expression in view.definition.dimensions.items()
        if name != "Region"
    }
    return replace(view, definition=replace(view.definition, dimensions=dimensions))
