"""Jobs that define metric views and query them."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book, references_region, read_table
from lossbook.governance import gold
from lossbook.governance.summaries import SummarisedView, has_summaries
from lossbook.job import job
from lossbook.operators import accounts
from lossbook.operators.metric_view import FieldNameError, MetricView, ViewDefinition
from lossbook.operators.skew import without_probing
from lossbook.sources.inputs import SCHEMAS
from lossbook.sources.snapshots import Snapshots
from lossbook.sources.stored_views import register_temp_view, load_temp_view
from lossbook.sources.workspace import get_job_dir

# Example of a custom view for underwriters: sums insured and premium rates.
EXPOSURE_VIEW = {
    "name": "mv_exposure",
    "source": "policies",
    "comment": "Sums insured and premium rates by product, quarter of inception and size of risk.",
    "dimensions": {
        "Product": "product",
        "Inception Quarter": "trunc(inception_date, 'quarter')",
        "Size Band": "CASE WHEN sum_insured >= 1000000 THEN 'Large' WHEN sum_insured < 1000000 THEN 'Standard' END",
    },
    "measures": {
        "Policy Count": "count(*)",
        "Customer Count": "count(DISTINCT customer_id)",
        "Sum Insured": "sum(sum_insured)",
        "Premium Rate": "try_divide(double(sum(written_premium)), sum(sum_insured))",
        "Cancellation Rate": "try_divide(count_if(cancelled), count(*))",
    },
}

CUSTOMERS = ViewDefinition(
    name="mv_customers",
    comment="The insured businesses, whether or not they hold a policy.",
    source="SELECT *, 1 AS customer_count FROM {customers}",
    dimensions={
        "Industry": "industry",
        "Segment": "segment",
        "Country": "country",
        "Region": "region",
    },
    measures={"Customer Count": "ifnull(sum(customer_count), 0)"},
    additive=("customer_count",),
)

# A selection of measures at customer, policy and claim grain.
_MIXED_MEASURES = (
    "Customer Count",
    "Policy Count",
    "Earned Premium",
    "Loss Ratio",
    "Case Reserves",
    "Large Loss Count",
    "Open Reserve Ratio",
)


def _query_view(
    view: MetricView,
    measures: Sequence[str] | None,
    by: Sequence[str] | None,
    where: str | None,
) -> DataFrame:
    """Query a view; ``None`` selects all of its measures or dimensions."""
    measures = list(view.definition.measures) if measures is None else measures
    return view.query(
        measures, list(view.definition.dimensions) if by is None else by, where
    )


def _get_declared_view(view: MetricView) -> MetricView:
    register_temp_view(view)
    return load_temp_view(view.rows.sparkSession, view.definition.name)


def _declare_governed_view(
    view_factory: Callable[..., MetricView], by: Sequence[str] | None, where: str | None
) -> MetricView:
    """Register the full governed view. The returned view omits the region joins if the query does not need them."""
    if by is None or references_region(*by, where):
        return _get_declared_view(view_factory(regional=True))
    with without_probing():
        register_temp_view(view_factory(regional=True))
    return view_factory(regional=False)


def _query_governed(
    view: MetricView,
    book: Book,
    measures: Sequence[str] | None,
    by: Sequence[str] | None,
    where: str | None,
) -> DataFrame:
    """Query a governed view, joining missing columns via foreign keys or else using a matching summary, if any."""
    by = list(view.definition.dimensions) if by is None else by
    name = view.definition.name
    serving_view = gold.build_key_graph(book).extend(
        view, gold.VIEW_TABLES[name][0], by, where
    )
    if serving_view is view and book.namespace and has_summaries(book.namespace, name):
        serving_view = (
            SummarisedView(book.namespace, name).summary_for(by, where) or view
        )
    return _query_view(serving_view, measures, by, where)


@job
def portfolio_source(
    spark: SparkSession, data_dir: str, *, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return each policy's premium and claim totals, the source rows for all loss ratios."""
    portfolio_df = Book.open(spark, data_dir, valuation_date).portfolio_view().rows
    loss_columns = [
        "incurred_loss",
        "paid_loss",
        "case_reserve",
        "recovery_amount",
        "claim_count",
    ]
    return portfolio_df.select(
        "policy_id",
        "line_of_business",
        "written_premium",
        "earned_premium",
        *loss_columns,
    )


@job
def mv_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
    where: str | None = None,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Register and query the policy-grain metric view, defaulting to all measures and dimensions.

    ``by`` and ``where`` may also reference a categorical policy or customer attribute, such as ``Industry``. Claim
    attributes are rejected because they would double-count premium. A catalog-backed book uses its current summaries.
    """
    book = Book.open(spark, data_dir, valuation_date)
    return _query_governed(
        _declare_governed_view(book.portfolio_view, by, where),
        book,
        measures,
        by,
        where,
    )


@job
def mv_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
    where: str | None = None,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Register and query the claim-grain metric view, defaulting to all measures and dimensions.

    ``by`` and ``where`` may also reference a categorical claim, policy or customer attribute, such as ``Broker``.
    """
    book = Book.open(spark, data_dir, valuation_date)
    return _query_governed(
        _declare_governed_view(book.claims_view, by, where), book, measures, by, where
    )


@job
def query_across_views(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = _MIXED_MEASURES,
    by: Sequence[str] = ("Industry", "Segment"),
    where: str | None = None,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Query customer, policy and claim measures together without double counting.

    Each measure comes from the coarsest-grained view that defines it. The coarsest of those views determines which
    rows are included and how ``by`` and ``where`` resolve. For example, when queried with premium, claims take their
    policy's line of business and orphan claims are excluded.
    """
    book = Book.open(spark, data_dir, valuation_date)
    views = {
        "customers": CUSTOMERS.bind(spark, customers=book.customers()),
        "policies": book.portfolio_view(),
        "claims": book.claims_view(),
    }
    measure_names = []
    measures_by_table = {table: [] for table in views}
    for measure in measures:
        if not (
            table := next(
                (
                    table
                    for table, view in views.items()
                    if view.definition.has_measure(measure)
                ),
                None,
            )
        ):
            raise FieldNameError(f"No view has a measure {measure!r}")
        measure_names.append(views[table].definition.measure(measure))
        measures_by_table[table].append(measure_names[-1])
    if not measure_names:
        raise FieldNameError("Name at least one measure")

    graph, (base_table, *child_tables) = gold.build_key_graph(book), filter(
        measures_by_table.get, views
    )
    view = views[base_table]
    for child_table in child_tables:
        view = graph.borrow(
            view,
            base_table,
            views[child_table],
            child_table,
            measures_by_table[child_table],
        )
    return graph.extend(view, base_table, by, where).query(measure_names, by, where)


@job
def custom_metric_view(
    spark: SparkSession,
    data_dir: str,
    *,
    view: Mapping | None = None,
    name: str | None = None,
    measures: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Register and query a user-defined metric view, defaulting to a report of large-risk exposure.

    The view's source is an input table, a catalog table, or a query with input tables as ``{placeholders}``.
    ``name`` is required only if the definition does not include one.
    """
    if view is None:
        view = EXPOSURE_VIEW
        by = ["Product", "Inception Quarter"] if by is None else by
        where = where or "`Size Band` = 'Large'"
    definition = ViewDefinition.from_dict(view, name)
    source_tables = [
        table
        for table in SCHEMAS
        if definition.source.strip() == table or f"{{{table}}}" in definition.source
    ]
    bound_view = definition.bind(
        spark, **{table: read_table(spark, data_dir, table) for table in source_tables}
    )
    return _query_view(_get_declared_view(bound_view), measures, by, where)


@job
def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a loss ratio cube by line, region, year and broker to keep dashboards consistent."""
    book = Book.open(spark, data_dir, valuation_date)
    cube_df = accounts.kpi_cube(
        book.portfolio_view(regional=True), book.policies(), book.customers()
    )
    snapshots = Snapshots(spark, get_job_dir(spark, output_dir, "kpi_cube"))
    snapshots.publish({"slices": cube_df})
    return snapshots.read("slices")
