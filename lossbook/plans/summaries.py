"""Jobs that materialize aggregates of the book and query them instead of the fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import VALUATION_DATE
from lossbook.functions.dates import utc_date
from lossbook.governance import gold
from lossbook.governance.amendments import amend_policies
from lossbook.governance.progress import BuildProgress
from lossbook.governance.summaries import SummarisedView
from lossbook.job import job
from lossbook.language import vocabulary
from lossbook.operators import feed
from lossbook.operators.distinct_counts import DistinctCells, count_distinct
from lossbook.operators.frames import union_all
from lossbook.operators.metric_view import column_name
from lossbook.operators.views import PORTFOLIO
from lossbook.plans.publishing import open_book
from lossbook.sources.inputs import input_schema, read_input
from lossbook.sources.snapshots import Snapshots
from lossbook.sources.workspace import get_job_dir, report_errors


@job
def summarise_for_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    summaries: int = 4,
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Materialize the portfolio view aggregates that best serve the question log, and query each requested grain.

    A request's ``grain`` consists of its group-by dimension and its filter dimension. The grand total is always
    included. The book is written first if the schema has none.
    """
    namespace = open_book(spark, data_dir, schema, location, valuation_date)
    if not namespace.has(PORTFOLIO.name):
        gold.define_views(namespace)
    dimensions = [column_name(name) for name in PORTFOLIO.dimensions]
    questions_df, vocabulary_df = (
        read_input(spark, data_dir, name) for name in ("questions", "vocabulary")
    )
    slots = {
        "dimension": vocabulary.field_entries(vocabulary_df),
        "filter": vocabulary.value_entries(vocabulary_df),
    }
    for slot, entries in slots.items():
        questions_df = vocabulary.join_vocabulary_entry(
            questions_df, f"{slot}_phrase", entries, slot, "question_id"
        )
    fields = F.array_compact(F.array(*[f"{slot}.field_name" for slot in slots]))
    grains = questions_df.select(F.array_sort(F.array_distinct(fields)).alias("grain"))
    # Safe to collect: there is at most one row per pair of dimensions.
    grain_counts = (
        grains.where(F.forall("grain", lambda name: name.isin(dimensions)))
        .groupBy("grain")
        .count()
        .collect()
    )
    request_counts = {(): 0} | {
        tuple(grain): count for grain, count in sorted(grain_counts)
    }

    view = SummarisedView(namespace, PORTFOLIO.name)
    view.summarise(request_counts, summaries)

    def query_grain(grain: tuple[str, ...]) -> DataFrame:
        metadata_cols = [
            F.lit(" ".join(grain)),
            F.lit(request_counts[grain]).cast("long"),
            F.lit(view.route(grain)),
        ]
        results = view.query(list(PORTFOLIO.measures), grain)
        return results.select(*metadata_cols, "*").toDF(
            "grain", "request_count", "served_by", *results.columns
        )

    empty_df = view.query(list(PORTFOLIO.measures), dimensions).limit(0)
    return union_all([*map(query_grain, request_counts), empty_df]).select(
        "grain", "request_count", "served_by", *empty_df.columns
    )


@job
def amend_stored_book(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = (
        "Policy Count",
        "Claim Count",
        "Earned Premium",
        "Incurred Loss",
        "Loss Ratio",
    ),
    by: Sequence[str] = ("Line of Business", "Region", "Underwriting Year"),
    schema: str | None = None,
    location: str | None = None,
    valuation_date: date = VALUATION_DATE,
    certified_by: str = gold.DEFAULT_CERTIFIER,
) -> DataFrame:
    """Apply the policy feed incrementally to the stored book and its summaries, then query the summaries.

    ``data_dir`` needs only a ``policy_feed``, unless the schema has no book yet; in that case the input book is written
    first, as of ``valuation_date``. Messages that were already applied, or superseded by an applied one, are ignored.
    """
    namespace = open_book(spark, data_dir, schema, location, valuation_date)
    if not namespace.has(PORTFOLIO.name):
        gold.define_views(namespace)
    if not (opening_view := SummarisedView(namespace, PORTFOLIO.name)).is_summarised:
        opening_view.summarise({tuple(by): 1}, count=1)

    typed_feed = feed.typed_ingest(
        read_input(spark, data_dir, "policy_feed"), input_schema("policies")
    )
    messages = feed.validate_for_merge(typed_feed)
    quarantined_messages = (
        feed.quarantined(messages).select("original.*", "problem").distinct()
    )
    report_errors(quarantined_messages, namespace.location, "quarantined_messages")
    BuildProgress(namespace).rewind()
    amend_policies(namespace, feed.accepted(messages), certified_by)
    return SummarisedView(namespace, PORTFOLIO.name).query(measures, by)


@job
def count_active_policies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute exact distinct counts of policies with ledger activity by month, quarter, year and overall.

    Counts come from stored monthly sets. Each run with the same ``output_dir`` merges its claim movements into those
    sets, so a ledger can be loaded incrementally. Reloading a movement has no effect.
    """
    month = F.trunc(utc_date("booked_at"), "month").alias("month")
    activity = read_input(spark, data_dir, "claim_movements").select("policy_id", month)
    snapshots = Snapshots(spark, get_job_dir(spark, output_dir, "active_policies"))
    previous_state = (
        DistinctCells(*map(snapshots.read, DistinctCells._fields))
        if snapshots.exists
        else None
    )
    snapshots.publish(
        DistinctCells.of(activity, "policy_id", ["month"], previous_state)._asdict()
    )

    period_starts = {
        grain: F.trunc("month", grain) for grain in ("month", "quarter", "year")
    }
    period_starts["all"] = F.lit(None).cast("date")
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    cells = snapshots.read("cells").select("*", F.inline(F.array(*periods)))
    return count_distinct(cells, ["grain", "period_start"], "policy_count")
