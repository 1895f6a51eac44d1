"""Jobs for business user questions, the synonym vocabulary and the glossary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book, references_region
from lossbook.job import job
from lossbook.language import benchmark, glossary, requests, vocabulary
from lossbook.operators.frames import union_all
from lossbook.operators.views import mv_portfolio
from lossbook.sources.csv_files import GLOSSARY_FILE, read_glossary
from lossbook.sources.files import exists, join_path
from lossbook.sources.inputs import input_path, read_input
from lossbook.sources.snapshots import Snapshots
from lossbook.sources.workspace import get_job_dir, report_errors, store

# The columns whose values users filter by.
CATEGORY_COLUMNS = {
    "insureds": ["country", "segment", "industry"],
    "policies": ["line_of_business", "product", "broker"],
    "claims": ["cause_of_loss", "claim_status"],
}


def _read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


@job
def canonical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user filter phrases, such as "UK" or "open claims", to a canonical field and value."""
    questions_df, vocabulary_df = _read_tables(
        spark, data_dir, "questions", "vocabulary"
    )
    return vocabulary.canonicalize_values(
        questions_df, "filter_phrase", vocabulary_df, "question_id"
    )


@job
def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the synonyms in each question, such as EP, LOB and ultimate loss, to canonical field names.

    The same synonyms are used to rename columns in :func:`canonical_headings` and to resolve the
    fields of a metric request in :func:`query_in_own_words`.
    """
    questions_df, vocabulary_df = _read_tables(
        spark, data_dir, "questions", "vocabulary"
    )
    column_mapping = {
        "measure_phrase": "measure_field",
        "dimension_phrase": "dimension_field",
    }
    resolved_df = vocabulary.resolve_field_names(
        questions_df, column_mapping, vocabulary_df, "question_id"
    )
    return resolved_df.select("question_id", *column_mapping.values(), "unresolved")


@job
def canonical_headings(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "policies",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a copy of a table with column synonyms, such as EP or LOB, renamed to their canonical names.

    ``table`` is the path of a CSV file with a header or of a Parquet table, the name of a Parquet table in the data
    directory, or a catalog table name. Values and unrecognized column names are unchanged. Two columns that resolve
    to the same field raise an error.
    """
    if table.lower().endswith(".csv"):
        df = spark.read.csv(table, header=True, multiLine=True, escape='"')
    elif "/" in table:
        df = spark.read.parquet(table)
    elif exists(spark, input_path(data_dir, table)):
        df = spark.read.parquet(input_path(data_dir, table))
    else:
        df = spark.table(table)
    renamed_df = vocabulary.canonicalize_column_names(
        df, read_input(spark, data_dir, "vocabulary")
    )
    return store(
        renamed_df, get_job_dir(spark, output_dir, "canonical_headings"), "table"
    )


@job
def value_dictionary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each categorical column's values with their most common spelling, as a lookup for user phrases."""
    dictionary_dfs = [
        vocabulary.value_dictionary(read_input(spark, data_dir, table), table, columns)
        for table, columns in CATEGORY_COLUMNS.items()
    ]
    return store(
        union_all(dictionary_dfs),
        get_job_dir(spark, output_dir, "value_dictionary"),
        "values",
    )


@job
def recurring_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent user phrases that are missing from the vocabulary, and suggest the closest match."""
    return vocabulary.find_frequent_unknown_phrases(
        *_read_tables(spark, data_dir, "questions", "vocabulary")
    )


@job
def question_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user votes by month and measure to track answer quality and the effect of fixes."""
    return vocabulary.question_feedback(
        *_read_tables(spark, data_dir, "questions", "vocabulary")
    )


@job
def link_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each question's measure to its glossary term, definition and data assets."""
    questions_df, glossary_df = _read_tables(spark, data_dir, "questions", "glossary")
    return glossary.link_terms(
        questions_df, "measure_phrase", glossary_df, "question_id"
    )


@job
def import_glossary(
    spark: SparkSession,
    data_dir: str,
    *,
    file_name: str = GLOSSARY_FILE,
    output_dir: str | None = None,
) -> DataFrame:
    """Import a glossary CSV file as one draft page per term, replacing any previous import.

    Returns the page entries. Entries of kind ``overlap`` list other terms referenced by a definition,
    which a data steward should review before publishing.
    """
    glossary_df = read_glossary(spark, join_path(data_dir, file_name))
    job_dir = get_job_dir(spark, output_dir, "glossary")
    report_errors(glossary.get_rejected_terms(glossary_df), job_dir, "blank_terms")
    snapshots = Snapshots(spark, job_dir)
    snapshots.publish({"pages": glossary.build_draft_pages(glossary_df)})
    return glossary.flatten_pages(snapshots.read("pages"))


@job
def query_in_own_words(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = ("EP", "ultimate loss", "LR"),
    by: Sequence[str] = ("LOB", "Policy Status"),
    only: Sequence[str] = (),
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Query the portfolio view by business synonyms, filtering on ``only`` values such as "Britain" or "fleets"."""
    book = Book.open(spark, data_dir, valuation_date)
    fields = [
        field
        for field, _ in vocabulary.look_up_phrases(
            book.raw("vocabulary"), [*by, *only]
        ).values()
    ]
    view = book.portfolio_view(regional=references_region(*by, *fields))
    return vocabulary.query_by_synonyms(
        view, book.raw("vocabulary"), measures, by, only
    )


@job
def answer_metric_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer logged metric requests from the portfolio view, and report unanswered requests with a reason."""
    book = Book.open(spark, data_dir, valuation_date)
    forms = requests.parse_forms(book.raw("questions"), book.raw("vocabulary"))
    job_dir = get_job_dir(spark, output_dir, "metric_requests")
    outcomes_df = store(
        requests.answer_forms(forms, book.portfolio_view(regional=True)),
        job_dir,
        "outcomes",
    )
    report_errors(
        outcomes_df.select("question_id", "reason").dropna(),
        job_dir,
        "unanswered_questions",
    )
    return outcomes_df.where(F.col("reason").isNull()).drop("reason")


@job
def accuracy_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer the seven benchmark questions from the governed views, and report mismatches with the base tables."""
    book = Book.open(spark, data_dir, valuation_date)
    policies_df = book.policies(regional=True)
    governed_answers = benchmark.compute_governed_answers(
        mv_portfolio(policies_df, book.claims()), book.claims_view()
    )
    control_answers = benchmark.compute_control_answers(policies_df, book.claims())
    job_dir = get_job_dir(spark, output_dir, "accuracy_benchmark")
    comparison_df = store(
        benchmark.compare_answers(governed_answers, control_answers), job_dir, "answers"
    )
    report_errors(comparison_df.where(~F.col("agree")), job_dir, "mismatched_answers")
    return comparison_df.where("answered").select("question", "item", "answer")
