"""Jobs that answer free-text questions and evaluate the answers.

``questions_dir`` provides the questions and vocabulary when the data directory lacks them, as with a published
book. ``examples`` adds trusted examples, mapping each question to its canonical wording.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossbook.basis import VALUATION_DATE
from lossbook.book import Book, PublishedBook, read_table
from lossbook.functions.values import lookup_constant
from lossbook.governance import gold
from lossbook.job import job
from lossbook.language import accuracy, listings
from lossbook.language.questions import (
    ANSWERED_STATUSES,
    QuestionAnswerer,
    rank_within_group,
)
from lossbook.operators.claims import AMOUNT_COLUMNS
from lossbook.operators.frames import create_small_df, union_all
from lossbook.operators.skew import skew_join
from lossbook.operators.views import CLAIMS, PORTFOLIO
from lossbook.plans.publishing import (
    certify_gold_tables,
    open_schema,
    publish_governed_layer,
)
from lossbook.sources.inputs import read_input
from lossbook.sources.stored_views import load_view
from lossbook.sources.workspace import get_job_dir, materialize, report_errors, store

log = logging.getLogger(__name__)

EXECUTIVE_QUESTIONS = (
    "Which parts of the book are underperforming on loss ratio this quarter?",
    "Which lines of business are above target on loss ratio this year?",
    "Loss ratio by line of business in March 2025",
    "Earned premium by policy status",
    "Incurred loss by loss month and large loss",
)
DRILLDOWN_QUESTIONS = (
    "Loss ratio by industry",
    "Combined ratio by country for Corporate customers",
    "Loss ratio by product excluding large losses",
    "Loss ratio by region excluding Motor",
    "Incurred loss for large losses",
    "Case reserves by broker",
    "Paid loss by segment without large losses",
    "Earned premium by claim handler",
)
EXECUTIVE_DIALOGUE = (
    "What's our loss ratio this year vs last year?",
    "Break loss ratio down by line of business.",
    "Is that more claims or bigger claims?",
    "And by region?",
    "And the combined ratio?",
    "What's the combined ratio — are we underwriting at a profit once expenses are in?",
)


def _build_answerer(book: Book, vocabulary: DataFrame) -> QuestionAnswerer:
    views = book.portfolio_view(), book.claims_view()
    return QuestionAnswerer(
        *views,
        gold.build_key_graph(book),
        vocabulary,
        book.raw("glossary"),
        book.valuation_date,
    )


def _tabulate_answers(
    answers: DataFrame,
    job_dir: str,
    key_cols: Sequence[str],
    fits: Column | None = None,
) -> DataFrame:
    """Store the answers, report refusals, and return answered rows deduplicated by question and ``key_cols``.

    A question is refused if different results share a key, or if any answered row fails the ``fits`` condition.
    """
    is_answered = F.col("status") == "answered"
    key_window = Window.partitionBy("question_id", "status", *key_cols)
    interpretation = F.struct("measure", "dimensions", "filters", "items")
    has_conflict = F.min(interpretation).over(key_window) != F.max(interpretation).over(
        key_window
    )
    if fits is not None:
        has_conflict |= ~fits
    question_has_conflict = F.bool_or("clashes").over(Window.partitionBy("question_id"))
    refusal = {
        "status": "too_many_figures",
        "reason": "It asks for more measures or dimensions than the report shows.",
    }
    flagged_answers = store(answers, job_dir, "answers").withColumn(
        "clashes", is_answered & has_conflict
    )
    overrides = {
        name: F.when(question_has_conflict, text).otherwise(F.col(name))
        for name, text in refusal.items()
    }
    results = flagged_answers.withColumns(overrides)

    part_window = Window.partitionBy("question_id", "part")
    refused = results.withColumn(
        "refused", F.bool_and(F.col("reason").isNotNull()).over(part_window)
    ).where("refused")
    reasons = refused.select(
        "question_id", "part", "status", "reason", "unread_words"
    ).distinct()
    report_errors(reasons, job_dir, "refused")
    row_number = F.row_number().over(
        key_window.orderBy(F.desc_nulls_last("verdict"), "part")
    )
    return (
        results.where(is_answered)
        .withColumn("first", row_number)
        .where(F.col("first") == 1)
    )


def _create_questions_df(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    return create_small_df(
        spark, enumerate(texts, 1), "question_id bigint, question_text string"
    )


@job
def answer_plain_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    questions_dir: str | None = None,
    examples: Mapping | None = None,
) -> DataFrame:
    """Answer free-text questions with metric values, a listing or a definition, or give the reason for refusing.

    When pasted notes are skipped, the answer's status indicates it and ``skipped_text`` contains them.
    """
    questions_df, vocabulary = (
        read_input(spark, questions_dir or data_dir, name)
        for name in ("questions", "vocabulary")
    )
    answerer = _build_answerer(Book.open(spark, data_dir, valuation_date), vocabulary)
    return answerer.answer(questions_df, examples, skip_notes=True).drop("items")


@job
def answer_executive_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    questions: Sequence[str] = EXECUTIVE_QUESTIONS,
    valuation_date: date = VALUATION_DATE,
    questions_dir: str | None = None,
    examples: Mapping | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return ranked answers to a few free-text questions, by default on quarters, months, targets and large losses."""
    vocabulary = read_input(spark, questions_dir or data_dir, "vocabulary")
    answerer = _build_answerer(Book.open(spark, data_dir, valuation_date), vocabulary)
    job_dir = get_job_dir(spark, output_dir, "executive_questions")
    item_cols = {
        "item": F.when(F.size("items") > 1, F.get("items", 0)).otherwise(F.col("item")),
        "second_item": F.coalesce(
            F.get("items", 1),
            F.when(_spans_multiple_years(), F.col("year").cast("string")),
        ),
    }
    answers = answerer.answer(
        _create_questions_df(spark, questions), examples
    ).withColumns(item_cols)
    results = _tabulate_answers(
        answers, job_dir, list(item_cols), fits=F.size("items") <= 2
    )
    return results.select(
        F.col("question_id").cast("int").alias("question"),
        *item_cols,
        "answer",
        "position",
    )


@job
def answer_drilldown_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    questions: Sequence[str] = DRILLDOWN_QUESTIONS,
    schema: str | None = None,
    location: str | None = None,
    as_stored: bool = False,
    valuation_date: date = VALUATION_DATE,
    examples: Mapping | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer questions that join to other tables through stored foreign keys, or include or exclude large losses.

    The book and its keys are written first; set ``as_stored`` to use the existing book. A question that matches no
    rows, or would double-count one, returns a single refused row. ``answers`` records each join path and reason.
    """
    namespace = open_schema(spark, schema, location)
    if not as_stored:
        certify_gold_tables(
            spark, data_dir, schema=namespace.schema, valuation_date=valuation_date
        )
    book = PublishedBook(
        namespace.read_table, namespace.edition().valued_at or valuation_date
    )
    language_tables = (
        read_input(spark, data_dir, name) for name in ("vocabulary", "glossary")
    )
    views = book.portfolio_view(), book.claims_view()
    questions_df = _create_questions_df(spark, questions)
    with namespace.shuffling_by_size():
        answerer = QuestionAnswerer(
            *views,
            gold.load_key_graph(namespace),
            *language_tables,
            book.valuation_date,
        )
        results = _tabulate_answers(
            answerer.answer(questions_df, examples),
            get_job_dir(spark, output_dir, "drilldown"),
            ["item"],
        )
    return questions_df.join(results, "question_id", "left").select(
        F.col("question_id").cast("int").alias("question"),
        F.coalesce("status", F.lit("refused")).alias("status"),
        "item",
        "answer",
    )


@job
def hold_executive_dialogue(
    spark: SparkSession,
    data_dir: str,
    *,
    turns: Sequence[str] = EXECUTIVE_DIALOGUE,
    valuation_date: date = VALUATION_DATE,
    questions_dir: str | None = None,
    examples: Mapping | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer a multi-turn conversation, by default on the loss ratio trend, its drivers and underwriting profit.

    A turn that names a measure resets the context. Other turns inherit the previous turn's question, grouping and
    filters unless they override them. ``answers`` records how each turn was parsed, its measure's approved definition,
    the values as displayed to the user, and the reason for any refusal.
    """
    vocabulary = read_input(spark, questions_dir or data_dir, "vocabulary")
    answerer = _build_answerer(Book.open(spark, data_dir, valuation_date), vocabulary)
    answers = answerer.answer(
        _create_questions_df(spark, turns).withColumn("conversation", F.lit(1)),
        examples,
    )
    item_label = F.when(
        _spans_multiple_years(), F.concat_ws(" / ", "item", "year")
    ).otherwise(F.col("item"))
    job_dir = get_job_dir(spark, output_dir, "dialogue")
    results = _tabulate_answers(
        answers.withColumn("item", item_label), job_dir, ["measure", "item"]
    )
    return results.select(
        F.col("question_id").cast("int").alias("turn"),
        "measure",
        "item",
        "answer",
        "verdict",
    )


def _spans_multiple_years() -> Column:
    question_window = Window.partitionBy("question_id")
    return F.min("year").over(question_window) != F.max("year").over(question_window)


@job
def ask_published_book(
    spark: SparkSession,
    data_dir: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    as_published: bool = False,
    valuation_date: date = VALUATION_DATE,
    examples: Mapping | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer the question log from the published book, with each value's rank, definition and certification status.

    The book is published first; set ``as_published`` to use the existing book. Listings, definitions and
    refusals are stored in ``answers`` alongside the metric values. Pasted notes that were skipped are
    reported with their question IDs.
    """
    namespace = open_schema(spark, schema, location)
    if not as_published:
        publish_governed_layer(
            spark, data_dir, schema=namespace.schema, valuation_date=valuation_date
        )
    elif not all(map(namespace.has, gold.VIEW_TABLES)):
        raise FileNotFoundError(f"{namespace.schema} holds no published metric views")

    views = [
        load_view(namespace, definition.name) for definition in (PORTFOLIO, CLAIMS)
    ]
    glossary = read_table(spark, namespace.location, "glossary")
    valued_at = namespace.edition().valued_at
    vocabulary = read_input(spark, data_dir, "vocabulary")
    answerer = QuestionAnswerer(
        *views, gold.load_key_graph(namespace), vocabulary, glossary, valued_at
    )
    answers = answerer.answer(
        read_input(spark, data_dir, "questions"), examples, skip_notes=True
    ).drop("items")
    job_dir = get_job_dir(spark, output_dir, "published_answers")
    stored_answers = store(answers, job_dir, "answers")
    report_errors(
        stored_answers.select("question_id", "skipped_text").dropna().distinct(),
        job_dir,
        "skipped_notes",
    )

    # Deduplicate values that a question asks for more than once.
    key_cols = ["question_id", "measure", "item", "year"]
    rank_group_cols = ["question_id", "measure", "year"]
    first_answer = F.min_by(
        F.struct("answer", "view_name", "definition", "answer_text"), "part"
    ).alias("shown")
    # Repartition by question so that deduplication and ranking share one shuffle.
    by_question = stored_answers.where(
        F.col("status").isin(*ANSWERED_STATUSES)
    ).repartition("question_id")
    results = (
        by_question.groupBy(*rank_group_cols, "item")
        .agg(first_answer)
        .select(*key_cols, "shown.*")
    )
    source_view = F.when(F.col("view_name") == CLAIMS.name, CLAIMS.name).otherwise(
        PORTFOLIO.name
    )
    view_certification = {
        view: gold.tables_are_certified(namespace, view) for view in gold.VIEW_TABLES
    }
    return results.select(
        *key_cols,
        "answer",
        source_view.alias("source_view"),
        rank_within_group(F.col("answer"), *rank_group_cols).alias("position"),
        "definition",
        lookup_constant(source_view, view_certification).alias("certified"),
        "answer_text",
    )


@job
def answer_loss_run_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    valuation_date: date = VALUATION_DATE,
    questions_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Answer loss run requests with claim-level listings, one per distinct set of filters.

    ``served`` maps each request to its listing. Refused requests are reported with their unparsed words.
    """
    book = Book.open(spark, data_dir, valuation_date)
    job_dir = get_job_dir(spark, output_dir, "loss_run_requests")
    questions_df, vocabulary = (
        read_input(spark, questions_dir or data_dir, name)
        for name in ("questions", "vocabulary")
    )
    (latest_year,) = book.policies().agg(F.max("underwriting_year")).first()
    requests = materialize(
        listings.parse_loss_run_requests(
            questions_df, vocabulary, book.raw("glossary"), latest_year
        )
    )
    report_errors(
        requests.select("question_id", "unread_words").dropna(),
        job_dir,
        "refused_requests",
    )

    valid_requests = requests.where(F.col("unread_words").isNull())
    selections = materialize(listings.deduplicate_selections(valid_requests))
    request_listings = skew_join(
        valid_requests, selections, ["fixed", "values"], spread_by="question_id"
    )
    store(request_listings.select("question_id", "listing_id"), job_dir, "served")
    detail_cols = [
        "policy_id",
        "region",
        "line_of_business",
        "loss_date",
        "cause_of_loss",
        "claim_status",
        *AMOUNT_COLUMNS,
    ]
    matched_claims = listings.list_claims(
        book.claims(regional=True).select("claim_id", "loss_year", *detail_cols),
        selections,
    )
    return store(
        matched_claims.select("listing_id", "claim_id", "request_count", *detail_cols),
        job_dir,
        "listings",
    )


@job
def run_accuracy_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    more_questions: Mapping | None = None,
    examples: Mapping | None = None,
    new_examples: Mapping = accuracy.JARGON_EXAMPLE,
    valuation_date: date = VALUATION_DATE,
    questions_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate the answerer on the benchmark questions, before and after adding new trusted examples.

    ``more_questions`` maps additional questions to the queries that give their expected answers, such as
    ``{"EP by region": {"measure": "earned_premium", "by": "region"}}``.
    """
    book = Book.open(spark, data_dir, valuation_date)
    job_dir = get_job_dir(spark, output_dir, "accuracy_loop")
    questions = accuracy.benchmark_questions(more_questions)
    views = book.portfolio_view(regional=True), book.claims_view(regional=True)
    expected = store(
        accuracy.compute_expected_answers(*views, questions), job_dir, "expected"
    )
    vocabulary = read_input(spark, questions_dir or data_dir, "vocabulary")
    answerer = _build_answerer(book, vocabulary)

    def evaluate(run_name: str, extra_examples: Mapping[str, str]) -> DataFrame:
        questions_df = _create_questions_df(
            spark, [question.text for question in questions]
        )
        answers = store(
            answerer.answer(questions_df, {**(examples or {}), **extra_examples}),
            job_dir,
            f"answers_{run_name}",
        )
        return accuracy.verdicts(answers, expected, questions).select(
            F.lit(run_name).alias("run"), "*"
        )

    verdicts = store(
        union_all([evaluate("before", {}), evaluate("after", new_examples)]),
        job_dir,
        "verdicts",
    )
    # Safe to collect: there are only two rows per question.
    verdict_lookup = {
        (row.run, row.question): row.verdict for row in verdicts.collect()
    }
    for run_name in ("before", "after"):
        correct_count = sum(
            verdict_lookup[run_name, question.number] == "right"
            for question in questions
        )
        log.info("Run %s: %d of %d right", run_name, correct_count, len(questions))
    changed = [
        q.text
        for q in questions
        if verdict_lookup["before", q.number] != verdict_lookup["after", q.number]
    ]
    log.info("Verdicts that changed: %s", changed or "none")
    return verdicts
