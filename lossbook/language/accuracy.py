"""Evaluate question-answering accuracy against independently computed expected results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.money import TOTAL
from lossbook.language.benchmark import (
    QUESTIONS,
    StandardQuestion,
    compare_answers,
    compute_governed_answers,
)
from lossbook.operators.frames import create_small_df, union_all
from lossbook.operators.metric_view import MetricView

# A question in internal jargon that no lexicon can resolve until it is added as a trusted example.
JARGON_QUESTION = StandardQuestion(
    8, "How is the wet book doing?", "loss_ratio", where=("line_of_business", "Marine")
)
JARGON_EXAMPLE = {JARGON_QUESTION.text: "loss ratio for Marine"}


def benchmark_questions(
    custom_questions: Mapping[str, Mapping] | None = None,
) -> list[StandardQuestion]:
    """Return the standard questions, the jargon question and any custom questions from a data steward.

    ``custom_questions`` maps each question's text to the request that answers it.
    """
    numbered_questions = enumerate(
        (custom_questions or {}).items(), JARGON_QUESTION.number + 1
    )
    return [
        *QUESTIONS,
        JARGON_QUESTION,
        *[
            StandardQuestion(number, text, **request)
            for number, (text, request) in numbered_questions
        ],
    ]


def compute_expected_answers(
    portfolio: MetricView, loss_run: MetricView, questions: Sequence[StandardQuestion]
) -> DataFrame:
    """Return the expected ``item`` and ``answer`` rows for each ``question``.

    Listing questions expect each claim's incurred loss; all others expect the governed measure values.
    """

    def list_claims(question: StandardQuestion) -> DataFrame:
        claims_df = loss_run.where(
            dict([question.where] if question.where else [])
        ).rows
        return claims_df.select(
            F.lit(question.number), "claim_id", F.col("incurred_loss").cast("double")
        )

    governed_df = compute_governed_answers(
        portfolio,
        loss_run,
        [question for question in questions if not question.listing],
    )
    return union_all(
        [
            governed_df,
            *[
                list_claims(question).toDF(*governed_df.columns)
                for question in questions
                if question.listing
            ],
        ]
    )


def verdicts(
    answers_df: DataFrame, expected_df: DataFrame, questions: Sequence[StandardQuestion]
) -> DataFrame:
    """Return the verdict, row count and answer total for each question.

    The verdict is ``refused`` for no rows, ``right`` for exactly the expected rows and ``wrong`` otherwise.
    """
    answered_df = answers_df.where(F.col("status").isin("answered", "listed"))
    actual_df = answered_df.select(
        F.col("question_id").cast("int").alias("question"), "item", "answer", "status"
    )
    # Sum claim amounts as decimals so that the total does not depend on row order.
    is_claim = F.col("status") == "listed"
    total = F.coalesce(
        F.sum(F.when(is_claim, F.col("answer").cast(TOTAL))).cast("double"),
        F.sum("answer"),
    )
    totals_df = actual_df.groupBy("question").agg(
        F.count("*").alias("row_count"), total.alias("answer_total")
    )
    comparisons_by_question = compare_answers(
        actual_df.drop("status"), expected_df
    ).groupBy("question")
    matches_df = comparisons_by_question.agg(
        F.bool_and("agree").alias("agree"), F.count("*").alias("items")
    )

    questions_df = create_small_df(
        answers_df.sparkSession,
        [[question.number] for question in questions],
        "question int",
    )
    row_count = F.coalesce("row_count", F.lit(0))
    verdict = (
        F.when(row_count == 0, "refused")
        .when(F.col("agree") & (row_count == F.col("items")), "right")
        .otherwise("wrong")
    )
    scored_df = questions_df.join(totals_df, "question", "left").join(
        matches_df, "question", "left"
    )
    return scored_df.select(
        "question",
        verdict.alias("verdict"),
        row_count.alias("row_count"),
        "answer_total",
    )
