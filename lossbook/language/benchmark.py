"""The seven standard benchmark questions used to evaluate analysts and assistants."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.values import sum_columns
from lossbook.operators.frames import create_small_df, union_all
from lossbook.operators.metric_view import MetricView, column_name

# Relative tolerance for comparing answers. It allows only for floating-point error.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class StandardQuestion:
    """A benchmark question and the request that answers it. ``where`` is a (dimension, value) equality filter.

    If ``listing`` is set, the question text asks for individual claims and the measure is only a control total.
    """

    number: int
    text: str
    measure: str
    by: str | None = None
    where: tuple[str, object] | None = None
    highest_only: bool = False
    listing: bool = False

    @property
    def grain(self) -> tuple[str, ...]:
        """The dimensions that the question groups or filters by."""
        return tuple(name for name in (self.by, self.where and self.where[0]) if name)


# The standard questions, worded as presented to the analyst or assistant being evaluated.
QUESTIONS = (
    StandardQuestion(1, "What is our overall loss ratio?", "loss_ratio"),
    StandardQuestion(
        2, "Loss ratio by line of business", "loss_ratio", by="line_of_business"
    ),
    StandardQuestion(
        3,
        "Combined ratio in 2024?",
        "combined_ratio",
        where=("underwriting_year", 2024),
    ),
    StandardQuestion(
        4,
        "Total incurred loss for Motor",
        "incurred_loss",
        where=("line_of_business", "Motor"),
    ),
    StandardQuestion(
        5,
        "Average claim severity by cause of loss",
        "average_severity",
        by="cause_of_loss",
    ),
    StandardQuestion(
        6,
        "Which region has the highest loss ratio?",
        "loss_ratio",
        by="region",
        highest_only=True,
    ),
    StandardQuestion(
        7,
        "Show me the loss run for the UK",
        "claim_count",
        where=("region", "UK & Ireland"),
        listing=True,
    ),
)

# Policies have no cause of loss, so questions on that dimension are routed to the claims view.
CLAIM_QUESTIONS = tuple(
    question for question in QUESTIONS if "cause_of_loss" in question.grain
)
POLICY_QUESTIONS = tuple(
    question for question in QUESTIONS if question not in CLAIM_QUESTIONS
)


def compute_governed_answers(
    portfolio: MetricView,
    loss_run: MetricView,
    questions: Sequence[StandardQuestion] = QUESTIONS,
) -> DataFrame:
    """Answer every question from the metric views, scanning each view once."""

    def query_view(
        view: MetricView, questions: Sequence[StandardQuestion]
    ) -> DataFrame:
        grains = sorted({question.grain for question in questions})
        slices_df = view.slices(
            sorted({question.measure for question in questions}), grains
        )
        matches_grain = _case_by_question(
            questions,
            lambda question: F.col("grouping") == grains.index(question.grain),
        )
        answer_expr = _case_by_question(
            questions, lambda question: F.col(question.measure).cast("double")
        )
        return (
            _explode_by_question(slices_df, questions)
            .where(matches_grain)
            .select("question", "item", answer_expr.alias("answer"))
        )

    portfolio_fields = {
        column_name(name)
        for name in (*portfolio.definition.dimensions, *portfolio.definition.measures)
    }
    policy_questions = [
        question
        for question in questions
        if {question.measure, *question.grain} <= portfolio_fields
    ]
    claim_questions = [
        question for question in questions if question not in policy_questions
    ]
    return _finalize_answers(
        query_view(portfolio, policy_questions).unionByName(
            query_view(loss_run, claim_questions)
        ),
        questions,
    )


def compute_control_answers(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Answer every question directly from the base tables, independently of the metric view definitions."""
    premium_columns = [
        "earned_premium",
        "written_premium",
        "commission_amount",
        "other_expense_amount",
    ]
    additive_columns = ["claims", "incurred_loss", *premium_columns]
    claim_count, incurred, earned, written, commission, other_expenses = (
        F.sum(name).cast("double") for name in additive_columns
    )
    measure_exprs = {
        "loss_ratio": F.try_divide(incurred, earned),
        "combined_ratio": F.try_divide(incurred, earned)
        + F.try_divide(commission + other_expenses, written),
        "incurred_loss": incurred,
        "average_severity": F.try_divide(incurred, claim_count),
        "claim_count": claim_count,
    }

    def aggregate_answers(
        cells_df: DataFrame, questions: Sequence[StandardQuestion]
    ) -> DataFrame:
        answer_expr = _case_by_question(
            questions, lambda question: measure_exprs[question.measure]
        )
        return (
            _explode_by_question(cells_df, questions)
            .groupBy("question", "item")
            .agg(answer_expr.alias("answer"))
        )

    claim_aggs = [F.count("*").alias("claims"), *sum_columns("incurred_loss")]
    joined_df = policies.join(
        claims.groupBy("policy_id").agg(*claim_aggs), "policy_id", "left"
    ).fillna({"incurred_loss": 0})
    segment_totals_df = joined_df.groupBy(
        "line_of_business", "region", "underwriting_year"
    ).agg(*sum_columns(*additive_columns))
    cause_totals_df = claims.groupBy("cause_of_loss").agg(*claim_aggs)
    return _finalize_answers(
        aggregate_answers(segment_totals_df, POLICY_QUESTIONS).unionByName(
            aggregate_answers(cause_totals_df, CLAIM_QUESTIONS)
        ),
        QUESTIONS,
    )


def compare_answers(answers_df: DataFrame, controls_df: DataFrame) -> DataFrame:
    """Pair each ``answer`` with its ``control``. ``agree`` is true if both exist and match within ``TOLERANCE``."""
    combined_df = union_all(
        [
            answers_df.withColumn("answered", F.lit(True)),
            controls_df.withColumnRenamed("answer", "control").withColumn(
                "controlled", F.lit(True)
            ),
        ]
    )
    paired_df = combined_df.groupBy("question", "item").agg(
        *[F.max(name).alias(name) for name in ("answer", "control")],
        *[(F.count(name) > 0).alias(name) for name in ("answered", "controlled")],
    )
    answer = F.col("answer")
    control = F.col("control")
    values_match = F.coalesce(
        F.abs(answer - control) <= F.abs(control) * TOLERANCE,
        answer.eqNullSafe(control),
    )
    return paired_df.withColumn(
        "agree", F.col("answered") & F.col("controlled") & values_match
    )


def _case_by_question(
    questions: Sequence[StandardQuestion],
    build_expr: Callable[[StandardQuestion], Column],
) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("question") == question.number, build_expr(question))
            for question in questions
        ]
    )


def _explode_by_question(
    groups_df: DataFrame, questions: Sequence[StandardQuestion]
) -> DataFrame:
    """Explode each group into one row per ``question`` whose filter it matches, with the group-by value as ``item``."""
    exploded_df = groups_df.withColumn(
        "question", F.explode(F.lit([question.number for question in questions]))
    )
    matches_filter = _case_by_question(
        questions, lambda q: F.col(q.where[0]) == q.where[1] if q.where else F.lit(True)
    )
    item = _case_by_question(
        questions, lambda q: F.col(q.by).cast("string") if q.by else F.lit(None)
    )
    return exploded_df.where(matches_filter).withColumn("item", item)


def _finalize_answers(
    answers_df: DataFrame, questions: Sequence[StandardQuestion]
) -> DataFrame:
    """Add a default row for scalar questions with no matches, and keep only the top item for ranking questions."""
    default_rows = [
        (q.number, 0.0 if q.measure == "claim_count" else None)
        for q in questions
        if q.by is None
    ]
    with_defaults_df = union_all(
        [
            answers_df,
            create_small_df(
                answers_df.sparkSession, default_rows, "question int, answer double"
            ),
        ]
    )

    is_ranking = F.col("question").isin(
        [question.number for question in questions if question.highest_only]
    )
    is_breakdown = (
        F.col("question").isin(
            [question.number for question in questions if question.by]
        )
        & ~is_ranking
    )
    eligible_df = with_defaults_df.where(
        ~is_ranking | (F.col("item").isNotNull() & F.col("answer").isNotNull())
    )
    row_number = F.row_number().over(
        Window.partitionBy("question").orderBy(F.desc_nulls_last("answer"), "item")
    )
    return (
        eligible_df.withColumn("place", row_number)
        .where(is_breakdown | (F.col("place") == 1))
        .drop("place")
    )
