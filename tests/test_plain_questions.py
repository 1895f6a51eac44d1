"""Test free-text question answering with routine business questions and synthetic cases."""

import pytest
from pyspark.sql import functions as F

from lossbook.plans.language import answer_metric_requests
from lossbook.plans.questions import answer_plain_questions
from lossbook.sources.inputs import read_input
from tests.books import FIVE_POLICY_BOOK, VOCABULARY
from tests.support import write_inputs

LONG_ALIAS = "cars vans lorries buses and all other road vehicles"

# Expected result for each question on the five-policy book: a rejection status or (item, answer) pairs.
EXPECTED = {
    "What is our overall loss ratio?": [(None, "99.3%")],
    "Loss ratio by line of business": [
        ("Liability", "100.0%"),
        ("Marine", None),
        ("Motor", "69.3%"),
        ("Property", "0.0%"),
    ],
    "Combined ratio in 2024?": [(None, "50.0%")],
    "Total incurred loss for Motor": [(None, "EUR 2,100")],
    "Average claim severity by cause of loss for fleets": [
        ("Collision", "EUR 850"),
        ("Theft", "EUR 400"),
    ],
    "Which region has the highest loss ratio?": [("DACH", "99.5%")],
    "Lowest burn rate per LOB": [("Property", "0.0%")],
    "What's our loss ratio this year, and how does it compare to last year?": [
        (None, "25.0%"),
        (None, "65.6%"),
    ],
    "Which lines of business are running above target on loss ratio?": [
        ("Liability", "100.0%")
    ],
    "Break EP down by region and underwriting year for casualty": [
        ("DACH / 2023", "EUR 500,000")
    ],
    "are we underwriting at a PROFIT": [(None, "127.8%")],
    "Rückstellung for open claims, for the board pack": [(None, "EUR 151,300")],
    "L/R for Brtain": [(None, "69.3%")],
    "claim frequency for Theft": "no_governed_view",
    "loss ratio for Nordics": "unknown_words",
    "loss ratio per desk": "unknown_words",
    "loss ratio excluding Motor": [(None, "99.5%")],
    "loss ratio this quarter": [(None, "85.0%")],
    "losses since 2024": "unsupported_period",
    "loss ratio for aircraft": "nothing_matches",
    "cost ratio": "ambiguous_phrase",
    "margin for the UK": "no_known_measure",
    "": "no_known_measure",
    None: "no_known_measure",
    # Follow-up sentences add a filter or ask another question.
    "What is the loss ratio? For Motor only.": [(None, "69.3%")],
    "What's Motor's EP?": [(None, "EUR 3,030")],
    "Just fleets. What was the EP in 2025?": [(None, "EUR 1,830")],
    "What is the loss ratio? And the earned premium?": [
        (None, "99.3%"),
        (None, "EUR 505,430"),
    ],
    "Loss ratio for Motor? And the earned premium?": [
        (None, "69.3%"),
        (None, "EUR 3,030"),
    ],
    "EP for Motor? What about Property?": [
        ("Motor", "EUR 3,030"),
        ("Property", "EUR 2,400"),
    ],
    "What is the loss ratio? Nordic customers only.": "unknown_words",
    f"loss ratio for {LONG_ALIAS}": [(None, "69.3%")],
    # Words that change the meaning are never ignored.
    "non-Motor loss ratio": [(None, "99.5%")],
    "Germany loss ratio": [(None, "99.5%")],
    "Nordics loss ratio": "unknown_words",
    "loss ratio in the US": "unknown_words",
    "loss ratio over the last two years": "unknown_words",
    "net loss ratio": "unknown_words",
    "paid loss ratio": "unknown_words",
    "median severity": "unknown_words",
    "average loss": "unknown_words",
    "Hi, what are the outstanding losses?": "unknown_words",
    "reserves, EP": [(None, "EUR 151,300"), (None, "EUR 505,430")],
    "Is the loss ratio down on last year?": "unknown_words",
    "losses in the last months": "unknown_words",
    "What is the loss ratio? German customers. Big ones.": "unknown_words",
    "loss ratio\nDutch customers": "unknown_words",
    "What is the loss ratio?\nSmall business customers.\nDutch risks.": "unknown_words",
    "loss ratio != Motor": "unknown_words",
    "EP -Motor": "unknown_words",
    "loss ratio after expenses": "unknown_words",
    "Which region has more claims?": "unknown_words",
    "Which region is the most profitable?": "unsupported_ranking",
    "highest EP for each region": "unsupported_ranking",
    "EP for Motor in 2024 and Liability in 2023": "unclear_pairing",
    "without Motor, UK losses": "unsupported_exclusion",
    "EP by peril": "would_count_twice",
    "EP for Motor or Germany": "several_selections",
    "EP for Motor or in 2024": "several_selections",
    "loss ratio overall and for Motor": "several_selections",
    "Motor EP and the whole book's loss ratio": "several_selections",
    "What is the loss ratio of the largest region?": "unsupported_ranking",
    "EP for the worst line": "unsupported_ranking",
    "How many policies had large losses?": "no_governed_view",
    "number of policies without Theft claims": "no_governed_view",
    "EP in the same quarter last year": "unknown_words",
    "EP for that region": "unknown_words",
    "total EP and Motor EP": "several_selections",
    "EP excluding Motor and 2023": "unsupported_exclusion",
    "paid loss in Q1 of underwriting year 2024": "unsupported_period",
    # Clauses, rankings within groups, exclusions and the two analyses.
    "Motor EP in 2024 and Liability EP in 2023": [
        ("Liability", "EUR 500,000"),
        ("Motor", "EUR 1,200"),
    ],
    "Which region has the highest EP in each underwriting year?": [
        ("DACH / 2023", "EUR 500,000"),
        ("DACH / 2024", "EUR 2,400"),
        ("UK & Ireland / 2025", "EUR 1,830"),
    ],
    "Which line has the lowest EP per region?": [
        ("Marine / UK & Ireland", "EUR 0"),
        ("Property / DACH", "EUR 2,400"),
    ],
    "EP apart from Liability and Property last year": [(None, "EUR 1,200")],
    "How does our loss ratio look year-on-year?": [(None, "25.0%"), (None, "65.6%")],
    "Is there an underwriting profit, including costs?": [(None, "127.8%")],
    "EP for Motor or Property": [("Motor", "EUR 3,030"), ("Property", "EUR 2,400")],
    "loss ratio overall and EP": [(None, "99.3%"), (None, "EUR 505,430")],
    "loss ratio of the worst region": [("DACH", "99.5%")],
    "Which line has the most claims?": [("Motor", "3")],
    "Which region has the fewest policies?": [("DACH", "2")],
    "EP in 2024 versus the previous year": [(None, "EUR 3,600"), (None, "EUR 500,000")],
    "2024 loss ratio year on year": [(None, "100.0%"), (None, "25.0%")],
    "Which line has the highest EP, Motor or Property?": [("Motor", "EUR 3,030")],
    "Which year from 2024 to 2025 had the highest loss ratio?": [("2025", "65.6%")],
    "Which region has the highest EP for Motor and Property?": [
        ("Motor / UK & Ireland", "EUR 3,030"),
        ("Property / DACH", "EUR 2,400"),
    ],
    "Which region has the highest EP across all lines of business?": [
        ("DACH", "EUR 502,400")
    ],
    "reserves for underwriting year 2023": [("2023", "EUR 150,000")],
    "EP in January 2025 versus the previous month": [
        ("2024-12-01", "EUR 300"),
        ("2025-01-01", "EUR 200"),
    ],
    "How many large losses were there?": [(None, "1")],
    "EP not in 2023": [(None, "EUR 5,430")],
    "loss ratio ex large losses": [(None, "49.9%")],
    "loss ratio for large losses only": [(None, "49.5%")],
    "Motor loss ratio without Theft claims": [(None, "56.1%")],
    "Is the deterioration coming from more claims or bigger claims?": [
        (None, "-12.5%"),
        (None, "20.8%"),
        (None, "32.2%"),
    ],
    "losses per earned premium": "unknown_words",
    "How many claims over 100000?": "unknown_words",
    "losses > 2024": "unknown_words",
    "What was our largest loss?": "unsupported_ranking",
    "Motor loss ratio against the book": "nothing_to_compare",
    # Periods, rankings and the other governed dimensions.
    "March 2025 loss ratio": [(None, "0.0%")],
    "EP in December 2024 and January 2025": [
        ("2024-12-01", "EUR 300"),
        ("2025-01-01", "EUR 200"),
    ],
    "paid loss in Q1 2024": [(None, "EUR 100,500")],
    "losses in March": "unsupported_period",
    "loss ratio from 2023 to 2025": [
        (None, "100.0%"),
        (None, "25.0%"),
        (None, "65.6%"),
    ],
    "loss ratio 2023-2025": [(None, "100.0%"), (None, "25.0%"), (None, "65.6%")],
    "Which lines of business are below target on loss ratio?": [
        ("Motor", "69.3%"),
        ("Property", "0.0%"),
    ],
    "Top 2 lines of business by loss ratio": [
        ("Liability", "100.0%"),
        ("Motor", "69.3%"),
    ],
    "Which region has the best EP?": [("DACH", "EUR 502,400")],
    "How many policies by policy status": [
        ("Active", "3"),
        ("Cancelled", "1"),
        ("Expired", "1"),
    ],
    "reserves by large loss": [("false", "EUR 1,300"), ("true", "EUR 150,000")],
    "losses by loss month for Theft": [("2024-11-01", "EUR 400")],
}
OTHER_FORMS = [
    "Show me the loss run for the U.K.",
    "Britain loss run",
    "What does loss ratio mean?",
    "EP for big accounts",
    "Chased the broker for invoices.\n" * 500
    + "used premium last year\nMarine report due",
    "EP in Q1 and Q4 of 2024 and 2025",
]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    questions = [
        {"question_id": question_id, "question_text": text}
        for question_id, text in enumerate([*EXPECTED, *OTHER_FORMS])
    ]
    alias = {
        "phrase": LONG_ALIAS,
        "field_name": "line_of_business",
        "field_value": "Motor",
    }
    book = {**FIVE_POLICY_BOOK, "vocabulary": [*VOCABULARY, alias]}
    data_dir = write_inputs(
        tmp_path_factory.mktemp("asked"), **book, questions=questions
    )
    return answer_plain_questions(spark, data_dir).collect()


@pytest.mark.parametrize(
    ("number", "text"), list(enumerate(EXPECTED)), ids=lambda value: str(value)[:40]
)
def test_question_is_answered_or_rejected(answers, number, text):
    actual = [row for row in answers if row.question_id == number]
    if isinstance(EXPECTED[text], str):
        assert [(row.status, row.answer) for row in actual] == [(EXPECTED[text], None)]
    else:
        assert {row.status for row in actual} == {"answered"}
        assert sorted((row.item, row.answer_text) for row in actual) == EXPECTED[text]


def test_returns_listings_definitions_and_unparsed_words(answers):
    first_id = len(EXPECTED)
    listed, repeated, defined, rejected = (
        [row for row in answers if row.question_id == first_id + n] for n in range(4)
    )
    assert sorted((row.item, row.answer) for row in listed) == [
        ("k1", 500),
        ("k2", 400),
        ("k3", 1200),
    ]
    assert [(row.status, row.listing_id) for row in repeated] == [
        ("listed_earlier", first_id)
    ]
    assert [(row.status, row.answer, row.answer_text) for row in defined] == [
        ("defined", None, "Incurred loss over earned premium.")
    ]
    assert [row.unread_words for row in rejected] == ["big accounts"]


def test_periods_listed_before_years_apply_to_each_year(answers):
    quarters = [row.item for row in answers if row.question_id == len(EXPECTED) + 5]
    assert sorted(quarters) == ["2024-01-01", "2024-10-01", "2025-01-01", "2025-10-01"]


def test_answer_reports_skipped_notes(answers):
    (row,) = [row for row in answers if row.skipped_text]
    assert (row.status, row.answer_text) == ("answered_without_notes", "EUR 3,600")
    assert row.skipped_text == "chased broker for invoices; marine report due"


def test_free_text_answers_match_form_answers(spark, sample_dir):
    # Forms have no year field, so questions that filter by year are not comparable.
    comparable = read_input(spark, sample_dir, "questions").where(
        ~F.col("question_text").rlike("(this|last) year")
    )
    form_answers = (
        answer_metric_requests(spark, sample_dir)
        .join(comparable, "question_id", "left_semi")
        .collect()
    )
    text_answers = {
        (
            row.question_id,
            None if row.item == "(none)" else row.item,
            row.measure,
        ): row.answer
        for row in answer_plain_questions(spark, sample_dir).collect()
    }
    matches = [
        text_answers.get((row.question_id, row.item, row.measure), "missing")
        == row.answer
        for row in form_answers
    ]
    assert len(matches) > 1_000
    assert sum(matches) / len(matches) > 0.99


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_question_has_an_output_row(spark, request, at_scale, folder):
    data_dir = request.getfixturevalue(folder)
    output_ids = {
        row.question_id for row in answer_plain_questions(spark, data_dir).collect()
    }
    assert output_ids == {
        row.question_id for row in read_input(spark, data_dir, "questions").collect()
    }
