"""Efficiency checks for processing large question logs, using synthetic questions."""

import pyarrow.parquet as pq

from lossbook.plans import questions
from tests.books import FIVE_POLICY_BOOK
from tests.support import rows_by_key, physical_plan


def book_with_questions(*texts: str) -> dict:
    question_log = [
        {"question_id": question_id, "question_text": text}
        for question_id, text in enumerate(texts)
    ]
    return {**FIVE_POLICY_BOOK, "questions": question_log}


def test_claim_in_multiple_loss_runs_is_formatted_once(spark, inputs):
    book = book_with_questions("Loss run", "Loss run for the UK", "Loss run for fleets")
    answers = questions.answer_plain_questions(spark, inputs(**book))
    answers_by_key = rows_by_key(answers, "question_id", "item")
    assert set(answers_by_key) == {
        (question_id, f"k{n + 1}")
        for question_id, count in enumerate((5, 3, 3))
        for n in range(count)
    }
    expected_text = "a, 2024-11-05, Theft, Open, paid EUR 100, reserve EUR 300, incurred EUR 400, recovery EUR 40"
    assert [
        answers_by_key[question_id, "k2"]["answer_text"] for question_id in range(3)
    ] == [expected_text] * 3

    footers = [pq.read_metadata(path) for path in answers.inputFiles()]
    assert (
        sum(
            footer.num_rows
            for footer in footers
            if "answer_text" in footer.schema.names
        )
        == 5
    )


def test_published_metrics_are_merged_and_ranked_in_one_shuffle(spark, inputs, target):
    answers = questions.ask_published_book(
        spark, inputs(**book_with_questions("EP by region? EP by region?")), **target
    )
    assert physical_plan(answers).count("Exchange") == 1
    assert {
        item: row["position"] for item, row in rows_by_key(answers, "item").items()
    } == {"DACH": 1, "UK & Ireland": 2}
