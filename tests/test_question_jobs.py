"""Tests for loss run listings, the accuracy loop and queries on the published book, using synthetic questions."""

import uuid

from pytest import approx

from lossbook.plans import portfolio, questions
from lossbook.sources.catalog import Namespace
from tests.books import FIVE_POLICY_BOOK, GLOSSARY
from tests.support import rows_by_key


def book_with_questions(*texts: str) -> dict:
    glossary = [
        *GLOSSARY,
        {
            "term": "Loss Run",
            "synonyms": "claims sheet, ",
            "linked_asset": "lake.book.claims",
        },
    ]
    question_log = [
        {"question_id": question_id, "question_text": text}
        for question_id, text in enumerate(texts)
    ]
    return {**FIVE_POLICY_BOOK, "glossary": glossary, "questions": question_log}


def test_equivalent_loss_run_requests_share_one_listing(
    spark, inputs, tmp_path, at_scale
):
    book = book_with_questions(
        "Loss ratio for the UK",
        "Show me the LOSS RUN for the UK",
        "Quick one: claims-sheet per peril for Britain, please",
        "loss run for fleets this year",
        "I need the loss run",
        "loss run for the U.K.",
        "loss run this year for fleets",
        "loss run per desk",
        "loss run for aircraft",
        "gloss running",
    )
    listing_rows = rows_by_key(
        questions.answer_loss_run_requests(spark, inputs(**book), output_dir=tmp_path),
        "listing_id",
        "claim_id",
    )
    expected = {
        (1, "k1"): 2,
        (1, "k2"): 2,
        (1, "k3"): 2,
        (3, "k3"): 1,
        **{(4, f"k{n}"): 1 for n in range(1, 6)},
    }
    assert {key: row["request_count"] for key, row in listing_rows.items()} == expected

    def read_output(name: str) -> dict:
        return dict(
            spark.read.parquet(str(tmp_path / "loss_run_requests" / name)).collect()
        )

    assert read_output("served") == {1: 1, 2: 1, 3: 3, 4: 4, 8: 8}
    assert read_output("errors/refused_requests") == {
        5: "u k",
        6: "this year fleets",
        7: "per desk",
    }


def test_accuracy_loop_passes_standard_questions_and_learns_jargon_from_example(
    spark, sample_dir
):
    extra = {
        "Paid loss by loss year": {"measure": "paid_loss", "by": "loss_year"},
        "EP": {"measure": "written_premium"},
    }
    scores = rows_by_key(
        questions.run_accuracy_loop(spark, sample_dir, more_questions=extra),
        "run",
        "question",
    )
    assert [
        scores["before", question_id]["verdict"] for question_id in range(1, 11)
    ] == ["right"] * 7 + ["refused", "right", "wrong"]
    assert [
        scores["after", question_id]["verdict"] for question_id in range(1, 11)
    ] == ["right"] * 9 + ["wrong"]
    assert (
        scores["after", 7]["row_count"] > 100
        and scores["before", 8]["answer_total"] is None
    )


def test_published_book_answers_include_rank_definition_and_certification(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        **book_with_questions("loss ratio by LOB", "paid loss this year", "margin")
    )
    target = {
        "schema": f"book_{uuid.uuid4().hex[:8]}",
        "location": str(tmp_path / "book"),
    }
    answers = rows_by_key(
        questions.ask_published_book(spark, data_dir, **target), "question_id", "item"
    )
    for kpi_row in portfolio.kpis_by_lob(spark, target["location"]).collect():
        assert answers[0, kpi_row.line_of_business]["answer"] == approx(
            kpi_row.loss_ratio, abs=5e-4
        )
    assert list(answers[0, "Motor"].values())[5:] == [
        "mv_portfolio",
        1,
        "Incurred loss over earned premium.",
        True,
        "72.0%",
    ]
    assert (
        answers[0, "Marine"]["position"],
        answers[1, None]["year"],
        len(answers),
    ) == (None, 2025, 5)

    Namespace.open(spark, **target).set_properties("policies", {"certified": "false"})
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "book").rglob("*")
    }
    questions_dir = inputs(
        questions=book_with_questions("loss ratio", "paid loss")["questions"]
    )
    rerun_df = questions.ask_published_book(
        spark, questions_dir, as_published=True, **target
    )
    assert dict(rerun_df.select("source_view", "certified").collect()) == {
        "mv_portfolio": False,
        "mv_claims": True,
    }
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "book").rglob("*")
    } == mtimes_before


def test_executive_answers_are_ranked_and_unsupported_questions_are_rejected(
    spark, five_policies_dir, tmp_path
):
    texts = [
        "EP by policy status",
        "EP and loss ratio",
        "EP by region and line and policy status",
        "EP per desk",
    ]
    report_df = questions.answer_executive_questions(
        spark, five_policies_dir, questions=texts, output_dir=str(tmp_path)
    )
    assert sorted(report_df.collect()) == [
        (1, "Active", None, 4230, 2),
        (1, "Cancelled", None, 500_000, 1),
        (1, "Expired", None, 1200, 3),
    ]
    errors_df = spark.read.parquet(
        str(tmp_path / "executive_questions/errors/refused")
    ).select("question_id", "status")
    assert dict(errors_df.collect()) == {
        2: "too_many_figures",
        3: "too_many_figures",
        4: "unknown_words",
    }
