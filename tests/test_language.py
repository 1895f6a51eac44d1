"""Tests for the vocabulary, glossary import, metric requests and benchmark questions."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lossbook.book import Book
from lossbook.language import benchmark, vocabulary
from lossbook.operators.frames import create_small_df
from lossbook.operators.metric_view import FieldNameError
from lossbook.plans import language
from lossbook.sources.inputs import read_input
from lossbook.sources.snapshots import Snapshots
from tests.books import FIVE_POLICY_BOOK, rows
from tests.support import rows_by_key, records


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def nearest(phrase: str, known_phrases) -> str | None:
    distance, suggestion = min(
        ((edit_distance(phrase, entry), entry) for entry in known_phrases),
        default=(3, None),
    )
    return suggestion if distance <= 2 else None


def test_suggestions_match_brute_force_edit_distance(spark, at_scale):
    rng = random.Random(3)
    phrases, known_phrases = (
        {"".join(rng.choices("abé📞 ", k=rng.randrange(1, 10))) for _ in range(n)}
        for n in (900, 120)
    )
    dfs = [
        create_small_df(spark, [(phrase,) for phrase in phrase_set], "phrase string")
        for phrase_set in (phrases, known_phrases)
    ]
    assert dict(vocabulary.add_suggestions(*dfs).collect()) == {
        phrase: nearest(phrase, known_phrases) for phrase in phrases
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_frequent_unknown_phrases_match_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    known_phrases = set(
        rows_by_key(read_input(spark, data_dir, "vocabulary"), "phrase")
    )
    unmatched_questions = defaultdict(list)
    for question in records(read_input(spark, data_dir, "questions")):
        for slot in vocabulary.SLOTS:
            phrase = (question[f"{slot}_phrase"] or "").strip(" ").lower()
            if phrase and phrase not in known_phrases:
                unmatched_questions[slot, phrase].append(question)
    expected = {
        (
            *slot_and_phrase,
            len(questions),
            len({question["asker"] for question in questions} - {None}),
            sum(question["helpful"] is False for question in questions),
            max(question["asked_at"] for question in questions),
            nearest(slot_and_phrase[1], known_phrases),
        )
        for slot_and_phrase, questions in unmatched_questions.items()
        if len(questions) >= 2
    }
    actual = [
        tuple(row.values())
        for row in records(language.recurring_misses(spark, data_dir))
    ]
    assert sorted(actual) == sorted(expected)


def test_synonym_columns_are_renamed_to_canonical_names(spark, five_policies_dir):
    vocabulary_df = read_input(spark, five_policies_dir, "vocabulary")
    extract = spark.range(1).selectExpr(
        "1 AS EP", "2 AS ` LOB `", "3 AS uk", "4 AS other"
    )
    assert vocabulary.canonicalize_column_names(extract, vocabulary_df).columns == [
        "earned_premium",
        "line_of_business",
        "uk",
        "other",
    ]
    with pytest.raises(FieldNameError):
        vocabulary.canonicalize_column_names(
            extract.withColumn("Prime Acquise", F.lit(5)), vocabulary_df
        )


def test_query_resolves_field_and_value_synonyms(spark, five_policies_dir):
    request = {"measures": ["Prime Acquise"], "by": ["RÉGION"]}
    result = language.query_in_own_words(
        spark, five_policies_dir, **request, only=["fleets", "casualty", "Britain"]
    )
    assert records(result) == [{"region": "UK & Ireland", "earned_premium": 3030}]
    with pytest.raises(FieldNameError, match="Nordics"):
        language.query_in_own_words(
            spark, five_policies_dir, **request, only=["Nordics"]
        )


def test_unanswered_requests_are_reported_with_a_reason(spark, inputs, tmp_path):
    requests_by_reason = {
        "no_measure": (" ", None, None),
        "unknown_measure": ("margin", "desk", None),
        "unsupported_measure": ("Rückstellung", None, None),
        "unknown_dimension": ("ep", "desk", None),
        "unsupported_filter": ("ep", None, "open claims"),
        "filter_names_no_value": ("ep", None, "lob"),
        "no_policies": ("ep", None, "aircraft"),
    }
    question_rows = [
        (question_id, *phrases)
        for question_id, phrases in enumerate(requests_by_reason.values())
    ]
    questions = rows(
        "question_id measure_phrase dimension_phrase filter_phrase", *question_rows
    )
    data_dir = inputs(**FIVE_POLICY_BOOK, questions=questions)
    assert language.answer_metric_requests(
        spark, data_dir, output_dir=tmp_path
    ).isEmpty()
    unanswered = spark.read.parquet(
        str(tmp_path / "metric_requests/errors/unanswered_questions")
    )
    assert sorted(unanswered.collect()) == list(enumerate(requests_by_reason))


def test_glossary_import_creates_one_draft_page_per_term(spark, tmp_path):
    # Synthetic data, saved like a spreadsheet export: with a byte order mark and CRLF line endings.
    lines = [
        "Term,Definition,Business use,Synonyms,Linked asset",
        'Loss,"What a claim ""costs"",\nall in",," claims cost,, cost",a.b.claims / a.b.mv_claims',
        " Großschaden,A very large LOSS,Told to the board,,",
        "  ,A loss without a name,,,",
    ]
    (tmp_path / "glossary.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    language.import_glossary(spark, tmp_path, output_dir=tmp_path / "out")
    assert sorted(
        language.import_glossary(spark, tmp_path, output_dir=tmp_path / "out").collect()
    ) == [
        (" Großschaden", "business_use", "Told to the board"),
        (" Großschaden", "definition", "A very large LOSS"),
        (" Großschaden", "name", "Großschaden"),
        (" Großschaden", "overlap", "Loss"),
        ("Loss", "asset", "a.b.claims"),
        ("Loss", "asset", "a.b.mv_claims"),
        ("Loss", "definition", 'What a claim "costs",\nall in'),
        ("Loss", "name", "Loss"),
        ("Loss", "synonym", "claims cost"),
        ("Loss", "synonym", "cost"),
    ]
    pages = Snapshots(spark, tmp_path / "out/glossary").read("pages")
    assert sorted(pages.select("term", "status").collect()) == [
        (" Großschaden", "draft"),
        ("Loss", "draft"),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "out/glossary/errors/blank_terms")).count()
        == 1
    )


def test_glossary_import_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "glossary.csv").write_text(
        "Definition,Term,Business use,Synonyms,Linked asset\na,b,c,d,e\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        language.import_glossary(spark, tmp_path)


def test_benchmark_detects_view_definition_drift(spark, awkward_dir):
    book = Book.open(spark, awkward_dir)
    portfolio = book.portfolio_view(regional=True)
    controls = benchmark.compute_control_answers(
        book.policies(regional=True), book.claims()
    )

    def get_mismatched_questions(view):
        comparison = benchmark.compare_answers(
            benchmark.compute_governed_answers(view, book.claims_view()), controls
        )
        return {row.question for row in comparison.collect() if not row.agree}

    drifted_measures = {
        **portfolio.definition.measures,
        "Loss Ratio": "try_divide(sum(incurred_loss), sum(written_premium))",
    }
    assert get_mismatched_questions(portfolio) == set()
    assert get_mismatched_questions(
        replace(
            portfolio,
            definition=replace(portfolio.definition, measures=drifted_measures),
        )
    ) == {1, 2, 6}
