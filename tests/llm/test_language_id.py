"""Tests for language identification on held-out texts and for its error-correcting output codes."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.llm import queries
from lossbook.llm.language_id import LanguageModel, codewords
from lossbook.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, make_corpus, random_text
from tests.support import rows_by_key


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 80, language), language)
        for language in [*SYLLABLES, "aa", "aa"] * 30
    ]
    return LanguageModel.fit(
        make_labelled_df(spark, [*rows, (None, "zz"), ("42", "zz"), ("kaki", None)])
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (7, 32), (200, 12)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min(
            (left != right).sum()
            for left, right in itertools.combinations(codewords(languages), 2)
        )
        >= distance
    )


def test_corrects_single_bit_errors(model):
    for lang_index, codeword in enumerate(model.code):
        assert (
            model.losses(codeword * (1 - 2 * np.eye(len(codeword)))).argmin(axis=1)
            == lang_index
        ).all()


def test_identifies_unseen_texts_and_flags_ambiguous_ones(spark, model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 25
    texts = [random_text(rng, 4, language).upper() for language in labels]
    mixed_texts = [
        f"{random_text(rng, share, 'aa')} {random_text(rng, 100 - share, 'bb')}"
        for share in range(30, 71)
    ]
    preds = rows_by_key(
        model.identify(
            make_corpus(spark, enumerate([*texts, *mixed_texts, "ქართული"]))
        ),
        "text",
    )

    assert [(preds[text]["lang_pred"], preds[text]["ambiguous"]) for text in texts] == [
        (lang, False) for lang in labels
    ]
    assert min(preds[text]["score"] for text in texts) > 0.9
    assert (
        any(preds[text]["ambiguous"] for text in mixed_texts)
        and preds["ქართული"]["score"] < 0.5
    )


def test_scores_match_reference_without_feature_hashing(spark):
    def get_ngrams(text: str) -> list[str]:
        padded = [f" {word} " for word in text.split()]
        ngrams = [
            word[i : i + n]
            for word in padded
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        ]
        return [ngram for ngram in ngrams if ngram.strip()]

    rows = [("kaki toto ka", "aa"), ("berg ein ka", "bb"), ("eau oi toto", "cc")]
    freqs = [
        {
            gram: n / len(get_ngrams(text))
            for gram, n in Counter(get_ngrams(text)).items()
        }
        for text, _ in rows
    ]
    code = codewords(3)

    def get_margins(text: str) -> np.ndarray:
        def prob(gram: str, lang_mask: np.ndarray) -> float:
            return (
                np.mean(
                    [
                        lang_freqs.get(gram, 0)
                        for lang_freqs in itertools.compress(freqs, lang_mask)
                    ]
                )
                + 1e-6
            )

        log_odds = [
            sum(
                math.log(prob(gram, bit > 0) / prob(gram, bit < 0))
                for gram in get_ngrams(text)
            )
            for bit in code.T
        ]
        return np.array(log_odds) / (len(get_ngrams(text)) + 16)

    signed_margins = np.array([get_margins(text) for text, _ in rows]) * code
    scale = np.maximum(np.abs(signed_margins).mean(axis=0), 0.1)
    accuracy = ((signed_margins > 0) + 1) / 3
    texts = ["kaki", "ein berg", "oi oi ka", "toto ein"]
    for row in (
        LanguageModel.fit(make_labelled_df(spark, rows))
        .identify(make_corpus(spark, enumerate(texts)))
        .collect()
    ):
        losses = (accuracy * np.exp(-code * get_margins(row.text) / scale)).sum(
            axis=1
        ) / accuracy.sum(axis=1)
        assert row.lang_pred == rows[losses.argmin()][1]
        assert row.score == pytest.approx(
            1 / np.exp(-5 * (losses - losses.min())).sum(), rel=1e-4
        )


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("kaki", "zz"), ("kaki", "aa")])
    )
    assert tied_model.identify(make_corpus(spark, [(1, "kaki")])).first()[2:] == (
        "aa",
        0.5,
        True,
    )


def test_many_languages_use_short_codewords(spark):
    rng = random.Random(2)
    alphabets = {
        f"l{i}": rng.sample("abcdefghijklmnopqrstuvwxyz", 8) for i in range(40)
    }
    rows = [
        ("".join(rng.choices([*chars, " ", " "], k=300)), lang)
        for _ in range(12)
        for lang, chars in alphabets.items()
    ]
    multilingual_model = LanguageModel.fit(make_labelled_df(spark, rows[80:]))
    assert multilingual_model.code.shape[1] <= 63
    assert (
        multilingual_model.identify(make_labelled_df(spark, rows[:80]))
        .where("lang = lang_pred")
        .count()
        >= 78
    )


def test_edge_case_rows_preserve_input_columns(spark, model):
    docs = make_corpus(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).withColumns({"score": F.lit("x"), "bit": F.lit(7)})
    rows = model.identify(docs).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 and row.bit == 7 for row in rows
    )
    assert {row.text for row in rows if row.lang_pred == "und"} == {
        None,
        "",
        " \n\t ",
        "1234 !!",
    }
    assert model.identify(make_corpus(spark, [(1, None)])).first() == (
        1,
        None,
        "und",
        0.0,
        False,
    )
    assert model.identify(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, False)), ([("kaki", "aa")], ("aa", 1.0, False))],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    assert (
        LanguageModel.fit(make_labelled_df(spark, rows))
        .identify(make_corpus(spark, [(1, "abc")]))
        .first()[2:]
        == expected
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.identify_languages(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.99
    )
