"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import itertools
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lossbook.llm import deobfuscation, queries, toxicity
from lossbook.llm.deobfuscation import Lattice, Restored, deobfuscate_texts
from lossbook.llm.toxicity import ToxicityModel
from lossbook.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text

INSULTS = ["nitwit", "buffoon", "blockhead", "useless"]
OBFUSCATIONS = {
    "N1TW1T": "nitwit",
    "n!7w!7!": "nitwit",
    "b10ckh3@d": "blockhead",
    "n i t w i t.": "nitwit",
    "b.u.f.f.o.o.n": "buffoon",
    "buuuuffooooon": "buffoon",
    "u $ 3 l e 5 5": "useless",
    "niiitwiiit!!!": "nitwit",
    "block head": "blockhead",
    "us el es s": "useless",
    "bu ff oo n": "buffoon",
}


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    inserted_words = [
        rng.choice(INSULTS) if doc_id % 5 == 0 else "well known"
        for doc_id in range(400)
    ]
    docs = make_corpus(
        spark,
        enumerate(
            f"{random_text(rng, 20)} {word} {random_text(rng, 20)}"
            for word in inserted_words
        ),
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return ToxicityModel.fit(
        docs, labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (999, 1)])
    )


def path_cost(char_model, lattice, choices) -> float:
    total, history = 0.0, 32
    for slot, choice in enumerate(choices):
        symbol = int(lattice.symbols[slot, choice])
        total += lattice.costs[slot, choice]
        if symbol and not symbol == history == 32:
            total += char_model.cost(
                np.array([history], np.uint64), np.array([symbol], np.uint32)
            )[0]
            history = 32 if symbol == 32 else (history << 16 | symbol) % 2**64
    return total


@pytest.mark.parametrize("span", ["n1tw!t", "k.a-k1", "t000-n4", "sh1!!"])
def test_viterbi_finds_minimum_cost_path(model, span):
    lattice = Lattice.of(pa.array([span]))
    paths = itertools.product(
        *[np.flatnonzero(np.isfinite(costs)) for costs in lattice.costs]
    )
    best_path = min(
        paths, key=lambda choices: path_cost(model.characters, lattice, choices)
    )
    expected = "".join(
        chr(lattice.symbols[slot, choice]) for slot, choice in enumerate(best_path)
    ).replace("\0", "")
    assert (
        "".join(map(chr, lattice.decode(model.characters)[0])).split()
        == expected.split()
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    expected = {
        **OBFUSCATIONS,
        "Well-known, 2025!": "well known",
        "kaki n i t w i t toto": "kaki nitwit toto",
        None: "",
    }
    restored_df = deobfuscate_texts(
        make_corpus(spark, enumerate(expected), 1), model.characters
    )
    assert dict(restored_df.select("text", "restored").collect()) == expected


def test_restores_long_obfuscated_span_across_segments(spark, model):
    restored_df = deobfuscate_texts(
        make_corpus(spark, [(1, "-".join(["b10ckh3ad", "n1tw1t"] * 500))]),
        model.characters,
    )
    assert restored_df.first().restored.split() == ["blockhead", "nitwit"] * 500


@pytest.mark.parametrize("sweeps", [0, 6])
def test_segmented_decoding_matches_unsegmented_decoding(model, monkeypatch, sweeps):
    rng = random.Random(2)
    lattice = Lattice.of(
        pa.array(
            [
                "".join(rng.choices("katino 1470!  ", k=length))
                for length in (3, 90, 200, 17)
            ]
        )
    )
    monkeypatch.setattr(deobfuscation, "_SWEEPS", sweeps)
    decodings = []
    for segment_length in (10_000, 3, 16):
        monkeypatch.setattr(deobfuscation, "_STRETCH", segment_length)
        decodings.append("".join(map(chr, lattice.decode(model.characters)[0])).split())
    assert decodings[0] == decodings[1] == decodings[2]


def test_score_is_maximum_noisy_or_over_windows(model):
    def extract_features(word: str) -> list[int]:
        hashes, present = toxicity._hash_features(
            Restored.of(pa.array([word]), model.characters)
        )
        return [
            feature for feature in hashes[present].tolist() if feature in model.cues
        ]

    weak_model = replace(model, chances=np.full(len(model.cues), 0.2))
    windows = [["nitwit"] * 3 + ["useless"], ["buffoon"], ["blockhead"]]
    window_counts = [
        Counter(feature for word in window for feature in extract_features(word))
        for window in windows
    ]
    expected = [
        1
        - (1 - weak_model.leak)
        * math.prod(0.8 ** (1 + math.log(n)) for n in counts.values())
        for counts in window_counts
    ]
    texts = [" ".join(window + ["known"] * (1024 - len(window))) for window in windows]
    assert weak_model.scores(
        pa.array([*texts, " ".join(texts * 20)])
    ).tolist() == pytest.approx([*expected, max(expected)])


def test_retains_all_features_with_sufficient_label_support():
    feature_ids = np.repeat(np.arange(5000), 3)
    occurrences = toxicity._Held(
        np.arange(len(feature_ids)),
        feature_ids,
        np.ones(len(feature_ids)),
        np.arange(5000),
    )
    assert toxicity._non_redundant_features(
        occurrences, np.full(5000, 3.0), support=3
    ).all()


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 5000)} {word}"
        for word in [*OBFUSCATIONS, *INSULTS, "well", "k4k1", "t o t o"]
    ]
    scored = (
        model.score(make_corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.predicted for row in scored] == [1] * (len(texts) - 3) + [0] * 3


def test_edge_case_rows_get_minimum_score(spark, model):
    docs = make_corpus(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, None, "a 1 " * 5000]]
    ).withColumn("score", F.lit("x"))
    assert [row.score for row in model.score(docs).collect()] == [
        pytest.approx(model.leak)
    ] * (len(EDGE_CASE_TEXTS) + 2)
    assert model.score(make_corpus(spark, [(1, None)])).first().predicted == 0
    assert model.score(make_corpus(spark, [])).isEmpty()


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_model = ToxicityModel.fit(make_corpus(spark, []), labels(spark, []))
    assert empty_model.score(make_corpus(spark, [(1, "n1twit")])).first().predicted == 0


def test_predicts_held_out_sample_labels(spark, sample_dir):
    held_out_df = queries.score_toxicity(spark, sample_dir).where("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.75 and positive_rate_by_label[0] <= 0.03
