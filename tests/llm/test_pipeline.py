"""Tests that each corpus pipeline stage's output feeds the next stage. The credential used here is fake."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from lossbook.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, random_text
from tests.support import rows_by_key

pytestmark = pytest.mark.usefixtures("tokenizers_at_hand")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, slot string, secrets string"


def documents(spark, rows):
    full_rows = [
        (key, text, lang, source, len(text or ""), "own", "own", "own")
        for key, text, lang, source in rows
    ]
    return create_small_df(spark, full_rows, SCHEMA)


@pytest.fixture
def odd_docs(spark):
    secret_row = (7, "word " * 30_000 + "password=madeup1", "aa", "a")
    return documents(
        spark,
        [
            *[(None, text, None, None) for text in EDGE_CASE_TEXTS],
            secret_row,
            secret_row,
            (7, "x", "aa", ""),
        ],
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows, **options) -> dict:
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), output_dir=str(tmp_path), **options)
        return {
            name: spark.read.parquet(str(tmp_path / "corpus_pipeline" / name))
            for name, _ in corpus_pipeline.STAGES
        }

    return run_pipeline


def test_pipeline_applies_every_stage(run):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 150
    sources = ["hot"] * 450 + ["a", "b", "c"] * 50
    clean_rows = [
        (key, random_text(rng, 150, lang), lang, source)
        for key, (lang, source) in enumerate(zip(languages, sources))
    ]
    prefix = random_text(rng, 100)
    edge_case_rows = [
        (600, None, "aa", "a"),
        (601, "1234", "aa", "a"),
        (602, f"{clean_rows[0][1]} kaki", "aa", "a"),
        (603, f"{prefix} password=madeup1", None, None),
        (604, random_text(rng, 3000), "aa", None),
        (None, random_text(rng, 50), "aa", "a"),
        clean_rows[1],
    ]
    results = run(
        clean_rows + edge_case_rows,
        mixing={"weights": {"hot": 1, "a": 1, "b": 1, "c": 1, None: 0.01}},
    )

    *intermediate_dfs, packed_df = results.values()
    assert all(docs.schema == StructType.fromDDL(SCHEMA) for docs in intermediate_dfs)
    assert {row.doc_id for row in results["language_id"].collect()} == {
        *range(600),
        602,
        603,
        604,
        None,
    }
    assert set(rows_by_key(results["near_dedup"], "doc_id")) == {*range(600), 603, 604}
    scanned = rows_by_key(results["secret_scan"], "doc_id")
    assert (scanned[603]["text"], scanned[603]["n_chars"]) == (
        f"{prefix} [SECRET]",
        len(prefix) + 9,
    )
    assert all(scanned[key]["text"] == text for key, text, *_ in clean_rows)
    mixed = rows_by_key(results["mixing"], "doc_id")
    assert all(
        row == scanned[key] and row["score"] == row["slot"] == row["secrets"] == "own"
        for key, row in mixed.items()
    )
    assert set(mixed) == set(scanned)
    assert {doc_id for doc_id, _ in rows_by_key(packed_df, "doc_id", "piece")} == set(
        mixed
    )
    first_doc_ids = [
        chunk.doc_id for chunk in packed_df.orderBy("sequence_id", "offset").take(160)
    ]
    assert 30 < sum(key < 450 for key in first_doc_ids) < 50


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark, [(key, text, None, "a") for key, text in enumerate(EDGE_CASE_TEXTS)]
    )
    assert [
        row.doc_id for row in corpus_pipeline.keep_identified(spark, docs, "").collect()
    ] == [3, 5, 6, 7]


def test_masking_stage_preserves_edge_case_rows(spark, odd_docs):
    expected = [tuple(row) for row in odd_docs.collect()]
    expected[-3:-1] = [
        (7, "word " * 30_000 + "[SECRET]", "aa", "a", 150_008, "own", "own", "own")
    ] * 2
    assert Counter(
        map(tuple, corpus_pipeline.mask_credentials(spark, odd_docs, "").collect())
    ) == Counter(expected)


def test_mixing_stage_preserves_edge_case_rows(spark, odd_docs):
    assert Counter(
        corpus_pipeline.mix_to_weights(spark, odd_docs, "").collect()
    ) == Counter(odd_docs.collect())


def test_packing_stage_includes_all_edge_case_rows(spark, odd_docs):
    packed = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    assert Counter(chunk.doc_id for chunk in packed if chunk.piece == 0) == {
        None: len(EDGE_CASE_TEXTS),
        7: 3,
    }
    assert [chunk.length for chunk in packed].count(1) == 3


def test_empty_input_produces_empty_outputs(run):
    assert all(result.isEmpty() for result in run([]).values())
