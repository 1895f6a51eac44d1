"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lossbook.llm import minhash, near_dedup, queries
from lossbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    shingles,
    similarity_groups,
    words,
)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = words(rng, 1, "bb")[0]
    return edited


def assert_groups(result_df, texts, threshold_pct):
    groups = similarity_groups(texts, threshold_pct)
    expected = [
        (key, len(shingles(texts[key])), group, key == group)
        for key, group in sorted(groups.items())
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_odd_sketches_estimate_high_similarities_accurately():
    rng = random.Random(0)
    pairs = [
        (base := words(rng, 300), apply_random_edits(rng, base, rng.randrange(8)))
        for _ in range(300)
    ]
    texts = [" ".join(text) for pair in pairs for text in pair]
    sketches = minhash.odd_sketches(
        minhash.minhash_samples(*minhash.shingle_sets(pa.array(texts), 5))
    )
    shingle_sets = list(map(shingles, texts))
    exact_jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = minhash.estimate_similarity(sketches[::2], sketches[1::2]) - exact_jaccard
    assert abs(errors.mean()) < 0.004 and errors.std() < 0.025


@pytest.mark.parametrize(("percent", "block_docs"), [(85, 256), (80, 6)])
def test_groups_match_brute_force(spark, at_scale, percent, block_docs):
    rng = random.Random(1)
    base, chain = words(rng, 120), [words(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        " ".join(text)
        for text in [
            *chain,
            *(apply_random_edits(rng, base, rng.randrange(5)) for _ in range(150)),
        ]
    ]
    texts += [random_text(rng, 30)] * 100 + [random_text(rng, 40) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B  c\n",
        "a b c d",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_corpus(spark, enumerate(texts, -9)), percent / 100, block_docs=block_docs
    )
    assert_groups(result_df, dict(enumerate(texts, -9)), percent)


def test_prunes_template_only_pairs_without_losing_matches(spark, monkeypatch):
    rng = random.Random(4)
    template = random_text(rng, 200)
    templated_texts = [f"{template} {random_text(rng, 24)}" for _ in range(300)]
    texts = dict(
        enumerate([*templated_texts, *(f"{text} kaki" for text in templated_texts[:5])])
    )
    # doc_id 7 has a second row whose text is a near-duplicate of document 8.
    rows = [*texts.items(), (7, f"{templated_texts[8]} toto")]
    captured_dfs = []
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda members: captured_dfs.append(members) or original_tiles(members),
    )

    result_df = find_near_duplicates(make_corpus(spark, rows), 0.85, block_docs=32)
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        **similarity_groups(texts, 85),
        8: 7,
    }
    # In an oversized bucket, only the pivot, the near-duplicates and their originals are compared with every member.
    unpruned_count = F.count_distinct(
        F.when(F.col("role") != near_dedup._ALOOF, F.col("doc_id"))
    )
    buckets = (
        captured_dfs[0].groupBy("bucket").agg(F.count("*"), unpruned_count).collect()
    )
    assert (
        1 <= max(num_unpruned for _, size, num_unpruned in buckets if size > 33) <= 13
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = words(random.Random(2), 104)
    words_b = words(random.Random(3), 104)
    rows = [
        (1, " ".join(words_a)),
        (2, " ".join(words_a[:89])),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:88])),
    ]
    result_df = find_near_duplicates(make_corpus(spark, rows), 0.85)
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    rows = [
        (None, "a b"),
        (2, "a b"),
        (2, "a b"),
        (3, "a b"),
        (4, None),
        (5, None),
        (6, "d"),
        (6, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, rows).select(F.lit("own").alias("kept"), "*")
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        ("own", 2, "a b"),
        ("own", 4, None),
        ("own", 5, None),
        ("own", 6, "c"),
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    assert_groups(
        queries.group_near_duplicates(spark, sample_dir),
        dict(zip(docs["doc_id"], docs["text"])),
        85,
    )
