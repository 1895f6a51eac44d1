"""Check column-wise BWT construction against a naive suffix sort, and deduplication against brute-force window counts."""

import hashlib
import itertools
import os.path
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossbook.llm import queries
from lossbook.llm.arrays import lengths_to_bounds
from lossbook.llm.collection_bwt import Collection
from lossbook.llm.suffix_dedup import (
    find_minimizers,
    remove_duplicate_spans,
    dedup_text_column,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text

SYMBOLS = st.sampled_from(
    [b"aaaaaaaa", b"aaaaaaab", b"aaabaaaa", b"baaaaaaa", b"\0" * 8]
)
STRINGS = st.lists(
    st.lists(SYMBOLS, min_size=1, max_size=9).map(b"".join), min_size=1, max_size=7
)


def brute_force(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(content[pos : pos + window_size])
            for pos in range(len(content) - window_size + 1)
        ]
        for content in contents
    ]
    counts = Counter(itertools.chain(*window_hashes))
    results = []
    for content, doc_hashes in zip(contents, window_hashes):
        duplicate_mask = np.zeros(len(content), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans.tolist())),
                np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def removed(spark, texts: list[str | None], **options) -> list:
    docs = make_corpus(spark, enumerate(texts)).withColumns(
        {name: F.lit(1) for name in ("text_key", "kept", "spans")}
    )
    rows = sorted(remove_duplicate_spans(docs, **options).collect())
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    return [(list(map(tuple, row.removed_spans)), bytes(row.kept)) for row in rows]


def build_collection(strings: list[bytes], rounds_per_pass: int) -> Collection:
    collection = Collection.of(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_bounds(list(map(len, strings))),
    )
    while collection.left.any():
        collection = collection.extended(rounds_per_pass)
    return collection


@settings(deadline=None)
@given(STRINGS, st.integers(1, 10))
def test_suffix_array_bwt_and_lcp_match_naive_sort(strings, rounds_per_pass):
    collection = build_collection(strings, rounds_per_pass)
    content = b"".join(strings)
    bounds = lengths_to_bounds(list(map(len, strings)))
    suffixes = sorted(
        (content[pos:stop], pos)
        for start, stop in itertools.pairwise(bounds)
        for pos in range(start, stop, 8)
    )
    bwt, lcp, suffix_array = (
        array[len(strings) :].tolist() for array in collection[:3]
    )
    assert suffix_array == [pos // 8 for _, pos in suffixes]
    assert bwt == [
        2**64 - 1 if pos in bounds else int.from_bytes(content[pos - 8 : pos], "big")
        for _, pos in suffixes
    ]
    assert lcp == [
        0,
        *[
            len(os.path.commonprefix([left, right]))
            for (left, _), (right, _) in itertools.pairwise(suffixes)
        ],
    ]


@settings(deadline=None)
@given(STRINGS, st.integers(16, 40))
def test_finds_repeats_at_every_byte_offset_within_symbol(strings, length):
    content = b"".join(strings)
    bounds = lengths_to_bounds(list(map(len, strings)))
    starts = [
        pos
        for start, stop in itertools.pairwise(bounds)
        for pos in range(start, stop - length + 1)
    ]
    counts = Counter((pos % 8, content[pos : pos + length]) for pos in starts)
    actual = build_collection(strings, 3).repeats(
        length, np.isin(np.arange(len(content)), starts)
    )
    assert actual.tolist() == [
        pos for pos in starts if counts[pos % 8, content[pos : pos + length]] > 1
    ]


def test_minimizer_depends_only_on_its_window():
    content = np.frombuffer(
        (random_text(random.Random(0), 300) + "ab" * 300).encode(), np.uint8
    )
    expected = [
        start + find_minimizers(content[start : start + 400], 400, 128)[0]
        for start in range(len(content) - 399)
    ]
    assert find_minimizers(content, 400, 128).tolist() == expected


def test_removes_exactly_the_duplicate_spans(spark):
    rng = random.Random(1)
    passages = [
        random_text(rng, 200)[:length] for length in (399, 400, 401, 407, 900)
    ] + ["é" * 150 + "漢" * 34]
    texts = [
        f"{random_text(rng, 20, 'bb')}{delimiter}{passage}{delimiter}"
        for passage in passages
        for delimiter in "<>"
    ]
    long_text = random_text(rng, 20_000, "cc")
    short_text = random_text(rng, 100, "dd")[:300]
    texts += [*EDGE_CASE_TEXTS, "z" * 400, "w" * 401, "è" + "é" * 200]
    texts += [
        long_text,
        long_text[60_000:80_000],
        short_text,
        short_text,
        short_text + short_text[:99],
    ]
    actual = removed(spark, texts)
    assert actual == brute_force(texts, 400)
    assert [len(spans) for spans, _ in actual[:4]] == [0, 0, 1, 1]


def test_splits_skewed_minimizer_without_missing_duplicates(spark, at_scale):
    rng = random.Random(2)
    passage = random_text(rng, 12)
    texts = [
        "".join([*rng.choices("ab", k=12), passage, *rng.choices("ab", k=12)])
        for _ in range(300)
    ]
    texts += texts[:5] * 30 + [f"{random_text(rng, 9)} {passage[:39]}"]
    assert removed(
        spark, texts, min_bytes=40, rounds_per_pass=4, crowd=3
    ) == brute_force(texts, 40)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text_a, text_b, text_c = (
        random_text(random.Random(seed), 100) for seed in range(3)
    )
    deduped_df = remove_duplicate_spans(
        make_corpus(
            spark,
            [
                (None, text_a),
                (None, text_b),
                (1, text_c),
                (1, text_c),
                (1, "own"),
                (2, text_b),
            ],
        )
    )
    row_counts = Counter(
        (row.doc_id, row.kept.decode()) for row in deduped_df.collect()
    )
    assert row_counts == {
        (None, text_a): 1,
        (None, ""): 1,
        (1, ""): 2,
        (1, "own"): 1,
        (2, ""): 1,
    }
    assert remove_duplicate_spans(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_spans(make_corpus(spark, []), min_bytes=8)


def test_dedup_removes_whole_characters_and_preserves_other_columns(spark):
    rng = random.Random(3)
    passage_a = random_text(rng, 20)
    passage_b = random_text(rng, 20, "cc")
    # The characters before each passage share trailing UTF-8 bytes, and those after it share leading bytes.
    texts = [
        f"aé{passage_a}漢 mid ö{passage_b}😀z",
        f"bĩ{passage_a}漣 half Ķ{passage_b}😁y",
        passage_a[5:60] + passage_b,
        *EDGE_CASE_TEXTS,
    ]

    def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
        char_spans = itertools.pairwise(
            lengths_to_bounds([len(char.encode()) for char in text])
        )
        keep_mask = [
            all(char_end <= start or end <= char_start for start, end in spans)
            for char_start, char_end in char_spans
        ]
        return "".join(itertools.compress(text, keep_mask))

    docs = make_corpus(spark, enumerate(texts)).withColumns(
        {name: F.lit(1) for name in ("row", "spans", "a.b")}
    )
    deduped_df = dedup_text_column(docs, min_bytes=40)
    expected = [
        text and remove_spans(text, spans)
        for text, (spans, _) in zip(texts, brute_force(texts, 40))
    ]
    assert deduped_df.columns == docs.columns and expected[:2] == [
        "a mid z",
        "b half y",
    ]
    assert sorted(deduped_df.collect()) == [
        (doc_id, text, 1, 1, 1) for doc_id, text in enumerate(expected)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    docs = sorted(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            docs, brute_force([text for _, text in docs], 400)
        )
    ]
    assert (
        sorted(queries.remove_repeated_bytes(spark, sample_dir).collect()) == expected
    )
