"""Check chunking against a bytewise rolling hash, and deduplication against a reference that tracks every chunk run."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lossbook.llm import queries
from lossbook.llm.substring_dedup import Chunks, dedup_substrings, gear_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text, words
from tests.support import rows_by_key

GEAR_TABLE = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]


def split_into_chunks(content: bytes) -> list[tuple[int, int, int]]:
    """Return the start offset, end offset and word count of each chunk."""
    rolling_hashes = list(
        itertools.accumulate(
            [0, *b" " * 16, *content],
            lambda acc, byte: (2 * acc + GEAR_TABLE[byte]) % 2**16,
        )
    )
    word_spans = [match.span() for match in re.finditer(rb"[^ ]+", content)]
    hashes = [rolling_hashes[16 + start] for start, _ in word_spans]
    bounds = [
        i
        for i, word_hash in enumerate(hashes)
        if i == 0 or word_hash == min(hashes[i - 1 : i + 2])
    ] + [len(word_spans)]
    return [
        (word_spans[start][0], word_spans[stop - 1][1], stop - start)
        for start, stop in itertools.pairwise(bounds)
    ]


def shortest_run(chunks: list[tuple]) -> list[tuple]:
    cumulative_words = itertools.accumulate(length for *_, length in chunks)
    return next(
        (
            sorted(chunks[: i + 1])
            for i, count in enumerate(cumulative_words)
            if count >= 38
        ),
        [],
    )


def brute_force(texts: list[str | None]) -> list[str]:
    seen, results = set(), []
    for original in ((text or "").encode() for text in texts):
        content, duplicate_mask = re.sub(rb"\s", b" ", original), np.zeros(
            len(original), bool
        )
        chunks = split_into_chunks(content)
        runs = [
            shortest_run(chunks[start : start + 38]) for start in range(len(chunks))
        ]
        if (last_run := shortest_run(chunks[::-1])) not in runs:
            runs.append(last_run)
        for run in sorted(filter(None, runs)):
            run_key = tuple(content[start:end] for start, end, _ in run)
            duplicate_mask[run[0][0] : run[-1][1]] |= run_key in seen
            seen.add(run_key)
        results.append(
            np.frombuffer(original, np.uint8)[~duplicate_mask].tobytes().decode()
        )
    return results


def test_gear_hashes_match_rolling_recurrence():
    content = np.random.default_rng(0).integers(0, 256, 500, np.uint8)
    byte_hashes = [int(gear_hashes(content[i : i + 1])[0]) for i in range(len(content))]
    assert gear_hashes(content).tolist() == list(
        itertools.accumulate(
            byte_hashes, lambda acc, byte_hash: (2 * acc + byte_hash) % 2**16
        )
    )


def test_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(0), 2000)
    chunks = Chunks.of(pa.array([text, f"front {text[:5000]} middle {text[5000:]}"]))
    before, after = (
        chunks.digests[chunks.text == text_index] for text_index in range(2)
    )
    assert len(set(before) - set(after)) <= 5 < 250 < len(before)


def test_removes_duplicate_passages_at_any_offset_and_preserves_other_text(
    spark, at_scale
):
    rng = random.Random(1)
    passages = [random_text(rng, length, "cc") for length in [51, 60, 200] * 50]
    duplicates = [passage.replace(" ", "\n", 9) for passage in passages] + [
        passages[0]
    ] * 150
    texts = [
        f"{random_text(rng, rng.randrange(30), 'dd')} {passage} {random_text(rng, 20)}"
        for passage in passages + duplicates
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        passages[0].rsplit(" ", 1)[0],
        "{0} again {0}".format(random_text(rng, 50, "bb")),
    ]
    rows_by_id = rows_by_key(
        dedup_substrings(
            make_corpus(spark, enumerate(texts)).withColumn("copied", F.lit(1))
        ),
        "doc_id",
    )

    assert [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))] == brute_force(
        texts
    )
    assert [rows_by_id[doc_id]["removed_chars"] > 0 for doc_id in range(450)] == [
        False
    ] * 150 + [True] * 300
    for doc_id in range(150, 450):
        (span,) = rows_by_id[doc_id]["removed_spans"]
        assert (
            rows_by_id[doc_id]["text"]
            == texts[doc_id][: span["start"]] + texts[doc_id][span["end"] :]
        )


def test_reordered_phrases_and_short_matches_are_not_duplicates(spark):
    rng = random.Random(3)
    original = " ".join(words(rng, 2000)).encode()
    phrases = [
        original[start:end].decode() for start, end, _ in split_into_chunks(original)
    ]
    texts = [
        original.decode(),
        " ".join(rng.sample(phrases, len(phrases))),
        " ".join(original.decode().split()[:37]),
    ]
    assert (
        dedup_substrings(make_corpus(spark, enumerate(texts)))
        .where("removed_chars > 0")
        .isEmpty()
    )


def test_passage_spanning_two_earlier_texts_is_removed_from_later_texts(spark):
    rng = random.Random(4)
    all_words = words(rng, 200)
    later_words = [*words(rng, 20, "bb"), *all_words[75:125], *words(rng, 20, "dd")]
    texts = [
        " ".join(doc_words)
        for doc_words in (all_words[:120], all_words[80:], all_words, later_words)
    ]
    actual = (
        dedup_substrings(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == brute_force(texts)


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    text = random_text(random.Random(2), 60)
    deduped_df = dedup_substrings(
        make_corpus(spark, [(None, text), (1, text), (1, text), (2, text), (2, "own")])
    )
    assert [row.text for row in deduped_df.orderBy("doc_id", "text").collect()] == [
        text,
        text,
        text,
        "",
        "own",
    ]
    assert dedup_substrings(make_corpus(spark, [])).isEmpty()
    assert dedup_substrings(make_corpus(spark, [(1, None)])).first() == (1, 0, [], "")


def test_sample_matches_brute_force(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    actual = sorted(
        queries.remove_repeated_passages(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert [row.text for row in actual] == brute_force([row.text for row in docs])
