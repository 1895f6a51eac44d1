"""Check the skyband against pairwise term comparison, and the audit against exact Python integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossbook.llm import queries, source_audit
from lossbook.llm.source_audit import (
    Skyband,
    audit_counts,
    audit_sources,
    rates,
    term_counts,
)
from lossbook.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, query_duckdb
from tests.support import assert_same_rows


def documents(spark, rows):
    return create_small_df(
        spark, rows, "lang string, source string, text string"
    ).repartition(3)


def brute_force(rows: list[tuple], top_terms: int) -> list[tuple]:
    docs_by_lang, results = defaultdict(list), []
    for lang, source, text in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        docs_by_lang[lang or ""].append(
            (source or "", [term.decode() for term in terms])
        )

    def compute_rates(texts: list[list[str]], vocab: set[str]) -> dict[str, int]:
        counts = Counter(term for terms in texts for term in terms if term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + 1) // (counts.total() + len(vocab))
            for term in vocab
        }

    for lang, docs in docs_by_lang.items():
        vocab = {
            term
            for term, count in Counter(
                term for _, terms in docs for term in set(terms)
            ).items()
            if count >= 3
        }
        texts = {
            source: [terms for doc_source, terms in docs if doc_source == source]
            for source, _ in docs
        }
        q, source_rates = compute_rates([terms for _, terms in docs], vocab), {
            name: compute_rates(texts[name], vocab) for name in texts
        }
        for source, p in source_rates.items():
            other_rates = {
                name: r for name, r in source_rates.items() if name != source
            }
            pair_scores = {
                name: sum((p[t] - r[t]) ** 2 // r[t] for t in vocab)
                for name, r in other_rates.items()
            }
            source_terms = vocab.intersection(
                term for terms in texts[source] for term in terms
            )
            term_scores = {
                t: (p[t] - q[t]) ** 2 // q[t] for t in source_terms if p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                top_items = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                results += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(top_items, 1)
                ]
    return sorted(results)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(1, 9)), max_size=60),
    st.integers(1, 5),
    st.integers(1, 20),
)
def test_skyband_retains_exactly_the_terms_with_fewer_than_k_dominators(
    terms, k, batch_size
):
    skyband = Skyband(k)
    term_stats = np.array(terms).reshape(-1, 2).T
    starts = range(0, len(terms), batch_size)
    retained = [
        start + i
        for start in starts
        for i in skyband.admit(*term_stats[:, start : start + batch_size])
    ]
    dominator_counts = [
        sum(c >= count and t <= total for c, t in terms[:i])
        for i, (count, total) in enumerate(terms)
    ]
    assert retained == [
        i for i, num_dominators in enumerate(dominator_counts) if num_dominators < k
    ]


@given(st.integers(0, 10**15), st.integers(1, 10**15))
def test_rates_are_exact_for_large_counts(count, other_count):
    assert rates(np.array([count]), np.array([count + other_count]))[
        0
    ] == 1 + 10**9 * (count + 1) // (count + other_count)


def test_ranking_is_exact_with_ties_edge_cases_and_many_sources(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(source_audit, "_SKYBANDS_PER_MERGE", 3)
    monkeypatch.setattr(source_audit, "_COUNTS_PER_TILE", 100)
    rng = random.Random(0)
    terms = [prefix + suffix for prefix in "aBéÉ漢😀￮" for suffix in ["", *"xyzQ İß"]]

    def make_text() -> str:
        return "".join(
            rng.choice(terms) + rng.choice(" 1_\n[`{@\x7f")
            for _ in range(rng.randrange(25))
        )

    sources = ["hot"] * 8 + [None, "", "é", *map(str, range(9))]
    rows = [
        (rng.choice(["aa", "bb", None, ""]), rng.choice(sources), make_text())
        for _ in range(400)
    ]
    rows += (
        [("aa", "odd", text) for text in EDGE_CASE_TEXTS]
        + [rows[0]] * 3
        + [("aa", "termless", "42")]
    )
    rows += [
        ("rare", "one", "few words"),
        ("rare", "two", "few words"),
        ("lone", "one", "x x x"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(1) for name in ("term", "count", "rank")}
    )
    assert sorted(
        audit_sources(docs, top_terms=3, block_sources=4).collect()
    ) == brute_force(rows, 3)


def test_audit_of_incremental_counts_matches_full_audit(spark, tmp_path):
    # "late" only reaches the minimum document frequency of three when both batches are combined.
    first_batch = [
        ("aa", "web", "ka ka to late"),
        ("aa", "news", "ka to to"),
        ("aa", None, None),
        ("aa", "spam", "ka " * 9),
    ]
    second_batch = [
        ("aa", "web", "Late ka"),
        ("aa", "books", "to LATE late rare"),
        (None, "web", "42"),
    ]
    for batch in (first_batch, second_batch, []):
        term_counts(documents(spark, batch)).write.mode("append").parquet(
            str(tmp_path / "counts")
        )
    actual = audit_counts(
        spark.read.parquet(str(tmp_path / "counts")).where("source != 'spam'")
    ).collect()
    assert sorted(actual) == brute_force(first_batch[:-1] + second_batch, 200)
    assert "late" in {row.item for row in actual}


def test_empty_input_returns_empty_result(spark):
    audit_df = audit_sources(documents(spark, []))
    assert audit_df.isEmpty() and audit_df.columns == [
        "lang",
        "source",
        "part",
        "item",
        "value",
        "rank",
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(
        queries.get_reference_sql("source_divergence"), sample_dir, "documents"
    )
    assert_same_rows(queries.source_divergence(spark, sample_dir), expected)
