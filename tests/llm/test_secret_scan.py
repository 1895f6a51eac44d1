"""Check detected secret spans against a Python regex reference. All credentials in these tests are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lossbook.llm import queries, secret_scan
from lossbook.llm.secret_scan import find_secrets, masked
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support import rows_by_key, physical_plan

ACCESS = "AKIA" + "MADEUP0000MADEUP"
HEX = "0123456789abcdef" * 2
KEY = "madeUpKey0/madeUpKey1+madeUpKey2"
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
LINKED_SECRET_CASES = {
    f"{ACCESS} with {KEY}": [("access", ACCESS), ("key", KEY)],
    f"only {KEY}": [],
    f"{ACCESS}\n\n{KEY}": [("access", ACCESS)],
    f"{KEY}{' ' * 300}{ACCESS}": [("key", KEY), ("access", ACCESS)],
    f"{KEY}{' ' * 301}{ACCESS}": [("key", KEY), ("access", ACCESS)],
    "host=db.invalid\nuser=ann\npwd=x1y": [
        ("endpoint", "host=db.invalid"),
        ("user", "user=ann"),
        ("password", "pwd=x1y"),
    ],
    "[one]\nuser=ann\n[two]\npwd=x1y": [],
    "user=ann at https://site.invalid": [],
    f"see https://site.invalid/commit/{HEX}": [("hex", HEX)],
    "😀 login: ann, password=madeup1": [
        ("user", "login: ann"),
        ("assign", "password=madeup1"),
    ],
    "at db://ann:x1y@db.invalid:5432/x": [
        ("login_url", "db://ann:x1y@db.invalid:5432")
    ],
}


def test_base_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"=: '\"\n😀é",
        "token",
        "SECRET",
        "ſecret",
        "Api_Key",
        "apikey=",
        "passwd:",
        "abc",
        "AKIA",
        ACCESS,
        HEX[:12],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(2000)),
        "secret=token: madeup1",
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = rows_by_key(queries.scan_secrets(spark, str(tmp_path)), "doc_id")

    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert (
            rows_by_id[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert set(spans) <= set(rows_by_id[doc_id]["spans"].split(","))
        assert [rows_by_id[doc_id][f"n_{kind}"] for kind, *_ in BASE_RULES] == [
            ",".join(spans).count(kind) for kind, *_ in BASE_RULES
        ]


def test_weak_candidates_require_linked_match_in_same_scope(spark):
    rows = find_secrets(make_corpus(spark, enumerate(LINKED_SECRET_CASES))).collect()
    assert {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    } == LINKED_SECRET_CASES


def test_masks_key_at_any_distance_from_linked_match_in_section(spark):
    # This credentials profile is fake.
    profile = f"[default]\nid = {ACCESS}\nsession_token = {'madeup' * 2000}\nsecret_access_key = {KEY}\n[other]\n{KEY}"
    secrets_df = find_secrets(make_corpus(spark, [(1, profile)]))
    masked_text = secrets_df.select(
        masked(F.col("text"), F.col("secrets"), "#")
    ).first()[0]
    assert (
        masked_text
        == f"[default]\nid = #\nsession_#\nsecret_access_key = #\n[other]\n{KEY}"
    )


def test_detects_every_credential_in_long_list(spark):
    secrets_df = find_secrets(make_corpus(spark, [(1, "user=ann pwd=x1y\n" * 10_000)]))
    assert (
        secrets_df.select(masked(F.col("text"), F.col("secrets"), "#")).first()[0]
        == "# #\n" * 10_000
    )


def test_masking_merges_overlaps_and_preserves_edge_case_rows(spark):
    rows = [
        (1, f"😀 token={HEX} é {ACCESS}"),
        (2, ACCESS),
        (2, ACCESS),
        (2, "clean"),
        (3, None),
        (None, f"{HEX}\ufeff!"),
    ]
    secrets_df = find_secrets(
        make_corpus(spark, rows).withColumns({"secrets": F.lit(1), "kind": F.lit(2)})
    )
    masked_df = secrets_df.orderBy("doc_id", "text").select(
        masked(F.col("text"), F.col("secrets"), "#")
    )
    assert [text for (text,) in masked_df.collect()] == [
        "#\ufeff!",
        "😀 # é #",
        "#",
        "#",
        "clean",
        None,
    ]
    assert find_secrets(make_corpus(spark, [])).isEmpty()


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "materialize", lambda df: df)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop",
        physical_plan(find_secrets(make_corpus(spark, [(1, "x")]))),
    )


def linked_by_comparing_all_parts(text: str) -> list[tuple]:
    scope_starts = [
        match.start()
        for match in re.finditer(r"\n[ \t]*(?:\r?\n|\[[\w .-]+\]|---|```)", text)
    ]
    candidates = [
        (
            match.start(),
            kind_index,
            match.end(),
            sum(start <= match.start() for start in scope_starts),
            kind,
        )
        for kind_index, kind in enumerate(secret_scan.SECRET_KINDS)
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if re.search(kind.check, match[0])
    ]

    def is_reported(
        start: int, _: int, end: int, scope: int, kind: secret_scan.SecretKind
    ) -> bool:
        is_covered = any(
            not other.partners and lo <= start and end <= hi
            for lo, _, hi, _, other in candidates
        )
        disjoint = [
            (other_scope, other.name)
            for lo, _, hi, other_scope, other in candidates
            if hi <= start or end <= lo
        ]
        return not kind.partners or (
            not is_covered and any((scope, name) in disjoint for name in kind.partners)
        )

    return [
        (candidate[4].name, candidate[0], candidate[2])
        for candidate in sorted(candidates)
        if is_reported(*candidate)
    ]


def test_linked_and_masked_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        ACCESS,
        HEX,
        KEY,
        "user=ann",
        "pwd=x1y",
        "token: madeup1",
        "host=db.invalid",
        "db://ann:x1y@db.invalid",
    ]
    separators = [" ", " and ", "\n", "\n\n", "\n[next]\n", "😀 "] * 2
    texts = [
        "".join(rng.choices(fragments + separators, k=rng.randrange(9)))
        for _ in range(600)
    ]
    docs = make_corpus(spark, enumerate(texts))
    for secrets_df in (find_secrets(docs), secret_scan.mask_secrets(docs)):
        spans = [
            list(map(tuple, row.secrets))
            for row in secrets_df.orderBy("doc_id").collect()
        ]
        assert spans == list(map(linked_by_comparing_all_parts, texts))
