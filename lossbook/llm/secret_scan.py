"""Detect and mask secrets by correlating credential components, using only Spark SQL functions.

Standalone patterns are specific enough to be reported wherever they match. A username, host, short password or
random-looking token is a weak candidate, reported only if a complementary component appears anywhere in
the same scope: a paragraph or a configuration file section. Offsets are zero-based and measured in code points,
and end offsets are exclusive.
"""

import codecs
import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.tasks import unique_column_name
from lossbook.sources.workspace import materialize

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretKind:
    """Detection rule for one credential component.

    Attributes:
        pattern: Regex matched left to right, without overlaps.
        keywords: Lowercase prefilter strings. If set, the pattern runs only on documents containing one of them.
        check: Validation regex. Matches that do not contain it are dropped.
        partners: For a weak candidate, the kinds that can confirm it.
    """

    name: str
    pattern: str
    keywords: tuple[str, ...] = ()
    check: str = ""
    partners: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_URL_SCHEME_PATTERN = r"(?<![a-z])[a-z][a-z0-9+]{1,15}+://"
_USER_KEYWORDS = ("user", "uid", "login", "account", "client", "key", "app")

# Credential patterns: standalone kinds first, then weak candidates.
BASE_SECRET_KINDS = (
    SecretKind(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        keywords=("pass", "secret", "token", "key"),
        check=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", keywords=("akia",)),
    SecretKind("hex", r"[0-9a-f]{24,}"),
)
SECRET_KINDS = (
    *BASE_SECRET_KINDS,
    SecretKind(
        "login_url",
        rf"{_URL_SCHEME_PATTERN}[^\s:@/]++:[^\s@/]++@[\w.:-]+",
        keywords=("://",),
    ),
    SecretKind(
        "user",
        rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|uid|login|account|(?:client|key|app)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
        keywords=_USER_KEYWORDS,
        partners=("assign", "hex", "password", "key"),
    ),
    SecretKind(
        "password",
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
        keywords=("pass", "pwd", "pin", "secret"),
        partners=("access", "user", "endpoint"),
    ),
    SecretKind(
        "key",
        r"(?<![\w+/-])[\w+/-]{20,}={0,2}",
        # This kind has no keyword of its own, but is only reported with a partner, so use the partners' keywords.
        keywords=("akia", *_USER_KEYWORDS),
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        partners=("access", "user"),
    ),
    SecretKind(
        "endpoint",
        rf"""{_URL_SCHEME_PATTERN}[^\s"'<>]+|(?<![A-Za-z])(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}""",
        keywords=("://", "host", "server", "endpoint"),
        partners=("assign", "access", "password"),
    ),
)
# A blank line, bracketed section header, horizontal rule or code fence starts a new scope.
_SCOPE_BREAK = SecretKind("scope", r"\n[\x20\t]*+(?:\r?\n|\[[\w .-]++\]|---|```)")

_SCANNED_KINDS = (*SECRET_KINDS, _SCOPE_BREAK)
_KIND_INDEX_BY_NAME = {kind.name: index for index, kind in enumerate(_SCANNED_KINDS)}
_WEAK_KIND_INDICES = [
    _KIND_INDEX_BY_NAME[kind.name] for kind in SECRET_KINDS if kind.partners
]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``), sorted by start and then ``SECRET_KINDS`` order.

    All rows and other columns are preserved, even with null or duplicate ids. Null text has no secrets. Spans
    of different kinds may overlap, but a weak candidate contained in a standalone match is excluded.
    Empty input produces empty output.
    """
    join_key = unique_column_name(docs, "document")
    keyed_df = docs.drop("secrets").withColumn(
        join_key, F.concat_ws(":", F.col("doc_id"), F.xxhash64("text"))
    )
    matches_df = materialize(
        _find_matches(keyed_df.select(F.col(join_key).alias("document"), "text"))
    )
    is_weak = F.col("kind").isin(_WEAK_KIND_INDICES)
    confirmed_df = matches_df.where(~is_weak).unionByName(
        _filter_paired_candidates(
            matches_df.where(is_weak & ~F.col("covered")), matches_df
        )
    )

    def resolve_kind_name(span: Column) -> Column:
        return F.struct(
            F.lit(list(_KIND_INDEX_BY_NAME))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    sorted_spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))),
        resolve_kind_name,
    )
    secrets_df = confirmed_df.groupBy(F.col("document").alias(join_key)).agg(
        sorted_spans.alias("secrets")
    )
    return (
        keyed_df.join(secrets_df, join_key, "left")
        .withColumn("secrets", F.coalesce("secrets", F.array()))
        .drop(join_key)
    )


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Return the output of :func:`find_secrets` with the secrets in ``text`` masked.

    Documents that match no pattern bypass the joins and are not shuffled.
    """

    def has_match(lower_text: Column) -> Column:
        conditions = [
            _has_keyword(kind, lower_text) & F.col("text").rlike(kind.pattern)
            for kind in SECRET_KINDS
        ]
        return functools.reduce(operator.or_, conditions)

    # Bind the lowercased text to a lambda variable to compute it once. A plain filter would recompute it per keyword.
    needs_scan = F.exists(F.array(F.lower("text")), has_match).eqNullSafe(True)
    scanned_df = find_secrets(materialize(docs.where(needs_scan)))
    clean_df = docs.where(~needs_scan).drop("secrets").withColumn("secrets", F.array())
    return scanned_df.withColumn(
        "text", masked(F.col("text"), F.col("secrets"), mask)
    ).union(clean_df)


def masked(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """Return the text with its secrets masked, using a single mask for overlapping spans."""
    # With starts and ends sorted independently, the text between an end and the next start is outside every span.
    gap_starts = F.array_prepend(F.sort_array(secrets["end"]), 0)
    gap_ends = F.array_append(secrets["start"], F.length(text))

    def mask_spans(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                utf32_text.substr(4 * start + 1, 4 * (end - start)),
            )
            return F.when(start <= end, F.decode(gap_bytes, "UTF-32"))

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), mask)

    # UTF-32 is fixed width, so substrings can be sliced by offset without scanning from the start of the text.
    return F.when(
        F.size(secrets) > 0,
        F.transform(F.array(F.encode(text, "UTF-32")), mask_spans)[0],
    ).otherwise(text)


def _has_keyword(kind: SecretKind, lower_text: Column) -> Column:
    """Check whether the text passes the kind's keyword prefilter, which is much cheaper than running its regex."""
    return functools.reduce(
        operator.or_, map(lower_text.contains, kind.keywords or [""])
    )


def _find_matches(texts_df: DataFrame) -> DataFrame:
    """Return each match with its ``start``, ``end``, ``scope`` and whether it is ``covered`` by a standalone match."""

    def extract_matches(kind: SecretKind) -> Column:
        has_keyword = _has_keyword(kind, F.col("lowered"))
        return F.when(
            has_keyword, F.regexp_extract_all("text", F.lit(kind.pattern), 0)
        ).otherwise(F.array())

    def lookup_by_kind(values: list[str]) -> Column:
        return F.lit(values)[F.col("kind")]

    extracted_df = texts_df.withColumn("lowered", F.lower("text")).select(
        "*", F.array(*map(extract_matches, SECRET_KINDS)).alias("found")
    )
    needs_scopes = (
        F.size(F.concat(*[F.col("found")[index] for index in _WEAK_KIND_INDICES])) > 0
    )
    matches_with_breaks = F.array_append(
        "found", F.when(needs_scopes, extract_matches(_SCOPE_BREAK))
    )
    per_kind_df = extracted_df.select(
        "document", "text", F.posexplode(matches_with_breaks).alias("kind", "matches")
    )

    # Spark does not return match offsets, so derive them from the cumulative lengths of the matches and gaps.
    gap_lengths = F.transform(
        F.split("text", lookup_by_kind([kind.pattern for kind in _SCANNED_KINDS])),
        lambda gap: F.length(gap),
    )
    match_gap_pairs = F.arrays_zip(
        F.col("matches").alias("match"), gap_lengths.alias("gap")
    )
    exploded_df = per_kind_df.where(F.size("matches") > 0).select(
        "document", "kind", F.posexplode(match_gap_pairs).alias("number", "pair")
    )
    deduplicated_df = (
        exploded_df.select("document", "kind", "number", "pair.*")
        .where(F.col("match").isNotNull())
        .distinct()
    )
    kind_window = Window.partitionBy("document", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(kind_window).cast("int")
    spans_df = deduplicated_df.repartition("document").withColumns(
        {"end": end, "start": end - F.length("match")}
    )
    valid_df = spans_df.where(
        F.rlike("match", lookup_by_kind([kind.check for kind in _SCANNED_KINDS]))
    )

    document_window = Window.partitionBy("document").orderBy("start")
    is_break = F.col("kind") == _KIND_INDEX_BY_NAME[_SCOPE_BREAK.name]
    max_standalone_end = F.max(
        F.when(is_break | F.col("kind").isin(_WEAK_KIND_INDICES), 0).otherwise(
            F.col("end")
        )
    ).over(document_window)
    scoped_df = valid_df.withColumns(
        {
            "scope": F.count_if(is_break).over(document_window),
            "covered": F.col("end") <= max_standalone_end,
        }
    )
    return scoped_df.where(~is_break).select(
        "document", "scope", "kind", "start", "end", "covered"
    )


def _filter_paired_candidates(
    candidates_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Keep candidates that have a non-overlapping partner match in the same scope.

    Only the minimum end and maximum start of each kind are needed. Each candidate is therefore compared with one
    row per kind, which keeps the join linear even for a document that is one long list of credentials.
    """
    bound_aggs = F.min("end").alias("first_end"), F.max("start").alias("last_start")
    kind_bounds_df = (
        matches_df.groupBy("document", "scope", "kind").agg(*bound_aggs).alias("other")
    )
    partner_indices = F.array(
        *[
            F.lit([_KIND_INDEX_BY_NAME[name] for name in kind.partners]).cast(
                "array<int>"
            )
            for kind in SECRET_KINDS
        ]
    )
    is_disjoint = (F.col("other.first_end") <= F.col("own.start")) | (
        F.col("own.end") <= F.col("other.last_start")
    )
    key_conditions = [
        F.col(f"own.{name}") == F.col(f"other.{name}") for name in ("document", "scope")
    ]
    is_partner = F.array_contains(
        partner_indices[F.col("own.kind")], F.col("other.kind")
    )
    return candidates_df.alias("own").join(
        kind_bounds_df, [*key_conditions, is_partner, is_disjoint], "left_semi"
    )
