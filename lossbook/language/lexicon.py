"""The lexicon: every phrase recognized in a free-text question.

It is a table of ``spelling``, ``kind``, ``field`` and ``value``, built from the metric views,
the vocabulary, the glossary and the book's category values. Data stewards improve the answers by
adding to those sources, not by changing code.
"""

import enum
import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.text import VALID_DATE_RANGE
from lossbook.functions.values import ColumnOrName
from lossbook.language.glossary import explode_asset_links, explode_term_names
from lossbook.operators.frames import create_small_df, union_all
from lossbook.operators.metric_view import ViewDefinition, column_name

# Words that carry no meaning in a question.
STOP_WORDS = ("the", "a", "an", "our")

# Common phrases that determine the structure of a request, grouped by kind.
CUE_PHRASES = {
    "qualifier": ("by", "per", "for", "in", "across", "of", "on", "during"),
    "restriction": ("only", "just", "i mean"),
    "each": ("each", "every"),
    "negation": (
        "not",
        "not in",
        "not for",
        "but not",
        "non",
        "without",
        "except",
        "except for",
        "except in",
        "excluding",
        "exclude",
        "excl",
        "ex",
        "other than",
        "outside",
        "outside of",
        "apart from",
        "leaving out",
        "leave out",
        "stripping",
        "stripping out",
        "strip out",
        "ignoring",
    ),
    "noun": (
        "customers",
        "clients",
        "insureds",
        "accounts",
        "risks",
        "business",
        "policies",
        "claims",
    ),
    "reference": ("that", "this", "it", "same"),
    "range": ("from", "to", "between", "through"),
    "other_period": ("week", "today", "since", "before", "after", "until"),
    "comparison": (
        "against",
        "versus",
        "vs",
        "compare",
        "compare to",
        "compare with",
        "compared to",
        "compared with",
    ),
    "highest": ("highest", "largest", "biggest", "most", "top"),
    "lowest": ("lowest", "smallest", "least", "fewest", "bottom"),
    "worst": ("worst",),
    "best": ("best",),
    "above_target": ("above target", "over target"),
    "below_target": ("below target", "under target"),
    "underperforming": ("underperforming", "underperform"),
    "definition": ("define", "defined", "definition", "meaning"),
    "filler": (
        "what",
        "which",
        "what about",
        "how about",
        "how high",
        "how much",
        "how is",
        "how does it",
        "is",
        "are",
        "was",
        "were",
        "has",
        "have",
        "had",
        "do",
        "does",
        "did",
        "running",
        "we",
        "i need",
        "i want",
        "i would like",
        "to see",
        "to know",
        "can you",
        "could you",
        "show",
        "give",
        "tell",
        "list",
        "me",
        "show us",
        "give us",
        "pull up",
        "quick one",
        "break",
        "broken",
        "breakdown",
        "split",
        "and",
        "also",
        "overall",
        "total",
        "all",
        "book",
        "whole book",
        "portfolio",
        "board",
        "board pack",
        "meeting",
        "please",
        "thanks",
        "thank you",
        "hi",
        "hello",
        "or",
        "now",
        "so",
        "ok",
        "instead",
        "=",
        "how",
        "look",
        "looks",
        "look like",
        "there",
        "then",
        "drill down",
        "slice",
        "grouped",
    ),
}

# Informal synonyms for fields. When a phrase maps to two dimensions, they are separated by a space.
COLLOQUIAL_SYNONYMS = {
    "how many claims": ("measure", "claim_count"),
    "number of claims": ("measure", "claim_count"),
    "how many large losses": ("measure", "large_loss_count"),
    "number of large losses": ("measure", "large_loss_count"),
    "how many policies": ("measure", "policy_count"),
    "number of policies": ("measure", "policy_count"),
    "average claim severity": ("measure", "claim_severity"),
    "line": ("dimension", "line_of_business"),
    "lines": ("dimension", "line_of_business"),
    "parts of the book": ("dimension", "line_of_business region"),
    "customer segment": ("dimension", "segment"),
    "handler": ("dimension", "claim_handler"),
}

LARGE_LOSS = "large_loss"
_LARGE_LOSS_PHRASES = ("large losses", "large claims", "big losses", "big claims")

# Two analyses can be requested without naming a measure: loss ratio drivers and profitability.
DRIVERS, PROFIT = "drivers", "profit"
_ANALYSIS_PHRASES = {
    (DRIVERS, "frequency"): (
        "more claims",
        "more losses",
        "more frequent claims",
        "more of them",
    ),
    (DRIVERS, "severity"): [
        f"{adjective} {noun}"
        for adjective in (
            "bigger",
            "larger",
            "costlier",
            "more expensive",
            "more severe",
        )
        for noun in ("claims", "losses", "ones")
    ],
    (DRIVERS, "both"): [
        "more or bigger claims",
        "more or larger claims",
        *[
            f"{left_prefix}{left} {conjunction} {right_prefix}{right}"
            for left, right in itertools.permutations(("frequency", "severity"))
            for left_prefix, conjunction, right_prefix in itertools.product(
                ("", "claim "), ("or", "vs", "versus"), ("", "claim ")
            )
        ],
    ],
    (PROFIT, None): (
        "at a profit",
        "profitable",
        "profitably",
        "making a profit",
        "make a profit",
        "turning a profit",
        "underwriting profit",
        "making an underwriting profit",
        "make an underwriting profit",
        "making money",
        "make money",
    ),
}
# Phrases treated as filler in a request for their analysis, and as unrecognized anywhere else.
_ANALYSIS_FILLER_PHRASES = {
    DRIVERS: (
        "deterioration",
        "improvement",
        "increase",
        "rise",
        "change",
        "move",
        "movement",
        "coming from",
        "come from",
        "driven by",
        "due to",
        "down to",
        "because of",
        "caused by",
        "driving",
        "seeing",
        "getting",
    ),
    PROFIT: (
        "underwriting",
        "writing",
        "still",
        *[
            template.format(noun)
            for noun in ("expenses", "costs")
            for template in (
                "once {} are in",
                "once {} are included",
                "once {} are counted",
                "after {}",
                "including {}",
            )
        ],
    ),
}

# Categories defined by the governed views. Their values take precedence over identical values of other attributes.
_GOVERNED_CATEGORIES = (
    "line_of_business",
    "region",
    "broker",
    "policy_status",
    "cause_of_loss",
    "claim_status",
)

MONTHS = "january february march april may june july august september october november december".split()
QUARTERS = ("first", "second", "third", "fourth")

# Minimum spelling length for typo tolerance. Typos in shorter spellings too easily collide with other words.
_MIN_FUZZY_MATCH_LENGTH = 5

LexiconEntry = tuple[str, str, str | None, str | None]


class LexiconSource(enum.IntEnum):
    """The source of a lexicon entry, highest precedence first."""

    VOCABULARY = enum.auto()
    VIEWS = enum.auto()
    GLOSSARY = enum.auto()
    GOVERNED_VALUES = enum.auto()
    OTHER_VALUES = enum.auto()


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words and remove stop words. Commas and meaningful symbols are kept as tokens."""
    normalized = F.regexp_replace(F.lower(text), r"['’]s\b", "")
    tokens = F.regexp_extract_all(
        normalized, F.lit(r"[\p{L}\p{N}]+|!=|[,<>≤≥≠=+*^~¬%×÷−]|(?<!\S)[-!](?=\w)"), 0
    )
    return functools.reduce(F.array_remove, STOP_WORDS, tokens)


def concat_tokens(tokens: ColumnOrName) -> Column:
    """Concatenate tokens without separators or commas, so that ``U.K.`` matches ``uk``."""
    return F.array_join(F.array_remove(tokens, ","), "")


def field_aliases(definition: ViewDefinition, fields: Iterable[str]) -> dict[str, str]:
    """Map each field's name and synonyms, normalized as column names, to the field's column name."""
    columns = {column_name(name): column_name(name) for name in fields}
    synonyms = {
        column_name(phrase): column_name(name)
        for phrase, name in definition.synonyms.items()
    }
    return {
        **{alias: name for alias, name in synonyms.items() if name in columns},
        **columns,
    }


def calendar_phrases(this_year: int | None, today: date) -> Iterator[LexiconEntry]:
    """Yield entries for years, months and quarters. A named month or quarter maps to its first day as ``-MM-DD``."""
    for year in range(VALID_DATE_RANGE[0].year, VALID_DATE_RANGE[1].year + 1):
        yield str(year), "year", None, str(year)
    for number, name in enumerate(MONTHS, 1):
        yield from (
            (phrase, "month", None, f"-{number:02}-01") for phrase in (name, name[:3])
        )
    for number, name in enumerate(QUARTERS):
        first_day = f"-{3 * number + 1:02}-01"
        yield from (
            (phrase, "quarter", None, first_day)
            for phrase in (f"{name} quarter", f"q{number + 1}")
        )
    for word, offset in {
        "this": 0,
        "current": 0,
        "latest": 0,
        "last": 1,
        "prior": 1,
        "previous": 1,
    }.items():
        yield f"{word} year", "year", "previous" if offset else "latest", str(
            (this_year or today.year) - offset
        )
        for period, months in {"month": 1, "quarter": 3}.items():
            year, month = divmod(
                ((12 * today.year + today.month - 1) // months - offset) * months, 12
            )
            yield f"{word} {period}", "value", period, date(
                year, month + 1, 1
            ).isoformat()


def build_lexicon(
    views: Sequence[ViewDefinition],
    vocabulary: DataFrame,
    glossary: DataFrame,
    category_values: DataFrame,
    periods: Iterable[LexiconEntry],
) -> DataFrame:
    """Build the lexicon: one row per spelling, including typo variants, with its ``length`` in words.

    Conflicts are resolved by preferring exact spellings, then by :class:`LexiconSource` precedence.
    A spelling that still has several meanings gets the kind ``ambiguous``.

    Args:
        views: View definitions in order of precedence, for names defined by more than one view.
        category_values: The ``field`` and ``value`` of each category in the views.
    """
    spark = vocabulary.sparkSession
    fields = {"loss_run": ("listing", "loss_run")}
    for definition in views:
        for kind, names in {
            "measure": definition.measures,
            "dimension": definition.dimensions,
        }.items():
            for alias, name in field_aliases(definition, names).items():
                fields.setdefault(alias, (kind, name))

    builtin_entries = [
        *[(alias, *meaning, None) for alias, meaning in fields.items()],
        *[(phrase, *meaning, None) for phrase, meaning in COLLOQUIAL_SYNONYMS.items()],
        *[
            (phrase, kind, None, None)
            for kind, phrases in CUE_PHRASES.items()
            for phrase in phrases
        ],
        *[(phrase, "value", LARGE_LOSS, "true") for phrase in _LARGE_LOSS_PHRASES],
        *[
            (phrase, "analysis", *meaning)
            for meaning, phrases in _ANALYSIS_PHRASES.items()
            for phrase in phrases
        ],
        *[
            (phrase, "aside", analysis, None)
            for analysis, phrases in _ANALYSIS_FILLER_PHRASES.items()
            for phrase in phrases
        ],
        *periods,
    ]
    builtin_df = create_small_df(
        spark, builtin_entries, "phrase string, kind string, field string, value string"
    )

    # Small enough to broadcast: one row per name or synonym in the view definitions.
    meanings = F.broadcast(
        builtin_df.dropna(subset="field").select(
            F.col("phrase").alias("name"), "kind", "field"
        )
    )
    resolved = _get_curated_phrases(vocabulary, glossary, category_values).join(
        meanings, "name"
    )
    curated_df = resolved.withColumn(
        "kind", F.when(F.col("value").isNull(), F.col("kind")).otherwise("value")
    )
    return _resolve_spelling_conflicts(
        _add_spelling_variants(
            union_all(
                [
                    curated_df,
                    builtin_df.withColumn("source", F.lit(LexiconSource.VIEWS.value)),
                ]
            )
        )
    )


def _get_curated_phrases(
    vocabulary: DataFrame, glossary: DataFrame, category_values: DataFrame
) -> DataFrame:
    """Return each ``phrase`` in the source tables, with the ``name`` of the field it maps to and any ``value``."""
    linked_field = F.coalesce(
        F.regexp_replace(F.lower("measure"), " +", "_"),
        "column",
        F.when(F.col("asset") == "claims", "loss_run"),
    )
    values = category_values.select("value", "field", "value")
    is_governed = F.col("field").isin(*_GOVERNED_CATEGORIES)
    sources = {
        LexiconSource.VOCABULARY: vocabulary.select(
            "phrase", "field_name", "field_value"
        ),
        LexiconSource.GLOSSARY: explode_asset_links(
            explode_term_names(glossary)
        ).select("name", linked_field, F.lit(None)),
        LexiconSource.GOVERNED_VALUES: values.where(is_governed),
        LexiconSource.OTHER_VALUES: values.where(~is_governed),
    }
    return union_all(
        df.toDF("phrase", "name", "value").withColumn("source", F.lit(source.value))
        for source, df in sources.items()
    )


def _add_spelling_variants(entries: DataFrame) -> DataFrame:
    """Explode each entry into its exact ``spelling``, plurals and typos (a single deletion or transposition)."""
    exact, tokens = F.col("exact"), F.col("words")
    tokenized = entries.withColumn("words", words("phrase")).where(F.size(tokens) > 0)
    edit_positions = F.sequence(F.lit(2), F.length(exact))
    variants = F.concat(
        F.transform(edit_positions, lambda pos: F.overlay(exact, F.lit(""), pos, 1)),
        F.transform(
            edit_positions,
            lambda pos: F.overlay(exact, F.reverse(exact.substr(pos, F.lit(2))), pos),
        ),
        F.array(
            F.concat(exact, F.lit("s")),
            F.overlay(exact, F.lit("s"), F.length(tokens[0]) + 1, 0),
        ),
        F.array(F.regexp_replace(exact, "y$", "ies")),
    )
    # Periods must match exactly: "the last months" does not mean "last month".
    is_period = (F.col("kind") == "year") | (
        F.col("field").isin("month", "quarter") & F.col("value").isNotNull()
    )
    refers_to_field = F.col("field").isNotNull() & ~F.col("kind").isin(
        "analysis", "aside"
    )
    allows_variants = (
        refers_to_field & ~is_period & (F.length(exact) >= _MIN_FUZZY_MATCH_LENGTH)
    )
    spellings = F.when(
        allows_variants, F.array_union(F.array(exact), variants)
    ).otherwise(F.array(exact))
    exploded = tokenized.withColumn("exact", concat_tokens(tokens)).withColumn(
        "spelling", F.explode(spellings)
    )
    return exploded.withColumn("slip", F.col("spelling") != exact)


def _resolve_spelling_conflicts(entries: DataFrame) -> DataFrame:
    precedence_rank = F.rank().over(
        Window.partitionBy("spelling").orderBy("slip", "source")
    )
    meaning = F.struct("kind", "field", "value")
    top_ranked = entries.withColumn("standing", precedence_rank).where(
        F.col("standing") == 1
    )
    length = F.max(F.size("words")).alias("length")
    meanings = top_ranked.groupBy("spelling").agg(
        F.min(meaning).alias("one"), F.max(meaning).alias("other"), length
    )
    kind = F.when(F.col("one") == F.col("other"), F.col("one.kind")).otherwise(
        "ambiguous"
    )
    return meanings.select(
        "spelling", kind.alias("kind"), "one.field", "one.value", "length"
    )
