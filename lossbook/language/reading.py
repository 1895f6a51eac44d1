"""Parse free-text questions into structured requests, rejecting anything ambiguous.

Every n-gram is looked up in the lexicon, and the longest matches are kept as mentions. Each sentence or clause that
contains a request starts a new part of the question, and later sentences may add filters to that part. Every word in
a part must be recognized or be known filler. Otherwise the part is rejected and the unrecognized words are reported:
answering "Nordics loss ratio" with the figure for the whole book would be worse than not answering.

A mention that affects the request has a role: question, grouping, ranking, period, or the field it filters on.
In a conversation, a turn that names no measure inherits its unspecified roles from earlier turns.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.values import lookup_constant, total
from lossbook.language.lexicon import DRIVERS, LARGE_LOSS, PROFIT, concat_tokens, words
from lossbook.language.topics import EFFECTS
from lossbook.operators.frames import create_small_df
from lossbook.operators.performance import YEAR
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize

RANKINGS = ("highest", "lowest", "worst", "best")
TARGET_TESTS = ("above_target", "below_target", "underperforming")

_SUBJECT_KINDS = ("measure", "listing", "ambiguous")
_REQUEST_KINDS = (*_SUBJECT_KINDS, "analysis", *TARGET_TESTS)
_PERIOD_KINDS = ("year", "month", "quarter", "range", "comparison")
_FILTER_KINDS = (
    "value",
    "excluded",
    "dimension",
    *_PERIOD_KINDS,
    "negation",
    "alternative",
    "unknown",
)
_UNRESOLVED_KINDS = (
    "unknown",
    "stray_noun",
    "ambiguous",
    "negation",
    "alternative",
    "other_period",
    "other_ranking",
)
_CONJUNCTIONS = ("and", "or")
_SENTENCE_KEY = ("question_id", "line", "number")
_WHOLE_BOOK_PHRASES = ("overall", "book", "whole book", "portfolio")
# Count measure implied by a noun that follows "most" or "fewest".
_COUNT_MEASURE_BY_NOUN = {"claims": "claim_count", "policies": "policy_count"}
# Acronyms such as U.K. are several tokens in a question, but one in the lexicon.
_MAX_ACRONYM_LENGTH = 4
# Target minimum and maximum bytes of text per partition. Each token explodes into a row that has to be sorted.
_LEAST_TEXT, _MOST_TEXT = 16 << 10, 2 << 20


def parse_requests(
    questions: DataFrame,
    lexicon: DataFrame,
    examples: Mapping[str, str],
    current_year: int | None,
    skip_notes: bool,
) -> DataFrame:
    """Return one row per question, ``part``, measure and combination of ``selected`` values and periods.

    A part that cannot be answered gets one row with its ``refusal`` and any ``unread_words``. If there is a
    ``conversation`` column, questions in the same conversation are treated as turns, ordered by id.
    """
    sentences = _tokenize_sentences(_repartition_questions(questions), examples)
    parts = materialize(
        _group_into_parts(
            _build_clauses(_extract_mentions(sentences, lexicon)), skip_notes
        )
    )
    question_keys = questions.select(
        "question_id", *{"conversation"} & set(questions.columns)
    )
    all_parts = question_keys.join(parts, "question_id", "left").fillna({"part": 1})
    all_parts = all_parts.withColumns(
        {"mentions": F.coalesce("mentions", F.array()), "adrift": F.lit(False)}
    )
    return _build_requests(
        (
            _resolve_follow_ups(all_parts)
            if "conversation" in question_keys.columns
            else all_parts
        ),
        current_year,
    )


def _repartition_questions(questions: DataFrame) -> DataFrame:
    """Repartition by question id, with the partition count based on text size, to avoid shuffling tokens later."""
    (total_bytes,) = questions.agg(total(F.octet_length("question_text"))).first()
    cores = questions.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(total_bytes / _LEAST_TEXT),
        cores * math.ceil(total_bytes / _MOST_TEXT / cores),
    )
    return questions.repartition(max(num_partitions, 2), "question_id")


def _mentions_of_kind(*kinds: str) -> Column:
    return F.filter("mentions", lambda mention: mention.kind.isin(*kinds))


def _has_mention_kind(*kinds: str) -> Column:
    return F.arrays_overlap(F.col("mentions").kind, F.lit(list(kinds)))


def _tokenize_sentences(questions: DataFrame, examples: Mapping[str, str]) -> DataFrame:
    """Split questions into sentences of ``tokens``, rewriting sentences that match a trusted example."""
    range_normalized = F.regexp_replace(
        "question_text", r"(?<=\d{4}) *[-–] *(?=\d{4})", " to "
    )
    normalized = F.regexp_replace(
        range_normalized, r"(?i)\byear[- ](on|over)[- ]year\b", "against previous year"
    )
    lines = questions.select(
        "question_id", F.posexplode(F.split(normalized, "\n")).alias("line", "text")
    )
    sentence_texts = F.split(
        "text", r"(?<=[?;])|(?<=!)(?![=\w])|(?<=[\p{L}\p{N}]{2}\.)(?=\s)"
    )
    sentences = lines.select(
        "question_id", "line", F.posexplode(sentence_texts).alias("number", "said")
    )
    examples_df = create_small_df(
        questions.sparkSession, examples.items(), "asked string, meant string"
    )
    # Small enough to broadcast: at most one row per example.
    rewrites = F.broadcast(
        examples_df.groupBy(concat_tokens(words("asked")).alias("key")).agg(
            F.min("meant").alias("meant")
        )
    )
    tokenized = sentences.withColumn("tokens", words("said"))
    return tokenized.join(
        rewrites, concat_tokens("tokens") == F.col("key"), "left"
    ).select(
        *_SENTENCE_KEY,
        F.when(F.col("meant").isNull(), F.col("tokens"))
        .otherwise(words("meant"))
        .alias("tokens"),
        F.col("said").endswith("?").alias("is_question"),
    )


def _extract_mentions(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extract mentions covering every word of each sentence. Unmatched words get the kind ``unknown``."""
    ngram_lengths = {
        *range(1, _MAX_ACRONYM_LENGTH + 1),
        *lexicon.agg(F.collect_set("length")).first()[0],
    }
    token_positions = sentences.select(
        "*", F.posexplode("tokens").alias("start", "word")
    )
    spans = token_positions.withColumn("count", F.explode(F.lit(sorted(ngram_lengths))))
    ngram = F.slice("tokens", F.col("start") + 1, F.col("count"))
    stop = F.col("start") + F.col("count")
    valid_spans = spans.where(
        (F.col("word") != ",") & (F.get("tokens", stop - 1) != ",")
    )
    ngrams = valid_spans.withColumns(
        {
            "stop": stop,
            "text": F.array_join(ngram, " "),
            "spelling": concat_tokens(ngram),
        }
    )
    matches = skew_join(
        ngrams.drop("tokens"), lexicon, "spelling", spread_by="question_id"
    )
    matches = matches.where(F.col("kind").isNotNull() | (F.col("count") == 1))

    sentence_window = Window.partitionBy(*_SENTENCE_KEY).orderBy(
        "start", F.desc("stop")
    )
    max_prev_stop = F.coalesce(
        F.max("stop").over(sentence_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    longest_matches = matches.withColumn("reached", max_prev_stop).where(
        F.col("stop") > F.col("reached")
    )

    kind = F.col("kind")
    prev = F.lag(F.struct("kind", "text", "field")).over(sentence_window)
    # "Paid loss ratio", "outstanding losses" and "losses per earned premium" must not match the measures they contain.
    follows_measure = (prev.kind == "measure") & (F.col("start") == F.col("reached"))
    is_compound = (kind == "measure") & (follows_measure | (prev.text == "per"))
    is_breakdown = (F.col("text") == "down") & F.bool_or(
        F.col("text").isin("break", "broken")
    ).over(sentence_window)
    count_measure = F.when(
        prev.text.isin("most", "fewest"),
        lookup_constant("text", _COUNT_MEASURE_BY_NOUN),
    )
    resolved_kind = (
        F.when((F.col("start") < F.col("reached")) | is_compound, "unknown")
        # "That broker" and "the same quarter" refer to an unspecified value and do not request a grouping.
        .when((kind == "dimension") & prev.text.isin("this", "that", "same"), "unknown")
        .when(count_measure.isNotNull(), "measure")
        .when(
            prev.kind.isin(*RANKINGS) & F.col("text").rlike(r"^[1-9][0-9]{0,2}$"), "top"
        )
        .when(
            (prev.kind == "measure") & F.col("text").isin("mean", "means"), "definition"
        )
        .when(is_breakdown, "filler")
        # "By large losses" groups by the flag, and "without large loss" filters on it.
        .when((F.col("field") == LARGE_LOSS) & prev.text.isin("by", "per"), "dimension")
        .when((F.col("field") == LARGE_LOSS) & (prev.kind == "negation"), "value")
        # In "the Retail industry", the dimension only qualifies the preceding value.
        .when(
            (kind == "dimension")
            & (prev.kind == "value")
            & (prev.field == F.col("field")),
            "noun",
        )
        .otherwise(F.coalesce(kind, F.lit("unknown")))
    )
    value = F.coalesce("value", F.when(F.col("field") == LARGE_LOSS, "true"))
    return longest_matches.withColumns(
        {
            "kind": resolved_kind,
            "field": F.coalesce(count_measure, "field"),
            "value": value,
        }
    )


def _build_clauses(mentions: DataFrame) -> DataFrame:
    """Resolve context-dependent mentions and collect them into one ``mentions`` array per clause.

    A negation excludes the values that follow it. A dimension's value is the keyword that introduces it, if any.
    """
    kind, text, role, start = map(F.col, ("kind", "text", "role", "start"))
    sentence_window = Window.partitionBy(*_SENTENCE_KEY).orderBy("start")
    prev = F.lag(F.struct("kind", "text")).over(sentence_window)
    is_filter = kind.isin("value", "year")

    def last_where(value: Column, condition: Column) -> Column:
        return F.last(F.when(condition, value), ignorenulls=True).over(sentence_window)

    role_expr = (
        F.when(kind.isin(*_REQUEST_KINDS, "definition"), "question")
        .when(
            kind.isin(*_PERIOD_KINDS)
            | (is_filter & F.col("field").isin(*_PERIOD_KINDS)),
            "period",
        )
        .when(kind.isin(*RANKINGS, "top"), "ranking")
        .when(kind == "dimension", "grouping")
        .when(is_filter, F.concat(F.lit("field "), "field"))
    )
    is_negated = is_filter & last_where(
        kind, ~(is_filter | (kind == "noun") | text.isin(*_CONJUNCTIONS))
    ).eqNullSafe("negation")
    prefix = last_where(
        F.struct("kind", "text"), (kind != "dimension") & ~text.isin(*_CONJUNCTIONS)
    )
    # "The loss ratio of the largest broker" gives no ranking measure. Only "worst" or "best" after a ratio implies one.
    measure = last_where(F.col("field"), kind == "measure")
    ranks_by_other_measure = prev.text.isin("of", "for", "in") & ~(
        kind.isin("worst", "best") & measure.endswith("_ratio")
    )
    # "Motor or France" and "Motor and the whole book" are two separate selections; other filters narrow a single one.
    prev_filter = F.lag(last_where(F.struct("role", "start"), is_filter)).over(
        sentence_window
    )
    is_alternative = (
        is_filter
        & ~is_negated
        & (role != prev_filter.role)
        & (last_where(start, text == "or") > prev_filter.start)
    )
    adjoins_whole_book = (text == "and") & (
        prev.text.isin(*_WHOLE_BOOK_PHRASES)
        | F.lead(text).over(sentence_window).isin(*_WHOLE_BOOK_PHRASES)
    )
    explicit_year = F.when(
        (kind == "year") & F.col("field").isNull(), F.col("value").try_cast("int")
    )
    prior_year = F.min(explicit_year).over(Window.partitionBy(*_SENTENCE_KEY)) - 1
    resolved_columns = {
        "kind": F.when(
            (kind == "negation") & F.lead(is_filter).over(sentence_window), "filler"
        )
        .when(
            kind.isin(*RANKINGS) & measure.isNotNull() & ranks_by_other_measure,
            "other_ranking",
        )
        .when(is_alternative, "alternative")
        .when(adjoins_whole_book, "beside_whole")
        .when(
            is_negated & (role == last_where(role, prev.kind == "negation")), "excluded"
        )
        # In "without Motor, Corporate losses", it is ambiguous whether the second value is included or excluded.
        .when(
            is_negated & (role != "period"),
            F.when(prev.text.isin(*_CONJUNCTIONS), "excluded").otherwise("negation"),
        )
        .when(
            is_negated
            & prev.text.isin(*_CONJUNCTIONS)
            & (prev_filter.role != "period"),
            "negation",
        )
        .when(
            (kind == "noun") & ~prev.kind.isin("value", "year").eqNullSafe(True),
            "stray_noun",
        )
        .otherwise(kind),
        "value": F.when(
            text.isin("previous year", "prior year"),
            F.coalesce(prior_year.cast("string"), "value"),
        )
        .when(kind != "dimension", F.col("value"))
        .when(prefix.kind == "each", "each")
        .when(prefix.text.isin("by", "per"), "by")
        .when(prefix.text.isin("across", "all"), "across"),
    }
    resolved = mentions.withColumn("role", role_expr).withColumns(resolved_columns)
    mention = F.struct("start", "kind", "field", "value", "text", "role")
    sentences = resolved.groupBy(*_SENTENCE_KEY, "is_question").agg(
        F.sort_array(F.collect_list(mention)).alias("said")
    )
    clauses = sentences.select(
        "*",
        F.posexplode_outer(_split_clauses_at_and(F.col("said"))).alias(
            "clause", "mentions"
        ),
    )
    clause_key = F.struct("line", "number", "clause").alias("sentence")
    return clauses.select("question_id", clause_key, "is_question", "mentions")


def _split_clauses_at_and(mentions: Column) -> Column:
    """Split a sentence into clauses at each "and" followed by a measure and the same roles as the preceding text."""
    first, end = F.lit(1), F.size(mentions) + 1

    def build_spans(starts: Column) -> Column:
        stops = F.array_append(F.slice(starts, 2, F.size(mentions)), end)
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    def get_roles(start: Column, stop: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.array_distinct(F.slice(mentions, start, stop - start).role)
            )
        )

    def starts_clause(span: Column) -> Column:
        roles = get_roles(span.start, span.stop)
        return (
            F.array_contains(roles, "question")
            & (F.size(roles) > 1)
            & (roles == get_roles(first, span.start))
        )

    and_positions = F.filter(
        F.sequence(first, F.size(mentions)),
        lambda i: F.element_at(mentions, i).text == "and",
    )
    starts = F.concat(
        F.array(first), F.filter(build_spans(and_positions), starts_clause).start
    )
    clauses = F.transform(
        build_spans(starts),
        lambda span: F.slice(mentions, span.start, span.stop - span.start),
    )
    return F.when(F.array_contains(mentions.text, "and"), clauses).otherwise(
        F.array(mentions)
    )


def _group_into_parts(sentences: DataFrame, skip_notes: bool) -> DataFrame:
    """Group sentences into parts. With ``skip_notes``, pasted notes are dropped and reported in ``skipped_text``.

    A note is not a question, has no restriction, does not mention customers or claims, does not start with a cue or
    measure, and is mostly unknown words. Notes count as pasted only if there are several, on lines with no request.
    """
    question_window = Window.partitionBy("question_id")
    num_unknown = F.size(_mentions_of_kind("unknown"))
    first_mention = F.col("mentions")[0]
    is_note = (
        F.lit(skip_notes)
        & ~F.col("is_question")
        & ~F.bool_or(_has_mention_kind(*_REQUEST_KINDS)).over(
            Window.partitionBy("question_id", "sentence.line")
        )
        & ~_has_mention_kind("restriction", "noun", "stray_noun", "excluded")
        & first_mention.kind.isin("unknown", "value", "dimension")
        & (
            num_unknown
            > F.greatest(
                F.size(_mentions_of_kind("value", "dimension", "year")), F.lit(1)
            )
        )
    )
    notes = F.array_sort(
        F.collect_set(
            F.when(F.col("is_note"), F.array_join("mentions.text", " "))
        ).over(question_window)
    )
    skipped_text = F.when(
        F.count_if("is_note").over(question_window) > 1, F.array_join(notes, "; ")
    )
    flagged = sentences.withColumn("is_note", is_note).withColumn(
        "skipped_text", skipped_text
    )
    filtered = flagged.where(~F.col("is_note") | F.col("skipped_text").isNull())

    part_number = F.greatest(
        F.count_if(_has_mention_kind(*_REQUEST_KINDS)).over(
            question_window.orderBy("sentence")
        ),
        F.lit(1),
    ).cast("int")
    filtered = filtered.withColumn("part", part_number)
    ordered_mentions = F.flatten(
        F.sort_array(F.collect_list(F.struct("sentence", "mentions"))).mentions
    )
    parts = filtered.groupBy("question_id", "skipped_text", "part").agg(
        ordered_mentions.alias("mentions")
    )

    # A continuation such as "And the earned premium?" inherits the scope of the previous part.
    is_continuation = first_mention.text.isin(
        "and", "what about", "how about"
    ) & ~_has_mention_kind(*_FILTER_KINDS)
    scope = F.last(
        F.when(~is_continuation, _mentions_of_kind(*_FILTER_KINDS)), ignorenulls=True
    ).over(question_window.orderBy("part"))
    return parts.withColumn(
        "mentions",
        F.coalesce(F.when(is_continuation, F.concat("mentions", scope)), "mentions"),
    )


def _resolve_follow_ups(parts: DataFrame) -> DataFrame:
    """Merge context from earlier turns into each follow-up, and flag it ``adrift`` if there is none.

    A turn that names a measure resets the context. A turn with unresolved mentions contributes no context.
    """

    def merge_context(context: Column, current: Column) -> Column:
        roles = F.array_compact(current.role)
        return F.concat(
            current,
            F.filter(context, lambda mention: ~F.array_contains(roles, mention.role)),
        )

    conversation_window = Window.partitionBy("conversation").orderBy(
        "question_id", "part"
    )
    thread_window = Window.partitionBy("conversation", "thread").orderBy(
        "question_id", "part"
    )
    resolved_mentions = F.when(
        ~_has_mention_kind(*_UNRESOLVED_KINDS), F.col("mentions")
    )
    history = F.collect_list(resolved_mentions).over(
        thread_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    threads = parts.withColumn(
        "thread",
        F.count_if(_has_mention_kind(*_SUBJECT_KINDS)).over(conversation_window),
    ).withColumn("history", history)
    with_context = threads.withColumn(
        "context", F.aggregate("history", F.slice("mentions", 1, 0), merge_context)
    )

    has_role = F.exists("mentions", lambda mention: mention.role.isNotNull())
    is_follow_up = ~_has_mention_kind(*_SUBJECT_KINDS) & (
        _has_mention_kind("reference")
        | (has_role & ~_has_mention_kind(*_REQUEST_KINDS))
    )
    lacks_context = is_follow_up & ~F.array_contains(
        F.array_compact("context.role"), "question"
    )
    merged_mentions = F.when(
        has_role | _has_mention_kind("unknown"),
        merge_context(F.col("context"), F.col("mentions")),
    )
    return with_context.withColumns(
        {"mentions": F.coalesce(merged_mentions, "mentions"), "adrift": lacks_context}
    )


def _to_field_value_pairs(field: str | Column, values: Column) -> Column:
    return F.transform(
        values,
        lambda value: F.struct(F.lit(field).alias("field"), value.alias("value")),
    )


def _get_mention_pairs(kind: str) -> Column:
    """Return the ``field`` and ``value`` of each mention of the given kind."""

    def to_pair(mention: Column) -> Column:
        is_year = (mention.role == "period") & ~mention.field.isin(
            *_PERIOD_KINDS
        ).eqNullSafe(True)
        return F.struct(
            F.when(is_year, "year").otherwise(mention.field).alias("field"),
            mention.value.alias("value"),
        )

    return F.transform(_mentions_of_kind(kind), to_pair)


def _combinations(pairs: Column) -> Column:
    """Return the Cartesian product of the pairs across fields, with the fields in alphabetical order."""

    def extend_combinations(acc: Column, field: Column) -> Column:
        field_pairs = F.filter(pairs, lambda pair: pair.field == field)
        extended = F.transform(
            acc,
            lambda prefix: F.transform(
                field_pairs, lambda pair: F.array_append(prefix, pair)
            ),
        )
        return F.flatten(extended)

    return F.aggregate(
        F.sort_array(F.array_distinct(pairs.field)),
        F.array(F.slice(pairs, 1, 0)),
        extend_combinations,
    )


def _build_requests(parts: DataFrame, current_year: int | None) -> DataFrame:
    years = F.col("years")
    named_periods = F.col("named_periods")
    selections = F.col("selections")
    analyses = _mentions_of_kind("analysis")
    wants_drivers = F.col("wants_drivers")
    wants_verdict = F.col("wants_verdict")

    def get_period_pairs(kind: str) -> Column:
        """Pair each month or quarter, such as "March", with its own year or with every year mentioned."""
        period_starts = _mentions_of_kind(kind).value
        zipped = F.zip_with(
            years, period_starts, lambda year, start: F.concat(year, start)
        )
        cross_product = F.flatten(
            F.transform(
                years,
                lambda year: F.transform(
                    period_starts, lambda start: F.concat(year, start)
                ),
            )
        )
        mention_kinds = _mentions_of_kind(kind, "year").kind
        is_interleaved = (F.size(period_starts) == F.size(years)) & (
            F.get(mention_kinds, 0) != F.get(mention_kinds, 1)
        )
        return _to_field_value_pairs(
            kind, F.when(is_interleaved, zipped).otherwise(cross_product)
        )

    def get_dimensions(keyword: str | None = None) -> Column:
        matches = F.filter(
            _mentions_of_kind("dimension"),
            lambda mention: (
                F.lit(True) if keyword is None else mention.value == keyword
            ),
        )
        return F.array_distinct(
            F.flatten(F.transform(matches, lambda mention: F.split(mention.field, " ")))
        )

    def resolve_relative_period(mention: Column) -> Column:
        """Resolve "previous month" or "previous quarter" relative to the earliest one explicitly named."""
        for kind, months in {"month": 1, "quarter": 3}.items():
            prior_period = F.add_months(
                F.array_min(get_period_pairs(kind).value).try_cast("date"), -months
            ).cast("string")
            is_relative = mention.text.isin(f"previous {kind}", f"prior {kind}")
            mention = mention.withField(
                "value", F.coalesce(F.when(is_relative, prior_period), mention.value)
            )
        return mention

    def array_if(condition: Column, *names: str) -> Column:
        return F.filter(F.lit(list(names)), lambda _: condition)

    # "Against last year" implies a comparison with the current year.
    first_year = F.get(_mentions_of_kind("year"), 0)
    implied_year = F.when(
        _has_mention_kind("comparison") & (first_year.field == "previous"),
        first_year.value.try_cast("int") + 1,
    )
    comparison_years = F.array_compact(
        F.array(first_year.value, implied_year.cast("string"))
    )
    drivers = F.array_distinct(F.array_compact(analyses.value))
    # "Which broker is highest across all regions" ranks only the brokers.
    ranked_dimensions = F.array_except(get_dimensions(), get_dimensions("across"))
    # Filler only matters for adjacency checks. Drop it so the expressions below do not scan it repeatedly.
    relevant_mentions = F.filter(
        "mentions", lambda mention: ~mention.kind.isin("filler", "qualifier")
    )
    parts = parts.withColumn(
        "names_underwriting_year", _mentions_underwriting_year()
    ).withColumn("mentions", relevant_mentions)
    resolved_mentions = F.when(
        F.size(named_periods) > 0, F.transform("mentions", resolve_relative_period)
    ).otherwise(F.col("mentions"))
    parsed_parts = parts.withColumns(
        {
            "years": F.when(
                F.size(_mentions_of_kind("year")) == 1, comparison_years
            ).otherwise(_mentions_of_kind("year").value),
            "named_periods": _mentions_of_kind("month", "quarter").kind,
            "selections": F.array_distinct(
                _mentions_of_kind(*RANKINGS, *TARGET_TESTS).kind
            ),
            "by": F.when(
                _has_mention_kind(*RANKINGS) & (F.size(ranked_dimensions) > 0),
                ranked_dimensions,
            ).otherwise(get_dimensions()),
            "wants_drivers": F.array_contains(drivers, "both") | (F.size(drivers) > 1),
            "wants_verdict": F.array_contains(analyses.field, PROFIT),
        }
    ).withColumn("mentions", resolved_mentions)

    def is_unrecognized(mention: Column) -> Column:
        is_requested = F.when(mention.field == DRIVERS, wants_drivers).otherwise(
            wants_verdict
        )
        return mention.kind.isin("unknown", "stray_noun") | (
            mention.kind.isin("analysis", "aside") & ~is_requested
        )

    year_range = F.sequence(
        F.array_min(years).try_cast("int"), F.array_max(years).try_cast("int")
    ).cast("array<string>")
    # Driver analysis applies to the later of two years, and defaults to the current year.
    groups_by_year = F.arrays_overlap("by", F.lit(["year", "underwriting_year"]))
    explains_single_year = wants_drivers & (
        _has_mention_kind("comparison") | ((F.size(years) == 0) & ~groups_by_year)
    )
    filter_years = (
        F.when(F.size(named_periods) > 0, F.slice(years, 1, 0))
        .when(_has_mention_kind("range") & (F.size(years) > 0), year_range)
        .when(
            explains_single_year,
            F.array(F.coalesce(F.array_max(years), F.lit(str(current_year)))),
        )
        .otherwise(years)
    )
    measures = F.concat(
        F.array_except(
            _mentions_of_kind("measure").field, array_if(wants_drivers, "loss_ratio")
        ),
        array_if(_has_mention_kind(*TARGET_TESTS), "loss_ratio"),
        array_if(wants_verdict, "combined_ratio"),
        array_if(wants_drivers, *EFFECTS),
    )
    # "Which region is highest per year" ranks regions within years. "Highest per region" ranks the regions.
    implicit_rank_partitions = F.filter(
        get_dimensions("by"), lambda _: F.size(get_dimensions("by")) < F.size("by")
    )
    year_field = F.when(F.col("names_underwriting_year"), YEAR).otherwise("year")
    filter_pairs = F.concat(
        _get_mention_pairs("value"),
        _to_field_value_pairs(year_field, filter_years),
        get_period_pairs("quarter"),
        get_period_pairs("month"),
    )
    resolved_parts = parsed_parts.withColumns(
        {
            "measure": F.array_distinct(measures),
            "selected": F.array_distinct(filter_pairs),
            "within": F.when(
                F.size(get_dimensions("each")) > 0, get_dimensions("each")
            ).otherwise(implicit_rank_partitions),
            "unread_words": F.nullif(
                F.array_join(F.filter("mentions", is_unrecognized).text, " "), F.lit("")
            ),
        }
    )
    requests = resolved_parts.select(
        "question_id",
        "part",
        "skipped_text",
        _get_refusal_reason().alias("refusal"),
        "unread_words",
        F.when(_has_mention_kind("definition"), "definition")
        .when(_has_mention_kind("listing"), "listing")
        .otherwise("figure")
        .alias("form"),
        F.when(_has_mention_kind("listing"), F.slice("by", 1, 0))
        .otherwise(F.col("by"))
        .alias("by"),
        "within",
        F.get(selections, 0).alias("selection"),
        F.coalesce(F.get(_mentions_of_kind("top"), 0).text.cast("int"), F.lit(1)).alias(
            "top"
        ),
        "wants_verdict",
        "measure",
        _combinations(F.col("selected")).alias("selected"),
        F.sort_array(F.array_distinct(_get_mention_pairs("excluded"))).alias(
            "excluded"
        ),
    )
    for name in ("measure", "selected"):
        requests = requests.withColumn(
            name, F.explode_outer(F.when(F.col("refusal").isNull(), F.col(name)))
        )
    return requests.withColumn("selected", F.coalesce("selected", F.array()))


def _mentions_underwriting_year() -> Column:
    """Check whether a year is labeled as an underwriting year, so it is not treated as a loss year."""

    def is_underwriting_year_label(mention: Column, i: Column) -> Column:
        adjacent_texts = F.array(
            F.get("mentions", i - 1).text, F.get("mentions", i + 1).text
        )
        return (mention.field == YEAR) & F.exists(
            adjacent_texts, lambda text: text.rlike(r"^\d{4}$")
        )

    return F.size(F.filter("mentions", is_underwriting_year_label)) > 0


def _has_paired_values() -> Column:
    """Check whether multiple values of two roles are interleaved, as in "Motor in 2024 and Marine in 2023".

    Such values are meant as pairs, so their Cartesian product would answer a different question.
    """
    mentions = _mentions_of_kind("measure", "dimension", "value", "year")

    def has_multivalued_role(mention: Column) -> Column:
        return F.exists(
            mentions,
            lambda other: (other.role == mention.role) & (other.text != mention.text),
        )

    roles = F.filter(mentions, has_multivalued_role).role
    role_transitions = F.filter(roles, lambda role, i: role != F.get(roles, i + 1))
    return F.size(role_transitions) >= F.greatest(
        F.size(F.array_distinct(roles)), F.lit(1)
    )


def _get_refusal_reason() -> Column:
    """Validate a part's mentions and parsed fields, returning the refusal reason or null if it can be answered."""
    num_measures, num_years, num_periods, num_dimensions, num_selections = map(
        F.size, ("measure", "years", "named_periods", "by", "selections")
    )
    filter_fields = F.array_distinct("selected.field")
    has_unsupported_period = (
        _has_mention_kind("other_period")
        | ((num_periods > 0) & F.col("names_underwriting_year"))
        | (F.size(F.array_intersect(filter_fields, F.lit(list(_PERIOD_KINDS)))) > 1)
        | (
            _has_mention_kind("range")
            & ((num_years != 2) | (num_periods > 0))
            & ~(F.col("wants_drivers") & (num_years == 0))
        )
        | (
            (num_periods > 0)
            & (
                (num_years == 0)
                | ((num_periods > 1) & (num_years > 1) & (num_periods != num_years))
            )
        )
    )
    has_unsupported_ranking = (
        (num_selections > 1)
        | _has_mention_kind("other_ranking")
        | (_has_mention_kind(*RANKINGS) & (num_dimensions == F.size("within")))
        | (_has_mention_kind("underperforming") & (num_dimensions == 0))
        | ((num_selections > 0) & ((num_measures > 1) | F.col("wants_verdict")))
        | (
            _has_mention_kind("above_target", "below_target")
            & ~F.array_contains(F.concat("by", filter_fields), "line_of_business")
        )
    )
    is_scalar = (
        (num_measures == 1)
        & (F.size("selected") == F.size(filter_fields))
        & (num_dimensions == 0)
    )
    # A repeated measure is being requested both with and without the filter.
    has_duplicate_measure = F.size(_mentions_of_kind("measure")) > F.size(
        F.array_distinct(_mentions_of_kind("measure").field)
    )
    has_multiple_selections = (
        _has_mention_kind("alternative")
        | (_has_mention_kind("beside_whole") & _has_mention_kind("value", "dimension"))
        | (has_duplicate_measure & is_scalar & _has_mention_kind("value", "excluded"))
    )
    unsupported_listing_kinds = (
        "measure",
        "analysis",
        "definition",
        "excluded",
        *RANKINGS,
        *TARGET_TESTS,
    )
    return (
        F.when(_has_mention_kind("ambiguous"), "ambiguous_phrase")
        .when(F.col("adrift"), "nothing_to_refer_to")
        .when(~_has_mention_kind(*_REQUEST_KINDS), "no_known_measure")
        .when(F.col("unread_words").isNotNull(), "unknown_words")
        .when(_has_mention_kind("negation"), "unsupported_exclusion")
        .when(has_unsupported_period, "unsupported_period")
        .when(has_unsupported_ranking, "unsupported_ranking")
        .when(has_multiple_selections, "several_selections")
        .when(_has_paired_values(), "unclear_pairing")
        .when(_has_mention_kind("comparison") & is_scalar, "nothing_to_compare")
        .when(
            _has_mention_kind("listing")
            & _has_mention_kind(*unsupported_listing_kinds),
            "unsupported_listing",
        )
    )
