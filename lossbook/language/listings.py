"""Answer loss run requests with claim-level listings, deduplicated so that identical requests share one listing."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import pieces
from lossbook.functions.values import ColumnOrName
from lossbook.operators.frames import create_small_df
from lossbook.operators.skew import skew_join

# Words ignored when parsing a loss run request.
FILLER_WORDS = (
    "show",
    "give",
    "me",
    "the",
    "pull",
    "up",
    "i",
    "need",
    "quick",
    "one",
    "please",
    "for",
    "board",
    "pack",
)
FILTER_COLUMNS = ("region", "line_of_business", "claim_status")

_TERM, _THIS_YEAR = "Loss Run", "this year"


def list_claims(
    claims: DataFrame, selections: DataFrame, spread_by: str = "claim_id"
) -> DataFrame:
    """Join each selection to the claims whose ``fixed`` columns equal its ``values``, compared as strings.

    To allow an equi-join, each claim gets one join key per distinct list of filter columns. There are few such lists.
    """
    filter_column_lists = [
        columns for (columns,) in selections.select("fixed").distinct().collect()
    ] or [[]]

    def to_string_array(values: list[Column]) -> Column:
        return F.array(*[value.cast("string") for value in values]).cast(
            "array<string>"
        )

    join_keys = [
        F.to_json(
            F.array(
                to_string_array([*map(F.lit, columns)]),
                to_string_array([*map(F.col, columns)]),
            )
        )
        for columns in filter_column_lists
    ]
    keyed_selections = selections.withColumn(
        "selection", F.to_json(F.array("fixed", "values"))
    ).drop("fixed", "values")
    keyed_claims = claims.withColumn("selection", F.explode(F.array(*join_keys)))
    return skew_join(
        keyed_claims, keyed_selections, "selection", spread_by=spread_by, how="inner"
    ).drop("selection")


def parse_loss_run_requests(
    questions: DataFrame,
    vocabulary: DataFrame,
    glossary: DataFrame,
    this_year: int | None,
) -> DataFrame:
    """Parse the questions that mention the loss run into filter columns (``fixed``) and their ``values``.

    Apart from filler words, a request may contain, in order: "per" and a field (ignored), one filter value,
    and "this year". Anything else is returned in ``unread_words``, and the request then selects nothing.
    """
    synonyms = glossary.where(F.col("term") == _TERM).select(
        F.explode(pieces("synonyms", ","))
    )
    names = create_small_df(questions.sparkSession, [[_TERM]], "name string").union(
        synonyms
    )
    # Safe to collect: these are the names of a single glossary term.
    normalized_names = {
        " ".join(tokens)
        for (tokens,) in names.select(_tokenize("name")).collect()
        if tokens
    }
    term_pattern = f"(?<![^ ])(?:{'|'.join(sorted(normalized_names, key=len, reverse=True))})(?![^ ])"
    normalized_questions = questions.select(
        "question_id", F.array_join(_tokenize("question_text"), " ").alias("text")
    )
    remaining_text = _remove_filler_words(
        F.array_join(F.split("text", term_pattern, 2), " ")
    )
    requests = normalized_questions.where(F.col("text").rlike(term_pattern)).select(
        "question_id", remaining_text.alias("rest")
    )

    phrases = vocabulary.withColumn("phrase", _remove_filler_words("phrase")).where(
        F.col("phrase") != ""
    )
    prefix = F.concat(F.lit("per "), "phrase")
    field_prefixes = phrases.where("field_value IS NULL").select(
        F.substring_index(prefix, " ", 2).alias("opening"), prefix.alias("lead")
    )
    meaning = F.min(F.struct("field_name", "field_value")).alias("meaning")
    filter_values = (
        phrases.where(F.col("field_name").isin(*FILTER_COLUMNS))
        .dropna()
        .groupBy("phrase")
        .agg(meaning)
    )

    # Strip the longest "per <field>" prefix and the period suffix. What remains may be a filter value.
    keyed_requests = requests.withColumn("opening", F.substring_index("rest", " ", 2))
    has_prefix = F.concat("rest", F.lit(" ")).startswith(F.concat("lead", F.lit(" ")))
    grouped = skew_join(
        keyed_requests, field_prefixes, "opening", spread_by="question_id"
    ).groupBy("question_id", "rest")
    with_offsets = grouped.agg(
        F.max(F.when(has_prefix, F.length("lead") + 2).otherwise(1)).alias("start")
    )
    suffix = F.substr("rest", "start")
    period_pattern = f"(^| ){_THIS_YEAR}$"
    parsed = with_offsets.select(
        "question_id",
        suffix.rlike(period_pattern).alias("dated"),
        F.regexp_replace(suffix, period_pattern, "").alias("phrase"),
    )

    def build_filter_array(struct_field: str, period_element: str) -> Column:
        return F.array_compact(
            F.array(
                F.col("meaning")[struct_field], F.when(F.col("dated"), period_element)
            )
        )

    return skew_join(parsed, filter_values, "phrase", spread_by="question_id").select(
        "question_id",
        build_filter_array("field_name", "loss_year").alias("fixed"),
        build_filter_array("field_value", str(this_year)).alias("values"),
        F.when(
            F.col("meaning").isNull() & (F.col("phrase") != ""), F.col("phrase")
        ).alias("unread_words"),
    )


def deduplicate_selections(requests: DataFrame) -> DataFrame:
    """Return one row per selection, with its lowest question ID as ``listing_id`` and its ``request_count``."""
    aggregations = [
        F.min("question_id").alias("listing_id"),
        F.count("*").alias("request_count"),
    ]
    return requests.groupBy("fixed", "values").agg(*aggregations)


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _remove_filler_words(text: ColumnOrName) -> Column:
    return F.array_join(
        functools.reduce(F.array_remove, FILLER_WORDS, _tokenize(text)), " "
    )
