"""Resolve user phrases to canonical fields and values, and report phrases missing from the vocabulary.

A vocabulary row maps a lowercase ``phrase`` to a ``field_name``, and to a ``field_value`` if the
phrase refers to a stored value rather than the field itself.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.dates import utc_date
from lossbook.functions.text import normalize_text
from lossbook.functions.values import integer_divide
from lossbook.operators.metric_view import FieldNameError, MetricView
from lossbook.operators.skew import skew_join

# The fields of the request form, each stored in a column ``<slot>_phrase``.
SLOTS = ("measure", "dimension", "filter")


def field_entries(vocabulary: DataFrame) -> DataFrame:
    """Return the vocabulary entries that map a phrase to a field."""
    return vocabulary.where(
        F.col("field_name").isNotNull() & F.col("field_value").isNull()
    )


def value_entries(vocabulary: DataFrame) -> DataFrame:
    """Return the vocabulary entries that map a phrase to a stored field value."""
    return vocabulary.dropna(subset=["field_name", "field_value"])


def join_vocabulary_entry(
    df: DataFrame, column: str, entries: DataFrame, output_col: str, id_col: str
) -> DataFrame:
    """Add ``output_col``, the ``(field_name, field_value)`` struct of the entry matching ``column``, or null."""
    lookup_df = entries.select(
        F.col("phrase").alias("_phrase"),
        F.struct("field_name", "field_value").alias(output_col),
    )
    return skew_join(
        df.withColumn("_phrase", normalize_text(column)),
        lookup_df,
        "_phrase",
        spread_by=id_col,
    ).drop("_phrase")


def canonicalize_values(
    df: DataFrame, column: str, vocabulary: DataFrame, id_col: str
) -> DataFrame:
    """Map phrases such as ``UK`` to a field and its stored value. Unknown phrases are left unchanged."""
    joined_df = join_vocabulary_entry(
        df.where(normalize_text(column).isNotNull()),
        column,
        value_entries(vocabulary),
        "meant",
        id_col,
    )
    return joined_df.select(
        id_col,
        normalize_text(column).alias("phrase"),
        "meant.field_name",
        F.coalesce("meant.field_value", column).alias("canonical_value"),
        F.col("meant").isNotNull().alias("resolved"),
    )


def resolve_field_names(
    df: DataFrame, columns: Mapping[str, str], vocabulary: DataFrame, id_col: str
) -> DataFrame:
    """Add a resolved field name column for each phrase column; ``unresolved`` counts the unmatched phrases."""
    for phrase_col, output_col in columns.items():
        df = join_vocabulary_entry(
            df, phrase_col, field_entries(vocabulary), output_col, id_col
        )
        df = df.withColumn(output_col, F.col(output_col).field_name)
    unresolved_flags = [
        (normalize_text(phrase_col).isNotNull() & F.col(output_col).isNull()).cast(
            "int"
        )
        for phrase_col, output_col in columns.items()
    ]
    return df.withColumn("unresolved", sum(unresolved_flags, F.lit(0)))


def look_up_phrases(
    entries: DataFrame, phrases: Sequence[str]
) -> dict[str, tuple[str, str | None]]:
    """Return the field and value of each known phrase in a short list. Only matching rows are collected."""
    normalized = {phrase: phrase.strip(" ").lower() for phrase in phrases}
    rows = entries.where(F.col("phrase").isin(list(normalized.values()))).collect()
    matches = {row.phrase: (row.field_name, row.field_value) for row in rows}
    return {
        phrase: matches[key] for phrase, key in normalized.items() if key in matches
    }


def canonicalize_column_names(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rename columns whose name is a synonym, such as ``EP``, to their canonical field names."""
    renames = {
        column: field
        for column, (field, _) in look_up_phrases(
            field_entries(vocabulary), df.columns
        ).items()
    }
    names = [renames.get(column, column) for column in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise FieldNameError(f"Several of the columns {df.columns} mean the same field")
    return df.toDF(*names)


def query_by_synonyms(
    view: MetricView,
    vocabulary: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str],
    filter_phrases: Sequence[str] = (),
) -> DataFrame:
    """Query a metric view by synonyms. ``filter_phrases`` lists values to keep; values of the same field are ORed."""
    matches = look_up_phrases(
        vocabulary.where(F.col("field_name").isNotNull()),
        [*measures, *dimensions, *filter_phrases],
    )
    filters: dict[str, list[str]] = {}
    for phrase in filter_phrases:
        field, value = matches.get(phrase, (None, None))
        if value is None:
            raise FieldNameError(f"The vocabulary has no value called {phrase!r}")
        filters.setdefault(field, []).append(value)
    synonyms = {
        phrase: field for phrase, (field, value) in matches.items() if value is None
    }
    return view.extend(synonyms=synonyms).query(measures, dimensions, filters)


def value_dictionary(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Count the stored values of categorical columns in one pass, and add each value's most common spelling.

    Values that differ only in case or surrounding spaces are variants; ``usual_spelling`` is the most frequent one.
    """
    strings_df = df.select(*[F.col(name).cast("string") for name in columns])
    values_df = strings_df.unpivot([], list(columns), "column", "stored_value").dropna()
    counts_df = values_df.groupBy("column", "stored_value").agg(
        F.count("*").alias("row_count")
    )
    variant_window = Window.partitionBy(
        "column", normalize_text("stored_value")
    ).orderBy(F.desc("row_count"), "stored_value")
    return counts_df.select(
        F.concat_ws(".", F.lit(table_name), "column").alias("field_name"),
        "stored_value",
        "row_count",
        F.first("stored_value").over(variant_window).alias("usual_spelling"),
    )


def question_feedback(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate question, asker and vote counts by UTC month and requested measure. Unknown measures are null."""
    resolved_df = resolve_field_names(
        questions, {"measure_phrase": "measure"}, vocabulary, "question_id"
    )
    counts_df = resolved_df.groupBy(
        F.trunc(utc_date("asked_at"), "month").alias("asked_month"), "measure"
    ).agg(
        F.count("*").alias("question_count"),
        F.count_distinct("asker").alias("asker_count"),
        F.count("helpful").alias("vote_count"),
        F.count_if(~F.col("helpful")).alias("unhelpful_count"),
    )
    return counts_df.withColumn(
        "unhelpful_share", F.try_divide("unhelpful_count", "vote_count")
    )


def find_frequent_unknown_phrases(
    questions: DataFrame, vocabulary: DataFrame, min_questions: int = 2
) -> DataFrame:
    """Return frequently used phrases that are missing from the vocabulary, with spelling suggestions."""
    slot_phrases = F.array(
        *[
            F.struct(
                F.lit(slot).alias("slot"),
                normalize_text(f"{slot}_phrase").alias("phrase"),
            )
            for slot in SLOTS
        ]
    )
    phrases_df = questions.select(
        "asker", "asked_at", "helpful", F.inline(slot_phrases)
    ).dropna(subset="phrase")
    counts_df = phrases_df.groupBy("slot", "phrase").agg(
        F.count("*").alias("question_count"),
        F.count_distinct("asker").alias("asker_count"),
        F.count_if(~F.col("helpful")).alias("unhelpful_count"),
        F.max("asked_at").alias("last_asked_at"),
    )
    unmatched_df = counts_df.where(F.col("question_count") >= min_questions).join(
        vocabulary, "phrase", "left_anti"
    )
    return add_suggestions(unmatched_df.select(*counts_df.columns), vocabulary)


def add_suggestions(
    df: DataFrame, vocabulary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add ``suggestion``, the closest vocabulary phrase within ``max_edits`` of ``phrase``. Rows must be distinct.

    To avoid a cross join, each vocabulary phrase is split into ``max_edits + 1`` segments, so at least
    one segment is unedited and close to its original position (Li et al., "Pass-Join", 2011). An
    equi-join on the segments finds every near match, and edit distance is computed only for these candidates.
    """
    num_segments = max_edits + 1

    def extract_segment(column: str, shift: Column | int) -> Column:
        start, stop = (
            integer_divide(
                F.col("length") * (F.col("part") + offset), num_segments
            ).cast("int")
            for offset in (0, 1)
        )
        return F.substring(column, start + shift + 1, stop - start)

    index_df = vocabulary.select(
        F.col("phrase").alias("known"),
        F.length("phrase").alias("length"),
        F.explode(F.lit(list(range(num_segments)))).alias("part"),
    ).withColumn("text", extract_segment("known", 0))

    # Edits before the matching segment shift its position; edits on either side change the phrase length.
    max_edits_after = max_edits - F.col("part")
    probes_df = (
        df.withColumn("part", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("shift", F.explode(F.sequence(-F.col("part"), F.col("part"))))
        .withColumn(
            "growth_after", F.explode(F.sequence(-max_edits_after, max_edits_after))
        )
        .withColumn(
            "length", F.length("phrase") - F.col("shift") - F.col("growth_after")
        )
        .withColumn("text", extract_segment("phrase", F.col("shift")))
    )
    candidates_df = skew_join(
        probes_df, index_df, ["length", "part", "text"], spread_by="phrase"
    )
    edit_distance = F.levenshtein("phrase", "known")
    best_match = F.min(
        F.when(edit_distance <= max_edits, F.struct(edit_distance, "known"))
    )
    return candidates_df.groupBy(*df.columns).agg(best_match.known.alias("suggestion"))
