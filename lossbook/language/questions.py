"""Answer free-text business questions from the governed metric views."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.basis import TARGET_LOSS_RATIOS
from lossbook.functions.money import (
    format_euros,
    format_percent,
    round_ratio,
    target_ratio,
)
from lossbook.functions.values import lookup_constant
from lossbook.language import topics
from lossbook.language.glossary import measure_definitions
from lossbook.language.lexicon import (
    LARGE_LOSS,
    build_lexicon,
    calendar_phrases,
    field_aliases,
)
from lossbook.language.listings import list_claims
from lossbook.language.reading import RANKINGS, TARGET_TESTS, parse_requests
from lossbook.operators.claims import AMOUNT_COLUMNS
from lossbook.operators.frames import union_all
from lossbook.operators.join_paths import KeyGraph
from lossbook.operators.metric_view import MetricView, column_name
from lossbook.operators.skew import skew_join
from lossbook.sources.workspace import materialize

# Questions that do not name a measure explicitly, mapped to their verified rewrites.
TRUSTED_EXAMPLES = {
    "How is the book doing?": "loss ratio and combined ratio against last year"
}

ANSWERED_STATUSES = ("answered", "answered_without_notes")

# The reason reported for an unanswered question part, keyed by status.
REFUSAL_REASONS = {
    "ambiguous_phrase": "A phrase has several meanings.",
    "no_known_measure": "It asks for no known measure.",
    "unknown_words": "Some words are not understood, and might change the answer.",
    "nothing_to_refer_to": "It follows up on a question, but there is none before it that was understood.",
    "unsupported_exclusion": "It is not clear what is to be left out.",
    "unsupported_period": "The period is not a clear set of years, quarters or months.",
    "unsupported_ranking": "It is not clear what is to be ranked, or by what.",
    "several_selections": "It is about parts of the book that overlap; ask for each by itself.",
    "unclear_pairing": "Its values seem to belong together in pairs; ask for each pair by itself.",
    "nothing_to_compare": "It names only one side of a comparison.",
    "unsupported_listing": "A loss run can be narrowed, but not ranked, summed or stripped.",
    "would_count_twice": "A policy or claim would fall into several rows, and be counted in each.",
    "no_governed_view": "No governed view has that measure with those dimensions.",
    "no_approved_definition": "The glossary does not define that measure.",
    "nothing_matches": "No part of the book meets the conditions.",
}

# For all other measures, the worst group is the one with the highest value.
_HIGHER_IS_BETTER_MEASURES = (
    "earned_premium",
    "written_premium",
    "policy_count",
    "recovery_amount",
)
_LISTED_AMOUNTS = dict(
    zip(("paid", "reserve", "incurred", "recovery"), AMOUNT_COLUMNS, strict=True)
)
_ANSWER_COLUMN_TYPES = {
    "items": "array<string>",
    "item": "string",
    "answer": "double",
    "position": "int",
    "verdict": "string",
    "answer_text": "string",
}


class QuestionAnswerer:
    """Answers batches of questions about one book. "This year" is the book's latest underwriting year.

    A question may use any category reachable through ``keys`` from ``policies`` or ``claims``, the two views' grains.
    """

    def __init__(
        self,
        portfolio: MetricView,
        loss_run: MetricView,
        keys: KeyGraph,
        vocabulary: DataFrame,
        glossary: DataFrame,
        valued_at: date,
    ):
        self._topics = topics.build_topics(portfolio, loss_run, keys, valued_at)
        self._keys = keys
        self._glossary = glossary
        self._portfolio, self._loss_run = self._topics[:2]
        (self._this_year,) = (
            keys.read("policies").agg(F.max("underwriting_year")).first()
        )
        view_definitions = [self._portfolio.definition, self._loss_run.definition]
        category_values = materialize(topics.get_category_values(keys))
        periods = calendar_phrases(self._this_year, valued_at)
        self._lexicon = materialize(
            build_lexicon(
                view_definitions, vocabulary, glossary, category_values, periods
            )
        )

    def answer(
        self,
        questions: DataFrame,
        examples: Mapping[str, str] | None = None,
        skip_notes: bool = False,
    ) -> DataFrame:
        """Return at least one row per ``part`` of every question, with its ``status``:

        - ``answered``: one row per measure, ``item`` and ``year``, with its rank in ``position``. ``items``
          holds the item's value for each dimension, and ``path`` gives the join paths to those dimensions.
        - ``answered_without_notes``: the same, for the question without its ``skipped_text``.
        - ``listed``: one row per claim of a loss run, with its incurred loss.
        - ``listed_earlier``: the same listing is returned under the question ``listing_id``.
        - ``defined``: the measure's approved definition.
        - Any other status is a refusal, explained in ``reason``.

        Args:
            questions: Rows of ``question_id`` and ``question_text``. If a ``conversation`` column is present, each
                question may follow up on those with lower IDs in the same conversation.
            examples: Additional trusted examples, mapping each question to its rewrite.
            skip_notes: Whether to skip text that looks like pasted notes, rather than refuse the question.
        """
        all_examples = {**TRUSTED_EXAMPLES, **(examples or {})}
        parsed = materialize(
            parse_requests(
                questions, self._lexicon, all_examples, self._this_year, skip_notes
            )
        )
        requests = materialize(self._worded(self._route(parsed)))
        safe_grains = {}
        is_accepted = F.col("refusal").isNull()
        topics_by_name = {topic.name: topic for topic in self._topics}
        # Safe to collect: at most one row per form, view and set of dimensions.
        for form, name, grain in (
            requests.where(is_accepted)
            .select("form", "view_name", "grain")
            .distinct()
            .collect()
        ):
            if topics_by_name[name].is_safe(self._keys, grain):
                safe_grains.setdefault((form, name), []).append(grain)
            else:
                is_unsafe = (F.col("view_name") == name) & (
                    F.col("grain") == F.lit(grain)
                )
                requests = requests.withColumn(
                    "refusal",
                    F.coalesce("refusal", F.when(is_unsafe, "would_count_twice")),
                )

        query_shapes = (
            requests.where(is_accepted & (F.col("form") == "figure"))
            .select("view_name", "grain", "shape")
            .distinct()
        )
        grains_by_view = {
            name: grains
            for (form, name), grains in safe_grains.items()
            if form == "figure"
        } or {self._portfolio.name: []}
        query_shapes = materialize(query_shapes)
        answer_lookup = materialize(
            union_all(
                topics.build_answer_lookup(topics_by_name[name], query_shapes, grains)
                for name, grains in grains_by_view.items()
            )
        )
        is_listing = is_accepted & (F.col("form") == "listing")
        results = [
            self._present(
                _build_answer_rows(requests.where(~is_listing), answer_lookup)
            )
        ]
        if listing_grains := safe_grains.get(("listing", self._loss_run.name)):
            fields = sorted({name for grain in listing_grains for name in grain})
            results.append(self._listings(requests.where(is_listing), fields))
        return union_all(results)

    def _route(self, requests: DataFrame) -> DataFrame:
        """Route each request to the first view that has its measure and all its dimensions."""
        form, group_by = F.col("form"), F.col("by")

        def is_subset(names: Column, allowed: list[str]) -> Column:
            return F.size(F.array_except(names, F.lit(allowed))) == 0

        def build_candidate_route(topic: topics.Topic) -> Column:
            selected = F.col("selected")
            excluded = F.col("excluded")
            is_supported = F.lit(True)
            measure = lookup_constant(
                "measure", field_aliases(topic.definition, topic.definition.measures)
            )
            if topic is self._loss_run:
                measure = F.when(form == "listing", "incurred_loss").otherwise(measure)
            if topic.strippable:
                # Rewrite a filter on large losses as an exclusion of all other claims.
                large_loss_filters = F.filter(
                    selected, lambda pair: pair.field == LARGE_LOSS
                )
                inverted_filters = F.transform(
                    large_loss_filters,
                    lambda pair: pair.withField(
                        "value", (pair.value != "true").cast("string")
                    ),
                )
                selected = F.array_except(selected, large_loss_filters)
                excluded = F.concat(excluded, inverted_filters)
                # Excluding claims removes no policies, so the view cannot count policies with or without such claims.
                is_supported = (measure != "policy_count") | is_subset(
                    excluded.field, topic.dimensions
                )
            is_supported &= measure.isNotNull() & is_subset(
                F.concat(group_by, selected.field), topic.dimensions
            )
            is_supported &= is_subset(
                excluded.field, [*topic.dimensions, *topic.strippable]
            )
            if topic.name == topics.CALENDAR:
                # Underperformance is assessed on the claims of a group's own policies, not on a calendar basis.
                is_supported &= ~F.col("selection").eqNullSafe("underperforming")
            grain = F.sort_array(
                F.array_distinct(F.concat(group_by, selected.field, excluded.field))
            )
            route = {
                "view_name": F.lit(topic.name),
                "measure": measure,
                "grain": grain,
                "shape": F.struct(
                    group_by, selected.field.alias("fixed"), excluded.alias("excluded")
                ),
                "values": selected.value,
                "path": F.array_join(
                    F.transform(grain, lambda name: lookup_constant(name, topic.paths)),
                    ", ",
                ),
            }
            return F.when(
                is_supported,
                F.struct(*[value.alias(name) for name, value in route.items()]),
            )

        policy_measures = field_aliases(
            self._portfolio.definition, self._portfolio.definition.measures
        )
        fans_out = F.col("measure").isin(*policy_measures) & is_subset(
            group_by, self._loss_run.dimensions
        )
        fans_out &= ~is_subset(group_by, self._portfolio.dimensions)
        unrouted_refusal = F.when(fans_out, "would_count_twice").otherwise(
            "no_governed_view"
        )
        route = F.col("route")
        lookup_key = topics.sheet_key(route.view_name, route["shape"], route["values"])
        routed = requests.withColumn(
            "route", F.coalesce(*map(build_candidate_route, self._topics))
        )
        return routed.withColumns(
            {
                **{
                    name: route[name]
                    for name in ("view_name", "grain", "shape", "path")
                },
                "refusal": F.coalesce(
                    "refusal", F.when(route.isNull(), unrouted_refusal)
                ),
                "measure": F.coalesce(route.measure, "measure"),
                "year": F.coalesce(
                    _get_selected_value("year"), _get_selected_value(topics.YEAR)
                ).try_cast("int"),
                "fixed": F.col("selected.field"),
                "values": F.col("selected.value"),
                "sheet_key": F.when(form != "definition", lookup_key),
            }
        ).drop("route")

    def _worded(self, requests: DataFrame) -> DataFrame:
        """Add human-readable ``dimensions`` and ``filters`` to each routed request."""
        loss_date_views = [
            topic.name for topic in self._topics if "month" in topic.dimensions
        ]
        year_field = F.when(
            F.col("view_name").isin(loss_date_views), "loss_year"
        ).otherwise("underwriting_year")

        def format_filters(column: str, operator: str) -> Column:
            def format_condition(pair: Column) -> Column:
                return F.concat_ws(
                    operator,
                    F.when(pair.field == "year", year_field).otherwise(pair.field),
                    pair.value,
                )

            return F.transform(column, format_condition)

        array_columns = {
            "dimensions": F.col("by"),
            "filters": F.concat(
                format_filters("selected", " = "), format_filters("excluded", " ≠ ")
            ),
        }
        text_columns = {
            name: F.nullif(F.array_join(name, ", "), F.lit(""))
            for name in array_columns
        }
        return requests.withColumns(array_columns).withColumns(text_columns)

    def _listings(self, requests: DataFrame, fields: list[str]) -> DataFrame:
        """Build the output rows for loss run requests.

        A claim can appear in many listings, so each claim and each request is formatted once, before the join.
        """
        claim_lines = materialize(self._claim_lines(fields))
        first_request = F.min(F.struct("question_id", "part")).alias("asker")
        selections = materialize(
            requests.groupBy("sheet_key", "fixed", "values").agg(first_request)
        )
        cells = materialize(claim_lines.select("cell", *fields).distinct())
        matched_cells = materialize(
            list_claims(cells, selections, spread_by="cell").select(
                "cell", "sheet_key", "asker"
            )
        )

        is_first = F.col("asker") == F.struct("question_id", "part")
        status = (
            F.when(is_first, "listed")
            .when(~is_first, "listed_earlier")
            .otherwise("nothing_matches")
        )
        null_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _ANSWER_COLUMN_TYPES.items()
        }
        responses = skew_join(
            requests,
            matched_cells.select("sheet_key", "asker").distinct(),
            "sheet_key",
            spread_by="question_id",
        )
        responses = responses.withColumns(
            {"status": status, "listing_id": F.col("asker.question_id"), **null_columns}
        )
        headers = materialize(
            self._present(responses.where(is_first), "sheet_key").drop(
                "item", "answer", "answer_text"
            )
        )

        matched_lines = skew_join(
            claim_lines.drop(*fields),
            matched_cells.drop("asker"),
            "cell",
            spread_by="item",
            how="inner",
        )
        listing_rows = skew_join(
            matched_lines, headers, "sheet_key", spread_by="item", how="inner"
        ).drop("cell", "sheet_key")
        return union_all(
            [self._present(responses.where(F.col("status") != "listed")), listing_rows]
        )

    def _claim_lines(self, fields: list[str]) -> DataFrame:
        """Format each claim as a listing row. Claims in one ``cell`` share field values, and therefore listings."""
        view = self._loss_run.view(fields)
        claims = view.rows.withColumns(
            {name: F.expr(view.definition.dimensions[name]) for name in fields}
        )
        values = F.array(*[F.col(name).cast("string") for name in fields]).cast(
            "array<string>"
        )
        amounts = [
            F.concat(F.lit(f"{label} "), format_euros(name))
            for label, name in _LISTED_AMOUNTS.items()
        ]
        return claims.select(
            *fields,
            F.to_json(values).alias("cell"),
            F.col("claim_id").alias("item"),
            F.col("incurred_loss").cast("double").alias("answer"),
            F.concat_ws(
                ", ",
                "policy_id",
                "loss_date",
                "cause_of_loss",
                "claim_status",
                *amounts,
            ).alias("answer_text"),
        )

    def _present(self, answers: DataFrame, *extra_columns: str) -> DataFrame:
        measures = {
            column_name(name)
            for topic in self._topics
            for name in topic.definition.measures
        }
        defined_measures = measure_definitions(self._glossary).where(
            F.col("measure").isin(*measures)
        )
        # Broadcast one row per measure. The effects decompose the change in loss ratio, so they use its definition.
        definitions = F.broadcast(
            defined_measures.withColumnRenamed("measure", "defined_as")
        )
        definition_key = F.when(
            F.col("measure").isin(*topics.EFFECTS), "loss_ratio"
        ).otherwise(F.col("measure"))
        is_definition_request = F.col("refusal").isNull() & (
            F.col("form") == "definition"
        )
        status = (
            F.when(is_definition_request & F.col("definition").isNotNull(), "defined")
            .when(is_definition_request, "no_approved_definition")
            .when(
                (F.col("status") == "answered") & F.col("skipped_text").isNotNull(),
                "answered_without_notes",
            )
            .otherwise(F.col("status"))
        )
        enriched = answers.join(
            definitions, definition_key == F.col("defined_as"), "left"
        ).withColumn("status", status)
        return enriched.select(
            "question_id",
            "part",
            "status",
            lookup_constant("status", REFUSAL_REASONS).alias("reason"),
            "view_name",
            "measure",
            "dimensions",
            "filters",
            F.nullif("path", F.lit("")).alias("path"),
            "items",
            "item",
            "year",
            "answer",
            "position",
            "verdict",
            F.when(is_definition_request, F.col("definition"))
            .otherwise(F.col("answer_text"))
            .alias("answer_text"),
            "definition",
            "listing_id",
            "unread_words",
            "skipped_text",
            *extra_columns,
        )


def _get_selected_value(field: str) -> Column:
    return F.map_from_entries("selected")[field]


def rank_within_group(score: Column, *partition_columns: str) -> Column:
    """Rank rows within each group by descending score. Ties share a rank, and a null score gets a null rank."""
    return F.when(
        score.isNotNull(),
        F.rank().over(
            Window.partitionBy(*partition_columns).orderBy(score.desc_nulls_last())
        ),
    )


def _ranking_partition_key() -> Column:
    """Build the partition key for rows compared together. Selected values of the ranked dimension share a partition."""
    is_grouped_by_year = F.arrays_overlap("by", F.lit([topics.YEAR, "loss_year"]))

    def is_in_partition_key(pair: Column) -> Column:
        return ~(
            F.array_contains("by", pair.field)
            | ((pair.field == "year") & is_grouped_by_year)
        )

    conditions = F.to_json(F.filter("selected", is_in_partition_key))
    return F.when(F.col("selection").isin(*RANKINGS), conditions).otherwise(
        F.col("sheet_key")
    )


def _get_target_loss_ratio() -> Column:
    line_index = F.array_position("by", "line_of_business").cast("int") - 1
    return target_ratio(
        TARGET_LOSS_RATIOS,
        F.coalesce(_get_selected_value("line_of_business"), F.get("items", line_index)),
    )


def _select_requested_groups(candidates: DataFrame) -> DataFrame:
    """Return the groups each request selects with their ``answer``, or one row with ``eligible`` false if none match."""
    answer = F.col("answer")
    measure = F.col("measure")
    selection = F.col("selection")
    figures = F.col("figures")
    partition_columns = ["question_id", "part", "measure", "arena"]
    request_window = Window.partitionBy(*partition_columns)
    target = _get_target_loss_ratio()
    incurred, earned = (
        F.sum(figures[name]).over(request_window)
        for name in ("incurred_loss", "earned_premium")
    )
    peer_loss_ratio = round_ratio(F.try_divide(incurred, earned), 4)
    # Round ratios to four decimal places before comparing with targets, so that a few cents cannot flip the result.
    measure_value = F.when(
        selection.isin(*TARGET_TESTS), round_ratio(figures[measure], 4)
    ).otherwise(figures[measure])
    is_eligible = (
        F.when(selection.isNull(), figures.isNotNull())
        .when(selection == "above_target", answer > target)
        .when(selection == "below_target", answer < target)
        .when(
            selection == "underperforming",
            (figures["earned_premium"] > 0)
            & ((answer > target) | (answer > peer_loss_ratio)),
        )
        .otherwise(
            answer.isNotNull() & F.forall("items", lambda value: value.isNotNull())
        )
    )
    # Repartition once so that all the windows below share a single shuffle.
    partitioned = candidates.repartition("question_id").withColumn(
        "arena", _ranking_partition_key()
    )
    scored = partitioned.withColumn("answer", measure_value).withColumn(
        "eligible", is_eligible.eqNullSafe(True)
    )

    is_ascending = selection.isin(
        "lowest",
        F.when(measure.isin(*_HIGHER_IS_BETTER_MEASURES), "worst").otherwise("best"),
    )
    sort_key = F.when(is_ascending, answer).otherwise(-answer)
    sort_order = F.desc("eligible"), sort_key, "items"
    subgroup_key = F.filter(
        "items", lambda _, index: F.array_contains("within", F.get("by", index))
    )
    rank_columns = {
        "place": F.row_number().over(
            Window.partitionBy(*partition_columns, subgroup_key).orderBy(*sort_order)
        ),
        "leads": F.row_number().over(request_window.orderBy(*sort_order)) == 1,
    }
    is_within_limit = (F.col("place") <= F.col("top")) | ~selection.isin(
        *RANKINGS
    ).eqNullSafe(True)
    return (
        scored.withColumns(rank_columns)
        .where(F.col("leads") | (F.col("eligible") & is_within_limit))
        .drop("arena", *rank_columns)
    )


def _build_answer_rows(requests: DataFrame, answer_lookup: DataFrame) -> DataFrame:
    """Build a formatted row for each group a request selects, or one placeholder row if it selects none."""
    answer = F.col("answer")
    measure = F.col("measure")
    selection = F.col("selection")
    subject = F.col("subject")
    exclusion_labels = F.transform(
        "excluded", lambda pair: F.concat(F.lit("not "), pair.value)
    )
    filter_labels = F.concat(
        F.filter("selected", lambda pair: pair.field != "year").value, exclusion_labels
    )
    candidates = skew_join(
        requests.withColumn("subject", filter_labels),
        answer_lookup,
        "sheet_key",
        spread_by="question_id",
    )
    # Requests that return every matching group can skip the group selection windows.
    selects_all = selection.isNull() & F.col("figures").isNotNull()
    passthrough_rows = candidates.where(selects_all).withColumns(
        {"answer": F.col("figures")[measure], "eligible": F.lit(True)}
    )
    score = F.when(
        selection.isin("above_target", "below_target"),
        round_ratio(answer - _get_target_loss_ratio(), 4),
    ).otherwise(answer)
    answer_rows = passthrough_rows.unionByName(
        _select_requested_groups(candidates.where(~selects_all))
    ).withColumn("standing", score)

    # Both windows share a single shuffle and sort.
    position = rank_within_group(
        F.col("standing"), "question_id", "measure", "part", "year", "eligible"
    )
    answer_rows = answer_rows.repartition("question_id").withColumn(
        "position", position
    )
    # When a question covers several values or periods, add them to the label to distinguish its rows.
    measure_window = Window.partitionBy("question_id", "measure")
    has_multiple_subjects = F.min(subject).over(measure_window) != F.max(subject).over(
        measure_window
    )
    label = F.when(
        has_multiple_subjects, F.concat(F.array_except(subject, "items"), "items")
    ).otherwise(F.col("items"))
    answer_rows = answer_rows.withColumn("label", label)
    label = F.col("label")
    needs_profit_verdict = F.col("wants_verdict") & (measure == "combined_ratio")
    profit_verdict = F.when(answer < 1, "profit").when(answer >= 1, "loss")
    answer_columns = {
        "items": F.col("items"),
        "item": F.when(F.size(label) == 1, label[0]).when(
            F.size(label) > 1, F.array_join(label, " / ", "(none)")
        ),
        "answer": answer,
        "position": F.col("position"),
        "answer_text": _format_answer(measure, answer),
        "verdict": F.when(needs_profit_verdict, profit_verdict).otherwise(
            F.col("driver")
        ),
    }
    status = F.coalesce(
        "refusal", F.when(F.col("eligible"), "answered").otherwise("nothing_matches")
    )
    masked_columns = {
        name: F.when(F.col("eligible"), value) for name, value in answer_columns.items()
    }
    return answer_rows.withColumns(
        {**masked_columns, "status": status, "listing_id": F.lit(None).cast("long")}
    )


def _format_answer(measure: Column, answer: Column) -> Column:
    return (
        F.when(
            measure.endswith("_ratio") | measure.isin(*topics.EFFECTS),
            format_percent(answer),
        )
        .when(measure.endswith("_count"), F.format_number(answer, 0))
        .when(
            measure.endswith("_frequency"), F.format_number(round_ratio(answer, 3), 3)
        )
        .otherwise(format_euros(answer))
    )
