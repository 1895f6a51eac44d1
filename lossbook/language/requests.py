"""Answer a log of metric requests in a single batch.

Instead of running one query per request, the view is evaluated once at every grain to build a lookup
table. Requests are joined to it on a key that encodes, for each dimension, whether it is aggregated
over, grouped by or filtered to one value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import normalize_text
from lossbook.language.vocabulary import SLOTS, join_vocabulary_entry
from lossbook.operators.metric_view import MetricView
from lossbook.operators.performance import all_groupings
from lossbook.operators.skew import skew_join

# Portfolio view measures and dimensions that the request form supports.
FORM_MEASURES = ("loss_ratio", "incurred_loss", "earned_premium")
FORM_DIMENSIONS = ("region", "line_of_business")

_SUMMED, _BROKEN_DOWN, _FIXED_TO = "", "*", "="


def sheet_key(
    view: MetricView,
    dimensions: Sequence[str],
    fixed_value: Callable[[str], Column],
    broken_down: Callable[[str], Column],
) -> Column:
    """Build the join key that matches a request to its rows in :func:`build_answer_lookup`."""

    def encode_dimension(name: str) -> Column:
        grouping_marker = F.when(broken_down(name), _BROKEN_DOWN).otherwise(_SUMMED)
        return F.coalesce(
            F.concat(F.lit(_FIXED_TO), fixed_value(name)), grouping_marker
        )

    return F.to_json(
        F.array(F.lit(view.definition.name), *map(encode_dimension, dimensions))
    )


def build_answer_lookup(
    view: MetricView, measures: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate the view at every grain, returning one row per group and matching ``sheet_key``.

    ``coordinates`` maps dimensions to the group's values, and ``figures`` maps measures to their values.
    """
    groupings = all_groupings(dimensions)
    cube = view.slices(measures, groupings).withColumns(
        {name: F.col(name).cast("string") for name in dimensions}
    )
    for name in dimensions:
        filter_values = F.when(F.col(name).isNull(), F.array(name)).otherwise(
            F.array(name, F.lit(None))
        )
        cube = cube.withColumn(f"fixed_{name}", F.explode(filter_values))
    join_key = sheet_key(
        view,
        dimensions,
        fixed_value=lambda name: F.col(f"fixed_{name}"),
        broken_down=lambda name: F.col("grouping").isin(
            [i for i, grain in enumerate(groupings) if name in grain]
        ),
    )
    measure_values = F.array(*[F.col(name).cast("double") for name in measures])
    return cube.select(
        join_key.alias("sheet_key"),
        F.map_from_arrays(F.lit(list(dimensions)), F.array(*dimensions)).alias(
            "coordinates"
        ),
        F.map_from_arrays(F.lit(list(measures)), measure_values).alias("figures"),
    )


def parse_forms(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Resolve each question's form fields. ``reason`` says why it cannot be answered, and is null if it can."""
    forms = questions.select("question_id", *[f"{slot}_phrase" for slot in SLOTS])
    reasons = [F.when(normalize_text("measure_phrase").isNull(), "no_measure")]
    for slot in SLOTS:
        forms = join_vocabulary_entry(
            forms, f"{slot}_phrase", vocabulary, slot, "question_id"
        )
        field = F.col(slot).field_name
        allowed_fields = FORM_MEASURES if slot == "measure" else FORM_DIMENSIONS
        reason = F.when(field.isNull(), f"unknown_{slot}").when(
            ~field.isin(*allowed_fields), f"unsupported_{slot}"
        )
        reasons.append(F.when(normalize_text(f"{slot}_phrase").isNotNull(), reason))
    reasons.append(
        F.when(
            F.col("filter").isNotNull() & F.col("filter.field_value").isNull(),
            "filter_names_no_value",
        )
    )
    return forms.withColumn("reason", F.coalesce(*reasons))


def answer_forms(forms: DataFrame, portfolio: MetricView) -> DataFrame:
    """Return one ``answer`` row per question and ``item``, or one row with a ``reason`` if there is no answer."""
    dimension = F.col("dimension.field_name")
    join_key = sheet_key(
        portfolio,
        FORM_DIMENSIONS,
        fixed_value=lambda name: F.when(
            F.col("filter.field_name") == name, F.col("filter.field_value")
        ),
        broken_down=lambda name: dimension == name,
    )
    keyed_forms = forms.withColumn(
        "sheet_key", F.when(F.col("reason").isNull(), join_key)
    )
    joined = skew_join(
        keyed_forms,
        build_answer_lookup(portfolio, FORM_MEASURES, FORM_DIMENSIONS),
        "sheet_key",
        spread_by="question_id",
    )
    return joined.select(
        "question_id",
        F.col("coordinates")[dimension].alias("item"),
        F.col("measure.field_name").alias("measure"),
        F.col("figures")[F.col("measure.field_name")].alias("answer"),
        F.coalesce("reason", F.when(F.col("figures").isNull(), "no_policies")).alias(
            "reason"
        ),
    )
