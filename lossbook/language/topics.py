"""Metric views used to answer questions, and the lookup tables that requests are joined to.

Instead of running one query per request, each view is aggregated once to the requested grains, using only the joins
those grains need. The join key combines a request's shape (its group-by dimensions, filtered dimensions and
exclusions) with its filter values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.money import ratio_sql
from lossbook.functions.text import normalize_text, quoted
from lossbook.functions.values import sum_columns
from lossbook.language.lexicon import LARGE_LOSS
from lossbook.operators.buckets import split_skewed_rows
from lossbook.operators.frames import union_all
from lossbook.operators.join_paths import KeyGraph
from lossbook.operators.metric_view import MetricView, ViewDefinition, column_name
from lossbook.operators.performance import YEAR, frequency_vs_severity
from lossbook.operators.periods import monthly_amounts
from lossbook.operators.skew import skew_join
from lossbook.operators.views import EARNED, INCURRED

# Losses by loss date over scheduled premium, attributed to the claim's own line or to its policy's terms.
CALENDAR = "calendar"
POLICY_CALENDAR = "policy_calendar"
# The portfolio with full premium but some claims excluded, and the decomposition of its yearly loss ratio change.
STRIPPED = "stripped_portfolio"
MOVEMENT = "portfolio_movement"
EFFECTS = ("frequency_effect", "severity_effect", "premium_effect")

_CLAIM_SUMS = ("claim_count", "incurred_loss")


@dataclass(frozen=True)
class Topic:
    """A metric view and all the dimensions available to it.

    Attributes:
        view: Builds the view with the columns required by the given dimensions.
        origins: The starting table of the join path for each dimension that is a reachable column.
        paths: Human-readable descriptions of those join paths.
        strippable: Additional dimensions that can be used to exclude claims, but not for grouping.
    """

    definition: ViewDefinition
    view: Callable[[Sequence[str]], MetricView]
    origins: Mapping[str, str]
    paths: Mapping[str, str]
    strippable: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.definition.name

    @property
    def dimensions(self) -> list[str]:
        return list(self.definition.dimensions)

    def is_safe(self, key_graph: KeyGraph, dimensions: Sequence[str]) -> bool:
        """Check whether the given dimensions can be joined without fan-out."""
        join_paths = [
            key_graph.paths(self.origins[name])[name]
            for name in dimensions
            if name in self.origins
        ]
        return not any(map(key_graph.repeats_rows, join_paths))


def _period_expressions(date_column: str) -> dict[str, str]:
    return {
        "year": f"year({date_column})",
        "quarter": f"trunc({date_column}, 'quarter')",
        "month": f"trunc({date_column}, 'month')",
    }


def _column_expressions(names: Sequence[str]) -> dict[str, str]:
    return {name: quoted(name) for name in names}


def _aggregate_claims_with_terms(
    claims: DataFrame,
    group_by: Sequence,
    amount_columns: Sequence[str],
    policy_terms: DataFrame,
) -> DataFrame:
    """Sum claims by policy and the ``group_by`` columns, then join ``policy_terms``. Orphan claims are dropped."""
    aggregated = (
        part.groupBy("policy_id", *group_by).agg(*sum_columns(*amount_columns))
        for part in split_skewed_rows(claims)
    )
    return union_all(part.join(policy_terms, "policy_id") for part in aggregated)


def build_topics(
    portfolio: MetricView,
    loss_run: MetricView,
    key_graph: KeyGraph,
    valuation_date: date,
) -> list[Topic]:
    """Build the topics in order of preference.

    An unqualified year means the loss year in topics with a month dimension, and the underwriting year in the others.
    """

    def create_topic(
        definition: ViewDefinition,
        view_builder: Callable,
        origins: Mapping,
        exclusion_dimensions: Sequence[str] = (),
    ) -> Topic:
        reachable_origins = {
            name: base_table
            for name, base_table in origins.items()
            if name in key_graph.paths(base_table)
        }
        paths = {
            name: key_graph.describe(base_table, name)
            for name, base_table in reachable_origins.items()
        }
        return Topic(
            definition, view_builder, reachable_origins, paths, exclusion_dimensions
        )

    def build_enriched_topic(
        view: MetricView, base_table: str, periods: Mapping[str, str]
    ) -> Topic:
        base_dimensions = {
            column_name(name): expression
            for name, expression in view.definition.dimensions.items()
        }
        definition = replace(
            view.definition,
            dimensions=_column_expressions([*key_graph.categories(base_table), YEAR])
            | base_dimensions
            | periods,
        )

        def build_view(names: Sequence[str]) -> MetricView:
            attributes = [
                name for name in names if name not in base_dimensions | periods
            ]
            return MetricView(
                definition, key_graph.reach(view.rows, base_table, attributes)
            )

        return create_topic(
            definition, build_view, dict.fromkeys(definition.dimensions, base_table)
        )

    policies = build_enriched_topic(portfolio, "policies", {"year": YEAR})
    claims = build_enriched_topic(loss_run, "claims", _period_expressions("loss_date"))
    claim_dimensions = [
        name
        for name in [*key_graph.categories("claims"), LARGE_LOSS]
        if name not in policies.dimensions
    ]

    def build_calendar_topic(name: str, dimensions: Sequence[str]) -> Topic:
        amounts = {
            "earned_premium": f"ifnull({EARNED}, 0)",
            "incurred_loss": f"ifnull({INCURRED}, 0)",
        }
        measures = {
            **amounts,
            "loss_ratio": ratio_sql(amounts["incurred_loss"], EARNED),
        }
        dimension_exprs = _column_expressions(dimensions) | _period_expressions("month")
        definition = ViewDefinition(
            name, name, dimension_exprs, measures, additive=tuple(amounts)
        )

        def build_view(names: Sequence[str]) -> MetricView:
            group_by = [dimension for dimension in names if dimension in dimensions]
            policy_rows = policies.view(group_by).rows
            claim_rows = claims.view(group_by if name == CALENDAR else []).rows
            if name == POLICY_CALENDAR:
                month = F.trunc("loss_date", "month").alias("loss_date")
                policy_terms = policy_rows.select("policy_id", *group_by)
                claim_rows = _aggregate_claims_with_terms(
                    claim_rows,
                    [month, "large_loss_flag"],
                    ["incurred_loss"],
                    policy_terms,
                )
            return MetricView(
                definition,
                monthly_amounts(policy_rows, claim_rows, group_by, valuation_date),
            )

        return create_topic(
            definition,
            build_view,
            dict.fromkeys(dimensions, "claims" if name == CALENDAR else "policies"),
        )

    def build_stripped_view(names: Sequence[str]) -> MetricView:
        """Union premium and claims as separate rows, so that claim-level exclusions do not remove premium."""
        policy_columns = [name for name in names if name not in claim_dimensions]
        claim_columns = [name for name in names if name in claim_dimensions]
        policy_view = policies.view(policy_columns)
        claim_view = claims.view(claim_columns)
        dimension_exprs = [
            F.expr(policy_view.definition.dimensions[name]).alias(name)
            for name in policy_columns
        ]
        premium = policy_view.rows.select(
            "policy_id",
            *dimension_exprs,
            *set(policy_view.definition.additive) - set(_CLAIM_SUMS),
        )
        flagged_claims = claim_view.rows.withColumn(
            LARGE_LOSS, F.col("large_loss_flag").eqNullSafe(True)
        )
        claim_totals = _aggregate_claims_with_terms(
            flagged_claims,
            claim_columns,
            _CLAIM_SUMS,
            premium.select("policy_id", *policy_columns),
        )
        rows = union_all(
            [premium.withColumns(dict.fromkeys(_CLAIM_SUMS, F.lit(0))), claim_totals]
        )
        return MetricView(
            replace(policy_view.definition, dimensions=_column_expressions(names)), rows
        )

    all_origins = {**policies.origins, **dict.fromkeys(claim_dimensions, "claims")}
    return [
        policies,
        claims,
        build_calendar_topic(CALENDAR, ["line_of_business", "region"]),
        build_calendar_topic(
            POLICY_CALENDAR, [name for name in policies.dimensions if name != "year"]
        ),
        create_topic(
            replace(policies.definition, name=STRIPPED),
            build_stripped_view,
            all_origins,
            claim_dimensions,
        ),
        create_topic(
            replace(
                policies.definition,
                name=MOVEMENT,
                measures=_column_expressions(EFFECTS),
            ),
            policies.view,
            policies.origins,
        ),
    ]


def get_category_values(key_graph: KeyGraph) -> DataFrame:
    """Return the ``field`` and most frequent spelling of each ``value`` in the reachable categorical columns."""
    category_columns = {
        (table, name)
        for base_table in ("policies", "claims")
        for name, table in key_graph.categories(base_table).items()
    }

    def unpivot_categories(table: str) -> DataFrame:
        columns = [
            quoted(name)
            for source_table, name in category_columns
            if source_table == table
        ]
        combinations = (
            key_graph.read(table).groupBy(*columns).agg(F.count("*").alias("_rows"))
        )
        return combinations.unpivot("_rows", columns, "field", "value")

    unpivoted = union_all(
        map(unpivot_categories, sorted({table for table, _ in category_columns}))
    )
    value_counts = (
        unpivoted.dropna(subset="value")
        .groupBy("field", "value")
        .agg(F.sum("_rows").alias("count"))
    )
    return value_counts.groupBy("field", normalize_text("value")).agg(
        F.max_by("value", F.struct("count", "value")).alias("value")
    )


def sheet_key(view_name: Column, shape: Column, filter_values: Column) -> Column:
    """Build the join key that matches a request to its rows in the answer lookup."""
    return F.to_json(
        F.struct(
            view_name.alias("view"), shape.alias("shape"), filter_values.alias("values")
        )
    )


def build_answer_lookup(
    topic: Topic, shapes: DataFrame, grains: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per group and matching ``sheet_key``, with its ``items``, ``figures`` and any ``driver``.

    Args:
        shapes: Each ``shape`` requested from a view, with its ``grain`` (all the dimensions it uses).
        grains: The distinct grains of this topic.
    """
    # Spark needs a column to group by, even if only the grand total is requested.
    grains = grains if any(grains) else [*grains, ["year"]]
    dimensions = sorted({name for grain in grains for name in grain})
    view = topic.view(dimensions)
    shape = F.col("shape")
    additive = view.definition.additive
    sum_definition = replace(
        view.definition,
        measures={name: f"sum({name})" for name in additive},
        synonyms={},
    )
    cells = (
        MetricView(sum_definition, view.rows)
        .slices(additive, grains)
        .select(
            F.lit([" ".join(grain) for grain in grains])[F.col("grouping")].alias(
                "grain"
            ),
            F.map_from_arrays(
                F.lit(dimensions),
                F.array(*[F.col(name).cast("string") for name in dimensions]),
            ).alias("coordinates"),
            F.xxhash64(*dimensions).alias("cell"),
            *additive,
        )
    )
    topic_shapes = shapes.where(F.col("view_name") == topic.name).select(
        F.array_join("grain", " ").alias("grain"), "shape"
    )
    is_excluded = F.exists(
        shape.excluded,
        lambda pair: F.col("coordinates")[pair.field].eqNullSafe(pair.value),
    )
    filtered_cells = skew_join(
        cells, topic_shapes, "grain", spread_by="cell", how="inner"
    ).where(~is_excluded)

    key_dimensions = F.concat(shape.by, shape.fixed)
    keyed_cells = filtered_cells.withColumn(
        "point", F.transform(key_dimensions, lambda name: F.col("coordinates")[name])
    )
    if topic.name == MOVEMENT:
        measures, groups = EFFECTS, _compute_year_over_year_effects(
            view.definition, keyed_cells, key_dimensions
        )
    else:
        measures = [column_name(name) for name in view.definition.measures]
        regrouped = MetricView(
            replace(
                view.definition, dimensions=_column_expressions(["shape", "point"])
            ),
            keyed_cells,
        )
        groups = regrouped.query(measures, ["shape", "point"]).withColumn(
            "driver", F.lit(None).cast("string")
        )
    filter_values = F.slice("point", F.size(shape.by) + 1, F.size(shape.fixed))
    measure_map = F.map_from_arrays(
        F.lit(list(measures)),
        F.array(*[F.col(name).cast("double") for name in measures]),
    )
    return groups.select(
        sheet_key(F.lit(topic.name), shape, filter_values).alias("sheet_key"),
        F.slice("point", 1, F.size(shape.by)).alias("items"),
        measure_map.alias("figures"),
        "driver",
    )


def _compute_year_over_year_effects(
    portfolio: ViewDefinition, cells: DataFrame, key_dimensions: Column
) -> DataFrame:
    """Compute the year-over-year frequency, severity and premium effects for each ``shape`` and ``point``."""

    def replace_year(year: Column) -> Column:
        return F.zip_with(
            key_dimensions,
            "point",
            lambda name, value: F.when(name.isin("year", YEAR), year).otherwise(value),
        )

    year = F.coalesce(*[F.col("coordinates")[name] for name in ("year", YEAR)]).cast(
        "int"
    )
    rekeyed_cells = cells.withColumns({YEAR: year, "point": replace_year(F.lit(None))})
    view = MetricView(
        replace(portfolio, dimensions=_column_expressions(["shape", "point", YEAR])),
        rekeyed_cells,
    )
    return frequency_vs_severity(view, ["shape", "point"]).withColumn(
        "point", replace_year(F.col(YEAR).cast("string"))
    )
