"""Incremental maintenance of materialized aggregates using signed deltas, without rescanning the source.

A view whose measures use only sums can be stored as one aggregate row (cell) per combination of dimensions. An
update retracts the old source row and adds the new one, which also handles a change of group. Each cell tracks
its row count and non-null counts, so that empty groups are dropped and a sum over only nulls reverts to null.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.values import sum_columns
from lossbook.operators.frames import union_all
from lossbook.operators.metric_view import MetricView, ViewDefinition, column_name

_ROW_COUNT_COLUMN = "source_rows"


def apply_cell_changes(
    definition: ViewDefinition,
    added: DataFrame,
    retracted: DataFrame | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Apply added and retracted source rows to a view's aggregates, starting from empty if ``cells`` is omitted."""
    if not definition.additive:
        raise ValueError(
            f"{definition.name} declares no additive columns, so its rows cannot be retracted"
        )
    group_keys = {
        column_name(name): F.expr(expression)
        for name, expression in definition.dimensions.items()
    }

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *[column.alias(name) for name, column in group_keys.items()],
            F.lit(sign).alias(_ROW_COUNT_COLUMN),
            *[
                (F.col(name) if sign > 0 else -F.col(name)).alias(name)
                for name in definition.additive
            ],
            *[
                F.when(F.col(name).isNull(), 0).otherwise(sign).alias(f"{name}_known")
                for name in definition.additive
            ],
        )

    inputs = [
        to_deltas(added, 1),
        None if retracted is None else to_deltas(retracted, -1),
        cells,
    ]
    unioned_df = union_all(df for df in inputs if df is not None)
    totals = (
        unioned_df.groupBy(*group_keys)
        .agg(*sum_columns(*unioned_df.columns[len(group_keys) :]))
        .where(F.col(_ROW_COUNT_COLUMN) != 0)
    )
    return totals.withColumns(
        {
            name: F.when(F.col(f"{name}_known") > 0, F.col(name))
            for name in definition.additive
        }
    )


def view_from_cells(definition: ViewDefinition, cells: DataFrame) -> MetricView:
    """Build a view over pre-aggregated cells. Queries on their dimensions return the same results as on the source."""
    dimensions = {
        name: column_name(name)
        for name in definition.dimensions
        if column_name(name) in cells.columns
    }
    return MetricView(replace(definition, dimensions=dimensions), cells)
