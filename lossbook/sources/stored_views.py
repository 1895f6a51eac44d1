"""Register and load metric views as session-scoped temporary views or persistent catalog views.

In both cases, the view is a regular SQL view over the source rows, with the metric definition stored as metadata.
"""

import json
from dataclasses import replace

from pyspark.sql import SparkSession

from lossbook.operators.metric_view import MetricView, ViewDefinition
from lossbook.sources.catalog import Namespace

DEFINITION_KEY = "metric_view"


def register_temp_view(view: MetricView) -> None:
    """Create or replace a metric view for this session."""
    # Temporary views have no properties, so store the definition in the first column's metadata.
    metadata = {DEFINITION_KEY: json.dumps(view.definition.to_dict())}
    view.rows.withMetadata(view.rows.columns[0], metadata).createOrReplaceTempView(
        view.definition.name
    )


def load_temp_view(spark: SparkSession, name: str) -> MetricView:
    """Load a metric view created by :func:`register_temp_view`."""
    df = spark.table(name)
    return MetricView(_parse_definition(df.schema[0].metadata, name), df)


def save_view(namespace: Namespace, definition: ViewDefinition, **tables: str) -> None:
    """Create or replace a metric view in the catalog, preserving its tags and certification.

    ``tables`` maps each placeholder in the source query to a table in the schema.
    """
    query = definition.source_query(
        **{key: namespace.qualified(name) for key, name in tables.items()}
    )
    definition_json = json.dumps(replace(definition, source=query).to_dict())
    namespace.write_view(
        query, definition.name, definition.comment, {DEFINITION_KEY: definition_json}
    )


def load_view(namespace: Namespace, name: str) -> MetricView:
    """Load a metric view created by :func:`save_view`."""
    return MetricView(
        _parse_definition(namespace.properties(name), name), namespace.read_table(name)
    )


def _parse_definition(properties: dict[str, str], name: str) -> ViewDefinition:
    if DEFINITION_KEY not in properties:
        raise LookupError(f"{name} is not a metric view")
    return ViewDefinition.from_dict(json.loads(properties[DEFINITION_KEY]))
