"""Metric views: measures defined once and evaluated at any query grain.

A definition is plain data: a source, and named SQL expressions for dimensions and measures. A query
is an ordinary ``where``, ``groupBy`` and ``agg`` over the source, so ratios are always ratios of sums
at the requested grain, and Spark prunes whatever the query does not use.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.values import sum_columns

Filter = Mapping[str, object] | Column | str


class FieldNameError(ValueError):
    """Raised when a dimension or measure name is unknown or ambiguous."""


def column_name(name: str) -> str:
    """Convert a field name to its output column name, e.g. ``Line of Business`` to ``line_of_business``."""
    return "_".join(re.findall(r"[^\W_]+", name.lower()))


def find_referenced_fields(condition: str, names: Collection[str]) -> list[str]:
    """Return the fields a predicate may reference. Matching is textual, so false positives are possible."""
    return [
        name
        for name in names
        if f"_{column_name(name)}_" in f"_{column_name(condition)}_"
    ]


def _require_unique_names(names: Sequence[str], context: str) -> None:
    columns = [column_name(name) for name in names]
    duplicates = [
        name
        for name, column in zip(names, columns, strict=True)
        if columns.count(column) > 1
    ]
    if duplicates:
        raise FieldNameError(f"Ambiguous names in {context}: {', '.join(duplicates)}")


@dataclass(frozen=True)
class ViewDefinition:
    """Declarative definition of a metric view.

    Attributes:
        source: A table name or SQL query. A query may reference its tables as ``{placeholders}``.
        dimensions: Row-level SQL expressions, keyed by name.
        measures: Aggregate SQL expressions, keyed by name.
        synonyms: Mapping from alternative names to field names.
        additive: Source columns that can be pre-aggregated without changing any measure. Set only
            if every measure depends solely on the sums of these columns.
    """

    name: str
    source: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]
    comment: str = ""
    synonyms: Mapping[str, str] = field(default_factory=dict)
    additive: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _require_unique_names([*self.dimensions, *self.measures], self.name)

    @classmethod
    def from_dict(cls, spec: Mapping, name: str | None = None) -> "ViewDefinition":
        """Build a definition from parsed JSON or YAML.

        Dimensions and measures are mappings, or lists of entries with a ``name`` and an ``expr``.
        """
        name = name or spec["name"]

        def parse_fields(
            entries: Mapping[str, str] | Sequence[Mapping[str, str]],
        ) -> dict[str, str]:
            if isinstance(entries, Mapping):
                return dict(entries)
            _require_unique_names([entry["name"] for entry in entries], name)
            return {entry["name"]: entry["expr"] for entry in entries}

        return cls(
            name=name,
            source=spec["source"],
            dimensions=parse_fields(spec.get("dimensions", {})),
            measures=parse_fields(spec["measures"]),
            comment=spec.get("comment", ""),
            synonyms=dict(spec.get("synonyms", {})),
            additive=tuple(spec.get("additive", ())),
        )

    def to_dict(self) -> dict:
        """Serialize the definition to the format accepted by :meth:`from_dict`."""
        return asdict(self)

    def bind(self, spark: SparkSession, **tables: DataFrame) -> "MetricView":
        """Bind the definition to data. ``tables`` supplies DataFrames for the source name or placeholders."""
        if not self._source_is_query():
            name = self.source.strip()
            return MetricView(
                self, tables[name] if name in tables else spark.table(name)
            )
        return MetricView(self, spark.sql(self.source, **tables))

    def source_query(self, **tables: str) -> str:
        """Return the source as SQL. ``tables`` supplies catalog names for the source name or placeholders."""
        if not self._source_is_query():
            name = self.source.strip()
            return f"SELECT * FROM {tables.get(name, name)}"
        return self.source.format(**tables) if tables else self.source

    def dimension(self, name: str) -> str:
        """Resolve a name or synonym to its declared dimension name."""
        return self._resolve(name, self.dimensions, "dimension")

    def measure(self, name: str) -> str:
        """Resolve a name or synonym to its declared measure name."""
        return self._resolve(name, self.measures, "measure")

    def has_measure(self, name: str) -> bool:
        """Return whether a name or synonym matches any measure."""
        normalized = column_name(name)
        candidates = [
            name,
            *[
                target
                for synonym, target in self.synonyms.items()
                if column_name(synonym) == normalized
            ],
        ]
        return not set(map(column_name, self.measures)).isdisjoint(
            map(column_name, candidates)
        )

    def _source_is_query(self) -> bool:
        return not re.fullmatch(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`))*", self.source.strip())

    def _resolve(self, name: str, fields: Collection[str], kind: str) -> str:
        declared = {column_name(field_name): field_name for field_name in fields}
        normalized = column_name(name)
        if normalized in declared:
            return declared[normalized]
        candidates = {
            column_name(target)
            for synonym, target in self.synonyms.items()
            if column_name(synonym) == normalized
        }
        matches = sorted(
            declared[candidate] for candidate in candidates if candidate in declared
        )
        if len(matches) > 1:
            raise FieldNameError(
                f"{name!r} is ambiguous in {self.name}: it may mean {' or '.join(matches)}"
            )
        if not matches:
            raise FieldNameError(
                f"{self.name} has no {kind} {name!r}; it has {', '.join(fields)}"
            )
        return matches[0]


@dataclass(frozen=True)
class MetricView:
    """A view definition bound to its source DataFrame.

    Fields may be referenced in any case, with spaces or underscores, or by a synonym. Output columns use
    :func:`column_name` and are renamed last, so a field may share its name with a source column.
    """

    definition: ViewDefinition
    rows: DataFrame

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Filter | None = None,
    ) -> DataFrame:
        """Evaluate measures grouped by the given dimensions. With no dimensions, return exactly one row."""
        view = self if where is None else self.where(where)
        dimension_exprs = self._dimensions(by)
        measure_exprs = self._measures(measures)
        keyed_df, keys = view._with_keys(dimension_exprs)
        return (
            keyed_df.groupBy(*keys)
            .agg(*measure_exprs.values())
            .toDF(*dimension_exprs, *measure_exprs)
        )

    def slices(
        self, measures: Sequence[str], groupings: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Evaluate measures at several grains in one pass using grouping sets.

        The ``grouping`` column holds the index of each row's grain in ``groupings``. It distinguishes
        nulls in rolled-up dimensions from nulls in the data.
        """
        grains = [list(self._dimensions(names)) for names in groupings]
        names = list(dict.fromkeys(name for grain in grains for name in grain))
        view = self.presummed(names) if self.definition.additive else self
        measure_exprs = self._measures(measures)
        keyed_df, keys = view._with_keys(view._dimensions(names))
        key_by_name = dict(zip(names, keys, strict=True))

        # Spark's grouping_id sets one bit per omitted column, with the last column as the least significant bit.
        grouping_ids = [
            sum(
                1 << bit
                for bit, name in enumerate(reversed(names))
                if name not in grain
            )
            for grain in grains
        ]
        grouping_index = (
            F.array_position(F.lit(grouping_ids), F.grouping_id()).cast("int") - 1
        )
        grouped = keyed_df.groupingSets(
            [[key_by_name[name] for name in grain] for grain in grains], *keys
        )
        return grouped.agg(grouping_index, *measure_exprs.values()).toDF(
            *names, "grouping", *measure_exprs
        )

    def where(self, condition: Filter) -> "MetricView":
        """Filter source rows by their dimension values before aggregation.

        The condition is a mapping from dimensions to a value or a list of values, or a predicate on
        dimension names, such as ``"`Underwriting Year` >= 2024"``.
        """
        if isinstance(condition, Mapping):
            df = self.rows
            for column, value in zip(
                self._dimensions(condition).values(), condition.values(), strict=True
            ):
                allowed_values = (
                    list(value) if isinstance(value, list | tuple | set) else [value]
                )
                df = df.where(
                    column.isin(allowed_values)
                    | (column.isNull() & F.lit(None in allowed_values))
                )
            return replace(self, rows=df)

        declared = self.definition.dimensions
        expr_by_alias = {
            alias: expr
            for name, expr in declared.items()
            for alias in (name.lower(), column_name(name))
        }
        dimension_cols = [
            F.expr(expression).alias(name) for name, expression in expr_by_alias.items()
        ]
        # Expose only dimensions to the predicate: the source columns are nested in a struct, and the
        # DataFrame alias stops Spark from resolving unknown names against them.
        nested_df = self.rows.select(
            F.struct("*").alias("_row"), *dimension_cols
        ).alias(self.definition.name)
        return replace(self, rows=nested_df.where(condition).select("_row.*"))

    def presummed(self, by: Sequence[str]) -> "MetricView":
        """Pre-aggregate the view by the given dimensions, for queries at that grain or coarser."""
        if not self.definition.additive:
            raise ValueError(f"{self.definition.name} declares no additive columns")
        keyed_df, keys = self._with_keys(self._dimensions(by))
        dimensions = dict(zip(map(self.definition.dimension, by), keys, strict=True))
        aggregated_df = keyed_df.groupBy(*keys).agg(
            *sum_columns(*self.definition.additive)
        )
        return MetricView(
            replace(self.definition, dimensions=dimensions), aggregated_df
        )

    def extend(
        self,
        dimensions: Mapping[str, str] | None = None,
        measures: Mapping[str, str] | None = None,
        synonyms: Mapping[str, str] | None = None,
    ) -> "MetricView":
        """Return a view with additional ad hoc fields or synonyms. Governed fields cannot be redefined."""
        base = self.definition
        dimensions = dimensions or {}
        measures = measures or {}
        _require_unique_names(
            [*base.dimensions, *base.measures, *dimensions, *measures], base.name
        )
        extended = replace(
            base,
            dimensions={**base.dimensions, **dimensions},
            measures={**base.measures, **measures},
            synonyms={**base.synonyms, **(synonyms or {})},
            additive=() if measures else base.additive,
        )
        return replace(self, definition=extended)

    def _dimensions(self, names: Collection[str]) -> dict[str, Column]:
        return self._expressions(
            [self.definition.dimension(name) for name in names],
            self.definition.dimensions,
        )

    def _measures(self, names: Collection[str]) -> dict[str, Column]:
        return self._expressions(
            [self.definition.measure(name) for name in names], self.definition.measures
        )

    @staticmethod
    def _expressions(
        names: Sequence[str], declared: Mapping[str, str]
    ) -> dict[str, Column]:
        _require_unique_names(names, "the request")
        return {column_name(name): F.expr(declared[name]) for name in names}

    def _with_keys(
        self, dimension_exprs: Mapping[str, Column]
    ) -> tuple[DataFrame, list[str]]:
        keys = {
            f"_by_{name}": expression for name, expression in dimension_exprs.items()
        }
        return self.rows.withColumns(keys), list(keys)
