"""Resolve join paths along foreign keys without fan-out.

A path follows only many-to-one joins, from child to parent. A one-to-many join would duplicate a policy for each of
its claims, and a parent with duplicate keys would also fan out. Both are rejected, as is an ambiguous column with
several shortest paths. Unmatched rows are kept, with nulls.

Measures are rolled up from child to parent. Amounts are summed per parent at each hop to avoid double counting.
"""

import functools
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import quoted
from lossbook.operators.buckets import join_parent, join_totals
from lossbook.operators.metric_view import (
    FieldNameError,
    MetricView,
    column_name,
    find_referenced_fields,
)
from lossbook.operators.quality import repeated_keys

# String columns with these suffixes are identifiers or free text, not categorical dimensions.
_NON_CATEGORICAL_SUFFIXES = ("_id", "_name", "_note")


class JoinPathError(FieldNameError):
    """Raised when a join path is missing, is ambiguous or would change the row count."""


class ForeignKey(NamedTuple):
    """A foreign key."""

    child: str
    column: str
    parent: str
    parent_column: str


Path = tuple[ForeignKey, ...]


class KeyGraph:
    """A graph of tables connected by foreign keys.

    Args:
        read: Loads a table by name.
        unique_keys: The (table, column) pairs known to be unique. Other keys are checked on first use.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        foreign_keys: Iterable[ForeignKey],
        unique_keys: Collection[tuple[str, str]] = (),
    ) -> None:
        self.read = functools.cache(read)
        self._links = list(foreign_keys)
        self._unique, self._shortest = dict.fromkeys(
            unique_keys, True
        ), functools.cache(self._search)

    def paths(self, start: str) -> dict[str, Path]:
        """Map each column with a unique shortest join path to that path. Columns of ``start`` have an empty path."""
        return {
            column: candidates[0]
            for column, candidates in self._shortest(start).items()
            if len(candidates) == 1
        }

    def categories(self, start: str) -> dict[str, str]:
        """Map each reachable categorical string column to its source table."""
        source_tables = {
            column: path[-1].parent if path else start
            for column, path in self.paths(start).items()
        }
        string_cols = {
            column: table
            for column, table in source_tables.items()
            if (column, "string") in self.read(table).dtypes
        }
        return {
            column: table
            for column, table in string_cols.items()
            if not column.endswith(_NON_CATEGORICAL_SUFFIXES)
        }

    def describe(self, start: str, column: str) -> str:
        """Format a column's join path, such as ``claims -> policies.broker``."""
        return (
            " -> ".join([start, *[fk.parent for fk in self.paths(start)[column]]])
            + f".{column}"
        )

    def repeats_rows(self, path: Path) -> bool:
        """Return whether any parent table on the path has duplicate join keys."""
        for _, _, parent, column in path:
            if (parent, column) not in self._unique:
                self._unique[parent, column] = repeated_keys(
                    self.read(parent), [column]
                ).isEmpty()
        return not all(self._unique[fk.parent, fk.parent_column] for fk in path)

    def safe_path(self, start: str, column: str) -> Path:
        """Return the validated join path to a column.

        Raises:
            JoinPathError: If there is no unique path that preserves the row count. The message gives the reason.
        """
        candidates = self._shortest(start).get(column, [])
        if len(candidates) > 1:
            raise JoinPathError(f"Several foreign keys lead from {start} to {column}")
        if candidates and self.repeats_rows(candidates[0]):
            raise JoinPathError(
                f"A key repeats along {self.describe(start, column)}, so rows would count twice"
            )
        if candidates:
            return candidates[0]
        for child in {fk.child for fk in self._links}:
            child_paths = self._shortest(child)
            if column in child_paths and any(
                fk.parent == start for paths in child_paths.values() for fk in paths[0]
            ):
                raise JoinPathError(
                    f"{column} belongs to {child}, so a row of {start} could count several times"
                )
        raise JoinPathError(f"No foreign key leads from {start} to a column {column}")

    def reach(self, df: DataFrame, start: str, columns: Iterable[str]) -> DataFrame:
        """Join any missing ``columns`` onto a DataFrame at the grain of ``start``. Each parent is joined once."""
        columns_by_fk: dict[ForeignKey, list[str]] = {}
        for column in (column for column in columns if column not in df.columns):
            columns_by_fk.setdefault(self.safe_path(start, column)[0], []).append(
                column
            )
        for fk, parent_cols in columns_by_fk.items():
            parent_df = self.reach(self.read(fk.parent), fk.parent, parent_cols)
            lookup_df = parent_df.select(
                F.col(quoted(fk.parent_column)).alias(fk.column),
                *map(quoted, parent_cols),
            )
            df = join_parent(
                df,
                lookup_df,
                fk.column,
                spread_by=df.columns[0],
                probe=self.read(start),
            )
        return df

    def extend(
        self,
        view: MetricView,
        start: str,
        dimensions: Sequence[str],
        condition: str | None = None,
    ) -> MetricView:
        """Add any missing ``dimensions`` to a view at the grain of ``start`` by following their join paths.

        Also adds categorical columns referenced in ``condition``. Returns the view unchanged if none are missing.
        """
        requested = [column_name(name) for name in dimensions]
        if isinstance(condition, str):
            requested += find_referenced_fields(condition, self.categories(start))
        existing = {
            column_name(name)
            for name in (*view.definition.dimensions, *view.definition.synonyms)
        }
        if not (
            missing := [
                name for name in dict.fromkeys(requested) if name not in existing
            ]
        ):
            return view
        return replace(view, rows=self.reach(view.rows, start, missing)).extend(
            {name: quoted(name) for name in missing}
        )

    def borrow(
        self,
        view: MetricView,
        start: str,
        child_view: MetricView,
        child: str,
        measure_names: Sequence[str],
    ) -> MetricView:
        """Roll up measures from the view of a direct or indirect ``child`` into a view at the grain of ``start``.

        Child rows with no matching row in ``view`` are excluded.

        Raises:
            JoinPathError: If there is no unique path that preserves the row count, or the measures are not additive.
        """
        child_def = child_view.definition
        paths = [
            path
            for level in self._levels(child)
            for table, path in level
            if table == start
        ]
        if len(paths) != 1 or child == start:
            raise JoinPathError(
                f"No single way along foreign keys leads from {child} to {start}"
            )
        if self.repeats_rows(path := paths[0]):
            raise JoinPathError(
                f"A key repeats between {child} and {start}, so rows would count twice"
            )
        if not child_def.additive:
            raise JoinPathError(
                f"{child_def.name} declares no additive columns, so it cannot be summed to {start}"
            )

        # Prefix the child's columns to avoid name collisions between the two views.
        additive_pattern = re.compile(
            rf"\b({'|'.join(map(re.escape, child_def.additive))})\b", re.IGNORECASE
        )
        measures = {
            name: additive_pattern.sub(rf"_{child}_\1", child_def.measures[name])
            for name in map(child_def.measure, measure_names)
        }
        prefixed_cols = [f"_{child}_{name}" for name in child_def.additive]
        df = child_view.rows.withColumnsRenamed(
            dict(zip(child_def.additive, prefixed_cols))
        )
        for fk in path:
            parent_df = view.rows if fk.parent == start else self.read(fk.parent)
            df = join_totals(parent_df, fk.parent_column, df, fk.column, prefixed_cols)
        additive = (
            (*view.definition.additive, *prefixed_cols)
            if view.definition.additive
            else ()
        )
        return MetricView(
            replace(view.extend(measures=measures).definition, additive=additive), df
        )

    def _search(self, start: str) -> dict[str, list[Path]]:
        """Find all shortest paths from a table to each reachable column."""
        shortest_paths = {}
        for level in self._levels(start):
            level_paths = {}
            for table, path in level:
                for column in self.read(table).columns:
                    level_paths.setdefault(column, []).append(path)
            shortest_paths = level_paths | shortest_paths
        return shortest_paths

    def _levels(self, start: str) -> Iterator[list[tuple[str, Path]]]:
        """Yield each level of a breadth-first search from ``start``, with one (table, path) pair per shortest path."""
        visited, level = set(), [(start, ())]
        while level:
            yield level
            visited |= {table for table, _ in level}
            remaining_fks = [fk for fk in self._links if fk.parent not in visited]
            level = [
                (fk.parent, (*path, fk))
                for table, path in level
                for fk in remaining_fks
                if fk.child == table
            ]
