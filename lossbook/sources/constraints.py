"""Constraint enforcement for tables whose catalog has no native support for it.

Constraints are declared once, as table properties. NOT NULL and row-level checks are embedded in the query plan of
every write, which avoids an extra pass over the data and any race with inputs that change after validation. Key
constraints span multiple rows, so they are validated against the staged files before those are visible to readers.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.text import quoted

# Action on violation: abort the write, quarantine the row, or only count the violation.
ACTIONS = FAIL, QUARANTINE, WARN = "fail", "quarantine", "warn"
FAILED_CHECKS_COLUMN = "broken_checks"

_NOT_NULL = "not_null"
_CHECKS = "checks"
_KEYS = "enforced_keys"


class ConstraintError(ValueError):
    """Raised when data violates a table constraint. ``constraint`` is the constraint name or the NOT NULL column."""

    def __init__(self, table: str, constraint: str, message: str):
        super().__init__(message)
        self.table, self.constraint = table, constraint


class NullKeyError(ConstraintError):
    """Raised when a NOT NULL column is missing or contains nulls."""

    def __init__(self, table: str, column: str):
        super().__init__(
            table, column, f"The column {column} of {table} must not be null"
        )
        self.column = column


@dataclass(frozen=True)
class Check:
    """A row-level SQL condition and the ``action`` to take on violation. As in SQL, a null result passes."""

    name: str
    condition: str
    action: str = FAIL

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"The action of {self.name} must be one of {', '.join(ACTIONS)}, not {self.action}"
            )

    def breached(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the condition."""
        return (~F.expr(self.condition)).eqNullSafe(True)


@dataclass(frozen=True)
class KeyRule:
    """A unique constraint on a column, or a foreign key constraint if ``parent`` is set. Nulls are ignored."""

    name: str
    column: str
    parent: str | None = None
    parent_column: str | None = None

    def verify(self, table: str, read_table: Callable[[str], DataFrame]) -> None:
        """Raise a :class:`ConstraintError` if the tables returned by ``read_table`` violate the constraint."""

        def read_key_values(name: str, column: str) -> DataFrame:
            try:
                return read_table(name).select(quoted(column)).toDF("value").dropna()
            except AnalysisException as error:
                raise ConstraintError(
                    table, self.name, f"{self.name} of {table} needs {name}.{column}"
                ) from error

        # Deduplicate both sides first so that a hot key cannot skew the join.
        key_counts_df = read_key_values(table, self.column).groupBy("value").count()
        if self.parent is None:
            violations_df = key_counts_df.where(F.col("count") > 1)
            reason = "occur more than once"
        else:
            parent_keys_df = read_key_values(
                self.parent, self.parent_column or self.column
            ).distinct()
            violations_df = key_counts_df.join(parent_keys_df, "value", "left_anti")
            reason = f"are not in {self.parent}"
        count, example = violations_df.agg(F.count("*"), F.min("value")).first()
        if count:
            message = f"{self.name} is broken: {count} values of {table}.{self.column} {reason}, such as {example!r}"
            raise ConstraintError(table, self.name, message)


@dataclass(frozen=True)
class Constraints:
    """The NOT NULL, check and key constraints of a table."""

    not_null: Sequence[str] = ()
    checks: Sequence[Check] = ()
    keys: Sequence[KeyRule] = ()

    @classmethod
    def of(cls, properties: Mapping[str, str]) -> "Constraints":
        """Parse constraints from table properties."""
        columns, checks, keys = (
            json.loads(properties.get(name, "[]"))
            for name in (_NOT_NULL, _CHECKS, _KEYS)
        )
        return cls(
            columns,
            [Check(**check) for check in checks],
            [KeyRule(**key) for key in keys],
        )

    def properties(self) -> dict[str, str]:
        """Serialize the constraints as table properties."""
        by_property = {
            _NOT_NULL: self.not_null,
            _CHECKS: map(asdict, self.checks),
            _KEYS: map(asdict, self.keys),
        }
        return {
            name: json.dumps(list(entries)) for name, entries in by_property.items()
        }

    def without(self, *names: str) -> "Constraints":
        """Return a copy without the named check and key constraints."""
        checks, keys = (
            [rule for rule in rules if rule.name not in names]
            for rules in (self.checks, self.keys)
        )
        return Constraints(self.not_null, checks, keys)

    def joined(self, other: "Constraints") -> "Constraints":
        """Return these constraints merged with ``other``, which takes precedence on name conflicts."""
        retained = self.without(*[rule.name for rule in (*other.checks, *other.keys)])
        columns = list(dict.fromkeys([*self.not_null, *other.not_null]))
        return Constraints(
            columns, [*retained.checks, *other.checks], [*retained.keys, *other.keys]
        )

    def sorted_out(
        self, df: DataFrame, table: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into accepted rows and quarantined rows, which list all failed checks in ``broken_checks``.

        The second result is ``None`` if there are no quarantine checks.

        Raises:
            ConstraintError: If a check condition cannot be resolved against the schema of ``df``.
        """
        for check in self.checks:
            try:
                df.select(check.breached())
            except AnalysisException as error:
                message = f"{check.name} of {table} does not fit the rows: {error.getMessage()}"
                raise ConstraintError(table, check.name, message) from error
        if not (
            quarantine_conditions := [
                check.breached() for check in self.checks if check.action == QUARANTINE
            ]
        ):
            return df, None
        is_quarantined = F.array_contains(F.array(*quarantine_conditions), True)
        failed_checks = F.array_compact(
            F.array(*[F.when(check.breached(), check.name) for check in self.checks])
        )
        return df.where(~is_quarantined), df.where(is_quarantined).withColumn(
            FAILED_CHECKS_COLUMN, failed_checks
        )

    @contextmanager
    def refusing(self, df: DataFrame, table: str) -> Iterator[DataFrame]:
        """Yield ``df`` with assertions that abort its write with a :class:`ConstraintError` on a fatal violation."""
        constraint_errors = []
        available_columns = {name.lower() for name in df.columns}
        for column in self.not_null:
            constraint_errors.append(constraint_error := NullKeyError(table, column))
            if column.lower() not in available_columns:
                raise constraint_error
            df = df.withColumn(
                column, F.coalesce(quoted(column), F.raise_error(str(constraint_error)))
            )
        # Embed checks in a column. A filter could be pushed down below a join and fail on rows that are never written.
        guard_column = df.columns[0]
        for check in (check for check in self.checks if check.action == FAIL):
            constraint_errors.append(
                constraint_error := ConstraintError(
                    table, check.name, f"The check {check.name} of {table} is broken"
                )
            )
            guard_expr = F.when(
                check.breached(), F.raise_error(str(constraint_error))
            ).otherwise(F.col(quoted(guard_column)))
            df = df.withColumn(guard_column, guard_expr)
        try:
            yield df
        except (PySparkException, Py4JJavaError) as error:
            message = str(error)
            for constraint_error in constraint_errors:
                if f"[USER_RAISED_EXCEPTION] {constraint_error}" in message:
                    raise constraint_error from error
            raise

    def verify(self, table: str, read_table: Callable[[str], DataFrame]) -> None:
        """Raise a :class:`ConstraintError` if the table's existing data would be rejected on write."""
        accepted_df, _ = self.sorted_out(read_table(table), table)
        if self.not_null or any(check.action == FAIL for check in self.checks):
            with self.refusing(accepted_df, table) as checked_df:
                checked_df.write.format("noop").mode("append").save()
        for key in self.keys:
            key.verify(table, read_table)
