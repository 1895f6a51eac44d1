"""Small general-purpose expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(value if where is None else F.when(where, column(value))))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. An all-null column sums to null."""
    return [F.sum(name).alias(name) for name in names]


def totals(*names: str) -> list[Column]:
    """Sum each column, keeping its name. An all-null column sums to 0."""
    return [total(name).alias(name) for name in names]


def clamp(value: Column, low, high) -> Column:
    """Clamp a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def lookup_constant(key: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Look up a string key in a small mapping of constants."""
    literal_map = F.map_from_arrays(
        F.lit(list(mapping)).cast("array<string>"), F.lit(list(mapping.values()))
    )
    return F.coalesce(literal_map[column(key)], F.lit(default))
