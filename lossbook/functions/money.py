"""Exact money arithmetic and the ratios built on it.

Money is ``decimal(18,2)``, so totals do not depend on how rows are partitioned. All rounding is half
away from zero (HALF_UP). Values are first truncated to an integer number of half cents, and round
away from zero exactly when that number is odd.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lossbook.basis import Targets
from lossbook.functions.values import (
    ColumnOrName,
    column,
    lookup_constant,
    integer_divide,
)

MONEY = DecimalType(18, 2)
# Fixed type for stored running totals, whose precision would otherwise grow with every update.
TOTAL = DecimalType(30, 2)

# Conservative bounds on the floating-point error accumulated over a few double operations.
_RELATIVE_TOLERANCE = 1e-14
_RELIABLE_DECIMAL_PLACES = 13


def _to_half_cents(amount: ColumnOrName) -> Column:
    return (column(amount) * 200).cast("long")


def _from_half_cents(half_cents: Column) -> Column:
    return (half_cents * F.lit(Decimal("0.005"))).cast(MONEY)


def prorate(amount: ColumnOrName, part: Column | int, whole: int) -> Column:
    """Return ``amount * part / whole`` rounded to the cent, for integers with ``0 <= part <= whole``.

    Long arithmetic is several times faster than decimal division. Dividing first keeps the largest
    amounts from overflowing.
    """
    half_cents = _to_half_cents(amount)
    return _from_half_cents(
        integer_divide(half_cents, whole) * part
        + integer_divide(half_cents % whole * part, whole)
    )


def rescale(
    amount: ColumnOrName, factor: Column, numerator: Column, denominator: Column
) -> Column:
    """Return ``amount * numerator / denominator`` rounded to the cent; ``factor`` is that fraction as a double.

    Double precision suffices for nearly every row. Values near a rounding boundary fall back to exact decimal division.
    """
    half_cents = _to_half_cents(amount)
    estimate = half_cents * factor
    is_reliable = (
        F.abs(estimate - F.rint(estimate)) >= F.abs(estimate) * _RELATIVE_TOLERANCE
    )
    exact = integer_divide(half_cents * numerator, denominator)
    return _from_half_cents(F.when(is_reliable, estimate.cast("long")).otherwise(exact))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two monetary totals or counts, returning null for a zero denominator.

    Both are converted to cents, which doubles represent exactly, so equal fractions give equal
    results and floating-point error does not break ties in rankings.
    """
    return F.try_divide(
        (column(numerator) * 100).cast("double"),
        (column(denominator) * 100).cast("double"),
    )


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return :func:`ratio` as a SQL expression, for definitions stored in the catalog."""
    return f"try_divide(double(100 * ({numerator})), double(100 * ({denominator})))"


def target_ratio(targets: Targets, line: ColumnOrName = "line_of_business") -> Column:
    """Look up a line's target loss ratio as an exact decimal, even if given as a float; null if it has none."""
    return lookup_constant(
        line, {name: Decimal(str(target)) for name, target in targets.items()}
    )


def round_ratio(value: ColumnOrName, places: int) -> Column:
    """Round a ratio, first removing floating-point error so that 0.646 + 0.2725 rounds as exactly 0.9185."""
    return F.round(F.round(value, _RELIABLE_DECIMAL_PLACES), places)


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a ratio as a percentage with one decimal place, such as ``70.0%``."""
    percent = (round_ratio(fraction, 3).cast("decimal(33,3)") * 100).cast(
        "decimal(33,1)"
    )
    return F.concat(percent.cast("string"), F.lit("%"))


def format_euros(amount: ColumnOrName) -> Column:
    """Format an amount in whole euros with thousands separators, such as ``EUR 1,250,000``."""
    return F.concat(F.lit("EUR "), F.format_number(F.round(amount, 0), 0))
