"""Cleaning, parsing and formatting of text fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType

from lossbook.functions.values import ColumnOrName, column

# Dates outside this range are typos or placeholders, not business dates.
VALID_DATE_RANGE = (date(1900, 1, 1), date(2099, 12, 31))


def tidy(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison, converting empty strings to null."""
    return F.lower(tidy(text))


def pieces(text: ColumnOrName, separator: str) -> Column:
    """Split on a separator regex into an array of trimmed, non-empty strings."""
    return F.array_compact(
        F.transform(F.split(F.coalesce(text, F.lit("")), separator), tidy)
    )


def business_key(
    number: ColumnOrName, prefix: str, offset: int = 0, width: int = 1
) -> Column:
    """Build a key such as ``POL-2000042``, zero-padded to ``width`` digits and never truncated."""
    serial = column(number).cast("long") + offset
    return F.when(
        serial.isNotNull(),
        F.concat(F.lit(prefix), F.format_string(f"%0{width}d", serial)),
    )


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse trimmed text, returning null for malformed values that a plain cast might coerce.

    Dates must be ``yyyy-MM-dd``, decimals must be in plain notation and fit without rounding, and
    booleans must be ``true`` or ``false`` (case-insensitive).
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, DateType):
        return F.when(
            text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
            & value.between(*VALID_DATE_RANGE),
            value,
        )
    if isinstance(data_type, DecimalType):
        integer_pattern = f"[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return F.when(text.rlike(rf"\A-?{integer_pattern}{fraction_pattern}\z"), value)
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(r"(?i)\A(true|false)\z"), value)
    return value


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
