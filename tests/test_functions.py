"""Check column expressions against exact arithmetic."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from lossbook.functions.dates import (
    QUARTER,
    instant,
    period_end,
    period_index,
    period_start,
    utc_date,
)
from lossbook.functions.money import (
    MONEY,
    format_euros,
    format_percent,
    prorate,
    ratio,
    rescale,
    round_ratio,
)
from lossbook.functions.text import business_key, parse_strictly, pieces
from lossbook.functions.values import clamp, lookup_constant
from lossbook.operators.frames import create_small_df

hypothesis_settings = settings(max_examples=8, deadline=None, database=None)


def money_amounts(max_cents: int) -> st.SearchStrategy[Decimal]:
    return st.integers(-max_cents, max_cents).map(
        lambda cents: Decimal(cents).scaleb(-2)
    )


def round_to_cents(value: Fraction) -> Decimal:
    abs_cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(-abs_cents if value < 0 else abs_cents).scaleb(-2)


def evaluate(spark, expression, schema, *cases):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(money_amounts(10**18 - 1), st.integers(0, 365)),
        min_size=50,
        max_size=200,
    )
)
@example(
    [(Decimal("9999999999999999.99"), 365), (Decimal("-9999999999999999.99"), 364)]
)
def test_prorate_by_days_is_exact_for_any_amount(spark, cases):
    result = evaluate(
        spark,
        prorate("amount", F.col("days"), 365),
        "amount decimal(18,2), days int",
        *cases,
    )
    assert result == [
        round_to_cents(Fraction(amount) * days / 365) for amount, days in cases
    ]


def test_half_a_cent_rounds_away_from_zero(spark):
    amounts = [Decimal(text) for text in ("0.06", "-0.06", "0.05", "0.18")]
    prorated = evaluate(
        spark, prorate("amount", 1, 12), "amount decimal(18,2)", *amounts, None
    )
    assert prorated == [Decimal("0.01"), Decimal("-0.01"), 0, Decimal("0.02"), None]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            money_amounts(10**11),
            money_amounts(10**6),
            money_amounts(10**6).filter(bool),
        ),
        min_size=50,
        max_size=200,
    )
)
@example(
    [
        (Decimal(cents).scaleb(-2), Decimal(7), Decimal(10))
        for cents in range(-205, 205, 10)
    ]
)
@example([(Decimal("1234567890123456.78"), Decimal(1), Decimal(3))])
def test_rescale_is_exact_where_doubles_lose_precision(spark, cases):
    numerator = F.col("top")
    denominator = F.col("bottom")
    scaled = rescale(
        "amount",
        numerator.cast("double") / denominator.cast("double"),
        numerator,
        denominator,
    )
    result = evaluate(
        spark,
        scaled,
        "amount decimal(18,2), top decimal(31,4), bottom decimal(28,2)",
        *cases,
    )
    assert result == [
        round_to_cents(Fraction(amount) * Fraction(num) / Fraction(denom))
        for amount, num, denom in cases
    ]


def test_equal_fractions_give_equal_ratios(spark):
    cases = [(Decimal("0.07") * n, Decimal("0.11") * n) for n in range(1, 200)]
    assert set(
        evaluate(spark, ratio("a", "b"), "a decimal(28,2), b decimal(28,2)", *cases)
    ) == {7 / 11}
    assert evaluate(spark, ratio("a", "b"), "a long, b long", (1, 0), (None, 1)) == [
        None,
        None,
    ]


def test_sum_of_ratios_rounds_half_up(spark):
    cases = [(n / 10_000, (9_185 - n) / 10_000) for n in range(1, 9_185, 37)]
    assert set(
        evaluate(
            spark, round_ratio(F.col("a") + F.col("b"), 3), "a double, b double", *cases
        )
    ) == {0.919}


def test_formats_percentages_and_euros(spark):
    formatted = evaluate(
        spark,
        format_percent("x"),
        "x double",
        0.7,
        0.6465,
        -0.6465,
        -0.0001,
        123.456,
        None,
    )
    assert formatted == ["70.0%", "64.7%", "-64.7%", "0.0%", "12345.6%", None]
    assert evaluate(spark, format_euros("x"), "x double", 1234566.5) == [
        "EUR 1,234,567"
    ]


def test_business_keys_are_padded_but_never_truncated(spark):
    keys = evaluate(
        spark,
        business_key("n", "INS-", offset=1, width=6),
        "n long",
        41,
        12_345_677,
        None,
    )
    assert keys == ["INS-000042", "INS-12345678", None]


def test_strict_parsing_returns_null_for_malformed_values(spark):
    def parse(data_type, *texts):
        return evaluate(
            spark, parse_strictly(F.col("text"), data_type), "text string", *texts
        )

    assert parse(DateType(), "2024-02-29") == [date(2024, 2, 29)]
    assert set(
        parse(
            DateType(), "2025-02-29", "2025-1-1", "2025", "1899-12-31", "2025-01-01\n"
        )
    ) == {None}
    assert parse(MONEY, "-0.5", "9" * 16) == [Decimal("-0.5"), Decimal("9" * 16)]
    assert set(parse(MONEY, "1e4", "1.234", "+1", "1.", "9" * 17, "NaN")) == {None}
    assert parse(BooleanType(), "TRUE", "false", "y", "1") == [True, False, None, None]


def test_column_helpers_handle_nulls(spark):
    assert evaluate(spark, clamp(F.col("x"), 0, 5), "x int", -1, 3, 9, None) == [
        0,
        3,
        5,
        None,
    ]
    assert evaluate(
        spark, lookup_constant("x", {"a": 1}, default=0), "x string", "a", "A", None
    ) == [1, 0, 0]
    assert evaluate(spark, pieces("x", ","), "x string", " a ,, b", None) == [
        ["a", "b"],
        [],
    ]


def test_quarters_are_numbered_consecutively(spark):
    index = period_index("day", QUARTER)
    bounds = F.array(period_start(index + 1, QUARTER), period_end(index + 1, QUARTER))
    assert evaluate(spark, bounds, "day date", date(2023, 12, 31)) == [
        [date(2024, 1, 1), date(2024, 3, 31)]
    ]


def test_utc_dates_ignore_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2025, 12, 31, 23, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, utc_date("at"), "at timestamp", *timestamps) == [
        date(2025, 12, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(
        spark, F.col("at") < instant(date(2026, 1, 1)), "at timestamp", timestamps[0]
    ) == [True]
