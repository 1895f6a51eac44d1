"""The reporting basis: default dates, thresholds and rate tables for jobs."""

from collections.abc import Mapping
from datetime import date, datetime, timezone
from decimal import Decimal

Targets = Mapping[str, Decimal | float]

VALUATION_DATE = date(2025, 12, 31)
NEXT_VALUATION_DATE = date(2026, 4, 30)

# The loss run contains everything booked before this timestamp; later bookings are only in the ledger.
LOSS_RUN_EXTRACTED_AT = datetime(2026, 2, 1, tzinfo=timezone.utc)

# An annual policy covers 365 days, even in leap years, and is scheduled over twelve months.
TERM_DAYS = 365
TERM_MONTHS = 12

# Minimum gross incurred amount, in euros, for a claim to count as a large loss.
LARGE_LOSS_THRESHOLD = 250_000

# Maximum allowed difference between independently rounded amounts.
ROUNDING_TOLERANCE = Decimal("0.01")

# Planned loss ratio per line of business.
TARGET_LOSS_RATIOS: Targets = {
    "Property": Decimal("0.61"),
    "Motor": Decimal("0.72"),
    "Liability": Decimal("0.69"),
    "Marine": Decimal("0.58"),
}

# Commission and other expense as shares of written premium: base rates and allowed ranges.
STANDARD_COMMISSION = Decimal("0.15")
COMMISSION_BY_LINE = {"Marine": Decimal("0.175"), "Liability": Decimal("0.175")}
COMMISSION_RANGE = (Decimal("0.08"), Decimal("0.25"))
STANDARD_EXPENSE = Decimal("0.11")
EXPENSE_RANGE = (Decimal("0.06"), Decimal("0.16"))

# Causes of loss eligible for salvage or subrogation recoveries.
RECOVERABLE_CAUSES = (
    "Theft",
    "Cargo Theft",
    "Third-Party PD",
    "Third-Party BI",
    "Property Damage",
    "Vessel Collision",
)

# Causes of loss where a single storm or flood can affect many policies.
WEATHER_CAUSES = ("River Flood", "Windstorm", "Hail/Ice", "Rough Seas")

# Relative claim frequency from January to December.
SEASONAL_FACTORS = (1.15, 1.10, 1.0, 0.95, 0.9, 0.95, 1.0, 1.05, 1.0, 1.05, 1.2, 1.25)
