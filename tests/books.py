"""Insurance portfolio test data. All names, notes, questions and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


COUNTRY_REGIONS = rows(
    "country region",
    ("United Kingdom", "UK & Ireland"),
    ("Ireland", "UK & Ireland"),
    ("Germany", "DACH"),
    ("France", "France"),
)

VOCABULARY = rows(
    "phrase field_name field_value",
    ("loss ratio", "loss_ratio", None),
    ("burn rate", "loss_ratio", None),
    ("losses", "incurred_loss", None),
    ("ep", "earned_premium", None),
    ("prime acquise", "earned_premium", None),
    ("rückstellung", "case_reserve", None),
    ("lob", "line_of_business", None),
    ("région", "region", None),
    ("peril", "cause_of_loss", None),
    ("uk", "region", "UK & Ireland"),
    ("britain", "region", "UK & Ireland"),
    ("fleets", "line_of_business", "Motor"),
    ("casualty", "line_of_business", "Liability"),
    ("aircraft", "line_of_business", "Aviation"),
    ("open claims", "claim_status", "Open"),
)

GLOSSARY = rows(
    "term definition synonyms linked_asset",
    (
        "Loss Ratio",
        "Incurred loss over earned premium.",
        "L/R",
        "lake.book.mv_portfolio (measure Loss Ratio)",
    ),
    (
        "Expense Ratio",
        "Costs over premium.",
        "cost ratio",
        "lake.book.mv_portfolio (measure Expense Ratio)",
    ),
    (
        "Combined Ratio",
        "Loss ratio plus expenses.",
        "cost ratio",
        "lake.book.mv_portfolio (measure Combined Ratio)",
    ),
    (
        "Earned Premium",
        "Used up.",
        "used premium",
        "lake.book.policies.earned_premium / lake.book.premiums",
    ),
)

# Small enough to verify by hand. Covers a leap year, an expiry on the valuation date, a cancellation,
# a policy with no earned premium, and claims on either side of the large-loss threshold.
FIVE_POLICY_BOOK = {
    "country_regions": COUNTRY_REGIONS,
    "vocabulary": VOCABULARY,
    "glossary": GLOSSARY,
    "insureds": rows(
        "customer_id country customer_since",
        ("c1", "United Kingdom", "2015-01-01"),
        ("c2", "Ireland", "2025-12-21"),
        ("c3", "Germany", None),
        ("c4", "France", "2020-06-30"),
    ),
    "policies": rows(
        "policy_id customer_id line_of_business inception_date written_premium commission_amount other_expense_amount "
        "cancelled",
        ("a", "c1", "Motor", "2024-01-01", 1200, 180, 120, False),
        ("b", "c2", "Motor", "2025-07-01", 3650, 547.50, 365, False),
        ("c", "c3", "Property", "2024-12-31", 2400, 360, 240, None),
        ("d", "c3", "Liability", "2023-03-15", 500000, 87500, 55000, True),
        ("e", "c1", "Marine", "2025-12-31", 1200, 210, 132, False),
    ),
    "claims": rows(
        "claim_id policy_id line_of_business loss_date report_date cause_of_loss claim_status paid_loss case_reserve "
        "incurred_loss recovery_amount",
        (
            "k1",
            "a",
            "Motor",
            "2024-02-29",
            "2024-03-02",
            "Collision",
            "Closed",
            500,
            0,
            500,
            0,
        ),
        (
            "k2",
            "a",
            "Motor",
            "2024-11-05",
            "2024-11-05",
            "Theft",
            "Open",
            100,
            300,
            400,
            40,
        ),
        (
            "k3",
            "b",
            "Motor",
            "2025-12-20",
            "2026-01-10",
            "Collision",
            "Open",
            200,
            1000,
            1200,
            0,
        ),
        (
            "k4",
            "d",
            "Liability",
            "2024-01-10",
            "2024-05-01",
            "Injury",
            "Open",
            100000,
            150000,
            250000,
            0,
        ),
        (
            "k5",
            "d",
            "Liability",
            "2023-06-01",
            "2023-08-01",
            "Damage",
            "Closed",
            249999.99,
            0,
            249999.99,
            25000,
        ),
    ),
}

_LINES = ["Property", "Motor", "Liability", "Marine"] * 4 + [
    "Cyber",
    "motor",
    "Property ",
    "",
]
_CAUSES = [
    "Fire",
    "Theft",
    "theft",
    "Cargo Theft",
    "Windstorm",
    "Windstorm",
    "River Flood",
    "Grêle",
    "",
]
_STATUSES = ["Open", "Closed"] * 4 + ["open", ""]
_BROKERS = [
    "Direct",
    "direct",
    " Direct",
    "Smith, Jones",
    "Re/Marine",
    "Théo & Co",
    'The "Best"',
    "",
    " ",
    "x" * 400,
]
_NOTES = [
    'Says "no", twice',
    " outer spaces ",
    "scans\\new\\",
    "one\ntwo\r\nthree",
    "📞 #1",
    "",
    "long " * 3000,
]
_EDGE_DATES = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2024, 12, 31),
    date(2024, 12, 30),
    date(2024, 2, 29),
]
_EDGE_AMOUNTS = [
    "0",
    "0.01",
    "0.06",
    "-0.06",
    "-420.50",
    "250000",
    "249999.99",
    "100.50",
    "1200",
]
_EDGE_INSTANTS = [
    "2026-02-01",
    "2026-01-31T23:59:59.999999",
    "2026-01-01",
    "2025-12-31T23:30",
    "2025-01-01",
]
_DATE_TEXTS = [
    "31/12/2025",
    "2025-02-29",
    "2025-1-1",
    "1899-12-31",
    "2100-01-01",
    "2025-01-01\n",
    "2025-01-01T00",
    " ",
]
_AMOUNT_TEXTS = [
    "12.400,50",
    "1e4",
    "NaN",
    "1.234",
    ".5",
    "5.",
    "+5",
    "9" * 17,
    "12\n",
    "\t12",
    "٣",
    "",
]
_PHRASES = [entry["phrase"] for entry in VOCABULARY] + [
    " UK ",
    "RÉGION",
    "Loss Ratio",
    "cost ratio",
    "los ratio",
    " ",
]


class _RandomValues(random.Random):
    """Random value generator that mixes in nulls and boundary values."""

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def pick(self, choices):
        return self.maybe(self.choice(choices))

    def mostly(self, typical_value, edge_cases):
        return self.maybe(
            typical_value if self.random() < 0.8 else self.choice(edge_cases)
        )

    def day(self):
        return self.mostly(
            date(2020, 6, 1) + timedelta(days=self.randrange(2100)), _EDGE_DATES
        )

    def amount(self):
        return self.mostly(
            Decimal(int(self.lognormvariate(14, 2))) / 100, _EDGE_AMOUNTS
        )

    def rate(self, low: int, high: int):
        return self.maybe(Decimal(self.randrange(low, high, 25)) / 10_000)

    def instant(self):
        typical_ts = datetime(2023, 1, 1) + timedelta(hours=self.randrange(29_000))
        ts = (
            typical_ts
            if self.random() < 0.8
            else datetime.fromisoformat(self.choice(_EDGE_INSTANTS))
        )
        return ts.replace(tzinfo=timezone.utc)

    def key(self, prefix: str, num_keys: int):
        """Return a skewed foreign key: one hot key a third of the time, and occasionally an orphan key."""
        return f"{prefix}-{1 if self.random() < 1 / 3 else self.randrange(num_keys + num_keys // 10)}"

    def with_copies(self, records: list[dict]) -> list[dict]:
        """Return the records in random order, with some duplicated and one repeated many times."""
        with_duplicates = (
            records
            + self.sample(records, len(records) // 10)
            + records[:1] * (len(records) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def _random_policy(rng: _RandomValues, index: int) -> dict:
    amount_cols = [
        "written_premium",
        "sum_insured",
        "deductible",
        "commission_amount",
        "other_expense_amount",
    ]
    return {
        "policy_id": f"POL-{index}",
        "customer_id": rng.maybe(rng.key("INS", 40)),
        "line_of_business": rng.pick(_LINES),
        "product": rng.pick(["Fleet", "Cargo"]),
        "inception_date": rng.day(),
        **{name: rng.amount() for name in amount_cols},
        "broker": rng.pick(_BROKERS),
        "cancelled": rng.maybe(rng.random() < 0.1),
    }


def _random_claim(rng: _RandomValues, index: int) -> dict:
    loss_date = rng.day()
    return {
        "claim_id": f"CLM-{index}",
        "policy_id": rng.mostly(rng.key("POL", 200), ["pol-1", "", "POL-1"]),
        "line_of_business": rng.pick(_LINES),
        "loss_date": loss_date,
        "report_date": loss_date
        and rng.mostly(loss_date + timedelta(days=rng.randrange(-2, 60)), _EDGE_DATES),
        "cause_of_loss": rng.pick(_CAUSES),
        "claim_status": rng.pick(_STATUSES),
        **{
            name: rng.amount()
            for name in [
                "paid_loss",
                "case_reserve",
                "incurred_loss",
                "recovery_amount",
            ]
        },
        "claim_handler": rng.pick(["Handler-01", "Handler-02"]),
        "loss_note": rng.pick(_NOTES),
    }


def _random_movement(rng: _RandomValues, index: int) -> dict:
    booked_at = rng.instant()
    day = timedelta(days=1)
    microsecond = timedelta.resolution
    reserve = rng.amount()
    return {
        "movement_id": index,
        "claim_id": rng.key("CLM", 400),
        "policy_id": rng.maybe(rng.key("POL", 200)),
        "booked_at": booked_at,
        "received_at": booked_at
        + rng.choice([-microsecond, timedelta(0), day, day + microsecond, 90 * day]),
        "claim_status": rng.pick(_STATUSES),
        "paid_change": rng.amount(),
        "reserve_change": reserve and Decimal(reserve) * rng.choice([1, -1]),
        "recovery_change": rng.amount(),
    }


def _random_message(rng: _RandomValues, index: int) -> dict:
    raw_fields = {
        name: None if value is None else f" {value} "
        for name, value in _random_policy(rng, index).items()
    }
    amount_cols = [
        "written_premium",
        "sum_insured",
        "deductible",
        "commission_amount",
        "other_expense_amount",
    ]
    return {
        **raw_fields,
        "feed_seq": index,
        "changed_at": rng.instant(),
        "change_kind": rng.pick(["new", "amend", "amend", " void ", "VOID"]),
        "policy_id": rng.mostly(rng.key("POL", 200), [" POL-2 ", " ", "pol-1"]),
        "inception_date": rng.mostly(raw_fields["inception_date"], _DATE_TEXTS),
        **{name: rng.mostly(raw_fields[name], _AMOUNT_TEXTS) for name in amount_cols},
        "cancelled": rng.mostly(raw_fields["cancelled"], ["Y", "1", "t", "TRUE"]),
    }


def generate_edge_case_book(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, inconsistent spellings, boundary values, duplicates and skewed keys."""
    rng = _RandomValues(seed)
    countries = [entry["country"] for entry in COUNTRY_REGIONS] * 3 + [
        "UK",
        "france",
        "Atlantis",
    ]
    insureds = [
        {
            "customer_id": f"INS-{index}",
            "industry": rng.pick(["Retail", "Energy", "Farming"]),
            "segment": rng.pick(["SME", "sme", "Corporate"]),
            "country": rng.pick(countries),
            "customer_since": rng.day(),
        }
        for index in range(40)
    ]
    submissions = [
        {
            "policy_no": index**4,
            "line_of_business": rng.pick(_LINES),
            "written_premium": rng.amount(),
            "commission_adj": rng.rate(-1500, 1500),
            "expense_adj": rng.rate(-1000, 1000),
            "limit_multiple": rng.pick([15, 22.5, 59.99]),
            "deductible_rate": rng.rate(200, 1000),
        }
        for index in range(100)
    ]
    notices = [
        {
            "notice_id": index,
            "policy_id": rng.maybe(rng.key("POL", 200)),
            "loss_offset_days": rng.mostly(rng.randrange(400), [0, -3]),
            "report_lag_days": rng.pick([-7.2, -0.5, 0, 0.9, 12.5, 500]),
            "cause_of_loss": rng.pick(_CAUSES),
            "incurred_loss": rng.amount(),
            "closed": rng.pick([True, False]),
            "paid_share": rng.rate(0, 7500),
            "recovery_rate": rng.rate(0, 3000),
            "handler_no": rng.pick([-1, 0, 8, 9, 119, 2**31 - 1]),
        }
        for index in range(200)
    ]
    questions = [
        {
            "question_id": index,
            "asked_at": rng.instant(),
            "asker": rng.pick(["user-1", "user-2", "user-3"]),
            "question_text": rng.maybe(
                f"{rng.choice(_PHRASES)} per {rng.choice(_PHRASES)}\n{rng.choice(_NOTES)}"
            ),
            "measure_phrase": rng.mostly(
                rng.choice(["loss ratio", "losses", "EP"]), _PHRASES
            ),
            "dimension_phrase": rng.mostly(
                rng.choice([None, "LOB", "région"]), _PHRASES
            ),
            "filter_phrase": rng.mostly(rng.choice([None, "uk", "fleets"]), _PHRASES),
            "helpful": rng.pick([True, False]),
        }
        for index in range(300)
    ]
    edge_case_terms = rows(
        "term definition business_use synonyms linked_asset",
        (
            " loss ratio",
            'An "older", wrong\nwording. ',
            " ",
            " Burn Rate ,, LOSS RATIO,burn rate",
            "ask finance / a.",
        ),
        (
            "  ",
            "Has no name.",
            None,
            "losses",
            " x.y.claims.paid_loss /  / x.y.claims (measure A.B)",
        ),
        ("EP", None, None, None, None),
    )
    edge_case_phrases = rows(
        "phrase field_name field_value",
        ("cost ratio", None, "Open"),
        ("", "region", None),
    )
    return {
        "insureds": insureds,
        "policies": [_random_policy(rng, index) for index in range(200)],
        "claims": [_random_claim(rng, index) for index in range(400)],
        "claim_movements": rng.with_copies(
            [_random_movement(rng, index) for index in range(1200)]
        ),
        "policy_feed": rng.with_copies(
            [_random_message(rng, index) for index in range(300)]
        ),
        "policy_submissions": rng.with_copies(submissions),
        "claim_notices": rng.with_copies(notices),
        "questions": questions,
        "country_regions": [*COUNTRY_REGIONS, {"country": "Atlantis"}],
        "vocabulary": VOCABULARY + edge_case_phrases,
        "glossary": GLOSSARY + edge_case_terms,
    }
