"""A small synthetic warehouse for testing edge cases.

Values are drawn from tiny domains, so ties, duplicates and boundary values are common: gaps of
exactly 30 minutes, delays of exactly 72 hours, redeliveries with conflicting values,
timestamps in a daylight-saving gap, and labels that are hard to round-trip through CSV.
"""

import random
from datetime import date, datetime, timedelta

from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.vocabulary import STAGE_EVENTS

ONE_MICROSECOND = timedelta(microseconds=1)
DST_GAP_START = datetime(2026, 3, 8, 2)

USER_IDS = [-(2**63), -1, 0, *range(1, 110), 2**53 + 1, 2**63 - 1]
ORPHAN_USER_IDS = [None, 900, 901]

LABELS = {
    "ab_group": ["control", "test"] * 6 + ["holdout", "Test", "control ", "", None],
    "channel": ["organic", "email", "referral"] * 3
    + [
        'flyer, "new"',
        " email",
        "caf\u00e9",
        "cafe\u0301",
        "two\nlines",
        "back\\",
        "",
        None,
    ],
    "platform": ["web", "ios"] * 4 + ["\U0001f4fa", "\uff57eb", None],
    "region": ["North", "South", None],
    "age_group": ["18-24", "45+", None],
}
EVENT_NAMES = [*STAGE_EVENTS, "app_open"] * 3 + [
    "support_contact",
    "other",
    "Purchase",
    "",
    None,
]
AMOUNTS = [
    "99.00",
    "99.00",
    "79.00",
    "-99.00",
    "-79.00",
    "0.00",
    "0.01",
    "12345.67",
    None,
]
DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 1, 24, 72, 72, 168, 700, -1)
]

# Values injected to corrupt CSV fields and lines.
MALFORMED_FIELDS = [
    *(
        "",
        '""',
        " 7",
        "7 ",
        "+7",
        "-7",
        "007",
        "7.0",
        "1e3",
        "٧",
        "7\n",
        "1" * 19,
        "9" * 18,
    ),
    *(
        "2026-02-30",
        "2026-1-5",
        "05.01.2026",
        "2024-02-29",
        "2026-03-08 02:30:00",
        "1500-03-01",
    ),
    *(
        "2026-01-05 24:00:00",
        "2026-01-05T10:00:00",
        "2026-01-05 10:00:60",
        "2026-01-05 10:00",
    ),
    *("1.234", "1.", ".5", "-0.5", '"1,50"', "9" * 16 + ".99", "9" * 17, "12 EUR"),
    *('"open', 'in"side', '"a"b', '"a""b"', '""""', '"""', '"a,b"', "a,b"),
    '"' + 'x""' * 9000 + '"',
]


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([-40, -21, -10, -7, -3, -1, 0, 0, 1, 3, 4, 7, 14, 30, 60])
    offset = timedelta(days=days, minutes=30 * rng.randint(-5, 1))
    return DST_GAP_START + offset + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND


def _random_profile(rng: random.Random) -> dict:
    signup_date = rng.choice(
        [_random_timestamp(rng).date()] * 12
        + [date(2025, 12, 31), date(2031, 1, 1), None]
    )
    return {"signup_date": signup_date} | {
        name: rng.choice(labels) for name, labels in LABELS.items()
    }


def _random_user_id(rng: random.Random) -> int | None:
    return (
        1
        if rng.random() < 1 / 3
        else rng.choice(USER_IDS[:3] + USER_IDS[20:] + ORPHAN_USER_IDS)
    )


def _random_event(rng: random.Random) -> dict:
    timestamp = _random_timestamp(rng)
    event_time = rng.choice(
        [timestamp] * 20 + [None, datetime(1969, 12, 31, 23, 59), datetime(2031, 1, 1)]
    )
    return {
        "user_id": _random_user_id(rng),
        "event_time": event_time,
        "event_name": rng.choice(EVENT_NAMES),
        "received_at": timestamp
        + rng.choice(DELAYS)
        + rng.choice([0, 0, 0, 1]) * ONE_MICROSECOND,
    }


def _random_event_deliveries(rng: random.Random) -> list[dict]:
    events = [{"event_id": i} | _random_event(rng) for i in range(1500)]
    for original in rng.choices(events, k=500):
        overrides = [
            {},
            {"user_id": _random_user_id(rng)},
            {"event_name": "purchase"},
            {
                "event_time": original["event_time"]
                and original["event_time"] - timedelta(minutes=30)
            },
        ]
        arrival_override = {"received_at": original["received_at"] + rng.choice(DELAYS)}
        events.append(original | arrival_override | rng.choice(overrides))
    deliveries = list(
        {(row["event_id"], row["received_at"]): row for row in events}.values()
    )
    return deliveries + rng.choices(deliveries, k=100)


def _random_payment(rng: random.Random) -> dict:
    timestamp = _random_timestamp(rng)
    return {
        "user_id": _random_user_id(rng),
        "payment_date": rng.choice([timestamp.date()] * 12 + [None]),
        "amount": rng.choice(AMOUNTS),
        "product_type": rng.choice(["basic", "plus", "Plus", None]),
        "received_at": timestamp + rng.choice(DELAYS),
    }


def _random_order(rng: random.Random) -> dict:
    order_date = rng.choice([_random_timestamp(rng).date()] * 12 + [None])
    return {
        "user_id": _random_user_id(rng),
        "order_date": order_date,
        "amount": rng.choice(AMOUNTS),
    }


def _random_user_update(rng: random.Random) -> dict:
    update = {
        "user_id": rng.choice(USER_IDS[:40] + ORPHAN_USER_IDS[1:]),
        "updated_at": DST_GAP_START + timedelta(days=rng.choice([-21, -1, 0, 7])),
        "is_deleted": rng.random() < 0.3,
    }
    return update | _random_profile(rng)


def _build_csv_lines(
    rng: random.Random, source: str, records: list[dict]
) -> list[dict]:
    def format_field(value) -> str:
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_FIELDS)
        text = "" if value is None else str(value)[:19]
        should_quote = rng.random() < 0.1 or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    columns = ANALYSIS_INPUTS[source].names
    rows = records + rng.choices(records, k=len(records) // 2)
    lines = [
        ",".join(columns),
        "",
        *(",".join(format_field(row[name]) for name in columns) for row in rows),
    ]
    return [
        {
            "file_name": f"{source}_{i // 200}.csv",
            "line_no": i % 200 + 1,
            "line_text": text,
        }
        for i, text in enumerate(lines)
    ]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate the records for every table, keyed by table name."""
    rng = random.Random(seed)
    sources = {
        "users": [{"user_id": user_id} | _random_profile(rng) for user_id in USER_IDS],
        "events": _random_event_deliveries(rng),
        "payments": [{"transaction_id": i} | _random_payment(rng) for i in range(400)],
    }
    updates = [{"update_id": i} | _random_user_update(rng) for i in range(120)]
    tables = {
        **{f"app_{source}": records for source, records in sources.items()},
        **{
            f"{name}_csv_lines": _build_csv_lines(rng, name, records)
            for name, records in sources.items()
        },
        "user_updates": updates + rng.choices(updates, k=20),
    }
    orders = [{"order_id": i} | _random_order(rng) for i in range(200)]
    return tables | {"shop_orders": orders + rng.choices(orders, k=30)}
