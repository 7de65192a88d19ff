"""Edge-case test data with many boundary values, ties, nulls, skewed keys and malformed lines.

All names, addresses and corrupted text are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.support import INPUT_SCHEMAS, at, make_extract_rows

SKEWED_CUSTOMER_ID = 7
KNOWN_CUSTOMER_IDS = [-5, 0, *range(1, 120), 2**62]
UNKNOWN = [500, 501, -9]

BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:30:00",
        "2024-02-29 12:00:00",
        "2025-01-01 00:00:00",
        "2025-02-01 00:00:00",
        "2025-03-09 02:30:00",
        "2025-07-03 00:00:00",
        "2025-09-01 00:00:00",
        "2025-10-01 00:00:00",
        "2025-10-02 00:00:00",
        "2025-11-02 00:00:00",
        "2025-12-02 00:00:00",
        "2025-12-30 00:00:00",
        "2026-01-01 00:00:00",
    )
]
ONE_MICROSECOND = timedelta(microseconds=1)
DURATIONS = [
    timedelta(seconds=seconds)
    for seconds in (0, 1, 60, 300, 1800, 3600, 7200, 86400, 720 * 3600)
]

AMOUNTS = [
    None,
    "0",
    "-20",
    "0.01",
    "10",
    "10",
    "250",
    "499.99",
    "500",
    "999.99",
    "1000",
    "12000.50",
]
CURRENCIES = [
    None,
    "NGN",
    " ngn ",
    "\tNaira",
    "\xa0Nigerian Naira\u2003",
    "nigerian  naira",
    "usd",
    "",
    " ",
    "₦",
]
COUNTRIES = [
    None,
    "Nigeria",
    "nigeria ",
    "Ghana",
    "",
    "Unknown",
    "Congo, Republic of the",
]
NAMES = [
    None,
    "",
    " \t",
    "mary-jane o'neil",
    "ÀDÉ\xa0ọlá",
    'ade "ace" 2nd',
    "x\\y_z.w",
    "É" * 4000 + '"' * 4000,
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-01-01",
    " 2025-01-01 10:00:00",
    "2025-01-01 10:00:00 ",
    "2025-1-1 10:00:00",
    "0000-01-01 10:00:00",
    "2025-02-30 10:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 10:00:60",
    "2025-01-01 10:00:00.",
    "2025-01-01 10:00:00.1234567",
    "2025-01-01 10:00:00+14:01",
    "2025-01-01 10:00:00 UTC",
    "２０２５-01-01 10:00:00",
]
BAD_FIELDS = [
    "NA",
    "#N/A N/A",
    "nan",
    "1e3",
    "+1",
    "1.",
    ".5",
    " 1",
    "1.00",
    "9" * 19,
    "99999999.995",
    "-0.005",
    "٤٢",
]


def _random_timestamp(random: Random) -> datetime:
    if random.random() < 0.3:
        return at("2025-01-01 00:00:00") + timedelta(
            minutes=random.randrange(365 * 24 * 60)
        )
    return (
        random.choice(BOUNDARY_TIMESTAMPS)
        + random.choice((-1, 1)) * random.choice(DURATIONS)
        + random.choice((-1, 0, 0, 1)) * ONE_MICROSECOND
    )


def _random_timestamp_string(random: Random, timestamp: datetime) -> str | None:
    if random.random() < 0.05:
        return random.choice(MALFORMED_TIMESTAMPS)
    tz_suffix, offset_minutes = random.choice(
        [("", 0), ("", 0), ("Z", 0), ("+01:00", 60), ("-00:30", -30), ("+14:00", 840)]
    )
    return (timestamp + timedelta(minutes=offset_minutes)).isoformat(
        random.choice(" T")
    ) + tz_suffix


def _random_customer_id(random: Random) -> int | None:
    return random.choice(
        [
            SKEWED_CUSTOMER_ID,
            random.choice(KNOWN_CUSTOMER_IDS[:30]),
            random.choice([*KNOWN_CUSTOMER_IDS[20:100], *UNKNOWN, None, None]),
        ]
    )


def _make_customer(random: Random, customer_id: int) -> tuple:
    name = random.choice([*NAMES, f"person {customer_id}"])
    email = random.choice(
        [None, " ", "Dealer@Shop.example ", f"P{customer_id}@mail.example"]
    )
    country = random.choice(COUNTRIES)
    if 40 <= customer_id < 110:
        # Build a long chain of transitive matches: each account shares its email with one neighbour and its name with the other.
        name = f"Link  {(customer_id + 1) // 2}"
        email = f"{customer_id // 2}@chain.example"
        country = None
    return customer_id, name, email, country, _random_timestamp(random)


def _make_transaction(random: Random, transaction_id: int) -> tuple:
    return (
        transaction_id,
        _random_customer_id(random),
        random.choice(AMOUNTS),
        random.choice(CURRENCIES),
        _random_timestamp(random),
    )


def _make_session(random: Random, session_id: int) -> tuple:
    start = _random_timestamp(random)
    end = (
        start
        + random.choice((1, 1, 1, -1)) * random.choice(DURATIONS)
        + random.choice((-1, 0, 0, 1)) * ONE_MICROSECOND
    )
    return (
        session_id,
        _random_customer_id(random),
        random.choice(AMOUNTS),
        _random_timestamp_string(random, start),
        _random_timestamp_string(random, end),
    )


def _make_rate(random: Random, rate_id: int) -> tuple:
    rate_date = random.choice(
        [None, *(_random_timestamp(random).date() for _ in range(9))]
    )
    return (
        rate_id,
        rate_date,
        random.choice(CURRENCIES),
        random.choice([None, "0", "-1", "0.5", "2.5", "1499.999999"]),
    )


def _make_csv_field(random: Random, value) -> str:
    if random.random() < 0.03:
        value = random.choice(BAD_FIELDS)
    elif isinstance(value, datetime):
        value = _random_timestamp_string(random, value)
    elif isinstance(value, int) and random.random() < 0.2:
        value = f"{value}.0"
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if '"' in text or "," in text or random.random() < 0.1
        else text
    )


def _make_csv_line(random: Random, values: list) -> str:
    line = ",".join(_make_csv_field(random, value) for value in values)
    malformed_lines = [
        "",
        line + ",",
        line.rpartition(",")[0],
        line + '"',
        '"' + line,
        line.replace(",", ',x"y', 1),
    ]
    return random.choice(malformed_lines) if random.random() < 0.06 else line


def _make_extract(
    random: Random,
    table_name: str,
    existing_rows: list[tuple],
    make_record,
    ids: list[int],
) -> list[tuple]:
    column_names = INPUT_SCHEMAS[table_name].names
    redelivered = [
        *random.sample(existing_rows, 40),
        *(make_record(random, record_id) for record_id in ids[:20]),
    ]
    rows = []
    # File names sort by code point, which differs from the delivery order.
    for file_stem, delivery_day in {
        "b": 5,
        "B": 12,
        "a": 12,
        "é": 19,
        "～": 26,
        "😀": 2,
        "renamed": 5,
        "headless": 5,
    }.items():
        column_order = random.sample(range(5), 5)
        header = ",".join(
            random.choice(("{}", '"{}"')).format(column_names[index])
            for index in column_order
        )
        records = [
            random.choice(
                [random.choice(redelivered), make_record(random, random.choice(ids))]
            )
            for _ in range(90)
        ]
        lines = [
            header,
            *(
                _make_csv_line(random, [record[index] for index in column_order])
                for record in records
            ),
            header,
        ]
        if file_stem == "renamed":
            lines[0] = header.replace("customer_id", "cust_no")
        rows += make_extract_rows(
            f"{file_stem}.csv", *lines, delivered=f"2026-01-{delivery_day:02d} 02:00:00"
        )[file_stem == "headless" :]
    rows += random.sample(rows, 60)
    random.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    customers = [
        _make_customer(random, customer_id) for customer_id in KNOWN_CUSTOMER_IDS
    ]

    boundary_ids = [
        boundary + offset
        for boundary in (-(2**48), -65536, 65536, 2**32, 2**48)
        for offset in (-2, -1, 0, 2)
    ]
    transaction_ids = [
        *random.sample(range(1600), 1500),
        *boundary_ids,
        -(2**63),
        2**63 - 1,
    ]
    billing = [
        _make_transaction(random, transaction_id) for transaction_id in transaction_ids
    ]
    revenue_by_customer = {
        110: "5000000",
        111: "5000000.01",
        112: "1000000",
        113: "1000000.01",
        114: "99999999.99",
    }
    billing += [
        (2000 + customer_id, customer_id, amount, "NGN", BOUNDARY_TIMESTAMPS[3])
        for customer_id, amount in revenue_by_customer.items()
    ]
    # Simulate a retry storm: one charge and one session duplicated under many IDs.
    retry_ids = range(100_000, 400_000, 250)
    billing += [
        (
            transaction_id,
            SKEWED_CUSTOMER_ID,
            "77",
            "NGN",
            BOUNDARY_TIMESTAMPS[5] + random.choice(DURATIONS),
        )
        for transaction_id in retry_ids
    ]
    sessions = [_make_session(random, session_id) for session_id in range(3000)]
    sessions += [
        (
            session_id,
            SKEWED_CUSTOMER_ID,
            "3",
            "2025-07-03 00:00:00",
            "2025-07-03 00:10:00",
        )
        for session_id in retry_ids
    ]

    return {
        "src_customers": customers,
        "src_billing_transactions": billing,
        "src_network_sessions": sessions,
        "customer_extract": _make_extract(
            random,
            "src_customers",
            customers,
            _make_customer,
            [*KNOWN_CUSTOMER_IDS[:60], 500, 600, 601],
        ),
        "billing_extract": _make_extract(
            random,
            "src_billing_transactions",
            billing,
            _make_transaction,
            [*range(1500, 1700)],
        ),
        "session_extract": _make_extract(
            random,
            "src_network_sessions",
            sessions,
            _make_session,
            [*range(2900, 3100)],
        ),
        "exchange_rates": [
            _make_rate(random, rate_id) for rate_id in random.sample(range(1000), 200)
        ],
    }
