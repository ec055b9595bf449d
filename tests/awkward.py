"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime

from tests.support import timestamp_at, candle

INVALID_CLOSES = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
INVALID_NUMBERS = (
    None,
    "",
    "n/a",
    "1,204.50",
    "NaN",
    "1e999",
    "1d",
    "0x10",
    True,
    [1],
    {"value": 1},
)
INVALID_JSON_DOCUMENTS = (
    None,
    "",
    "null",
    "7",
    "<html>",
    '{"id": "A-USD"',
    '[{"id": "A-USD"}]',
    '{"id": "A-USD"} tail',
    "{}",
)
INVALID_TIMESTAMPS = ("2025-02-04", "soon", None)
TIMESTAMPS = (
    "2025-02-04T03:05:40.570720",
    "2025-02-04T23:30:00-02:00",
    "2025-02-05T00:00:00Z",
    *INVALID_TIMESTAMPS,
)
BIDS = ("1.99", " 1.5 ", 2, "2.5", "0", "n/a", None)
CORRELATED_PAIRS = (
    "A-USD",
    "a-usd",
    " A-USD",
    "B-C-USD",
    "Ø-USD",
    "￮-USD",
    "\U0001f600-USD",
)
UNCORRELATED_PAIRS = ("L1-USD", "L2-EUR", "L3-USD", "NODASH")
PRODUCTS = (
    "BTC-USD",
    *CORRELATED_PAIRS,
    *UNCORRELATED_PAIRS,
    *(f"P{number}-USD" for number in range(18)),
)
DAYS = 90


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "historical_data": _generate_history(rng),
        "market_data": _generate_snapshots(rng),
        "candle_messages": _generate_topic_messages(
            rng, _generate_candle_payloads(rng)
        ),
        "market_messages": _generate_topic_messages(
            rng, _generate_market_payloads(rng)
        ),
        "product_listings": _generate_listings(rng),
        "stats_responses": _generate_responses(rng, "volume_30day"),
        "ticker_responses": _generate_responses(rng, "price"),
        "candle_responses": _generate_candle_responses(rng),
    }


def _generate_history(rng: random.Random) -> list[tuple]:
    """Generate daily series with gaps, outliers, flat closes, duplicates and a dense range across a block boundary."""
    times = sorted(
        {timestamp_at(days=day) for day in range(DAYS)}
        | {timestamp_at(days=16, minutes=20 * step) for step in range(150)}
    )
    market_returns = [rng.gauss(0, 0.03) for _ in times]
    points = []
    for pair in ("BTC-USD", *CORRELATED_PAIRS, *UNCORRELATED_PAIRS):
        price = rng.choice([1e-6, 1.0, 50_000.0])
        for time, market_return in zip(times, market_returns, strict=True):
            price *= 1 + (
                rng.gauss(0, 0.03)
                if pair in UNCORRELATED_PAIRS
                else market_return + rng.gauss(0, 0.014)
            )
            if rng.random() > 0.04:
                points.append(
                    (
                        pair,
                        time,
                        price if rng.random() > 0.03 else rng.choice(INVALID_CLOSES),
                    )
                )
    points += [("FLAT-USD", time, 0.1) for time in times]
    points += [
        (
            "WILD-USD",
            time,
            1e9 if time == timestamp_at(days=3) else rng.uniform(1, 1.001),
        )
        for time in times
    ]
    points += [
        ("SPARSE-USD", timestamp_at(days=-45 * step), 5.0 + step % 3)
        for step in range(12)
    ]
    points += [("SPARSE-USD", datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC), 4.0)]
    points += [
        ("NULLFIRST-USD", timestamp_at(hours=hour), close)
        for hour, close in enumerate([None, 5.0, 6.0])
    ]
    points += [
        ("ZEROFIRST-USD", timestamp_at(hours=hour), close)
        for hour, close in enumerate([0.0, -1.0, 1.0, 2.0])
    ]
    points += [
        ("TICK-USD", timestamp_at(days=1, microseconds=step - 2), 2.0 + step)
        for step in range(5)
    ]
    points += [
        ("BTC-USD", timestamp_at(days=40, minutes=1), rng.choice([1.0, 2.0, None]))
        for _ in range(1500)
    ]
    points += [
        ("BTC-USD", timestamp_at(days=40, hours=23), close)
        for pair, time, close in points[:240]
        if time == timestamp_at(days=40)
    ]
    duplicates = rng.sample(points[:2000], 300)
    points += [
        (pair, time, close and close * rng.choice([1, 1.001]))
        for pair, time, close in duplicates
    ]
    load_times = (
        None,
        timestamp_at(days=100),
        timestamp_at(days=103),
        timestamp_at(days=103, microseconds=1),
        timestamp_at(days=110),
    )
    return [
        (
            *point,
            rng.choice(load_times),
            rng.choice([None, timestamp_at().date(), timestamp_at(days=1).date()]),
        )
        for point in points
    ]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    def generate_metric() -> float | None:
        return (
            rng.choice(INVALID_CLOSES)
            if rng.random() < 0.1
            else float(rng.randint(1, 4))
        )

    return [
        (
            pair,
            pair.partition("-")[0],
            rng.choice(["USD"] * 12 + ["usd", None]),
            rng.choice(["Name"] * 8 + ["Ñame", None]),
            rng.choice(["online"] * 8 + ["ONLINE ", None]),
            generate_metric(),
            generate_metric(),
            rng.choice([1, None]),
            rng.choice(
                [
                    timestamp_at(days=day),
                    timestamp_at(days=day),
                    timestamp_at(days=day, hours=25),
                    None,
                ]
            ),
            rng.choice([timestamp_at(days=day).date()] * 15 + [None]),
        )
        for day in (14, 15, 16, 17, 21, 22, 60)
        for pair in PRODUCTS
        for _ in range(rng.choice([0, 1, 1, 2, 2, 2, 3]))
    ]


def _fuzz_number(rng: random.Random, value: float) -> object:
    """Return the value as a number or a possibly padded string, or occasionally return an invalid value."""
    return (
        rng.choice(INVALID_NUMBERS)
        if rng.random() < 0.08
        else rng.choice([value, value, str(value), f" {value} "])
    )


def _drop_random_fields(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() > 0.06}


def _generate_candle_payloads(rng: random.Random) -> list[dict]:
    """Generate hourly weekend candles, duplicated with conflicting closes, plus some widely spaced candles."""
    times = [timestamp_at(days=6, hours=hour) for hour in range(16, 34)] + [
        timestamp_at(days=-20 * step) for step in range(6)
    ]
    payloads = [
        candle(pair, rng.choice(times), _fuzz_number(rng, rng.randint(95, 105)))
        | {"ingestion_timestamp": rng.choice(TIMESTAMPS)}
        for pair in rng.choices(
            ["BTC-USD", "A-USD", "Ø-USD", "", 5, None], [8, 6, 3, 1, 1, 1], k=300
        )
    ]
    edge_case_times = (
        0,
        -1,
        1.5,
        "1704067200",
        " 1704067200 ",
        "",
        None,
        "soon",
        9_999_999_999,
        1_704_067_200_000,
        10**30,
    )
    extra_fields = {"trace": {"id": "inner"}, "note": ""}
    payloads += [
        {"id": "A-USD", "timestamp": time, "close": 7, **extra_fields}
        for time in edge_case_times
    ]
    return [_drop_random_fields(rng, payload) for payload in payloads]


def _generate_market_payloads(rng: random.Random) -> list[dict]:
    payloads = [
        {
            "id": pair,
            **rng.choice([{"base_currency": "A"}, {"base_currency": None}, {}]),
            "quote_currency": rng.choice(["USD", "USD", "USD", "EUR", 1]),
            "status": rng.choice(["online", " Offline", None, False]),
            "price": _fuzz_number(rng, rng.randint(1, 5)),
            "volume_30d": _fuzz_number(rng, rng.randint(1, 5)),
            "rank": rng.choice([3, " 4 ", 2.5, "first", 2**63]),
            "ingestion_timestamp": rng.choice(
                [*TIMESTAMPS, "2024-01-15T00:00:00", "2024-01-15T12:00:00"]
            ),
            "limit_only": None,
        }
        for pair in rng.choices([*PRODUCTS, None], k=400)
    ]
    return [_drop_random_fields(rng, payload) for payload in payloads]


def _generate_topic_messages(rng: random.Random, payloads: list[dict]) -> list[tuple]:
    """Generate messages in random order, with tied timestamps and gaps of exactly and just over 30 minutes."""
    texts = [
        json.dumps(payload, ensure_ascii=rng.random() < 0.5) for payload in payloads
    ] + list(INVALID_JSON_DOCUMENTS)
    encoded = [None if text is None else text.encode() for text in texts] + [
        b'{"id": "\xff-USD", "timestamp": 1}'
    ]
    rng.shuffle(encoded)
    return [
        (
            offset,
            rng.randrange(3),
            timestamp_at(
                days=400, minutes=15 * rng.randrange(200), microseconds=offset % 2
            ),
            key,
            value,
        )
        for offset, value in enumerate(encoded)
        for key in [rng.choice([b"BTC-USD", b"\xff", None, str(offset).encode()])]
    ]


def _generate_listings(rng: random.Random) -> list[tuple]:
    """Generate listings for USD-quoted products and for a currency chain with a cycle and a dead end."""
    pairs = [(f"C{i}", "USD") for i in range(30)] * 2 + [
        ("USD", "C1"),
        ("X", "Y"),
        ("Y", "X"),
        ("N", None),
    ]
    pairs += [
        (f"D{depth}", quote)
        for depth in range(1, 5)
        for quote in (f"D{depth - 1}", f"D{depth + 1}")
    ]
    pairs += [("D0", f"C{i}") for i in range(4)]
    rows = []
    for run in range(3):
        listings = [
            {"id": f"{base}-{quote}", "base_currency": base, "quote_currency": quote}
            | {"quote_increment": _fuzz_number(rng, 0.01)}
            for base, quote in pairs
        ]
        listings += [
            {"id": pair, "quote_currency": "USD", "status": 1} for pair in ("", None, 5)
        ]
        bodies = [
            json.dumps(_drop_random_fields(rng, listing)) for listing in listings
        ] + list(INVALID_JSON_DOCUMENTS)
        rng.shuffle(bodies)
        rows += [
            (timestamp_at(hours=13 * run, microseconds=7), body) for body in bodies
        ]
    return [
        (row_id, *row)
        for row_id, row in enumerate([*rows, (timestamp_at(days=9), None)])
    ]


def _generate_responses(rng: random.Random, field: str) -> list[tuple]:
    products = [f"C{i}-USD" for i in range(30)] + [
        "USD-C1",
        "X-Y",
        "Y-X",
        "N-None",
        "UNLISTED-USD",
    ]
    products += [
        f"D{depth}-D{depth + step}" for depth in range(1, 5) for step in (-1, 1)
    ]
    products += [f"D0-C{i}" for i in range(4)]
    rows = []
    for run in range(3):
        for product in products + rng.sample(products, 10):
            quote = {"bid": BIDS[len(rows) % len(BIDS)], "ask": "2.0"}
            body = json.dumps(
                _drop_random_fields(
                    rng, {field: _fuzz_number(rng, rng.randint(1, 5)), "other": "1"}
                )
                | quote
            )
            status = rng.choice([200] * 40 + [None, 404, 429, 500])
            run_time = timestamp_at(hours=13 * run, microseconds=7)
            received_body = (
                body if rng.random() > 0.06 else rng.choice(INVALID_JSON_DOCUMENTS)
            )
            rows.append((run_time, product, run_time, status, received_body))
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_candle_responses(rng: random.Random) -> list[tuple]:
    def generate_candle() -> list:
        time = _fuzz_number(rng, int(timestamp_at(hours=rng.randrange(48)).timestamp()))
        low = rng.choice([1, 1, 1, 0])
        open_price = rng.randint(1, 10)
        close = _fuzz_number(rng, rng.randint(3, 30) / 4)
        return [time, low, 9, open_price, close, rng.randint(-1, 5)]

    payloads = [[generate_candle() for _ in range(12)] for _ in range(14)]
    payloads += [
        [],
        [generate_candle()[:5]],
        [generate_candle()[:3], generate_candle()],
        [generate_candle(), None],
        [generate_candle(), "text"],
    ]
    payloads += [[[*generate_candle(), 1]], [[-5] * 6]]
    bodies = [json.dumps(payload) for payload in payloads] + list(
        INVALID_JSON_DOCUMENTS
    )
    rows = []
    for row_id, body in enumerate(bodies):
        pair = rng.choice(["BTC-USD", "NEW-USD"])
        granularity = rng.choice([60, 3600])
        fetched_at = timestamp_at(days=rng.choice([100, 120]))
        status = {0: None, 1: 429}.get(row_id, 200)
        rows.append(
            (
                row_id,
                timestamp_at(days=row_id % 2),
                pair,
                timestamp_at(),
                timestamp_at(days=7),
                granularity,
                fetched_at,
                status,
                body,
            )
        )
    return rows
