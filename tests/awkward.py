"""Synthetic tables covering the edge cases that the schemas allow.

The data is skewed: one user, one order ID, one day and one total each account for about a third of
the rows. Low-cardinality values produce many ties and duplicates, and timestamps fall on or near
window boundaries.
"""

import datetime
import json
import random

from tests.builders import alert, as_line, time_at, day_path, order

HOT_USER_ID = 7
HOT_ORDER_ID = 1_000_001

TOTALS = (
    None,
    "0",
    "-4.50",
    "0.01",
    "19.99",
    "100",
    "300",
    "400",
    "499.99",
    "500",
    "500.01",
)
ITEM_COUNTS = (None, -1, 0, 1, 1, 1, 2, 3, 4, 7, 8, 12, 20)
COMMON_REASONS = ("Importe alto", "Señal débil", "Cupón repetido", "Ráfaga")
EDGE_CASE_REASONS = (
    None,
    "",
    "  ",
    " Importe  alto\t",
    "IMPORTE ALTO",
    "Señal débil",
    "Regla 12: 3 intentos",
    'con "comillas", coma y \\ barra',
    "termina en barra\\",
    "dos\nlíneas",
    "dos\r\nlíneas",
    "🚩 revisar",
    "Ｒafaga",
)
EDGE_CASE_TIMES = (
    None,
    [],
    [2026, 3, 8, 2, 30],
    [2026, 3, 8, 2, 30, 0],
    [2025, 11, 2, 1, 30, 0, None],
    [2026, 3, 4, 23, 59, 59, 999_999_999],
    [2026, 3, 4, 10, 11, 60, 0, 9],
    [2026, 3, 4, 10, 11, 60, 5000],
    [2026, 2, 30, 0, 0, 0, 0],
    [2026, None, 4, 0, 0, 0, 0],
    [1969, 12, 31, 23, 59, 59, 500],
)
# Deliberately malformed records.
EDGE_CASE_LINES = (
    "",
    " \t",
    "{}",
    "[]",
    "null",
    "12",
    '"text"',
    "{junk",
    "[1,2]",
    '[{"orderId":4},2]',
    '[{"orderId":4,"total":1},{"orderId":"5","total":2.005}]',
    '{"orderId":"7","userId":7.0,"total":"99.10","itemCount":3000000000,"razones":"one"}',
    '{"orderId":1,"orderId":"x","userId":2}',
    '{"orderId":15,"total":900,"createdAt":[2026 3],"userId":1}',
    '{"orderId":3,"total":5,"createdAt":[2026,x],"userId":3}',
    '[{"orderId":1000001,"userId":86},{"orderId":17,"userId":1},{"orderId":1000001}]',
    '{"OrderID":8,"more":{"orderId":1,"list":[true]},"flag":false,"":null}',
    '{"orderId":1,"orderId":2,"storedAt":"2026-02-30 00:00:00","total":1e3}',
    '{"orderId":3,"storedAt":"2026-03-08T02:30:00.5","createdAt":[2026,"x"],"userId":9} again',
    '{"\\u006frderId":6,"total":99999999999999999.1,"razones":["\\u00f1\\n",null]}{"orderId":9}',
)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    orders = [_random_order(rng) for _ in range(1200)] + _build_fraud_rings()
    alerts = [_random_alert(rng, rng.choice(orders)) for _ in range(500)]
    orders, alerts = _corrupt_events(rng, orders, "created_at"), _corrupt_events(
        rng, alerts, "detected_at"
    )
    new_orders = rng.sample(orders, 80) + [_random_order(rng) for _ in range(80)]
    new_alerts = rng.sample(alerts, 80) + [
        _random_alert(rng, _random_order(rng)) for _ in range(80)
    ]
    prices = (None, float("nan"), float("inf"), 1e16, 1.005, 2.675, -0.125, 12345.6)
    dates = (
        None,
        datetime.datetime(2026, 3, 8, 2, 30, 0, 7),
        datetime.datetime(1969, 7, 1, 5),
    )
    return {
        "order_history": orders,
        "alert_history": alerts,
        "order_files": _files(rng, "orders", new_orders),
        "alert_files": _files(rng, "alerts", new_alerts),
        "orders": [
            dict(
                o_orderkey=n,
                o_custkey=n or None,
                o_totalprice=price,
                o_orderdate=dates[n % 3],
            )
            for n, price in enumerate(prices)
        ],
        "lineitem": [{"l_orderkey": key} for key in (1, 1, 1, 2, 99)],
    }


def _random_order(rng: random.Random) -> dict:
    def skewed_choice(hot_value: object, *others: object) -> object:
        return hot_value if rng.random() < 1 / 3 else rng.choice(others)

    boundary_id = rng.choice((-65, -64, -1, 0, 63, 64, 2**63 - 1, -(2**63)))
    event_time = time_at(
        days=skewed_choice(6, *range(-9, 32)),
        minutes=10 * rng.randrange(-72, 72),
        seconds=rng.choice((0, 0, 0, 60)),
        microseconds=rng.choice((0, 0, 1)),
    )
    return order(
        skewed_choice(
            HOT_ORDER_ID, boundary_id, *rng.sample(range(1_000_000, 1_000_900), 30)
        ),
        skewed_choice(HOT_USER_ID, *range(-3, 30)),
        skewed_choice(
            "450", *TOTALS, *(f"{rng.lognormvariate(4, 2):.2f}" for _ in range(9))
        ),
        rng.choice(ITEM_COUNTS),
        event_time,
        stored_at=_jitter_time(
            rng, event_time, 0, 0, 299, 300, 86_400, 86_401, -18_000
        ),
    )


def _build_fraud_rings() -> list[dict]:
    """Build matching orders for a large user cluster, a smaller overlapping one and a pair chain."""
    clusters = [(user, 0) for user in range(100, 400)] + [
        (user, 1) for user in range(390, 420)
    ]
    chain = [
        (418 + step + offset, 2 + step) for step in range(25) for offset in range(2)
    ]
    return [
        order(2_000_000 + index, user, "5", time=time_at(minutes=minute))
        for index, (user, minute) in enumerate(clusters + chain)
    ]


def _random_alert(rng: random.Random, source_order: dict) -> dict:
    *time_parts, nanos = source_order["created_at"]
    reasons = rng.choices(COMMON_REASONS * 6 + EDGE_CASE_REASONS, k=rng.randrange(5))
    return alert(
        (
            source_order["order_id"]
            if rng.random() < 0.9
            else rng.randrange(999_900, 1_001_000)
        ),
        source_order["user_id"] if rng.random() < 0.9 else HOT_USER_ID,
        source_order["total"] if rng.random() < 0.9 else rng.choice(TOTALS),
        reasons,
        _jitter_time(
            rng,
            datetime.datetime(*time_parts, nanos // 1000),
            -600,
            0,
            0,
            599.999999,
            600,
            3600,
        ),
        folder_date=source_order["folder_date"],
    )


def _jitter_time(
    rng: random.Random, time: datetime.datetime, *offset_seconds: float
) -> datetime.datetime:
    return time + datetime.timedelta(seconds=rng.choice(offset_seconds))


def _corrupt_events(
    rng: random.Random, events: list[dict], time_col: str
) -> list[dict]:
    """Inject nulls and malformed timestamps, then append empty rows and many duplicates."""
    fields = [name for name in events[0] if name != "folder_date"]
    corrupted = [
        event
        | {name: None for name in fields if rng.random() < 0.03}
        | ({time_col: rng.choice(EDGE_CASE_TIMES)} if rng.random() < 0.04 else {})
        for event in events
    ]
    null_row = events[0] | dict.fromkeys(fields)
    return [
        *corrupted,
        null_row,
        null_row,
        *rng.sample(corrupted, 30),
        *[events[1]] * (len(events) // 4),
    ]


def _files(rng: random.Random, prefix: str, events: list[dict]) -> list[dict]:
    lines = [as_line(event) for event in events]
    malformed_lines = [
        lines[0][:70],
        json.dumps(json.loads(lines[1]), indent=2),
        *EDGE_CASE_LINES,
    ]
    lines = rng.sample(lines + malformed_lines, len(lines) + len(malformed_lines))
    text_by_path = {
        f"{prefix}/undated.json": f"{lines[0]}\n{lines[1]}",
        day_path(prefix, time_at(days=14), "empty.json"): "",
        day_path(prefix, time_at(days=15), "_hidden.json"): lines[2],
        day_path(prefix, time_at(days=27), ".upload.tmp"): lines[3],
        day_path(prefix, time_at(days=27), "twice.txt"): "\n".join(lines[4:9]),
        day_path(f"{prefix}-bulk", time_at(days=27), "twice.txt"): "\n".join(
            lines[4:9]
        ),
    }
    for start in range(0, len(lines), 4):
        partition = rng.choice((prefix, f"{prefix}-bulk")), time_at(
            days=rng.randrange(18, 36, 2)
        )
        line_ending = rng.choice(("\n", "\r\n", "\r"))
        text = line_ending.join(lines[start : start + 4]) + rng.choice(
            ("", line_ending)
        )
        text_by_path[day_path(*partition, f"part-{start}.json")] = text
    return [
        {
            "file_path": path,
            "modified_at": time_at(days=rng.randrange(16, 36)),
            "file_text": text,
        }
        for path, text in text_by_path.items()
    ]
