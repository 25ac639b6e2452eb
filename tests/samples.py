"""Sample input tables for the tests. All stores, people and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

SMALL_CHAIN_DATE = date(2024, 3, 1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def line(sales_code, sale_ts, store_id, product_id, quantity, received=None) -> tuple:
    """Build a ``till_lines`` row. ``received`` defaults to the sale timestamp."""
    return (
        sales_code,
        sale_ts and at(sale_ts),
        store_id,
        product_id,
        quantity,
        at(received or sale_ts),
    )


def make_small_chain() -> dict[str, list[tuple]]:
    """Build tables for six stores whose ``SMALL_CHAIN_DATE`` metrics can be verified by hand."""
    return {
        "stores": [
            ("S01", "North Market"),
            ("S02", "River Walk"),
            ("S03", "The Old Mill"),
            ("S04", "Hill Top"),
            ("S05", "Quiet Corner"),
            ("S06", "Sample Room"),
        ],
        "products": [
            ("X1", "Coat", Decimal(500)),
            ("X2", "Shirt", Decimal(250)),
            ("X3", "Cap", Decimal(150)),
            ("X4", "Socks", Decimal(100)),
            ("X5", "Suit", Decimal(1650)),
            ("X6", "Swatch", None),
        ],
        "recipients": [
            (1, "S01", "Ari Lane", "email+ari@address.example"),
            (2, "S02", "Bo", "email+bo@address.example"),
            (3, "S03", "Cy de la Cruz", "cy@example.org"),
            (4, "S04", "Dee Park", "email+dee@address.example"),
            (5, "S05", "Em Stone", "email+em@address.example"),
            (6, "BOARD", "Board", "email+board@address.example"),
            (7, "BOARD", "Deputy Board", "email+deputy@address.example"),
        ],
        "till_lines": [
            # S01 meets every daily target exactly.
            line(1, "2024-03-01", "S01", "X1", 1),
            line(1, "2024-03-01", "S01", "X2", 1),
            line(2, "2024-03-01", "S01", "X3", 1),
            line(2, "2024-03-01", "S01", "X4", 1),
            # Date boundaries: start of the year, previous year, and the day after the report date.
            line(3, "2024-01-01", "S01", "X5", 1000),
            line(4, "2023-12-31", "S01", "X1", 9),
            line(5, "2024-03-02", "S01", "X1", 9),
            # S02 sells an unknown product and has two lines with non-midnight timestamps.
            line(6, "2024-03-01", "S02", "X2", 1),
            line(7, "2024-03-01", "S02", "X9", 1),
            line(8, "2024-03-01 10:30", "S02", "X1", 1),
            line(9, "2024-02-29 10:30", "S02", "X4", 2),
            # A return makes S03 tie with S02.
            line(10, "2024-03-01", "S03", "X1", 1),
            line(11, "2024-03-01", "S03", "X2", -1),
            # S04 has a duplicate line and no sales on the report date.
            line(12, "2024-02-10", "S04", "X3", 1),
            line(12, "2024-02-10", "S04", "X3", 1),
            # In order: only an unknown product, only a null price, unknown store, null store.
            line(13, "2024-03-01", "S05", "X9", 1),
            line(14, "2024-02-01", "S06", "X6", 3),
            line(15, "2024-03-01", "S99", "X1", 4),
            line(16, "2024-03-01", None, "X1", 1),
        ],
    }


_STORE_NAMES = {
    "A": "Große Straße",
    "a": "GROSSE STRASSE",
    "B": "Mill & <Sons>",
    "C": "../up",
    "D": None,
    "E": "Οδός Ερμού ΟΔΟΣ",
    "É": " Two  Spaces ",
    "😀": "x" * 201,
    "Ａ": "Wide",
    "": "No Id",
    "ALL": "All Saints",
    "BOARD": "Head Office",
    "IDLE": "Never Opened",
}
_SALES_STORE_IDS = [*list(_STORE_NAMES)[:-1], "A", "A", "A", " b ", "NEW", None]
_PRODUCTS = [*(f"P{i}" for i in range(9)), "P0", "p1", " P2", "", "Ü", "GONE", None]
_PRICES = [
    *map(Decimal, ("0", "0.05", "100.10", "250", "250", "500", "999.99", "-5")),
    None,
]
_BOUNDARY_DATES = [
    *(
        "2023-01-01",
        "2023-11-29",
        "2023-11-30",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
    ),
    *(
        "2024-03-10",
        "2024-11-03",
        "2024-11-28",
        "2024-11-29",
        "2024-11-29",
        "2024-11-30",
    ),
    *("2024-12-31", "2025-01-01"),
]
_TICK = timedelta(microseconds=1)


def messy_chain(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with frequent nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        any_day = at("2023-10-01") + timedelta(rng.randrange(460))
        recent_day = at("2024-09-01") + timedelta(rng.randrange(90))
        time_of_day = choice(
            [timedelta(0)] * 6 + [_TICK, timedelta(hours=0.5), timedelta(1) - _TICK]
        )
        return (
            choice([at(choice(_BOUNDARY_DATES)), any_day, recent_day, recent_day])
            + time_of_day
        )

    def random_offset(*hour_options: int) -> timedelta:
        return timedelta(hours=choice(hour_options)) + choice([-1, 0, 0, 0, 1]) * _TICK

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def add_duplicates(records: list[tuple]) -> list[tuple]:
        return records + rng.sample(records, len(records) // 8)

    lines = []
    for _ in range(1200):
        sale_ts = random_timestamp()
        store_id = choice(_SALES_STORE_IDS)
        sales_code = None if store_id == "D" else maybe_null(rng.randrange(400))
        received = sale_ts + random_offset(-20, 0, 20, 20, 30, 72, 1000)
        for _ in range(choice([1, 1, 2, 3, 4, 5, 16])):
            quantity = maybe_null(choice([1, 1, 1, 2, 4, 0, -1, -6, 400]))
            lines.append(
                (
                    sales_code,
                    maybe_null(sale_ts),
                    store_id,
                    choice(_PRODUCTS),
                    quantity,
                    received,
                )
            )
    lines += [
        (*row[:5], row[5] + random_offset(0, 48)) for row in rng.sample(lines, 100)
    ]

    corrections = []
    for i in range(150):
        sales_code, sale_ts, store_id, _, _, received = choice(lines[:300])
        corrected_lines = [
            (choice(_PRODUCTS), maybe_null(choice([1, -2])))
            for _ in range(choice([0, 1, 3]))
        ]
        corrected_at = received + random_offset(-24, 1, 1, 168, 500)
        corrected_lines = maybe_null([*map(maybe_null, corrected_lines)])
        corrections.append(
            (i, sales_code, store_id, sale_ts, corrected_at, corrected_lines)
        )

    price_edits = [
        (
            i,
            choice([*_PRODUCTS, *["P0"] * 8, "FRESH"]),
            maybe_null(random_timestamp()),
            maybe_null("Renamed"),
            choice(_PRICES),
            maybe_null(rng.random() < 0.15),
        )
        for i in range(400)
    ]
    addresses = [
        "email+a@address.example",
        " EMAIL+a@address.example",
        "b@example.org",
        "",
        " ",
    ]
    addresses += [
        "email+@address.example; email+$1@address.example",
        "email+\n@address.example",
    ]
    recipients = [
        (
            3 * i,
            choice([*_SALES_STORE_IDS, "Board", "IDLE"]),
            choice(["Ann Lee", "Bo", " Cy", "<b> Bold", "", None]),
            choice([*addresses, None]),
        )
        for i in range(50)
    ]
    mail_log = [
        (
            i,
            random_timestamp(),
            date(2024, 11, choice([20, 27, 28, 29, 30])),
            *choice(recipients)[1::2],
            maybe_null(choice(["sent", "failed", "failed", "previewed", "Sent"])),
            maybe_null("refused"),
        )
        for i in range(200)
    ]
    catalog_ids = [
        product_id
        for product_id in _PRODUCTS
        if product_id not in ("GONE", "p1", " P2")
    ]
    return {
        "till_lines": lines,
        "products": [
            (key, maybe_null("Item & <Co>"), choice(_PRICES))
            for key in catalog_ids + catalog_ids[:3]
        ],
        "stores": list(_STORE_NAMES.items()),
        "recipients": recipients,
        "sale_corrections": add_duplicates(corrections),
        "price_edits": add_duplicates(
            [edit for edit in price_edits if edit[1] != "P2"]
        ),
        "mail_log": add_duplicates(mail_log),
        "till_feed": add_duplicates(
            [(i, random_timestamp(), _random_feed_record(rng)) for i in range(600)]
        ),
        "store_targets": add_duplicates(
            [(i, *_random_store_target(rng)) for i in range(250)]
        ),
    }


def _random_store_target(rng: random.Random) -> tuple:
    days = [date(2024, 1, 1), date(2024, 11, 29), date(2024, 11, 30), None]
    periods = ["daily", "daily", "ytd", "ytd", "YTD", None]
    kpis = ["revenue", "distinct_products", "avg_ticket", "margin"]
    target_values = [*_PRICES, Decimal("3.50"), Decimal(90_000)]
    return tuple(
        map(rng.choice, (_SALES_STORE_IDS, periods, kpis, target_values, days))
    )


def _random_feed_record(rng: random.Random) -> str | None:
    """Generate a raw till feed record that is often deliberately malformed."""
    numbers = [
        "7",
        "7",
        " -12 ",
        "",
        "007",
        "9223372036854775807",
        "-9223372036854775808",
    ] * 3
    numbers += [
        "9223372036854775808",
        "+1",
        "1.0",
        "1e3",
        "two",
        "٣",
        "1\n",
        "\t1",
        "-",
    ]
    dates = ["2024-11-29", "2024/02/29", " 2024-03-10 00:30:00 ", "", "0001-01-01"] * 3
    dates += [
        "2023-02-29",
        "2024-1-5",
        "2024/11/29 10:30:00",
        "2024-11-29 24:00:00",
        "0000-01-01",
    ]
    dates += [
        "2024-11-29T10:30:00",
        "2024-11-29 10:30:60",
        "2024-11/29",
        "2024-11-29\n",
    ]
    ids = ["S1", " s 1 ", "NA", "", '"q"']
    fields = [
        rng.choice(values) for values in (numbers, dates, ids, ids, numbers, numbers)
    ]
    return rng.choice(
        [",".join(fields[:5])] * 12 + [",".join(fields), fields[0], "", None]
    )
