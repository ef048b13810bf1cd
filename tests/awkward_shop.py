"""A small shop dataset dense with edge cases: low-cardinality ids, many ties and dirty values.

All customer data is synthetic, and the malformed values are intentional.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import make_line, write_test_dataset

DAYS = [f"2025-06-{day}" for day in (13, 16, 16, 17, 17, 19, 28)] + [
    "2025-07-31",
    "2025-08-01",
]
TYPICAL_VALUES = {
    "sale_date": DAYS,
    "total_amount": ["10.00", "19.99", "20.01", "0", "45.50"],
    "quantity": ["1", "1", "2", "3"],
    "discount_percent": ["0.00%", "10.00%", "25%", "50"],
    "country": ["Aland", "Borea", "Côte"],
    "category": ["Tops", "Tops", "Hats", "Bags"],
    "original_price": ["10.00", "10.00", "12.50"],
    "channel": ["Web", "App", "Kiosk"],
    "channel_campaigns": ["Spring", "Summer"],
}
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    " 7 ",
    "12.345",
    "-4.50",
    "-0.004",
    "1e2",
    ".5",
    "5.",
    "two",
]
EDGE_CASE_NUMBERS += [
    "19,99",
    "123456789.50",
    "99999999.995",
    "3000000000",
    "Infinity",
    "２",
]
EDGE_CASE_DATES = [
    None,
    "null",
    " 2025-06-16 ",
    "2025-06-17T23:30:00",
    "2025-02-30",
    "2025",
]
EDGE_CASE_DATES += ["1970-01-01", "0001-01-01", "1582-10-10", "9999-12-31"]
EDGE_CASE_NAMES = [
    None,
    "N/A",
    " ",
    "\tTops\n",
    "tops",
    "TOPS",
    "Côte",
    "côte",
    "A  b",
    "a b",
    " NA",
]
EDGE_CASE_TEXTS = [
    None,
    "None",
    " ",
    ' "x", \\ y ',
    "two\r\nlines",
    "ミルカゼ",
    "😀",
    "￮",
]
EDGE_CASE_VALUES = {
    **dict.fromkeys(
        ["total_amount", "quantity", "cost_price", "original_price"], EDGE_CASE_NUMBERS
    ),
    **dict.fromkeys(["sale_date", "signup_date"], EDGE_CASE_DATES),
    **dict.fromkeys(["country", "category", "brand", "color", "size"], EDGE_CASE_NAMES),
    **dict.fromkeys(["channel", "channel_campaigns"], EDGE_CASE_NAMES),
    **dict.fromkeys(
        ["first_name", "last_name", "gender", "product_name"], EDGE_CASE_TEXTS
    ),
    **dict.fromkeys(["item_id", "sale_id", "customer_id", "product_id"], (None,)),
    "discount_percent": [
        None,
        "%",
        " 12,5 %",
        "150%",
        "-5%",
        "12.345%",
        "1e1%",
        "10%%",
        "NaN%",
    ],
    "email": [None, "2@shop.example", " 3@SHOP.example", "none@shop.example", " "],
}


def generate_edge_case_feed(seed: int = 7, num_lines: int = 600) -> list[dict]:
    rng = random.Random(seed)
    feed = []
    for n in range(num_lines):
        record = make_line(
            rng.randrange(1, 160),
            rng.randrange(40, 90),
            customer_id=rng.choice([1, None, *range(1, 16)]),
            product_id=rng.choice([1, 1, 1, *range(1, 14)]),
            **{name: rng.choice(values) for name, values in TYPICAL_VALUES.items()},
        )
        record |= {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.04
        }
        if feed and rng.random() < 0.05:
            record = dict(rng.choice(feed))
        received_at = datetime(2025, 6, 13) + timedelta(hours=1.5 * n)
        feed.append(record | {"line_no": 3 * n - 50, "received_at": received_at})
    rng.shuffle(feed)
    return feed


def write_edge_case_shop(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    choice, randrange = rng.choice, rng.randrange
    # Foreign keys also take a value just above the referenced table's highest id, creating orphans.
    return write_test_dataset(
        folder,
        generate_edge_case_feed(seed),
        dim_channel=[(4, "Web"), (2, "App"), (1, "Unused")],
        dim_campaign=[
            (9, 4, "Spring"),
            (3, 2, "Spring"),
            (5, 5, "Summer"),
            (6, 1, "Idle"),
        ],
        dim_category=[(2, "Tops"), (10, "Hats"), (4, " Bags")],
        dim_size=[(5, "M"), (1, "8"), (2, "08")],
        dim_country=[(6, "Aland"), (3, "Côte")],
        dim_customer=[
            (
                *(n, "Ada", choice(["Moss", None])),
                choice([f"{n}@shop.example"] * 3 + [None, "none@shop.example"]),
                *(choice(["F", "f", None]), choice(["25-34", None])),
                choice([date(2024, 1, 2), date(2025, 3, 31), None]),
                choice([6, 6, 6, 3, 3, 7, None]),
            )
            for n in range(1, 13)
        ],
        dim_product=[
            (
                *(n, choice(["Linen Tee", "Wool Cap"]), choice([2, 2, 10, 10, 4, 11])),
                *(choice([7] * 9 + [8]), 3, choice([5, 1, 2])),
                *(
                    choice(["4.00", "9.00", "-1.00", None]),
                    choice(["10.00", "10.00", "12.50", None]),
                ),
            )
            for n in range(1, 12)
        ],
        fact_sale=[
            (
                n,
                date(2025, 6, 16)
                - timedelta(choice([0, 3, randrange(200), randrange(200)])),
                choice(
                    [
                        "10.00",
                        "10.00",
                        "10.01",
                        "19.99",
                        "20.00",
                        "-5.00",
                        "0",
                        "2000.00",
                    ]
                ),
                *(choice([1, 1, 1, *range(1, 15)]), choice([9, 9, 9, 3, 3, 5, 10])),
            )
            for n in range(1, 61)
        ],
        fact_sale_item=[
            (
                *(
                    n,
                    choice(
                        [1, 1 + randrange(65), 1 + randrange(65), 1 + randrange(29)]
                    ),
                ),
                *(choice([1, 1, *range(1, 13)]), choice([1, 1, 1, 2, 3, 0, -1])),
                choice(["0", "0", "0.1", "0.25", "0.5", "0.5001", "1.5"]),
            )
            for n in range(100, 340)
        ],
    )
