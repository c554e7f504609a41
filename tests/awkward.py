"""Small random tables of edge cases: key collisions, many nulls, ties and unusual strings.

All names, addresses and malformed strings are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone

from starloom.model import DATASETS

CUSTOMER_IDS = ["", " ", "C1", "é", "￿", "😀", *(f"c{n}" for n in range(24))]
PRODUCT_IDS = ["", "p1", *(f"P{n}" for n in range(10))]
ORDER_IDS = ["", "O1", "￿", "😀", *(f"o{n}" for n in range(90))]
NAMES = [
    *(None, "", " ", "Asha", "asha ", "ASHA", "Asa", "Ashá", "Ash😀", "sAha", "A", "B"),
    *("#1", "\\N"),
    *(
        'Rao, "Ravi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "\n",
    ),
    *(
        "nul\0",
        "﻿mark",
        "\ttab",
        "x" * 200,
        "x" * 64 + "y" + "x" * 135,
        "x" * 199,
        "null",
    ),
]
EMAILS = [
    None,
    "",
    " ",
    "A@x.example",
    " a@x.example",
    *(f"{c}@x.example" for c in "abcdefg"),
]
CITIES = [None, "", "Pune", "Pune", "Pune", "pune ", "Goa", "Agra"]
CATEGORIES = [None, "", "Toys", "toys", "None", "Kids' Corner"]
STATUSES = [None, "", "None", "Completed", *["completed", "pending", "cancelled"] * 3]
DAYS = [
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2025, 3, 31),
    date(2025, 4, 1),
]
DAYS += [date(2025, 5, 31), *(date(2025, 6, 27) + timedelta(n) for n in range(6))]
DATE_TEXTS = [
    None,
    "",
    "2025-02-29",
    "2025-6-1",
    "2025-06-30\n",
    " 2025-06-30",
    "0000-01-01",
]
DATE_TEXTS += ["1582-10-10", "9999-12-31", "٢٠٢٥-06-30", *map(str, DAYS * 3)]
QUANTITIES = [None, -1, 0, 1, 1, 1, 2, 2, 5]
QUANTITY_TEXTS = [None, "", "+1", "1.0", "1234567890", "01", "-1", "0", "6", *"1112225"]
AMOUNTS = [None, 0.0, -12.5, 0.1, 0.2, 12.5, 12.5, 12.5, 25.0, 25.0, 37.5, 1234567.89]
AMOUNT_TEXTS = [
    None,
    "",
    "NaN",
    "1e2",
    ".5",
    "5.",
    "12.5\n",
    "-0",
    "0.004",
    "12.504",
    "12.50",
]
AMOUNT_TEXTS += [str(amount) for amount in AMOUNTS if amount is not None]
EDGE_CASE_JSON = [
    *(
        None,
        "",
        " \t\r\n",
        " ",
        "null",
        "17",
        '"text"',
        "[{}]",
        "{}",
        " {} ",
        "{",
        "{} {}",
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ),
    *(
        '{"a": 1, "\\u0061": 2}',
        '{"a": [{"b": 1, "b": 2}]}',
        '[{"b": 1, "b": 2}]',
        '{"a": "\n"}',
    ),
    *(
        '{"a": 1, "A": 2, "": 3, "a.b": null}',
        '{"status": "x", "STATUS": "y"}',
        '{"a": 1} // x',
    ),
]
JSON_VALUES = [
    None,
    True,
    False,
    2,
    2.0,
    12.5,
    -7,
    12345678901,
    "3",
    "web",
    [],
    {"floor": "4"},
]
JSON_VALUES += [{"floor": 7}, {"floor": 1.5}, {"floor": None}, {"Floor": 1}]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_keys(count: int) -> list[int]:
        return rng.sample([*range(-2, 2 * count), 2**33, 2**34 + 5], count)

    def random_timestamp() -> datetime:
        offset = timedelta(
            days=rng.randrange(4),
            hours=pick([0, 0, 1, 2, 23]),
            microseconds=pick([0, 0, 0, 1, -1, 1_500_000]),
        )
        return datetime(2025, 7, 2, tzinfo=timezone.utc) + offset

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    def random_customer() -> tuple:
        return pick([None, *CUSTOMER_IDS]), pick(NAMES), pick(EMAILS[:6]), pick(CITIES)

    def random_order_keys() -> tuple:
        return tuple(
            pick([None, *ids]) for ids in (ORDER_IDS, CUSTOMER_IDS, PRODUCT_IDS)
        )

    row_factories = {
        "customers": lambda: (*random_customer(), pick(DATE_TEXTS)),
        "products": lambda: (
            pick([None, *PRODUCT_IDS[:-1]]),
            pick(NAMES),
            pick(CATEGORIES),
            pick(AMOUNT_TEXTS),
        ),
        "orders": lambda: (
            *random_order_keys(),
            pick(DATE_TEXTS),
            pick(QUANTITY_TEXTS),
            pick(AMOUNT_TEXTS),
            pick(STATUSES),
        ),
    }

    def random_csv_file() -> tuple:
        dataset, out = pick(DATASETS), io.StringIO()
        line_end = pick(["\n", "\r\n"])
        writer = csv.writer(
            out, lineterminator=line_end, quoting=pick([0, 0, csv.QUOTE_ALL])
        )
        column_names = [*dataset.fields, 'odd, "name"\n', "", "NAME"]
        out.write(pick(["", "", line_end]))
        writer.writerow(rng.sample(column_names, rng.randint(1, len(column_names))))
        for _ in range(rng.randrange(5)):
            writer.writerow((row_factories[dataset.name]() * 2)[: rng.randrange(10)])
        content = pick(
            [out.getvalue()] * 4 + [out.getvalue()[: -len(line_end)], None, "", "a\n1"]
        )
        return pick([dataset.source_file] * 5 + ["ORDERS.CSV"]), content

    def random_json_record() -> tuple:
        dataset = pick(DATASETS)
        record = dict(zip(dataset.fields, row_factories[dataset.name]()))
        for name in rng.sample(
            [*dataset.fields, "channel", "gift", "shipping", "Amount"], 3
        ):
            record[name] = pick(JSON_VALUES)
        text = json.dumps(record, ensure_ascii=pick([True, False]))
        return pick([dataset.source_file] * 5 + ["other.csv"]), text

    known_customers = rng.sample(CUSTOMER_IDS, 20)
    customer_keys = random_keys(45)
    product_keys = random_keys(12)
    location_keys = random_keys(4)
    date_keys = {day: int(day.strftime("%Y%m%d")) for day in DAYS}
    json_records = [random_json_record() for _ in range(150)] + [
        ("orders.csv", text) for text in EDGE_CASE_JSON
    ]
    return {
        "customer_feed": add_duplicates(
            [row_factories["customers"]() for _ in range(45)]
        ),
        "product_feed": add_duplicates(
            [row_factories["products"]() for _ in range(18)]
        ),
        "order_feed": add_duplicates([row_factories["orders"]() for _ in range(150)]),
        "csv_files": [
            (key, rng.randrange(8), *random_csv_file()) for key in random_keys(60)
        ],
        "json_records": [
            (n, random_timestamp(), *record)
            for n, record in enumerate(add_duplicates(json_records))
        ],
        "customer_updates": add_duplicates(
            [
                (key, random_timestamp(), *random_customer(), None)
                for key in random_keys(160)
            ]
        ),
        "order_updates": add_duplicates(
            [
                (key, random_timestamp(), *random_order_keys(), pick([None, *DAYS]))
                + (pick(QUANTITIES), pick(AMOUNTS), pick(STATUSES))
                for key in random_keys(220)
            ]
        ),
        "dim_customer": [
            (key, pick(known_customers), pick(NAMES), pick(EMAILS), pick(CITIES))
            + (pick(DAYS), pick([None] * 8 + DAYS), pick([True, True, False, None]))
            for key in customer_keys
        ],
        "dim_product": [
            (key, pick(PRODUCT_IDS), pick(NAMES), pick(CATEGORIES), pick(AMOUNTS))
            for key in product_keys
        ],
        "dim_location": [
            (key, city, None, "INDIA")
            for key, city in zip(location_keys, ["Pune", "Goa", "", "Kota"])
        ],
        "dim_date": [
            (
                date_keys[day],
                day,
                f"{day:%a}",
                f"{day:%b}",
                (day.month + 2) // 3,
                day.year,
            )
            for day in rng.sample(DAYS, len(DAYS) - 2)
        ],
        "fact_orders": [
            (key, pick([None, *ORDER_IDS, *[f"f{key}"] * 60]))
            + (
                pick([999, *customer_keys, *customer_keys[:1] * 15]),
                pick([999, *product_keys]),
            )
            + (date_keys[pick(DAYS)], pick([999, *location_keys[:3] * 4]))
            + (pick(QUANTITIES), pick(AMOUNTS), pick(STATUSES))
            for key in random_keys(260)
        ],
    }
