"""A small synthetic data mart of edge cases. Much of the data is intentionally invalid.

Low cardinality makes ties and duplicates common, a third of the order lines are skewed to one
customer, and the date keys do not encode their dates.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from ordermart.model import (
    CUSTOMER,
    DIMENSIONS,
    LINE_COLUMNS,
    LOCATION,
    PRODUCT,
    SHIP_MODE,
)
from tests.building import (
    HEADER,
    make_calendar_day,
    make_csv_rows,
    to_csv_line,
    make_fact_row,
    make_line,
    make_member,
    make_message,
)

_NAMES = [
    "Åsa",
    "åsa",
    "Åsa",
    "Åsa ",
    " Åsa",
    "",
    "Zed",
    'Say "hi", all',
    "\U0001f600",
    "～",
]
_BOUNDARY_AMOUNTS = ["99999999.99994", "99999999.99995"]
_EDGE_CASE_VALUES = {
    "order_date": [
        " 3/7/2016 ",
        "2016-2-3",
        "2015-02-29",
        "0000-01-01",
        "2016",
        "",
        "13/1/2016",
    ],
    "ship_date": [
        "02/29/2016",
        "2011-12-30",
        "2016-03-04T00:00",
        "2016-03-04\n",
        "1/1/16",
    ],
    "sales_amount": ["+.5", "7.", " 0 ", "-1", *_BOUNDARY_AMOUNTS, "1e2", "1,2", "."],
    "quantity": [
        "+3",
        "0",
        "-1",
        "2147483647",
        "2147483648",
        "3.0",
        "٣",
        " 007 ",
        "\t1",
    ],
    "discount": [
        "1",
        "1.00004",
        "1.00005",
        "-0.00004",
        "-0.00005",
        "9.99995",
        "20%",
        "NaN",
    ],
    "profit": [
        "-99999999.9999",
        "0.123456789012345678901234567890123456789012",
        "$1",
        "--1",
    ],
    "customer_name": _NAMES,
    "country": ["Sudland", "norland"],
    "postal_code": [" 01234 ", "  ", ""],
    "product_name": [*_NAMES, "x" * 1_200],
    "ship_mode": ["ground ", "Drone"],
    "order_id": ["", "so-1"],
}
_DAYS = [
    date(year, month, day)
    for year in (2012, 2014, 2015, 2016)
    for month, day in ((1, 1), (3, 1), (3, 4), (12, 31))
]


def make_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _make_dimensions(rng)
    tables["fact_sales"] = _make_fact_rows(rng, tables)
    tables["order_export"] = _make_export_rows(rng, tables)
    tables["order_feed"] = _make_feed_rows(rng, tables)
    tables["export_csv_lines"] = _files(tables["order_export"])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_dimensions(rng: Random) -> dict[str, list[dict]]:
    customer_ids = ["WC-10000", "wc-10000", "WC-10000 ", *(f"K-{n}" for n in range(22))]
    locations = [
        ("Elmby", "Eastmark"),
        ("Elmby", "Westmark"),
        ("ELMBY ", "Eastmark"),
        ("A|B", "C"),
    ]
    return {
        CUSTOMER.table: [
            make_member(
                CUSTOMER,
                3 * n - 2,
                customer_id=customer_id,
                customer_name=rng.choice(_NAMES),
            )
            | {"segment": rng.choice(["Household", "household", "Business"])}
            for n, customer_id in enumerate(customer_ids)
        ],
        PRODUCT.table: [
            make_member(
                PRODUCT, 2 * n, product_id=f"P-{n // 2}", sub_category=f"Sub {n % 4}"
            )
            | {"product_name": _NAMES[n % 10] if n < 14 else f"Item {(n + 1) // 2}"}
            | {"category": rng.choice(["Technology", "technology", ""])}
            for n in range(30)
        ],
        LOCATION.table: [
            make_member(LOCATION, n, city=city, state=state)
            for n, (city, state) in enumerate(locations)
        ],
        SHIP_MODE.table: [
            make_member(SHIP_MODE, n, ship_mode=mode)
            for n, mode in enumerate(["Ground", "GROUND", "Air"])
        ],
        "dim_date": [
            make_calendar_day(day, date_key=(7 * n) % 17)
            for n, day in enumerate([*_DAYS, date(2017, 1, 2)])
        ],
    }


def _make_fact_rows(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    def sample_foreign_key(
        table: str, column: str, key_slice: slice = slice(None)
    ) -> int:
        keys = [row[column] for row in tables[table]]
        # Orphan rows use the surrogate key that the next new dimension member would otherwise get.
        return max(keys) + 1 if rng.random() < 0.05 else rng.choice(keys[key_slice])

    return [
        make_fact_row(
            5 * n, source_row_id=n, order_id=f"SO-{rng.randrange(60) if n % 3 else 0}"
        )
        | {
            dimension.key: sample_foreign_key(dimension.table, dimension.key)
            for dimension in DIMENSIONS
        }
        | ({} if n % 3 else {CUSTOMER.key: tables[CUSTOMER.table][0][CUSTOMER.key]})
        | {
            "order_date_key": sample_foreign_key("dim_date", "date_key", slice(-1)),
            "ship_date_key": sample_foreign_key("dim_date", "date_key"),
            "quantity": rng.choice([-1, 0, 1, 2, 2, 2_147_483_647]),
            "sales_amount": rng.choice(["0", "100", "100", "-100", "0.0001", "800"]),
            "discount": rng.choice(
                ["0", "0.2", "0.2001", "0.4", "0.4001", "1", "-0.1", "1.5"]
            ),
            "profit": rng.choice(["-0.0001", "0", "19.9999", "20", "-20", "1"]),
        }
        for n in range(300)
    ]


def _sample_member_attributes(rng: Random, tables: dict[str, list[dict]]) -> dict:
    """Return the attributes of one random existing member of each dimension."""
    members = [rng.choice(tables[dimension.table]) for dimension in DIMENSIONS]
    return {
        name: value
        for row in members
        for name, value in row.items()
        if name in LINE_COLUMNS
    }


def _to_source_line(row: dict, tables: dict[str, list[dict]]) -> dict:
    """Reconstruct the source order line of a fact row, using defaults for unmatched keys."""
    source_line = make_line(row["source_row_id"]) | {
        k: str(v) for k, v in row.items() if k in LINE_COLUMNS
    }
    for dimension in DIMENSIONS:
        for member in tables[dimension.table]:
            if member[dimension.key] == row[dimension.key]:
                source_line |= {name: member[name] for name in dimension.attributes}
    dates_by_key = {
        day["date_key"]: str(day["full_date"]) for day in tables["dim_date"]
    }
    date_columns = "order_date", "ship_date"
    return source_line | {
        name: dates_by_key.get(row[f"{name}_key"], "2016-03-01")
        for name in date_columns
    }


def _make_export_rows(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    rows = [_to_source_line(row, tables) for row in tables["fact_sales"][:60]]
    rows += [
        _to_source_line(row, tables) | {"profit": "3"}
        for row in tables["fact_sales"][55:70]
    ]
    edge_cases = [
        (name, value) for name, values in _EDGE_CASE_VALUES.items() for value in values
    ]
    edge_cases += [(name, None) for name in LINE_COLUMNS]
    isolated_keys = {"customer_id": "C-odd", "city": "Oddby"}
    for n, (name, value) in enumerate(edge_cases):
        attributes = (
            isolated_keys
            if name in ("customer_name", "country")
            else _sample_member_attributes(rng, tables)
        )
        rows.append(make_line(1_000 + n, **attributes) | {name: value})
    rows += [
        make_line(2_000 + n, order_id=f"SO-{n // 3}", order_date=str(rng.choice(_DAYS)))
        | _sample_member_attributes(rng, tables)
        for n in range(90)
    ]
    rows += [make_line(3_000, discount="0.2"), make_line(3_000, discount=".2")]
    rows += [
        make_line(3_001),
        make_line(3_001, quantity="0"),
        make_line(3_002),
        make_line(3_002, quantity="x"),
    ]
    rows += [
        make_line(-(2**63)),
        make_line(2**63 - 1),
        *[dict.fromkeys(LINE_COLUMNS)] * 2,
    ]
    return rows + [rows[-20]] * 120


def _make_feed_rows(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    new_members = [
        {"customer_id": "C-new"},
        {"product_name": "New"},
        {"city": "New"},
        {"ship_mode": "New"},
    ]
    invalid_values = [
        {"quantity": 0},
        {"sales_amount": "0"},
        {"sales_amount": "-1"},
        {"discount": "1.1"},
    ]
    null_values = [{name: None} for name in LINE_COLUMNS]
    changes = [
        *[{}] * 20,
        *new_members,
        *invalid_values,
        *null_values,
        {"customer_name": "Renamed"},
    ]
    rows = [
        make_message(
            n, rng.choice([rng.randrange(280, 320), 7, 2**40 + n % 9, -n % 5 - 5])
        )
        | _sample_member_attributes(rng, tables)
        | {
            # These timestamps cover the spring daylight saving time gap in some time zones.
            "changed_at": datetime(2017, 3, 12)
            + timedelta(minutes=30 * rng.randrange(9)),
            "order_date": rng.choice([*_DAYS, date(2017, 2, 1), date(2011, 12, 30)]),
            "profit": rng.choice(["1", "-1", "2.5"]),
        }
        | rng.choice(changes)
        for n in range(200)
    ]
    return rows + rows[:30] + [rows[0]] * 80


def _files(export_rows: list[dict]) -> list[dict]:
    csv_lines = [to_csv_line(row.values()) for row in export_rows]
    reversed_column_lines = [
        to_csv_line([*reversed(row.values()), "note"]) for row in export_rows[100:140]
    ]
    valid_line = to_csv_line(make_line(9_000).values())
    edge_case_lines = [
        "",
        HEADER,
        valid_line + ",",
        valid_line[:40],
        valid_line.replace("Flat Cable", '"Flat Cable'),
        valid_line.replace("Flat Cable", 'Flat "Cable"'),
        valid_line.replace("Flat Cable", '"Flat" Cable'),
        valid_line.replace("9000", "9223372036854775808"),
        valid_line.replace("9000", "9000.0"),
        valid_line.replace("9000", " "),
        valid_line.replace("9000", '" +9001 "').replace("Flat Cable", '""""'),
        valid_line.replace("9000", "9002").replace("Flat Cable", '""'),
        valid_line.replace("9000", "9003") + "\r\r",
    ]
    return [
        *make_csv_rows("plain", HEADER, *csv_lines, *edge_case_lines),
        *make_csv_rows(
            "windows", f"﻿{HEADER}\r", *(line + "\r" for line in csv_lines[:30])
        ),
        *make_csv_rows(
            "backwards",
            to_csv_line([*reversed(HEADER.split(",")), "Note"]),
            *reversed_column_lines,
        ),
        *make_csv_rows(
            "quoted", HEADER.replace("City", '"City"') + ",", valid_line + ","
        ),
        *make_csv_rows("repeated", HEADER + ",Sales", valid_line + ",1"),
        *make_csv_rows(
            "misspelt",
            HEADER.replace("Sales", "sales ").replace("Row ID", "Row"),
            valid_line,
        ),
        *make_csv_rows("unclosed", '"' + HEADER, valid_line),
        *make_csv_rows("headless", valid_line, first_line=2),
        *make_csv_rows("header only", HEADER),
        *make_csv_rows("blank", ""),
    ]
