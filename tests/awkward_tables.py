"""Synthetic input tables with ties, nulls, hot keys and deliberately malformed text."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from spendlens.schemas import LEDGER_FIELDS, TABLE_SCHEMAS
from spendlens.sources.tables import table_path
from tests.builders import (
    LEDGER_HEADER,
    make_arrow_table,
    make_building,
    make_export_line,
    make_payment,
    make_roster_line,
)

NAMES = [
    "Oak High* ",
    "Oak High School",
    "oak high",
    "\tElm Middle\x01",
    "Elm Middle\xa0",
    "A/B/C Elementary",
    "A B/C Elementary School",
    'The "Best", Really',
    "O'Neil, J & Co (K-8)**",
    "O'Neil, J & Co (Annex)",
    "Pine (Lower House)",
    "Pine (Annex)*",
    "Pine (Old (East))",
    "École Straße 100%+~!",
    "😀 Academy",
    "Ａ Academy",
    "Two\nLines High",
    "Back\\slash\r\nSchool",
    "UZ Prep",
    "Ua Prep",
    "[Bracket] Day",
    "***",
    "x" * 300,
]
ADDRESSES = [
    None,
    "",
    "--",
    "1 Main St.",
    "1 MAIN ST",
    " 2 Side, Rd ",
    '3 "Q" Way',
    "4 Far Rd",
    "5 Hill",
    "6 Dale",
]
COORDINATES = [
    (None, 10.0),
    (float("nan"), 1.0),
    (0.0, 0.0),
    (95.0, 10.0),
    (0.0, 0.001),
    (-0.0, 0.001),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, -20.0),
    (89.999, -160.0),
    (40.0, -100.0),
]
CATEGORIES = [
    None,
    "",
    "Books",
    "books",
    "Books ",
    'Screens 55", Up',
    "Crèche",
    "Line\nBreak",
    "Meals",
]
VENDORS = [
    None,
    "",
    "  ",
    "???",
    "Acme, Inc.",
    "ACME INC",
    "Acme Inx",
    "Northwind Dairy",
    "Northwind Diary",
    "Northwind Dary",
    "Northwnd Dary",
    "Northwnd Daryy",
    "Nørthwind Dairy",
    'The "Q" Shop',
    "Long note " * 40,
    "Long note " * 39 + "Long nose",
]
AMOUNTS = [
    "0",
    "0.01",
    "0.50",
    "2.50",
    "-2.50",
    "10",
    "10",
    "10",
    "-10",
    "25.25",
    "-25.25",
    "99.99",
    "100",
    "1000",
]
LINE_AMOUNTS = ["$10", "10.5", "$-5", "+7.25", "$0.00", "$0.99", "$1000", "$12.50"]
MALFORMED_LINES = [
    "",
    " ",
    ",,,",
    "," * 15,
    LEDGER_HEADER,
    'a,"b, c",5" nail,',
    '"unclosed,x,"a""b",""',
    make_export_line() + ",",
    make_export_line("-$5"),
    make_export_line('"$1,200.00"'),
    make_export_line("1.234"),
    make_export_line("12345678901234567"),
    make_export_line("5 "),
    make_export_line(year="20x0"),
    make_export_line(year=" 2015"),
    make_export_line(account="2147483648"),
    make_export_line(voucher_line="١"),
    make_export_line(vendor='"a"b"'),
    make_export_line(vendor="lone\rreturn"),
    make_export_line(voucher=None),
    make_export_line(voucher_line="+000000000001"),
]


def write_tables(data_dir: str, tables: dict[str, list]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), table_path(data_dir, name)
        )
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for each input table from low-cardinality values to force ties, duplicates and key collisions."""
    rng = random.Random(seed)
    entities = _generate_entities(rng)
    entity_ids = [row["entity_id"] for row in entities]
    crosswalk = [(f"Unit {entity_id}", entity_id) for entity_id in entity_ids[:-3]]
    crosswalk += [
        ("Unit, Annex", entity_ids[0]),
        ("Unit Officer", entity_ids[1]),
        ("Spaced ", entity_ids[2]),
        ("Gone", 999),
        ("", entity_ids[3]),
    ]
    programs = [alias for alias, _ in crosswalk]
    programs += [
        None,
        "Spaced",
        "UNIT  4",
        "chief officer",
        "HQ",
        "Pine",
        "Oak High School",
    ]
    programs += ["Oaks", "Bracket Dy", "x" * 200]
    display_names = [
        None,
        "",
        "nobody",
        "Oak High School",
        "oak high",
        "A B/C Elementary School",
        *NAMES[6:],
    ]
    return {
        "entities": entities,
        "crosswalk": crosswalk,
        "ledger": _generate_ledger(rng, programs),
        "ledger_lines": _generate_ledger_lines(rng, programs),
        "roster_lines": _generate_roster_lines(rng, entity_ids),
        "alias_edits": _generate_edits(rng, programs, entity_ids),
        "entity_pairs": [
            (i, rng.choice(display_names), rng.choice(display_names)) for i in range(80)
        ],
        "contract_ledger": _generate_ledger(rng, programs),
    }


def _generate_entities(rng: random.Random) -> list[dict]:
    rows = []
    for i, name in enumerate(
        NAMES
        + [f"Plain {letter} Academy" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"] * 2
    ):
        nearby_coordinates = (
            40 + rng.uniform(0, 0.003 if i % 2 else 0.03),
            -100 + rng.uniform(0, 0.003),
        )
        latitude, longitude = (
            COORDINATES[i % len(COORDINATES)]
            if i < 2 * len(COORDINATES)
            else nearby_coordinates
        )
        attributes = {
            "address": rng.choice(ADDRESSES) if i % 3 == 0 else f"{i} Own St",
            "latitude": latitude,
            "longitude": longitude,
            "entity_type": rng.choice([None, "", "Primary", "Secondary"]),
            "band": rng.choice([None, "K-5", "9-12"]),
        }
        headcount = rng.choice([None, 0, -4, 1, 2, 2, 3, 4, 4, 7, 8, 500])
        rows.append(make_building(i * 3 - 5, name, headcount, **attributes))
    return rows


def _generate_ledger(rng: random.Random, programs: list[str | None]) -> list[dict]:
    rows = []
    for i in range(3000):
        is_hot_key = i % 3 == 0
        offset_days = (
            rng.choice([0, 0, 1, 7, 8, 180, 181])
            if is_hot_key
            else rng.randint(-900, 450)
        )
        entry_date = date(2015, 12, 28) + timedelta(offset_days)
        malformed_date = rng.choice(
            [
                None,
                "",
                "2015-02-30",
                "3/5/2015",
                "2015-3-5",
                "2015-03-05 ",
                "0000-00-00",
            ]
        )
        fields = {
            "voucher": f"{rng.randint(0, 12 if is_hot_key else 400):03d}",
            "voucher_line": rng.randint(1, 3),
            "entered": malformed_date if rng.random() < 0.1 else entry_date.isoformat(),
            "year": entry_date.year,
            "month_num": rng.choice([entry_date.month] * 12 + [0, 13, 6]),
            "fiscal_year": entry_date.year + (entry_date.month >= 7),
            "fiscal_month": rng.choice([(entry_date.month + 5) % 12 + 1] * 12 + [13]),
            "vendor": "Acme, Inc." if is_hot_key else rng.choice(VENDORS),
            "category": rng.choice(CATEGORIES[-2:] if is_hot_key else CATEGORIES),
            "dept_name": rng.choice(
                ["Education"] * 16 + [None, "", "education", "Parks"]
            ),
            "program": programs[0] if is_hot_key else rng.choice(programs),
            "loaded_at": datetime(entry_date.year, entry_date.month, entry_date.day)
            + timedelta(rng.choice([1, 1, 15, 21, 90])),
        }
        rows.append(make_payment(rng.choice(AMOUNTS), **fields))
    for i, program in enumerate(programs[:40]):
        rows.append(make_payment(0, program=program, category="All zero"))
        rows.append(make_payment(-1 - i, program=program, category="All negative"))
        rows.append(
            make_payment(
                Decimal(30) ** max(i - 36, 0),
                program=program,
                category="Steep",
                year=2011,
            )
        )
    return rows + rows[:60] + [make_payment("5", program=programs[1], year=1800)]


def _generate_ledger_lines(
    rng: random.Random, programs: list[str | None]
) -> list[tuple]:
    def quote_csv_field(text: str | None) -> str:
        return '"' + (text or "").replace('"', '""').replace("\n", " ") + '"'

    lines = list(MALFORMED_LINES)
    for row in _generate_ledger(rng, programs)[:600]:
        fields = {name: row[name] for name in LEDGER_FIELDS if name != "amount"}
        fields.update(
            category=quote_csv_field(row["category"]),
            program=quote_csv_field(row["program"]),
        )
        lines.append(make_export_line(rng.choice(LINE_AMOUNTS), **fields))
    rng.shuffle(lines)
    files = {
        "a.csv": lines[:400],
        "B b+%.csv": lines[400:600],
        "c=1.csv": lines[590:],
        "header_only.csv": [],
    }
    return [
        (name, *line)
        for name, body in files.items()
        for line in enumerate([LEDGER_HEADER, *body], 1)
    ]


def _generate_roster_lines(rng: random.Random, entity_ids: list[int]) -> list[tuple]:
    lines = [
        "",
        "," * 40,
        "footnote",
        make_roster_line(entity_ids[0], "Too short", width=30),
        make_roster_line(entity_ids[1], ""),
    ]
    for _ in range(120):
        optional_fields = {
            "address": rng.choice(["", '"1, Main"', " 2 Side "]),
            "latitude": rng.choice(["", "40.5", "+1", "1e3", ".5", "n/a"]),
            "longitude": rng.choice(["-100.25", "NaN", "7."]),
        }
        entity_id = rng.choice([*entity_ids, 5000, "x", "", "9" * 20])
        name = rng.choice(["Oak High* ", '"Elm, The"', '5" School', "Ash Middle"])
        headcount = rng.choice([0, 3, 8, '"1,050"', ""])
        lines.append(
            make_roster_line(
                entity_id, name, headcount, rng.choice([31, 34]), **optional_fields
            )
        )
    rng.shuffle(lines)
    files = {"r10.csv": lines[:6], "r2.csv": lines[6:]}
    return [
        (name, *line)
        for name, body in files.items()
        for line in enumerate([make_roster_line(1, "Header"), *body], 1)
    ]


def _generate_edits(
    rng: random.Random, programs: list[str | None], entity_ids: list[int]
) -> list[tuple]:
    edits = [
        (
            i,
            rng.choice(programs[-25:]),
            rng.choice([None, 999, *entity_ids[:3]]),
            rng.choice(["set", "set", "set", "drop", "SET", None]),
            datetime(2016, 1, rng.randint(1, 3)),
        )
        for i in range(120)
    ]
    return edits + edits[:10]
