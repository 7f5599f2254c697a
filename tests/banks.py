"""Source table builders for tests. All people, accounts and text values are synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import BANK_TABLES, CHANGE_LOGS, full_table_name

Rows = Sequence[tuple]

# Rows may omit trailing columns, which default to null.
TINY_BANK = {
    "district": [
        (1, "Ash", "North", 100),
        (2, "Birch", "North", 50),
        (3, "Cedar", "South", 0),
    ],
    "account": [(10, 1, "M", 970101), (20, 2, "W", 970301), (30, 3, "M", 970601)],
    "client": [(100, 700101), (101, 755101), (200, 200505)],
    "disp": [(1, 100, 10), (2, 101, 10), (3, 200, 20)],
    "card": [(7, 1, "gold", "980601 00:00:00"), (8, 2, "junior", "980601 00:00:00")],
    "loan": [
        (1, 10, 970401, 1200, 12, 100.0, "A"),
        (2, 20, 980401, 4800, 24, 200.0, "D"),
    ],
    "trans": [
        (1, 10, 970201, "CREDIT", None, 100.0, 100.0),
        (2, 10, 980201, "CREDIT", None, 50.0, 150.0),
        (3, 20, 980301, "CREDIT", None, 70.0, 70.0),
        (4, 30, 980301, "CREDIT", None, 5.0, 5.0),
        (5, 99, 980301, "CREDIT", None, 9.0, 9.0),
        (6, 10, 980230, "DEBIT", None, 30.0, 110.0),
    ],
}

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
UNICODE_EDGE_CHARACTERS = ["\U0001f3e6", "\N{FULLWIDTH TILDE}"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "?",
    'a "b"; c',
    "back\\slash",
    "Édr→",
    *UNICODE_EDGE_CHARACTERS,
    "Undefined",
]
EDGE_CASE_DATES = [
    0,
    -5,
    229,
    101,
    690101,
    681231,
    970229,
    960229,
    971301,
    970431,
    19970105,
    2**62,
]
SKEWED_ACCOUNT_ID = 7


def write_table(path: Path, schema: StructType, rows: Rows) -> None:
    """Write rows to a single Parquet file."""
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_bank_parquet(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in (BANK_TABLES | CHANGE_LOGS).items():
        write_table(
            folder / f"{full_table_name(name)}.parquet", schema, tables.get(name, [])
        )
    return str(folder)


def write_delimited(path: Path, schema: StructType, rows: Rows) -> None:
    """Write rows to a single file in the bank's semicolon-delimited format."""

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    lines = (
        ";".join(map(format_field, row)) + "\n" for row in [schema.names, *padded_rows]
    )
    path.write_text("".join(lines), encoding="utf-8")


def write_bank_csv(
    folder: Path, tables: Mapping[str, Rows], leave_out: Sequence[str] = ()
) -> str:
    """Write one delimited file per bank table not in ``leave_out`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, schema in BANK_TABLES.items():
        if name not in leave_out:
            write_delimited(folder / f"{name}.csv", schema, tables.get(name, []))
    return str(folder)


def generate_dirty_bank(seed: int = 1) -> dict[str, Rows]:
    """Generate dirty tables whose only guarantee is non-null primary keys, unique except for exact duplicates."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, None, *edge_cases]) if rng.random() < 0.15 else value

    def make_code(*codes: str):
        return maybe_corrupt(
            rng.choice(codes),
            codes[0].lower(),
            f" {codes[-1]} ",
            *EDGE_CASE_TEXTS,
            *[None] * 4,
        )

    def make_date():
        return maybe_corrupt(
            rng.randint(95, 99) * 10000 + rng.randint(1, 12) * 100 + rng.randint(1, 3),
            *EDGE_CASE_DATES,
        )

    def make_timestamp(year: int):
        start = datetime.datetime(year, rng.randint(1, 3), rng.randint(1, 3))
        offset = rng.choice([0, 0, 1, -1, 43_200_000_000])
        return maybe_corrupt(start + datetime.timedelta(microseconds=offset))

    account_ids = [*range(1, 60), -4, 2**63 - 1]
    client_ids = [*range(1, 45), -9, 2**62]

    def pick_account_id():
        return (
            SKEWED_ACCOUNT_ID
            if rng.random() < 0.33
            else maybe_corrupt(rng.choice(account_ids), 999)
        )

    def make_account(key):
        return (
            key,
            maybe_corrupt(rng.randint(1, 8), 99),
            make_code("MONTHLY", "WEEKLY"),
            make_date(),
        )

    def make_payee():
        return make_code("AB", "C:D"), maybe_corrupt(rng.choice([11, -12]))

    def make_amount():
        return maybe_corrupt(
            rng.choice([0.1, 0.2, 10.0, 1234.56]), -10.0, 0.0, 98765432.1
        )

    def make_transaction(key):
        balance = maybe_corrupt(
            rng.choice([0.1, 0.3, 10.1, 20.1, -9.9, rng.randint(0, 10**6) / 100])
        )
        type_codes = make_code("CREDIT", "DEBIT"), make_code("CASH_IN", "CARD")
        return (
            key,
            pick_account_id(),
            make_date(),
            *type_codes,
            make_amount(),
            balance,
            make_code("WAGE"),
            *make_payee(),
        )

    def make_loan(key):
        principal = maybe_corrupt(rng.randint(1, 900) * 100)
        months = maybe_corrupt(rng.choice([12, 36]))
        payments = maybe_corrupt(rng.randint(1, 900) * 10.5)
        return (
            key,
            pick_account_id(),
            make_date(),
            principal,
            months,
            payments,
            make_code("A", "B", "C", "D"),
        )

    def make_card(key):
        return (
            key,
            maybe_corrupt(rng.randint(1, 130)),
            make_code("standard", "youth"),
            "970101 00:00:00",
        )

    def make_account_change(key):
        return (
            key,
            make_timestamp(rng.choice([1950, 1996, 1997, 2100])),
            *make_account(pick_account_id()),
        )

    def add_duplicates(rows):
        rows = [*rows, *rng.choices(rows, k=len(rows) // 10)]
        return rng.sample(rows, len(rows))

    hot_key_row = (
        5000,
        SKEWED_ACCOUNT_ID,
        970101,
        "DEBIT",
        "CARD",
        10.0,
        0.1,
        None,
        "AB",
        11,
    )
    district_names = [
        "Ash",
        "Ash",
        "ash",
        None,
        'Old "Side"; outer',
        *UNICODE_EDGE_CHARACTERS,
        "?",
    ]
    regions = ["North", "South", None, "North", "South", "North", "", "South"]
    populations = [1000, 0, None, -5, 70, 300, 20, 9]
    return {
        "district": list(zip(range(1, 9), district_names, regions, populations)),
        "account": [
            (
                (key, 1, "MONTHLY", 950101)
                if key == SKEWED_ACCOUNT_ID
                else make_account(key)
            )
            for key in account_ids
        ],
        "client": [
            (
                key,
                maybe_corrupt(
                    rng.randint(100101, 991231), 0, 7, -7, -451, 50101, 7558305
                ),
                maybe_corrupt(3, 99),
            )
            for key in client_ids
        ],
        "disp": [(0, 1, SKEWED_ACCOUNT_ID, "USER")]
        + [
            (
                key,
                maybe_corrupt(rng.choice(client_ids), 777),
                pick_account_id(),
                make_code("OWNER"),
            )
            for key in range(1, 130)
        ],
        "card": [(-1, 0, "youth"), (-2, 0, "premium"), *map(make_card, range(90))],
        "loan": [make_loan(key) for key in range(120)],
        "order": add_duplicates(
            [
                (
                    key,
                    pick_account_id(),
                    *make_payee(),
                    make_amount(),
                    make_code("LOAN"),
                )
                for key in range(150)
            ]
        ),
        "trans": add_duplicates(
            [make_transaction(key) for key in [*range(1200), -(2**63), 2**63 - 1]]
        )
        + [hot_key_row] * 400,
        "trans_changes": add_duplicates(
            [
                (
                    key,
                    make_timestamp(1999),
                    make_code("I", "U", "D"),
                    *make_transaction(maybe_corrupt(rng.randint(1120, 1230), 5000)),
                )
                for key in range(300)
            ]
        ),
        "account_changes": add_duplicates(
            [make_account_change(key) for key in range(250)]
        ),
    }
