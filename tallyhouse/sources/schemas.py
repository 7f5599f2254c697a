"""Source table schemas. Every column except the first may contain nulls."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ACCOUNT = _columns(account_id=_LONG, district_id=_LONG, frequency=_TEXT, date=_LONG)
CARD = _columns(card_id=_LONG, disp_id=_LONG, type=_TEXT, issued=_TEXT)
CLIENT = _columns(client_id=_LONG, birth_number=_LONG, district_id=_LONG)
DISP = _columns(disp_id=_LONG, client_id=_LONG, account_id=_LONG, type=_TEXT)
# a1 is the district ID, a2 its name, a3 its province and a4 its population.
DISTRICT = _columns(
    a1=_LONG,
    a2=_TEXT,
    a3=_TEXT,
    a4=_LONG,
    a5=_LONG,
    a6=_LONG,
    a7=_LONG,
    a8=_LONG,
    a9=_LONG,
    a10=_DOUBLE,
    a11=_LONG,
    a12=_DOUBLE,
    a13=_DOUBLE,
    a14=_LONG,
    a15=_LONG,
    a16=_LONG,
)
LOAN = _columns(
    loan_id=_LONG,
    account_id=_LONG,
    date=_LONG,
    amount=_LONG,
    duration=_LONG,
    payments=_DOUBLE,
    status=_TEXT,
)
ORDER = _columns(
    order_id=_LONG,
    account_id=_LONG,
    bank_to=_TEXT,
    account_to=_LONG,
    amount=_DOUBLE,
    k_symbol=_TEXT,
)
TRANS = _columns(
    trans_id=_LONG,
    account_id=_LONG,
    date=_LONG,
    type=_TEXT,
    operation=_TEXT,
    amount=_DOUBLE,
    balance=_DOUBLE,
    k_symbol=_TEXT,
    bank=_TEXT,
    account=_LONG,
)

BANK_TABLES = {
    "account": ACCOUNT,
    "card": CARD,
    "client": CLIENT,
    "disp": DISP,
    "district": DISTRICT,
    "loan": LOAN,
    "order": ORDER,
    "trans": TRANS,
}

# Each CDC record holds the full row after the change. op is I (insert), U (update) or D (delete).
TRANS_CHANGES = StructType(
    [*_columns(change_id=_LONG, changed_at=_TIME, op=_TEXT), *TRANS]
)
ACCOUNT_CHANGES = StructType([*_columns(change_id=_LONG, changed_at=_TIME), *ACCOUNT])

CHANGE_LOGS = {"trans_changes": TRANS_CHANGES, "account_changes": ACCOUNT_CHANGES}


def full_table_name(table: str) -> str:
    """Return the name used for a source table in a Parquet folder, such as ``bank_trans``."""
    return f"bank_{table}" if table in BANK_TABLES else table
