"""Builders for small test warehouses, deliveries and file trees. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from paylens.schema import COLUMN_TYPES, FACTS, RAW_FILES, TABLES, Table

START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(8,4)": pa.decimal128(8, 4),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}
_delivery_ids = count(1)


class Delivery(NamedTuple):
    delivery_id: int
    path: str
    modified_at: datetime
    received_at: datetime
    content: bytes


def as_arrow(table: Table, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Decimals may be given as numbers or strings."""
    rows = list(rows)
    columns = {}
    for index, name in enumerate(table.columns):
        arrow_type, values = _ARROW_TYPES[COLUMN_TYPES[name]], [
            row[index] for row in rows
        ]
        if pa.types.is_decimal(arrow_type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def write_warehouse(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write ``dim_state``, the fact tables and the delivery log. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (TABLES["dim_state"], *FACTS.values(), RAW_FILES):
        pq.write_table(
            as_arrow(table, rows.get(table.name, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def make_state_rows(*slugs: str) -> list[tuple]:
    """Build a ``dim_state`` row per slug, with an uppercase display name and a fixed region."""
    return [(slug, slug.upper(), "North", "Hills") for slug in slugs]


def file_path(
    section: str, state: str = "a", year: object = 2024, quarter: object = 1
) -> str:
    return f"{section}/country/india/state/{state}/{year}/{quarter}.json"


def encode_payload(payload: object) -> bytes:
    """Encode the payload as ``data`` in a pretty-printed JSON envelope. Bytes pass through as is."""
    if isinstance(payload, bytes):
        return payload
    return json.dumps({"success": True, "data": payload}, indent=2).encode()


def make_delivery(
    path: str, payload: object, hour: float = 0, delay: float = 0
) -> Delivery:
    """Build a delivery modified ``hour`` hours after ``START`` and received ``delay`` hours later."""
    modified_at = START + timedelta(hours=hour)
    received_at = modified_at + timedelta(hours=delay)
    return Delivery(
        next(_delivery_ids), path, modified_at, received_at, encode_payload(payload)
    )


def write_tree(root: Path, files: Mapping[str, object]) -> str:
    for path, payload in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(encode_payload(payload))
    return str(root)


def metric(volume: object, amount: object) -> dict:
    return {"type": "TOTAL", "count": volume, "amount": amount}


def make_transaction_payload(**metrics: tuple) -> dict:
    """Build a state transaction payload from ``name=(count, amount)`` arguments."""
    entries = [
        {"name": name, "paymentInstruments": [metric(*metrics[name])]}
        for name in metrics
    ]
    return {"transactionData": entries}


def districts(**metrics: tuple) -> dict:
    """Build a district transaction payload from ``name=(count, amount)`` arguments."""
    entries = [
        {"name": f"{name} district", "metric": [metric(*metrics[name])]}
        for name in metrics
    ]
    return {"hoverDataList": entries}


def make_valid_quarter_files(
    state: str = "a", year: int = 2024, quarter: int = 1, amount: int = 100
) -> dict:
    """Build valid payloads for all eight sections, keyed by path. Each fact table gets one row."""
    usage = {"registeredUsers": 5, "appOpens": 20}
    payloads = {
        "aggregated/transaction": make_transaction_payload(Others=(4, amount)),
        "aggregated/insurance": make_transaction_payload(Insurance=(1, 7)),
        "aggregated/user": {
            "aggregated": usage,
            "usersByDevice": [{"brand": "Acme", "count": 5, "percentage": 1}],
        },
        "map/transaction/hover": districts(oak=(4, amount)),
        "map/insurance/hover": districts(oak=(1, 7)),
        "map/user/hover": {"hoverData": {"oak district": usage}},
        "top/transaction": {
            "districts": [{"entityName": "oak", "metric": metric(4, amount)}],
            "pincodes": [{"entityName": "012345", "metric": metric(4, amount)}],
        },
        "top/user": {"pincodes": [{"name": "012345", "registeredUsers": 5}]},
    }
    return {
        file_path(section, state, year, quarter): data
        for section, data in payloads.items()
    }


def make_deliveries(files: Mapping[str, object], hour: float = 0) -> list[Delivery]:
    return [make_delivery(path, payload, hour) for path, payload in files.items()]
