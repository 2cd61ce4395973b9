"""A small warehouse of edge cases. All data, including the corrupt files, is synthetic.

Measures are sampled from a few small values so that ties, zero sums and exact halves are common.
"""

from __future__ import annotations

import json
from random import Random

from paylens.ingest.documents import SECTIONS
from paylens.schema import COLUMN_TYPES, FACTS, Fact
from tests.builders import Delivery, make_delivery, file_path

DIM_STATE = [
    *(
        (f"s{n}", f"State {n}", ("North", "South", "East")[n % 3], f"Zone {n % 2}")
        for n in range(16)
    ),
    ("twin-a", "Twin", "North", "Zone 0"),
    ("twin-b", "Twin", "North", "Zone 1"),
    ("twin-c", "Twin", "South", "Zone 0"),
    ("é & co", "Éland", "West", "Zone 1"),
    ("silent", "Silent " * 15, "Nowhere", "Zone 0"),
]
_STATES = [*(row[0] for row in DIM_STATE[:-1]), *["s0"] * 8, "unknown", "S1", "", None]
_PERIODS = [
    *((year, quarter) for year in (2019, 2021, 2022) for quarter in (1, 2, 4)),
    (2021, 0),
    (2022, 3),
    (2022, 5),
]
_LABELS = {
    "category": [
        "Merchant payments",
        "Peer-to-peer payments",
        "Recharge & bill payments",
        "Others",
        "OTHERS",
        "Others ",
        "x" * 49,
        None,
    ],
    "brand": ["Acme", "ACME", "Bolt", "Ñu", "", None],
    "district": [*(f"D{n}" for n in range(18)), "Édon", "D1 ", "😀" * 96, "", None],
    "pincode": [*(f"{n:06}" for n in range(55)), "1", "0" * 13, "", None],
}
_FIGURES = {
    "bigint": [0, 0, 1, 2, 2, 4, 8, 8, 40, -2, 10**12],
    "decimal(20,2)": [
        0,
        0,
        "0.01",
        "0.25",
        1,
        5,
        5,
        10,
        "20.01",
        800,
        -5,
        "123456789.50",
    ],
    "decimal(8,4)": [0, "0.1250", None],
}

_MISSING = object()
_EDGE_CASE_MEASURES = [0, 12.5, 1e16, "7", "1e2", "n/a", "", None, -1, -0.4, _MISSING]
_RAW_MEASURES = [3, 7, 10.005] * 4 + _EDGE_CASE_MEASURES
_RAW_NAMES = [
    "oak district",
    "OAK DISTRICT",
    "\xa0d'avo-él k.l. 7th district\t",
    "elm district district  north",
    "D1",
    "",
    None,
    _MISSING,
]
_RAW_PINCODES = ["012345", 560001, " 12", "", None, _MISSING]
_BAD_CONTENTS = [
    b"",
    b'{"data": {"hoverDataList": [',
    b'{"data": {"name": "\xff"}}',
    b"<html>busy</html>",
    b"[1, 2]",
    b"null",
    b"{}",
    b'{"data": null}',
    b'{"data": {}}',
    b'{"data": [1]}',
    b'{"data": {"note": "no lists"}}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    facts = {name: _random_fact_rows(fact, rng) for name, fact in FACTS.items()}
    return {"dim_state": DIM_STATE, "raw_files": _random_deliveries(rng), **facts}


def _random_fact_rows(fact: Fact, rng: Random) -> list[tuple]:
    def make_row() -> tuple:
        label = [rng.choice(_LABELS[fact.label])] if fact.label else []
        measures = [
            rng.choice(_FIGURES[COLUMN_TYPES[column]]) for column in fact.values
        ]
        return (rng.choice(_STATES), *rng.choice(_PERIODS), *label, *measures)

    rows = [
        make_row() for _ in range(900 if fact.label in ("district", "pincode") else 120)
    ]
    return rows + rows[:15]


def _random_deliveries(rng: Random) -> list[Delivery]:
    def make_random_delivery() -> Delivery:
        section = rng.choice(SECTIONS)
        year, quarter = rng.choice(
            [(2022, 4), (2022, "04"), (2022, 5), (2021, 1), (2023, 1)]
        )
        path = file_path(
            section, rng.choice(["s0", "s0", "é & co", "unknown"]), year, quarter
        )
        bad_paths = [
            f"{path}.bak",
            f"old/{path}",
            path.upper(),
            path.replace(str(year), "latest"),
        ]
        payload = _random_payload(section, rng)
        return make_delivery(
            rng.choice([path] * 40 + bad_paths),
            rng.choice(
                [payload] * 4
                + [json.dumps(payload).encode(), rng.choice(_BAD_CONTENTS)]
            ),
            hour=rng.choice([0, 23.99, 24, 24, 9000]),
            delay=rng.choice([0, 24, 24.01, 700]),
        )

    deliveries = [make_random_delivery() for _ in range(300)]
    return deliveries + deliveries[:20]


def _random_payload(section: str, rng: Random) -> dict:
    def make_object(**choices: list) -> dict:
        fields = {name: rng.choice(values) for name, values in choices.items()}
        return {name: value for name, value in fields.items() if value is not _MISSING}

    def make_metric() -> dict:
        return make_object(count=_RAW_MEASURES, amount=_RAW_MEASURES)

    def make_usage() -> dict:
        return make_object(registeredUsers=_RAW_MEASURES, appOpens=_RAW_MEASURES)

    def make_array_choices() -> list:
        return [
            [make_metric()],
            [make_metric()],
            [make_metric()],
            [make_metric(), make_metric()],
            [],
            None,
            _MISSING,
        ]

    def make_struct_choices() -> list:
        return [make_metric(), make_metric(), make_metric(), None, _MISSING]

    indices = range(rng.randrange(6))
    if section == "aggregated/user":
        device_choices = {
            "brand": _RAW_NAMES,
            "count": _RAW_MEASURES,
            "percentage": _RAW_MEASURES,
        }
        devices = [make_object(**device_choices) for _ in indices]
        totals = [make_usage(), make_usage(), None, _MISSING]
        return make_object(aggregated=totals, usersByDevice=[devices, devices, None])
    if section.startswith("aggregated"):
        items = [
            make_object(name=_RAW_NAMES, paymentInstruments=make_array_choices())
            for _ in indices
        ]
        return {"transactionData": items}
    if section == "map/user/hover":
        return {
            "hoverData": {rng.choice(_RAW_NAMES[:-2]): make_usage() for _ in indices}
        }
    if section.startswith("map"):
        return {
            "hoverDataList": [
                make_object(name=_RAW_NAMES, metric=make_array_choices())
                for _ in indices
            ]
        }
    if section == "top/user":
        pincodes = [
            make_object(name=_RAW_PINCODES, registeredUsers=_RAW_MEASURES)
            for _ in indices
        ]
        return {
            "districts": [{"name": "oak", "registeredUsers": 1}],
            "pincodes": pincodes,
        }
    return {
        "districts": [
            make_object(entityName=_RAW_NAMES, metric=make_struct_choices())
            for _ in indices
        ],
        "pincodes": [
            make_object(entityName=_RAW_PINCODES, metric=make_struct_choices())
            for _ in indices
        ],
    }
