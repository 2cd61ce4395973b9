"""Star schema definitions: two dimensions, ten fact tables and the raw file delivery log."""

from __future__ import annotations

from dataclasses import dataclass

PERIOD = ("year", "quarter")
STATE_PERIOD = ("state", "year", "quarter")
# District names repeat across states, so a district needs a composite key.
DISTRICT = ("state", "district")

MONEY = "decimal(20,2)"
MONEY_TOTAL = "decimal(30,2)"

# Each column has the same type across all tables.
COLUMN_TYPES = {
    "state": "string",
    "state_display": "string",
    "region": "string",
    "zone": "string",
    "year": "int",
    "quarter": "int",
    "quarter_label": "string",
    "period_months": "string",
    "period_index": "int",
    "category": "string",
    "brand": "string",
    "district": "string",
    "pincode": "string",
    "txn_count": "bigint",
    "txn_amount": MONEY,
    "registered_users": "bigint",
    "app_opens": "bigint",
    "user_count": "bigint",
    "percentage": "decimal(8,4)",
    "policy_count": "bigint",
    "premium_amount": MONEY,
    "delivery_id": "bigint",
    "path": "string",
    "modified_at": "timestamp",
    "received_at": "timestamp",
    "content": "binary",
}


@dataclass(frozen=True)
class Table:
    """A table definition: logical key columns and value columns, in storage order."""

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.values

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in self.columns)


@dataclass(frozen=True)
class Fact(Table):
    """A fact table by state and quarter. The key is not enforced: duplicates are summed."""

    @property
    def label(self) -> str | None:
        """The category, brand, district or pincode column, if the fact has one."""
        return next((column for column in self.key if column not in STATE_PERIOD), None)

    @property
    def measures(self) -> tuple[str, ...]:
        """The additive measure columns. Excludes the device percentage, which is non-additive."""
        return tuple(column for column in self.values if column != "percentage")

    @property
    def count(self) -> str:
        """The column that counts transactions, users or policies."""
        return self.values[0]

    @property
    def amount(self) -> str | None:
        """The monetary amount column, if the fact has one."""
        return next(
            (column for column in self.values if COLUMN_TYPES[column] == MONEY), None
        )


_PAYMENT_MEASURES = ("txn_count", "txn_amount")
_USER_MEASURES = ("registered_users", "app_opens")
_POLICY_MEASURES = ("policy_count", "premium_amount")

FACTS = {
    fact.name: fact
    for fact in (
        Fact("agg_transaction", (*STATE_PERIOD, "category"), _PAYMENT_MEASURES),
        Fact("agg_user", STATE_PERIOD, _USER_MEASURES),
        Fact("agg_user_device", (*STATE_PERIOD, "brand"), ("user_count", "percentage")),
        Fact("agg_insurance", STATE_PERIOD, _POLICY_MEASURES),
        Fact("map_transaction", (*STATE_PERIOD, "district"), _PAYMENT_MEASURES),
        Fact("map_user", (*STATE_PERIOD, "district"), _USER_MEASURES),
        Fact("map_insurance", (*STATE_PERIOD, "district"), _POLICY_MEASURES),
        Fact(
            "top_transaction_district", (*STATE_PERIOD, "district"), _PAYMENT_MEASURES
        ),
        Fact("top_transaction_pincode", (*STATE_PERIOD, "pincode"), _PAYMENT_MEASURES),
        Fact("top_user_pincode", (*STATE_PERIOD, "pincode"), ("registered_users",)),
    )
}

DIM_STATE = Table("dim_state", ("state",), ("state_display", "region", "zone"))
DIM_DATE = Table("dim_date", PERIOD, ("quarter_label", "period_months", "period_index"))
TABLES: dict[str, Table] = {DIM_STATE.name: DIM_STATE, DIM_DATE.name: DIM_DATE, **FACTS}

RAW_FILES = Table(
    "raw_files", ("delivery_id",), ("path", "modified_at", "received_at", "content")
)

# Source labels for the five standard payment categories, keyed by short name.
CATEGORIES = {
    "p2p": "Peer-to-peer payments",
    "merchant": "Merchant payments",
    "recharge": "Recharge & bill payments",
    "financial": "Financial Services",
    "others": "Others",
}
