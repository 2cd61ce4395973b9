"""Source-to-target mappings from the delivered documents to each fact table's rows and columns."""

from __future__ import annotations

from dataclasses import dataclass

from paylens.schema import FACTS, Fact


@dataclass(frozen=True)
class Feed:
    """Mapping from one section's payloads to one fact table.

    ``entries`` is the JSON path of the source records, and ``shape`` describes their structure: a
    ``list`` of entries, a single ``object``, or an object whose ``members`` are the entries, keyed
    by label. ``label`` and ``values`` are JSON paths within an entry, with ``values`` in the same
    order as the fact's value columns.
    """

    table: str
    section: str
    entries: str
    label: str | None
    values: tuple[str, ...]
    shape: str = "list"

    @property
    def fact(self) -> Fact:
        return FACTS[self.table]

    @property
    def member(self) -> str:
        """The payload key that holds the entries."""
        return self.entries.removeprefix("$.")

    @property
    def missing_label(self) -> str | None:
        """The default for a missing label: empty for a district or pincode, otherwise null."""
        return "" if self.fact.label in ("district", "pincode") else None


_FIRST_INSTRUMENT = ("$.paymentInstruments[0].count", "$.paymentInstruments[0].amount")
_FIRST_METRIC = ("$.metric[0].count", "$.metric[0].amount")
_METRIC = ("$.metric.count", "$.metric.amount")
_USERS = ("$.registeredUsers", "$.appOpens")
_DEVICE = ("$.count", "$.percentage")

FEEDS = {
    feed.table: feed
    for feed in (
        Feed(
            "agg_transaction",
            "aggregated/transaction",
            "$.transactionData",
            "$.name",
            _FIRST_INSTRUMENT,
        ),
        Feed(
            "agg_user", "aggregated/user", "$.aggregated", None, _USERS, shape="object"
        ),
        Feed(
            "agg_user_device", "aggregated/user", "$.usersByDevice", "$.brand", _DEVICE
        ),
        Feed(
            "agg_insurance",
            "aggregated/insurance",
            "$.transactionData",
            None,
            _FIRST_INSTRUMENT,
        ),
        Feed(
            "map_transaction",
            "map/transaction/hover",
            "$.hoverDataList",
            "$.name",
            _FIRST_METRIC,
        ),
        Feed(
            "map_user", "map/user/hover", "$.hoverData", None, _USERS, shape="members"
        ),
        Feed(
            "map_insurance",
            "map/insurance/hover",
            "$.hoverDataList",
            "$.name",
            _FIRST_METRIC,
        ),
        Feed(
            "top_transaction_district",
            "top/transaction",
            "$.districts",
            "$.entityName",
            _METRIC,
        ),
        Feed(
            "top_transaction_pincode",
            "top/transaction",
            "$.pincodes",
            "$.entityName",
            _METRIC,
        ),
        Feed(
            "top_user_pincode",
            "top/user",
            "$.pincodes",
            "$.name",
            ("$.registeredUsers",),
        ),
    )
}


def get_section_feeds(section: str) -> list[Feed]:
    """Return the one or two feeds sourced from ``section``."""
    return [feed for feed in FEEDS.values() if feed.section == section]
