"""File formats of the payment and settlement reports: columns, header names and parsing conventions."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from ledgerloom.model import PAYMENT, SETTLEMENT


@dataclass(frozen=True)
class ReportFormat:
    """The file format of one report type.

    ``headers`` maps each staged column to its header name in the files. If the files have a preamble, the
    header is the first record that starts with the first column's header name; otherwise it is the first record.
    """

    source_type: str
    separator: str
    headers: Mapping[str, str]
    money_columns: tuple[str, ...]
    whole_amount_column: str
    has_preamble: bool
    keeps_short_rows: bool

    @property
    def columns(self) -> list[str]:
        """The data columns of a staged row, in order."""
        return list(self.headers)

    @property
    def staged_schema(self) -> str:
        """The DDL schema of the staging table: source file, line and arrival time, then the data columns as strings."""
        columns_ddl = ", ".join(f"{name} string" for name in self.headers)
        return f"source_file string, source_line bigint, received_at timestamp_ntz, {columns_ddl}"

    def with_headers(self, **headers: str) -> "ReportFormat":
        """Return a copy with header overrides, for a marketplace that names some columns differently."""
        unknown_columns = sorted(headers.keys() - self.headers.keys())
        if unknown_columns:
            raise ValueError(
                f"not columns of the {self.source_type} report: {', '.join(unknown_columns)}"
            )
        return replace(self, headers={**self.headers, **headers})


# Amount columns of the payments report mapped to their header names, in component order.
_PAYMENT_MONEY_HEADERS = {
    "product_sales": "product sales",
    "shipping_credits": "shipping credits",
    "gift_wrap_credits": "gift wrap credits",
    "promotional_rebates": "promotional rebates",
    "sales_tax_collected": "sales tax collected",
    "low_value_goods": "low value goods",
    "selling_fees": "selling fees",
    "fba_fees": "fulfilment by marketplace fees",
    "other_transaction_fees": "other transaction fees",
    "other": "other",
    "total": "total",
}

PAYMENTS = ReportFormat(
    source_type=PAYMENT,
    separator=",",
    headers={
        "date_time": "date/time",
        "settlement_id": "settlement ID",
        "transaction_type": "type",
        "order_id": "order ID",
        "sku": "sku",
        "description": "description",
        "quantity": "quantity",
        "marketplace": "marketplace",
        "fulfilment": "fulfilment",
        "order_city": "order city",
        "order_state": "order state",
        "order_postal": "order postal",
        **_PAYMENT_MONEY_HEADERS,
        "transaction_status": "Transaction status",
        "release_date": "Transaction Release Date",
    },
    money_columns=tuple(_PAYMENT_MONEY_HEADERS),
    whole_amount_column="total",
    has_preamble=True,
    keeps_short_rows=False,
)

# Columns of the settlement report. Its header names use hyphens instead of underscores.
_SETTLEMENT_COLUMNS = (
    "settlement_id",
    "total_amount",
    "transaction_type",
    "order_id",
    "merchant_order_id",
    "shipment_id",
    "amount_type",
    "amount_description",
    "amount",
    "posted_date",
    "posted_date_time",
    "sku",
)

SETTLEMENTS = ReportFormat(
    source_type=SETTLEMENT,
    separator="\t",
    headers={name: name.replace("_", "-") for name in _SETTLEMENT_COLUMNS},
    money_columns=("amount",),
    whole_amount_column="amount",
    has_preamble=False,
    keeps_short_rows=True,
)


class ReportFormats(NamedTuple):
    """The payment and settlement report formats of a marketplace."""

    payments: ReportFormat
    settlements: ReportFormat


FORMATS = ReportFormats(PAYMENTS, SETTLEMENTS)
