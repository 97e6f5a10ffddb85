"""Domain terms, constants and column definitions shared by all jobs.

A *component* is one amount from one report row. The *ledger* holds all components, each with its
matched rule, its reconciliation key (``record_ref``) and its bucket (``summary_field``). A component
with a bucket is *routed*. *Results* compare the routed amounts of the two reports per key.
"""

PAYMENT = "payment"
SETTLEMENT = "settlement"
SOURCES = (PAYMENT, SETTLEMENT)

RECONCILED = "reconciled"
PAYMENT_ONLY = "unreconciled_payment"
SETTLEMENT_ONLY = "unreconciled_settlement"
STATUSES = (RECONCILED, PAYMENT_ONLY, SETTLEMENT_ONLY)

# Values of a payment row's transaction_status.
RELEASED = "Released"
DEFERRED = "Deferred"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

FILE_ID = ("source_type", "source_file")
ROW_ID = (*FILE_ID, "source_line")
COMPONENT_ID = (*ROW_ID, "component_ordinal")

# Sort keys within one source: ledger component order and row arrival order.
LEDGER_ORDER = ("source_file", "source_line", "component_ordinal")
ARRIVAL_ORDER = ("received_at", "source_file", "source_line")

# The canonical forms of the three values that rules match on.
MATCH_KEYS = ("type_key", "exact_key", "wildcard_key")

COMPONENT_COLUMNS = (
    *COMPONENT_ID,
    "transaction_type",
    "description",
    "amount_type",
    "amount_description",
    "amount_field",
    "amount",
    "order_id",
    "sku",
    "settlement_id",
    "shipment_id",
    "merchant_order_id",
    "txn_date",
)
LEDGER_COLUMNS = (
    *COMPONENT_COLUMNS,
    "record_ref",
    "matched_rule_id",
    "summary_field",
    "match_ambiguous",
)

RULE_ID = ("source_type", "rule_id")
RULE_TEXT_COLUMNS = (
    "transaction_type",
    "exact_value",
    "wildcard_value",
    "record_ref_template",
    "summary_field_positive",
    "summary_field_negative",
)
RULE_COLUMNS = (*RULE_ID, "source_line", *RULE_TEXT_COLUMNS)

RESULT_COLUMNS = (
    "record_ref",
    "payment_amount",
    "settlement_amount",
    "difference",
    "payment_row_count",
    "settlement_row_count",
    "status",
)
