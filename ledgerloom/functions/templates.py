"""SQL expressions that render key templates: '+'-joined literals and placeholders for a component's columns."""

from ledgerloom.functions.sql import literal, literals
from ledgerloom.functions.text import or_empty
from ledgerloom.functions.times import iso_date

# Maps each template placeholder to the component column that supplies its value.
PLACEHOLDER_COLUMNS = {
    "txn_ref": "order_id",
    "sku": "sku",
    "settlement_id": "settlement_id",
    "shipment_id": "shipment_id",
    "merchant_order_id": "merchant_order_id",
    "description": "description",
    "date": "txn_date",
}

# A null value renders as an empty segment in the key.
_PLACEHOLDER_EXPRS = {
    name: or_empty(iso_date(column) if column == "txn_date" else column)
    for name, column in PLACEHOLDER_COLUMNS.items()
}
PLACEHOLDER_NAMES = f"array({literals(_PLACEHOLDER_EXPRS)})"
PLACEHOLDER_VALUES = f"array({', '.join(_PLACEHOLDER_EXPRS.values())})"


def template_tokens(template: str) -> str:
    """Split a template column into an ordered array of tokens."""
    return f"split({template}, '[+]')"


def placeholder_indices(template: str) -> str:
    """Return each token's index in ``PLACEHOLDER_VALUES``, or -1 for a literal. Computed once per rule."""
    return f"transform({template_tokens(template)}, t -> int(array_position({PLACEHOLDER_NAMES}, t)) - 1)"


def fill_template(tokens: str, indices: str, values: str, max_tokens: int) -> str:
    """Build the key from a per-row template, or return null if ``tokens`` is null.

    Segments are unrolled up to the longest template because higher-order functions do not support codegen.
    """
    segments = (
        f"coalesce(get({values}, get({indices}, {i})), get({tokens}, {i}))"
        for i in range(max_tokens)
    )
    return f"IF({tokens} IS NULL, NULL, concat_ws('+', {', '.join(segments)}))"


def fill_fixed_template(template: str) -> str:
    """The key under one template for all rows, given as text such as 'txn_ref+sku+date'."""
    segments = (
        _PLACEHOLDER_EXPRS.get(token, literal(token)) for token in template.split("+")
    )
    return f"concat_ws('+', {', '.join(segments)})"
