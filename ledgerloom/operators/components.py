"""Normalize payment and settlement reports to a common grain: one typed row (component) per amount."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.functions.money import all_valid_amounts, parse_valid_amount
from ledgerloom.functions.sql import aliased, pushdown_barrier, literal, literals
from ledgerloom.functions.text import canonical_key, empty_to_null, or_empty
from ledgerloom.functions.times import with_posted_date, with_utc_time
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat

# Columns copied from the source row to each component; null if the report does not have the column.
_ATTRIBUTES = (
    "transaction_type",
    "description",
    "amount_type",
    "amount_description",
    "order_id",
    "sku",
    "settlement_id",
    "shipment_id",
    "merchant_order_id",
    "transaction_status",
)
_NULL_STRING = "CAST(NULL AS string)"

PAYLOAD_MAP_EXPR = "from_json(raw_payload, 'map<string,string>')"


def build_payment_components(payments: DataFrame) -> DataFrame:
    """Unpivot each payment row into one component per amount column, including zeros and the total.

    ``txn_date`` is the release date in UTC. Rows with an unparseable amount produce no components.
    """
    parsed_df = _parse_rows(
        payments,
        PAYMENTS,
        _with_release_date,
        wildcard_key=canonical_key("description"),
    )
    amount_columns = PAYMENTS.money_columns
    return _unpivot(
        parsed_df,
        amount_field=f"array({literals(amount_columns)})[component_ordinal]",
        exact_key=f"array({literals(map(str.upper, amount_columns))})[component_ordinal]",
    )


def build_settlement_components(settlements: DataFrame) -> DataFrame:
    """Return one component per settlement row with a parseable amount. Missing amounts default to 0."""
    parsed_df = _parse_rows(
        settlements,
        SETTLEMENTS,
        _with_posted_date,
        exact_key=canonical_key("amount_type"),
        wildcard_key=canonical_key("amount_description"),
    )
    return _unpivot(parsed_df, amount_field=_NULL_STRING)


def unified_components(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Union the components of both reports, keeping duplicates. Supports batch and streaming, without a shuffle.

    The output has ``COMPONENT_COLUMNS``, ``MATCH_KEYS`` and the source row's ``transaction_status``,
    ``received_at`` and ``raw_payload`` (the raw values as a JSON object keyed by header name).
    """
    return build_payment_components(payments).unionByName(
        build_settlement_components(settlements)
    )


def filter_dated_components(components: DataFrame) -> DataFrame:
    """Keep components with a non-null ``txn_date``, blocking predicate pushdown so dates are parsed only once."""
    barrier_df = components.selectExpr(
        "* EXCEPT (txn_date)", f"{pushdown_barrier('txn_date')} AS txn_date"
    )
    return barrier_df.filter("txn_date IS NOT NULL")


def amount_cells_expr(report_format: ReportFormat) -> str:
    """Return a SQL expression for the array of a staged row's raw amounts, in component order.

    Null means the column is missing from the file. Formats that keep short rows treat null as blank instead.
    """
    cell_exprs = (
        map(or_empty, report_format.money_columns)
        if report_format.keeps_short_rows
        else report_format.money_columns
    )
    return f"array({', '.join(cell_exprs)})"


def raw_payload(staged_df: DataFrame, report_format: ReportFormat) -> str:
    """Return a SQL expression that serializes a staged row to JSON.

    Rows read from files have a ``payload`` column with every field; other rows fall back to the known columns.
    """
    known_fields = ", ".join(
        f"{literal(header)}, {name}" for name, header in report_format.headers.items()
    )
    payload = (
        "payload" if "payload" in staged_df.columns else f"named_struct({known_fields})"
    )
    return f"to_json({payload}, map('ignoreNullFields', 'true'))"


def payload_field_expr(header_name: str) -> str:
    """Return a SQL expression for the raw value of ``header_name`` in a component's source row, or null if absent."""
    return f"try_element_at({PAYLOAD_MAP_EXPR}, {literal(header_name)})"


def _parse_rows(
    staged_df: DataFrame,
    report_format: ReportFormat,
    with_txn_date: Callable[[DataFrame], DataFrame],
    **derived_columns: str,
) -> DataFrame:
    """Compute row-level columns before unpivoting, so they are evaluated once per row rather than per amount."""
    column_exprs = aliased(
        source_type=literal(report_format.source_type),
        **{
            name: empty_to_null(name) if name in report_format.headers else _NULL_STRING
            for name in _ATTRIBUTES
        },
        type_key=canonical_key("transaction_type"),
        **derived_columns,
        raw_payload=raw_payload(staged_df, report_format),
    )
    # Unlike a filter, a generator starts a new method in whole-stage codegen. Inlined with the scan,
    # the per-row logic would exceed the JVM's 8 KB method size limit for JIT compilation.
    valid_cells_expr = f"explode(IF({all_valid_amounts(report_format.money_columns)}, array({amount_cells_expr(report_format)}), NULL)) AS cells"
    dated_df = with_txn_date(staged_df.selectExpr("*", valid_cells_expr))
    return dated_df.selectExpr(
        "source_file", "source_line", "received_at", "txn_date", *column_exprs, "cells"
    )


def _with_release_date(payments: DataFrame) -> DataFrame:
    utc_df = with_utc_time(payments, "release_date", "released_utc")
    return utc_df.selectExpr("*", "CAST(released_utc AS date) AS txn_date")


def _with_posted_date(settlements: DataFrame) -> DataFrame:
    return with_posted_date(settlements, "posted_date", "txn_date")


def _unpivot(parsed_df: DataFrame, **derived_columns: str) -> DataFrame:
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (component_ordinal, cell)"
    )
    amount_expr = pushdown_barrier(parse_valid_amount("cell"))
    return exploded_df.filter("cell IS NOT NULL").selectExpr(
        "* EXCEPT (cell)", *aliased(amount=amount_expr, **derived_columns)
    )
