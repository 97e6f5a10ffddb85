"""Parse and normalize amounts, timestamps and match values across whole tables, flagging unparseable input."""

import logging

from pyspark.sql import DataFrame

from ledgerloom.functions.money import all_valid_amounts, parse_amount
from ledgerloom.functions.sql import aliased, literal, literals, named, struct
from ledgerloom.functions.text import canonical_key, is_blank, is_wildcard, or_empty
from ledgerloom.functions.times import with_posted_date, with_utc_time
from ledgerloom.model import FILE_ID, PAYMENT, ROW_ID, SETTLEMENT
from ledgerloom.operators.components import amount_cells_expr, raw_payload
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat

logger = logging.getLogger(__name__)

BAD_AMOUNT_COLUMNS = (*ROW_ID, "component_ordinal", "field_name", "raw_amount")

# Each report's column names for the exact and wildcard values that rules match on.
_MATCH_COLUMNS = {
    PAYMENT: ("amount_field", "description"),
    SETTLEMENT: ("amount_type", "amount_description"),
}


class BadAmountError(ValueError):
    """Raised in strict mode when an amount cannot be parsed."""


def clean_amounts(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return one row per amount cell of both reports, with its exact ``amount``, or null and ``is_bad`` if unparseable."""

    def unpivot_amounts(rows: DataFrame, report: ReportFormat) -> DataFrame:
        cell_map_expr = f"map_from_arrays(array({literals(report.money_columns)}), {amount_cells_expr(report)})"
        source_type = f"{literal(report.source_type)} AS source_type"
        return rows.selectExpr(
            source_type,
            "source_file",
            "source_line",
            f"explode({cell_map_expr}) AS (field_name, cell)",
        )

    non_null_cells = (
        unpivot_amounts(payments, PAYMENTS)
        .union(unpivot_amounts(settlements, SETTLEMENTS))
        .filter("cell IS NOT NULL")
    )
    amounts = non_null_cells.selectExpr(
        *ROW_ID, "field_name", f"{parse_amount('cell')} AS amount"
    )
    return amounts.selectExpr("*", "amount IS NULL AS is_bad")


def clean_release_times(payments: DataFrame) -> DataFrame:
    """Parse each payment's release time into a UTC timestamp and date; ``is_rejected`` flags non-blank invalid values."""
    return with_utc_time(payments, "release_date", "released_utc").selectExpr(
        "source_file",
        "source_line",
        "released_utc",
        "CAST(released_utc AS date) AS txn_date",
        f"released_utc IS NULL AND NOT {is_blank('release_date')} AS is_rejected",
    )


def clean_posted_dates(settlements: DataFrame) -> DataFrame:
    """Parse each settlement row's posted date; ``is_rejected`` flags non-blank invalid values."""
    return with_posted_date(settlements, "posted_date", "txn_date").selectExpr(
        "source_file",
        "source_line",
        "txn_date",
        f"txn_date IS NULL AND NOT {is_blank('posted_date')} AS is_rejected",
    )


def canonical_keys(
    payments: DataFrame, settlements: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each distinct raw match value with its canonical key and the number of rows and rules that use it."""

    def unpivot_values(
        df: DataFrame, source_type: str, is_rule: bool, **column_mapping: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"{literal(name)}, {or_empty(column)}"
            for name, column in column_mapping.items()
        )
        constants = aliased(source_type=literal(source_type), is_rule=str(is_rule))
        return df.selectExpr(
            *constants,
            f"stack({len(column_mapping)}, {stack_args}) AS (column_name, raw_text)",
        )

    def get_match_values(rows: DataFrame, source_type: str) -> DataFrame:
        exact_column, wildcard_column = _MATCH_COLUMNS[source_type]
        rule_columns = {
            "transaction_type": "transaction_type",
            exact_column: "exact_value",
            wildcard_column: "wildcard_value",
        }
        row_columns = {name: name for name in rule_columns if name in rows.columns}
        source_rules = rules.filter(f"source_type = {literal(source_type)}")
        return unpivot_values(rows, source_type, False, **row_columns).union(
            unpivot_values(source_rules, source_type, True, **rule_columns)
        )

    match_values = get_match_values(payments, PAYMENT).union(
        get_match_values(settlements, SETTLEMENT)
    )
    counts = named(row_count="count_if(NOT is_rule)", rule_count="count_if(is_rule)")
    is_wildcard_column = f"column_name IN ({literals(wildcard_column for _, wildcard_column in _MATCH_COLUMNS.values())})"
    return (
        match_values.groupBy("source_type", "column_name", "raw_text")
        .agg(*counts)
        .selectExpr(
            "source_type",
            "column_name",
            "raw_text",
            f"{canonical_key('raw_text')} AS canonical_key",
            f"rule_count > 0 AND {is_wildcard_column} AND {is_wildcard('raw_text')} AS is_wildcard",
            "row_count",
            "rule_count",
        )
    )


def bad_cells(report: ReportFormat) -> str:
    """Return SQL for an array of a staged row's unparseable amount cells in column order; null if there are none."""
    cell_structs = (
        struct(
            *aliased(
                component_ordinal=str(ordinal),
                field_name=literal(name),
                raw_amount=name,
            )
        )
        for ordinal, name in enumerate(report.money_columns)
    )
    invalid_cells = f"filter(array({', '.join(cell_structs)}), cell -> NOT {all_valid_amounts(['cell.raw_amount'])})"
    return f"IF({all_valid_amounts(report.money_columns)}, NULL, {invalid_cells})"


def compute_row_stats(
    payments: DataFrame, settlements: DataFrame, keeps_rows: bool = False
) -> DataFrame:
    """Return one row per file and day, plus one per rejected row, in a single pass over both reports.

    The result feeds both ``compute_file_counts`` and ``bad_amounts``. With ``keeps_rows``, ``set_aside`` holds the
    full rejected row: its received time, cells and raw payload.
    """

    def validate_rows(rows: DataFrame, report: ReportFormat) -> DataFrame:
        raw_row_fields = aliased(
            cells=f"array({', '.join(report.columns)})",
            raw_payload=raw_payload(rows, report),
        )
        rejection_fields = aliased(
            bad_cells=bad_cells(report),
            set_aside=struct("received_at", *(raw_row_fields if keeps_rows else ())),
        )
        columns = aliased(
            source_type=literal(report.source_type),
            day="CAST(received_at AS date)",
            rejected=f"IF({all_valid_amounts(report.money_columns)}, NULL, {struct('source_line', *rejection_fields)})",
        )
        return rows.selectExpr("source_file", *columns)

    rows = validate_rows(payments, PAYMENTS).union(
        validate_rows(settlements, SETTLEMENTS)
    )
    row_counts = rows.groupBy(*FILE_ID, "day", "rejected").agg(
        *named(row_count="count(*)")
    )
    return row_counts.selectExpr("* EXCEPT (rejected)", "rejected.*")


def compute_file_counts(row_stats: DataFrame, **group_exprs: str) -> DataFrame:
    """Count total rows and rows rejected for a bad amount, grouped by file and any ``group_exprs``."""
    counts = named(source_rows="sum(row_count)", rejected_rows="count(bad_cells)")
    return row_stats.groupBy(*FILE_ID, *named(**group_exprs)).agg(*counts)


def bad_amounts(row_stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each unparseable amount cell with its file, line, field and raw text, plus any ``extra_columns``."""
    return row_stats.selectExpr(*ROW_ID, "inline(bad_cells)", *extra_columns)


def report_bad_amounts(bad_amounts_df: DataFrame, strict: bool) -> None:
    """Report the first bad amount and the total count: raise ``BadAmountError`` if ``strict``, otherwise log a warning."""
    cell_struct = struct(*ROW_ID, "component_ordinal", "field_name", "raw_amount")
    count, cell = bad_amounts_df.selectExpr("count(*)", f"min({cell_struct})").first()
    if not count:
        return
    message = (
        f"{cell.source_file} line {cell.source_line}: cannot read {cell.raw_amount!r} in {cell.field_name}"
        f" (first of {count} bad amounts)"
    )
    if strict:
        raise BadAmountError(message)
    logger.warning("%s; their rows are set aside", message)
