"""Reprocess rows that were quarantined for an unparseable amount, once that amount is corrected.

A correction moves its cell from the bad amounts table to the repairs table, which stores the raw text alongside the
corrected value. A row with no bad cells left is *reprocessed*: classified with the ledger's rules, then added to the
ledger and the derived tables as a small incremental batch. Its raw payload is unchanged. All of this runs in a single
transaction, and repaired cells leave the bad amounts table, so retries are idempotent.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.money import parse_amount
from ledgerloom.functions.sql import aliased, literal, named, struct
from ledgerloom.model import COMPONENT_ID, FILE_ID, ROW_ID
from ledgerloom.operators.classify import classify
from ledgerloom.operators.cleaning import BAD_AMOUNT_COLUMNS, report_bad_amounts
from ledgerloom.operators.components import (
    PAYLOAD_MAP_EXPR,
    amount_cells_expr,
    unified_components,
)
from ledgerloom.plans.incremental import adjust_derived_tables
from ledgerloom.plans.partitions import read_results_for_keys
from ledgerloom.plans.tables import BAD_AMOUNTS, FILES, LEDGER, LEDGER_RULES, REPAIRS
from ledgerloom.scale.checkpoints import checkpoint, checkpoint_and_measure
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import run_concurrently
from ledgerloom.sources.formats import FORMATS, ReportFormat
from ledgerloom.sources.store import Change, Snapshot, Store

CORRECTION_SCHEMA = "source_type string, source_file string, source_line bigint, field_name string, amount string"

_CELL_ID = [*ROW_ID, "field_name"]


class CorrectionError(ValueError):
    """Raised when a correction is not a valid amount or conflicts with another correction."""


class ReprocessResult(NamedTuple):
    """Reprocessed components (``readmitted``), remaining ``bad_amounts`` and skipped corrections (``passed_over``)."""

    readmitted: DataFrame
    bad_amounts: DataFrame
    passed_over: DataFrame


def reprocess_repaired_rows(store: Store, corrections: DataFrame) -> ReprocessResult:
    """Apply corrections (``CORRECTION_SCHEMA``; the amount may also be a decimal) to the store's bad amounts.

    Each reprocessed component includes an ``is_repaired`` flag, its raw amount, and its key's result before and after.
    A row's cells may be corrected in separate runs. Corrections for cells that are valid or already repaired are
    skipped. Corrections are written by hand, so a malformed one raises ``CorrectionError`` before any is applied.
    """
    corrections = _validate_corrections(corrections)
    with store.change() as txn:
        before = Snapshot(store, txn.version, dict(txn.tables), {})
        repaired_cells = checkpoint(txn.read(BAD_AMOUNTS).join(corrections, _CELL_ID))
        repaired_rows = _record_repairs(txn, repaired_cells)
        components = _append_to_ledger(txn, repaired_rows)
    remaining = txn.read(BAD_AMOUNTS).selectExpr(*BAD_AMOUNT_COLUMNS)
    report_bad_amounts(remaining, strict=False)
    skipped = corrections.join(repaired_cells, _CELL_ID, "left_anti")
    return ReprocessResult(
        _enrich_reprocessed_components(components, repaired_rows, before, txn),
        remaining,
        skipped,
    )


def _validate_corrections(corrections: DataFrame) -> DataFrame:
    """Parse and deduplicate corrections to one exact ``amount`` per cell.

    A blank parses as 0 in a report, but is rejected here because it is more likely a mistake.
    """
    amount_expr = (
        f"IF(string(amount) RLIKE '[0-9]', {parse_amount('string(amount)')}, NULL)"
    )
    by_cell = corrections.selectExpr(*_CELL_ID, f"{amount_expr} AS amount").groupBy(
        *_CELL_ID
    )
    deduped = by_cell.agg(
        *named(
            amount="IF(count(amount) = count(*) AND min(amount) = max(amount), min(amount), NULL)"
        )
    )
    deduped, metrics = checkpoint_and_measure(
        deduped, flawed=f"min({struct(*_CELL_ID)}) FILTER (WHERE amount IS NULL)"
    )
    if cell := metrics["flawed"]:
        raise CorrectionError(
            f"{cell.source_file} line {cell.source_line}: {cell.field_name} needs a single amount"
        )
    return deduped


def _record_repairs(txn: Change, repaired_cells: DataFrame) -> DataFrame:
    """Move the repaired cells from the bad amounts table to the repairs table.

    Returns the rows with no bad cells left, each with a ``corrected`` map from field name to corrected amount text.
    """
    repairs = repaired_cells.selectExpr(
        *_CELL_ID, "raw_amount", "amount", "received_at"
    )
    if partitions := txn.partitions(BAD_AMOUNTS, repaired_cells):
        txn.rewrite(
            BAD_AMOUNTS,
            partitions,
            txn.read(BAD_AMOUNTS, partitions).join(
                repaired_cells, _CELL_ID, "left_anti"
            ),
        )
        txn.append(REPAIRS, repairs)
        repairs = txn.read(REPAIRS)
    fully_repaired = repaired_cells.join(
        txn.read(BAD_AMOUNTS, partitions), list(ROW_ID), "left_anti"
    )
    repaired_rows = fully_repaired.selectExpr(
        *ROW_ID, "received_at", "cells", "raw_payload"
    ).distinct()
    agg_exprs = named(
        corrected="map_from_entries(collect_set(struct(field_name, string(amount))))"
    )
    return checkpoint(
        repaired_rows.join(repairs.groupBy(*ROW_ID).agg(*agg_exprs), list(ROW_ID))
    )


def _append_to_ledger(txn: Change, rows: DataFrame) -> DataFrame:
    """Append the rows' components to the ledger, update the derived tables, and return the components."""
    components = classify(
        unified_components(*(_rebuild_staged_rows(rows, report) for report in FORMATS)),
        txn.read(LEDGER_RULES),
    )
    if rows.isEmpty():
        return components
    appended = txn.append(LEDGER, components)
    run_concurrently(
        txn.store.spark,
        lambda: adjust_derived_tables(txn, appended, sign=1),
        lambda: _decrement_rejected_counts(txn, rows),
    )
    return appended


def _rebuild_staged_rows(rows: DataFrame, report: ReportFormat) -> DataFrame:
    """Rebuild one report's rows in the staging schema, with corrections applied."""
    cell_exprs = {
        name: f"coalesce(corrected[{literal(name)}], cells[{i}])"
        for i, name in enumerate(report.columns)
    }
    report_df = rows.filter(f"source_type = {literal(report.source_type)}")
    return report_df.selectExpr(
        "source_file",
        "source_line",
        "received_at",
        *aliased(**cell_exprs, payload=PAYLOAD_MAP_EXPR),
    )


def _decrement_rejected_counts(txn: Change, rows: DataFrame) -> None:
    """Subtract the repaired rows from each file's ``rejected_rows`` count."""
    date_expr = "CAST(received_at AS date) AS received_at"
    deltas = rows.selectExpr(
        *FILE_ID, date_expr, *aliased(source_rows="0L", rejected_rows="-1L")
    )
    agg_exprs = named(
        source_rows="sum(source_rows)", rejected_rows="sum(rejected_rows)"
    )
    txn.replace(
        FILES,
        txn.read(FILES)
        .unionByName(deltas)
        .groupBy(*FILE_ID, "received_at")
        .agg(*agg_exprs),
    )


def _enrich_reprocessed_components(
    components: DataFrame, rows: DataFrame, before: Snapshot, after: Snapshot
) -> DataFrame:
    def select_raw_amounts(report: ReportFormat) -> DataFrame:
        cell_exprs = aliased(
            **{
                name: f"cells[{report.columns.index(name)}]"
                for name in report.money_columns
            }
        )
        report_df = rows.filter(
            f"source_type = {literal(report.source_type)}"
        ).selectExpr(*ROW_ID, "corrected", *cell_exprs)
        return report_df.selectExpr(
            *ROW_ID, "corrected", f"{amount_cells_expr(report)} AS delivered"
        )

    enriched = components.join(
        reduce(DataFrame.union, map(select_raw_amounts, FORMATS)), list(ROW_ID)
    )
    keys = LookupTable(components.select("record_ref").distinct(), ["record_ref"])
    for snapshot, prefix in ((before, "previous_"), (after, "")):
        result_exprs = aliased(
            **{f"{prefix}status": "status", f"{prefix}difference": "difference"}
        )
        results = LookupTable(
            read_results_for_keys(snapshot, keys).selectExpr(
                "record_ref", *result_exprs
            ),
            ["record_ref"],
        )
        enriched = results.join(enriched, "left", spread_by=ROW_ID)
    audit_exprs = aliased(
        is_repaired="map_contains_key(corrected, coalesce(amount_field, 'amount'))",
        raw_amount="delivered[component_ordinal]",
    )
    result_cols = ("previous_status", "previous_difference", "status", "difference")
    return enriched.selectExpr(
        *COMPONENT_ID,
        "amount",
        "record_ref",
        "summary_field",
        *audit_exprs,
        *result_cols,
    )
