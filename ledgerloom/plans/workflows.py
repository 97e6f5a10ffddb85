"""End-to-end workflows that chain the individual jobs. Each stops at the first failed stage."""

from pyspark.sql import DataFrame

from ledgerloom.plans.ingest import ingest_report_files, reclassify
from ledgerloom.plans.publish import export_report
from ledgerloom.plans.rules import load_rule_files, patch_stored_rules
from ledgerloom.sources.formats import FORMATS, ReportFormats
from ledgerloom.sources.published import DatasetPublisher
from ledgerloom.sources.store import Store


def run_full_reconciliation(
    store: Store,
    *,
    payment_rules_path: str,
    settlement_rules_path: str,
    payments_path: str,
    settlements_path: str,
    layout: DataFrame,
    output_dir: str,
    strict: bool = True,
    formats: ReportFormats = FORMATS,
) -> DatasetPublisher:
    """Load the rule files, ingest the report files, export the report, and return its publisher.

    The store may be empty. Every stage overwrites its previous output, so an interrupted run is safe to retry.
    """
    load_rule_files(store, payment_rules_path, settlement_rules_path)
    ingest_report_files(store, payments_path, settlements_path, strict, formats)
    return export_report(store, layout, output_dir)


def patch_and_reclassify(
    store: Store, patches: DataFrame, layout: DataFrame, before_dir: str, after_dir: str
) -> tuple[DatasetPublisher, DatasetPublisher]:
    """Patch the stored rules, reclassify all stored data, and return the reports exported before and after."""
    before_report = export_report(store, layout, before_dir)
    patch_stored_rules(store, patches)
    reclassify(store)
    return before_report, export_report(store, layout, after_dir)
