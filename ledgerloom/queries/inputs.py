"""Shared query inputs: the staged tables, their ledger, and scratch directories and stores built from them."""

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerloom.audits.repeats import find_superseded_files
from ledgerloom.functions.ledger import IS_PAYMENT, IS_SETTLEMENT
from ledgerloom.functions.sql import literal
from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.operators.classify import classify
from ledgerloom.operators.components import (
    build_payment_components,
    build_settlement_components,
    unified_components,
)
from ledgerloom.operators.patches import patch_rules
from ledgerloom.operators.reconcile import reconcile
from ledgerloom.plans.ingest import build_ledger
from ledgerloom.plans.rules import store_rules
from ledgerloom.scale.checkpoints import create_scratch_dir
from ledgerloom.scale.joins import LookupTable
from ledgerloom.sources.files import unpack_archive
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import StagedTables


class Inputs(StagedTables):
    """Staged tables and the DataFrames derived from them. Rows with an unparseable amount are quarantined."""

    @cached_property
    def components(self) -> DataFrame:
        """Both reports combined, with one row per amount."""
        return unified_components(self.payments, self.settlements)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger classified with the stored rules. It is not materialized, so unused columns are pruned."""
        return classify(self.components, self.rules)

    @cached_property
    def payment_ledger(self) -> DataFrame:
        """The payment side of the ledger. Does not require the settlement tables."""
        return classify(build_payment_components(self.payments), self.payment_rules)

    @cached_property
    def settlement_ledger(self) -> DataFrame:
        """The settlement side of the ledger. Does not require the payment tables."""
        return classify(
            build_settlement_components(self.settlements), self.settlement_rules
        )

    @cached_property
    def patched_rules(self) -> DataFrame:
        """The rules with all patches applied."""
        return patch_rules(self.rules, self.patches)

    @cached_property
    def files(self) -> DataFrame:
        """The ``source_type`` and ``source_file`` of every row."""
        payments = self.payments.selectExpr(
            f"{literal(PAYMENT)} AS source_type", "source_file"
        )
        return payments.union(
            self.settlements.selectExpr(literal(SETTLEMENT), "source_file")
        )

    @cached_property
    def current_rows(self) -> list[DataFrame]:
        """The payment rows and the settlement rows, excluding files superseded by a resend."""
        return [
            LookupTable(
                find_superseded_files(self.files.filter(source_filter)), ["source_file"]
            ).join(df, "left_anti", ["source_line"])
            for df, source_filter in (
                (self.payments, IS_PAYMENT),
                (self.settlements, IS_SETTLEMENT),
            )
        ]

    @cached_property
    def results(self) -> DataFrame:
        """The reconciliation results for the ledger."""
        return reconcile(self.ledger)

    def new_folder(self, purpose: str) -> str:
        """Create an empty shared scratch directory that exists for the lifetime of the application."""
        return create_scratch_dir(self.spark, purpose)

    def empty_store(self) -> Store:
        """Create a store with no tables."""
        return Store(self.spark, self.new_folder("store"))

    def store_with_rules(self) -> Store:
        """Create a store containing the rules."""
        store = self.empty_store()
        store_rules(store, self.rules)
        return store

    def store_with_ledger(self) -> Store:
        """Create a store containing the rules, the ledger of all staged rows and its derived tables."""
        store = self.store_with_rules()
        build_ledger(store, self.payments, self.settlements, strict=False)
        return store

    def report_folders(self) -> tuple[str, str]:
        """Extract the archived report files and return the new payments and settlements directories."""
        return unpack_archive(self.report_files, self.new_folder("reports"))

    def rule_folders(self) -> tuple[str, str]:
        """Extract the archived rule files and return the new payment rules and settlement rules directories."""
        return unpack_archive(self.rule_files, self.new_folder("rules"))
