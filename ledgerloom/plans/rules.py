"""Load and patch the stored mapping rules. Changes apply to the stored ledger on the next ingest or ``reclassify``."""

import logging

from pyspark.sql import DataFrame

from ledgerloom.model import RULE_COLUMNS, SOURCES
from ledgerloom.operators.patches import (
    get_patch_outcomes,
    patch_rules,
    build_rule_versions,
)
from ledgerloom.plans.tables import RULES
from ledgerloom.sources.rule_files import read_rule_files
from ledgerloom.sources.store import Store

logger = logging.getLogger(__name__)


class PatchError(ValueError):
    """Raised when a patch has a missing or duplicate ``patch_id``, or an invalid ``patch_kind``."""


def store_rules(store: Store, rules: DataFrame) -> DataFrame:
    """Overwrite the stored rules for both reports, discarding earlier patches, and return the stored rules."""
    return store.replace(RULES, rules.selectExpr(*RULE_COLUMNS))


def load_rule_files(
    store: Store, payment_rules_path: str, settlement_rules_path: str
) -> dict[str, int]:
    """Overwrite the stored rules from the two CSV files, and return the rule count per source.

    Raises ``RuleFileError`` and leaves the stored rules unchanged if either file is empty or malformed.
    """
    rules = store_rules(
        store, read_rule_files(store.spark, payment_rules_path, settlement_rules_path)
    )
    counts = rules.selectExpr(
        *(f"count_if(source_type = '{source}') AS {source}" for source in SOURCES)
    ).first()
    logger.info("loaded %d payment rules and %d settlement rules", *counts)
    return counts.asDict()


def patch_stored_rules(store: Store, patches: DataFrame) -> DataFrame:
    """Apply conditional updates and deletes to the stored rules, and return the outcome of each patch.

    Patches are written by hand, so a malformed one raises ``PatchError`` before any is applied.
    """
    has_unique_ids, has_valid_kinds = patches.selectExpr(
        "count(DISTINCT patch_id) = count(*)",
        "count_if(patch_kind IN ('update', 'delete')) = count(*)",
    ).first()
    if not (has_unique_ids and has_valid_kinds):
        raise PatchError(
            "every patch needs a patch_id of its own and a patch_kind of 'update' or 'delete'"
        )
    with store.change() as txn:
        rules = txn.read(RULES)
        txn.replace(RULES, patch_rules(rules, patches))
    return get_patch_outcomes(build_rule_versions(rules, patches))
