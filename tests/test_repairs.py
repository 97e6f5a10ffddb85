"""Tests for reprocessing rejected rows after their amounts are corrected. The invalid amounts are synthetic."""

import json

import pytest
from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.plans.ingest import ingest_report_files
from ledgerloom.plans.repairs import (
    CORRECTION_SCHEMA,
    CorrectionError,
    reprocess_repaired_rows,
)
from ledgerloom.plans.rules import store_rules
from ledgerloom.plans.tables import AMBIGUITY_LOG, BUCKET_TOTALS, FILES, LEDGER, RESULTS
from tests import builders as build
from tests.builders import row_multiset


def corrections(spark, *cells):
    source_by_field = {"amount": (SETTLEMENT, "stl.txt")}
    rows = (
        (*source_by_field.get(field, (PAYMENT, "pay.csv")), line, field, amount)
        for line, field, amount in cells
    )
    return build.create_df(spark, CORRECTION_SCHEMA, rows)


def snapshot_without_payload(store):
    table_names = (LEDGER, FILES, BUCKET_TOTALS, AMBIGUITY_LOG, RESULTS)
    return {
        name: row_multiset(store.read(name).drop("raw_payload").toArrow())
        for name in table_names
    }


@pytest.mark.parametrize(
    "amounts", [["1", "2"], ["1", None], [" "], ["$1"], ["1" * 17]]
)
def test_rejects_invalid_or_conflicting_corrections(spark, store, amounts):
    with pytest.raises(CorrectionError, match="pay.csv line 2: total"):
        reprocess_repaired_rows(
            store, corrections(spark, *((2, "total", amount) for amount in amounts))
        )
