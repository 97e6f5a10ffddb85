"""Test the output, atomicity and idempotency of the jobs that maintain a table store."""

import csv
import json

import pytest
from pyspark import TaskContext

from ledgerloom import cli
from ledgerloom.audits.repeats import find_superseded_files
from ledgerloom.model import (
    PAYMENT,
    PAYMENT_ONLY,
    RECONCILED,
    SETTLEMENT,
    SETTLEMENT_ONLY,
)
from ledgerloom.operators.cleaning import BadAmountError
from ledgerloom.plans import ingest
from ledgerloom.plans.publish import LISTING, STATEMENT, export_report
from ledgerloom.plans.rules import (
    PatchError,
    load_rule_files,
    patch_stored_rules,
    store_rules,
)
from ledgerloom.plans.tables import (
    AMBIGUITY_LOG,
    BAD_AMOUNTS,
    BUCKET_TOTALS,
    LEDGER,
    RESULTS,
    RULES,
)
from ledgerloom.sources.published import ARCHIVE_DIR, DatasetPublisher
from ledgerloom.sources.rule_files import RuleFileError
from ledgerloom.sources.store import Store
from tests import builders as build
from tests.builders import row_multiset, posting, sorted_rows, sale, write_files

PAYMENT_RULES = (
    "type,description,field,key,in,out\nSALE,any,product_sales,txn_ref,goods,goods\n"
)
SETTLEMENT_RULES = "type,kind,detail,key,in,out\nSALE,PRICE,any,txn_ref,goods,goods\n,FEES,any,txn_ref\n"


def snapshot_tables(store):
    names = (LEDGER, BAD_AMOUNTS, BUCKET_TOTALS, AMBIGUITY_LOG, RESULTS)
    return {name: row_multiset(store.read(name).toArrow()) for name in names}


def build_store(spark, root, payments, settlements):
    store = Store(spark, str(root))
    store_rules(store, build.simple_rules(spark))
    ingest.build_ledger(store, payments, settlements, strict=False)
    return store


def read_published_rows(report_dir, name):
    rows = []
    for path in sorted((report_dir / name).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_loading_rules_discards_patches_unless_file_is_invalid(spark, store, tmp_path):
    folder = write_files(
        tmp_path / "rules",
        {"p.csv": PAYMENT_RULES, "s.csv": SETTLEMENT_RULES, "empty.csv": ""},
    )
    assert load_rule_files(store, f"{folder}/p.csv", f"{folder}/s.csv") == {
        PAYMENT: 1,
        SETTLEMENT: 2,
    }
    original_rules = sorted_rows(store.read(RULES))

    patch_stored_rules(
        store, build.patches(spark, {"source_line": 2, "patch_kind": "delete"})
    )
    with pytest.raises(RuleFileError):
        load_rule_files(store, f"{folder}/p.csv", f"{folder}/empty.csv")
    assert sorted_rows(store.read(RULES)) == original_rules[1:]

    load_rule_files(store, f"{folder}/p.csv", f"{folder}/s.csv")
    assert sorted_rows(store.read(RULES)) == original_rules


@pytest.mark.parametrize(
    "flaw", [{"patch_id": None}, {"patch_id": 1}, {"patch_kind": "Delete"}]
)
def test_malformed_patch_rejects_entire_batch(spark, store, flaw):
    before = sorted_rows(store_rules(store, build.simple_rules(spark)))
    with pytest.raises(PatchError):
        patch_stored_rules(
            store, build.patches(spark, {"source_line": 2, "new_template": "sku"}, flaw)
        )
    assert sorted_rows(store.read(RULES)) == before


def test_build_ledger_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    payments = build.payments(spark, sale("A", "10"), sale("B", "$5"))
    settlements = build.settlements(spark, posting("A", "9"))
    store = build_store(spark, tmp_path, payments, settlements)
    initial_tables = snapshot_tables(store)
    assert sorted_rows(store.read(BAD_AMOUNTS), "source_line", "field_name") == [
        (3, "product_sales")
    ]

    with pytest.raises(BadAmountError, match="pay.csv line 3"):
        ingest.build_ledger(store, payments, build.settlements(spark))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(ingest, "bucket_totals", lambda ledger: 1 // 0)
        ingest.build_ledger(store, build.payments(spark), settlements)
    assert snapshot_tables(store) == initial_tables

    ingest.build_ledger(store, payments.repartition(3), settlements, strict=False)
    assert snapshot_tables(store) == initial_tables
    assert sorted_rows(store.read(RULES)) == sorted_rows(build.simple_rules(spark))


def test_task_retries_do_not_change_output(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("stands for a lost executor")

    payments = build.payments(
        spark,
        *(sale(f"order {n % 7}", "$1" if n % 10 == 0 else "1") for n in range(100)),
    )
    settlements = build.settlements(spark, posting("order 1", "9"))
    flaky_payments = payments.mapInArrow(fail_on_first_attempt, payments.schema)
    retried_store = build_store(
        spark, tmp_path / "retried", flaky_payments, settlements
    )
    assert snapshot_tables(retried_store) == snapshot_tables(
        build_store(spark, tmp_path / "smooth", payments, settlements)
    )


def test_export_report_writes_ordered_csv_and_archives_previous_report(
    spark, tmp_path, setting
):
    payments = build.payments(
        spark, sale("z", "1"), sale('b,"\n', "2"), sale("", "3"), sale("é", "4")
    )
    store = build_store(
        spark,
        tmp_path / "store",
        payments,
        build.settlements(spark, posting("z", "1"), posting("a", "5")),
    )
    layout = build.layout(
        spark, {"line_no": 9, "net_buckets": ["goods"]}, {"line_no": 3}
    )
    report_dir = tmp_path / "report"
    previous_store = build_store(
        spark,
        tmp_path / "earlier",
        build.payments(spark, sale("old", "7")),
        build.settlements(spark),
    )
    export_report(previous_store, layout, str(report_dir))
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")

    export_report(store, layout, str(report_dir))
    (archived_dir,) = (report_dir / ARCHIVE_DIR).iterdir()
    assert [
        row["record_ref"] for row in read_published_rows(archived_dir, LISTING)
    ] == ["old"]
    assert spark.read.csv(str(report_dir / STATEMENT), header=True).count() == 2
    lines = [
        (row["line_no"], row["difference"])
        for row in read_published_rows(report_dir, STATEMENT)
    ]
    assert lines == [("3", "0.00"), ("9", "4.00")]
    assert [
        (row["listing_position"], row["record_ref"], row["status"])
        for row in read_published_rows(report_dir, LISTING)
    ] == [
        ("1", "z", RECONCILED),
        ("2", "", PAYMENT_ONLY),
        ("3", 'b,"\n', PAYMENT_ONLY),
        ("4", "é", PAYMENT_ONLY),
        ("5", "a", SETTLEMENT_ONLY),
    ]


def test_file_is_superseded_only_by_its_own_resend(spark):
    names = [
        "a.x.csv",
        "a.x_r2.csv",
        "a.x_r2_r2.csv",
        "b.x.csv",
        "b_r2.x.csv",
        "c",
        "c_r2",
        "d.csv",
    ]
    files = [*((PAYMENT, name) for name in names), (SETTLEMENT, "d_r2.csv")]
    superseded_df = find_superseded_files(
        build.create_df(spark, "source_type string, source_file string", files)
    )
    assert sorted_rows(superseded_df, "source_file") == [("a.x.csv",), ("a.x_r2.csv",)]


def test_cli_runs_end_to_end(spark, tmp_path):
    layout_line = {
        "line_no": 1,
        "line_label": "Goods",
        "is_subtotal": False,
        "net_buckets": ["goods"],
    }
    inputs = {
        "payment-rules": PAYMENT_RULES,
        "settlement-rules": SETTLEMENT_RULES,
        "payments": "Export\ndate/time,type,order ID,goods,colour\nx,Sale,A,10,red\nx,Sale,B,$5,blue\n",
        "settlements": "transaction-type\torder-id\tamount-type\tamount\nSale\tA\tPrice\t9.50\n",
        "layout.jsonl": json.dumps(layout_line),
    }
    write_files(tmp_path, inputs)
    path_args = [
        f"--{name.removesuffix('.jsonl')}={tmp_path / name}"
        for name in [*inputs, "store", "output"]
    ]
    command = ["run", *path_args, "--payment-header", "product_sales=goods"]
    store = Store(spark, str(tmp_path / "store"))
    report = DatasetPublisher(spark, str(tmp_path / "output"))

    assert cli.main(command, spark) == 1
    assert LEDGER not in store.snapshot() and STATEMENT not in report

    assert cli.main([*command, "--lenient"], spark) == 0
    assert sorted_rows(report.read(STATEMENT)) == [
        (1, "Goods", None, False, "10.00", "9.50", "0.50")
    ]
    assert (
        json.loads(store.read(LEDGER).filter("source_line = 3").first().raw_payload)[
            "colour"
        ]
        == "red"
    )
    counts = ingest.run_counts(store)
    assert (counts.sources[PAYMENT]["rejected_rows"], counts.statuses[RECONCILED]) == (
        1,
        1,
    )

    assert cli.main(["analyse", "layout_coverage", *path_args[-2:]], spark) == 1
    assert cli.main(["analyse", "amount_tie_out", *path_args[-2:]], spark) == 0
    assert sorted_rows(report.read("amount_tie_out"), "differing_keys", "gap") == [
        (1, "0.50")
    ]
