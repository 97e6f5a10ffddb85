"""End-to-end tests for one small seller, with hand-calculated results. Expected rows are delimited by ' | '.

Order A's totals match, but its fee is in a different bucket in each source. Order B is 2.00 short on the payment side
because its tax is unrouted. Order C is deferred, released in a later file and never settled. Order D appears only in
the settlements, as two identical rows. A depot charge, whose settlement report is missing, is routed twice: once from
its fee column and once from its total.
"""

import json
from datetime import datetime

import pytest

from ledgerloom import cli
from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.plans import publish, workflows
from ledgerloom.plans.tables import AMBIGUITY_LOG, BUCKET_TOTALS, RESULTS, RULES
from ledgerloom.queries.inputs import Inputs
from ledgerloom.sources.published import DatasetPublisher
from tests import builders as build
from tests.builders import posting, rule, sale

A = "A+K+2024-01-05"
B = "B+K+2024-01-06"
C = "C+K+"
C_LATER = "C+K+2024-01-07"
D = "D+K+2024-01-05"
PAID_ONLY = "unreconciled_payment"
SETTLED_ONLY = "unreconciled_settlement"
ITEM_RULE_DEFAULTS = {"record_ref_template": "txn_ref+sku+date"}


def report_rows(spark):
    def payment_fields(day, **overrides):
        release_fields = {
            "transaction_status": "Released",
            "release_date": f"{day} January 2024 1:00:00 pm GMT+0",
        }
        return {"sku": "K", "settlement_id": "S1", **release_fields, **overrides}

    def settlement_fields(day, **overrides):
        return {
            "sku": "K",
            "settlement_id": "S1",
            "posted_date": f"{day}.1.2024",
            **overrides,
        }

    payments = build.payments(
        spark,
        sale("A", "10", selling_fees="-1", total="9", **payment_fields(5)),
        sale("B", "20.009", sales_tax_collected="2", total="22.5", **payment_fields(6)),
        sale(
            "C",
            "5",
            total="5",
            **payment_fields(0, transaction_status="Deferred", release_date=""),
        ),
        payment_fields(
            5,
            transaction_type="Depot",
            settlement_id="S2",
            selling_fees="-3",
            total="-3",
        ),
        sale(
            "C",
            "5",
            total="5",
            **payment_fields(
                7, source_file="later.csv", received_at=datetime(2024, 3, 2)
            ),
        ),
    )
    settlements = build.settlements(
        spark,
        {"settlement_id": "S1", "total_amount": "38.50"},
        posting("A", "10", **settlement_fields(5)),
        posting("A", "-1", **settlement_fields(5, amount_type="Fee")),
        posting("B", "22", **settlement_fields(6)),
        *[posting("D", "4", **settlement_fields(5))] * 2,
        posting("C", "-0.5", **settlement_fields(5, amount_type="Odd")),
    )
    return {"payment_rows": payments, "settlement_rows": settlements}


def rule_tables(spark):
    fee_rule_fields = {"bucket": "fees", "record_ref_template": "FEE+settlement_id"}
    payment_rules = build.rules(
        spark,
        rule(PAYMENT, "SALE", "product_sales", **ITEM_RULE_DEFAULTS),
        rule(PAYMENT, "", "selling_fees", bucket="fees", **ITEM_RULE_DEFAULTS),
        rule(PAYMENT, "SALE", "sales_tax_collected", bucket="", **ITEM_RULE_DEFAULTS),
        rule(PAYMENT, "SALE", "total", bucket="", **ITEM_RULE_DEFAULTS),
        rule(PAYMENT, "", "total", **fee_rule_fields),
        rule(PAYMENT, "DEPOT", "selling_fees", **fee_rule_fields),
    )
    settlement_rules = build.rules(
        spark,
        rule(SETTLEMENT, "SALE", "PRICE", **ITEM_RULE_DEFAULTS),
        rule(SETTLEMENT, "SALE", "FEE", bucket="charges", **ITEM_RULE_DEFAULTS),
        rule(SETTLEMENT, "sale", "fee", bucket="fees", **ITEM_RULE_DEFAULTS),
        rule(SETTLEMENT, "SALE", "FEE", "LISTING", bucket="fees", **ITEM_RULE_DEFAULTS),
    )
    patches = {"source_line": 4, "new_positive": "goods"}, {
        "source_line": 6,
        "patch_kind": "delete",
    }
    lines = (
        {"section_name": "All", "net_buckets": [bucket]}
        for bucket in ("goods", "fees", "unused")
    )
    return {
        "payment_rules": payment_rules.selectExpr(
            "*", "exact_value AS amount_field", "wildcard_value AS description"
        ),
        "settlement_rules": settlement_rules.selectExpr(
            "*", "exact_value amount_type", "wildcard_value amount_description"
        ),
        "rule_patches": build.patches(spark, *patches),
        "statement_layout": build.layout(
            spark, {"section_name": "All", "is_subtotal": True}, *lines
        ),
    }


def raw_files(spark):
    schema = "source_type string, source_file string, file_text string"
    report_files = [
        (PAYMENT, "p.csv", "date/time,Colour\nx, \ny,\n"),
        (SETTLEMENT, "s.txt", "amount\tsku\n1\n"),
    ]
    new_rule_files = [
        (PAYMENT, "p.csv", "header\nSALE,any,product_sales,txn_ref,goods,goods\n"),
        (
            SETTLEMENT,
            "s.csv",
            "header\nSALE,PRICE,any,txn_ref+sku+date,income,income\n",
        ),
    ]
    return {
        "report_files": build.create_df(spark, schema, report_files),
        "rule_files": build.create_df(spark, schema, new_rule_files),
    }


def format_rows(df):
    return sorted(
        " | ".join(map(str, row)).strip() for row in df.drop("raw_row").collect()
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, df in (
        report_rows(spark) | rule_tables(spark) | raw_files(spark)
    ).items():
        df.coalesce(1).write.parquet(str(input_dir / f"{name}.parquet"))
    return Inputs(spark, str(input_dir))


def test_audit_dump_and_reports_before_and_after_patch_contain_expected_rows(
    inputs, tmp_path
):
    store = inputs.store_with_ledger()
    dump = publish.export_audit_dump(store, str(tmp_path / "dump"), sample_rate=0)
    assert format_rows(dump.read(RULES)) == format_rows(inputs.rules)
    assert format_rows(dump.read(AMBIGUITY_LOG)) == [
        "settlement | config_lines=[3 4] | 2,3 | 2 | 1"
    ]
    assert "payment | fees | 0.00 | -7.00 | 3" in format_rows(dump.read(BUCKET_TOTALS))
    assert format_rows(dump.read(RESULTS).select("record_ref")) == [
        A,
        B,
        C,
        C_LATER,
        D,
        "FEE+S2",
    ]
    assert format_rows(dump.read(publish.LEDGER_SAMPLE).select("amount")) == [
        "-0.50",
        "2.00",
        "20.00",
        "22.00",
        "22.50",
    ]

    reports = workflows.patch_and_reclassify(
        store, inputs.patches, inputs.layout, f"{tmp_path}/1", f"{tmp_path}/2"
    )
    assert [
        str(report.read(publish.STATEMENT).first().payments) for report in reports
    ] == ["33.00", "38.00"]
    order_b_rows = (
        report.read(publish.LISTING).filter("order_id = 'B'").first()
        for report in reports
    )
    assert [str(row.difference) for row in order_b_rows] == ["-2.00", "0.00"]


def test_cli_traces_key_and_compares_stores(inputs, tmp_path):
    (tmp_path / "layout.jsonl").write_text(
        json.dumps({"line_no": 7, "net_buckets": ["goods", "goods"]})
    )
    store_root = inputs.store_with_ledger().root
    publisher = DatasetPublisher(inputs.spark, str(tmp_path))
    path_args = [
        f"--store={store_root}",
        f"--layout={tmp_path}/layout.jsonl",
        f"--output={tmp_path}",
    ]

    assert cli.main(["trace", *path_args, "--key", B, "--line", "7"], inputs.spark) == 0
    assert format_rows(publisher.read("line_trace")) == [
        f"7 | {B} | payment | pay.csv | 3 | reconciled | 1 | 40.00",
        f"7 | {B} | settlement | stl.txt | 5 | reconciled | 1 | 44.00",
    ]
    components = publisher.read("key_components").orderBy("source_type").collect()
    assert (len(components), components[-1].raw_row) == (
        4,
        "S1\t\tSale\tB\t\t\tPrice\t\t22\t6.1.2024\t\tK",
    )

    assert (
        cli.main(["compare", f"--earlier-store={store_root}", *path_args], inputs.spark)
        == 0
    )
    assert (
        format_rows(publisher.read("money_movements"))
        == format_rows(publisher.read("result_diff"))
        == []
    )
    assert format_rows(publisher.read("statement_diff")) == [
        "7 | None | 80.00 | 80.00 | 0.00 | 80.00 | 80.00 | 0.00 | False"
    ]
