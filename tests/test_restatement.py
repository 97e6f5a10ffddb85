"""Tests for allocating pooled payment columns to their settlement lines' buckets, with hand-calculated results."""

import json

import pytest

from ledgerloom import cli
from ledgerloom.operators.restatement import restate_pooled_columns
from ledgerloom.plans.tables import LEDGER
from ledgerloom.sources.published import DatasetPublisher
from tests import builders as build
from tests.builders import paid, sorted_rows, settled

TAX = {"amount_field": "sales_tax_collected"}
IMPORTS = {"amount_field": "low_value_goods"}


@pytest.fixture
def ledger(spark):
    return build.ledger(
        spark,
        paid("tied", 6, "tax", **TAX),
        paid("tied", 4, "tax", **TAX),
        settled("tied", 9, "tax", wildcard_key="GOODSLEVY"),
        settled("tied", 3, "shipping", wildcard_key="DELIVERYLEVY"),
        settled("tied", -2, "shipping", wildcard_key="LEVYRELIEF"),
        settled("tied", 50, None, wildcard_key="GOODSLEVY"),
        paid("tied", 1, "tax", **IMPORTS),
        paid(
            "tied", 100, "goods", amount_field="product_sales", wildcard_key="GOODSLEVY"
        ),
        settled("tied", 100, "wares", wildcard_key="ITEM_PRICE"),
        paid("off", "5.01", "tax", **TAX),
        settled("off", 5, "shipping", wildcard_key="DELIVERYLEVY"),
        settled("OFF", 7, "tax", wildcard_key="GOODSLEVY"),
    )


def test_restates_only_pools_with_matching_totals_and_preserves_signs(spark, ledger):
    lines = (
        {"net_buckets": ["tax"]},
        {"positive_buckets": ["shipping"]},
        {"negative_buckets": ["shipping"]},
    )
    restatement = restate_pooled_columns(
        ledger, build.layout(spark, *lines, {"net_buckets": ["goods"]})
    )
    assert sorted_rows(restatement.restated_pools) == [
        ("off", "sales_tax_collected", "shipping", "differs", "0.00", "5.00", "0.00"),
        ("off", "sales_tax_collected", "tax", "differs", "5.01", "0.00", "5.01"),
        ("tied", "low_value_goods", "tax", "no_lines", "1.00", "0.00", "1.00"),
        ("tied", "sales_tax_collected", "shipping", "tied", "0.00", "1.00", "1.00"),
        ("tied", "sales_tax_collected", "tax", "tied", "10.00", "9.00", "9.00"),
    ]
    before, after = (
        sorted_rows(statement, "line_no", "payments", "settlements")
        for statement in restatement[1:]
    )
    assert before == [
        (1, "16.01", "16.00"),
        (2, "0.00", "8.00"),
        (3, "0.00", "-2.00"),
        (4, "100.00", "0.00"),
    ]
    assert after == [
        (1, "15.01", "16.00"),
        (2, "3.00", "8.00"),
        (3, "-2.00", "-2.00"),
        (4, "100.00", "0.00"),
    ]


def test_cli_restate_accepts_custom_pools_without_modifying_store(
    spark, store, ledger, tmp_path
):
    store.replace(LEDGER, ledger)
    (tmp_path / "layout.jsonl").write_text(
        json.dumps({"line_no": 1, "net_buckets": ["wares"]})
    )
    path_args = [
        f"--store={store.root}",
        f"--layout={tmp_path}/layout.jsonl",
        f"--output={tmp_path}",
    ]
    assert (
        cli.main(
            ["restate", *path_args, "--pool", "product_sales=Item price,other"], spark
        )
        == 0
    )
    publisher = DatasetPublisher(spark, str(tmp_path))
    differences = [
        sorted_rows(publisher.read(f"statement_{stage}"), "difference")
        for stage in ("before", "after")
    ]
    assert (differences, store.snapshot().version) == ([[("-100.00",)], [("0.00",)]], 1)


@pytest.mark.parametrize("pools", [{}, {"total": []}, {"colour": ["RED"]}])
def test_pools_require_amount_columns_and_settlement_line_types(spark, ledger, pools):
    with pytest.raises(ValueError, match="money columns"):
        restate_pooled_columns(ledger, build.layout(spark), pools)
