"""Test data builders. Each DataFrame builder takes one dict per row and fills in defaults for missing columns."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.model import PAYMENT, RULE_TEXT_COLUMNS, SETTLEMENT
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat
from ledgerloom.sources.tables import LAYOUT_SCHEMA, PATCH_SCHEMA

DEFAULT_RECEIVED_AT = datetime(2024, 1, 10)

_RULE_SCHEMA = f"source_type string, rule_id bigint, source_line bigint, {' string, '.join(RULE_TEXT_COLUMNS)} string"
_LEDGER_SCHEMA = """
    source_type string, source_file string, source_line bigint, component_ordinal int, transaction_type string,
    description string, amount_type string, amount_description string, amount_field string, amount decimal(18,2),
    order_id string, sku string, settlement_id string, shipment_id string, merchant_order_id string, txn_date date,
    type_key string, exact_key string, wildcard_key string, transaction_status string, record_ref string,
    matched_rule_id bigint, match_score int, match_ambiguous boolean, summary_field string
"""


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts (missing columns are null) or from tuples with a value for every column."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def payments(spark: SparkSession, *rows: dict) -> DataFrame:
    return _create_staged_df(spark, PAYMENTS, "pay.csv", rows)


def settlements(spark: SparkSession, *rows: dict) -> DataFrame:
    return _create_staged_df(spark, SETTLEMENTS, "stl.txt", rows)


def rule(
    source_type: str,
    kind: str,
    exact: str,
    wildcard: str = "any",
    bucket: str = "goods",
    **more: object,
) -> dict:
    """Build a rule that keys by order and routes amounts of either sign to one bucket, with overrides in ``more``."""
    values = (kind, exact, wildcard, "txn_ref", bucket, bucket)
    return {
        "source_type": source_type,
        **dict(zip(RULE_TEXT_COLUMNS, values, strict=True)),
        **more,
    }


def rules(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a rules DataFrame with ``rule_id`` starting at 1 and ``source_line`` at 2."""
    return create_df(
        spark,
        _RULE_SCHEMA,
        ({"rule_id": i, "source_line": i + 1, **row} for i, row in enumerate(rows, 1)),
    )


def patches(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {"source_type": PAYMENT, "patch_kind": "update"}
    return create_df(
        spark,
        PATCH_SCHEMA,
        ({"patch_id": i, **defaults, **row} for i, row in enumerate(rows, 1)),
    )


def layout(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "is_subtotal": False,
        "net_buckets": [],
        "positive_buckets": [],
        "negative_buckets": [],
    }
    lines = (
        {"line_no": i, "line_label": f"Line {i}", **defaults, **row}
        for i, row in enumerate(rows, 1)
    )
    return create_df(spark, LAYOUT_SCHEMA, lines)


def paid(
    record_ref: str | None, amount: object, bucket: str | None = "goods", **more: object
) -> dict:
    """Build a ledger row for a payment."""
    match_fields = {
        "record_ref": record_ref,
        "matched_rule_id": None if record_ref is None else 1,
        "summary_field": bucket,
    }
    return {
        "source_type": PAYMENT,
        "amount": Decimal(str(amount)),
        **match_fields,
        **more,
    }


def settled(
    record_ref: str | None, amount: object, bucket: str | None = "goods", **more: object
) -> dict:
    """Build a ledger row for a settlement."""
    return {**paid(record_ref, amount, bucket, **more), "source_type": SETTLEMENT}


def ledger(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a ledger DataFrame with ``source_line`` numbered in input order."""
    defaults = {
        "source_file": "file",
        "component_ordinal": 0,
        "type_key": "",
        "exact_key": "",
        "wildcard_key": "",
    }
    return create_df(
        spark,
        _LEDGER_SCHEMA,
        ({"source_line": i, **defaults, **row} for i, row in enumerate(rows, 1)),
    )


def sale(order_id: str, amount: str, **more: object) -> dict:
    """Build a staged payment row that matches ``simple_rules``."""
    return {
        "transaction_type": "Sale",
        "order_id": order_id,
        "product_sales": amount,
        **more,
    }


def posting(order_id: str, amount: str, **more: object) -> dict:
    """Build a staged settlement row that matches ``simple_rules``."""
    return {
        "transaction_type": "Sale",
        "order_id": order_id,
        "amount_type": "Price",
        "amount": amount,
        **more,
    }


def simple_rules(spark: SparkSession) -> DataFrame:
    """Create rules that key ``sale`` and ``posting`` rows by order ID. The two payment rules tie."""
    return rules(
        spark,
        rule(PAYMENT, "SALE", "product_sales"),
        rule(SETTLEMENT, "SALE", "PRICE"),
        rule(PAYMENT, "sale", "product sales", bucket="never_used"),
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write the files to ``folder`` without newline translation and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows in ascending order with nulls first, converting decimals to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def _create_staged_df(
    spark: SparkSession, report: ReportFormat, file_name: str, rows: Iterable[dict]
) -> DataFrame:
    defaults = {"source_file": file_name, "received_at": DEFAULT_RECEIVED_AT}
    return create_df(
        spark,
        report.staged_schema,
        ({"source_line": i, **defaults, **row} for i, row in enumerate(rows, 2)),
    )
