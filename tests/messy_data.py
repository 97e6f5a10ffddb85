"""Generate a full set of staged tables containing the edge cases their schemas allow.

All data is synthetic, including the corrupted file contents. A third of the rows share one key to simulate skew.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.operators.statement import LINE_COLUMNS
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS, ReportFormat

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

FILE_NAMES = [
    "a.csv",
    "a_r2.csv",
    "a_r2_r2.csv",
    "b.x.txt",
    "b.x_r2.txt",
    "plain",
    "plain_r2",
    "Ä ö+%20.csv",
    "😀.csv",
]
UNSAFE_FILE_NAMES = [
    "_hidden.csv",
    ".dot",
    "a:b.csv",
    "[x]*?{y}.csv",
    "100%.gz",
    "k=v.csv",
    "q#1;'.hexname",
]

_TYPES = [
    "Sale",
    "Sale",
    " sale ",
    "SALE_",
    "Give-back",
    "give  back",
    "Fee",
    "Größe",
    "",
    " ",
    None,
]
_DESCRIPTIONS = [
    "Tax",
    "tax",
    "Base fee",
    "base-fee",
    "any",
    "Lost – found",
    'Say "hi", A\\B\n',
    "${x}",
    "",
    None,
]
_AMOUNT_TYPES = ["Price", "price", "Fees", "", None]
_ORDER_IDS = [
    *(f"O{i}" for i in range(12)),
    "o1",
    "O1 ",
    "O1+K",
    "\N{FULLWIDTH TILDE}",
    "😀",
    "",
    None,
]
_SKUS = ["K", "K", "K+2", '12"', "\r", "\\N", "", None]
_SETTLEMENT_IDS = ["S1", "S1", "S2", "S3", "s1", " ", "", None]
_AMOUNTS = [
    *["0"] * 12,
    *["1.00", "2.50", "-1.00", "-2.50", "10"] * 8,
    *[
        "",
        None,
        "-",
        ".",
        "1,5",
        "+3.999",
        f"{NO_BREAK_SPACE}7. ",
        "-0.001",
        "9999999999999999.99",
        "0" * 30 + "1",
    ],
]
_INVALID_AMOUNTS = ["$5", "4e2", "1 0", "1|2", "10000000000000000", "--1"]
_RELEASE_TIMES = [
    *(f"{day} March 2024 10:00:00 am GMT+0" for day in (1, 1, 2, 3, 5)),
    "31 November 2023 12:00:00 AM GMT-5",
    f"2{NO_BREAK_SPACE}march 2024 6:00:00 am GMT9",
    "1 January 1 12:00:00 am GMT+0",
    "31 December 9999 11:59:60 pm GMT+0",
    *["1 Aug 2024 1:00:00 pm GMT+1", "", " ", None],
]
_POSTED_DATES = [
    "01.03.2024",
    "1.3.2024",
    "02.03.2024",
    " 31.02.2024 ",
    "4.3.2024",
    "1.1.1",
    "2024-03-01",
    "",
    None,
]
_POSTED_TIMES = [
    "01.03.2024 10:00:00 UTC",
    "01.03.2024 21:00:00 UTC",
    "30.02.2024 10:00:00 UTC",
    "1.3.2024",
    "",
    None,
]
_TEMPLATES = [
    *["txn_ref+sku+date"] * 12,
    *[
        "",
        "+",
        "FEE+settlement_id+date",
        "shipment_id+%s+merchant_order_id",
        "description",
        "sku+sku+x+A+B+C+D+date",
    ],
]
_BUCKETS = ["goods", "goods", "fees", "tax", "Goods", "it's `odd` ${x}\\", " ", ""]


def write_messy_tables(folder: Path, rows: int = 300, seed: int = 7) -> str:
    """Write the eight staged tables to the folder as Parquet files and return its path."""
    rng = random.Random(seed)
    payment_rules, settlement_rules = (
        _rules(rng, report) for report in (PAYMENTS, SETTLEMENTS)
    )
    tables = {
        "payment_rows": _generate_staged_table(rng, PAYMENTS, rows),
        "settlement_rows": _generate_staged_table(rng, SETTLEMENTS, 3 * rows),
        "payment_rules": pa.Table.from_pylist(payment_rules),
        "settlement_rules": pa.Table.from_pylist(settlement_rules),
        "rule_patches": pa.Table.from_pylist(_generate_patches(rng)),
        "rule_files": pa.Table.from_pylist(
            [_generate_rule_file(rng, report) for report in (PAYMENTS, SETTLEMENTS)]
        ),
        "report_files": _generate_report_files(rng, rows // 20),
        "statement_layout": _build_layout_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_cells(rng: random.Random, report: ReportFormat) -> dict:
    choices = {
        "settlement_id": _SETTLEMENT_IDS
        + (["unsupplied"] if report is PAYMENTS else ["unannounced"]),
        "transaction_type": _TYPES,
        "order_id": _ORDER_IDS,
        "sku": _SKUS,
        "description": _DESCRIPTIONS,
        "amount_description": _DESCRIPTIONS,
        "amount_type": _AMOUNT_TYPES,
        "date_time": _RELEASE_TIMES,
        "release_date": _RELEASE_TIMES,
        "posted_date": _POSTED_DATES,
        "posted_date_time": _POSTED_TIMES,
        "transaction_status": [
            "Released",
            "Released",
            "Deferred",
            "deferred",
            "",
            None,
        ],
        "total_amount": [""] * 20 + ["12.50", " ", "-", "n/a", None],
        **dict.fromkeys(report.money_columns, _AMOUNTS * 8 + _INVALID_AMOUNTS),
    }
    cells = {
        name: rng.choice(choices.get(name, ["x", "y", "", None]))
        for name in report.columns
    }
    if rng.random() < 1 / 3:
        hot_key = {
            "order_id": "O1",
            "sku": "K",
            "release_date": _RELEASE_TIMES[0],
            "posted_date": _POSTED_DATES[0],
        }
        cells.update({name: value for name, value in hot_key.items() if name in cells})
    return cells


def _generate_staged_table(
    rng: random.Random, report: ReportFormat, num_rows: int
) -> pa.Table:
    records = [_random_cells(rng, report) for _ in range(num_rows * 3 // 4)]
    records += rng.choices(records[:20], k=num_rows - len(records))
    rows = [
        {
            "source_file": rng.choice(FILE_NAMES),
            "source_line": line,
            "received_at": datetime(2024, 3, 1)
            + timedelta(days=15 * rng.randint(-5, 5)),
            **cells,
        }
        for line, cells in enumerate(records, 1)
    ]
    lineage_fields = {
        "source_file": pa.string(),
        "source_line": pa.int64(),
        "received_at": pa.timestamp("us"),
    }
    return pa.Table.from_pylist(
        rows,
        pa.schema({**lineage_fields, **dict.fromkeys(report.columns, pa.string())}),
    )


def _rules(rng: random.Random, report: ReportFormat) -> list[dict]:
    def pick(values: list) -> str:
        return rng.choice(values) or ""

    def generate_match_fields() -> dict:
        wildcard = pick(_DESCRIPTIONS + [" ANY"] * 10)
        if report is PAYMENTS:
            return {
                "description": wildcard,
                "amount_field": pick(
                    ["product_sales", "Other", "total", "fba fees", "?"]
                ),
            }
        return {"amount_type": pick(_AMOUNT_TYPES), "amount_description": wildcard}

    line_numbers = rng.sample(range(2, 62), 60)
    return [
        {
            "rule_id": rule_id,
            "source_line": line,
            "transaction_type": pick(_TYPES),
            **generate_match_fields(),
            "record_ref_template": pick(_TEMPLATES),
            "summary_field_positive": pick(_BUCKETS),
            "summary_field_negative": pick(_BUCKETS),
        }
        for rule_id, line in enumerate(line_numbers, 1)
    ]


def _generate_patches(rng: random.Random) -> list[dict]:
    def pick_or_none(values: list, probability: float) -> str | None:
        return rng.choice(values) if rng.random() < probability else None

    return [
        {
            "patch_id": patch_id,
            "source_type": rng.choice([PAYMENT, SETTLEMENT]),
            "source_line": rng.randint(0, 16),
            "patch_kind": rng.choice(["update", "update", "update", "delete"]),
            "expect_type": pick_or_none(_TYPES, 0.2),
            "expect_exact": pick_or_none(["total", "Price"], 0.2),
            "expect_wildcard": pick_or_none([" ANY"], 0.2),
            "expect_positive": pick_or_none(_BUCKETS, 0.2),
            "new_wildcard": pick_or_none(_DESCRIPTIONS, 0.4),
            "new_template": pick_or_none(_TEMPLATES, 0.4),
            "new_positive": pick_or_none(_BUCKETS, 0.5),
            "new_negative": pick_or_none(_BUCKETS, 0.5),
        }
        for patch_id in rng.sample(range(-10, 90), 50)
    ]


def _format_record(cells: list, separator: str) -> str:
    texts = (cell or "" for cell in cells)
    quoted = (
        (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(f'"\r\n{separator}')
            else text
        )
        for text in texts
    )
    return separator.join(quoted)


def _generate_rule_file(rng: random.Random, report: ReportFormat) -> dict:
    records = [
        [*rule.values(), "surplus"][2 : rng.randint(6, 9)]
        for rule in _rules(rng, report)
    ]
    text = "header\r\n\r\n" + "\r\n".join(
        _format_record(cells, ",") for cells in records
    )
    return {
        "source_type": report.source_type,
        "source_file": "_rules.csv",
        "file_text": text,
    }


def _generate_report_files(rng: random.Random, rows_per_file: int) -> pa.Table:
    files = []
    for index, name in enumerate(FILE_NAMES + UNSAFE_FILE_NAMES):
        report = (PAYMENTS, SETTLEMENTS)[index % 2]
        first, *others = report.columns
        columns = [
            first,
            *rng.sample(others, len(others) - index % 3),
            *others[: index % 4],
        ]
        lines = ["preamble"] * (report is PAYMENTS) + [
            _format_record([report.headers[c] for c in columns], report.separator)
        ]
        for _ in range(rows_per_file):
            cells = _random_cells(rng, report)
            record = _format_record(
                [cells[column] for column in columns], report.separator
            )
            lines.append(
                rng.choice(
                    [record] * 8
                    + ["", record[:40], record + report.separator + '5" nail']
                )
            )
        full_text = rng.choice(["", BYTE_ORDER_MARK]) + rng.choice(["\n", "\r\n"]).join(
            lines
        )
        text = {
            2: "",
            3: "",
            4: "no header here\n",
            5: "\n\n",
            6: lines[1 % len(lines)],
        }.get(index, full_text)
        files.append((name, report.source_type, datetime(2024, 3, 1), text))
    return pa.table(
        list(zip(*files, strict=True)),
        names=["source_file", "source_type", "received_at", "file_text"],
    )


def _build_layout_table() -> pa.Table:
    lines = [
        (1, "In", "In", True, ["ignored"], [], []),
        (2, "Goods, twice", "In", False, ["goods", "goods"], ["goods", None], []),
        (4, "Tax in", "In", False, [], ["tax"], []),
        (5, "", "In", False, [], [], []),
        (6, "In again", "In", True, [], [], []),
        (7, 'Fees "out"', "", False, ["fees", "unfed"], [], ["tax", " "]),
        (8, "Unnamed section", "", True, [], [], []),
        (9, "Loose line", None, False, ["Goods"], [], []),
        (10, "Loose subtotal", None, True, [], [], []),
        (11, "Never fed", "Out", False, ["unfed"], [], []),
    ]
    column_names = [
        *LINE_COLUMNS,
        "net_buckets",
        "positive_buckets",
        "negative_buckets",
    ]
    return pa.table(list(zip(*lines, strict=True)), names=column_names)
