"""Tests for reading raw report and rule files. The malformed file contents are synthetic."""

import bz2
import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.audits.files import validate_report_files
from ledgerloom.model import PAYMENT, SETTLEMENT
from ledgerloom.plans.ingest import ingest_report_files
from ledgerloom.plans.rules import store_rules
from ledgerloom.scale import checkpoints
from ledgerloom.sources.files import decode_binary_files, list_files, unpack_archive
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS
from ledgerloom.sources.reports import WHOLE_FILE_LIMIT_SETTING, scan_reports
from ledgerloom.sources.rule_files import RuleFileError, read_rule_file
from tests import builders as build
from tests.builders import row_multiset, sorted_rows, write_files
from tests.messy_data import UNSAFE_FILE_NAMES, BYTE_ORDER_MARK, FILE_NAMES


def reference_parse_csv(text):
    """Parse CSV text into records, one character at a time."""
    text = text.removeprefix(BYTE_ORDER_MARK).replace("\r\n", "\n")
    records = []
    fields = []
    field = None
    in_quotes = False
    pos = 0
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        pos += 1
        if in_quotes and char == '"' and next_char in ("", ",", "\n"):
            in_quotes = False
        elif in_quotes:
            field += char
            pos += char == next_char == '"'
        elif char == '"' and field is None:
            in_quotes, field = True, ""
        elif char == ",":
            fields, field = [*fields, field or ""], None
        elif char != "\n":
            field = (field or "") + char
        elif fields or field is not None:
            records.append([*fields, field or ""])
            fields, field = [], None
    return (
        [*records, [*fields, field or ""]] if fields or field is not None else records
    )


def random_text(rng, num_tokens):
    return "".join(
        rng.choices(
            ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r"],
            k=num_tokens,
        )
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    description = 'a "b",\n' * 200_000
    input_dir = write_files(
        tmp_path,
        {
            "p.csv": 'date/time,description\nx,"'
            + description.replace('"', '""')
            + '"\n'
        },
    )
    assert scan_reports(spark, input_dir, PAYMENTS).first().description == description


@pytest.mark.parametrize("whole_file_limit", [10_000, 0])
def test_payment_columns_are_resolved_per_file_after_preamble(
    spark, tmp_path, setting, whole_file_limit
):
    setting(WHOLE_FILE_LIMIT_SETTING, whole_file_limit)
    setting("spark.sql.sources.binaryFile.maxLength", whole_file_limit)
    files = {
        "a.csv": f'{BYTE_ORDER_MARK}"About\r\n\r\ndate/time"\r\nBy,date/time\r\n\r\n"date/time",total,sku\r\n'
        'x,1," K,\r\n""1"" "\r\nshort,2\r\ny,,5" nail,surplus\r\ndate/time,total,sku',
        "b.csv": "date/time,sku,Total,new,sku\nz,first,3,?,last\n",
        "headless.csv": "total,date/time\n1,x\n",
        "empty.csv": "",
    }
    payments = scan_reports(spark, write_files(tmp_path, files), PAYMENTS)
    assert sorted_rows(
        payments, "source_file", "source_line", "total", "sku", "other", "payload"
    ) == [
        (
            "a.csv",
            4,
            "1",
            ' K,\n"1" ',
            None,
            {"date/time": "x", "total": "1", "sku": ' K,\n"1" '},
        ),
        (
            "a.csv",
            6,
            "",
            '5" nail',
            None,
            {"date/time": "y", "total": "", "sku": '5" nail'},
        ),
        (
            "a.csv",
            7,
            "total",
            "sku",
            None,
            {"date/time": "date/time", "total": "total", "sku": "sku"},
        ),
        (
            "b.csv",
            2,
            None,
            "last",
            None,
            {"date/time": "z", "sku": "last", "Total": "3", "new": "?"},
        ),
    ]


def test_large_file_ingest_stores_one_compressed_copy(
    spark, store, tmp_path, setting, monkeypatch
):
    def build_csv_row(i):
        description = (
            f'"Mug ""{i}"",\r\nblue"'
            if i % 97 == 0
            else f"A plain title for the item number {i}"
        )
        return f"x,Sale,order {i},{description},{i}.50\r\n"

    def get_shared_file_sizes():
        return {
            path: path.stat().st_size
            for directory in shared_dirs
            for path in directory.rglob("*")
            if path.is_file()
        }

    text = "A preamble\ndate/time,type,order ID,description,product sales\n" + "".join(
        map(build_csv_row, range(40_000))
    )
    payments_dir = write_files(tmp_path / "p", {"p.csv": text})
    settlements_dir = write_files(tmp_path / "s", {})
    whole_file_rows = row_multiset(
        scan_reports(spark, payments_dir, PAYMENTS).drop("payload").toArrow()
    )
    store_rules(store, build.simple_rules(spark))
    setting(WHOLE_FILE_LIMIT_SETTING, 100_000)
    setting("spark.sql.files.maxPartitionBytes", 300_000)

    checkpoints.shared_folder(spark)
    # Other applications may use the same shared directory, so only inspect this session's subdirectory.
    shared_dirs = tmp_path / "shared", Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    )
    monkeypatch.setattr(
        checkpoints, "shared_folder", lambda session: str(shared_dirs[0])
    )
    sizes_before = get_shared_file_sizes()
    counts = ingest_report_files(store, payments_dir, settlements_dir)
    new_file_sizes = {
        path: size
        for path, size in get_shared_file_sizes().items()
        if path not in sizes_before
    }
    assert sum(
        pq.read_metadata(path).num_rows
        for path in new_file_sizes
        if path.suffix == ".parquet"
    ) == text.count("\n")
    assert sum(new_file_sizes.values()) < len(text) / 3
    assert counts.sources[PAYMENT]["component_count"] == 40_000
    assert (
        row_multiset(
            scan_reports(spark, payments_dir, PAYMENTS).drop("payload").toArrow()
        )
        == whole_file_rows
    )


@pytest.mark.parametrize("whole_file_limit", [10_000, 0])
def test_keeps_settlement_rows_with_missing_fields(
    spark, tmp_path, setting, whole_file_limit
):
    setting(WHOLE_FILE_LIMIT_SETTING, whole_file_limit)
    input_dir = write_files(
        tmp_path, {"s.txt": "sku\tamount\tsku\nA\t1\tB\nA\t\n\t\t\n"}
    )
    assert sorted_rows(
        scan_reports(spark, input_dir, SETTLEMENTS),
        "source_line",
        "amount",
        "sku",
        "payload",
    ) == [
        (2, "1", "B", {"sku": "B", "amount": "1"}),
        (3, "", None, {"sku": "A", "amount": ""}),
        (4, "", "", {"sku": "", "amount": ""}),
    ]


def test_reads_compressed_and_uncompressed_files_from_same_directory(spark, tmp_path):
    text = 'sku\tamount\n"two\nlines"\t1\n'
    write_files(tmp_path, {"a.txt": text})
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "c.txt.bz2").write_bytes(bz2.compress(text.encode()))
    assert sorted_rows(
        scan_reports(spark, str(tmp_path), SETTLEMENTS),
        "source_file",
        "source_line",
        "sku",
    ) == [(name, 2, "two\nlines") for name in ("a.txt", "b.txt.gz", "c.txt.bz2")]


def test_report_format_supports_custom_headers(spark, tmp_path):
    input_dir = write_files(tmp_path, {"p.csv": "note\nwhen,depot fees\nx,-1\n"})
    report_format = PAYMENTS.with_headers(date_time="when", fba_fees="depot fees")
    assert sorted_rows(
        scan_reports(spark, input_dir, report_format), "date_time", "fba_fees"
    ) == [("x", "-1")]
    with pytest.raises(ValueError, match="colour"):
        PAYMENTS.with_headers(colour="hue")


def test_validation_reports_status_for_every_file(spark, tmp_path):
    payment_files = {
        "bad.csv": "date/time,total,other\nx,1,2\nshort,?\nx,$1,(2)\nx,n/a,0\n",
        "empty.csv": "",
        "headless.csv": "just a note\n",
        "only_header.csv": "date/time,total\n",
    }
    input_dirs = write_files(tmp_path / "p", payment_files), write_files(
        tmp_path / "s", {"ok.txt": "sku\tamount\nK\nK\t1\n"}
    )
    assert sorted_rows(validate_report_files(spark, *input_dirs)) == [
        ("bad.csv", PAYMENT, "bad_amount", 3, 1, 3, 4, "other"),
        ("empty.csv", PAYMENT, "no_header", 0, 0, 0, None, None),
        ("headless.csv", PAYMENT, "no_header", 0, 0, 0, None, None),
        ("ok.txt", SETTLEMENT, "ok", 2, 1, 0, None, None),
        ("only_header.csv", PAYMENT, "ok", 0, 0, 0, None, None),
    ]


def test_unpack_archive_round_trips_arbitrary_file_names(spark, tmp_path):
    files = sorted(
        (name, f"{BYTE_ORDER_MARK}{name}\r\n")
        for name in FILE_NAMES + UNSAFE_FILE_NAMES
    )
    archive = build.create_df(spark, "source_file string, file_text string", files)
    target_dir = str(tmp_path / "with space")
    payments_dir, settlements_dir = unpack_archive(
        archive.selectExpr("*", "'payment' AS source_type"), target_dir
    )

    assert (
        sorted_rows(
            decode_binary_files(spark.read.format("binaryFile").load(payments_dir)),
            "source_file",
            "file_text",
        )
        == files
    )
    assert sorted_rows(list_files(spark, payments_dir)) == [
        (name,) for name, _ in files
    ]
    assert list_files(spark, settlements_dir).isEmpty()
    with pytest.raises(FileExistsError):
        unpack_archive(archive, target_dir)


def test_rule_fields_are_mapped_by_position_and_kept_verbatim(spark, tmp_path):
    rules_dir = Path(
        write_files(
            tmp_path,
            {"r.csv": 'any "header"\r\n\r\n A ,"b,""c""",d,t,p,n,surplus\r\nshort\r\n'},
        )
    )
    assert sorted_rows(read_rule_file(spark, str(rules_dir / "r.csv"), PAYMENT)) == [
        (PAYMENT, 1, 2, " A ", "d", 'b,"c"', "t", "p", "n"),
        (PAYMENT, 2, 3, "short", "", "", "", "", ""),
    ]
    settlement_rules = read_rule_file(spark, str(rules_dir / "r.csv"), SETTLEMENT)
    assert sorted_rows(
        settlement_rules, "rule_id", "exact_value", "wildcard_value"
    ) == [(1, 'b,"c"', "d"), (2, "", "")]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "found 0"),
        ("\n\n", "found 0"),
        ('h\na,b\n"open,c\n', "line 3"),
        ('h\na"b\n', "line 2"),
    ],
)
def test_rejects_empty_or_malformed_rule_files(spark, tmp_path, text, complaint):
    with pytest.raises(RuleFileError, match=complaint):
        read_rule_file(spark, write_files(tmp_path, {"r.csv": text}), PAYMENT)
