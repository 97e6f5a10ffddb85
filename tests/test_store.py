"""Tests for the table store and its atomic multi-table transactions."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom import cli
from ledgerloom.plans.publish import export_tables
from ledgerloom.sources.store import WriteSpec, ConflictError, MissingTableError, Store
from tests.builders import row_multiset, create_df, sorted_rows

PARTITION_BY_INITIAL = WriteSpec("coalesce(left(key, 1), 'none')", order=["key"])


@pytest.fixture
def pairs(spark):
    return lambda **values: create_df(spark, "key string, value int", values.items())


def test_failed_transaction_rolls_back_all_tables(store, pairs):
    store.replace("first", pairs(a=1))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("first", pairs(a=2))
        txn.replace("second", pairs(a=1 // 0))
    assert sorted_rows(store.read("first")) == [("a", 1)]
    with pytest.raises(MissingTableError, match="no table 'second'"):
        store.read("second")


def test_replace_can_overwrite_its_source_table(spark, store, pairs):
    original_df = store.replace("table", pairs(a=1))
    for _ in range(4):
        store.replace(
            "table", store.read("table").selectExpr("key", "value * 2 AS value")
        )
    assert sorted_rows(Store(spark, store.root).read("table")) == [("a", 16)]
    assert sorted_rows(original_df) == [("a", 1)]


def test_upserts_and_rewrites_apply_in_order(store, pairs):
    with store.change() as txn:
        txn.upsert("table", pairs(a=1, b=1, c=1), ["key"], PARTITION_BY_INITIAL)
        txn.upsert("table", pairs(a=2, d=2, dd=2), ["key"])
        txn.rewrite(
            "table", ["b", "d"], txn.read("table", ["b", "d"]).filter("length(key) > 1")
        )
    with store.change() as txn:
        txn.upsert("table", pairs(b=3), ["key"])
    assert sorted_rows(store.read("table")) == [("a", 2), ("b", 3), ("c", 1), ("dd", 2)]
    assert len(store.snapshot().folders("table")) == 4


def test_upsert_rewrites_only_affected_partitions_and_reads_need_no_join(
    spark, store, pairs
):
    with store.change() as txn:
        txn.replace("table", pairs(a=0, aa=0, b=0), PARTITION_BY_INITIAL)
    unaffected_dirs = store.snapshot().folders("table", ["b"])
    for step in range(1, 4):
        with store.change() as txn:
            txn.upsert(
                "table",
                create_df(spark, "key string, value int", [("a", step), (None, step)]),
                ["key"],
            )
    snapshot = store.snapshot()
    assert sorted_rows(snapshot.read("table")) == [
        (None, 3),
        ("a", 3),
        ("aa", 0),
        ("b", 0),
    ]
    assert (
        snapshot.folders("table", ["b"]) == unaffected_dirs
        and len(snapshot.folders("table")) == 3
    )
    assert (
        "Join"
        not in snapshot.read("table")._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table_preserves_schema(store, pairs):
    with store.change() as txn:
        txn.replace("table", pairs(a=1), PARTITION_BY_INITIAL)
        txn.rewrite("table", ["a"], pairs())
        txn.upsert("table", pairs(), ["key"])
    assert (store.read("table").dtypes, sorted_rows(store.read("table"))) == (
        pairs().dtypes,
        [],
    )


def test_concurrent_transactions_conflict_only_on_same_table(store, pairs):
    with store.change() as outer_txn:
        outer_txn.replace("first", pairs(a=1))
        store.replace("second", pairs(a=2))
    with pytest.raises(ConflictError, match="first"), store.change() as outer_txn:
        outer_txn.append("first", pairs(b=3))
        store.replace("first", pairs(a=4))
    assert (sorted_rows(store.read("first")), sorted_rows(store.read("second"))) == (
        [("a", 4)],
        [("a", 2)],
    )


def test_append_resolves_columns_by_name_and_drop_removes_table(store, pairs):
    with store.change() as txn:
        txn.append("table", pairs(a=1))
        txn.append("table", pairs(b=2).select("value", "key"))
    assert sorted_rows(store.read("table")) == [("a", 1), ("b", 2)]
    with store.change() as txn:
        txn.drop("table")
    assert "table" not in store.snapshot()


def test_compaction_lists_superseded_directories_without_deleting_them(
    spark, store, pairs, capsys
):
    assert store.unused_folders() == []
    with store.change() as txn:
        first_append_df = txn.append("table", pairs(a=1))
        txn.append("table", pairs(b=2))
        txn.replace("other", pairs(c=3))
    superseded_dirs = sorted(store.snapshot().folders("table"))

    assert cli.main(["compact", "--store", store.root, "table"], spark) == 0
    assert capsys.readouterr().out.splitlines() == superseded_dirs
    assert (sorted_rows(store.read("table")), sorted_rows(first_append_df)) == (
        [("a", 1), ("b", 2)],
        [("a", 1)],
    )


def test_batch_can_be_claimed_only_once_per_stream(store):
    with store.change() as txn:
        assert txn.claim_batch("stream", 0)
    with store.change() as txn:
        assert not txn.claim_batch("stream", 0)
        assert txn.claim_batch("stream", 1)
        assert txn.claim_batch("other stream", 0)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        *'ab,"\\ \t\n\r#é😀\0',
        '""',
        "\r\n",
        "\\N",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        )

    rows = [
        (
            generate_text(),
            Decimal("-12345678901234567890.12"),
            date(1, 2, 3),
            None,
            generate_text(),
        )
        for _ in range(2000)
    ]
    rows += [
        ("", None, date(9999, 12, 31), datetime(2024, 1, 2, 3, 4, 5, 6), ""),
        (None,) * 5,
    ]
    df = create_df(
        spark,
        "first string, amount decimal(28,2), day date, at timestamp_ntz, last string",
        rows,
    )
    assert row_multiset(
        export_tables(spark, {"table": df}, str(tmp_path)).read("table").toArrow()
    ) == row_multiset(df.toArrow())
