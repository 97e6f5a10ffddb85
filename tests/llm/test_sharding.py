"""Test Hilbert curve indexing, shard balancing and shard pruning."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries, sharding
from tests.llm.samples import preserves_extra_columns, table


def create_documents_df(spark, rows):
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        x=pa.int64(),
        y=pa.string(),
        slot=pa.int64(),
    )


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    curve_indices = [
        row.curve_index for shard_rows in shards.values() for row in shard_rows
    ]
    assert curve_indices == sorted(curve_indices)
    return shards


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1)
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_range_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    rows = [(16 * x + y, "", x**3, f"{y:02}", 0) for x in range(16) for y in range(16)]
    sharded_df = sharding.assign_shards(
        create_documents_df(spark, rows), ["x", "y"], 16
    )
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "out"))
    bounds = sharding.compute_shard_bounds(written_df, ["x", "y"])
    cases = [
        ({"x": (0, 27)}, 64, 4),
        ({"y": ("05", "06")}, 32, 4),
        ({"x": (0, 1), "y": ("00", "01")}, 4, 1),
    ]
    for ranges, row_count, shard_count in cases:
        actual = sharding.filter_by_ranges(written_df, bounds, ranges).collect()
        assert (len(actual), len({row.shard for row in actual})) == (
            row_count,
            shard_count,
        )


def test_shards_are_equal_segments_of_reference_curve(spark):
    def build_reference_curve(side):
        """Build a Hilbert curve from four sub-curves, reflecting the first and last across a diagonal."""
        if side == 1:
            return [(0, 0)]
        half = side // 2
        subcurve = build_reference_curve(side // 2)
        middle = [(x + shift, y + half) for shift in (0, half) for x, y in subcurve]
        return (
            [(y, x) for x, y in subcurve]
            + middle
            + [(side - 1 - y, half - 1 - x) for x, y in subcurve]
        )

    rows = [
        (100 * copy + 8 * x + y, "", x**3, f"{y:02}", 0)
        for x, y in build_reference_curve(8)
        for copy in range(3)
    ]
    actual = sharding.assign_shards(
        create_documents_df(spark, sorted(rows)), ["x", "y"], 6, bits=3
    ).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in actual} == {
        row[0]: divmod(n, 32) for n, row in enumerate(rows)
    }


def test_balances_shard_weights_with_skew_nulls_and_duplicates(spark):
    rng = random.Random(1)
    y_values = ["hot", None, "é"]
    rows = [
        (
            n,
            "t" * rng.randrange(99),
            rng.choice([7, 7, None, n]),
            rng.choice(y_values),
            9,
        )
        for n in range(400)
    ]
    rows += [rows[0], rows[0], (None, None, None, None, None)]
    actual = sharding.assign_shards(
        create_documents_df(spark, rows), ["x", "y"], 5, weight="length(text)"
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        row[:4] for row in rows
    ) and preserves_extra_columns(actual)
    sizes = [
        sum(len(row.text or "") for row in shard_rows)
        for shard_rows in group_by_shard(actual).values()
    ]
    assert len(sizes) == 5 and all(abs(size - sum(sizes) / 5) < 99 for size in sizes)


def test_written_shards_contain_all_documents_evenly_distributed(spark, sample_dir):
    actual = queries.hilbert_shards(spark, sample_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    assert sorted(row[:3] for row in actual) == sorted(
        (n, len(data) + 8, zlib.crc32(data)) for n, data in texts.items()
    )
    counts = {
        shard: len(shard_rows) for shard, shard_rows in group_by_shard(actual).items()
    }
    assert (
        list(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "long " * 500_000, None, None, None)]],
    ids=["no rows", "one long row"],
)
def test_handles_fewer_rows_than_shards(spark, rows):
    actual = sharding.assign_shards(
        create_documents_df(spark, rows), ["x", "y"], 3
    ).collect()
    assert [(row.text, row.slot) for row in actual] == [(row[1], 0) for row in rows]
