"""Hilbert curve sharding, so that a filter on any of several metadata columns can prune most shards.

Each dimension is quantised into cells with roughly equal row counts. Rows are sorted by the Hilbert index of their
cell and split into contiguous shards of equal weight. The curve preserves locality in every dimension, so each shard
has a small bounding box. Split points are computed from the metadata alone, so full rows are shuffled only once.

Nulls sort first in each dimension. Rows within a cell are ordered by ``doc_id`` and may be split anywhere, so a
skewed value spreads over as many tasks and shards as needed. Every row is assigned a slot, including duplicates.
Null or negative weights count as zero, and empty input yields no shards. Other columns pass through, but existing
``shard``, ``slot`` and ``curve_index`` columns are overwritten.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import aliased, identifier, named
from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.batches import Batches
from ledgerloom.llm.frames import KeyedDocuments, stored

DEFAULT_BITS = 8
SHARD_COLUMNS = ("shard", "slot", "curve_index")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of cell coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> bit ^ index) & 1
    return index


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: str = "1",
    bits: int = DEFAULT_BITS,
) -> DataFrame:
    """Add each document's ``shard``, its ``slot`` in that shard (zero-based, contiguous) and its ``curve_index``.

    ``weight`` is a SQL expression. By default, shard row counts differ by at most one. When weighting by size,
    each shard's size is within one row of the mean.
    """
    if (
        num_shards < 1
        or not dimensions
        or not 1 <= bits <= min(16, 62 // len(dimensions))
    ):
        raise ValueError(
            "need a shard and a dimension, with at most 16 bits each and 62 in all"
        )
    keyed = KeyedDocuments(documents)
    cell_bounds = _compute_cell_bounds(documents, dimensions, 1 << bits)

    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.stack(
                    [
                        _assign_cells(*pair)
                        for pair in zip(columns, cell_bounds, strict=True)
                    ]
                ),
                bits,
            )
        )

    dimension_cols = list(map(identifier, dimensions))
    indexed = keyed.rows.select(
        arrow_udf(compute_curve_index, "bigint")(*dimension_cols).alias("curve_index"),
        *named(key=keyed.key, weight=f"greatest(bigint({weight}), 0)"),
    )
    runs = documents.sparkSession.sparkContext.broadcast(
        _compute_shard_runs(indexed, num_shards)
    )

    def lookup_run(keys: pa.Array, *columns: pa.Array) -> pa.Array:
        curve_indices = compute_curve_index(*columns)
        run_starts, sort_keys = (
            np.rec.fromarrays(pair)
            for pair in (runs.value.columns[:2], (curve_indices, keys))
        )
        matched_runs = (
            runs.value.take(np.searchsorted(run_starts, sort_keys, "right") - 1)
            .combine_chunks()
            .to_batches()[0]
        )
        return (
            matched_runs.select(["shard", "first_slot"])
            .append_column("curve_index", curve_indices)
            .to_struct_array()
        )

    run_col = arrow_udf(lookup_run, "shard int, first_slot bigint, curve_index bigint")(
        keyed.key, *dimension_cols
    )
    passthrough_cols = ", ".join(
        identifier(name)
        for name in documents.columns
        if name.lower() not in SHARD_COLUMNS
    )
    with_runs = keyed.rows.select(
        *named(row=f"struct({passthrough_cols})", key=keyed.key), run_col.alias("run")
    )
    slot_expr = "first_slot - 1 + row_number() OVER (PARTITION BY shard, first_slot ORDER BY curve_index, key) AS slot"
    return with_runs.select("row", "key", "run.*").selectExpr(
        "row.*", "shard", slot_expr, "curve_index"
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write to a new folder, partitioned by ``shard`` with each file sorted by ``slot``. Return the written table."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build the pruning manifest: the ``low`` and ``high`` value of each dimension per ``shard``."""
    min_max_exprs = {
        name: f"struct(min({identifier(name)}) AS low, max({identifier(name)}) AS high)"
        for name in dimensions
    }
    return sharded.groupBy("shard").agg(*named(**min_max_exprs))


def filter_by_ranges(
    sharded: DataFrame, bounds: DataFrame, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Return rows within the inclusive range given for each dimension, reading only shards whose bounds overlap."""

    def all_of(conditions: Iterator[Column]) -> Column:
        return reduce(operator.and_, conditions, lit(True))

    column_ranges = [
        (col(identifier(name)), low, high) for name, (low, high) in ranges.items()
    ]
    overlapping = bounds.filter(
        all_of(
            (column["low"] <= high) & (column["high"] >= low)
            for column, low, high in column_ranges
        )
    )
    shard_filter = col("shard").isin(
        [row.shard for row in overlapping.select("shard").collect()]
    )
    return sharded.filter(
        shard_filter
        & all_of(column.between(low, high) for column, low, high in column_ranges)
    )


def _compute_shard_runs(indexed: DataFrame, num_shards: int) -> pa.Table:
    """Return each run's first ``curve_index`` and ``key``, with its ``shard`` and ``first_slot``, in sort order.

    A run is the intersection of a shard and a range partition, so the run count is at most shards plus partitions.
    """
    sort_cols = ("curve_index", "key")
    num_partitions = int(indexed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_totals, total_weight = _with_running_totals(
        indexed.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    )
    midpoint_shard = f"CAST(2 * before + weight AS decimal(28, 0)) * {num_shards} DIV {2 * max(total_weight, 1)}"
    runs = with_totals.groupBy(
        "range", *named(shard=f"int(least({midpoint_shard}, {num_shards - 1}))")
    )
    run_starts = runs.agg(
        *named(first="min(struct(curve_index, key, position))")
    ).select("first.*", "shard")
    table = run_starts.toArrow().sort_by("position")
    positions = table["position"].to_numpy()
    shard_ids = table["shard"].to_numpy()
    return table.append_column(
        "first_slot",
        pa.array(positions - positions[np.searchsorted(shard_ids, shard_ids)]),
    )


def _compute_cell_bounds(
    df: DataFrame, dimensions: Sequence[str], num_cells: int
) -> list[pa.Table]:
    """Return the lower bound and id of each non-empty cell per dimension, using exact counts over all rows."""
    fields = [f"d{i}" for i in range(len(dimensions))]
    values = df.selectExpr(
        *aliased(**dict(zip(fields, map(identifier, dimensions), strict=True)))
    )
    values = values.selectExpr("*", f"explode(sequence(0, {len(fields) - 1})) AS axis")
    masked_cols = named(
        **{
            field: f"IF(axis = {axis}, {field}, NULL)"
            for axis, field in enumerate(fields)
        }
    )
    counts = values.groupBy("axis", *masked_cols).agg(*named(weight="count(*)"))
    with_totals, total_weight = _with_running_totals(counts.orderBy("axis", *fields))
    rows_per_axis = max(total_weight // len(fields), 1)
    cell_expr = f"(2 * (before - axis * {rows_per_axis}L) + weight) * {num_cells} DIV {2 * rows_per_axis}"
    lower_bounds = with_totals.groupBy("axis", *named(cell=cell_expr)).agg(
        *named(**{field: f"min({field})" for field in fields})
    )
    table = lower_bounds.toArrow().sort_by("cell")
    return [table.select([field, "cell"]).drop_null() for field in fields]


def _assign_cells(values: pa.Array, bounds: pa.Table) -> np.ndarray:
    cells = np.zeros(len(values), np.int64)
    lower_bounds, cell_ids = (column.to_numpy() for column in bounds.columns)
    indices = (
        np.searchsorted(
            lower_bounds, values.drop_null().to_numpy(zero_copy_only=False), "right"
        )
        - 1
    )
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = cell_ids[indices]
    return cells


def _with_running_totals(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``range`` (partition id), ``position`` and ``before`` (sum of preceding weights); also return the total weight.

    Each range partition computes a local prefix sum, which is then shifted by a broadcast table of partition offsets.
    """

    def add_local_totals(batches: Batches) -> Iterator[pa.RecordBatch]:
        row_count = running_weight = 0
        for batch in batches:
            prefix_sums = running_weight + lengths_to_offsets(
                batch["weight"].to_numpy()
            )
            yield batch.append_column(
                "position", row_count + np.arange(len(batch))
            ).append_column("before", prefix_sums[:-1])
            row_count = row_count + len(batch)
            running_weight = prefix_sums[-1]

    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL("position bigint, before bigint")]
    )
    local_totals = stored(
        sorted_df.mapInArrow(add_local_totals, schema).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_sizes = (
        local_totals.groupBy("range")
        .agg(*named(count="count(*)", weight="sum(weight)"))
        .toArrow()
        .sort_by("range")
    )
    row_offsets = lengths_to_offsets(partition_sizes["count"].to_numpy())
    weight_offsets = lengths_to_offsets(partition_sizes["weight"].to_numpy())
    offsets = pa.table(
        {
            "range": partition_sizes["range"],
            "earlier_rows": row_offsets[:-1],
            "earlier_weight": weight_offsets[:-1],
        }
    )
    with_offsets = local_totals.join(
        broadcast(sorted_df.sparkSession.createDataFrame(offsets)), "range"
    )
    total_exprs = aliased(
        position="earlier_rows + position", before="earlier_weight + before"
    )
    return with_offsets.selectExpr(*sorted_df.columns, "range", *total_exprs), int(
        weight_offsets[-1]
    )
