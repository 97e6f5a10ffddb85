"""Distributed row numbering that avoids moving a whole table or group into a single partition."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions.sql import aliased, named
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.scale.joins import LookupTable

# The lower 33 bits of this ID hold the zero-based row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number as the first column, ordered by the ``order_by`` expressions.

    Rows are numbered within each range partition of a distributed sort, then shifted by a broadcast
    per-partition offset. The sort is checkpointed so that task retries see the same range boundaries.
    Range partitioning samples the input first, so ``df`` should be cheap to scan twice.
    """
    sorted_df = df.orderBy(*map(expr, order_by))
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*", *aliased(_range="spark_partition_id()", _id=_ROW_INDEX_IN_PARTITION)
        )
    )
    partition_sizes = indexed_df.groupBy("_range").count().toArrow().sort_by("_range")
    cumulative_counts = pc.cumulative_sum(partition_sizes["count"])
    offsets = pa.table(
        {
            "_range": partition_sizes["_range"],
            "_offset": pc.subtract(cumulative_counts, partition_sizes["count"]),
        }
    )
    joined_df = indexed_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined_df.selectExpr(
        f"_offset + _id + 1 AS {output_col}", "* EXCEPT (_range, _id, _offset)"
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the equivalent of ``row_number()`` partitioned by non-null ``keys``, spreading large groups across tasks."""
    numbered_df = with_global_row_number(df, [*keys, *order_by], "_position")
    group_starts = LookupTable(
        numbered_df.groupBy(*keys).agg(*named(_start="min(_position)")), keys
    )
    joined_df = group_starts.join(numbered_df, "inner", spread_by=["_position"])
    return joined_df.selectExpr(
        "* EXCEPT (_position, _start)", f"_position - _start + 1 AS {output_col}"
    )
