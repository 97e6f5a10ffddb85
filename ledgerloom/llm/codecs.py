"""Shared tokenizer helpers for reading tokenizer files and mapping one column to another within a task."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from ledgerloom.functions.sql import identifier
from ledgerloom.llm.batches import MEBIBYTE, Batches
from ledgerloom.sources.filesystem import Folder

# Tokenizers are broadcast, so files larger than this are rejected.
_MAX_TOKENIZER_BYTES = 16 * MEBIBYTE


def read_tokenizer(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file on the driver. If no path is given, read ``default_name`` from ``TOKENIZER_DIR``."""
    file = Folder(
        spark,
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}",
    )
    if not 0 < file.size() <= _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file.location} is empty or too large for a tokenizer")
    return file.read_bytes(file.location)


def propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    """Return ``values`` with nulls wherever ``source`` is null."""
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values


def with_mapped_column(
    df: DataFrame,
    source_expr: str,
    output_col: str,
    data_type: str,
    mapper_factory: Callable,
) -> DataFrame:
    """Add a column computed in chunks by a task-local mapper, so that no task materializes a full batch of output."""
    passthrough_cols = df.drop(output_col).columns
    input_df = df.selectExpr(
        f"{source_expr} AS source",
        *(f"{identifier(name)} AS c{i}" for i, name in enumerate(passthrough_cols)),
    )

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in batches:
            offset = 0
            for values in mapper(batch["source"]):
                chunk = batch.slice(offset, len(values))
                offset = offset + len(values)
                yield chunk.append_column(
                    "result", propagate_nulls(values, chunk["source"])
                ).drop_columns("source")

    schema = StructType(
        [*input_df.schema[1:], StructField("result", DataType.fromDDL(data_type))]
    )
    return input_df.mapInArrow(map_batches, schema).toDF(*passthrough_cols, output_col)
