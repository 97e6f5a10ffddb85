"""Parallel parsing of very large delimited files whose quoted cells may span lines.

A task that starts in the middle of a file cannot know whether it starts inside a quoted cell. The first scan therefore
parses each block speculatively for both start states, keeping only the end state and record count of each. Window
functions over that small table resolve the actual start state of each block. The second scan numbers the records,
splits them into cells and writes them as compressed Parquet, the only copy that is made. Only the lines of multiline
records are shuffled, and Python receives three flags per line, never its text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerloom.functions.sql import aliased, pushdown_barrier, literal, named, struct
from ledgerloom.scale.checkpoints import stored
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.tasks import register_pickle_by_value
from ledgerloom.session import clone_session
from ledgerloom.sources.delimited import Dialect
from ledgerloom.sources.files import (
    COMPRESSED_FILE_PATTERN,
    RECEIVED_AT_EXPR,
    file_name,
)

register_pickle_by_value(__name__)

_BLOCK_KEY = ("source_file", "block")
_QUOTE_STATE_CASES = ("if_closed", "if_open")
_PARSE_STATE_SCHEMA = (
    "struct<starts_open: boolean, ends_open: boolean, records: bigint>"
)
_QUOTE = literal('"')
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def parse_large_files(
    spark: SparkSession,
    paths: list[str],
    dialect: Dialect,
    condition: str = "true",
    folder: str | None = None,
) -> DataFrame:
    """Parse the files whose ``_metadata`` matches the condition into one row per record.

    The rows are materialized in ``folder``, or in a new folder by default. The result has ``source_file``,
    ``received_at``, ``source_line``, ``cells``, and ``first_cell`` for filtering.
    """
    # Pin the block size: by default it depends on the number of cores, which may change between the two scans.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    session = clone_session(spark, {_MIN_PARTITIONS_SETTING: min_partitions})
    raw_lines, raw_cells = (
        session.read.text(paths, lineSep=sep).filter(condition)
        for sep in ("\n", dialect.separator)
    )
    lines = _with_speculative_parse_states(raw_lines, dialect)
    block_lookup = LookupTable(
        _resolve_block_start_states(lines, _uncompressed_sizes(raw_cells)), _BLOCK_KEY
    )

    state_exprs = aliased(
        course="IF(block_starts_open, if_open, if_closed)",
        is_cut_off="position <=> unterminated",
    )
    resolved = block_lookup.join(lines, "inner", spread_by=["position"]).selectExpr(
        "*", *state_exprs
    )
    text_expr = rf"IF(is_cut_off, value, concat({_strip_trailing_cr('value')}, IF(course.ends_open, '\n', '')))"
    record_number = r"earlier + course.records + int(is_cut_off AND value = '\r' AND NOT course.starts_open)"
    is_multiline = "course.starts_open OR course.ends_open"
    numbered = resolved.selectExpr(
        "*", *aliased(text=text_expr, source_line=record_number)
    ).filter(f"{is_multiline} OR text != ''")

    record_key = ("source_file", "received_at", "source_line")
    cells_expr = pushdown_barrier(f"IF({is_multiline}, NULL, {dialect.cells('text')})")
    fragment_expr = f"IF({is_multiline}, {struct('block', 'position', 'text')}, NULL)"
    parsed = numbered.selectExpr(
        *record_key, *aliased(cells=cells_expr, part=fragment_expr)
    )
    staged = stored(parsed.selectExpr("*", "cells[0] AS first_cell"), folder)

    fragments = staged.filter("part.text IS NOT NULL").groupBy(*record_key)
    reassembled = fragments.agg(
        *named(record="array_join(array_sort(collect_list(part)).text, '')")
    )
    reassembled = reassembled.selectExpr(
        *record_key, f"{pushdown_barrier(dialect.cells('record'))} AS cells"
    )
    return (
        staged.filter("first_cell IS NOT NULL")
        .drop("part")
        .union(reassembled.selectExpr("*", "cells[0]"))
    )


def _strip_trailing_cr(value: str) -> str:
    return rf"IF(endswith({value}, '\r'), substr({value}, 1, length({value}) - 1), {value})"


def _with_speculative_parse_states(raw_lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Add each line's ``position`` in its block and its parse state for both possible block start states.

    ``if_closed`` assumes that the block starts outside quotes, ``if_open`` that it starts inside them.
    """
    line = _strip_trailing_cr("value")
    flag_exprs = aliased(
        block_id="xxhash64(_metadata.file_path, _metadata.file_block_start)",
        is_filled=f"{line} != ''",
        opens=f"contains(value, {_QUOTE}) AND {dialect.ends_inside_quotes(line)}",
        stays_open=f"NOT contains(value, {_QUOTE}) OR {dialect.ends_inside_quotes(f'concat({_QUOTE}, {line})')}",
    )
    state_fields = ", ".join(
        f"{case}: {_PARSE_STATE_SCHEMA}" for case in _QUOTE_STATE_CASES
    )
    # The UDF depends on preceding lines, so Spark must neither push filters below it nor evaluate it twice.
    scan_udf = arrow_udf(
        _scan_block_states, f"struct<position: bigint, {state_fields}>"
    ).asNondeterministic()
    metadata_exprs = aliased(
        source_file=file_name(),
        received_at=RECEIVED_AT_EXPR,
        block="_metadata.file_block_start",
    )
    flagged = raw_lines.selectExpr(
        *metadata_exprs,
        "_metadata.file_size",
        "value",
        f"{struct(*flag_exprs)} AS flags",
    )
    return flagged.withColumn("followed", scan_udf("flags")).selectExpr(
        "* EXCEPT (flags, followed)", "followed.*"
    )


def _scan_block_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each line's position and speculative parse states, carrying state across Arrow batches.

    A task reads its blocks sequentially and each block in order, so the running values need no sort.
    """
    current_block, position, last_states = None, 0, {}
    for flags in batches:
        batch = pa.RecordBatch.from_struct_array(flags)
        chunks = []
        boundaries = (
            1 + np.flatnonzero(np.diff(batch["block_id"].to_numpy()))
        ).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)], strict=True):
            lines = batch[start:end]
            if (block_id := lines["block_id"][0].as_py()) != current_block:
                current_block = block_id
                position = 0
                last_states = {"if_closed": (False, 0), "if_open": (True, 0)}
            columns = {"position": position + np.arange(len(lines))}
            for case, (is_open, record_count) in last_states.items():
                states = _compute_parse_states(lines, is_open, record_count)
                last_states[case] = states["ends_open"][-1], states["records"][-1]
                columns[case] = pa.record_batch(states).to_struct_array()
            position += len(lines)
            chunks.append(pa.record_batch(columns).to_struct_array())
        yield pa.concat_arrays(chunks)


def _compute_parse_states(
    lines: pa.RecordBatch, is_open: bool, record_count: int
) -> dict[str, np.ndarray]:
    """Compute each line's start and end quote state and the running record count.

    A line either resets the state to a fixed value, toggles it or leaves it unchanged. The state is therefore
    the value of the last reset, XORed with the parity of the toggles since then.
    """
    is_nonempty, opens, stays_open = (
        np.asarray(lines[name]) for name in ("is_filled", "opens", "stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    ends_open = (
        np.append(opens ^ toggle_parity, is_open)[last_reset_index] ^ toggle_parity
    )
    starts_open = np.append(is_open, ends_open[:-1])
    running_count = record_count + np.cumsum(is_nonempty & ~starts_open)
    return {
        "starts_open": starts_open,
        "ends_open": ends_open,
        "records": running_count,
    }


def _uncompressed_sizes(raw_cells: DataFrame) -> DataFrame:
    """Return each compressed file's uncompressed bytes, counting a separator after every cell, including the last."""
    compressed = raw_cells.filter(
        f"_metadata.file_path RLIKE {literal(COMPRESSED_FILE_PATTERN)}"
    )
    cell_sizes = compressed.selectExpr(
        *aliased(uri="_metadata.file_path", size="octet_length(value) + 1")
    )
    file_sizes = cell_sizes.groupBy("uri").agg(*named(cell_bytes="sum(size)"))
    return file_sizes.selectExpr(f"{file_name('uri')} AS source_file", "cell_bytes")


def _resolve_block_start_states(
    lines: DataFrame, uncompressed_sizes: DataFrame
) -> DataFrame:
    """Return each block's starting quote state, record offset (``earlier``) and ``unterminated`` line position, if any.

    The text source does not report whether the last line ended with a line feed. Counting one per line, the total
    is one byte too high if it did not; a byte order mark, which the source drops, accounts for three bytes.
    """
    end_state_aggs = {
        case: struct(
            *aliased(
                ends_open=f"max_by({case}.ends_open, position)",
                records=f"max({case}.records)",
            )
        )
        for case in _QUOTE_STATE_CASES
    }
    size_aggs = named(
        position="max(position)",
        file_size="max(file_size)",
        line_bytes="sum(octet_length(value) + 1)",
    )
    blocks = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(*named(**end_state_aggs), *size_aggs)
        .join(uncompressed_sizes, "source_file", "left")
    )

    window = "OVER (PARTITION BY source_file ORDER BY block)"
    reset_state = "IF(if_closed.ends_open = if_open.ends_open, int(if_open.ends_open) + flips, NULL)"
    blocks = blocks.selectExpr(
        "*",
        f"count_if(if_closed.ends_open AND NOT if_open.ends_open) {window} AS flips",
    )
    blocks = blocks.selectExpr(
        "*",
        f"(coalesce(last({reset_state}, true) {window}, 0) + flips) % 2 = 1 AS ends_open",
    )
    window_exprs = aliased(
        block_starts_open=f"lag(ends_open, 1, false) {window}",
        is_last=f"lead(block) {window} IS NULL",
        file_bytes=f"sum(line_bytes) {window}",
    )
    record_count = "IF(block_starts_open, if_open.records, if_closed.records)"
    has_line_feed = (
        "coalesce(file_bytes < cell_bytes, (file_size - file_bytes) % 3 = 0)"
    )
    offset_exprs = aliased(
        earlier=f"sum({record_count}) {window} - {record_count}",
        unterminated=f"IF(is_last AND NOT {has_line_feed}, position, NULL)",
    )
    return blocks.selectExpr("*", *window_exprs).selectExpr(
        *_BLOCK_KEY, "block_starts_open", *offset_exprs
    )
