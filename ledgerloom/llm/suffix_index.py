"""An incremental suffix array index, stored in levels using the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets a sampled suffix array, which is merge-scanned against the existing levels to find matching
heads. Levels of equal size are then compacted, like carries in a binary counter: after n batches there are at most
log2(n) + 1 levels, and each suffix has been rewritten at most that many times.

Each level is a Parquet table bucketed and sorted by head. All levels use the same bucketing, so only the new batch
is shuffled; scans and compactions process the files bucket by bucket.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import literal
from ledgerloom.llm.batches import MEBIBYTE, split_batches
from ledgerloom.llm.suffix_arrays import (
    SUFFIX_SCHEMA,
    SamplingConfig,
    build_suffix_array,
)
from ledgerloom.sources.filesystem import Folder

_SORT_COLUMNS = ("head", "copy")
_HEAD_WINDOW = f"OVER (PARTITION BY {', '.join(_SORT_COLUMNS)})"
_POSITION_COLUMNS = ("key", "start", "lead", "windows", "echo")
_MATCH_SCHEMA = (
    "head_hash bigint, key bigint, start int, lead int, windows int, echo int"
)
_SLICE_BYTES = 16 * MEBIBYTE


class SuffixIndex:
    """A suffix index stored in a folder. An existing index retains its original sampling config and bucket count.

    A batch is committed only after all its tables are written, so a failed ``add`` is safe to retry.
    Compacted levels are not deleted from the folder; ``levels`` lists the active ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SamplingConfig | None = None,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "sampling": asdict(sampling or SamplingConfig()),
            "buckets": buckets,
            "levels": [],
            "matches": [],
        }
        if state_files := self._folder.glob("state-*.json"):
            self._state = json.loads(self._folder.read_text(max(state_files)))
        self.sampling = SamplingConfig(**self._state["sampling"])

    @property
    def levels(self) -> list[tuple[int, str]]:
        """The active levels as (batch count, subfolder) pairs, oldest first. Each batch count is a power of two."""
        return list(map(tuple, self._state["levels"]))

    def add(self, texts: DataFrame) -> None:
        """Index a batch of rows with a ``text`` and a bigint ``key``, which must be unique across all batches."""
        sampling = self.sampling
        levels = self._merged_levels()
        suffixes = texts.select("key", "text").mapInArrow(
            lambda batches: (
                build_suffix_array(batch, sampling)
                for batch in split_batches(batches, "text", _SLICE_BYTES)
            ),
            SUFFIX_SCHEMA,
        )
        new_level = self._write_level(
            suffixes.repartition(self._state["buckets"], *_SORT_COLUMNS)
        )
        matches_dir = f"matches-{uuid.uuid4().hex}"
        self._merge_scan(new_level, [name for _, name in levels]).write.parquet(
            self._path(matches_dir), compression="zstd"
        )

        state = {
            **self._state,
            "levels": [*levels, (1, new_level)],
            "matches": [*self._state["matches"], matches_dir],
        }
        if not self._folder.create_text(
            f"state-{len(state['matches']):09}.json", json.dumps(state)
        ):
            raise RuntimeError(
                "another job has added a batch meanwhile; open the index again"
            )
        self._state = state

    def matches(self) -> DataFrame:
        """Return one row for each suffix that shares its head with another suffix in any indexed batch."""
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(
            *map(self._path, self._state["matches"])
        )

    def _merged_levels(self) -> list[tuple[int, str]]:
        """Compact the trailing levels of equal size and return the resulting list of levels.

        Compaction is deferred until the next batch is added, because only that batch's scan benefits from it.
        """
        levels, size, to_merge = self.levels, 0, []
        while levels and size in (0, levels[-1][0]):
            size += levels[-1][0]
            to_merge.append(levels.pop()[1])
        return (
            [*levels, (size, self._write_level(self._merge(to_merge)))]
            if len(to_merge) > 1
            else self.levels
        )

    def _merge_scan(self, new_level: str, levels: list[str]) -> DataFrame:
        """Return the new and existing suffixes that get their first match when ``new_level`` is added to ``levels``."""
        dfs = [
            self._read_level(name).selectExpr("*", f"{name == new_level} AS is_new")
            for name in [new_level, *levels]
        ]
        merged = reduce(DataFrame.union, dfs).selectExpr(
            "*",
            f"count(*) {_HEAD_WINDOW} AS equal",
            f"count_if(NOT is_new) {_HEAD_WINDOW} AS equal_before",
        )
        new_matches = merged.filter(
            "IF(is_new, matched OR equal > 1, NOT matched AND equal > 1 AND equal_before = 1)"
        )
        return new_matches.selectExpr("xxhash64(head) AS head_hash", *_POSITION_COLUMNS)

    def _merge(self, levels: list[str]) -> DataFrame:
        merged = reduce(DataFrame.union, map(self._read_level, levels))
        return merged.selectExpr(
            *_SORT_COLUMNS,
            f"matched OR count(*) {_HEAD_WINDOW} > 1 AS matched",
            *_POSITION_COLUMNS,
        )

    def _write_level(self, suffixes: DataFrame) -> str:
        name = f"level-{uuid.uuid4().hex}"
        writer = suffixes.write.bucketBy(self._state["buckets"], *_SORT_COLUMNS).sortBy(
            *_SORT_COLUMNS
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=self._path(name), compression="zstd"
            )
        return name

    def _read_level(self, name: str) -> DataFrame:
        columns = ", ".join(_SORT_COLUMNS)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({SUFFIX_SCHEMA}) USING parquet CLUSTERED BY ({columns}) SORTED BY ({columns}) "
                f"INTO {self._state['buckets']} BUCKETS LOCATION {literal(self._path(name))}"
            )
            level_df = self._spark.table(table)
        # Drop the table qualifier from the columns; otherwise Spark loses the bucketing across a union.
        return level_df.toDF(*level_df.columns)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog, so levels are briefly registered as external tables.
        """
        table = f"suffixes_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _path(self, name: str) -> str:
        return f"{self._folder.location}/{name}"
