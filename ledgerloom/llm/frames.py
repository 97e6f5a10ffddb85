"""DataFrame helpers shared by the corpus operators: materialization, unique row keys and bounded frequent-item sets."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions.sql import named
from ledgerloom.scale import checkpoints
from ledgerloom.scale.joins import LookupTable
from ledgerloom.scale.ordering import with_global_row_number
from ledgerloom.sources.filesystem import Folder

MaterializeFn = Callable[..., DataFrame]

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(
    rows: DataFrame, folder: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the DataFrame to shared storage and read it back. Its shuffle files are cleaned up immediately."""
    with freeing_shuffles(rows.sparkSession):
        return checkpoints.stored(rows, folder, by)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a variant of ``stored`` that writes temporary tables, which are deleted when the context exits."""
    with Folder(spark, checkpoints.shared_folder(spark)).working_subfolder(
        "tables"
    ) as folder:
        yield partial(stored, folder=folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, so Spark deletes each query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_columns = {column.lower() for column in rows.columns}
    while name in existing_columns:
        name += "_"
    return name


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram cutoff to avoid a single-task sort."""
    bucket_expr = "int(16 * log2(count))"
    min_bucket, cumulative_rows = 2**31 - 1, 0
    for row in sorted(
        counts.groupBy(*named(band=bucket_expr)).count().collect(), reverse=True
    ):
        cumulative_rows += row["count"]
        if cumulative_rows > limit:
            break
        min_bucket = row.band
    return counts.filter(f"{bucket_expr} >= {min_bucket}").toArrow()


class KeyedDocuments:
    """Documents with a unique, non-null ``key`` that preserves ``doc_id`` order.

    ``doc_id`` is used if it is unique and non-null. Otherwise a surrogate key numbers the rows by id, nulls last, then by content.
    ``rows`` has all input columns plus the key column, named by ``key``; ``texts`` has only ``key``, ``doc_id`` and ``text``.
    """

    def __init__(self, documents: DataFrame):
        self.key = unique_column_name(documents, "key")
        if (
            documents.groupBy("doc_id")
            .count()
            .filter("count > 1 OR doc_id IS NULL")
            .count()
            == 0
        ):
            self.rows = documents.withColumn(self.key, expr("bigint(doc_id)")).filter(
                "doc_id IS NOT NULL"
            )
        else:
            with_row_ids = stored(
                documents.selectExpr(
                    "struct(*) AS row", "monotonically_increasing_id() AS copy"
                )
            )
            sort_keys = [
                "row.doc_id IS NULL",
                "row.doc_id",
                "xxhash64(row.text)",
                "copy",
            ]
            self.rows = with_global_row_number(
                with_row_ids, sort_keys, self.key
            ).select("row.*", self.key)
        self.texts = self.rows.selectExpr(
            f"{self.key} AS key", "bigint(doc_id) AS doc_id", "string(text) AS text"
        )

    def join(self, table: DataFrame, how: str) -> DataFrame:
        """Join the original rows to a table with at most one row per ``key``, then drop the join key."""
        lookup = LookupTable(table.withColumnRenamed("key", self.key), [self.key])
        joined = self.rows.join(
            broadcast(lookup.table) if lookup.is_small else lookup.table, self.key, how
        )
        return joined.drop(self.key)
