"""Partitioning schemes for the stored tables, chosen so that writes and lookups touch few partitions.

A partition is one hash *bucket* within one time *period*. The ledger is partitioned by the period in which a row was
received and a hash of its source file. Results are partitioned by the period of the date in the key and a hash of the
key. With hashing alone, every batch would touch every bucket; adding the period avoids this because a batch's keys have
recent dates. Keys without a date go to a separate ``undated`` period.

Both settings are read at table creation; use ``rearrange`` to apply new values to an existing store.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import literal, named
from ledgerloom.plans.tables import BAD_AMOUNTS, LEDGER, RESULTS
from ledgerloom.scale.joins import LookupTable
from ledgerloom.sources.store import WriteSpec, Snapshot, Store

PERIOD_SETTING = "spark.ledgerloom.partitionPeriod"
DEFAULT_PERIOD = "month"
BUCKETS_SETTING = "spark.ledgerloom.bucketsPerPeriod"
DEFAULT_BUCKETS = 2

_PERIODS = ("year", "month", "week", "day")
# Write each period with several tasks, even when it has few buckets.
_WRITE_TASKS_PER_PERIOD = 4
# Limits memory use: a task buffers one row group per open file.
_MAX_OPEN_FILES = 32
_MIN_ROWS_PER_FILE = 4_000
# A full task's results can be split across this many buckets and still produce reasonably sized files.
_MAX_BUCKETS_PER_TASK = 128
_KEY_DATE_PATTERN = r"(?:\A|\+)(20[0-9]{2}-[0-9]{2}-[0-9]{2})(?:\+|\z)"

_LEDGER_OPTIONS = {
    # Rows stay in source file order, so min/max statistics prune poorly on keys and order IDs. Bloom filters let a
    # lookup skip row groups that lack the value, and small row groups limit how much it reads from the rest.
    "parquet.bloom.filter.enabled#record_ref": "true",
    "parquet.bloom.filter.enabled#order_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.block.size": str(8 * 1024 * 1024),
    # Payloads repeat only on adjacent rows, so use Parquet v2 delta encoding instead of a dictionary.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#raw_payload": "false",
    "parquet.column.statistics.enabled#raw_payload": "false",
    "parquet.compression.codec.zstd.level": "6",
}
_LEDGER_SETTINGS = {
    # Without concurrent writers, a task sorts its components by partition and spills them, each with a payload copy.
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    # Size input splits to about a million components per task, which can still be aggregated in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def period_partitioning(spark: SparkSession, time_col: str) -> WriteSpec:
    """Return a write spec that partitions by the period of a date or timestamp column and sorts each file by it."""
    return WriteSpec(_period_expr(spark, f"CAST({time_col} AS date)"), order=[time_col])


def ledger_partitioning(spark: SparkSession) -> WriteSpec:
    """Return a write spec that partitions by received period and file hash, with Bloom filters on key and order ID."""
    partition_expr = _bucket_expr(spark, "CAST(received_at AS date)", "source_file")
    return WriteSpec(partition_expr, options=_LEDGER_OPTIONS, settings=_LEDGER_SETTINGS)


def key_bucket_partitioning(spark: SparkSession) -> WriteSpec:
    """Return a write spec that partitions by key period and key hash, and sorts each file by key."""
    date_expr = (
        f"try_cast(regexp_extract(record_ref, {literal(_KEY_DATE_PATTERN)}) AS date)"
    )
    return WriteSpec(_bucket_expr(spark, date_expr, "record_ref"), order=["record_ref"])


def repartition_by_delivery(snapshot: Snapshot, staged_df: DataFrame) -> DataFrame:
    """Repartition staged rows so that each task writes a few large files to a few ledger partitions.

    The shuffle runs before each row is exploded into up to eleven components. Spark splits oversized partitions.
    The shuffle is skipped if the rows are already well distributed.
    """
    partition_expr = (
        snapshot.tables.get(LEDGER) or ledger_partitioning(snapshot.store.spark)
    ).partition
    if _can_write_without_shuffle(staged_df, partition_expr):
        return staged_df
    shuffle_key = f"struct({partition_expr}, pmod(hash(source_file), {_WRITE_TASKS_PER_PERIOD})) AS _lane"
    return (
        staged_df.selectExpr("*", shuffle_key).hint("rebalance", "_lane").drop("_lane")
    )


def has_few_key_buckets(ledger: DataFrame) -> bool:
    """Estimate from the ledger's dates whether the tasks that aggregate the results can also write them directly."""
    spark = ledger.sparkSession
    dates = ledger.select("txn_date").distinct()
    (num_periods,) = dates.selectExpr(
        f"size(collect_set({_period_expr(spark, 'txn_date')}))"
    ).first()
    return is_within_bucket_limit(num_periods * _get_buckets_per_period(spark))


def is_within_bucket_limit(num_buckets: int) -> bool:
    """Return whether every task can write a file to each of this many key buckets, which avoids a shuffle."""
    return num_buckets <= _MAX_BUCKETS_PER_TASK


def read_results_for_keys(snapshot: Snapshot, keys: LookupTable) -> DataFrame:
    """Read the stored results for the given ``record_ref`` keys, scanning only their partitions."""
    pruned_df = snapshot.read(RESULTS, snapshot.partitions(RESULTS, keys.table))
    return keys.matching(pruned_df, "record_ref", spread_by=["record_ref"])


def compact(store: Store, *table_names: str) -> None:
    """Compact the partitions of the given tables that appends have fragmented across multiple directories."""
    with store.change() as txn:
        for name in table_names:
            fragmented = [
                partition
                for partition in txn.partitions(name)
                if len(txn.folders(name, [partition])) > 1
            ]
            txn.rewrite(name, fragmented, txn.read(name, fragmented))


def rearrange(store: Store) -> None:
    """Repartition the stored tables using the current settings, for a store that has outgrown its original ones."""
    spark = store.spark
    with store.change() as txn:
        txn.replace(LEDGER, txn.read(LEDGER), ledger_partitioning(spark))
        txn.replace(
            BAD_AMOUNTS,
            txn.read(BAD_AMOUNTS),
            period_partitioning(spark, "received_at"),
        )
        txn.replace(RESULTS, txn.read(RESULTS), key_bucket_partitioning(spark))


def _can_write_without_shuffle(df: DataFrame, partition_expr: str) -> bool:
    """Return whether the tasks use at least half the cores, stay under the open file limit and avoid small files."""
    file_stats = (
        df.select(*named(task="spark_partition_id()", folder=partition_expr))
        .groupBy("task", "folder")
        .count()
    )
    task_stats = file_stats.groupBy("task").agg(
        *named(file_count="count(*)", row_count="sum(count)")
    )
    conditions = (
        f"2 * count(*) >= {df.sparkSession.sparkContext.defaultParallelism}",
        f"max(file_count) < {_MAX_OPEN_FILES}",
        f"sum(row_count) >= {_MIN_ROWS_PER_FILE} * sum(file_count)",
    )
    return all(task_stats.selectExpr(*conditions).first())


def _bucket_expr(spark: SparkSession, date_expr: str, hash_col: str) -> str:
    return f"concat({_period_expr(spark, date_expr)}, '.', pmod(hash({hash_col}), {_get_buckets_per_period(spark)}))"


def _get_buckets_per_period(spark: SparkSession) -> int:
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    if num_buckets < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be positive")
    return num_buckets


def _period_expr(spark: SparkSession, date_expr: str) -> str:
    """Build a SQL expression for the period's start date as a string, or ``undated`` if the date is null."""
    period = spark.conf.get(PERIOD_SETTING, DEFAULT_PERIOD)
    if period not in _PERIODS:
        raise ValueError(f"{PERIOD_SETTING} must be one of {', '.join(_PERIODS)}")
    period_start = date_expr if period == "day" else f"trunc({date_expr}, '{period}')"
    return f"coalesce(string({period_start}), 'undated')"
