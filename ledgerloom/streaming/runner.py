"""Shared streaming helpers: landing directories as sources and a table store as an exactly-once sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ledgerloom.operators.classify import classify
from ledgerloom.operators.components import unified_components
from ledgerloom.session import clone_session
from ledgerloom.sources.formats import PAYMENTS, SETTLEMENTS
from ledgerloom.sources.store import Change, Store

# By default Spark ignores files more than a week older than the newest one seen, but reports can arrive later.
_MAX_FILE_AGE = "36500d"

STATE_PARTITIONS_SETTING = "spark.ledgerloom.statePartitions"


@dataclass(frozen=True)
class LandingZone:
    """Landing directories and ingestion options for the payment and settlement reports.

    With a trigger ``interval`` such as '1 minute', a stream runs until it is stopped. Without one, it processes
    the available files and terminates; the next run resumes from the checkpoint.
    """

    payments_dir: str
    settlements_dir: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession, file_format: str) -> DataStreamReader:
        """Return a stream reader configured for the landing directories."""
        reader = spark.readStream.format(file_format).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def staged_rows(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return streams of staged payment and settlement rows, read recursively from Parquet files."""
        reader = self.reader(spark, "parquet").option("recursiveFileLookup", "true")
        return (
            reader.schema(PAYMENTS.staged_schema).load(self.payments_dir),
            reader.schema(SETTLEMENTS.staged_schema).load(self.settlements_dir),
        )

    def ledger(self, spark: SparkSession, rules_df: DataFrame) -> DataFrame:
        """Return a stream of all classified components of ``staged_rows``."""
        return classify(unified_components(*self.staged_rows(spark)), rules_df)


def create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Create a dedicated streaming session that uses RocksDB, since per-key state outgrows the heap.

    ``spark.ledgerloom.statePartitions`` defaults to one partition per core and cannot be changed after a
    stream's first run.
    """
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.streaming.stateStore.providerClass": provider,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return clone_session(spark, settings)


def start_stream(
    store: Store,
    stream_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Change, DataFrame], object],
    interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the store exactly once.

    A batch holds the new or updated rows, or all rows in 'complete' mode. Its ID is committed atomically with
    its writes, so if the job stops after that commit but before Spark's own, the replayed batch is skipped.
    The checkpoint is located inside the store to keep the two together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as change:
            if change.claim_batch(stream_name, batch_id):
                apply_batch(change, batch_df)
            else:
                # Evaluate the replayed batch anyway; otherwise the aggregation state does not advance.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.root}/_streams/{stream_name}")
