"""Materialise intermediate results so that they survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import aliased
from ledgerloom.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. It may be unset only in local mode, which falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that all executors can access and that is deleted when the application exits."""
    return Folder(spark, shared_folder(spark)).temporary_subfolder(purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame, folder: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to shared storage as Parquet, partitioned by ``by``, and read them back to truncate lineage.

    Unlike a checkpoint, the output is compressed and supports column pruning in later steps.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_dir(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(by), compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and return it with the given aggregates, computed from the checkpoint.

    An ``Observation`` would avoid the extra scan, but it blocks forever if a busy listener queue drops its event.
    """
    checkpointed_df = checkpoint(rows)
    return (
        checkpointed_df,
        checkpointed_df.selectExpr(*aliased(**aggregates)).first().asDict(),
    )


def _create_local_temp_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}").temporary_subfolder(
        "ledgerloom"
    )
