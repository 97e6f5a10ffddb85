"""SparkSession helpers and recommended settings. Job results do not depend on these settings."""

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reports arrive as many small files; the default 4 MB open cost would limit each task to a few dozen.
    "spark.sql.files.openCostInBytes": "256k",
    # Concurrent writers avoid sorting the ledger, including its payloads, before a partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run compiles more stages than fit in the default 100-entry codegen cache, and many of them are reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit; ``settings`` override the recommended ones."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``, giving one job or stream an isolated configuration."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # Application-level settings already apply to every session, even if each reports them differently.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind the DataFrame to another session in the same application, without triggering computation."""
    if df.sparkSession is session:
        return df
    view_name = f"ledgerloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
