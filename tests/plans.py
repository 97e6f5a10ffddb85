"""Helpers for capturing executed Spark plans and the row counts of their scans and shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Scan(NamedTuple):
    """A file scan's plan description and its output row count after data skipping."""

    description: str
    rows: int


class PlanNode(NamedTuple):
    """A query plan node and the number of rows it output or shuffled."""

    name: str
    description: str
    rows: int


@contextmanager
def watched_scans(spark: SparkSession) -> Iterator[list[Scan]]:
    """Capture the Parquet scans of all queries run in the block. The yielded list is populated on exit."""
    scans = []
    with watched_steps(spark) as nodes:
        yield scans
    scans += (
        Scan(node.description, node.rows)
        for node in nodes
        if node.name.startswith("Scan parquet")
    )


@contextmanager
def watched_steps(spark: SparkSession) -> Iterator[list[PlanNode]]:
    """Capture the scans, sorts and shuffles of all queries run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    nodes = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    spark.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    first_execution_id = get_last_execution_id() + 1
    try:
        yield nodes
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metrics = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if (name := node.name()).startswith("Scan parquet") or name in (
                "Sort",
                "Exchange",
            ):
                metric_name = (
                    "shuffle records written"
                    if name == "Exchange"
                    else "number of output rows"
                )
                acc_ids = (
                    metric.accumulatorId()
                    for metric in as_java(node.metrics())
                    if metric.name() == metric_name
                )
                nodes.append(
                    PlanNode(
                        name,
                        node.desc(),
                        sum(
                            int(metrics.get(acc_id, "0").replace(",", ""))
                            for acc_id in acc_ids
                        ),
                    )
                )


def nonempty_shuffles(nodes: list[PlanNode]) -> list[PlanNode]:
    """Return the Exchange nodes that shuffled at least one row."""
    return [node for node in nodes if node.name == "Exchange" and node.rows]


def scans_for_table(scans: list[Scan], table: str) -> list[Scan]:
    """Return the scans that read from the given table's path."""
    return [
        scan
        for scan in scans
        if f"/{table}/" in scan.description or f"/{table}.parquet" in scan.description
    ]
