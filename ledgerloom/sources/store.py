"""A store of partitioned Parquet tables with atomic multi-table commits.

Every transaction writes to new folders, ``<table>/_version=<v>/_partition=<p>``. A small numbered manifest, written
last, lists the folders that currently make up each partition. A job that fails midway therefore leaves the tables
unchanged, and a job can read the partitions it replaces. Nothing is ever overwritten or deleted, and reading a table
is a plain scan of its folders.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import identifier, literals
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.session import bind_to_session, clone_session
from ledgerloom.sources.filesystem import Folder

# The single partition of an unpartitioned table.
_DEFAULT_PARTITION = "all"


class MissingTableError(LookupError):
    """A required table does not exist."""


class ConflictError(RuntimeError):
    """Another job modified a table while this job was writing it."""


@dataclass(frozen=True)
class WriteSpec:
    """A table's write configuration, fixed when the table is created.

    ``partition`` is a SQL expression for each row's partition value, which must be a valid folder name. With an
    ``order``, rows are sorted within each file and, unless written ``in_place``, rebalanced into few files per
    partition. ``options`` are passed to the Parquet writer. ``settings`` are Spark configs that apply only to this
    table's writes and scans.
    """

    partition: str | None = None
    order: list[str] = field(default_factory=list)
    options: dict[str, str] = field(default_factory=dict)
    settings: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class _ManifestEntry(WriteSpec):
    """A table's manifest entry. ``versions`` maps each partition to the versions whose folders hold its rows."""

    folder: str
    schema: dict
    versions: dict[str, list[str]] = field(default_factory=dict)


class Store:
    """The tables under one root folder, which is created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).location
        self._manifests = Folder(spark, f"{self.root}/_manifests")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction and return the stored rows."""
        with self.change() as change:
            return change.replace(name, df)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        version, stride = 0, 1
        while stride:
            exists = self._manifests.exists(_manifest_name(version + stride))
            version, stride = (
                (version + stride, stride * 2) if exists else (version, stride // 2)
            )
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
        tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        return Snapshot(self, version, tables, manifest.get("batches", {}))

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed transactions. Safe to delete while no job uses the store."""
        latest = self.snapshot()
        referenced = {
            folder for name in latest.tables for folder in latest.folders(name)
        }
        return sorted(
            set(Folder(self.spark, self.root).glob("*/_version=*/_partition=*"))
            - referenced
        )

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        base = self.snapshot()
        change = Change(self, base.version, dict(base.tables), dict(base.batches))
        yield change
        entries = {
            name: change.tables.get(name) for name in {*base.tables, *change.tables}
        }
        modified = {
            name: table
            for name, table in entries.items()
            if table != base.tables.get(name)
        }
        new_batches = dict(change.batches.items() - base.batches.items())
        while (modified or new_batches) and not self._try_commit(
            base, modified, new_batches
        ):
            continue

    def _try_commit(
        self,
        base: "Snapshot",
        modified: dict[str, _ManifestEntry | None],
        new_batches: dict[str, int],
    ) -> bool:
        """Try to commit on top of the latest version, so that jobs writing different tables can share a store."""
        latest = self.snapshot()
        conflicts = sorted(
            name
            for name in modified
            if latest.tables.get(name) != base.tables.get(name)
        )
        if conflicts:
            raise ConflictError(
                f"{self.root}: changed by another job meanwhile: {', '.join(conflicts)}"
            )
        tables = {
            name: asdict(table)
            for name, table in {**latest.tables, **modified}.items()
            if table
        }
        manifest = json.dumps(
            {"tables": tables, "batches": {**latest.batches, **new_batches}}
        )
        return self._manifests.create_text(_manifest_name(latest.version + 1), manifest)


@dataclass
class Snapshot:
    """The tables of a store at one version."""

    store: Store
    version: int
    tables: dict[str, _ManifestEntry]
    batches: dict[str, int]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. The folders of pruned partitions are never listed."""
        return self._scan(self._table(name), self.folders(name, partitions), partitions)

    def partitions(self, name: str, df: DataFrame | None = None) -> list[str]:
        """Return the table's partitions, or the partitions that the rows of ``df`` belong to."""
        table = self._table(name)
        if df is None or table.partition is None:
            return sorted(table.versions)
        return sorted(df.selectExpr(f"collect_set({table.partition})").first()[0])

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders of a table, or only those of the given partitions."""
        table = self._table(name)
        selected = sorted(
            table.versions if partitions is None else table.versions.keys() & partitions
        )
        return [
            self._folder(table, version, partition)
            for partition in selected
            for version in table.versions[partition]
        ]

    def _table(self, name: str) -> _ManifestEntry:
        if name not in self.tables:
            raise MissingTableError(f"{self.store.root} has no table {name!r}")
        return self.tables[name]

    def _scan(
        self,
        table: _ManifestEntry,
        folders: list[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(table.schema)
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {column.dataType.simpleString()})" for column in schema
            )
            return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false").toDF(
                *schema.names
            )
        session = clone_session(spark, table.settings) if table.settings else spark
        reader = session.read.schema(
            StructType(list(schema))
            .add("_version", "string")
            .add("_partition", "string")
        )
        df = bind_to_session(
            reader.option("basePath", f"{self.store.root}/{table.folder}").parquet(
                *folders
            ),
            spark,
        )
        # The folders are already pruned. The filter only makes the pruning visible in the query plan.
        filtered = (
            df.filter(f"_partition IN ({literals(partitions)})") if partitions else df
        )
        return filtered.selectExpr(*map(identifier, schema.names))

    def _folder(
        self, table: _ManifestEntry, version: str, partition: str | None = None
    ) -> str:
        folder = f"{self.store.root}/{table.folder}/_version={version}"
        return folder if partition is None else f"{folder}/_partition={partition}"


class Change(Snapshot):
    """A transaction: a writable snapshot that reads its own writes. Different threads may write different tables."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        write_spec: WriteSpec | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Replace the table's entire contents with ``df`` and return the written rows."""
        self.drop(name)
        return self.append(name, df, write_spec, in_place)

    def append(
        self,
        name: str,
        df: DataFrame,
        write_spec: WriteSpec | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. ``write_spec`` applies only if the table is new."""
        spec_fields = asdict(write_spec or WriteSpec())
        table = self.tables.get(name) or _ManifestEntry(
            **spec_fields, folder=name, schema=df.schema.jsonValue()
        )
        version = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        written_partitions = self._write(
            table,
            version,
            df.to(StructType.fromJson(table.schema).toNullable()),
            in_place,
        )
        updated_versions = {
            partition: [*table.versions.get(partition, []), version]
            for partition in written_partitions
        }
        self.tables[name] = replace(table, versions=table.versions | updated_versions)
        return self._scan(
            table,
            [
                self._folder(table, version, partition)
                for partition in written_partitions
            ],
        )

    def rewrite(
        self,
        name: str,
        partitions: Collection[str],
        df: DataFrame,
        in_place: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``. All other partitions keep their folders."""
        table = self._table(name)
        retained_versions = {
            partition: table.versions[partition]
            for partition in table.versions.keys() - partitions
        }
        self.tables[name] = replace(table, versions=retained_versions)
        if partitions:
            self.append(name, df, in_place=in_place)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        write_spec: WriteSpec | None = None,
    ) -> None:
        """Upsert ``df`` by ``key_columns``, which must determine the partition. Key comparison is null-safe."""
        if not (name in self and self.partitions(name)):
            self.append(name, df, write_spec)
            return
        df = checkpoint(df)
        affected_partitions = self.partitions(name, df)
        existing = self.read(name, affected_partitions)
        unchanged = existing.join(
            df,
            [existing[column].eqNullSafe(df[column]) for column in key_columns],
            "left_anti",
        )
        self.rewrite(name, affected_partitions, unchanged.unionByName(df))

    def drop(self, *names: str) -> None:
        """Drop the tables from the manifest if they exist. Their data files are not deleted."""
        for name in names:
            self.tables.pop(name, None)

    def copy(self, source: str, target: str) -> None:
        """Make ``target`` a shallow clone of the current ``source``, without copying data."""
        self.tables[target] = self._table(source)

    def claim_batch(self, stream: str, batch_id: int) -> bool:
        """Record that this transaction applies a stream's micro-batch. Return false if it was already applied."""
        if self.batches.get(stream, -1) >= batch_id:
            return False
        self.batches[stream] = batch_id
        return True

    def _write(
        self, table: _ManifestEntry, version: str, df: DataFrame, in_place: bool
    ) -> list[str]:
        """Write the folders of a new version and return the partitions written."""
        options = {"compression": "zstd", **table.options}
        if table.settings:
            df = bind_to_session(df, clone_session(self.store.spark, table.settings))
        if table.partition is None:
            df.write.options(**options).parquet(
                self._folder(table, version, _DEFAULT_PARTITION)
            )
            return [_DEFAULT_PARTITION]
        df = df.selectExpr("*", f"{table.partition} AS _partition")
        if table.order:
            distributed = df if in_place else df.hint("rebalance", "_partition")
            df = distributed.sortWithinPartitions("_partition", *table.order)
        df.write.options(**options).partitionBy("_partition").parquet(
            self._folder(table, version)
        )
        folders = Folder(self.store.spark, self._folder(table, version)).entries()
        return [
            name.removeprefix("_partition=")
            for name in folders
            if name.startswith("_partition=")
        ]


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"
