"""Table storage based on the write-audit-publish pattern.

Plain files cannot be overwritten safely in place: a partial overwrite loses the existing rows.
Each write therefore goes to a new directory, and a small JSON index lists the current directories::

    <root>/fact_trip/write=<id>/start_year=2021/start_month=3/part-*.parquet
    <root>/_index/000000000042.json

Publishing commits the next index file. Writes are invisible until then, so a failed job can safely
be rerun and related tables are updated atomically. Superseded files remain readable until
:meth:`TableStore.reclaim` deletes them. A store supports only one writing job at a time.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spokehouse.model.table import Table
from spokehouse.runtime.filesystem import Folder, unique_name
from spokehouse.runtime.scratch import scratch_path, write_partitioned
from spokehouse.sources import catalog

# Name of the single partition of an unpartitioned table.
WHOLE_TABLE = ""

MAX_WRITES_PER_PARTITION = 16

# Number of its own index files that a run retains for readers opening the store concurrently.
RETAINED_INDEX_FILES = 4

# Subdirectories for the accepted and rejected rows of a conditional write.
_KEPT, _ASIDE = "/kept=true", "/kept=false"


@dataclass(frozen=True)
class PendingSnapshot:
    """A table snapshot to publish, mapping each partition to the writes that contain its rows."""

    table: Table
    writes: Mapping[str, list[str]]


def partition_name(table: Table) -> Column:
    """The partition to which a row belongs, such as ``start_year=2021/start_month=3``."""
    segments = [f"'{name}=' || {name}" for name in table.partition_by]
    return expr(" || '/' || ".join(segments)) if segments else lit(WHOLE_TABLE)


def partitions_of(table: Table, rows: DataFrame) -> list[str]:
    """Collect the distinct partition names of ``rows``: one per month or year, regardless of row count."""
    partitions_df = rows.select(*table.partition_by).distinct()
    return [name for (name,) in partitions_df.select(partition_name(table)).collect()]


def in_file_order(table: Table, rows: DataFrame) -> DataFrame:
    """Sort rows within each Spark partition to match the table's file sort order."""
    return (
        rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        if table.sort_by
        else rows
    )


def lay_out(table: Table, rows: DataFrame) -> DataFrame:
    """Shuffle rows by table partition or bucket and sort them; large partitions are split across tasks."""
    if table.partition_by:
        rows = rows.hint("rebalance", *table.partition_by)
    if table.buckets:
        rows = rows.repartition(table.buckets, *table.key)
    return in_file_order(table, rows)


def _index_name(version: int) -> str:
    return f"_index/{version:012d}.json"


class TableStore:
    """The latest published state of the tables under a root directory.

    ``marks`` are progress markers committed with the tables, such as the last applied batch id.
    Once the store is attached to a catalog ``database``, publishing also updates the catalog locations.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._index = {"version": 0, "tables": {}, "marks": {}, "database": None}
        self._shown: dict[str, dict[str, str]] = {}
        if index_files := self.root.glob("_index/*.json"):
            self._index |= json.loads(self.root.read_text(index_files[-1]))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in scratch space."""
        return cls(spark, scratch_path(spark))

    def reopen(self) -> "TableStore":
        """Return a new instance of this store, loaded from the latest index on disk."""
        return TableStore(self.spark, self.root.location)

    @property
    def marks(self) -> Mapping[str, int]:
        return self._index["marks"]

    @property
    def database(self) -> str | None:
        return self._index["database"]

    def has(self, table: Table) -> bool:
        return table.name in self._index["tables"]

    def current(self, table: Table) -> PendingSnapshot:
        return PendingSnapshot(table, self._index["tables"].get(table.name, {}))

    def folders(
        self, table: Table | PendingSnapshot, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the data directories of a table or snapshot, optionally limited to ``partitions``."""
        snapshot = table if isinstance(table, PendingSnapshot) else self.current(table)
        return [
            (self.root / f"{snapshot.table.name}/{write_dir}/{partition}").rstrip("/")
            for partition in (snapshot.writes if partitions is None else partitions)
            for write_dir in snapshot.writes.get(partition, ())
        ]

    def read(
        self, table: Table | PendingSnapshot, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table or snapshot with its declared schema. A table that was never written is empty."""
        paths = self.folders(table, partitions)
        table = table.table if isinstance(table, PendingSnapshot) else table
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema).options(**table.file_options)
        if table.partition_by:
            reader = reader.option("basePath", self.root / table.name)
        return reader.load(paths, table.file_format).select(*table.columns)

    def read_added(self, snapshot: PendingSnapshot) -> DataFrame:
        """Read only the writes that a pending snapshot adds to the current table."""
        current_writes = self.current(snapshot.table).writes
        added_writes = {
            partition: [
                write_dir
                for write_dir in writes
                if write_dir not in current_writes.get(partition, ())
            ]
            for partition, writes in snapshot.writes.items()
        }
        return self.read(PendingSnapshot(snapshot.table, added_writes))

    def _new_write(self, table: Table) -> tuple[str, str]:
        """Reserve a new write directory for the table and return its name and location."""
        write_dir = f"write=v{self._index['version'] + 1}-{unique_name()}"
        return write_dir, self.root.claim(f"{table.name}/{write_dir}")

    def write(
        self,
        table: Table,
        rows: DataFrame,
        supersedes: Collection[str] | None = None,
        laid_out: bool = False,
    ) -> PendingSnapshot:
        """Stage rows in a new directory without publishing them.

        By default the rows replace the whole table. If ``supersedes`` is given, they replace only those
        partitions and are appended to any others. Set ``laid_out`` to write without a shuffle.
        """
        rows = table.conform(rows)
        write_dir, location = self._new_write(table)
        writer = (in_file_order if laid_out else lay_out)(table, rows).write.options(
            **table.file_options
        )
        writer.save(location, table.file_format, partitionBy=list(table.partition_by))
        if table.buckets:
            self._name_buckets(f"{table.name}/{write_dir}")

        writes = {}
        if supersedes is not None:
            current = self.current(table).writes
            writes = {
                partition: current[partition]
                for partition in current
                if partition not in supersedes
            }
        for partition in self._partitions_written(table, write_dir):
            writes[partition] = [*writes.get(partition, ()), write_dir]
        return PendingSnapshot(table, writes)

    @contextmanager
    def write_where(
        self, table: Table, rows: DataFrame, condition: Column
    ) -> Iterator[tuple[PendingSnapshot, DataFrame]]:
        """Split rows in one pass, staging those that match ``condition`` as an unpartitioned table.

        Yields the pending snapshot and the rejected rows. The latter are only readable inside the block.
        """
        write_dir, location = self._new_write(table)
        write_partitioned(rows.withColumn("kept", condition), "kept", location)
        path = f"{table.name}/{write_dir}"
        snapshot = PendingSnapshot(
            table,
            (
                {WHOLE_TABLE: [write_dir + _KEPT]}
                if self.root.exists(path + _KEPT)
                else {}
            ),
        )
        has_rejects = self.root.exists(path + _ASIDE)
        yield snapshot, (
            self.spark.read.schema(rows.schema).parquet(location + _ASIDE)
            if has_rejects
            else rows.limit(0)
        )
        self.root.remove_own(path + _ASIDE if snapshot.writes else path)

    def publish(
        self, *snapshots: PendingSnapshot, marks: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit the snapshots and progress markers."""
        if self.database:
            # The catalog supports only one location per partition.
            snapshots = [
                self._gathered(snapshot, max_writes=1) for snapshot in snapshots
            ]
        tables = {snapshot.table.name: snapshot.writes for snapshot in snapshots}
        self._add_index(
            tables={**self._index["tables"], **tables},
            marks={**self.marks, **(marks or {})},
        )
        if self.database:
            self.show(self.database, [snapshot.table for snapshot in snapshots])

    def attach(self, database: str, tables: Iterable[Table]) -> None:
        """Register the given tables, and any published later, in a catalog database."""
        self._add_index(database=database)
        self.publish(*(self.current(table) for table in tables if self.has(table)))

    def show(self, database: str, tables: Iterable[Table]) -> None:
        """Sync the catalog with the current data locations. Each partition must have exactly one directory."""
        catalog.create_database(
            self.spark, database, self.root / f"_databases/{unique_name()}"
        )
        for table in tables:
            name = catalog.qualified_name(database, table)
            partition_paths = dict(
                zip(self.current(table).writes, self.folders(table), strict=True)
            )
            table_dir = Folder(
                self.spark, partition_paths.get(WHOLE_TABLE, self.root / "_empty")
            )
            table_dir.create()
            # Recreate entries that this instance did not register, as another process may have changed the table.
            if name not in self._shown or not self.spark.catalog.tableExists(name):
                catalog.drop_table(self.spark, database, table)
                catalog.create_table(self.spark, name, table, table_dir.location)
                self._shown[name] = {}
            if table.partition_by:
                catalog.sync_partitions(
                    self.spark, name, self._shown.pop(name), partition_paths
                )
            else:
                catalog.set_table_location(self.spark, name, table_dir.location)
            self._shown[name] = partition_paths

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, publish it and read it back."""
        self.publish(self.write(table, rows))
        return self.read(table)

    def clear(self, *tables: Table) -> None:
        """Truncate the tables by publishing empty snapshots."""
        self.publish(*(PendingSnapshot(table, {}) for table in tables))

    def discard(self, *tables: Table) -> None:
        """Truncate the tables and delete any of their current files that this run wrote."""
        snapshots = [self.current(table) for table in tables]
        self.clear(*tables)
        for snapshot in snapshots:
            for write_dir in {
                write_dir for writes in snapshot.writes.values() for write_dir in writes
            }:
                self.root.remove_own(
                    f"{snapshot.table.name}/{write_dir.removesuffix(_KEPT)}"
                )

    def compact(self, table: Table, max_writes: int = MAX_WRITES_PER_PARTITION) -> None:
        """Compact each partition with more than ``max_writes`` writes into one sorted directory."""
        if (
            compacted := self._gathered(self.current(table), max_writes)
        ) != self.current(table):
            self.publish(compacted)

    def forget(self, tables: Collection[Table], marks: Collection[str] = ()) -> None:
        """Drop the given tables and progress markers from the store, if they exist."""
        names = {table.name for table in tables}
        for table in tables if self.database else ():
            catalog.drop_table(self.spark, self.database, table)
        self._add_index(
            tables={
                name: writes
                for name, writes in self._index["tables"].items()
                if name not in names
            },
            marks={
                name: value for name, value in self.marks.items() if name not in marks
            },
        )

    def on_disk(self, table: Table) -> PendingSnapshot:
        """Return a snapshot of every write in the table's directory, whether or not it is current."""
        writes = {}
        for path in self.root.glob(f"{table.name}/write=*"):
            write_dir = path.removeprefix(f"{table.name}/") + (
                _KEPT if self.root.exists(path + _KEPT) else ""
            )
            for partition in self._partitions_written(table, write_dir):
                writes.setdefault(partition, []).append(write_dir)
        return PendingSnapshot(table, writes)

    def superseded(self, table: Table) -> list[str]:
        """Return the table's unreferenced directories, including any that a running job is still writing."""
        return [self.root / path for path in self._unused(table, table.partition_by)]

    def reclaim(self, tables: Iterable[Table]) -> list[str]:
        """Delete this run's superseded directories and index files, and return the deleted directories.

        Call only while no job is writing; DataFrames over older snapshots become unreadable. Files
        from earlier runs are never deleted here and are still listed by :meth:`superseded`.
        """
        removed = []
        for table in tables:
            for levels in dict.fromkeys([(), table.partition_by]):
                removed += [
                    self.root / path
                    for path in self._unused(table, levels)
                    if self.root.remove_own(path)
                ]
        for path in self.root.glob("_index/*.json")[:-1]:
            self.root.remove_own(path)
        return removed

    def _unused(self, table: Table, levels: Iterable[str]) -> list[str]:
        """List write directories, or their partitions at ``levels``, that the latest snapshot does not use."""
        pattern = "/".join([table.name, "write=*", *(f"{name}=*" for name in levels)])
        if not (candidates := self.root.glob(pattern)):
            return []
        current_segments = (
            path.removeprefix(self.root / "").split("/")
            for path in self.reopen().folders(table)
        )
        in_use = {
            "/".join(segments[: pattern.count("/") + 1])
            for segments in current_segments
        }
        return [path for path in candidates if path not in in_use]

    def _gathered(self, snapshot: PendingSnapshot, max_writes: int) -> PendingSnapshot:
        table = snapshot.table
        fragmented = [
            name for name, writes in snapshot.writes.items() if len(writes) > max_writes
        ]
        if not fragmented:
            return snapshot
        df = self.read(snapshot, fragmented)
        compacted = self.write(
            table, df if table.partition_by else df.hint("rebalance")
        )
        return PendingSnapshot(table, {**snapshot.writes, **compacted.writes})

    def _name_buckets(self, write_path: str) -> None:
        """Append the bucket id to each file name, where Spark expects it.

        Task N writes bucket N because repartitioning and bucketing use the same hash function.
        """
        for path in self.root.glob(f"{write_path}/part-*"):
            stem, _, extensions = path.rpartition("/")[2].partition(".")
            self.root.move(
                path, f"{write_path}/{stem}_{stem.split('-')[1]}.{extensions}"
            )

    def _partitions_written(self, table: Table, write_dir: str) -> list[str]:
        if not table.partition_by:
            return [WHOLE_TABLE]
        prefix = f"{table.name}/{write_dir}/"
        pattern = "/".join(f"{name}=*" for name in table.partition_by)
        return [path.removeprefix(prefix) for path in self.root.glob(prefix + pattern)]

    def _add_index(self, **changes) -> None:
        """Commit the next index version.

        Raises FileExistsError if another writer has published since this store was opened.
        """
        version = self._index["version"] + 1
        if (latest := max(self.root.glob("_index/*.json"), default="")) >= _index_name(
            version
        ):
            raise FileExistsError(self.root / latest)
        index = {**self._index, **changes, "version": version}
        self.root.create_text(_index_name(version), json.dumps(index))
        self._index = index
        self.root.remove_own(_index_name(version - RETAINED_INDEX_FILES))
