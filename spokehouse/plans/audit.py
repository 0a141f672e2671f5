"""Load audit logging and table storage metrics."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from spokehouse.model.star import LOAD_AUDIT, STAR_TABLES, TABLE_DICTIONARY
from spokehouse.model.table import Table
from spokehouse.operators.stacking import union_all
from spokehouse.plans.upsert import Changes
from spokehouse.sources.store import PendingSnapshot, TableStore

BYTES_PER_MB = 1 << 20


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadMetadata:
    """Identifiers and timestamp of a load."""

    load_no: int
    batch_no: int
    loaded_at: datetime


def _create_local_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    arrow_table = pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows])
    return spark.createDataFrame(arrow_table, table.schema).coalesce(1)


def build_table_dictionary(spark: SparkSession, created_at: datetime) -> DataFrame:
    rows = ((table.name, table.description, created_at, None) for table in STAR_TABLES)
    return _create_local_df(spark, TABLE_DICTIONARY, rows)


def write_dictionary(
    store: TableStore, metadata: LoadMetadata, changes: Sequence[Changes]
) -> PendingSnapshot:
    """Return a pending table dictionary snapshot, setting ``updated_at`` to the load time for changed tables only."""
    changed_tables = [change.table.name for change in changes if not change.is_empty]
    if not store.has(TABLE_DICTIONARY):
        dictionary_df = build_table_dictionary(store.spark, metadata.loaded_at)
    elif changed_tables:
        dictionary_df = store.read(TABLE_DICTIONARY)
    else:
        return store.current(TABLE_DICTIONARY)
    loaded_at = lit(metadata.loaded_at.isoformat()).cast("timestamp_ntz")
    updated_at = when(col("table_name").isin(changed_tables), loaded_at).otherwise(
        col("updated_at")
    )
    return store.write(
        TABLE_DICTIONARY, dictionary_df.withColumn("updated_at", updated_at)
    )


def write_audit(
    store: TableStore, metadata: LoadMetadata, changes: Sequence[Changes]
) -> PendingSnapshot:
    """Write a pending audit table snapshot that appends one row per loaded table."""
    audit_rows = (
        (
            metadata.load_no,
            metadata.batch_no,
            change.table.name,
            change.inserted,
            change.updated,
            metadata.loaded_at,
        )
        for change in changes
    )
    return store.write(
        LOAD_AUDIT, _create_local_df(store.spark, LOAD_AUDIT, audit_rows), supersedes=()
    )


def get_load_history(store: TableStore) -> DataFrame:
    """Return insert and update counts per load and table, with the batch and time of the last change.

    A load that was interrupted and rerun appears once, with counts summed across attempts.
    """
    has_changes = col("inserted") + col("updated") > 0
    loads_df = (
        store.read(LOAD_AUDIT)
        .groupBy("load_no", "batch_no", "table_name")
        .agg(
            F.max(when(has_changes, struct("batch_no", "loaded_at"))).alias("change"),
            F.sum("inserted").alias("inserted"),
            F.sum("updated").alias("updated"),
        )
    )
    history_window = Window.partitionBy("table_name").orderBy(
        "load_no", "change.loaded_at"
    )
    last_change = last("change", ignorenulls=True).over(history_window)
    return loads_df.withColumns(
        {
            "last_changed_batch": last_change["batch_no"],
            "updated_at": last_change["loaded_at"],
        }
    ).drop("change")


def _get_file_stats(store: TableStore, snapshot: PendingSnapshot) -> DataFrame:
    """Return the table, partition, row ``count`` and ``file_size`` of each data file in the snapshot."""
    table, df = snapshot.table, store.read(snapshot)
    partition_format = {0: "all", 1: "%04d", 2: "%04d-%02d"}[len(table.partition_by)]
    file_cols = (
        ("_metadata.file_path", "_metadata.file_size")
        if snapshot.writes
        else (lit(0).alias("file_size"),)
    )
    return (
        df.groupBy(*table.partition_by, *file_cols)
        .count()
        .select(
            lit(table.name).alias("table_name"),
            format_string(partition_format, *table.partition_by).alias(
                "partition_name"
            ),
            "count",
            "file_size",
        )
    )


def _aggregate_file_stats(file_stats_dfs: Iterable[DataFrame]) -> DataFrame:
    return (
        union_all(file_stats_dfs)
        .groupBy("table_name", "partition_name")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            (F.sum("file_size") / BYTES_PER_MB).alias("size_mb"),
        )
    )


def get_storage_usage(store: TableStore, tables: Iterable[Table]) -> DataFrame:
    """Scan the current data files for row count, file count and size in MB per table and non-empty partition."""
    return _aggregate_file_stats(
        _get_file_stats(store, store.current(table)) for table in tables
    )


def get_disk_usage(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Return ``live_rows``, ``disk_rows`` and ``size_mb`` per table and partition.

    ``disk_rows`` and ``size_mb`` cover all files on disk, including those outside the current snapshot.
    """
    live_df = get_storage_usage(store, tables).select(
        "table_name", "partition_name", col("row_count").alias("live")
    )
    on_disk_df = _aggregate_file_stats(
        _get_file_stats(store, store.on_disk(table)) for table in tables
    )
    return on_disk_df.join(live_df, ["table_name", "partition_name"], "left").select(
        "table_name",
        "partition_name",
        zeroifnull("live").alias("live_rows"),
        col("row_count").alias("disk_rows"),
        "size_mb",
    )
