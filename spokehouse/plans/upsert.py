"""Apply signed changes to a stored table, minimizing the data read and rewritten."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    floor,
    lit,
    log2,
    when,
    zeroifnull,
)

from spokehouse.model.star import SIGN_COLUMN
from spokehouse.model.table import Table
from spokehouse.operators.merge import (
    UpdateCondition,
    apply_changes,
    if_changed,
    get_removed_rows,
    compute_upsert_changes,
)
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.session import using_setting
from spokehouse.runtime.sieve import (
    split_by_bloom_filter,
    split_by_bloom_filter_if_large,
)
from spokehouse.sources.store import PendingSnapshot, TableStore, partition_name

# When a partition is rewritten, files below this size are compacted together with its new rows.
SMALL_FILE_BYTES = 128 << 10

# Input split size for copying larger files, small enough for a task to sort without spilling.
COPIED_BYTES_PER_TASK = 16 << 20


def change_counts(table: Table) -> list[Column]:
    """Return the aggregate expressions for the :class:`Changes` metrics, observed while signed rows are written."""
    is_removed = col(SIGN_COLUMN) < 0
    return [
        zeroifnull(F.sum(SIGN_COLUMN)).alias("inserted"),
        count_if(is_removed).alias("updated"),
        collect_set(when(is_removed, partition_name(table))).alias(
            "partitions_losing_rows"
        ),
    ]


@dataclass(frozen=True)
class Changes:
    """Materialized signed changes for one table, with insert and update counts."""

    table: Table
    rows: DataFrame
    inserted: int
    updated: int
    partitions_losing_rows: list[str]

    @classmethod
    def of(cls, table: Table, changes_df: DataFrame) -> "Changes":
        observation = Observation()
        materialized_df = materialize(
            changes_df.select(*table.columns, SIGN_COLUMN).observe(
                observation, *change_counts(table)
            )
        )
        return cls(table, materialized_df, **observation.get)

    @property
    def is_empty(self) -> bool:
        return not (self.inserted or self.updated)


def write_changes(store: TableStore, changes: Changes) -> PendingSnapshot:
    """Write a pending snapshot of the table with ``changes`` applied.

    Only partitions with removed rows are rewritten, and those left empty are dropped. New rows for
    other partitions are appended. Rows that the Bloom filter shows to be unchanged are copied
    without a shuffle, since they are already grouped by partition.
    """
    table = changes.table
    partitions_to_rewrite = changes.partitions_losing_rows
    if changes.is_empty:
        return store.current(table)
    existing_df = store.read(table, partitions_to_rewrite)
    if not (table.partition_by and partitions_to_rewrite):
        return store.write(
            table,
            apply_changes(existing_df, changes.rows, table.key),
            supersedes=partitions_to_rewrite,
        )

    in_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
    candidates_df, unchanged_df = split_by_bloom_filter(
        existing_df.filter(~in_small_file),
        get_removed_rows(changes.rows).select(*table.key),
        changes.updated,
    )
    merged_df = apply_changes(
        candidates_df.unionByName(existing_df.filter(in_small_file)),
        changes.rows,
        table.key,
    )
    output_df = merged_df.hint("rebalance", *table.partition_by).unionByName(
        unchanged_df
    )
    with using_setting(
        output_df.sparkSession,
        "spark.sql.files.maxPartitionBytes",
        str(COPIED_BYTES_PER_TASK),
    ):
        return store.write(
            table, output_df, supersedes=partitions_to_rewrite, laid_out=True
        )


def build_id_range_filter(ids: DataFrame) -> Column:
    """Build a range predicate for data skipping that covers every value in the single-column ``ids``.

    Ids increase over time, so a batch has many recent ids and a few old ones. They are bucketed by
    the log2 of their distance from the maximum id, so there are at most 65 ranges, and a correction
    to an old record adds its own narrow range.
    """
    (column,) = ids.columns
    (max_id,) = ids.dropna().orderBy(desc(column)).first() or (0,)
    bucket = floor(log2(lit(float(max_id)) - col(column) + 1))
    bounds = ids.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (col(column).between(low, high) for _, low, high in bounds), lit(False)
    )


def stored_matches(store: TableStore, table: Table, ids: DataFrame) -> DataFrame:
    """Return the stored rows that match ``ids``, whose single column is the join key.

    A corrected trip may be in any monthly partition, so all are scanned, reading only the join key
    within the ranges covered by ``ids``. Full rows are then read from the matching partitions and
    semi-joined to the matched ids. If there are too many to broadcast, a Bloom filter is applied first.
    """
    (join_key,) = ids.columns
    existing_df = store.read(table)
    if not store.folders(table):
        return existing_df
    in_range = build_id_range_filter(ids)
    observation = Observation()
    key_scan_df = (
        existing_df.filter(in_range)
        .select(join_key, *table.partition_by)
        .join(ids, join_key, "left_semi")
    )
    metrics = collect_set(partition_name(table)).alias("partitions"), count("*").alias(
        "rows"
    )
    matched_ids = materialize(key_scan_df.observe(observation, *metrics)).select(
        join_key
    )
    pruned_df = store.read(table, observation.get["partitions"]).filter(in_range)
    candidates_df, _ = split_by_bloom_filter_if_large(
        pruned_df, matched_ids, observation.get["rows"]
    )
    matched_df = candidates_df.join(matched_ids.distinct(), join_key, "left_semi")
    return materialize(matched_df.select(*table.columns))


def write_upsert(
    store: TableStore,
    table: Table,
    source_df: DataFrame,
    replace: UpdateCondition = if_changed,
) -> PendingSnapshot:
    """Upsert ``source_df`` on the table's single-column key and return the pending snapshot."""
    existing_df = stored_matches(store, table, source_df.select(*table.key))
    return write_changes(
        store,
        Changes.of(
            table, compute_upsert_changes(existing_df, source_df, table.key, replace)
        ),
    )
