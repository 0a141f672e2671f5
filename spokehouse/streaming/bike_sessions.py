"""Incrementally sessionize a stream of trips by bike."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.analytics.sessions import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    build_single_trip_sessions,
)
from spokehouse.functions.clock import add_seconds
from spokehouse.model.table import BIGINT, INT, TIMESTAMP, Field, Table
from spokehouse.operators.merge import diff_tables
from spokehouse.plans.upsert import Changes, write_changes
from spokehouse.runtime.scratch import materialize
from spokehouse.sources.store import PendingSnapshot, TableStore
from spokehouse.streaming.runner import publish_each_batch

BIKE_SESSION = Table(
    "bike_session",
    "Spells of nearly continuous use of a bike",
    (
        Field("bike_id", BIGINT, "The bike"),
        Field("session_start", TIMESTAMP, "Earliest start of the session's trips"),
        Field("session_end", TIMESTAMP, "Latest finish of the session's trips"),
        Field("trip_count", BIGINT, "Number of trips"),
        Field("total_duration", BIGINT, "Seconds of all the trips together"),
        Field("end_year", INT, "Year in which the session ends"),
        Field("end_month", INT, "Month in which the session ends"),
    ),
    key=("bike_id", "session_start"),
    partition_by=("end_year", "end_month"),
    sort_by=("bike_id", "session_start"),
)


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month


def _find_merge_candidates(
    existing_sessions: DataFrame, new_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return existing sessions that could merge with new ones, pruning earlier monthly partitions."""
    time_bounds = new_sessions.groupBy("bike_id").agg(
        add_seconds(F.min("session_start"), lit(-gap_seconds)).alias("earliest"),
        add_seconds(F.max("session_end"), lit(gap_seconds)).alias("latest"),
    )
    first_month = time_bounds.agg(
        F.min(_month_number(F.year("earliest"), F.month("earliest")))
    ).first()[0]
    return (
        existing_sessions.filter(
            _month_number(col("end_year"), col("end_month")) >= lit(first_month)
        )
        .join(time_bounds, "bike_id")
        .filter(
            (col("session_end") >= col("earliest"))
            & (col("session_start") <= col("latest"))
        )
        .select(*new_sessions.columns)
    )


def track_sessions(
    trips: DataFrame, store: TableStore, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Merge a stream of keyed trips into ``bike_session``.

    Spark's session windows require a watermark, which would drop late trips and delay each bike's last
    session. Using the table as state instead lets a late trip still merge two existing sessions.
    """

    def sessionize(batch_df: DataFrame) -> DataFrame:
        return merge_sessions(build_single_trip_sessions(batch_df), gap_seconds)

    def write_batch(new_sessions: DataFrame) -> list[PendingSnapshot]:
        candidates = materialize(
            _find_merge_candidates(store.read(BIKE_SESSION), new_sessions, gap_seconds)
        )
        changes = diff_tables(
            candidates,
            merge_sessions(candidates.union(new_sessions), gap_seconds),
            BIKE_SESSION.key,
        )
        changes_with_month = changes.withColumns(
            {"end_year": F.year("session_end"), "end_month": F.month("session_end")}
        )
        return [write_changes(store, Changes.of(BIKE_SESSION, changes_with_month))]

    return publish_each_batch(trips, store, BIKE_SESSION.name, sessionize, write_batch)
