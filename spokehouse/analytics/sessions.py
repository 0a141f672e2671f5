"""Sessionize trips into periods of near-continuous use per bike."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, greatest, lit

from spokehouse.analytics.fleet import filter_known_bikes
from spokehouse.functions.clock import (
    add_seconds,
    key_to_seconds,
    key_to_timestamp,
    time_key,
)

SESSION_GAP_SECONDS = 1800


def build_single_trip_sessions(trips: DataFrame) -> DataFrame:
    """Build one session per trip on a known bike. Negative durations are clamped to 0."""
    seconds = greatest("trip_duration", lit(0)).cast("long")
    start = key_to_timestamp("start_time_id")
    return filter_known_bikes(trips).select(
        "bike_id",
        start.alias("session_start"),
        add_seconds(start, seconds).alias("session_end"),
        lit(1).cast("long").alias("trip_count"),
        seconds.alias("total_duration"),
    )


def _aggregate_sessions(sessions: DataFrame, group_col: str) -> DataFrame:
    aggregated = sessions.groupBy("bike_id", group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_duration").alias("total_duration"),
    )
    return aggregated.drop(group_col)


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each bike's sessions that overlap or are at most ``gap_seconds`` apart.

    Merging incrementally gives the same result as merging all at once. Sessions that start in the same
    ``gap_seconds`` time bucket always merge, so they are pre-aggregated before the shuffle. This limits
    the window's input to one row per bike and bucket (48 a day by default), regardless of trip count.
    """
    time_bucket = floor(key_to_seconds(time_key("session_start")) / max(gap_seconds, 1))
    bike_window = Window.partitionBy("bike_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        bike_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        _aggregate_sessions(sessions.withColumn("slot", time_bucket), "slot")
        .withColumn(
            "opens",
            col("session_start") > add_seconds(max_previous_end, lit(gap_seconds)),
        )
        .withColumn("session_no", count_if("opens").over(bike_window))
    )
    return _aggregate_sessions(numbered, "session_no")
