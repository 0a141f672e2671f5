"""Daily time series. Their size depends on the date range, not on the number of trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_from_unix_date,
    explode,
    isnotnull,
    sequence,
    transform,
    unix_date,
    zeroifnull,
)

from spokehouse.functions.clock import DAY, key_to_date, truncate_key
from spokehouse.operators.summaries import aggregate_trip_totals
from spokehouse.runtime.scratch import materialize

HOLIDAY, EVENT = "holiday", "event"


def aggregate_daily_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``total_trip`` and ``total_duration`` by start date (``trip_date``) and ``keys``."""
    totals_df = aggregate_trip_totals(
        trips, truncate_key("start_time_id", DAY).alias("day_id"), *keys
    )
    return totals_df.withColumn("trip_date", key_to_date("day_id")).drop("day_id")


def count_daily_trips(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` for each ``trip_date`` on which at least one trip started."""
    return aggregate_daily_totals(trips).select(
        "trip_date", col("total_trip").alias("trip_count")
    )


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one ``trip_date`` row per day from ``start_date`` to ``end_date`` inclusive."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return explode(transform(epoch_days, date_from_unix_date)).alias("trip_date")


def join_counts_to_dates(dates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join ``trip_count`` to the dates, filling missing counts with 0."""
    return dates_df.join(counts_df, "trip_date", "left").withColumn(
        "trip_count", zeroifnull("trip_count")
    )


def fill_date_gaps(counts_df: DataFrame) -> DataFrame:
    """Zero-fill the daily counts for missing dates between the first and last date."""
    date_range_df = counts_df.agg(
        F.min("trip_date").alias("first"), F.max("trip_date").alias("last")
    )
    return join_counts_to_dates(
        date_range_df.select(explode_date_range("first", "last")), counts_df
    )


def count_daily_trips_zero_filled(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` for every day from the first start date to the last, scanning the trips once."""
    return fill_date_gaps(materialize(count_daily_trips(trips)))


def with_special_day_flags(df: DataFrame, special_days: DataFrame) -> DataFrame:
    """Add ``is_holiday``, ``is_event`` and ``is_listed``. Duplicate calendar entries count once."""
    flags = {
        "is_holiday": col("kind") == HOLIDAY,
        "is_event": col("kind") == EVENT,
        "is_listed": isnotnull("kind"),
    }
    day_flags_df = special_days.groupBy(col("cal_date").alias("trip_date")).agg(
        *(bool_or(flag).alias(name) for name, flag in flags.items())
    )
    return df.join(day_flags_df, "trip_date", "left").fillna(False, list(flags))
