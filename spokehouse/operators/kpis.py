"""Ridership KPIs by time period, station and user type.

Each KPI first aggregates the trips by hour, day, station or user type, and runs all remaining steps
on those aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    month,
    rank,
    sequence,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from spokehouse.functions.arithmetic import mean_rounded_to_two_places
from spokehouse.functions.clock import (
    ALL_PERIODS,
    DAY,
    HOUR,
    MONTH,
    YEAR,
    calendar_parts,
    is_weekend,
    key_to_date,
    key_hour,
    period_label,
    season_start,
    truncate_key,
)
from spokehouse.operators.daily import (
    count_daily_trips,
    aggregate_daily_totals,
    count_daily_trips_zero_filled,
    with_special_day_flags,
)
from spokehouse.operators.ordered import with_rank
from spokehouse.operators.stacking import stack
from spokehouse.operators.star import (
    StarSchema,
    explode_trip_endpoints,
    with_station_name,
    with_user_type,
)
from spokehouse.operators.summaries import (
    mean_duration,
    roll_up,
    tally_hours,
    trip_count,
    aggregate_trip_totals,
)
from spokehouse.runtime.scratch import materialize

RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# A 52-week offset aligns year-over-year comparisons on the same weekday.
YOY_OFFSET_DAYS = 364


def _previous_period_value(
    value_column: str, start_column: str, months: Column | int, within: str
) -> Column:
    """Return ``value_column`` from the immediately preceding period, or null if that period has no row."""
    period_window = Window.partitionBy(within).orderBy(start_column)
    is_adjacent = add_months(lag(start_column).over(period_window), months) == col(
        start_column
    )
    return when(is_adjacent, lag(value_column).over(period_window))


def trip_volume(trips: DataFrame) -> DataFrame:
    """Count trips per hour, day, month and year, plus a grand total."""
    periods = stack(
        grain=["hour", "day", "month", "year"],
        period=[period_label("hour_id", grain) for grain in (HOUR, DAY, MONTH, YEAR)],
    )
    period_counts_df = (
        tally_hours(trips)
        .select(periods, "trip_count")
        .groupBy("grain", "period")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    return period_counts_df.union(
        trips.select(lit("total"), lit(ALL_PERIODS), count("*"))
    )


def ridership_trend(trips: DataFrame) -> DataFrame:
    """Count trips per year, month and season, with the change from the previous calendar period."""
    date_column = "trip_date"
    periods = stack(
        grain=["year", "month", "season"],
        months=[12, 1, 3],
        period_start=[
            trunc(date_column, "year"),
            trunc(date_column, "month"),
            season_start(date_column),
        ],
    )
    previous_count = _previous_period_value(
        "trip_count", "period_start", col("months"), within="grain"
    )
    return (
        count_daily_trips(trips)
        .select(periods, "trip_count")
        .groupBy("grain", "months", "period_start")
        .agg(F.sum("trip_count").alias("trip_count"))
        .withColumn("previous_count", zeroifnull(previous_count))
        .withColumn("change", col("trip_count") - col("previous_count"))
        .withColumn("change_pct", try_divide(100.0 * col("change"), "previous_count"))
        .drop("months")
    )


def busiest_hours(trips: DataFrame) -> DataFrame:
    """Rank the hours of the day by trip count. The unpartitioned windows process at most 24 rows."""
    hourly_df = aggregate_trip_totals(trips, key_hour("start_time_id").alias("hour"))
    return hourly_df.select(
        "hour",
        trip_count(),
        rank().over(Window.orderBy(desc("total_trip"))).alias("hour_rank"),
        (col("total_trip") / F.sum("total_trip").over(Window.partitionBy())).alias(
            "share"
        ),
    )


def rolling_trips(trips: DataFrame) -> DataFrame:
    """Return daily trip counts with rolling 7- and 28-day totals and the count 52 weeks earlier.

    Each daily count is exploded to the later dates it contributes to, avoiding a global window.
    """
    day_offset = col("age")
    exploded_df = count_daily_trips_zero_filled(trips).withColumn(
        "age", explode(array_append(sequence(lit(0), lit(27)), YOY_OFFSET_DAYS))
    )

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, col("trip_count")))

    totals_df = exploded_df.groupBy(
        date_add("trip_date", day_offset).alias("trip_date")
    ).agg(
        sum_trips_if(day_offset == 0).alias("own_count"),
        sum_trips_if(day_offset < 7).alias("trips_7d"),
        sum_trips_if(day_offset < 28).alias("trips_28d"),
        zeroifnull(sum_trips_if(day_offset == YOY_OFFSET_DAYS)).alias(
            "trips_year_before"
        ),
    )
    return totals_df.filter(isnotnull("own_count")).withColumnRenamed(
        "own_count", "trip_count"
    )


def event_impact(trips: DataFrame, special_days: DataFrame) -> DataFrame:
    """Compare average daily trips on event days with all other days, per year."""
    daily_df = with_special_day_flags(
        count_daily_trips_zero_filled(trips), special_days
    )
    is_event = col("is_event")
    yearly_df = daily_df.groupBy(year("trip_date").alias("year")).agg(
        count_if(is_event).alias("event_days"),
        count_if(~is_event).alias("other_days"),
        avg(when(is_event, col("trip_count"))).alias("event_avg"),
        avg(when(~is_event, col("trip_count"))).alias("other_avg"),
    )
    return yearly_df.withColumn("lift", try_divide("event_avg", "other_avg"))


def _aggregate_station_usage(trips: DataFrame, period: Column) -> DataFrame:
    """Count starts, ends and their sum (``volume``) by station and trip start ``period``."""
    endpoints_df = explode_trip_endpoints(
        trips.withColumn("period", period), "station_id", keep=("period",)
    )
    return endpoints_df.groupBy("period", "station_id").agg(
        count_if("is_start").alias("starts"),
        count_if(~col("is_start")).alias("ends"),
        count("*").alias("volume"),
    )


def station_usage_rank(star: StarSchema) -> DataFrame:
    """Rank stations by starts plus ends, per year and across all years."""
    measures = ("starts", "ends", "volume")
    periods = explode(array(period_label("period", YEAR), lit(ALL_PERIODS)))
    usage_df = (
        _aggregate_station_usage(star.trips, truncate_key("start_time_id", YEAR))
        .withColumn("period", periods)
        .groupBy("period", "station_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    enriched_df = with_station_name(usage_df, star.stations).select(
        "period", "station_id", "station_name", *measures
    )
    return with_rank(
        materialize(enriched_df), "volume", "usage_rank", within=["period"]
    )


def seasonal_station_shift(trips: DataFrame) -> DataFrame:
    """Rank stations by volume per season, with the rank gain since the previous season."""
    usage_df = _aggregate_station_usage(
        trips, season_start(key_to_date("start_time_id"))
    ).select(col("period").alias("season_start"), "station_id", "volume")
    ranked_df = with_rank(
        materialize(usage_df), "volume", "season_rank", within=["season_start"]
    )
    previous_rank = _previous_period_value(
        "season_rank", "season_start", 3, within="station_id"
    )
    return ranked_df.withColumn("previous_rank", previous_rank).withColumn(
        "rank_gain", col("previous_rank") - col("season_rank")
    )


def peak_congestion_rate(
    star: StarSchema, rush_hours: Sequence[int] = RUSH_HOURS
) -> DataFrame:
    """Compute the percentage of each station's departures that fall in rush hours."""
    departures_df = star.trips.groupBy(col("start_station_id").alias("station_id")).agg(
        count("*").alias("departures"),
        count_if(key_hour("start_time_id").isin(*rush_hours)).alias("rush_departures"),
    )
    congestion_pct = 100.0 * col("rush_departures") / col("departures")
    return with_station_name(departures_df, star.stations).select(
        "station_id",
        "station_name",
        "departures",
        "rush_departures",
        congestion_pct.alias("congestion_pct"),
    )


def _aggregate_daily_by_user_type(star: StarSchema) -> DataFrame:
    daily_df = with_user_type(
        aggregate_daily_totals(star.trips, "user_type_id"), star.user_types
    )
    date_column = "trip_date"
    return daily_df.withColumns(
        {
            "year": year(date_column),
            "month": month(date_column),
            "is_weekend": is_weekend(date_column),
        }
    )


def average_duration(
    star: StarSchema, group_by: Sequence[str] = ("year", "month", "user_type")
) -> DataFrame:
    """Compute overall, weekday and weekend average duration, by any of year, month and user type."""

    def avg_duration_if(condition: Column) -> Column:
        duration_seconds, num_trips = (
            when(condition, col(name)) for name in ("total_duration", "total_trip")
        )
        return mean_rounded_to_two_places(F.sum(duration_seconds), F.sum(num_trips))

    return (
        _aggregate_daily_by_user_type(star)
        .groupBy(*group_by)
        .agg(
            F.sum("total_trip").alias("trip_count"),
            avg_duration_if(lit(True)).alias("avg_duration"),
            avg_duration_if(~col("is_weekend")).alias("weekday_avg"),
            avg_duration_if(col("is_weekend")).alias("weekend_avg"),
        )
    )


def monthly_user_volume(star: StarSchema) -> DataFrame:
    totals_df = aggregate_trip_totals(
        star.trips, *calendar_parts("start_time_id", "year", "month"), "user_type_id"
    )
    return with_user_type(totals_df, star.user_types).select(
        "year", "month", "user_type", trip_count()
    )


def holiday_duration(star: StarSchema, special_days: DataFrame) -> DataFrame:
    """Compute trip count and average duration per user type, for holidays and non-holidays."""
    totals_df = roll_up(
        with_special_day_flags(_aggregate_daily_by_user_type(star), special_days),
        "user_type",
        "is_holiday",
    )
    return totals_df.select("user_type", "is_holiday", trip_count(), mean_duration())


def user_weekend_trend(star: StarSchema) -> DataFrame:
    keys = ("year", "user_type", "is_weekend")
    return roll_up(_aggregate_daily_by_user_type(star), *keys).select(
        *keys, trip_count()
    )


def user_type_distribution(user_segmentation: DataFrame) -> DataFrame:
    """Compute each user type's share of trips per year."""
    year_total = F.sum("trip_count").over(Window.partitionBy("dim_year"))
    return user_segmentation.select(
        col("dim_year").alias("year"),
        col("user_type_name").alias("user_type"),
        "trip_count",
        (col("trip_count") / year_total).alias("share"),
    )
