"""Profile a source feed before loading and reconcile it against the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.clock import calendar_parts
from spokehouse.functions.parsing import (
    DECIMAL,
    DIGITS,
    empty_as_null,
    matches,
    parse_id,
    parse_minute,
)
from spokehouse.model.staging import TRIP_COLUMNS
from spokehouse.model.star import DIGIT_LIMITS, NULL_TEXT
from spokehouse.operators.facts import TRIP_VALUE_COLUMNS, with_time_keys
from spokehouse.operators.ordered import with_rank
from spokehouse.operators.star import (
    ROUTE_COLUMNS,
    StarSchema,
    explode_trip_endpoints,
    with_user_type,
)
from spokehouse.runtime.scratch import materialize

PREVIEW_ROWS = 9


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows without a full scan."""
    return df.limit(num_rows)


def sort_by_raw_start_time(raw_df: DataFrame) -> DataFrame:
    """Sort records by unparsed start time, with missing values last, and add ``sort_rank``."""
    keyed_df = raw_df.withColumn("_text", coalesce("start_time", lit("")))
    ranked_df = with_rank(
        keyed_df, "_text", "sort_rank", order=[col("_text") == "", "_text"]
    )
    # Salt the sort key with the partition ID so a skewed start time can be split across tasks.
    salted_df = ranked_df.withColumn("_lane", spark_partition_id())
    return salted_df.orderBy("sort_rank", "_lane").select("sort_rank", *raw_df.columns)


def _has_valid_format(column_name: Column, value: Column) -> Column:
    return (
        when(
            column_name.isin("trip_id", *ROUTE_COLUMNS, "bike_id"),
            matches(value, DIGITS),
        )
        .when(column_name == "trip_duration", matches(value, DECIMAL))
        .when(
            column_name.isin("start_time", "end_time"), parse_minute(value).isNotNull()
        )
        .otherwise(True)
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return missing, ``NULL``, invalid and distinct counts and max byte length per load and raw column.

    Values are pre-aggregated, so each distinct string is validated and shuffled once.
    """
    unpivoted_df = raw_df.unpivot("load_year", TRIP_COLUMNS, "column_name", "value")
    value_counts_df = unpivoted_df.groupBy(
        "load_year", "column_name", empty_as_null("value").alias("value")
    ).count()
    value = col("value")
    is_populated = value != NULL_TEXT

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts_df.groupBy("load_year", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("missing_count"),
        count_rows_where(value == NULL_TEXT).alias("null_text_count"),
        count_rows_where(
            is_populated & ~_has_valid_format(col("column_name"), value)
        ).alias("invalid_count"),
        count_if(is_populated).alias("distinct_count"),
        F.max(when(is_populated, octet_length(value))).alias("max_bytes"),
    )


def profile_station_names(raw_df: DataFrame) -> DataFrame:
    """Return each station's names across both trip endpoints, with counts and first and last load years."""
    endpoints_df = explode_trip_endpoints(
        raw_df, "station_id", "station_name", keep=("load_year",)
    )
    valid_df = endpoints_df.withColumn(
        "station_id", parse_id("station_id", DIGIT_LIMITS["start_station_id"])
    ).filter(isnotnull("station_id") & ~col("station_name").isin("", NULL_TEXT))
    name_stats_df = materialize(
        valid_df.groupBy("station_id", "station_name").agg(
            count("*").alias("mention_count"),
            F.min("load_year").alias("first_year"),
            F.max("load_year").alias("last_year"),
        )
    )
    name_counts_df = name_stats_df.groupBy("station_id").agg(
        count("*").alias("name_count")
    )
    return name_stats_df.join(name_counts_df, "station_id")


def reconcile(feed_df: DataFrame, star: StarSchema) -> DataFrame:
    """Count trips per start month that match, differ, or exist only in the feed or the fact table.

    ``feed_df`` must have one typed row per trip ID. Fact rows are deduplicated by source ID, keeping
    the latest.
    """
    latest_record = F.max(struct("fact_trip_id", *TRIP_VALUE_COLUMNS, "user_type_id"))
    latest_df = (
        star.trips.groupBy("trip_id")
        .agg(latest_record.alias("row"))
        .select("trip_id", "row.*")
    )
    comparison_struct = struct(*TRIP_VALUE_COLUMNS, "user_type")
    source_df = with_time_keys(feed_df).select(
        "trip_id", comparison_struct.alias("feed")
    )
    target_df = with_user_type(latest_df, star.user_types, "left").select(
        "trip_id", comparison_struct.alias("stored")
    )
    status = (
        when(isnull("stored"), "feed_only")
        .when(isnull("feed"), "stored_only")
        .when(col("feed") == col("stored"), "equal")
        .otherwise("different")
    )
    start_time_key = coalesce("feed.start_time_id", "stored.start_time_id")
    return (
        source_df.join(target_df, "trip_id", "full")
        .groupBy(
            *calendar_parts(start_time_key, "year", "month", prefix="start_"),
            status.alias("status")
        )
        .agg(
            count("*").alias("trip_count"),
            zeroifnull(F.sum("feed.trip_duration")).alias("feed_seconds"),
            zeroifnull(F.sum("stored.trip_duration")).alias("stored_seconds"),
        )
    )
