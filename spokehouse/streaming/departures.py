"""Count departures per station and hour, handling duplicate and late-arriving raw records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.clock import HOUR, key_to_timestamp, time_key, truncate_key
from spokehouse.functions.parsing import parse_id, parse_minute
from spokehouse.model.star import DIGIT_LIMITS, START_MONTH_COLUMNS, START_MONTH_FIELDS
from spokehouse.model.table import BIGINT, TIMESTAMP, Field, Table
from spokehouse.operators.star import with_start_month
from spokehouse.operators.summaries import merge_aggregates
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.runtime.scratch import materialize
from spokehouse.sources.store import PendingSnapshot, TableStore, partitions_of
from spokehouse.streaming.runner import publish_each_batch

HOURLY_DEPARTURE = Table(
    "hourly_departure",
    "Different trips that left each station in each hour",
    (
        Field("station_id", BIGINT, "The station"),
        Field("hour_start", TIMESTAMP, "The hour's first minute on the wall clock"),
        Field("trip_count", BIGINT, "Number of different trip ids"),
        *START_MONTH_FIELDS,
    ),
    key=("station_id", "hour_start"),
    partition_by=START_MONTH_COLUMNS,
    sort_by=("hour_start",),
)

COUNTED_DEPARTURE = Table(
    "counted_departure",
    "Every departure that hourly_departure includes",
    (
        Field("trip_id", BIGINT, "The trip's id in the source"),
        Field("station_id", BIGINT, "The station"),
        Field("start_time_id", BIGINT, "Time key of the hour's first minute"),
        *START_MONTH_FIELDS,
    ),
    key=("trip_id", "station_id", "start_time_id"),
    partition_by=START_MONTH_COLUMNS,
    sort_by=("trip_id",),
)


def _distinct_departures(raw_df: DataFrame) -> DataFrame:
    departure = struct(
        parse_id("trip_id", DIGIT_LIMITS["trip_id"]).alias("trip_id"),
        parse_id("start_station_id", DIGIT_LIMITS["start_station_id"]).alias(
            "station_id"
        ),
        parse_minute("start_time").alias("start_time"),
    )
    hour_key = truncate_key(time_key("start_time"), HOUR).alias("start_time_id")
    valid_df = raw_df.select(inline(array(departure))).dropna()
    return with_start_month(
        valid_df.select("trip_id", "station_id", hour_key).distinct()
    )


def _exclude_counted_departures(store: TableStore, departures: DataFrame) -> DataFrame:
    if not store.folders(COUNTED_DEPARTURE):
        return departures
    in_id_range = col("trip_id").between(
        *departures.agg(F.min("trip_id"), F.max("trip_id")).first()
    )
    counted_df = store.read(
        COUNTED_DEPARTURE, partitions_of(COUNTED_DEPARTURE, departures)
    )
    return materialize(
        departures.join(
            counted_df.filter(in_id_range), list(COUNTED_DEPARTURE.key), "left_anti"
        )
    )


def _write_counts(store: TableStore, new: DataFrame) -> PendingSnapshot:
    partitions = partitions_of(HOURLY_DEPARTURE, new)
    counts = new.groupBy("station_id", "start_time_id", *START_MONTH_COLUMNS).agg(
        count("*").alias("trip_count")
    )
    delta = HOURLY_DEPARTURE.conform(
        counts.withColumn("hour_start", key_to_timestamp("start_time_id"))
    )
    totals = merge_aggregates(
        store.read(HOURLY_DEPARTURE, partitions),
        delta,
        [*HOURLY_DEPARTURE.key, *START_MONTH_COLUMNS],
    )
    return store.write(HOURLY_DEPARTURE, totals, supersedes=partitions)


def count_departures(raw_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Incrementally update ``hourly_departure``, counting each trip once per station and hour.

    Records can arrive arbitrarily late, so deduplication state never expires. It is stored in a table
    partitioned by month, since streaming state would grow without bound on the executors. Each
    micro-batch reads only its own months and id range, and rewrites counts only for months with new trips.
    """

    def write_batch(departures: DataFrame) -> list[PendingSnapshot]:
        new_departures = _exclude_counted_departures(store, departures)
        append_dedup_state = partial(
            store.write, COUNTED_DEPARTURE, new_departures, supersedes=()
        )
        return run_concurrently(
            store.spark,
            [append_dedup_state, partial(_write_counts, store, new_departures)],
        )

    return publish_each_batch(
        raw_df, store, HOURLY_DEPARTURE.name, _distinct_departures, write_batch
    )
