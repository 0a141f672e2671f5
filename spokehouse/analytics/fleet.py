"""Fleet utilization, relocation and demand metrics.

The data may be skewed toward one bike or station, so no step sends all of its trips to a single task:
windows run on range partitions, or on rows pre-aggregated to one per minute within a day or month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    make_date,
    min_by,
    sequence,
    struct,
    when,
    year,
)

from spokehouse.functions.arithmetic import quotient
from spokehouse.functions.clock import (
    date_key,
    date_to_seconds,
    key_to_date,
    key_to_seconds,
    key_to_timestamp,
    seconds_to_timestamp,
)
from spokehouse.model.star import UNKNOWN_BIKE
from spokehouse.operators.daily import explode_date_range
from spokehouse.operators.ordered import with_lag, with_exclusive_cumsum
from spokehouse.operators.star import ROUTE_COLUMNS, explode_trip_endpoints
from spokehouse.runtime.scratch import materialize

# The overlap range join uses time bins of GRID_STEP minutes, GRID_STEP times that, and so on.
# Each trip uses the smallest bin size at which it is at most GRID_STEP bins long.
GRID_STEP = 32


def filter_known_bikes(trips: DataFrame) -> DataFrame:
    return trips.filter(col("bike_id") != UNKNOWN_BIKE)


def _filter_positive_duration(trips: DataFrame) -> DataFrame:
    return trips.filter(col("end_time_id") > col("start_time_id"))


def find_relocations(trips: DataFrame) -> DataFrame:
    """Aggregate relocations by station pair, inferred when a trip does not start where the bike's last one ended."""
    bike_trips = filter_known_bikes(trips).select(
        "bike_id",
        "fact_trip_id",
        *ROUTE_COLUMNS,
        "trip_duration",
        key_to_seconds("start_time_id").alias("start")
    )
    arrival = struct(
        "end_station_id", (col("start") + col("trip_duration")).alias("finish")
    )
    lagged = with_lag(
        bike_trips, arrival, ["start", "fact_trip_id"], "last", within=["bike_id"]
    )
    relocations = lagged.select(
        "bike_id",
        col("last.end_station_id").alias("from_station_id"),
        col("start_station_id").alias("to_station_id"),
        greatest(col("start") - col("last.finish"), lit(0)).alias("gap"),
    ).filter(col("from_station_id") != col("to_station_id"))
    return relocations.groupBy("from_station_id", "to_station_id").agg(
        count("*").alias("move_count"),
        count_distinct("bike_id").alias("bike_count"),
        (F.sum("gap") / count("*") / 60).alias("avg_gap_minutes"),
    )


def _month_number(seconds: Column) -> Column:
    timestamp = seconds_to_timestamp(seconds)
    return year(timestamp) * 12 + F.month(timestamp) - 1


def _month_start(month_number: Column) -> Column:
    return make_date(
        quotient(month_number, 12).cast("int"), month_number % 12 + 1, lit(1)
    )


def compute_utilization(trips: DataFrame) -> DataFrame:
    """Compute ridden seconds and utilization per bike and month, counting overlapping time once."""
    start = col("start")
    finish = col("finish")
    month = col("month_number")
    month_start = date_to_seconds(_month_start(month))
    month_end = date_to_seconds(_month_start(month + 1))
    intervals = (
        filter_known_bikes(trips)
        .filter(col("trip_duration") > 0)
        .withColumn("start", key_to_seconds("start_time_id"))
        .withColumn("finish", start + col("trip_duration"))
        .withColumn(
            "month_number",
            explode(sequence(_month_number(start), _month_number(finish - 1))),
        )
        .groupBy("bike_id", month, greatest(start, month_start).alias("start"))
        .agg(F.max(least(finish, month_end)).alias("finish"))
    )
    preceding_window = (
        Window.partitionBy("bike_id", month)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_seconds = finish - greatest(
        start, F.max(finish).over(preceding_window)
    )
    monthly_usage = (
        intervals.withColumn("seconds", greatest(non_overlapping_seconds, lit(0)))
        .groupBy("bike_id", month)
        .agg(F.sum("seconds").alias("ridden_seconds"))
    )
    return monthly_usage.select(
        "bike_id",
        year(_month_start(month)).alias("year"),
        F.month(_month_start(month)).alias("month"),
        "ridden_seconds",
        (col("ridden_seconds") / (month_end - month_start)).alias("utilization"),
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return pairs of trips on the same bike that overlap by at least one minute.

    If two trips overlap, one starts during the other. This allows a binned range join: each trip is
    exploded into the few time bins it covers and joined to the bike's trips that start in them. Each
    pair is found once, and the cost scales with the overlaps rather than quadratically with a bike's trips.
    """
    start, end = col("start"), col("end")
    level = greatest(ceil(log(float(GRID_STEP), end - start)) - 1, lit(1))
    bin_size = F.pow(GRID_STEP, level).cast("long")
    intervals = _filter_positive_duration(filter_known_bikes(trips)).withColumns(
        {
            "start": quotient(key_to_seconds("start_time_id"), 60),
            "end": quotient(key_to_seconds("end_time_id"), 60),
        }
    )
    bin_sizes = {
        GRID_STEP,
        *(size for (size,) in intervals.select(bin_size).distinct().collect()),
    }

    trip = struct("start", "fact_trip_id", "end", "trip_id")
    first_bin = quotient(start, col("grid"))
    last_bin = quotient(end - 1, col("grid"))
    covered_bins = intervals.withColumn("grid", bin_size).select(
        "bike_id",
        "grid",
        explode(sequence(first_bin, last_bin)).alias("cell"),
        trip.alias("earlier"),
    )
    start_bins = intervals.withColumn("grid", explode(lit(sorted(bin_sizes)))).select(
        "bike_id", "grid", first_bin.alias("cell"), trip.alias("later")
    )
    earlier, later = col("earlier"), col("later")
    pairs = covered_bins.join(start_bins, ["bike_id", "grid", "cell"]).filter(
        (earlier < later) & (later["start"] < earlier["end"])
    )
    return pairs.select(
        "bike_id",
        least("earlier.fact_trip_id", "later.fact_trip_id").alias("first_id"),
        greatest("earlier.fact_trip_id", "later.fact_trip_id").alias("second_id"),
        (least("earlier.end", "later.end") - later["start"]).alias("overlap_minutes"),
        (earlier["trip_id"] == later["trip_id"]).alias("same_source"),
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each date's peak number of concurrent trips and the first minute it is reached."""
    deltas = materialize(
        explode_trip_endpoints(_filter_positive_duration(trips), "time_id")
        .groupBy("time_id")
        .agg(F.sum(when(col("is_start"), 1).otherwise(-1)).alias("step"))
    )
    # A zero delta at each midnight carries active trips forward into dates with no events.
    bounds = deltas.agg(
        key_to_date(F.min("time_id")).alias("first"),
        key_to_date(F.max("time_id")).alias("last"),
    )
    midnights = bounds.select(explode_date_range("first", "last")).select(
        date_key("trip_date").alias("time_id")
    )
    timeline = deltas.join(midnights, "time_id", "full").fillna(0, ["step"])

    active_trips = col("before") + col("step")
    peaks = (
        with_exclusive_cumsum(timeline, "step", ["time_id"], "before")
        .filter(active_trips > 0)
        .groupBy(key_to_date("time_id").alias("trip_date"))
        .agg(
            F.max(active_trips).alias("peak_trips"),
            min_by("time_id", struct(-active_trips, "time_id")).alias("peak_time"),
        )
    )
    return peaks.withColumn("peak_time", key_to_timestamp("peak_time"))


def compute_daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and the starting inventory needed to avoid a stockout, per station and date."""
    minute_flows = (
        explode_trip_endpoints(trips, "station_id", "time_id")
        .groupBy("station_id", "time_id")
        .agg(
            count_if("is_start").alias("departures"),
            count_if(~col("is_start")).alias("arrivals"),
        )
        .withColumn("flow_date", key_to_date("time_id"))
    )
    running_window = Window.partitionBy("station_id", "flow_date").orderBy("time_id")
    deficit = F.sum(col("departures") - col("arrivals")).over(running_window)
    return (
        minute_flows.withColumn("deficit", deficit)
        .groupBy("station_id", "flow_date")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            (F.sum("arrivals") - F.sum("departures")).alias("net_flow"),
            greatest(F.max("deficit"), lit(0)).alias("bikes_needed"),
        )
    )
