"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.kpis`."""

from spokehouse.queries.common_sql import (
    TRIP_ENDPOINTS,
    TRIPS,
    TRIPS_WITH_USER_TYPE,
    mean,
    season_start_sql,
)

_WEEKEND = "isodow(start_time) > 5"

_DAYS = """days AS (
    SELECT trip_date, count(start_time) AS trip_count
    FROM (
        SELECT unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))::DATE
            AS trip_date
        FROM trips
    ) LEFT JOIN trips ON start_time::DATE = trip_date GROUP BY trip_date
)"""

TRIP_VOLUME = f"""
WITH {TRIPS}
SELECT 'total' AS grain, 'all' AS period, count(*) AS trip_count FROM trips
UNION ALL SELECT 'year', strftime(start_time, '%Y'), count(*) FROM trips GROUP BY 2
UNION ALL SELECT 'month', strftime(start_time, '%Y-%m'), count(*) FROM trips GROUP BY 2
UNION ALL SELECT 'day', strftime(start_time, '%Y-%m-%d'), count(*) FROM trips GROUP BY 2
UNION ALL SELECT 'hour', strftime(start_time, '%Y-%m-%d %H'), count(*) FROM trips GROUP BY 2
"""

RIDERSHIP_TREND = f"""
WITH {TRIPS}, periods(grain, months, period_start, trip_count) AS (
    SELECT 'year', 12, date_trunc('year', start_time)::DATE, count(*) FROM trips GROUP BY 3
    UNION ALL SELECT 'month', 1, date_trunc('month', start_time)::DATE, count(*) FROM trips GROUP BY 3
    UNION ALL SELECT 'season', 3, {season_start_sql("start_time")}, count(*) FROM trips GROUP BY 3
)
SELECT this.grain, this.period_start, this.trip_count,
    coalesce(previous.trip_count, 0) AS previous_count, this.trip_count - previous_count AS change,
    100 * change / previous.trip_count AS change_pct
FROM periods this LEFT JOIN periods previous
    ON previous.grain = this.grain
    AND previous.period_start = this.period_start - to_months(this.months)
"""

BUSIEST_HOURS = f"""
WITH {TRIPS}
SELECT hour(start_time)::INT AS hour, count(*) AS trip_count,
    rank() OVER (ORDER BY count(*) DESC)::INT AS hour_rank, count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY 1
"""

DAILY_ROLLING_TRIPS = f"""
WITH {TRIPS}, {_DAYS}
SELECT trip_date, trip_count,
    sum(trip_count) OVER (ORDER BY trip_date ROWS 6 PRECEDING)::BIGINT AS trips_7d,
    sum(trip_count) OVER (ORDER BY trip_date ROWS 27 PRECEDING)::BIGINT AS trips_28d,
    lag(trip_count, 364, 0) OVER (ORDER BY trip_date) AS trips_year_before
FROM days
"""

EVENT_IMPACT = f"""
WITH {TRIPS}, {_DAYS}, flagged AS (
    SELECT *, EXISTS (FROM special_day WHERE cal_date = trip_date AND kind = 'event') AS is_event
    FROM days
)
SELECT year(trip_date)::INT AS year, count(*) FILTER (is_event) AS event_days,
    count(*) FILTER (NOT is_event) AS other_days, avg(trip_count) FILTER (is_event) AS event_avg,
    avg(trip_count) FILTER (NOT is_event) AS other_avg, event_avg / nullif(other_avg, 0) AS lift
FROM flagged GROUP BY 1
"""

STATION_USAGE_RANK = f"""
WITH {TRIPS}, {TRIP_ENDPOINTS}, usage AS (
    SELECT period, station_id, dim_station_name AS station_name, sum(starts)::BIGINT AS starts,
        sum(ends)::BIGINT AS ends, count(*) AS volume
    FROM (SELECT *, unnest([strftime(start_time, '%Y'), 'all']) AS period FROM trip_ends)
    JOIN dim_station ON dim_station_id = station_id GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY period ORDER BY volume DESC) AS usage_rank FROM usage
"""

PEAK_CONGESTION_RATE = f"""
WITH {TRIPS}
SELECT dim_station_id AS station_id, dim_station_name AS station_name, count(*) AS departures,
    count(*) FILTER (hour(start_time) IN (7, 8, 9, 16, 17, 18)) AS rush_departures,
    100 * rush_departures / departures AS congestion_pct
FROM trips JOIN dim_station ON dim_station_id = start_station_id GROUP BY 1, 2
"""

SEASONAL_STATION_SHIFT = f"""
WITH {TRIPS}, {TRIP_ENDPOINTS}, usage AS (
    SELECT {season_start_sql("start_time")} AS season_start, station_id, count(*) AS volume
    FROM trip_ends GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY season_start ORDER BY volume DESC) AS season_rank FROM usage
)
SELECT this.*, previous.season_rank AS previous_rank,
    previous.season_rank - this.season_rank AS rank_gain
FROM ranked this LEFT JOIN ranked previous
    ON previous.station_id = this.station_id
    AND previous.season_start = this.season_start - INTERVAL 3 MONTH
"""

AVERAGE_DURATION = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, user_type,
    count(*) AS trip_count, {mean(2)} AS avg_duration, {mean(2, f"NOT {_WEEKEND}")} AS weekday_avg,
    {mean(2, _WEEKEND)} AS weekend_avg
FROM typed_rides GROUP BY ALL
"""

MONTHLY_USER_VOLUME = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, user_type,
    count(*) AS trip_count
FROM typed_rides GROUP BY ALL
"""

HOLIDAY_DURATION = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}, flagged AS (
    SELECT *,
        EXISTS (FROM special_day WHERE cal_date = start_time::DATE AND kind = 'holiday') AS is_holiday
    FROM typed_rides
)
SELECT user_type, is_holiday, count(*) AS trip_count, {mean(2)} AS avg_trip_duration
FROM flagged GROUP BY ALL
"""

USER_WEEKEND_TREND = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}
SELECT year(start_time)::INT AS year, user_type, {_WEEKEND} AS is_weekend, count(*) AS trip_count
FROM typed_rides GROUP BY ALL
"""

USER_TYPE_DISTRIBUTION = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}, counts AS (
    SELECT year(start_time)::INT AS year, user_type, count(*) AS trip_count
    FROM typed_rides GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY year) AS share FROM counts
"""
