"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.fleet`."""

from spokehouse.queries.common_sql import TRIP_ENDPOINTS, TRIPS


def bike_sessions_cte(condition: str, gap_seconds: int) -> str:
    """Build the ``spells`` CTE, which sessionizes each known bike's trips with a maximum gap of ``gap_seconds``."""
    return f"""rides AS (
    SELECT bike_id, fact_trip_id, start_time, greatest(trip_duration, 0) AS duration,
        start_time + to_seconds(duration) AS finish
    FROM trips WHERE bike_id <> -1 AND {condition}
), breaks AS (
    SELECT *, start_time > INTERVAL {gap_seconds} SECOND + max(finish) OVER (
        PARTITION BY bike_id ORDER BY start_time, fact_trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_break
    FROM rides
), spells AS (
    SELECT bike_id, min(start_time) AS session_start, max(finish) AS session_end,
        count(*) AS trip_count, sum(duration)::BIGINT AS total_duration
    FROM (
        SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY bike_id ORDER BY start_time) AS spell
        FROM breaks
    ) GROUP BY bike_id, spell
)"""


BIKE_RELOCATIONS = f"""
WITH {TRIPS}, steps AS (
    SELECT bike_id, lag(end_station_id) OVER rides AS from_station_id,
        start_station_id AS to_station_id,
        epoch(start_time) - lag(epoch(start_time) + trip_duration) OVER rides AS gap
    FROM trips WHERE bike_id <> -1
    WINDOW rides AS (PARTITION BY bike_id ORDER BY start_time_id, fact_trip_id)
)
SELECT from_station_id, to_station_id, count(*) AS move_count, count(DISTINCT bike_id) AS bike_count,
    avg(greatest(gap, 0)) / 60 AS avg_gap_minutes
FROM steps WHERE from_station_id <> to_station_id GROUP BY ALL
"""

BIKE_UTILIZATION = f"""
WITH {TRIPS}, {bike_sessions_cte("trip_duration > 0", 0)}, pieces AS (
    SELECT *, opens + INTERVAL 1 MONTH AS closes FROM (
        SELECT *, unnest(range(date_trunc('month', session_start), session_end, INTERVAL 1 MONTH)) AS opens
        FROM spells
    )
)
SELECT bike_id, year(opens)::INT AS year, month(opens)::INT AS month,
    sum(date_diff('second', greatest(session_start, opens), least(session_end, closes)))::BIGINT
        AS ridden_seconds,
    ridden_seconds / date_diff('second', opens, closes) AS utilization
FROM pieces GROUP BY bike_id, opens, closes
"""

OVERLAPPING_BIKE_TRIPS = f"""
WITH {TRIPS}, rides AS (SELECT * FROM trips WHERE bike_id <> -1 AND end_time > start_time)
SELECT a.bike_id, a.fact_trip_id AS first_id, b.fact_trip_id AS second_id,
    date_diff('minute', greatest(a.start_time, b.start_time), least(a.end_time, b.end_time))
        AS overlap_minutes,
    a.trip_id = b.trip_id AS same_source
FROM rides a JOIN rides b ON a.bike_id = b.bike_id AND a.fact_trip_id < b.fact_trip_id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
"""

PEAK_BIKES_IN_USE = f"""
WITH {TRIPS}, under_way AS (
    SELECT moment, count(*) AS riding
    FROM (SELECT unnest(range(start_time, end_time, INTERVAL 1 MINUTE)) AS moment FROM trips)
    GROUP BY moment
)
SELECT moment::DATE AS trip_date, max(riding) AS peak_trips,
    first(moment ORDER BY riding DESC, moment) AS peak_time
FROM under_way GROUP BY 1
"""

STATION_DAILY_IMBALANCE = f"""
WITH {TRIPS}, {TRIP_ENDPOINTS}, running AS (
    SELECT *, sum(starts - ends) OVER (PARTITION BY station_id, end_at::DATE ORDER BY end_at) AS deficit
    FROM trip_ends
)
SELECT station_id, end_at::DATE AS flow_date, sum(starts)::BIGINT AS departures,
    sum(ends)::BIGINT AS arrivals, arrivals - departures AS net_flow,
    greatest(max(deficit), 0)::BIGINT AS bikes_needed
FROM running GROUP BY 1, 2
"""

ROUTE_DURATION_OUTLIERS = f"""
WITH {TRIPS}, routes AS (
    SELECT start_station_id, end_station_id, count(*) AS route_trips,
        median(trip_duration::DOUBLE) AS median_duration
    FROM trips GROUP BY ALL HAVING route_trips >= 10
)
SELECT fact_trip_id, start_station_id, end_station_id, trip_duration, route_trips, median_duration
FROM trips JOIN routes USING (start_station_id, end_station_id)
WHERE trip_duration > 3 * median_duration
"""
