"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.dimensions`."""

from spokehouse.queries.common_sql import (
    FINAL_BIKES,
    FINAL_STATIONS,
    LABELS,
    MINUTES,
    TIME_COLUMNS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    TYPED_BATCHES,
)

_ACTION = """CASE WHEN stored_label IS NULL THEN 'inserted' WHEN stored_label <> label THEN 'updated'
    ELSE 'unchanged' END AS action"""

LOAD_DIM_TIME = f"""
WITH {TRIPS}, {MINUTES}, {TYPED_BATCHES}, all_minutes AS (
    SELECT * FROM minutes
    UNION SELECT start_time_id, start_time FROM batches
    UNION SELECT end_time_id, end_time FROM batches
)
SELECT {TIME_COLUMNS}, time_id NOT IN (SELECT time_id FROM minutes) AS is_new FROM all_minutes
"""

LOAD_DIM_STATION = f"""
WITH {TYPED_BATCHES}, {LABELS}, {FINAL_STATIONS}
SELECT id AS dim_station_id, label AS dim_station_name, {_ACTION} FROM final_stations
"""

LOAD_DIM_BIKE = f"""
WITH {TYPED_BATCHES}, {LABELS}, {FINAL_BIKES}
SELECT id AS dim_bike_id, label AS dim_bike_model, {_ACTION} FROM final_bikes
"""

LOAD_DIM_USER_TYPE = """
SELECT dim_user_type_id, dim_user_type_name, false AS is_new FROM dim_user_type
UNION ALL
SELECT (SELECT coalesce(max(dim_user_type_id), 0) FROM dim_user_type)
    + row_number() OVER (ORDER BY min(batch_no), user_type), user_type, true
FROM typed_trip ANTI JOIN dim_user_type ON user_type = dim_user_type_name GROUP BY user_type
"""

SPLIT_KNOWN_MEMBERS = """
WITH ends AS (SELECT unnest([start_station_id, end_station_id]) AS id, batch_no FROM typed_trip)
SELECT 'station' AS dimension, id::VARCHAR AS member,
    id IN (SELECT dim_station_id FROM dim_station) AS is_known, min(batch_no) AS first_batch
FROM ends GROUP BY id
UNION ALL
SELECT 'bike', bike_id::VARCHAR, bike_id IN (SELECT dim_bike_id FROM dim_bike), min(batch_no)
FROM typed_trip GROUP BY bike_id
UNION ALL
SELECT 'user_type', user_type, user_type IN (SELECT dim_user_type_name FROM dim_user_type),
    min(batch_no)
FROM typed_trip GROUP BY user_type
"""

RESOLVE_FACT_KEYS = f"""
WITH {TYPED_BATCHES}
SELECT batch_no, trip_id, {TRIP_VALUE_COLUMNS},
    (SELECT dim_user_type_id FROM dim_user_type WHERE dim_user_type_name = user_type) AS user_type_id,
    (SELECT min(dim_user_type_id) FROM dim_user_type
        WHERE trim(dim_user_type_name, ' ') = trim(user_type, ' ')) AS trimmed_user_type_id
FROM batches
"""

ASSIGN_FACT_IDS = """
WITH arrivals AS (
    SELECT trip_id, batch_no, year(start_time)::INT AS start_year,
        month(start_time)::INT AS start_month
    FROM typed_trip ANTI JOIN fact_trip ON trip_id = fact_trip_source_id
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY trip_id)
)
SELECT *, (SELECT coalesce(max(fact_trip_id), 0) FROM fact_trip)
    + row_number() OVER (ORDER BY batch_no, start_year, start_month, trip_id) AS fact_trip_id
FROM arrivals
"""
