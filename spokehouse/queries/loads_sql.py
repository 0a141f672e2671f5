"""DuckDB SQL for the results of :mod:`spokehouse.queries.loads`."""

from spokehouse.queries.common_sql import (
    CURRENT_RECORDS,
    FINAL_BIKES,
    FINAL_MINUTES,
    FINAL_STATIONS,
    LABELS,
    LEGACY_RECORDS,
    MERGED_TRIPS,
    MINUTES,
    TRIPS_WITH_NAMES,
    STORED_TRIPS,
    TRIP_ENDPOINTS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    TYPED_BATCHES,
    TRIPS_WITH_USER_TYPE,
    YEAR_BATCHES,
    complete,
    key_to_timestamp_sql,
    build_repair_ctes,
)

_VALUES = f"struct_pack({TRIP_VALUE_COLUMNS}, user_type)"

# Each fact row's values before and after every batch that contains its trip.
_FACT_STEPS = f"""fact_steps AS (
    SELECT batch_no, trip_id, stored_id, new_values,
        coalesce(lag(new_values) OVER (PARTITION BY trip_id, stored_id ORDER BY batch_no), stored_values)
            AS old_values
    FROM (SELECT batch_no, trip_id, {_VALUES} AS new_values FROM batches)
    LEFT JOIN (SELECT trip_id, stored_id, {_VALUES} AS stored_values FROM stored) USING (trip_id)
)"""

# Each station's name and bike's model before and after every batch that references it.
_LABEL_STEPS = """stored_labels AS (
    SELECT 'station' AS kind, dim_station_id AS id, dim_station_name AS stored_label FROM dim_station
    UNION ALL SELECT 'bike', dim_bike_id, dim_bike_model FROM dim_bike
), batch_labels AS (
    SELECT kind, id, batch_no, first(label ORDER BY seen DESC, trip_id DESC, label DESC)
        FILTER (label NOT IN ('UNKNOWN', 'NULL')) AS label
    FROM mentions GROUP BY kind, id, batch_no
), running_labels AS (
    SELECT *, coalesce(last_value(label IGNORE NULLS) OVER (PARTITION BY kind, id ORDER BY batch_no),
        if((kind, id) = ('bike', -1), NULL, stored_label), 'UNKNOWN') AS new_label
    FROM batch_labels LEFT JOIN stored_labels USING (kind, id)
), label_steps AS (
    SELECT kind, id, batch_no, new_label,
        coalesce(lag(new_label) OVER (PARTITION BY kind, id ORDER BY batch_no), stored_label) AS old_label
    FROM running_labels
)"""

WAREHOUSE_SETUP = f"""
WITH {TRIPS}, {MINUTES}, {TRIP_ENDPOINTS}, {TRIPS_WITH_NAMES}, {TRIPS_WITH_USER_TYPE}
SELECT 'fact_trip' AS table_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'dim_time', count(*) FROM minutes
UNION ALL SELECT 'dim_station', count(*) FROM dim_station
UNION ALL SELECT 'dim_bike', count(*) FROM dim_bike
UNION ALL SELECT 'dim_user_type', count(*) FROM dim_user_type
UNION ALL SELECT 'staging_trip', 0
UNION ALL SELECT 'mv_time_trip', count(DISTINCT start_time_id // 100) FROM trips
UNION ALL SELECT 'mv_station_trip', count(DISTINCT station_id)
    FROM trip_ends JOIN dim_station ON station_id = dim_station_id
UNION ALL SELECT 'mv_station_route', count(DISTINCT (start_station_id, end_station_id)) FROM named_rides
UNION ALL SELECT 'mv_bike_trip_duration', count(DISTINCT bike_id)
    FROM trips JOIN dim_bike ON bike_id = dim_bike_id
UNION ALL SELECT 'mv_user_segmentation', count(DISTINCT (user_type_id, year(start_time)))
    FROM typed_rides
"""

# The columns of get_storage_usage that do not depend on the file layout.
STORED_ROW_COUNTS = f"""
WITH {TRIPS}
SELECT 'fact_trip' AS table_name, strftime(start_time, '%Y-%m') AS partition_name,
    count(*) AS row_count
FROM trips GROUP BY 2
UNION ALL SELECT 'mv_time_trip', strftime(start_time, '%Y'), count(DISTINCT start_time_id // 100)
    FROM trips GROUP BY 2
UNION ALL SELECT 'dim_station', 'all', count(*) FROM dim_station HAVING count(*) > 0
UNION ALL SELECT 'dim_bike', 'all', count(*) FROM dim_bike HAVING count(*) > 0
UNION ALL SELECT 'dim_user_type', 'all', count(*) FROM dim_user_type HAVING count(*) > 0
"""

LOAD_STAR = f"""
WITH {TRIPS}, {STORED_TRIPS}, {TYPED_BATCHES}, {MERGED_TRIPS}, {LABELS}, {FINAL_STATIONS}, {FINAL_BIKES}
SELECT trip_id, stored_id, trip_duration, start_station_id, {key_to_timestamp_sql("start_time_id")} AS start_time,
    origin.label AS start_station_name, end_station_id, {key_to_timestamp_sql("end_time_id")} AS end_time,
    destination.label AS end_station_name, bike_id, user_type, bike.label AS model
FROM merged
LEFT JOIN final_stations origin ON origin.id = start_station_id
LEFT JOIN final_stations destination ON destination.id = end_station_id
LEFT JOIN final_bikes bike ON bike.id = bike_id
"""

MERGE_FACT = f"""
WITH {TRIPS}, {STORED_TRIPS}, {TYPED_BATCHES}, {MERGED_TRIPS}
SELECT merged.*, (start_time_id // 100000000)::INT AS start_year,
    (start_time_id // 1000000 % 100)::INT AS start_month,
    CASE WHEN stored_id IS NULL THEN 'inserted'
        WHEN stored_values IS DISTINCT FROM {_VALUES} THEN 'updated' ELSE 'unchanged' END AS action
FROM merged LEFT JOIN (SELECT stored_id, {_VALUES} AS stored_values FROM stored) USING (stored_id)
"""

CAPTURE_CHANGES = f"""
WITH {TRIPS}, {STORED_TRIPS}, {TYPED_BATCHES}, {_FACT_STEPS}, changed AS (
    SELECT * FROM fact_steps WHERE old_values IS DISTINCT FROM new_values
)
SELECT batch_no, trip_id, stored_id, 1 AS change_sign, new_values.* FROM changed
UNION ALL
SELECT batch_no, trip_id, stored_id, -1, old_values.* FROM changed WHERE old_values IS NOT NULL
"""

NET_FACT_CHANGES = f"""
WITH {TRIPS}, {STORED_TRIPS}, {TYPED_BATCHES}, {MERGED_TRIPS}, original AS (
    SELECT trip_id, stored_id, {TRIP_VALUE_COLUMNS}, user_type FROM stored
), signed AS (
    SELECT *, 1 AS change_sign FROM (FROM merged EXCEPT ALL FROM original)
    UNION ALL SELECT *, -1 FROM (FROM original EXCEPT ALL FROM merged)
)
SELECT trip_id, stored_id, change_sign, {TRIP_VALUE_COLUMNS}, user_type FROM signed
"""

CAPTURE_STATION_CHANGES = f"""
WITH {TYPED_BATCHES}, {LABELS}, {_LABEL_STEPS}, changed AS (
    SELECT * FROM label_steps WHERE kind = 'station' AND old_label IS DISTINCT FROM new_label
)
SELECT batch_no, 1 AS change_sign, id AS dim_station_id, new_label AS dim_station_name FROM changed
UNION ALL SELECT batch_no, -1, id, old_label FROM changed WHERE old_label IS NOT NULL
"""

# The columns of load_audit that do not depend on wall-clock time.
LOAD_COUNTS = f"""
WITH {TRIPS}, {STORED_TRIPS}, {MINUTES}, {TYPED_BATCHES}, {LABELS}, {_FACT_STEPS}, {_LABEL_STEPS},
steps(batch_no, table_name, is_insert, is_update) AS (
    SELECT batch_no, 'fact_trip', old_values IS NULL,
        old_values IS NOT NULL AND old_values IS DISTINCT FROM new_values
    FROM fact_steps
    UNION ALL SELECT batch_no, 'dim_' || kind, old_label IS NULL, old_label <> new_label FROM label_steps
    UNION ALL SELECT min(batch_no), 'dim_time', true, false
    FROM (SELECT batch_no, unnest([start_time_id, end_time_id]) AS time_id FROM batches)
    ANTI JOIN minutes USING (time_id) GROUP BY time_id
    UNION ALL SELECT min(batch_no), 'dim_user_type', true, false
    FROM batches ANTI JOIN dim_user_type ON user_type = dim_user_type_name GROUP BY user_type
    UNION ALL SELECT batch_no, unnest(['dim_time', 'dim_user_type']), false, false FROM batches
), counts AS (
    SELECT batch_no, table_name, count(*) FILTER (is_insert) AS inserted,
        count(*) FILTER (is_update) AS updated
    FROM steps GROUP BY batch_no, table_name
)
SELECT *, max(batch_no) FILTER (inserted + updated > 0)
    OVER (PARTITION BY table_name ORDER BY batch_no) AS last_changed_batch
FROM counts
"""

ELT_CSV_TO_STAR = f"""
WITH {CURRENT_RECORDS}, {build_repair_ctes("records")}, {YEAR_BATCHES}, {LABELS}
SELECT trip_id, trip_duration, start_station_id, start_time,
    coalesce(origin.label, 'UNKNOWN') AS start_station_name, end_station_id, end_time,
    coalesce(destination.label, 'UNKNOWN') AS end_station_name, bike_id, user_type,
    coalesce(bike.label, 'UNKNOWN') AS model
FROM latest
JOIN labels origin ON origin.kind = 'station' AND origin.id = start_station_id
JOIN labels destination ON destination.kind = 'station' AND destination.id = end_station_id
JOIN labels bike ON bike.kind = 'bike' AND bike.id = bike_id
"""

BACKFILL_YEARS_STRICT = f"""
WITH {LEGACY_RECORDS}, {complete("records")}, {YEAR_BATCHES}, user_types AS (
    SELECT user_type, row_number() OVER (ORDER BY min(batch_no), user_type) AS user_type_id
    FROM batches GROUP BY user_type
)
SELECT trip_id, {TRIP_VALUE_COLUMNS}, user_type_id, user_type FROM latest JOIN user_types USING (user_type)
"""

ELT_RESTART_AFTER_STOP = f"""
WITH {TRIPS}, {STORED_TRIPS}, {build_repair_ctes("staging_trip")}, {YEAR_BATCHES}, {MERGED_TRIPS}
SELECT * FROM merged
"""

LOAD_UNDER_CONSTRAINTS = f"""
WITH {TRIPS}, judged AS (
    SELECT *, CASE
        WHEN list_count([trip_id, {TRIP_VALUE_COLUMNS}, user_type_id]) < 8 THEN 'not_null'
        WHEN list_bool_or(list_transform([trip_id, {TRIP_VALUE_COLUMNS}, user_type_id],
            lambda value, place: length(ltrim(value::VARCHAR, '-')) > [10, 8, 12, 12, 6, 6, 6, 3][place]))
            THEN 'digits'
        WHEN list_bool_or(list_transform([start_time_id, end_time_id],
            lambda value: value < 100000000 OR value % 10000 >= 2400
                OR strftime(try_strptime(lpad(value::VARCHAR, 12, '0'), '%Y%m%d%H%M'), '%Y%m%d%H%M')
                    IS DISTINCT FROM lpad(value::VARCHAR, 12, '0')))
            THEN 'calendar'
        WHEN start_station_id NOT IN (SELECT dim_station_id FROM dim_station)
            OR end_station_id NOT IN (SELECT dim_station_id FROM dim_station)
            OR bike_id NOT IN (SELECT dim_bike_id FROM dim_bike)
            OR user_type_id NOT IN (SELECT dim_user_type_id FROM dim_user_type) THEN 'foreign_key'
    END AS reason
    FROM keyed_trip
), offered AS (
    SELECT * EXCLUDE (reason), coalesce(reason, if(row_number() OVER (
        PARTITION BY trip_id, reason ORDER BY [start_time_id, {TRIP_VALUE_COLUMNS}, user_type_id] DESC
    ) = 1, 'loaded', 'duplicate')) AS outcome
    FROM judged
), winners AS (SELECT * FROM offered WHERE outcome = 'loaded')
SELECT * FROM offered WHERE outcome <> 'loaded'
UNION ALL SELECT winners.* FROM winners LEFT JOIN trips USING (trip_id)
UNION ALL SELECT trip_id, {TRIP_VALUE_COLUMNS}, user_type_id, 'stored' FROM trips ANTI JOIN winners USING (trip_id)
"""

# Snapshots of the star schema before the first batch (a null step) and after each batch.
QUERY_CURRENT_WAREHOUSE = f"""
WITH {TRIPS}, {STORED_TRIPS}, {TYPED_BATCHES}, {LABELS}, {_LABEL_STEPS},
steps AS (SELECT NULL::INT AS step UNION SELECT batch_no FROM batches), loaded AS (
    SELECT step, batches.* FROM steps JOIN batches ON batch_no <= step
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY step, trip_id)
), fact AS (
    SELECT step, {TRIP_VALUE_COLUMNS}, user_type FROM (FROM steps, stored) ANTI JOIN loaded USING (step, trip_id)
    UNION ALL
    SELECT step, {TRIP_VALUE_COLUMNS}, user_type FROM loaded LEFT JOIN (SELECT trip_id FROM stored) USING (trip_id)
), members AS (
    SELECT step, kind, id, first(label ORDER BY batch_no DESC NULLS LAST) AS label
    FROM steps JOIN (
        SELECT kind, id, batch_no, new_label AS label FROM label_steps
        UNION ALL SELECT kind, id, NULL, stored_label FROM stored_labels
    ) ON batch_no IS NULL OR batch_no <= step
    GROUP BY step, kind, id
)
SELECT fact.step AS batch_no, (start_time_id // 100000000)::INT AS start_year,
    (start_time_id // 1000000 % 100)::INT AS start_month, user_type, count(*) AS trip_count,
    sum(trip_duration)::BIGINT AS total_duration, count(DISTINCT origin.label) AS origin_names,
    count(*) FILTER (bike.label <> 'UNKNOWN') AS known_model_trips
FROM fact
JOIN members origin ON origin.step IS NOT DISTINCT FROM fact.step
    AND origin.kind = 'station' AND origin.id = start_station_id
JOIN members destination ON destination.step IS NOT DISTINCT FROM fact.step
    AND destination.kind = 'station' AND destination.id = end_station_id
JOIN members bike ON bike.step IS NOT DISTINCT FROM fact.step AND bike.kind = 'bike' AND bike.id = bike_id
WHERE user_type IS NOT NULL GROUP BY ALL
"""

# The columns of reclaim_storage that do not depend on the file layout.
ROWS_LEFT_ON_DISK = f"""
WITH {TRIPS}, {STORED_TRIPS}, {MINUTES}, {TYPED_BATCHES}, {MERGED_TRIPS}, {LABELS}, {FINAL_STATIONS}, {FINAL_BIKES},
{FINAL_MINUTES}, places(table_name, partition_name) AS (
    SELECT 'fact_trip', strftime({key_to_timestamp_sql("start_time_id")}, '%Y-%m') FROM merged
    UNION ALL SELECT 'dim_time', 'all' FROM final_minutes
    UNION ALL SELECT 'dim_station', 'all' FROM final_stations
    UNION ALL SELECT 'dim_bike', 'all' FROM final_bikes
    UNION ALL SELECT 'dim_user_type', 'all'
    FROM (SELECT user_type FROM batches UNION SELECT dim_user_type_name FROM dim_user_type)
)
SELECT table_name, partition_name, count(*) AS live_rows, count(*) AS disk_rows FROM places GROUP BY ALL
"""
