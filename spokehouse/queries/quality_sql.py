"""DuckDB SQL for the results of :mod:`spokehouse.queries.quality`."""

from spokehouse.queries.common_sql import (
    DECIMAL_PATTERN,
    MINUTES,
    STORED_TRIPS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    YEAR_BATCHES,
    minute,
    build_repair_ctes,
    parse_integer_sql,
)

_UNION = "\nUNION ALL "

_DIGIT_LIMITS = """digits(column_name, allowed) AS (VALUES
    ('trip_id', 10), ('trip_duration', 8), ('start_time_id', 12), ('end_time_id', 12),
    ('start_station_id', 6), ('end_station_id', 6), ('bike_id', 6), ('user_type_id', 3)
)"""

_DIMENSION_KEY_QUERIES = {
    "start_time_id": "SELECT time_id FROM minutes",
    "end_time_id": "SELECT time_id FROM minutes",
    "start_station_id": "SELECT dim_station_id FROM dim_station",
    "end_station_id": "SELECT dim_station_id FROM dim_station",
    "bike_id": "SELECT dim_bike_id FROM dim_bike",
    "user_type_id": "SELECT dim_user_type_id FROM dim_user_type",
}


def _foreign_key_violations_sql(table: str) -> str:
    return _UNION.join(
        f"""SELECT '{column}' AS column_name, count({column}) AS violations,
            count(DISTINCT {column}) AS missing_keys
        FROM {table} WHERE {column} NOT IN ({key_query})"""
        for column, key_query in _DIMENSION_KEY_QUERIES.items()
    )


def _duplicate_keys_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS repeated_keys,
        coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
        count(*) FILTER (versions > 1) AS conflicting_keys
    FROM (
        SELECT count(*) AS copies, count(DISTINCT whole_row) AS versions FROM {table} whole_row
        WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1
    )"""


def _unpivot_sql(table: str, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""


STAGING_BY_START = """
SELECT rank() OVER (ORDER BY nullif(start_time, '') NULLS LAST) AS sort_rank, *
FROM staging_trip ORDER BY sort_rank
"""

STAGING_QUALITY_PROFILE = rf"""
WITH cells AS (
    SELECT *, nullif(nullif(value, ''), 'NULL') AS text
    FROM staging_trip UNPIVOT INCLUDE NULLS (value FOR column_name IN ({TRIP_COLUMNS}, model))
)
SELECT load_year, column_name, count(*) AS row_count,
    count(*) FILTER (coalesce(value, '') = '') AS missing_count,
    count(*) FILTER (value = 'NULL') AS null_text_count,
    count(text) FILTER (CASE
        WHEN column_name LIKE '%id' THEN NOT regexp_full_match(text, '\d+')
        WHEN column_name = 'trip_duration' THEN NOT regexp_full_match(text, '{DECIMAL_PATTERN}')
        WHEN column_name LIKE '%time' THEN {minute("text")} IS NULL
    END) AS invalid_count,
    count(DISTINCT text) AS distinct_count, max(strlen(text))::INT AS max_bytes
FROM cells GROUP BY load_year, column_name
"""

OBSERVED_STATIONS = f"""
WITH ends AS (
    SELECT start_station_id AS id, start_station_name AS station_name, load_year FROM staging_trip
    UNION ALL SELECT end_station_id, end_station_name, load_year FROM staging_trip
), named AS (SELECT {parse_integer_sql("id", 6)} AS station_id, station_name, load_year FROM ends)
SELECT station_id, station_name, count(*) AS mention_count, min(load_year) AS first_year,
    max(load_year) AS last_year, count(*) OVER (PARTITION BY station_id) AS name_count
FROM named WHERE station_id IS NOT NULL AND station_name NOT IN ('', 'NULL')
GROUP BY station_id, station_name
"""

FEED_RECONCILIATION = f"""
WITH {build_repair_ctes("staging_trip")}, {YEAR_BATCHES}, {TRIPS}, {STORED_TRIPS}, feed AS (
    SELECT trip_id, start_time, trip_duration, ({TRIP_VALUE_COLUMNS}, user_type) AS compared FROM latest
), newest AS (
    SELECT trip_id, start_time, trip_duration, ({TRIP_VALUE_COLUMNS}, user_type) AS compared FROM stored
    QUALIFY stored_id = max(stored_id) OVER (PARTITION BY trip_id)
)
SELECT year(coalesce(feed.start_time, newest.start_time))::INT AS start_year,
    month(coalesce(feed.start_time, newest.start_time))::INT AS start_month,
    CASE WHEN newest.trip_id IS NULL THEN 'feed_only' WHEN feed.trip_id IS NULL THEN 'stored_only'
        WHEN feed.compared IS DISTINCT FROM newest.compared THEN 'different' ELSE 'equal' END AS status,
    count(*) AS trip_count, coalesce(sum(feed.trip_duration), 0)::BIGINT AS feed_seconds,
    coalesce(sum(newest.trip_duration), 0)::BIGINT AS stored_seconds
FROM feed FULL JOIN newest ON feed.trip_id = newest.trip_id GROUP BY 1, 2, 3
"""

CHECK_NULLS_AND_RANGES = f"""
WITH {_DIGIT_LIMITS}, parts(rule, place, low, high) AS (VALUES
    ('month', 1000000, 1, 12), ('day', 10000, 1, 31), ('hour', 100, 0, 23), ('minute', 1, 0, 59)
), cells AS (
    SELECT column_name, allowed, table_name, abs(value::HUGEINT) AS value
    FROM digits LEFT JOIN ({_unpivot_sql("keyed_trip", "keyed_trip")}) USING (column_name)
)
SELECT column_name, 'not_null' AS rule, count(table_name) - count(value) AS violations
FROM cells GROUP BY column_name
UNION ALL
SELECT column_name, 'digits', count(*) FILTER (length(value::VARCHAR) > allowed)
FROM cells GROUP BY column_name
UNION ALL
SELECT column_name, rule, count(*) FILTER (value // place % 100 NOT BETWEEN low AND high)
FROM cells JOIN parts ON column_name LIKE '%time_id' GROUP BY column_name, rule
"""

CHECK_UNIQUE = _UNION.join(
    [
        _duplicate_keys_sql("keyed_trip", "trip_id"),
        _duplicate_keys_sql("fact_trip", "fact_trip_id"),
        _duplicate_keys_sql("fact_trip", "fact_trip_source_id"),
        _duplicate_keys_sql("dim_station", "dim_station_id"),
        _duplicate_keys_sql("dim_bike", "dim_bike_id"),
        _duplicate_keys_sql("dim_user_type", "dim_user_type_id"),
        _duplicate_keys_sql("dim_user_type", "dim_user_type_name"),
    ]
)

CHECK_FOREIGN_KEYS = f"""
WITH {TRIPS}, {MINUTES}
{_foreign_key_violations_sql("keyed_trip")}
"""

CHECK_STORED_STAR = f"""
WITH {TRIPS}, {MINUTES}, {_DIGIT_LIMITS}, ranges(part, low, high) AS (VALUES
    ('quarter', 1, 4), ('month', 1, 12), ('day', 1, 31), ('week', 1, 53), ('weekday', 1, 7),
    ('hour', 0, 23), ('minute', 0, 59)
), key_digits(column_name, allowed) AS (VALUES
    ('dim_time_id', 12), ('dim_station_id', 6), ('dim_bike_id', 6), ('dim_user_type_id', 3), ('fact_trip_id', 10)
), cells AS (
    {_unpivot_sql("fact_trip", "(SELECT * EXCLUDE (start_time, end_time) FROM trips)")}
    UNION ALL {_unpivot_sql("dim_time", f"(SELECT {TIME_COLUMNS} FROM minutes)")}
    UNION ALL {_unpivot_sql("dim_station", "dim_station")}
    UNION ALL {_unpivot_sql("dim_bike", "dim_bike")}
    UNION ALL {_unpivot_sql("dim_user_type", "dim_user_type")}
)
SELECT table_name, column_name, 'not_null' AS rule, count(*) - count(value) AS violations
FROM cells GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'digits', count(*) FILTER (length(ltrim(value, '-')) > allowed)
FROM cells JOIN (FROM digits UNION ALL FROM key_digits) USING (column_name) GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'range',
    count(*) FILTER (TRY_CAST(value AS INT) NOT BETWEEN low AND high)
FROM cells JOIN ranges ON column_name = 'dim_time_' || part GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, 'unique', count(value) - count(DISTINCT value)
FROM cells WHERE column_name IN (table_name || '_id', 'dim_user_type_name') GROUP BY 1, 2
UNION ALL
SELECT 'fact_trip', column_name, 'foreign_key', violations FROM ({_foreign_key_violations_sql("trips")})
"""
