"""Shared DuckDB SQL fragments. Upper-case names are common table expressions (CTEs)."""

TRIP_COLUMNS = """trip_id, trip_duration, start_station_id, start_time, start_station_name,
    end_station_id, end_time, end_station_name, bike_id, user_type"""

TRIP_VALUE_COLUMNS = "trip_duration, start_time_id, end_time_id, start_station_id, end_station_id, bike_id"

DEDUP_ORDER_BY = """load_year DESC, start_time DESC, trip_duration DESC, start_station_id DESC,
    start_station_name DESC, end_station_id DESC, end_time DESC, end_station_name DESC,
    bike_id DESC, user_type DESC, model DESC"""

CURRENT_WIDTHS = [15, 15, 15, 50, 100, 15, 50, 100, 15, 50, 50]
LEGACY_WIDTHS = [15, 15, 15, 20, 100, 15, 20, 100, 15, 50]

PADDED_TIME_PATTERN = r"\d\d/\d\d/\d{4} \d\d:\d\d"
UNPADDED_TIME_PATTERN = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d"
DECIMAL_PATTERN = r"\d+(\.\d+)?"
CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def key_to_timestamp_sql(time_key: str) -> str:
    return f"strptime(lpad({time_key}::VARCHAR, 12, '0'), '%Y%m%d%H%M')"


def key(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y%m%d%H%M')::BIGINT"


def parse_integer_sql(column: str, max_digits: int) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d+') AND length(ltrim({column}, '0')) <= {max_digits}
        THEN TRY_CAST({column} AS BIGINT) END"""


def parse_duration_sql(column: str) -> str:
    rounded = f"floor(TRY_CAST(regexp_extract({column}, '^[0-9]+([.][0-9])?') AS DECIMAL(30, 1)) + 0.5)"
    return f"""CASE WHEN regexp_full_match({column}, '{DECIMAL_PATTERN}') AND {rounded} < 1e8
        THEN TRY_CAST({rounded} AS INTEGER) END"""


def minute(
    column: str, pattern: str = PADDED_TIME_PATTERN, time_format: str = "%m/%d/%Y %H:%M"
) -> str:
    parsed = f"try_strptime({column}, '{time_format}')"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '% 24:%'
        AND year({parsed}) > 0 THEN {parsed} END"""


def mean(decimals: int, condition: str = "true") -> str:
    total_duration = f"sum(trip_duration) FILTER ({condition})"
    trip_count = f"count(*) FILTER ({condition})"
    scaled = f"sign({total_duration}) * ((abs({total_duration}) * {2 * 10**decimals} + {trip_count}) // (2 * {trip_count}))"
    return f"({scaled})::DOUBLE / {10**decimals}" if decimals else f"({scaled})::BIGINT"


def season_start_sql(date_column: str) -> str:
    return f"(date_trunc('quarter', {date_column} + INTERVAL 1 MONTH) - INTERVAL 1 MONTH)::DATE"


TRIPS = f"""trips AS (
    SELECT fact_trip_id, fact_trip_source_id AS trip_id, fact_trip_duration AS trip_duration,
        fact_trip_start_time_id AS start_time_id, fact_trip_end_time_id AS end_time_id,
        fact_trip_start_station_id AS start_station_id, fact_trip_end_station_id AS end_station_id,
        fact_trip_bike_id AS bike_id, fact_trip_user_type_id AS user_type_id,
        {key_to_timestamp_sql("fact_trip_start_time_id")} AS start_time,
        {key_to_timestamp_sql("fact_trip_end_time_id")} AS end_time
    FROM fact_trip
)"""

MINUTES = """minutes AS (
    SELECT start_time_id AS time_id, start_time AS full_time FROM trips
    UNION SELECT end_time_id, end_time FROM trips
)"""

TIME_COLUMNS = """time_id AS dim_time_id, full_time AS dim_time_timestamp,
    year(full_time)::INT AS dim_time_year, quarter(full_time)::INT AS dim_time_quarter,
    month(full_time)::INT AS dim_time_month, day(full_time)::INT AS dim_time_day,
    week(full_time)::INT AS dim_time_week, dayofweek(full_time)::INT + 1 AS dim_time_weekday,
    hour(full_time)::INT AS dim_time_hour, minute(full_time)::INT AS dim_time_minute"""

TRIPS_WITH_USER_TYPE = """typed_rides AS (
    SELECT trips.*, dim_user_type_name AS user_type
    FROM trips JOIN dim_user_type ON dim_user_type_id = user_type_id
)"""

TRIPS_WITH_NAMES = """named_rides AS (
    SELECT trips.*, origin.dim_station_name AS start_station_name,
        destination.dim_station_name AS end_station_name
    FROM trips
    JOIN dim_station origin ON origin.dim_station_id = start_station_id
    JOIN dim_station destination ON destination.dim_station_id = end_station_id
)"""

TRIP_ENDPOINTS = """trip_ends AS (
    SELECT start_station_id AS station_id, start_time, start_time AS end_at, 1 AS starts, 0 AS ends
    FROM trips
    UNION ALL SELECT end_station_id, start_time, end_time, 0, 1 FROM trips
)"""

STORED_TRIPS = """stored AS (
    SELECT trips.*, fact_trip_id AS stored_id, dim_user_type_name AS user_type
    FROM trips LEFT JOIN dim_user_type ON dim_user_type_id = user_type_id
)"""


def build_csv_record_ctes(path_pattern: str, widths: list[int]) -> str:
    """Build the ``lines`` CTE (parsed fields and reject reason) and the ``records`` CTE (valid lines only)."""
    names = [name.strip() for name in TRIP_COLUMNS.split(",")] + ["model"]
    field_exprs = ", ".join(
        f"nullif(fields[{field_no}], '') AS {name}"
        for field_no, name in enumerate(names, 1)
    )
    width_checks = " ".join(
        f"WHEN strlen(fields[{field_no}]) > {width} THEN {field_no}"
        for field_no, width in enumerate(widths, 1)
    )
    return rf"""texts AS (
    SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS line_text
    FROM trip_csv_line WHERE line_no > 1 AND regexp_full_match(file_path, '{path_pattern}')
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM texts WHERE line_text <> ''
), lines AS (
    SELECT file_path, line_no, line_text, {field_exprs}, TRY_CAST(file_path[:4] AS INT) AS load_year,
        CASE {width_checks} END AS field_no,
        CASE WHEN fields IS NULL THEN 'malformed' WHEN field_no > 0 THEN 'too_wide' END AS reason
    FROM split
), records AS (SELECT * FROM lines WHERE reason IS NULL)"""


CURRENT_RECORDS = build_csv_record_ctes(
    r"20(19|2[0-4])/Ridership[^/]*\.csv", CURRENT_WIDTHS
)
LEGACY_RECORDS = build_csv_record_ctes(r"20(19|2[0-3])/[^/]*\.csv", LEGACY_WIDTHS)


def build_repair_ctes(source: str) -> str:
    """Build the ``screened`` and ``cleaned`` CTEs.

    ``screened`` adds each row's validation outcome; ``cleaned`` deduplicates valid rows by load year and trip id.
    """
    has_both_names = "r.start_station_name <> '' AND r.end_station_name <> ''"
    return rf"""cast_rows AS (
    SELECT r AS raw, r.load_year,
        {parse_integer_sql("r.trip_id", 10)} AS trip_id,
        {parse_duration_sql("r.trip_duration")} AS trip_duration,
        {parse_integer_sql("r.start_station_id", 6)} AS start_station_id,
        {minute("r.start_time")} AS start_time,
        if({has_both_names}, r.start_station_name, 'UNKNOWN') AS start_station_name,
        {parse_integer_sql("r.end_station_id", 6)} AS end_station_id,
        {minute("r.end_time")} AS given_end,
        if({has_both_names}, r.end_station_name, 'UNKNOWN') AS end_station_name,
        if(regexp_full_match(r.bike_id, '\d+'), {parse_integer_sql("r.bike_id", 6)}, -1) AS bike_id,
        coalesce(nullif(r.user_type, ''), 'UNKNOWN') AS user_type,
        coalesce(nullif(r.model, ''), 'UNKNOWN') AS model
    FROM {source} r
), screened AS (
    SELECT *,
        coalesce(given_end, date_trunc('minute', start_time + to_seconds(trip_duration))) AS end_time,
        CASE
            WHEN (raw.trip_id <> '' AND raw.trip_duration <> '' AND raw.start_time <> ''
                AND raw.start_station_id <> '' AND raw.end_station_id <> '') IS NOT TRUE
                THEN 'null_key'
            WHEN 'NULL' IN (raw.start_station_id, raw.end_station_id) THEN 'null_station'
            WHEN trip_id + trip_duration + start_station_id + end_station_id IS NULL
                OR start_time IS NULL THEN 'invalid_type'
            WHEN trim(raw.trip_duration, '0.') = '' THEN 'invalid_duration'
            WHEN bike_id IS NULL THEN 'invalid_bike'
            ELSE 'kept'
        END AS outcome
    FROM cast_rows
), cleaned AS (
    SELECT {TRIP_COLUMNS}, model, load_year FROM screened WHERE outcome = 'kept'
    QUALIFY row_number() OVER (PARTITION BY load_year, trip_id ORDER BY {DEDUP_ORDER_BY}) = 1
)"""


def complete(source: str) -> str:
    """Build the ``cleaned`` CTE, which drops incomplete rows and deduplicates by load year and trip id."""
    return f"""cast_rows AS (
    SELECT {parse_integer_sql("r.trip_id", 10)} AS trip_id,
        {parse_duration_sql("r.trip_duration")} AS trip_duration,
        {parse_integer_sql("r.start_station_id", 6)} AS start_station_id,
        {minute("r.start_time", UNPADDED_TIME_PATTERN)} AS start_time,
        nullif(nullif(r.start_station_name, ''), 'NULL') AS start_station_name,
        {parse_integer_sql("r.end_station_id", 6)} AS end_station_id,
        {minute("r.end_time", UNPADDED_TIME_PATTERN)} AS end_time,
        nullif(nullif(r.end_station_name, ''), 'NULL') AS end_station_name,
        {parse_integer_sql("r.bike_id", 6)} AS bike_id,
        nullif(nullif(trim(r.user_type, ' '), ''), 'NULL') AS user_type,
        'UNKNOWN' AS model, r.load_year
    FROM {source} r WHERE trim(r.trip_duration, '0.') <> ''
), cleaned AS (
    SELECT * FROM cast_rows WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_year, trip_id ORDER BY {DEDUP_ORDER_BY}) = 1
)"""


def build_batch_ctes(source: str, batch_column: str) -> str:
    """Build the ``batches`` CTE (typed trips with time keys) and the ``latest`` CTE (latest version per trip)."""
    return f"""batches AS (
    SELECT {TRIP_COLUMNS}, model, {batch_column} AS batch_no,
        {key("start_time")} AS start_time_id, {key("end_time")} AS end_time_id
    FROM {source}
), latest AS (
    SELECT * FROM batches QUALIFY batch_no = max(batch_no) OVER (PARTITION BY trip_id)
)"""


TYPED_BATCHES = build_batch_ctes("typed_trip", "batch_no")
YEAR_BATCHES = build_batch_ctes("cleaned", "load_year")

MERGED_TRIPS = f"""merged AS (
    SELECT trip_id, stored_id, {TRIP_VALUE_COLUMNS}, user_type FROM stored ANTI JOIN latest USING (trip_id)
    UNION ALL
    SELECT trip_id, stored_id, {TRIP_VALUE_COLUMNS}, user_type
    FROM latest LEFT JOIN (SELECT trip_id, stored_id FROM stored) USING (trip_id)
)"""

FINAL_MINUTES = """final_minutes AS (
    SELECT time_id FROM minutes UNION SELECT unnest([start_time_id, end_time_id]) FROM batches
)"""

# All station names and bike models in the batches, and the latest non-placeholder value per dimension member.
LABELS = """mentions AS (
    SELECT 'station' AS kind, start_station_id AS id, start_station_name AS label, batch_no,
        start_time AS seen, trip_id
    FROM batches
    UNION ALL SELECT 'station', end_station_id, end_station_name, batch_no, end_time, trip_id
    FROM batches
    UNION ALL SELECT 'bike', bike_id, if(bike_id = -1, 'UNKNOWN', model), batch_no, start_time, trip_id
    FROM batches
), labels AS (
    SELECT kind, id, first(label ORDER BY batch_no DESC, seen DESC, trip_id DESC, label DESC)
        FILTER (label NOT IN ('UNKNOWN', 'NULL')) AS label
    FROM mentions GROUP BY kind, id
)"""

FINAL_STATIONS = """final_stations AS (
    SELECT coalesce(id, dim_station_id) AS id, coalesce(label, dim_station_name, 'UNKNOWN') AS label,
        dim_station_name AS stored_label
    FROM (SELECT * FROM labels WHERE kind = 'station') FULL JOIN dim_station ON id = dim_station_id
)"""

FINAL_BIKES = """final_bikes AS (
    SELECT coalesce(id, dim_bike_id) AS id,
        coalesce(label, if(dim_bike_id = -1, NULL, dim_bike_model), 'UNKNOWN') AS label,
        dim_bike_model AS stored_label
    FROM (SELECT * FROM labels WHERE kind = 'bike') FULL JOIN dim_bike ON id = dim_bike_id
)"""

SIGNED_TRIPS = f"""signed_trips AS (
    SELECT start_time, start_station_id, end_station_id, 1 AS change_sign FROM trips
    UNION ALL
    SELECT {key_to_timestamp_sql("start_time_id")}, start_station_id, end_station_id, change_sign FROM fact_trip_log
)"""
