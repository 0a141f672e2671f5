"""Helpers to build small inputs and to compare results."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import FACT_TRIP
from spokehouse.operators.star import to_keyed_trips
from spokehouse.sources.inputs import TYPED_TRIP

HEADER = "id,duration,from,started,from name,to,ended,to name,bike,rider,model"

RAW_RECORD = {
    "trip_id": "1",
    "trip_duration": "600",
    "start_station_id": "7000",
    "start_time": "05/01/2021 10:00",
    "start_station_name": "Alpha",
    "end_station_id": "7001",
    "end_time": "05/01/2021 10:10",
    "end_station_name": "Beta",
    "bike_id": "10",
    "user_type": "Annual Member",
    "model": "ICONIC",
    "load_year": 2021,
}


def key_of(timestamp):
    return int(f"{timestamp.year}{timestamp:%m%d%H%M}")


def raw_row(**overrides):
    return tuple({**RAW_RECORD, **overrides}.values())


def fact_row(
    fact_id,
    start="2021-05-01 10:00",
    seconds=600,
    route=(1, 2),
    bike=1,
    user_type=1,
    **overrides,
):
    start_ts = datetime.fromisoformat(start)
    end_ts = (
        datetime.fromisoformat(overrides["end"])
        if "end" in overrides
        else start_ts + timedelta(seconds=seconds)
    )
    return (
        fact_id,
        overrides.get("source", fact_id),
        seconds,
        key_of(start_ts),
        key_of(end_ts),
        *route,
        bike,
        user_type,
    )


def typed_row(trip_id, start="2021-05-01 10:00", **overrides):
    start_ts = datetime.fromisoformat(start)
    values = (
        trip_id,
        600,
        7000,
        start_ts,
        "Alpha",
        7001,
        start_ts + timedelta(minutes=10),
        "Beta",
        10,
    )
    trip = dict(zip(TYPED_TRIP.columns, (*values, "Annual Member", "ICONIC", 1)))
    return tuple({**trip, **overrides}.values())


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def _input_schema(table):
    return StructType(
        [field for field in table.schema if field.name not in table.partition_by]
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using a DDL string or a table definition as the schema."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else _input_schema(schema)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_raw_df(spark, rows):
    return make_df(spark, STAGING_TRIP, rows)


def make_typed_df(spark, rows):
    return make_df(spark, TYPED_TRIP, rows)


def make_trip_df(spark, rows):
    return to_keyed_trips(make_df(spark, FACT_TRIP, rows))


def write_tables(directory, tables):
    """Write each input table as a Parquet file and return the directory path."""
    for table, rows in tables.items():
        pq.write_table(
            _to_arrow_table(_input_schema(table), rows),
            directory / f"{table.name}.parquet",
        )
    return str(directory)


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in (HEADER, *lines)).encode())


def local_path(location):
    return Path(location.removeprefix("file:"))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, preserving row order."""
    return _to_tuples(df.select(*(columns or df.columns)).toArrow())


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def _to_multiset(table):
    return Counter(
        tuple(
            f"{value + 0.0:.11g}" if isinstance(value, float) else value
            for value in row
        )
        for row in _to_tuples(table)
    )


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"


def executed_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
