"""Test streaming jobs with out-of-order data, restarts and replayed micro-batches."""

from datetime import datetime
from functools import partial

import pytest

from spokehouse.model.star import DIM_STATION, FACT_TRIP
from spokehouse.operators.star import StarSchema
from spokehouse.plans.refresh import STATION_TRIP, initialize_aggregate
from spokehouse.sources.inputs import FACT_TRIP_LOG, TRIP_CSV_LINE
from spokehouse.streaming.bike_sessions import BIKE_SESSION, track_sessions
from spokehouse.streaming.departures import HOURLY_DEPARTURE, count_departures
from spokehouse.streaming.ingest import ingest_lines, read_ingested
from spokehouse.streaming.runner import read_inbox, run_available_now
from spokehouse.streaming.summary_refresh import follow_changes
from spokehouse.streaming.trip_upsert import CURRENT_TRIP, upsert_trips
from tests.support import (
    fact_row,
    make_df,
    local_path,
    make_raw_df,
    raw_row,
    collect_sorted_rows,
    make_trip_df,
    make_typed_df,
    typed_row,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Provide a function that runs a streaming job on each input batch in order.

    The checkpoint's commit log is cleared after the first batch to simulate a crash right after
    the job wrote its output. Spark then replays that micro-batch on restart.
    """

    def run_batches(job, first_batch, *remaining_batches):
        input_dir = str(tmp_path / "inbox")
        for batch in (first_batch, *remaining_batches):
            batch.coalesce(1).write.mode("append").parquet(input_dir)
            run_available_now(
                job(read_inbox(spark, input_dir, batch.schema), store.reopen())
            )
            if batch is first_batch:
                (commits_dir,) = local_path(store.root.location).glob(
                    "_checkpoints/*/commits"
                )
                for commit_file in commits_dir.iterdir():
                    commit_file.unlink()
        return store.reopen()

    return run_batches


def test_lines_are_ingested_exactly_once_and_partitioned_by_outcome(spark, deliver):
    texts = ["header", ",".join(raw_row()[:-1]), "1,0", 'stray"quote']
    lines = [
        ("2021/Ridership.csv", line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    batches = (make_df(spark, TRIP_CSV_LINE, rows) for rows in (lines[1:3], lines[::3]))
    store = deliver(partial(ingest_lines, years=[2021]), *batches)
    assert collect_sorted_rows(
        read_ingested(store), "line_no", "outcome", "reason", "trip_id", "line_text"
    ) == [
        (2, "kept", None, 1, None),
        (3, "rejected", "null_key", None, "1,0"),
        (4, "bad_record", "malformed", None, 'stray"quote'),
    ]
    assert len(store.root.glob("ingested_line/outcome=*")) == 3


def test_upsert_moves_trip_across_partitions_and_ignores_stale_versions(spark, deliver):
    first_batch = [
        typed_row(1, "2021-01-10 08:00", batch_no=1),
        typed_row(2, "2021-03-10 08:00", batch_no=3),
    ]
    second_batch = [
        typed_row(1, "2021-02-10 08:00", batch_no=2),
        typed_row(2, "2021-04-10 08:00", batch_no=2),
    ]
    store = deliver(
        upsert_trips,
        make_typed_df(spark, first_batch),
        make_typed_df(spark, second_batch),
    )
    assert collect_sorted_rows(
        store.read(CURRENT_TRIP), "trip_id", "batch_no", "start_month"
    ) == [(1, 2, 2), (2, 3, 3)]
    assert "start_year=2021/start_month=1" not in store.current(CURRENT_TRIP).writes


def test_departures_are_deduplicated_regardless_of_lateness(spark, deliver):
    first_batch = [raw_row(), raw_row(trip_id="2", start_time="09/30/2024 23:59")]
    duplicate = raw_row(trip_id="001", start_time="05/01/2021 10:59")
    second_batch = [duplicate, raw_row(trip_id="3"), raw_row(trip_id="x")]
    store = deliver(
        count_departures,
        make_raw_df(spark, first_batch),
        make_raw_df(spark, second_batch),
    )
    assert collect_sorted_rows(
        store.read(HOURLY_DEPARTURE), "hour_start", "trip_count"
    ) == [
        (datetime(2021, 5, 1, 10), 2),
        (datetime(2024, 9, 30, 23), 1),
    ]


def test_retraction_cancels_insert_that_arrives_later(spark, store, deliver):
    tables = {
        FACT_TRIP: [fact_row(1, route=(1, 1))],
        DIM_STATION: [(1, "Alpha"), (2, "Beta")],
    }
    star = StarSchema(lambda table: make_df(spark, table, tables[table]))
    initialize_aggregate(store, STATION_TRIP, star)
    del tables[FACT_TRIP]
    batches = (
        make_df(spark, FACT_TRIP_LOG, [(1, 1, 9, sign, 202101010000, 1, 2)])
        for sign in (-1, 1)
    )
    store = deliver(partial(follow_changes, summary=STATION_TRIP, star=star), *batches)
    assert collect_sorted_rows(store.read(STATION_TRIP.table)) == [(1, "Alpha", 1, 1)]


def test_late_trip_merges_sessions_across_month_boundary(spark, deliver):
    start_times = [
        "2021-01-31 23:00",
        "2021-02-01 00:20",
        "2021-02-01 01:01",
        "2021-01-31 23:40",
    ]
    *on_time_trips, late_trip = (
        fact_row(trip_id, start_time) for trip_id, start_time in enumerate(start_times)
    )
    store = deliver(
        track_sessions,
        make_trip_df(spark, on_time_trips),
        make_trip_df(spark, [late_trip]),
    )
    sessions = store.read(BIKE_SESSION)
    assert collect_sorted_rows(
        sessions, "session_start", "session_end", "trip_count", "total_duration"
    ) == [
        (datetime(2021, 1, 31, 23), datetime(2021, 2, 1, 0, 30), 3, 1800),
        (datetime(2021, 2, 1, 1, 1), datetime(2021, 2, 1, 1, 11), 1, 600),
    ]
