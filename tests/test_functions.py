"""Test column expressions against Python's datetime, decimal and csv modules."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull

from spokehouse.functions import clock
from spokehouse.functions.arithmetic import (
    mean_rounded_to_two_places,
    mean_rounded_to_integer,
)
from spokehouse.functions.csv_fields import field_value, split_fields
from spokehouse.functions.parsing import (
    MIXED_FORMATS,
    UNPADDED,
    parse_duration,
    parse_id,
    parse_minute,
)
from tests.support import make_df, collect_rows, key_of


def evaluate(spark, data_type, values, *expressions):
    results = collect_rows(
        make_df(spark, f"value {data_type}", [(value,) for value in values]),
        *expressions,
    )
    return results if len(expressions) > 1 else [result for (result,) in results]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_derives_calendar_parts_from_time_key_across_centuries(spark):
    rng = random.Random(1)
    timestamps = [
        datetime.min + timedelta(minutes=rng.randrange(5_258_964_960))
        for _ in range(300)
    ]
    timestamps += [
        datetime(2019, 3, 10, 2, 30),
        datetime(2019, 12, 30),
        datetime(1582, 10, 10),
        datetime.min,
    ]
    ts_col = clock.key_to_timestamp("value")
    results = evaluate(
        spark,
        "long",
        map(key_of, timestamps),
        ts_col,
        clock.time_key(ts_col),
        *clock.calendar_parts("value"),
    )
    for ts, result in zip(timestamps, results, strict=True):
        quarter = (ts.month + 2) // 3
        week = ts.isocalendar().week
        weekday = ts.isoweekday() % 7 + 1
        assert result[:2] == (ts, key_of(ts))
        assert result[2:] == (
            ts.year,
            quarter,
            ts.month,
            ts.day,
            week,
            weekday,
            ts.hour,
            ts.minute,
        )


def test_parse_id_accepts_only_ascii_digits_within_limit(spark, either_mode):
    expected = {"0007": 7, "999999": 999_999, "0" * 30 + "1": 1}
    expected |= dict.fromkeys(
        ["1000000", "", " 7", "+7", "-1", "7.0", "7\n", "７", None]
    )
    assert evaluate(spark, "string", expected, parse_id("value", 6)) == list(
        expected.values()
    )


def test_durations_round_half_up_exactly(spark, either_mode):
    expected = {"90.5": 91, "0.4": 0, "0.4" + "9" * 40: 0, "99999999.49": 99_999_999}
    expected |= dict.fromkeys(
        ["99999999.5", "4294967295", "9" * 30, "5.", ".5", "1,5", "-5", "1e3"]
    )
    assert evaluate(spark, "string", expected, parse_duration("value", 8)) == list(
        expected.values()
    )


def test_parse_minute_accepts_only_valid_timestamps_in_given_formats(
    spark, either_mode
):
    dst_gap_ts = datetime(2019, 3, 10, 2, 30)
    expected = {
        "03/10/2019 02:30": (dst_gap_ts, dst_gap_ts, dst_gap_ts),
        "3/10/2019 2:30": (None, dst_gap_ts, dst_gap_ts),
        "2019-03-10 02:30:59": (None, None, dst_gap_ts),
    }
    invalid_timestamps = [
        "02/30/2021 10:00",
        "05/01/2021 24:00",
        "05/01/0000 10:00",
        "03/10/2019 02:30 ",
    ]
    expected |= dict.fromkeys(invalid_timestamps, (None, None, None))
    parsers = (
        parse_minute("value"),
        parse_minute("value", [UNPADDED]),
        parse_minute("value", MIXED_FORMATS),
    )
    assert evaluate(spark, "string", expected, *parsers) == list(expected.values())


def test_means_match_decimal_half_up_rounding(spark, either_mode):
    cases = [(201, 200), (-201, 200), (5, 2), (-5, 2), (1, 3), (0, 7), (2**62, 10**9)]
    totals_df = make_df(spark, "total long, count long", [*cases, (0, 0)])
    expected = [
        tuple(
            float(mean.quantize(Decimal(unit), ROUND_HALF_UP)) for unit in ("1", "0.01")
        )
        for mean in (Decimal(total) / count for total, count in cases)
    ]
    means = collect_rows(
        totals_df,
        mean_rounded_to_integer("total", "count"),
        mean_rounded_to_two_places("total", "count"),
    )
    assert means == [*expected, (None, None)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é\r', max_size=6), min_size=3, max_size=3),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    field_exprs = (field_value(split_fields("value"), index) for index in range(4))
    parsed_rows = evaluate(
        spark, "string", buffer.getvalue().split("\n")[:-1], *field_exprs
    )
    assert parsed_rows == [
        (*(field or None for field in record), None) for record in records
    ]


def test_split_fields_rejects_invalid_quoting_regardless_of_line_length(spark):
    lines = [
        'a"b',
        '"a"b',
        '"a',
        ' "a"',
        '"""',
        '"x",' * 100_000 + '"',
        '"x",' * 100_000,
    ]
    assert evaluate(spark, "string", lines, isnull(split_fields("value"))) == [
        True
    ] * 6 + [False]
