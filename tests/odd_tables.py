"""A small dataset covering the edge cases that the table schemas allow.

All data, including the corrupted text and the adversarial file paths, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import DIM_BIKE, DIM_STATION, DIM_USER_TYPE, FACT_TRIP
from spokehouse.sources.inputs import (
    FACT_TRIP_LOG,
    KEYED_TRIP,
    SPECIAL_DAY,
    TRIP_ARCHIVE,
    TRIP_CSV_LINE,
    TYPED_TRIP,
)
from tests.support import HEADER, RAW_RECORD, fact_row, key_of

# DST transitions, leap days, ISO weeks belonging to another year, and month and year boundaries.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2018-12-31 23:59",
        "2019-01-01 00:00",
        "2019-01-31 00:00",
        "2019-01-31 23:59",
        "2019-03-10 02:30",
        "2019-11-03 01:30",
        "2019-12-30 08:00",
        "2020-02-28 23:59",
        "2020-02-29 17:00",
        "2023-12-31 23:30",
        "2024-01-31 23:59",
        "2024-02-01 00:00",
    )
]
NAMES = [
    "Alpha",
    "alpha",
    " Alpha ",
    'Say "hi", Ave',
    "back\\slash\\",
    "Émile",
    "Ａ",
    "🚲",
    "UNKNOWN",
    "NULL",
]
USER_TYPES = [
    "Annual Member",
    "Casual Member",
    " Casual Member",
    "UNKNOWN",
    "NULL",
    "Zoë",
    "\tTab",
]
MODELS = ["ICONIC", "iconic", "EBIKE", "NA", "UNKNOWN", "NULL"]

EDGE_CASE_IDS = [
    None,
    "",
    "NULL",
    " 7",
    "7 ",
    "+7",
    "-1",
    "7.0",
    "1e3",
    "７",
    "7\r",
    "999999",
    "1000000",
]
EDGE_CASE_IDS += ["0", "00000000000007", "9999999999", "10000000000", "9" * 40]
EDGE_CASE_DURATIONS = [
    None,
    "",
    "NULL",
    "0",
    "00.000",
    "0.4",
    "0.5",
    "59.5",
    "60.",
    ".5",
    "1,5",
    "-5",
]
EDGE_CASE_DURATIONS += [
    "99999999.49",
    "99999999.5",
    "0.0000000000001",
    "0.4" + "9" * 40,
    "9" * 40,
]
EDGE_CASE_DURATIONS += ["9223372036854775807.9"]
EDGE_CASE_TIMES = [
    None,
    "",
    "NULL",
    "n/a",
    "02/30/2021 10:00",
    "02/29/2020 10:00",
    "02/29/2100 10:00",
]
EDGE_CASE_TIMES += [
    "05/01/2021 24:00",
    "05/01/2021 10:60",
    "13/01/2021 10:00",
    "00/10/2021 10:00",
]
EDGE_CASE_TIMES += [
    "05/01/0000 10:00",
    "01/01/0001 00:00",
    "10/10/1582 10:00",
    "5/1/2021 9:05",
    "5/1/2021 9:5",
]
EDGE_CASE_TIMES += [
    "2021-05-01 10:00",
    "2021-05-01 10:00:59",
    "2021-5-1 10:00",
    "05/01/2021 10:00:60",
]
EDGE_CASE_TIMES += [
    "5/1/2021 9:05:07",
    " 05/01/2021 10:00",
    "05/01/2021 10:00\r",
    "03/10/2019 02:30",
]
EDGE_CASE_TEXTS = [None, "", " ", "NULL", " NULL ", "NA", "é" * 25, "é" * 26, "é" * 51]

EDGE_CASE_LINES = [
    "",
    "\r",
    "\r\r",
    "   ",
    ",,,",
    "7",
    HEADER,
    '"',
    '""',
    '"""',
    'a"b,c',
    '"a"b,c',
    '"a", "b"',
]
EDGE_CASE_LINES += [
    '"open,1,2',
    '1,2,3,4,5,6,7,8,9,10,11,stray"',
    '"x",' * 5000,
    '"' + '""' * 5000 + '"',
]
EDGE_CASE_LINES += [
    "\ufeff1,2",
    "a\\,b\\\\",
    '"' + '""' * 15 + '"',
    '"' + '""' * 16 + '"',
    "a\u2028b,\x85",
]

SOURCE_PATHS = [
    "2019/Ridership-Q1.csv",
    "2019/Ridership [a]{b} 100%+é=:.csv",
    "2023/Ridership.csv",
]
SOURCE_PATHS += [
    "2023/_hidden.csv",
    "2023/.csv",
    "2023/ridership-lower.csv",
    "2023/Ridership.CSV",
]
SOURCE_PATHS += [
    "2023/nested/Ridership.csv",
    "2023/Ridership.csv.bak",
    "2025/Ridership.csv",
]
SOURCE_PATHS += [
    "../2023/Ridership-up.csv",
    "/2023/Ridership-root.csv",
    "2019/../2023/Ridership-over.csv",
]


def _random_timestamp(rng):
    return rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        minutes=rng.choice([0, 0, 1, 10, 30, 31, 40, 41, 75])
    )


def _random_record(rng):
    start_time = _random_timestamp(rng)
    return {
        **RAW_RECORD,
        "trip_id": str(rng.randint(1, 400)),
        "trip_duration": str(rng.choice([9, 60, 600])),
        "start_station_id": str(rng.randint(1, 12)),
        "start_time": f"{start_time:%m/%d/%Y %H:%M}",
        "start_station_name": rng.choice(NAMES),
        "end_station_id": str(rng.randint(1, 12)),
        "end_time": f"{start_time + timedelta(minutes=10):%m/%d/%Y %H:%M}",
        "end_station_name": rng.choice(NAMES),
        "bike_id": str(rng.randint(1, 7)),
        "user_type": rng.choice(USER_TYPES),
        "model": rng.choice(MODELS),
        "load_year": rng.choice([2019, 2023]),
    }


def _generate_raw_records(rng):
    edge_cases_by_suffix = {
        "_id": EDGE_CASE_IDS,
        "_duration": EDGE_CASE_DURATIONS,
        "_time": EDGE_CASE_TIMES,
    }
    records = [_random_record(rng) for _ in range(80)]
    for column in STAGING_TRIP.columns[:-1]:
        values = next(
            (
                cases
                for suffix, cases in edge_cases_by_suffix.items()
                if column.endswith(suffix)
            ),
            EDGE_CASE_TEXTS,
        )
        records += [{**_random_record(rng), column: value} for value in values]
        duplicate_template = {
            **_random_record(rng),
            "trip_id": str(rng.randint(500, 10**6)),
        }
        records += [
            {**duplicate_template, column: _random_record(rng)[column]}
            for _ in range(4)
        ]
    return [tuple(record.values()) for record in records + records[:10]]


def _format_csv_line(rng, record):
    quote_all = rng.random() < 0.2
    fields = (value or "" for value in record[: rng.choice([10, 11, 11])])
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set('",')
            else field
        )
        for field in fields
    ) + rng.choice(["", "", "\r"])


def _generate_source_lines(rng, records):
    rows = []
    for file_index, path in enumerate(SOURCE_PATHS):
        file_records = (
            records[file_index::3] if file_index < 3 else rng.sample(records, 5)
        )
        header = "" if file_index == 1 else "\ufeff" + HEADER
        lines = [
            header,
            *(_format_csv_line(rng, record) for record in file_records),
            *EDGE_CASE_LINES,
        ]
        rows += [(path, line_no, line) for line_no, line in enumerate(lines, start=1)]
    rng.shuffle(rows)
    return [*rows, ("2020/Ridership-header-only.csv", 1, HEADER)]


def _generate_fact_rows(rng):
    """Generate trips with duplicate source IDs and orphaned foreign keys (station 9, bike 5, user type 9)."""
    rows = [
        fact_row(
            3 * i,
            str(_random_timestamp(rng)),
            seconds=rng.choice([-30, 0, 1, 59, 600, 600, 600, 601, 2400, 86_400 * 3]),
            route=(rng.choice([1, 1, 1, 2, 3, 4, 9]), rng.choice([1, 2, 2, 2, 5, 9])),
            bike=rng.choice([-1, 1, 1, 2, 3, 5]),
            user_type=rng.choice([1, 1, 2, 3, 4, 9]),
            source=rng.randint(1, 150),
        )
        for i in range(1, 201)
    ]
    return [
        *rows,
        fact_row(700, "2019-01-15 12:00", end="1970-01-01 00:00"),
        fact_row(701, "2019-01-15 12:00", seconds=86_400 * 100),
        fact_row(702, "2021-06-01 00:00", route=(20, 21), source=151),
    ]


def _generate_typed_rows(rng):
    """Generate batches of typed trips. Trip 151, the only trip in its month, is updated to a different month."""
    rows = []
    for batch_no in (-1, 0, 7):
        for trip_id in (
            151,
            *rng.sample(range(100, 151), 25),
            *rng.sample(range(152, 200), 25),
        ):
            start_time = _random_timestamp(rng)
            end_time = start_time + timedelta(minutes=rng.choice([-5, 0, 10]))
            origin, destination = (
                (rng.randint(1, 30), time, rng.choice(NAMES))
                for time in (start_time, end_time)
            )
            trip_attributes = (
                rng.choice([-1, *range(1, 30)]),
                rng.choice(USER_TYPES),
                rng.choice(MODELS),
                batch_no,
            )
            rows.append((trip_id, 60, *origin, *destination, *trip_attributes))
    last_batch_trip_ids = {row[0] for row in rows if row[-1] == 7}
    return rows + [
        (*row[:-1], 7)
        for row in rows
        if row[-1] == 0 and row[0] not in last_batch_trip_ids
    ]


def _generate_keyed_rows(rng):
    time_keys = [
        None,
        201901010000,
        202102301000,
        202113011000,
        202100002460,
        -201901010000,
        10**12,
        -(2**63),
    ]
    ids = [None, -1, 1, 2, 9, 999, 1000, 999_999, -(10**6), 10**10]
    durations = [None, -5, 10**8, -(2**31)]
    rows = [
        (
            rng.choice(ids),
            rng.choice(durations),
            *rng.choices(time_keys, k=2),
            *rng.choices(ids, k=4),
        )
        for _ in range(60)
    ]
    return [*rows, *rows[:5], *[(77, *[None] * 7)] * 2]


def _generate_change_log(rng):
    """Generate a change log with random retractions, so running counts reach zero and go negative."""
    rows = []
    for i in range(300):
        batch_no = rng.randint(0, 2)
        sign = rng.choice([1, -1])
        start_time_key = key_of(
            _random_timestamp(rng) + timedelta(hours=rng.randint(0, 2))
        )
        rows.append(
            (
                i,
                batch_no,
                i,
                sign,
                start_time_key,
                rng.randint(1, 10),
                rng.randint(1, 10),
            )
        )
    return rows


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    records = _generate_raw_records(rng)
    station_names = [
        "Union",
        "Union",
        *NAMES[2:7],
        "",
        "two\nlines",
        "cr\rand\r\nlf",
        "#hash",
        "🚲",
        '"',
    ]
    user_types = ["Annual Member", "Casual Member ", "UNKNOWN", "Casual Member", ""]
    return {
        STAGING_TRIP: [*records, ("8\n", *records[0][1:])],
        TRIP_CSV_LINE: _generate_source_lines(rng, records),
        TRIP_ARCHIVE: [],
        TYPED_TRIP: _generate_typed_rows(rng),
        KEYED_TRIP: _generate_keyed_rows(rng),
        FACT_TRIP: _generate_fact_rows(rng),
        FACT_TRIP_LOG: _generate_change_log(rng),
        DIM_STATION: list(
            zip([1, 2, 3, 4, 5, 6, 7, 8, 40, 41, 42, 43, 44], station_names)
        ),
        DIM_BIKE: [
            (-1, "ICONIC"),
            (1, "UNKNOWN"),
            (2, "EBIKE"),
            (3, "NULL"),
            (100, "EBIKE"),
        ],
        DIM_USER_TYPE: list(zip([1, 2, 3, 4, 8], user_types)),
        SPECIAL_DAY: [
            *[(date(2019, 1, 1), "holiday", "New year")] * 2,
            (date(2019, 1, 1), "event", None),
            (date(2020, 2, 29), "Event", "Leap ride"),
            (date(2022, 7, 1), "event", "No trips"),
            (date(2019, 3, 10), None, None),
            (None, "holiday", "Undated"),
        ],
    }
