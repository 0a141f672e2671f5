"""Test extraction from CSV directories and ZIP archives. The corrupt files are synthetic."""

import csv
import io
import re
import zipfile
from collections import Counter

import pytest

from spokehouse.model.staging import BAD_RECORD, UNREADABLE_ARCHIVE
from spokehouse.queries.extract import extract_zipped_archives
from spokehouse.sources.inputs import TRIP_ARCHIVE
from tests.support import collect_rows, collect_sorted_rows, sql_rows, write_tables


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_flattens_csv_members_regardless_of_archive_name(spark, tmp_path):
    zip_bytes = make_zip(
        ("deep/er/a.csv", b'header\r\n1,"x, ""y"""\r\n\nstray"\n2,\xff'),
        ("a.csv", b"header\n3," + b"9" * 200),
        ("a.csv", b"header\n3\n"),
        ("a.CSV", b"header\n4\n"),
        ("a.csv.bak", b"header\n5\n"),
    )
    names = ["../up/é 100%+.zip", "_no ending"]
    data_dir = write_tables(
        tmp_path, {TRIP_ARCHIVE: [(name, 2021, zip_bytes) for name in names]}
    )
    expected_fields = [("1", 'x, "y"'), ("2", "\ufffd"), ("3", None), ("3", "9" * 200)]
    records = collect_sorted_rows(extract_zipped_archives(spark, data_dir))
    assert [record[:4] for record in records] == [
        (name, "a.csv", *pair) for name in names for pair in expected_fields
    ]


def _reference_unpack(archive_name, zip_bytes):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    for member in archive.infolist():
        text = (
            archive.read(member).decode(errors="replace")
            if member.filename.endswith(".csv")
            else ""
        )
        for line in (line.removesuffix("\r") for line in text.split("\n")[1:]):
            if line and re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
                values = [value or None for value in next(csv.reader([line]))] + [
                    None
                ] * 11
                yield (archive_name, member.filename.rpartition("/")[2], *values[:11])


def test_archive_extraction_matches_reference_implementation(spark, small_dir):
    expected = Counter(
        record
        for name, zip_bytes in sql_rows(
            small_dir, "SELECT archive_name, zip_bytes FROM trip_archive"
        )
        if zipfile.is_zipfile(io.BytesIO(zip_bytes))
        for record in _reference_unpack(name, zip_bytes)
    )
    assert (
        expected
        and Counter(collect_rows(extract_zipped_archives(spark, small_dir))) == expected
    )
