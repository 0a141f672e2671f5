"""Test the CLI end to end, from warehouse setup to export."""

import shutil

import pytest

from spokehouse import cli
from tests.support import raw_row, write_csv


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(name, *args, status=0):
        assert cli.main([name, str(tmp_path / "warehouse"), *map(str, args)]) == status
        output = capsys.readouterr()
        return output.err if status else output.out.replace(" ", "")

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_load_report_and_export_end_to_end(run, tmp_path):
    write_csv(tmp_path / "source" / "2021" / "Ridership.csv", ",".join(raw_row()[:-1]))
    run("setup")
    assert "|fact_trip|1|0|" in run("load", tmp_path / "source", 2021)
    run("refresh")
    assert "|2021|1|" in run("report", "trips_per_year")
    assert "|10|1|600|" in run("report", "hourly_analysis")
    assert "|7000|Alpha|" in run("show", "dim_station")
    assert "|05/01/202110:00|05/01/202110:10|Alpha|Beta|" in run("month", 2021, 5)
    assert "|202105011000|" in run("trips", 202105011000, 202105011001)
    assert "|202105011000|" not in run("trips", 202101010000, 202105011000)
    assert "|fact_trip|2021-05|1|1|" in run("usage")
    run("export", tmp_path / "export", 2021)
    assert len(list((tmp_path / "export").iterdir())) == 2 * 12 + 3
    run("register", "from_command_line")
    assert "|600|" in run("sql", "SELECT sum(fact_trip_duration) FROM fact_trip")
    assert "table_dictionary/write=" in run("superseded")


def test_load_archives_loads_valid_archive_and_reports_unreadable_one(run, tmp_path):
    write_csv(tmp_path / "content" / "nested" / "trips.csv", ",".join(raw_row()[:-1]))
    shutil.make_archive(
        str(tmp_path / "downloads" / "2021" / "whole"), "zip", tmp_path / "content"
    )
    (tmp_path / "downloads" / "2021" / "failed.zip").touch()
    output = run("load-archives", tmp_path / "downloads", 2021, 2022, "--reclaim")
    assert "|2021|fact_trip|1|0|" in output and "|failed.zip|" in output
    assert run("superseded") == ""


def test_invalid_usage_fails_with_error_message(run, tmp_path):
    assert "has no table mv_time_trip" in run("report", "trips_per_year", status=1)
    assert "no source folder" in run("load", tmp_path / "misspelt", 2021, status=1)
    assert "has no table fact_trip" in run("refresh", status=1)
    run("setup")
    assert "no folder" in run(
        "setup", "--replace", "--star", tmp_path / "misspelt", status=1
    )
    assert "--replace" in run("setup", status=1)
    run("setup", "--replace")
