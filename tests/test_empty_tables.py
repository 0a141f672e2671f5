"""Test jobs and reports on empty input tables."""

import pytest

from spokehouse.queries import (
    dimensions,
    estimates,
    exports,
    extract,
    fleet,
    kpis,
    models,
    network,
    quality,
    reports,
    streams,
)


@pytest.mark.parametrize(
    "query, rows",
    [
        (extract.extract_csv_to_staging, 0),
        (extract.extract_zipped_archives, 0),
        (dimensions.assign_fact_ids, 0),
        (exports.export_fact_monthly, 0),
        (exports.export_warehouse, 123),
        (quality.check_nulls_and_ranges, 24),
        (quality.check_foreign_keys, 6),
        (reports.trips_per_year, 0),
        (exports.export_dimensions, 0),
        (exports.export_legacy_gap, 60),
        (kpis.trip_volume, 1),
        (kpis.daily_rolling_trips, 0),
        (fleet.overlapping_bike_trips, 0),
        (fleet.peak_bikes_in_use, 0),
        (streams.stream_csv_ingest, 0),
        (network.station_flow_rank, 0),
        (network.station_components, 0),
        (network.station_communities, 0),
        (network.fastest_paths_from_hub, 0),
        (estimates.approx_frequent_routes, 0),
        (models.forecast_daily_trips, 274),
        (models.infer_user_type, 0),
        (models.cluster_station_profiles, 0),
        (models.detect_unusual_demand, 0),
    ],
)
def test_empty_input_returns_expected_row_count(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows
