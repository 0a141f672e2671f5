"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.extract`."""

from spokehouse.queries.common_sql import CURRENT_RECORDS, LEGACY_RECORDS, TRIP_COLUMNS

EXTRACT_CSV_TO_STAGING = f"""
WITH {CURRENT_RECORDS}
SELECT {TRIP_COLUMNS}, model, load_year FROM records
"""

EXTRACT_LEGACY_CSV = f"""
WITH {LEGACY_RECORDS}
SELECT {TRIP_COLUMNS}, load_year FROM records
"""

CSV_BAD_RECORDS = f"""
WITH {CURRENT_RECORDS}
SELECT file_path, line_no, line_text, reason, field_no FROM lines WHERE reason IS NOT NULL
"""
