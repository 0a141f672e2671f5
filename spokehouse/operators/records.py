"""Parse source CSV lines into raw records with string columns."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from spokehouse.functions.csv_fields import (
    field_value,
    split_fields,
    strip_carriage_return,
)
from spokehouse.functions.parsing import matches
from spokehouse.model.staging import TRIP_COLUMNS, CsvLayout

MALFORMED, TOO_WIDE = "malformed", "too_wide"


def filter_data_lines(
    lines_df: DataFrame, layout: CsvLayout, years: Iterable[int]
) -> DataFrame:
    """Return the non-header lines of files that match the layout in the given year directories."""
    year_pattern = "|".join(str(year) for year in years)
    path_pattern = rf"(?:{year_pattern})/{re.escape(layout.name_prefix)}[^/]*\.csv"
    return lines_df.filter(matches("file_path", path_pattern) & (col("line_no") > 1))


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each non-empty ``line_text`` into the raw trip columns by field position.

    Missing fields and columns absent from the layout are null; extra fields are ignored. Rejected
    lines get a ``reason``, and ``field_no`` identifies the first field that exceeds its width limit.
    A null line is treated as malformed.
    """
    non_empty_df = lines_df.filter(
        isnull("line_text") | ~col("line_text").isin("", "\r")
    )
    trimmed_df = non_empty_df.withColumn(
        "line_text", strip_carriage_return("line_text")
    )
    # Wrap the split in a generator so it runs once per line, not once per field in every downstream filter.
    split_df = trimmed_df.withColumn(
        "fields", explode(array(split_fields("line_text")))
    )
    column_exprs = {name: lit(None).cast("string") for name in TRIP_COLUMNS}
    column_exprs |= {
        name: field_value("fields", index) for index, name in enumerate(layout.widths)
    }
    width_checks = (
        when(octet_length(name) > width, field_no)
        for field_no, (name, width) in enumerate(layout.widths.items(), start=1)
    )
    reject_reason = when(isnull("fields"), MALFORMED).when(
        isnotnull("field_no"), TOO_WIDE
    )
    return (
        split_df.withColumns(column_exprs)
        .withColumn("field_no", coalesce(*width_checks))
        .withColumn("reason", reject_reason)
        .drop("fields")
    )
