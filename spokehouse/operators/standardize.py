"""Optional rules that standardize records without validating them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when

from spokehouse.functions.parsing import MIXED_FORMATS, TimeFormat, parse_minute
from spokehouse.operators.dimensions import get_latest_station_names
from spokehouse.operators.star import with_route_names
from spokehouse.runtime.scratch import materialize

# The date the feed began recording bike models, its missing-value markers, and our fill value.
MODELS_RECORDED_FROM = date(2024, 2, 1)
MISSING_MODEL_VALUES = ("", "NA")
UNKNOWN_MODEL = "Unknown"


def standardize_timestamps(
    raw_df: DataFrame, formats: Sequence[TimeFormat] = MIXED_FORMATS
) -> DataFrame:
    """Format start and end times as ``yyyy-MM-dd HH:mm:00``, or null if they cannot be parsed.

    The original strings are preserved in the ``*_raw`` columns.
    """
    with_originals_df = raw_df.withColumns(
        {"start_raw": col("start_time"), "end_raw": col("end_time")}
    )
    return with_originals_df.withColumns(
        {
            name: parse_minute(name, formats).cast("string")
            for name in ("start_time", "end_time")
        }
    )


def apply_model_availability(
    trips_df: DataFrame, recorded_from: date = MODELS_RECORDED_FROM
) -> DataFrame:
    """Set ``model`` to null before ``recorded_from``; from that date, fill missing values with ``Unknown``."""
    model = col("model")
    filled_model = when(
        model.isNull() | model.isin(*MISSING_MODEL_VALUES), UNKNOWN_MODEL
    ).otherwise(model)
    return trips_df.withColumn(
        "model", when(to_date("start_time") >= recorded_from, filled_model)
    )


def normalize_station_names(trips_df: DataFrame) -> DataFrame:
    """Replace start and end station names with each station's latest valid name in ``trips_df``."""
    latest_names_df = materialize(get_latest_station_names(trips_df))
    without_names_df = trips_df.drop("start_station_name", "end_station_name")
    return with_route_names(without_names_df, latest_names_df).select(*trips_df.columns)
