"""Parse, validate and deduplicate raw trip records.

A *validator* casts each record and sets its ``outcome`` to ``kept`` or to the first rule it fails.
It drops no rows and preserves the original strings in ``raw_<column>`` for the quarantine. There
are two validators: a lenient one that repairs non-key fields and a strict one that requires
complete records.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    trim,
    when,
)

from spokehouse.functions.arithmetic import quotient
from spokehouse.functions.clock import add_seconds, time_key
from spokehouse.functions.parsing import (
    DIGITS,
    PADDED,
    UNPADDED,
    TimeFormat,
    empty_as_null,
    is_positive_decimal,
    matches,
    parse_duration,
    parse_id,
    parse_minute,
)
from spokehouse.model.staging import TRIP_COLUMNS
from spokehouse.model.star import DIGIT_LIMITS, NULL_TEXT, UNKNOWN, UNKNOWN_BIKE
from spokehouse.operators.merge import split_matched_unmatched
from spokehouse.operators.star import ROUTE_COLUMNS
from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.sieve import split_by_bloom_filter

Validator = Callable[[DataFrame], DataFrame]

KEPT, DUPLICATE = "kept", "duplicate"

RAW_COLUMN_NAMES = {name: f"raw_{name}" for name in TRIP_COLUMNS}

# These fields are required; all others can be repaired.
KEY_COLUMNS = (
    "trip_id",
    "trip_duration",
    "start_time",
    "start_station_id",
    "end_station_id",
)
STATION_NAME_COLUMNS = ("start_station_name", "end_station_name")

# Deduplication keeps the version of a trip that sorts highest on these columns.
DEDUP_ORDER_COLUMNS = (
    "load_year",
    "start_time",
    *(name for name in TRIP_COLUMNS if name not in ("trip_id", "start_time")),
)

# Trip ids with more rows than this are salted to avoid skew. Each input split has its own salt buckets.
HOT_KEY_ROW_THRESHOLD = 20_000
SALT_BUCKETS_PER_SPLIT = 16

# With at least this many single-record trips, a second scan is cheaper than shuffling them.
SINGLETON_TRIP_THRESHOLD = 250_000

_TRIP, _LANE = "_trip", "_lane"


def is_kept() -> Column:
    return col("outcome") == KEPT


def _raw_text_or_null(name: str) -> Column:
    return empty_as_null(f"raw_{name}")


def _id(name: str) -> Column:
    return parse_id(f"raw_{name}", DIGIT_LIMITS[name])


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _first_failed_rule(rules: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(is_violated, outcome) for outcome, is_violated in rules.items()),
        lit(KEPT),
    )


def _cast_keys(raw_df: DataFrame, formats: Sequence[TimeFormat]) -> DataFrame:
    """Rename the source columns to ``raw_<column>`` and add typed key columns, null where a cast fails."""
    typed_keys = struct(
        *(_id(name).alias(name) for name in ("trip_id", *ROUTE_COLUMNS, "bike_id")),
        parse_duration("raw_trip_duration", DIGIT_LIMITS["trip_duration"]).alias(
            "trip_duration"
        ),
        parse_minute("raw_start_time", formats).alias("start_time"),
    )
    # Wrap the casts in a generator so each is evaluated once, however many downstream filters use it.
    return raw_df.withColumnsRenamed(RAW_COLUMN_NAMES).select(
        "*", inline(array(typed_keys))
    )


def _build_rejection_rules() -> dict[str, Column]:
    """Return the lenient validator's rejection conditions by outcome, in evaluation order."""
    return {
        "null_key": _any_of(_raw_text_or_null(name).isNull() for name in KEY_COLUMNS),
        "null_station": _any_of(
            _raw_text_or_null(name) == NULL_TEXT for name in ROUTE_COLUMNS
        ),
        "invalid_type": _any_of(isnull(name) for name in KEY_COLUMNS),
        "invalid_duration": ~is_positive_decimal("raw_trip_duration"),
        "invalid_bike": isnull("bike_id") & matches("raw_bike_id", DIGITS),
    }


def _build_repair_rules(
    formats: Sequence[TimeFormat],
) -> dict[str, tuple[Column, Column]]:
    """Map each repairable column to ``(value, fallback)``, where the value is null if invalid."""
    truncated_duration = quotient("trip_duration", 60) * 60
    has_both_names = ~_any_of(
        _raw_text_or_null(name).isNull() for name in STATION_NAME_COLUMNS
    )
    return {
        "end_time": (
            parse_minute("raw_end_time", formats),
            add_seconds("start_time", truncated_duration),
        ),
        **{
            name: (when(has_both_names, _raw_text_or_null(name)), lit(UNKNOWN))
            for name in STATION_NAME_COLUMNS
        },
        "bike_id": (col("bike_id"), lit(UNKNOWN_BIKE)),
        "user_type": (_raw_text_or_null("user_type"), lit(UNKNOWN)),
        "model": (_raw_text_or_null("model"), lit(UNKNOWN)),
    }


def screen_with_repairs(
    raw_df: DataFrame, formats: Sequence[TimeFormat] = (PADDED,)
) -> DataFrame:
    """Reject only records with invalid keys, and fill other missing or invalid fields with fallbacks.

    An invalid end time becomes start plus duration; a valid one is kept even if it precedes the
    start. If either station name is missing, both are set to ``UNKNOWN``. Values are not trimmed.
    """
    repaired_columns = {
        name: coalesce(*candidates)
        for name, candidates in _build_repair_rules(formats).items()
    }
    validated_df = _cast_keys(raw_df, formats).withColumn(
        "outcome", _first_failed_rule(_build_rejection_rules())
    )
    return validated_df.withColumns(repaired_columns)


def screen_strictly(
    raw_df: DataFrame, formats: Sequence[TimeFormat] = (UNPADDED,)
) -> DataFrame:
    """Mark records as kept only if all ten fields are present and valid. User types are trimmed."""
    typed_df = _cast_keys(raw_df, formats).withColumns(
        {
            "end_time": parse_minute("raw_end_time", formats),
            **{name: _raw_text_or_null(name) for name in STATION_NAME_COLUMNS},
            "user_type": empty_as_null(trim("raw_user_type")),
            "model": lit(UNKNOWN),
        }
    )
    cast_columns = (*KEY_COLUMNS, "end_time", "bike_id")
    required_values = [
        *(_raw_text_or_null(name) for name in (*cast_columns, *STATION_NAME_COLUMNS)),
        col("user_type"),
    ]
    rules = {
        "incomplete": _any_of(
            value.isNull() | (value == NULL_TEXT) for value in required_values
        ),
        "invalid_type": _any_of(isnull(name) for name in cast_columns),
        "invalid_duration": ~is_positive_decimal("raw_trip_duration"),
    }
    return typed_df.withColumn("outcome", _first_failed_rule(rules))


def count_repairs(
    raw_df: DataFrame, formats: Sequence[TimeFormat] = (PADDED,)
) -> DataFrame:
    """Count usable and repaired records per load year and repairable column."""
    valid_df = _cast_keys(raw_df, formats).filter(
        _first_failed_rule(_build_rejection_rules()) == KEPT
    )
    repair_rules = _build_repair_rules(formats)
    counts_df = valid_df.groupBy("load_year").agg(
        count("*").alias("usable_rows"),
        *(
            count_if(value.isNull()).alias(name)
            for name, (value, _) in repair_rules.items()
        ),
    )
    return counts_df.unpivot(
        ["load_year", "usable_rows"], list(repair_rules), "column_name", "repaired_rows"
    )


def _mark_duplicates(validated_df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    dedup_window = Window.partitionBy(*dedup_keys).orderBy(
        is_kept().desc(), *(desc(name) for name in DEDUP_ORDER_COLUMNS)
    )
    is_duplicate = is_kept() & (row_number().over(dedup_window) > 1)
    return validated_df.withColumn(
        "outcome", when(is_duplicate, DUPLICATE).otherwise(col("outcome"))
    )


def _validate_and_mark_salted_duplicates(
    raw_df: DataFrame, validator: Validator, dedup_keys: Sequence[str], spread: Column
) -> DataFrame:
    """Validate records and mark duplicates. Rows matching ``spread`` are compared only within their salt bucket."""
    salt = spark_partition_id() * SALT_BUCKETS_PER_SPLIT + pmod(
        F.hash(*TRIP_COLUMNS), SALT_BUCKETS_PER_SPLIT
    )
    salted_df = raw_df.withColumn(_LANE, when(spread, salt)).repartition(
        *dedup_keys, _LANE
    )
    return _mark_duplicates(validator(salted_df), [*dedup_keys, _LANE])


def _validate_and_mark_duplicates(
    raw_df: DataFrame,
    validator: Validator,
    dedup_keys: Sequence[str],
    hot_keys_df: DataFrame,
) -> DataFrame:
    if hot_keys_df.isEmpty():
        return _validate_and_mark_salted_duplicates(
            raw_df, validator, dedup_keys, spread=isnull(_TRIP)
        ).drop(_TRIP, _LANE)

    skewed_df, unskewed_df = split_matched_unmatched(
        raw_df, materialize(hot_keys_df), dedup_keys
    )
    first_pass_df = _validate_and_mark_salted_duplicates(
        skewed_df, validator, dedup_keys, spread=lit(True)
    )
    skewed_result_df = _mark_duplicates(
        first_pass_df.withColumn(_LANE, when(~is_kept(), col(_LANE))),
        [*dedup_keys, _LANE],
    )
    unskewed_result_df = _validate_and_mark_salted_duplicates(
        unskewed_df, validator, dedup_keys, spread=isnull(_TRIP)
    )
    return unskewed_result_df.unionByName(skewed_result_df).drop(_TRIP, _LANE)


def clean_trips(
    raw_df: DataFrame,
    validator: Validator,
    per_load: bool = True,
    hot_trip_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Validate records and mark all but the top-ranked valid version of each trip as ``duplicate``.

    Deduplicates within each ``load_year`` if ``per_load`` is set, otherwise across all years. This
    takes one shuffle of the raw data, which single-record trips skip if there are enough of them.
    Hot trip ids, detected by a count over the keys only, are first deduplicated per salt bucket, so
    only the top row of each bucket reaches the final single-task comparison.
    """
    dedup_keys = [_TRIP, "load_year"] if per_load else [_TRIP]
    observation = Observation()
    raw_df = raw_df.withColumn(_TRIP, parse_id("trip_id", DIGIT_LIMITS["trip_id"]))
    row_count = col("count")
    metrics = count_if(row_count == 1).alias("single"), count_if(row_count > 1).alias(
        "repeated"
    )
    duplicate_keys_df = materialize(
        raw_df.groupBy(*dedup_keys)
        .count()
        .observe(observation, *metrics)
        .filter(row_count > 1)
    )
    hot_keys_df = duplicate_keys_df.filter(row_count > hot_trip_rows).dropna()
    if observation.get["single"] < SINGLETON_TRIP_THRESHOLD:
        return _validate_and_mark_duplicates(raw_df, validator, dedup_keys, hot_keys_df)

    candidates_df, singletons_df = split_by_bloom_filter(
        raw_df, duplicate_keys_df.select(*dedup_keys), observation.get["repeated"]
    )
    return _validate_and_mark_duplicates(
        candidates_df, validator, dedup_keys, hot_keys_df
    ).unionByName(validator(singletons_df).drop(_TRIP))


def get_latest_versions(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each trip across all loads.

    For callers that do not need the quarantine: superseded versions are dropped before the shuffle.
    """
    latest_df = (
        validated_df.filter(is_kept())
        .groupBy("trip_id")
        .agg(F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("best"))
    )
    return latest_df.select("trip_id", "best.*")


def get_latest_start_keys(validated_df: DataFrame) -> DataFrame:
    """Return ``trip_id`` and ``start_time_id`` for each trip's latest valid version across all loads.

    The load year and time key are packed into one long so that Spark can aggregate without sorting.
    """
    key_range = 10 ** DIGIT_LIMITS["start_time_id"]
    packed_version = col("load_year").cast("long") * key_range + time_key("start_time")
    latest_start_key = pmod(F.max(packed_version), lit(key_range)).alias(
        "start_time_id"
    )
    return validated_df.filter(is_kept()).groupBy("trip_id").agg(latest_start_key)
