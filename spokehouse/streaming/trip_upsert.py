"""Upsert new, late-arriving and corrected trips into a table partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.model.star import KEYED_FIELDS, START_MONTH_COLUMNS, START_MONTH_FIELDS
from spokehouse.model.table import INT, STRING, Field, Table
from spokehouse.operators.facts import TRIP_VALUE_COLUMNS, with_time_keys
from spokehouse.operators.merge import if_newer
from spokehouse.operators.star import with_start_month
from spokehouse.plans.upsert import write_upsert
from spokehouse.sources.store import PendingSnapshot, TableStore
from spokehouse.streaming.runner import publish_each_batch

CURRENT_TRIP = Table(
    "current_trip",
    "The latest version of every streamed trip",
    (
        *(column for column in KEYED_FIELDS if column.name != "user_type_id"),
        Field("user_type", STRING, "The rider's type"),
        Field("batch_no", INT, "The batch that this version came in"),
        *START_MONTH_FIELDS,
    ),
    key=("trip_id",),
    partition_by=START_MONTH_COLUMNS,
    sort_by=("start_time_id",),
)


def _get_latest_versions(trips: DataFrame) -> DataFrame:
    latest_version = F.max(struct("batch_no", *TRIP_VALUE_COLUMNS, "user_type")).alias(
        "latest"
    )
    latest_df = with_time_keys(trips).groupBy("trip_id").agg(latest_version)
    return with_start_month(latest_df.select("trip_id", "latest.*"))


def upsert_trips(trips: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert typed trips into ``current_trip``, updating a row only if the incoming ``batch_no`` is higher.

    The table itself holds the state, so trips can arrive arbitrarily late and out of order.
    """

    def write_batch(latest_df: DataFrame) -> list[PendingSnapshot]:
        return [write_upsert(store, CURRENT_TRIP, latest_df, if_newer("batch_no"))]

    return publish_each_batch(
        trips, store, CURRENT_TRIP.name, _get_latest_versions, write_batch
    )
