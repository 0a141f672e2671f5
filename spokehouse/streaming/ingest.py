"""Classify streaming source lines as typed staging rows, rejected rows or bad records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.model.staging import CURRENT_LAYOUT, TRIP_COLUMNS, TRIP_FIELDS
from spokehouse.model.table import BIGINT, STRING, Field, Table
from spokehouse.operators.cleaning import KEPT, is_kept, screen_with_repairs
from spokehouse.operators.records import filter_data_lines, parse_lines
from spokehouse.sources.store import TableStore
from spokehouse.streaming.runner import create_checkpointed_writer

REJECTED, BAD_RECORD = "rejected", "bad_record"

INGESTED_LINE = Table(
    "ingested_line",
    "Streamed source lines, in one folder per outcome",
    (
        Field("file_path", STRING, "The file that holds the line"),
        Field("line_no", BIGINT, "The line's place in the file, from 1"),
        *TRIP_FIELDS,
        Field("line_text", STRING, "The line itself, unless it was kept"),
        Field("reason", STRING, "The first rule that the line failed"),
        Field("outcome", STRING, "kept, rejected or bad_record"),
    ),
)


def classify_lines(lines: DataFrame, years: Iterable[int]) -> DataFrame:
    """Build ``ingested_line`` rows using the batch pipeline's parsing, repair and validation rules."""
    validated_df = screen_with_repairs(
        parse_lines(filter_data_lines(lines, CURRENT_LAYOUT, years), CURRENT_LAYOUT)
    )
    is_bad_record = isnotnull("reason")
    classified_df = validated_df.withColumns(
        {
            "outcome": when(is_bad_record, BAD_RECORD)
            .when(is_kept(), KEPT)
            .otherwise(REJECTED),
            "reason": coalesce("reason", when(~is_kept(), col("outcome"))),
        }
    )
    column_exprs = {name: when(is_kept(), col(name)) for name in TRIP_COLUMNS}
    column_exprs["line_text"] = when(~is_kept(), col("line_text"))
    return classified_df.withColumns(column_exprs).select(*INGESTED_LINE.columns)


def ingest_lines(
    lines: DataFrame, store: TableStore, years: Iterable[int]
) -> DataStreamWriter:
    """Append lines to ``ingested_line/outcome=<outcome>/``; the ``kept`` partition holds typed staging rows.

    The job is stateless and needs no shuffle. Spark's file sink provides exactly-once output.
    """
    writer = create_checkpointed_writer(
        classify_lines(lines, years), store, INGESTED_LINE.name
    )
    return (
        writer.format("parquet")
        .partitionBy("outcome")
        .option("path", store.root / INGESTED_LINE.name)
    )


def read_ingested(store: TableStore) -> DataFrame:
    """Read the lines from all committed micro-batches."""
    if not store.root.exists(INGESTED_LINE.name):
        return store.read(INGESTED_LINE)
    return store.spark.read.schema(INGESTED_LINE.schema).parquet(
        store.root / INGESTED_LINE.name
    )
