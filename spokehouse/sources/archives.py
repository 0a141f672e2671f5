"""Read ZIP archives of trip CSV files without extracting them to disk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, substring_index

from spokehouse.model.staging import CURRENT_LAYOUT, CsvLayout
from spokehouse.operators.records import parse_lines
from spokehouse.runtime.filesystem import Folder
from spokehouse.runtime.scratch import materialize
from spokehouse.sources import file_tasks

_MEMBER_SCHEMA = "location string, member_no int, member_name string"
_MEMBER_LINE_SCHEMA = (
    "location string, member_name string, line_no long, line_text string, error string"
)


def read_archives(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.zip",
    layout: CsvLayout = CURRENT_LAYOUT,
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed lines of all CSV members at any depth, and the archives that cannot be fully read.

    Archives and members are listed on executors, and work is distributed by member so that large
    archives are read in parallel. Each member is decompressed once. A corrupt archive must contribute
    no lines, so its lines are filtered out afterwards. Rejected lines are included with a ``reason``.
    """
    # Each small row represents a whole file to read, so set parallelism explicitly instead of by data size.
    num_partitions = spark.sparkContext.defaultParallelism
    list_archives = partial(
        file_tasks.list_files, Folder(spark, folder).location, file_pattern
    )
    raw_df = materialize(
        spark.range(1, numPartitions=1)
        .mapInPandas(list_archives, "location string")
        .repartition(num_partitions, "location")
        .mapInPandas(file_tasks.list_members, _MEMBER_SCHEMA)
        .repartition(num_partitions, "location", "member_no")
        .mapInPandas(file_tasks.read_members, _MEMBER_LINE_SCHEMA)
    )
    errors_df = (
        raw_df.where(isnotnull("error"))
        .groupBy("location")
        .agg(F.min("error").alias("error"))
    )
    corrupt_df = materialize(errors_df)
    archive_name = substring_index("location", "/", -1).alias("archive_name")
    lines_df = raw_df.join(corrupt_df, "location", "left_anti").select(
        archive_name, "member_name", "line_no", "line_text"
    )
    return parse_lines(lines_df, layout), corrupt_df.select(archive_name, "error")
