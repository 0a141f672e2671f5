"""Read trip CSV files from per-year folders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    url_decode,
)

from spokehouse.model.staging import CURRENT_LAYOUT, CsvLayout
from spokehouse.operators.records import parse_lines
from spokehouse.runtime.filesystem import Folder
from spokehouse.runtime.scratch import materialize
from spokehouse.sources import file_tasks, landing

_NUMBERED_LINE_SCHEMA = (
    "file_path string, block_start long, line_text string, line_no long"
)


def source_folder(spark: SparkSession, source: str) -> Folder:
    root = Folder(spark, source)
    if not root.exists():
        raise FileNotFoundError(f"no source folder {root.location}")
    return root


def read_lines(spark: SparkSession, folders: list[str], file_pattern: str) -> DataFrame:
    """Read the lines of the matching files, skipping each file's header.

    Large files are read in parallel blocks, and ``line_no`` is relative to the block at byte offset
    ``block_start``. ``file_path`` is the URL-encoded folder and file name. Marker rows with a null
    ``line_text`` carry each block's last line number for :func:`resolve_line_positions`.
    """
    if not folders:
        return spark.createDataFrame([], _NUMBERED_LINE_SCHEMA).limit(0)
    lines_df = spark.read.schema("value string").text(
        folders, lineSep="\n", pathGlobFilter=file_pattern
    )
    numbered_df = lines_df.select(
        substring_index("_metadata.file_path", "/", -2).alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
        make_valid_utf8("value").alias("line_text"),
    ).mapInArrow(file_tasks.number_lines, _NUMBERED_LINE_SCHEMA)
    return numbered_df.filter(
        (col("block_start") > 0) | (col("line_no") > 1) | isnull("line_text")
    )


def read_years(
    spark: SparkSession,
    source: str,
    years: Iterable[int],
    layout: CsvLayout = CURRENT_LAYOUT,
) -> DataFrame:
    """Read the records in ``source/<year>/`` as strings and add ``load_year``. Missing years are skipped.

    Rejected lines and block marker rows are included with a ``reason``.
    """
    root = source_folder(spark, source)
    folders = [root / str(year) for year in years if root.exists(str(year))]
    lines_df = read_lines(spark, folders, layout.file_pattern)
    year = substring_index("file_path", "/", 1).cast("int")
    return parse_lines(lines_df.withColumn("load_year", year), layout)


def resolve_line_positions(rejected_df: DataFrame, source: str) -> DataFrame:
    """Resolve the original file path and absolute line number of each rejected line.

    Offsets are cumulative line counts of the preceding blocks and chunks, computed from one row per block.
    """
    path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    chunk_no = lit(0)
    if landing.is_landed(Folder(rejected_df.sparkSession, source)):
        path, chunk_no = landing.original_file_name(path), landing.chunk_number(path)
    block_key = ["file_path", "block_start"]
    has_text = isnotnull("line_text")
    blocks_df = (
        rejected_df.filter(~has_text)
        .groupBy(*block_key)
        .agg(F.max("line_no").alias("lines"))
    )
    added_header = ((chunk_no > 0) & (col("block_start") == 0)).cast("int")
    running_total = F.sum(col("lines") - added_header).over(
        Window.partitionBy(path).orderBy(chunk_no, "block_start")
    )
    offsets_df = blocks_df.select(
        *block_key, (running_total - col("lines")).alias("earlier")
    )
    joined_df = rejected_df.filter(has_text).join(materialize(offsets_df), block_key)
    return joined_df.withColumns(
        {"file_path": path, "line_no": col("line_no") + col("earlier")}
    )
