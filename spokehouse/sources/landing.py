"""Extract source files embedded in input tables to a landing folder so they can be read as files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    regexp_extract,
    regexp_replace,
    url_decode,
    zeroifnull,
)

from spokehouse.functions.arithmetic import quotient
from spokehouse.runtime.filesystem import Folder
from spokehouse.sources import file_tasks

# Each chunk is written by a single task. Readers reassemble the chunks, so the size does not affect results.
LINES_PER_CHUNK = 500_000

_LANDED_MARKER = "_landed"


def _create_folder(spark: SparkSession, location: str) -> str:
    folder = Folder(spark, location)
    if not is_landed(folder):
        folder.create_text(_LANDED_MARKER, "")
    return folder.location


def land_lines(
    lines_df: DataFrame, folder: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> int:
    """Write rows of ``file_path``, ``line_no`` and ``line_text`` to files and return the file count.

    Large files are written in parallel chunks: ``a.csv`` continues in ``a+00001.csv`` after a blank header.
    """
    root = _create_folder(lines_df.sparkSession, folder)
    return (
        lines_df.withColumn("piece", quotient(col("line_no") - 1, lines_per_chunk))
        .repartition("file_path", "piece")
        .sortWithinPartitions("file_path", "piece", "line_no")
        .mapInPandas(partial(file_tasks.write_line_files, root), "name string")
        .count()
    )


def land_archives(archives_df: DataFrame, folder: str) -> list[int]:
    """Write each row's ``zip_bytes`` to ``<load_year>/<archive_name>`` and return the sorted load years."""
    root = _create_folder(archives_df.sparkSession, folder)
    contents_df = archives_df.select("archive_name", "load_year", "zip_bytes")
    years_df = contents_df.mapInPandas(
        partial(file_tasks.write_archives, root), "load_year int"
    ).distinct()
    return sorted(year for (year,) in years_df.collect())


def is_landed(folder: Folder) -> bool:
    """Return whether the folder has the landing marker, meaning its file names are escaped."""
    return folder.exists(_LANDED_MARKER)


def original_file_name(landed_name: Column | str) -> Column:
    """Decode a landed file's name or path to its original value in the input table."""
    return url_decode(regexp_replace(landed_name, r"\+\d*", ""))


def chunk_number(landed_name: Column | str) -> Column:
    """Extract the 0-based chunk number from a landed file's name."""
    return zeroifnull(regexp_extract(landed_name, r"\+(\d+)", 1).try_cast("long"))
