"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on executors, so losing one never loses an intermediate result.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spokehouse.model.table import COMPACT_PARQUET_OPTIONS
from spokehouse.runtime.filesystem import Folder, TemporaryFolder, unique_name
from spokehouse.runtime.session import using_setting

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A write task that sees more partition values than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 8

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the enclosing scope exits or, if unscoped, on application exit."""
    folder = _scope.get() or TemporaryFolder(spark, checkpoint_root(spark))
    return folder / unique_name()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit."""
    folder = TemporaryFolder(spark, checkpoint_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return using_setting(spark, _SHUFFLE_CLEANUP, "true")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using ``spark`` if given.

    Besides truncating lineage, this gives Spark accurate size statistics, so later joins broadcast
    the result only if it is small and can split skewed partitions otherwise.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, column: str, location: str) -> None:
    """Write Parquet partitioned by ``column``, using concurrent file writers to avoid a sort."""
    with using_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    ):
        df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(column).parquet(
            location
        )


def split_by(df: DataFrame, column: str) -> dict[int, DataFrame]:
    """Return a materialized DataFrame for each value of a non-null integer column, in ascending order.

    A single partitioned write avoids rescanning the input for each value.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_path(spark))
    write_partitioned(df, column, folder.location)
    partition_values = sorted(
        int(name.removeprefix(f"{column}=")) for name in folder.glob(f"{column}=*")
    )
    reader = spark.read.schema(df.drop(column).schema)
    return {
        value: reader.parquet(folder / f"{column}={value}")
        for value in partition_values
    }
