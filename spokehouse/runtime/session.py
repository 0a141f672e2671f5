"""Build a Spark session tuned for the warehouse.

Results do not depend on these settings, nor on the session's time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketch aggregates have a few hundred groups, above the default threshold for sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A load runs more distinct stages than the default codegen cache holds, and later loads repeat them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every Column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    # A fixed-size young generation reuses its memory instead of growing the heap for short-lived rows.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
    "spark.sql.shuffle.partitions": "8",
    # Local data is small: use small sort pages, and keep the cores busy with small partitions.
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing local folders on the driver is faster than launching a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("spokehouse").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def using_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
