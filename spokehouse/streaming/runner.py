"""Shared streaming utilities: a Parquet file source and an exactly-once table store sink.

Each job returns an unstarted ``DataStreamWriter``. Start it with any trigger, or call
:func:`run_available_now` to process all available input. Checkpoints are kept in the target store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spokehouse.runtime.filesystem import Folder
from spokehouse.runtime.scratch import materialize, scratch_path, scratch_scope
from spokehouse.sources.store import PendingSnapshot, TableStore

StreamJob = Callable[[DataFrame, TableStore], DataStreamWriter]

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 256 << 30


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def create_checkpointed_writer(
    stream_df: DataFrame, store: TableStore, job_name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", store.root / f"_checkpoints/{job_name}"
    )


def publish_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    reduce_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame], Sequence[PendingSnapshot]],
) -> DataStreamWriter:
    """Reduce each micro-batch of a stateless stream, then stage and publish the changed tables.

    The batch id is committed with the tables, making writes idempotent: if the job fails before
    checkpointing a published batch, the batch is skipped when Spark replays it.
    """
    last_batch_key = f"{job_name}.last_micro_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(last_batch_key, -1):
            return
        with scratch_scope(store.spark):
            snapshots = write_batch(materialize(reduce_batch(batch_df), store.spark))
        store.publish(*snapshots, marks={last_batch_key: batch_id})
        for snapshot in snapshots:
            store.compact(snapshot.table)

    return create_checkpointed_writer(stream_df, store, job_name).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available input, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame, job: StreamJob, store: TableStore, num_batches: int = 2
) -> TableStore:
    """Replay a DataFrame through a streaming job in hash-partitioned batches, in no particular order.

    The job stops after each batch and restarts from its persisted state. Returns the final store.
    """
    spark = df.sparkSession
    scratch_dir = Folder(spark, scratch_path(spark))
    batch_col = pmod(xxhash64(*df.columns), lit(num_batches))
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        scratch_dir / "waiting"
    )
    for i, batch_path in enumerate(scratch_dir.glob("waiting/delivery=*")):
        scratch_dir.move(batch_path, f"inbox/{i}")
        run_available_now(
            job(read_inbox(spark, scratch_dir / "inbox", df.schema), store.reopen())
        )
    return store.reopen()
