"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spokehouse.llm.mixing import assign_cyclic_schedules, plan_mix
from spokehouse.llm.packing import SequenceCapacity, tokenize_and_split, pack
from spokehouse.llm.tokens import resolve_tokenizer_path

# Sampling weights at the start, middle and end of training. They integrate to 5, 2 and 1:
# high-weight sources dominate early, and low-weight sources ramp up toward the end.
CURRICULUM = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))

PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set used to evaluate the classifiers."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.filter(~is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def build_curriculum_plan(docs_df: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, sampling each document at most twice."""
    return plan_mix(
        docs_df, assign_cyclic_schedules(docs_df, CURRICULUM), budget=1.5, max_epochs=2
    )


def pack_documents(docs_df: DataFrame, order_cols: Sequence[str] = ()) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and token ID checksum."""
    capacity = SequenceCapacity(tokens=2048)
    chunks_df = tokenize_and_split(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        capacity.tokens,
        end_id=0,
        carry=["doc_id", *order_cols],
    )
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity,
        order_cols,
    ).drop(*order_cols)
