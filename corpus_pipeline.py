"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input tables. All but the last
preserve the columns of ``docs``, including extra ones. Null texts are treated as empty: they are near
duplicates of each other and are excluded from the mix. Duplicate rows are kept once, a null source is
treated as a separate source, and empty input gives empty output. Part of :mod:`spokehouse.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from spokehouse.llm import corpus, mixing, secret_scan, simhash, toxicity
from spokehouse.runtime.scratch import materialize, shuffle_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop documents scoring at or above the threshold."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(
            docs, corpus.read_training_labels(spark, sf_dir, "toxic")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents, and recompute ``n_chars`` if present."""
    redacted = secret_scan.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents in training order. A document sampled twice yields two rows with the same id."""
    return mixing.sort_in_training_order(docs, corpus.build_curriculum_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Sequence ids follow the stored row order."""
    file_name = input_file_name()
    # Spark zero-pads part file numbers to only five digits, so sort by name length first.
    stored_order = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return corpus.pack_documents(
        docs.withColumn("stored_order", stored_order), ["stored_order"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    with shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
