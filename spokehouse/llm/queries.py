"""Queries that apply each corpus operator to a full input table.

Every query takes ``(spark, data_dir)``, where the directory contains ``documents``, ``labels`` and
``embeddings`` as ``NAME.parquet``. Large outputs such as texts and token ids are returned as
digests; call the operators directly for the content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
)

from spokehouse.llm import (
    corpus,
    quality,
    repeats,
    secret_scan,
    shards,
    simhash,
    toxicity,
    voronoi,
)
from spokehouse.llm.tokens import resolve_tokenizer_path
from spokehouse.runtime.scratch import scratch_path

SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 50256
SHARD_KEY = "epoch 1"

_MARKUP_PATTERN = r"(?is)(?:<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>)++"


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using its source as the host level and its language as the path level."""
    docs = corpus.read_table(spark, data_dir, "documents")
    classifier = quality.fit_quality(
        docs, corpus.read_training_labels(spark, data_dir, "quality")
    )
    scored = quality.score_quality(
        docs, classifier, {"host": col("source"), "path": col("lang")}
    )
    detail_columns = scored.drop("doc_id", "keep", "score").columns
    return scored.select(
        "doc_id",
        "keep",
        "score",
        corpus.is_held_out().alias("held_out"),
        *detail_columns,
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every web page's text with the document classifier, using its URL's host and path as levels."""
    docs, pages = (
        corpus.read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    classifier = quality.fit_quality(
        docs, corpus.read_training_labels(spark, data_dir, "quality")
    )
    texts = pages.select(
        col("page_id").alias("doc_id"),
        "url",
        regexp_replace("html", _MARKUP_PATTERN, "\n").alias("text"),
    )
    return quality.score_quality(
        texts, classifier, quality.url_levels("url")
    ).withColumnRenamed("doc_id", "page_id")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first position."""
    plan = corpus.build_curriculum_plan(corpus.read_table(spark, data_dir, "documents"))
    sorted_plan = plan.orderBy(get("positions", 0).asc_nulls_last(), "identity")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels, excluding the held-out set, and score every document."""
    docs = corpus.read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, corpus.read_training_labels(spark, data_dir, "toxic")
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, find the top 5 other embeddings by inner product, with vectors quantized to 1/256."""
    embeddings = corpus.read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", voronoi.quantize("embedding", 256).alias("vector")
    )
    return voronoi.find_top_k_by_inner_product(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and return each slot with its checksum."""
    docs = corpus.read_table(spark, data_dir, "documents")
    output_path = scratch_path(spark)
    layout = shards.write_shards(
        docs,
        output_path,
        resolve_tokenizer_path(SHARD_TOKENIZER),
        SHARD_END_ID,
        SHARD_KEY,
    )
    slot_checksums = shards.read_shards(spark, output_path).select(
        "slot",
        layout.shard_of("slot").alias("shard"),
        layout.byte_offset_of("slot").alias("byte_offset"),
        crc32("ids").alias("ids_crc32"),
    )
    return slot_checksums.join(shards.read_index(spark, output_path), "slot")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        corpus.read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes, and return per-document removal counts and a digest of the rest."""
    deduplicated = repeats.remove_repeats(
        corpus.read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of findings for each pattern, a digest of their spans, and all spans.

    A span covers the pattern's full match, so an assignment's span starts at the keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    scanner = secret_scan.SecretScanner(whole_assignments=True)
    return secret_scan.scan_secrets(
        corpus.read_table(spark, data_dir, "documents"), scanner
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the placement of each piece."""
    return corpus.pack_documents(corpus.read_table(spark, data_dir, "documents"))
