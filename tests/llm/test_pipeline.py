"""End-to-end tests for the corpus pipeline stages. The credential and toxic words are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from spokehouse.llm.packing import POOL_PIECES
from spokehouse.runtime.scratch import materialize
from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tests.support import make_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_processes_injected_and_edge_case_rows(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100, 220)]
    toxic = [
        (n, " grobnik ".join(generate_text(f"{n} {part}", 25) for part in range(5)))
        for n in range(300, 330)
    ]
    injected = [
        (400, clean[0][1]),
        (401, edge_case_rows()[4][1] + " more"),
        (402, f"{generate_text(0, 80)} token=abc123xyz"),
    ]
    rows = [*clean, *toxic, *injected, *edge_case_rows()]
    rows_with_source = [
        (doc_id, text, ["web", "web", "books", None][(doc_id or 0) % 4])
        for doc_id, text in rows
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean + toxic]
    make_df(spark, LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))

    stage_dfs = [
        make_documents_df(spark, rows_with_source, DOCUMENT_SCHEMA).withColumn(
            "n_chars", length("text").cast("long")
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    input_ids, non_toxic_ids, deduped_ids, redacted_ids, mixed_ids = (
        Counter(collect_rows(df, "doc_id")) for df in stage_dfs[:-1]
    )

    assert input_ids - non_toxic_ids == Counter((doc_id,) for doc_id, _ in toxic)
    assert non_toxic_ids - deduped_ids == Counter(zip([2, 3, 8, 400, 401]))
    assert redacted_ids == deduped_ids
    ((text, n_chars),) = collect_rows(
        stage_dfs[3].filter("doc_id = 402"), "text", "n_chars"
    )
    assert text.endswith(" token=[REDACTED]") and n_chars == len(text)
    assert (
        mixed_ids.keys() <= redacted_ids.keys()
        and max(Counter(collect_rows(stage_dfs[4], "doc_id", "text")).values()) == 2
    )
    assert (
        Counter(collect_rows(stage_dfs[-1].filter("piece = 0"), "doc_id")) == mixed_ids
    )


def test_packing_preserves_training_order_beyond_100k_files(spark, tmp_path):
    for doc_id, part_number in enumerate([99_999, 100_000]):
        table = pa.table(
            {"doc_id": [doc_id] * POOL_PIECES, "text": ["word"] * POOL_PIECES}
        )
        pq.write_table(table, tmp_path / f"part-{part_number:05d}-mix.parquet")
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path)), str(tmp_path)
    )
    assert (
        collect_rows(packed_df.orderBy("sequence_id"), "doc_id")
        == [(0,)] * POOL_PIECES + [(1,)] * POOL_PIECES
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
