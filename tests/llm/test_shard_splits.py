"""Tests that token shards are independent of cluster parallelism, even if it changes mid-run."""

from spokehouse.llm import shards
from spokehouse.llm.queries import SHARD_END_ID, SHARD_TOKENIZER
from spokehouse.llm.tokens import resolve_tokenizer_path
from tests.llm.support import make_documents_df, generate_text

PARALLELISM_CONFIG_KEY = "spark.sql.leafNodeDefaultParallelism"


def test_shards_are_identical_when_parallelism_drops_between_count_and_write(
    spark, tmp_path, configure, monkeypatch
):
    source_path = str(tmp_path / "documents")
    make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]
    ).repartition(6).write.parquet(source_path)

    def write_and_read_shards(name, cores):
        configure({PARALLELISM_CONFIG_KEY: str(cores)})
        docs_df = spark.read.parquet(source_path)
        output_dir = tmp_path / name
        shards.write_shards(
            docs_df,
            str(output_dir),
            resolve_tokenizer_path(SHARD_TOKENIZER),
            SHARD_END_ID,
            "key",
            64,
            50,
        )
        return {path.name: path.read_bytes() for path in output_dir.glob("*.bin")}

    def count_then_reduce_parallelism(*args, original_fn=shards._first_sequences):
        first_sequences = original_fn(*args)
        configure({PARALLELISM_CONFIG_KEY: "2"})
        return first_sequences

    baseline = write_and_read_shards("undisturbed", cores=1)
    monkeypatch.setattr(shards, "_first_sequences", count_then_reduce_parallelism)
    assert baseline and write_and_read_shards("disturbed", cores=8) == baseline
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
