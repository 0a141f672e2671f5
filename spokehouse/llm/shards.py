"""Write token ids to binary shards in training order.

Each input partition concatenates its documents by ascending id and splits them into fixed-length
sequences. The first pass only counts sequences, which numbers them globally without shuffling text.
The second maps each sequence number to a slot with a keyed Feistel permutation, and each shard holds
a contiguous range of slots. Tokens are therefore shuffled only once, and because the stride is
fixed, a reader can resume at any slot with a single seek.

The output folder contains ``shard-NNNNNN.bin``, the ``index.parquet`` table and ``layout.json``,
which is written last. Writes are idempotent: a retried task rewrites the same file.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokehouse.llm.feistel import permute_indexes
from spokehouse.llm.tasks import (
    Columns,
    split_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    encode_utf8,
)
from spokehouse.llm.tokens import encoder
from spokehouse.runtime.filesystem import Folder
from spokehouse.runtime.session import using_setting
from spokehouse.sources.file_tasks import new_file, open_file

_LAYOUT, _INDEX = "layout.json", "index.parquet"
_INDEX_SCHEMA = "slot long, sequence_no long, n_tokens long, doc_ids array<long>"
_SEQUENCES_PER_READ = 1024

# The encoder scans its word cache once per batch, and every text is encoded twice here.
_ENCODE_BYTES = 6 << 20

# This defaults to the number of live cores, so losing an executor would change the input splits.
_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_DEFAULT_MIN_SPLITS = "16"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. Token ids are unsigned little-endian integers, ``id_bytes`` wide."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    end_id: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    def shard_of(self, slot_col: str) -> Column:
        return expr(f"{slot_col} div {self.shard_sequences}").cast("int")

    def byte_offset_of(self, slot_col: str) -> Column:
        return col(slot_col) % self.shard_sequences * self.stride


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[tuple]:
    """Yield the document ids, token ids and document end offsets for each batch of documents."""
    for batch in split_text_batches(batches, _ENCODE_BYTES):
        token_ids, offsets = encoder(tokenizer_path).encode(batch["text"], end_id)
        yield batch["doc_id"], token_ids, offsets[1:]


def _split_into_sequences(
    parts: Iterator[tuple], layout: ShardLayout
) -> Iterator[Columns]:
    """Pack tokenized documents into sequences (``n_tokens``, ``doc_ids``, ``ids``), padding the last one."""
    length = layout.sequence_length
    dtype = f"<u{layout.id_bytes}"
    doc_ids = pa.array([], pa.int64())
    token_ids = np.empty(0, dtype)
    ends = np.empty(0, np.int64)
    for part in chain(parts, [None]):
        if part:
            doc_ids = pa.concat_arrays([doc_ids, part[0]])
            ends = np.append(ends, len(token_ids) + part[2])
        new_token_ids = (
            part[1].astype(dtype)
            if part
            else np.full(-len(token_ids) % length, layout.end_id, dtype)
        )
        token_ids = np.append(token_ids, new_token_ids)
        bounds = np.arange(0, len(token_ids) + 1, length)
        unpadded_bounds = np.minimum(bounds, ends.max(initial=0))
        first_doc = np.searchsorted(ends, unpadded_bounds, "right")
        counts = np.searchsorted(ends, unpadded_bounds[1:]) - first_doc[:-1] + 1
        doc_id_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts),
            doc_ids.take(concat_ranges(first_doc[:-1], counts)),
        )
        yield np.diff(unpadded_bounds), doc_id_lists, split_bytes(token_ids, bounds)
        doc_ids = doc_ids[first_doc[-1] :]
        token_ids = token_ids[bounds[-1] :]
        ends = ends[first_doc[-1] :] - bounds[-1]


def _write_partitions(
    sequences: DataFrame, location: str, layout: ShardLayout
) -> DataFrame:
    """Repartition by shard, write partition N as shard N, and return the index rows without token ids."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        slot = shard * layout.shard_sequences
        end_slot = min(slot + layout.shard_sequences, layout.sequences)
        if slot == end_slot:
            return
        with new_file(f"{location}/{shard_name(shard)}") as stream:
            for batch in batches:
                if not np.array_equal(
                    batch["slot"], np.arange(slot, slot + batch.num_rows)
                ):
                    break
                stream.write(flatten_bytes(batch["ids"])[0])
                slot += batch.num_rows
                yield batch.drop_columns("ids").columns
            else:
                if slot == end_slot:
                    return
            raise RuntimeError(
                "the documents' partitions changed between counting and writing"
            )

    partitioned = sequences.repartitionById(
        max(layout.shards, 1), layout.shard_of("slot")
    )
    return map_batches(
        partitioned.sortWithinPartitions("slot"), write_shard, _INDEX_SCHEMA
    )


def _first_sequences(
    texts: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int
) -> np.ndarray:
    """Return each partition's first sequence number, followed by the total sequence count."""

    def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        n_tokens = sum(
            len(token_ids)
            for _, token_ids, _ in _tokenize_batches(batches, tokenizer_path, end_id)
        )
        yield [TaskContext.get().partitionId()], [-(-n_tokens // sequence_length)]

    counts = dict(
        map_batches(texts, count_sequences, "partition int, sequences long").collect()
    )
    return lengths_to_offsets(
        [counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)]
    )


def _assign_slots(
    texts: DataFrame,
    tokenizer_path: str,
    key: str,
    layout: ShardLayout,
    offsets: np.ndarray,
) -> DataFrame:
    """Return one row per sequence with its permuted slot, index columns and token ``ids``."""
    broadcast_offsets = texts.sparkSession.sparkContext.broadcast(offsets)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_sequence_no = broadcast_offsets.value[TaskContext.get().partitionId()]
        for n_tokens, doc_ids, token_ids in _split_into_sequences(
            _tokenize_batches(batches, tokenizer_path, layout.end_id), layout
        ):
            sequence_nos = next_sequence_no + np.arange(len(n_tokens))
            next_sequence_no += len(sequence_nos)
            yield permute_indexes(
                sequence_nos, layout.sequences, key
            ), sequence_nos, n_tokens, doc_ids, token_ids

    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"),
        assign_slots,
        f"{_INDEX_SCHEMA}, ids binary",
    )


def write_shards(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
) -> ShardLayout:
    """Tokenize ``docs`` and write the sequences to the new folder ``location``, shuffled by ``key``.

    ``end_id`` terminates each document and pads the last sequence of each input partition. Null or
    empty text produces only ``end_id``. Duplicate rows are all written; null ids sort first, and ties
    are broken by text. The same input files, settings and key produce identical bytes on any number
    of executors. Pass ``docs.repartition(n, "doc_id")`` to also make them independent of file layout.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, location)
    if folder.glob("*"):
        raise FileExistsError(folder.location)
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    id_bytes = (
        2 if max(encoder(tokenizer_path).vocabulary_size, end_id + 1) <= 1 << 16 else 4
    )
    with using_setting(
        spark, _MIN_SPLITS, spark.conf.get(_MIN_SPLITS, _DEFAULT_MIN_SPLITS)
    ):
        partition_offsets = _first_sequences(
            texts, tokenizer_path, end_id, sequence_length
        )
        layout = ShardLayout(
            int(partition_offsets[-1]),
            sequence_length,
            shard_sequences,
            id_bytes,
            end_id,
        )
        sequences = _assign_slots(texts, tokenizer_path, key, layout, partition_offsets)
        _write_partitions(sequences, folder.location, layout).write.parquet(
            folder / _INDEX
        )
    folder.create_text(_LAYOUT, json.dumps(asdict(layout)))
    return layout


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read each ``slot`` with its pre-shuffle ``sequence_no``, ``n_tokens`` excluding padding, and ``doc_ids``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(Folder(spark, location) / _INDEX)


def read_shards(spark: SparkSession, location: str, first_slot: int = 0) -> DataFrame:
    """Read each ``slot`` and its binary token ``ids`` in training order, starting at ``first_slot``."""
    folder = Folder(spark, location)
    layout, location = (
        ShardLayout(**json.loads(folder.read_text(_LAYOUT))),
        folder.location,
    )

    def read_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot = max(shard * layout.shard_sequences, first_slot)
            with open_file(f"{location}/{shard_name(shard)}") as stream:
                stream.seek(
                    min(slot % layout.shard_sequences * layout.stride, stream.size())
                )
                while chunk := stream.read(_SEQUENCES_PER_READ * layout.stride):
                    token_ids = split_bytes(
                        np.frombuffer(chunk, np.uint8),
                        np.arange(0, len(chunk) + 1, layout.stride),
                    )
                    yield np.arange(slot, slot + len(token_ids)), token_ids
                    slot += len(token_ids)

    first_shard = min(first_slot // layout.shard_sequences, layout.shards)
    # Spark estimates the size from the small range of shard ids, so without the hint it would broadcast this in a join.
    return map_batches(
        spark.range(first_shard, layout.shards), read_sequences, "slot long, ids binary"
    ).hint("merge")
