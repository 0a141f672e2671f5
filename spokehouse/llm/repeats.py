"""Remove long repeated substrings using a suffix ordering built from a prefix-free parse.

The corpus suffixes (see :mod:`spokehouse.llm.phrases`) only need sorting to a depth of one window,
and only where they can share a prefix that long. The ordering is therefore sharded, in four steps:

1. Parse all texts and count the triggers. A window containing a unique trigger cannot be a repeat.
2. For the remaining windows, extract each phrase suffix with the parse that follows it. These
   contexts are deduplicated before the shuffle, so a passage's cost does not grow with its copies.
3. Shard by trigger, since equal phrase suffixes end in the same one. In each shard, sort the
   dictionary suffixes and the parse suffixes, combine both orderings and compare neighbours. A
   skewed trigger with too many contexts for one task is resharded by more of its surrounding bytes.
4. Treat every window not found to be unique as a repeat and remove its bytes.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from spokehouse.llm.groups import identity_key, with_part_count
from spokehouse.llm.phrases import PhraseParser
from spokehouse.llm.tasks import (
    Columns,
    flatten_bytes,
    map_batches,
    map_groups,
    split_text_batches,
    encode_utf8,
)
from spokehouse.operators.stacking import union_all
from spokehouse.runtime.scratch import materialize, shuffle_cleanup

MIN_LENGTH = 200
SHARD_CONTEXTS = 1024

_DOCUMENT_KEY_SCHEMA = "doc_id long, content long"
_CONTEXT_KEYS = ("shard", "lead", "context")


def _take_document_keys(
    batch: pa.RecordBatch, row_indexes: np.ndarray
) -> list[pa.Array]:
    return batch.select(["doc_id", "content"]).take(row_indexes).columns


def _aggregate_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The document key and ``start`` are only meaningful when ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "content", "start")]
    return occurrences.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _collect_per_document(
    df: DataFrame, value: Column | str, output_col: str
) -> DataFrame:
    return df.groupBy(struct("doc_id", "content").alias("identity")).agg(
        collect_list(value).alias(output_col)
    )


def _find_unique_triggers(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return the offsets of globally unique triggers per document. Hash collisions only cause false negatives."""

    def count_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            positions, doc_rows, keys = parser.triggers(data, offsets)
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            yield keys, counts, *_take_document_keys(batch, doc_rows[first]), positions[
                first
            ] - offsets[doc_rows[first]]

    schema = f"trigger long, copies int, {_DOCUMENT_KEY_SCHEMA}, start int"
    triggers = map_batches(texts.select("identity.*", "text"), count_triggers, schema)
    return _collect_per_document(
        _aggregate_occurrences(triggers, "trigger").filter(col("copies") == 1),
        "start",
        "lone",
    )


def _extract_candidate_contexts(batch: pa.RecordBatch, parser: PhraseParser) -> Columns:
    """Group the windows with no unique trigger by their first trigger, and extract the bytes each group covers."""
    data, offsets = flatten_bytes(batch["text"])
    positions, doc_rows, keys = parser.triggers(data, offsets)
    unique_positions = (
        offsets[batch["lone"].value_parent_indices().to_numpy()]
        + batch["lone"].flatten().to_numpy()
    )
    unique_positions = np.append(np.sort(unique_positions), len(data) + parser.window)
    first_start = np.maximum(np.append(0, positions + 1)[:-1], offsets[doc_rows])
    last_before_unique = (
        unique_positions[np.searchsorted(unique_positions, positions)]
        - parser.max_lead
        - 1
    )
    last_start = np.minimum(
        np.minimum(positions, offsets[doc_rows + 1] - parser.window), last_before_unique
    )

    content = data.tobytes()
    counts = Counter()
    row_by_context = {}
    rows = np.flatnonzero(first_start <= last_start)
    for row, start, end in zip(
        rows.tolist(),
        first_start[rows].tolist(),
        (last_start[rows] + parser.window).tolist(),
    ):
        context = content[start:end]
        counts[context] += 1
        row_by_context[context] = row
    rows = np.fromiter(row_by_context.values(), np.int64)
    leads = positions[rows] - first_start[rows]
    starts = first_start[rows] - offsets[doc_rows[rows]]
    return (
        keys[rows],
        leads,
        list(counts),
        list(counts.values()),
        *_take_document_keys(batch, doc_rows[rows]),
        starts,
    )


def _deduplicate_contexts(
    annotated_texts: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Return each distinct ``context`` with its trigger's byte offset (``lead``) and hash (``shard``)."""
    contexts = map_batches(
        annotated_texts.select("identity.*", "text", "lone"),
        lambda batches: (
            _extract_candidate_contexts(batch, parser)
            for batch in split_text_batches(batches)
        ),
        f"shard long, lead int, context binary, copies long, {_DOCUMENT_KEY_SCHEMA}, start int",
    )
    return materialize(_aggregate_occurrences(contexts, *_CONTEXT_KEYS))


def _split_into_bands(
    contexts: DataFrame, parser: PhraseParser, width: int
) -> DataFrame:
    """Split contexts into bands of ``width`` lead offsets, and reshard by the bytes a band's windows share."""
    lead, window = col("lead"), parser.window
    last_lead = lead - (length("context") - window)
    bands = contexts.withColumn(
        "low", explode(sequence(last_lead - last_lead % width, lead, lit(width)))
    )
    low = col("low")
    high = least(col("low") + (width - 1), lit(parser.max_lead))
    band_max_lead = least(high, lead)
    band_min_lead = greatest(low, last_lead)
    band_columns = {
        "shard": xxhash64(
            low, substring("context", lead - low + 1, window - (high - low))
        ),
        "context": substring(
            "context",
            lead - band_max_lead + 1,
            window + (band_max_lead - band_min_lead),
        ),
        "start": col("start") + (lead - band_max_lead),
        "lead": band_max_lead,
    }
    return materialize(
        _aggregate_occurrences(bands.withColumns(band_columns), *_CONTEXT_KEYS)
    )


def _split_oversized_shards(
    contexts: DataFrame, parser: PhraseParser, limit: int
) -> DataFrame:
    """Split shards with over ``limit`` contexts, if necessary down to single windows, which deduplicate fully."""
    bounded_shards = []
    for width in (math.isqrt(parser.max_lead) + 1, 1):
        with_counts = with_part_count(contexts, ["shard"], limit, "parts")
        bounded_shards.append(with_counts.filter(col("parts") == 1).drop("parts"))
        contexts = _split_into_bands(
            with_counts.filter(col("parts") > 1), parser, width
        )
        if contexts.isEmpty():
            break
    return union_all([*bounded_shards, contexts])


def _find_unique_runs(contexts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return each document's ``[start, end)`` runs of offsets whose window occurs only once in the contexts."""

    def find_runs(shards: pa.RecordBatch) -> Iterator[Columns]:
        is_unique = (
            parser.unmatched_windows(shards["context"])
            & (shards["copies"].to_numpy() == 1)[:, None]
        )
        rows, bounds = np.nonzero(
            np.diff(is_unique, axis=1, prepend=False, append=False)
        )
        bounds = bounds + shards["start"].to_numpy()[rows]
        yield *_take_document_keys(shards, rows[::2]), bounds[::2], bounds[1::2]

    runs = map_groups(
        contexts.drop("lead"),
        "shard",
        find_runs,
        f"{_DOCUMENT_KEY_SCHEMA}, start int, end int",
    )
    return _collect_per_document(runs, array("start", "end"), "unmatched")


def _row_to_numpy(row: pa.ListScalar) -> np.ndarray:
    values = row.values if row.is_valid else pa.array([], pa.int32())
    return (values.flatten() if pa.types.is_list(values.type) else values).to_numpy()


def _find_repeated_spans(
    size: int, triggers: np.ndarray, runs: np.ndarray, parser: PhraseParser
) -> list[tuple[int, int]]:
    """Merge into byte spans the windows that contain no unique ``triggers`` and start outside the unique ``runs``."""
    starts = np.sort(
        np.concatenate(
            [triggers - parser.max_lead, runs[::2], [size - parser.window + 1]]
        )
    )
    ends = np.sort(np.concatenate([[0], triggers + 1, runs[1::2]]))
    spans, is_gap = [], ends < starts
    for start, end in zip(
        ends[is_gap].tolist(), (starts[is_gap] - 1 + parser.window).tolist()
    ):
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
        )
    return spans


def _remove_repeated_spans(batch: pa.RecordBatch, parser: PhraseParser) -> Columns:
    texts = batch["text"].to_pylist()
    spans = []
    cleaned_texts = []
    for text, unique_triggers, unique_runs in zip(
        texts, batch["lone"], batch["unmatched"]
    ):
        spans.append(
            _find_repeated_spans(
                len(text),
                _row_to_numpy(unique_triggers),
                _row_to_numpy(unique_runs),
                parser,
            )
        )
        bounds = [0, *(bound for span in spans[-1] for bound in span), len(text)]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return batch["doc_id"], [len(text) for text in texts], spans, cleaned_texts


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_contexts: int = SHARD_CONTEXTS
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal ``[start, end)``
    ranges, and the remaining bytes as ``kept``, which may split a multi-byte character. All
    occurrences are removed, including overlapping ones and those within one text. Matches never
    cross document boundaries, and null text is treated as empty. Duplicate rows count as repeats
    of each other; rows that only share an id do not.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    parser = PhraseParser(min_length)
    encoded = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    texts = encoded.select(identity_key("text").alias("identity"), "text")
    with shuffle_cleanup(docs.sparkSession):
        annotated_texts = texts.join(
            materialize(_find_unique_triggers(texts, parser)), "identity", "left"
        )
        contexts = _split_oversized_shards(
            _deduplicate_contexts(annotated_texts, parser), parser, shard_contexts
        )
    texts_with_runs = annotated_texts.join(
        _find_unique_runs(contexts, parser), "identity", "left"
    )
    return map_batches(
        texts_with_runs.select("identity.doc_id", "text", "lone", "unmatched"),
        lambda batches: (
            _remove_repeated_spans(batch, parser)
            for batch in split_text_batches(batches)
        ),
        "doc_id long, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
