"""Run Arrow and NumPy code inside Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from spokehouse.runtime.filesystem import TemporaryFolder
from spokehouse.runtime.scratch import checkpoint_root

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


@cache
def _distribute_library(application_id: str) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    package_dir = Path(__file__).resolve().parent.parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    spark = SparkSession.active()
    temp_dir = TemporaryFolder(spark, checkpoint_root(spark))
    zip_name = f"{package_dir.name}-{application_id}.zip"
    temp_dir.create_file(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(temp_dir / zip_name)


def _prepare_executors() -> None:
    _distribute_library(SparkSession.active().sparkContext.applicationId)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte array, plus their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values without copying it. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def _text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _text_slices(batch["text"], target_bytes)
    )


def _make_sliced_udf(
    func: Callable, result_type: str, slicer: Callable[[pa.Array], Iterable[slice]]
):
    _prepare_executors()
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in slicer(arrays[0])
        )
        return pa.chunked_array(
            [_as_arrow(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(apply, spark_type)


def _as_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def apply_text_udf(
    func: Callable,
    result_type: str,
    text: Column | str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to complete UTF-8 texts, in batches of about ``target_bytes``."""
    return _make_sliced_udf(
        func, result_type, lambda texts: _text_slices(texts, target_bytes)
    )(encode_utf8(text))


def apply_columns_udf(
    func: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF with one array per column, in batches of up to ``SLICE_ROWS`` rows."""
    udf = _make_sliced_udf(
        func,
        result_type,
        lambda array: slice_by_weight(np.ones(len(array), int), SLICE_ROWS),
    )
    return udf(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its results as columns in ``schema`` order."""
    _prepare_executors()
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(_as_arrow, columns, arrow_schema.types)), arrow_schema
                )

    return df.mapInArrow(apply, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the non-null integer ``key``.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def iter_groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    starts = np.unique(batch[key].to_numpy(), return_index=True)[1]
    return (
        batch[start:end] for start, end in pairwise([*starts.tolist(), batch.num_rows])
    )
