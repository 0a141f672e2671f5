"""Executor-side functions for file operations that Spark does not support natively.

They stream their data, so no file has to fit in memory, and writes are idempotent across task retries.
The module is pickled by value, so executors do not need this package installed.
"""

import io
import posixpath
import shutil
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from itertools import groupby, islice
from lzma import LZMAError
from operator import itemgetter
from typing import IO
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANK_HEADER = b"\n"
LINES_PER_BATCH = 10_000
READ_BYTES = 1 << 20

_NUMBERED_LINE_COLUMNS = ["file_path", "block_start", "line_text", "line_no"]

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Exceptions that zipfile raises for corrupt, encrypted or unsupported content.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    return arrow_fs.FileSystem.from_uri(uri)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def landed_name(name: str) -> str:
    """Escape a file or folder name to prevent path traversal and stop Spark from skipping it as hidden.

    Special characters are percent-encoded, so any plus sign in a landed name was added during landing.
    """
    escaped = quote(name, safe=" ()")
    return "+" + escaped if escaped[:1] in ("", ".", "_") else escaped


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``location`` on success."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_line_files(
    root: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Write one file per chunk. Input must be sorted by ``file_path``, ``piece`` and ``line_no``."""
    groups = (
        group
        for batch in batches
        for group in batch.groupby(["file_path", "piece"], sort=False)
    )
    for (file_path, chunk_no), chunk_groups in groupby(groups, key=itemgetter(0)):
        stem, extension = posixpath.splitext(
            "/".join(map(landed_name, file_path.split("/")))
        )
        suffix = f"+{chunk_no:05d}" if chunk_no else ""
        with new_file(f"{root}/{stem}{suffix}{extension}") as stream:
            for index, (_, lines) in enumerate(chunk_groups):
                if index == 0 and lines["line_no"].iloc[0] != 1:
                    stream.write(BLANK_HEADER)
                stream.write(("\n".join(lines["line_text"]) + "\n").encode())
        yield pd.DataFrame({"name": [file_path]})


def write_archives(
    root: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Write each row's ``zip_bytes`` to ``<load_year>/<archive_name>`` under ``root``."""
    for batch in batches:
        for name, year, content in zip(
            batch["archive_name"], batch["load_year"], batch["zip_bytes"]
        ):
            with new_file(f"{root}/{year}/{landed_name(name)}") as stream:
                stream.write(content)
        yield batch[["load_year"]].drop_duplicates()


def _list_visible_files(folder: str) -> list[str]:
    """Recursively list relative file paths, excluding those that Spark treats as hidden."""
    filesystem, path = _resolve_filesystem(folder)
    listing = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    names = (posixpath.relpath(entry.path, path) for entry in listing if entry.is_file)
    return [
        name for name in names if not any(part[0] in "._" for part in name.split("/"))
    ]


def list_files(
    folder: str, pattern: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the ``location`` of each matching file. Unlike a Spark scan, this includes empty files."""
    for _ in batches:
        names = [
            name
            for name in _list_visible_files(folder)
            if fnmatchcase(posixpath.basename(name), pattern)
        ]
        yield pd.DataFrame(
            {"location": [f"{folder}/{name}" for name in names]}, dtype=object
        )


def join_parts(header: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Concatenate ``header`` and the part files in ``parts`` into each ``target``, in partition order."""
    for batch in batches:
        for target, folder in zip(batch["target"], batch["parts"]):
            with new_file(target) as stream:
                stream.write(header.encode())
                for name in sorted(
                    _list_visible_files(folder),
                    key=lambda name: (int(name.split("-")[1]), name),
                ):
                    with open_file(posixpath.join(folder, name)) as part:
                        shutil.copyfileobj(part, stream, READ_BYTES)
        yield batch[["target"]]


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a 1-based ``line_no`` that resets whenever ``file_path`` or ``block_start`` changes.

    In every batch, the last line of each block is repeated as a marker row with a null ``line_text``,
    so per-block line counts can be computed from the markers alone.
    """
    current_block, lines_seen = None, 0
    for batch in batches:
        paths, starts = batch["file_path"], batch["block_start"]
        run_ends = np.union1d(
            *(pc.run_end_encode(column).run_ends for column in (paths, starts))
        )
        line_nos = np.empty(batch.num_rows, np.int64)
        for run_start, run_end in zip([0, *run_ends], run_ends):
            if current_block != (
                run_block := (paths[run_start].as_py(), starts[run_start].as_py())
            ):
                current_block, lines_seen = run_block, 0
            line_nos[run_start:run_end] = lines_seen + np.arange(
                1, run_end - run_start + 1
            )
            lines_seen = line_nos[run_end - 1]
        yield pa.record_batch(
            [paths, starts, batch["line_text"], line_nos], _NUMBERED_LINE_COLUMNS
        )
        last = run_ends - 1
        null_texts = pa.nulls(len(run_ends), batch["line_text"].type)
        yield pa.record_batch(
            [paths.take(last), starts.take(last), null_texts, line_nos[last]],
            _NUMBERED_LINE_COLUMNS,
        )


class StorageFailure(Exception):
    """A file system error that does not indicate archive corruption. The task should be retried."""


class _ArchiveFile(io.RawIOBase):
    """A file wrapper that raises read errors as ``StorageFailure`` to distinguish them from corruption."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.seek = stream.seek
        self.tell = stream.tell
        self.seekable = stream.seekable

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._stream.size() - self._stream.tell(), 0)
        try:
            return self._stream.read(remaining if size < 0 else min(size, remaining))
        except OSError as error:
            raise StorageFailure(str(error)) from error


@contextmanager
def _open_archive_file(location: str) -> Iterator[_ArchiveFile]:
    with open_file(location) as stream:
        yield _ArchiveFile(stream)


def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one row per archive member, or one with a null ``member_name`` if the archive cannot be opened."""
    for location in (location for batch in batches for location in batch["location"]):
        with _open_archive_file(location) as file:
            try:
                names = zipfile.ZipFile(file).namelist()
            except _ZIP_ERRORS:
                names = [None]
        members = [(location, member_no, name) for member_no, name in enumerate(names)]
        yield pd.DataFrame(members, columns=["location", "member_no", "member_name"])


def _read_line_batches(member: IO[bytes]) -> Iterator[pd.DataFrame]:
    lines = enumerate(
        io.TextIOWrapper(member, "utf-8", errors="replace", newline="\n"), start=1
    )
    next(lines, None)
    while batch := [
        (line_no, line.removesuffix("\n"))
        for line_no, line in islice(lines, LINES_PER_BATCH)
    ]:
        yield pd.DataFrame(batch, columns=["line_no", "line_text"])


def _read_member_lines(
    file: _ArchiveFile, members: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    archive = zipfile.ZipFile(file)
    for member_no, name in zip(members["member_no"], members["member_name"]):
        with archive.open(archive.infolist()[member_no]) as member:
            if name.endswith(".csv"):
                yield from (
                    lines.assign(member_name=name)
                    for lines in _read_line_batches(member)
                )
            else:
                while member.read(READ_BYTES):
                    pass


def read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the lines of each listed CSV member, skipping the header. Undecodable bytes become U+FFFD.

    Every member is read in full. A decompression or checksum failure yields a row with ``error`` set.
    """
    for location, members in (
        group for batch in batches for group in batch.groupby("location")
    ):
        with _open_archive_file(location) as file:
            try:
                yield from (
                    lines.assign(location=location, error=None)
                    for lines in _read_member_lines(file, members)
                )
            except _ZIP_ERRORS as error:
                placeholder_fields = {
                    "member_name": None,
                    "line_no": 0,
                    "line_text": None,
                }
                yield pd.DataFrame(
                    {"location": [location], "error": repr(error), **placeholder_fields}
                )
