"""Arrow-based file I/O for operations that Spark's readers and writers do not support."""

import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

_ROW_GROUP_BYTES = 16 << 20
_ARRAY_BYTES = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_bytes(uri: str) -> bytes:
    """Read an entire file as bytes."""
    with open_input(uri) as file:
        return file.read()


def read_lines(uri: str, start: int, end: int) -> bytes:
    """Read the complete lines that begin within the byte range ``[start, end)``."""
    with io.BufferedReader(open_input(uri)) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        return (
            file.read(end - 1 - file.tell()) + file.readline()
            if file.tell() < end
            else b""
        )


def iter_array_batches(
    contents: Iterable[bytes | str | None], data_type: pa.DataType
) -> Iterator[pa.Array]:
    """Lazily batch file contents into Arrow arrays, flushing at about 1 MB.

    Spark batches thousands of rows, which uses too much memory when each row is an entire file.
    """
    buffer, n_bytes = [], 0
    for content in contents:
        buffer.append(content)
        n_bytes += len(content or "")
        if n_bytes >= _ARRAY_BYTES:
            yield pa.array(buffer, data_type)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.array(buffer, data_type)


def list_folder(
    folder_uri: str, subfolder: str, recursive: bool
) -> Iterator[tuple[str, fs.FileInfo]]:
    """List a subfolder's entries, with paths relative to ``folder_uri``.

    Listing a file yields the file itself, with the path ``""`` if ``folder_uri`` points to it.
    """
    filesystem, folder = _resolve_filesystem(folder_uri)
    entries = [filesystem.get_file_info(posixpath.join(folder, subfolder).rstrip("/"))]
    if not entries[0].is_file:
        entries = filesystem.get_file_info(
            fs.FileSelector(entries[0].path, recursive=recursive)
        )
    return ((entry.path[len(folder) :].lstrip("/"), entry) for entry in entries)


@contextmanager
def atomic_output(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a unique hidden temporary file and rename it to ``name`` on success.

    Retried and speculative tasks therefore leave one complete file and never a partial one.
    """
    filesystem, folder = _resolve_filesystem(folder_uri)
    path = f"{folder}/{name}"
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def get_part_filename(extension: str) -> str:
    """Return the current task's part file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():05d}{extension}"


def write_parquet_file(
    folder_uri: str,
    name: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
    **options,
) -> None:
    """Write one Parquet file atomically, buffering one row group at a time."""
    with (
        atomic_output(folder_uri, name) as stream,
        pq.ParquetWriter(stream, schema, **options) as writer,
    ):
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer))
                buffer, n_bytes = [], 0
        if buffer:
            writer.write_table(pa.Table.from_batches(buffer))


def write_partitions(
    df: DataFrame, write_fn: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Write each partition of ``df`` with ``write_fn``, which must be idempotent."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_fn(batches)
        yield from ()

    df.mapInArrow(write_partition, "nothing int").collect()
