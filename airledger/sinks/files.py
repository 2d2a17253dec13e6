"""Read and write individual files inside Spark tasks.

Spark's writers generate their own file names, but document consumers require exact names. This
module is pickled by value, so executors only need PyArrow and NumPy installed.
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The spool file, byte range and entry count of a segment of serialized entries.
SEGMENT_TYPE = pa.struct(
    [
        ("spool", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("entries", pa.int64()),
    ]
)


def _resolve_path(folder: str, path: str) -> tuple[fs.FileSystem, str]:
    if ".." in path.split("/"):
        raise ValueError(f"{path!r} leads out of {folder}")
    if folder.startswith(("/", "file:")):
        return (
            fs.LocalFileSystem(),
            f"/{folder.removeprefix('file:').lstrip('/')}/{path}",
        )
    file_system, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return file_system, f"{root}/{path}"


def open_file(folder: str, path: str) -> pa.NativeFile:
    """Open ``path`` under ``folder`` for reading."""
    file_system, target = _resolve_path(folder, path)
    return file_system.open_input_file(target)


@contextmanager
def replacing(folder: str, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file that replaces ``path`` on success and is deleted on error."""
    file_system, target = _resolve_path(folder, path)
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as output:
            yield output
        file_system.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def spool_entries(
    folder: str, keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the ``text`` of a task's entries to a new spool file in ``folder`` and yield each segment's location.

    A segment is a comma-joined run of entries from one batch with equal ``keys`` and consecutive ``position`` values.
    """
    name = uuid.uuid4().hex
    with replacing(folder, name) as spool:
        for batch in filter(len, batches):
            bounds = _segment_bounds(batch, keys)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(bounds, batch["text"]),
                pa.scalar(b",", batch["text"].type),
            )
            segments = []
            for text, entry_count in zip(texts.to_pylist(), np.diff(bounds).tolist()):
                segments.append(
                    {
                        "spool": name,
                        "offset": spool.tell(),
                        "length": len(text),
                        "entries": entry_count,
                    }
                )
                spool.write(text)
            yield batch.select([*keys, "position"]).take(bounds[:-1]).append_column(
                "piece", pa.array(segments, SEGMENT_TYPE)
            )


def _segment_bounds(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    is_boundary = np.diff(batch["position"].to_numpy()) != 1
    for key in keys:
        is_boundary |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(np.r_[True, is_boundary, True])


def join_pieces(
    spool_folder: str, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble the document at each ``path`` from its ``opening`` and spooled segments, and yield its receipt.

    Rows for the same path must be contiguous and sorted. A document with no entries has one row with a null ``piece``.
    """
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    for path, document_rows in groupby(rows, key=lambda row: row["path"][0].as_py()):
        first_row = next(document_rows)
        segments = filter(
            None, (row["piece"][0].as_py() for row in chain([first_row], document_rows))
        )
        aircraft_count, digest = 0, hashlib.sha256()
        with replacing(folder, path) as output:
            for chunk, entry_count in _iter_document_chunks(
                spool_folder, first_row["opening"][0].as_py(), segments
            ):
                output.write(chunk)
                digest.update(chunk)
                aircraft_count += entry_count
        yield pa.record_batch(
            {
                "header": first_row["header"],
                "path": [path],
                "aircraft": [aircraft_count],
                "sha256": [digest.hexdigest()],
            }
        )


def _iter_document_chunks(
    spool_folder: str, json_prefix: str, segments: Iterable[dict]
) -> Iterator[tuple[bytes, int]]:
    """Yield a document's bytes in order as ``(chunk, entry_count)`` pairs."""
    yield f"{json_prefix}[".encode(), 0
    separator = b""
    for name, spool_segments in groupby(segments, key=itemgetter("spool")):
        with open_file(spool_folder, name) as spool:
            for segment in spool_segments:
                yield separator + spool.read_at(
                    segment["length"], segment["offset"]
                ), segment["entries"]
                separator = b","
    yield b"]}\n", 0


def digest_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``found_sha256`` column with the digest of the file at each ``path``, or null if the file is missing."""

    def compute_digest(path: str) -> str | None:
        with suppress(FileNotFoundError), open_file(folder, path) as input_file:
            return hashlib.file_digest(input_file, "sha256").hexdigest()
        return None

    for batch in batches:
        yield batch.append_column(
            "found_sha256",
            pa.array(map(compute_digest, batch["path"].to_pylist()), pa.string()),
        )
