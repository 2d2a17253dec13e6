"""Helpers for processing a task's Arrow batches as NumPy arrays, in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Pads passages to a fixed width. This byte never occurs in valid UTF-8.
PADDING = 0xFF


class Passages(NamedTuple):
    """A batch of passages, one per row of ``symbols``; ``owners`` holds their source text indices, in order."""

    owners: np.ndarray
    symbols: np.ndarray


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based boundary offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def iter_passages(texts: pa.Array, width: int, batch_size: int) -> Iterator[Passages]:
    """Split each text evenly into the fewest passages of at most ``width`` bytes, yielding ``batch_size`` at a time."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // width)
    passage_offsets = lengths_to_offsets(counts)
    for batch_start in range(0, passage_offsets[-1], batch_size):
        passage_idx = np.arange(
            batch_start, min(batch_start + batch_size, passage_offsets[-1])
        )
        text_idx = np.searchsorted(passage_offsets, passage_idx, side="right") - 1
        positions = passage_idx - passage_offsets[text_idx]
        starts, ends = (
            offsets[text_idx] + i * sizes[text_idx] // counts[text_idx]
            for i in (positions, positions + 1)
        )
        padded = np.pad(data[starts[0] : ends[-1]], (0, width))
        symbols = sliding_window_view(padded, width)[starts - starts[0]]
        symbols[
            np.arange(width, dtype=np.int32)
            >= (ends - starts).astype(np.int32)[:, None]
        ] = PADDING
        yield Passages(text_idx, symbols)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group is split. Yield each batch with its group offsets."""
    remainder = None
    for batch in batches:
        combined = pa.concat_batches([remainder, batch]) if remainder else batch
        group_starts = np.flatnonzero(
            run_start_mask(*[combined[key].to_numpy() for key in keys])
        )
        if len(group_starts) > 1:
            yield combined.slice(0, group_starts[-1]), group_starts
        remainder = combined.slice(group_starts[-1]) if len(group_starts) else None
    if remainder:
        yield remainder, np.array([0, len(remainder)])
