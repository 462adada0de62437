"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings or binaries, and their offsets including the final end."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def split_batch(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    max_size: int,
    max_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_size``, measured by ``offsets``. Oversized rows are yielded alone."""
    start = 0
    while start < batch.num_rows:
        rows_within_limit = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, side="right"))
            - 1
            - start
        )
        num_rows = max(1, min(rows_within_limit, max_rows or rows_within_limit))
        yield batch.slice(start, num_rows)
        start += num_rows


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        yield from split_batch(batch, text_bytes(batch["text"])[1], max_bytes, max_rows)
        # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation across tasks.
        pa.default_memory_pool().release_unused()


def byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Encode the window ending at each byte as a big-endian integer.

    ``length`` is at most seven bytes. The input is left-padded with zeros.
    """
    padded = np.concatenate((np.zeros(7, np.uint8), data))
    return np.ndarray(len(data), ">i8", padded, strides=(1,)) & ((1 << 8 * length) - 1)


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
