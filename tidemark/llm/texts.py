"""Whole texts as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
BLOCK_BYTES = 1 << 20


def byte_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of whole texts of about ``max_bytes``.

    Yields (first row, end row, UTF-8 bytes, offsets of each text in those bytes). A null text is
    empty. A text longer than ``max_bytes`` is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(flat)
    if n == 0:
        return
    offsets = np.frombuffer(flat.buffers()[1], np.int64, n + 1, flat.offset * 8)
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end

