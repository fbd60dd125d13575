"""Sums of arrays of fixed size over all tasks, without gathering one array per task anywhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICES = 64
_SCHEMA = "slice int, cells binary"


def _batch(slices, cells) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(cells, pa.binary())], ["slice", "cells"])


def summed(texts: DataFrame, of_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, sent: str) -> np.ndarray:
    """Add up the array of ``size`` numbers that ``of_partition`` makes of every partition of ``texts``.

    Arrays travel in slices of type ``sent``, each summed in one place; integers beyond its range count
    as its largest. ``size`` must be a multiple of 64.
    """
    wide = "<i8" if np.dtype(sent).kind in "iu" else "<f8"

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = of_partition(batches)
        if wide == "<i8":
            cells = np.minimum(cells, np.iinfo(sent).max)
        yield _batch(range(_SLICES), [c.tobytes() for c in cells.astype(sent).reshape(_SLICES, -1)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                sums[k] = sums.get(k, 0) + np.frombuffer(cells.as_py(), sent).astype(wide)
        yield _batch(list(sums), [v.tobytes() for v in sums.values()])

    total = np.zeros((_SLICES, size // _SLICES), wide)
    for row in texts.mapInArrow(parts, _SCHEMA).repartition("slice").mapInArrow(add, _SCHEMA).collect():
        total[row["slice"]] = np.frombuffer(row["cells"], wide)
    return total.ravel()
