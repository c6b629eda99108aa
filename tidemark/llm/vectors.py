"""Vectors in Arrow batches, and matrices summed over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and has only finite entries."""
    inf = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: F.coalesce((F.abs(c) < inf) & ~F.isnan(c), F.lit(False))), F.lit(False))


def width_of(df: DataFrame, column: str) -> int:
    """The length of the longest vector, 0 without any."""
    return df.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column without nulls, one a row; shorter ones end in zeros."""
    sizes, flat = pc.list_value_length(column).to_numpy(), pc.list_flatten(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def summed(df: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], whole: bool = False) -> np.ndarray | None:
    """The sum over all batches of the matrices that ``compute`` derives from them; None without rows.

    Each task adds up its own batches. The rows of the partial sums are then
    added by their number, so only the finished matrix reaches the driver.
    ``whole`` says that the entries are 64-bit integers.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "cells"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column("row").to_pylist(), batch.column("cells"), strict=True):
                values = cells.values.to_numpy()
                sums[row] = sums[row] + values if row in sums else values
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()))], ["row", "cells"])

    ddl = f"row int, cells array<{'bigint' if whole else 'double'}>"
    rows = df.mapInArrow(partial, ddl).repartition("row").mapInArrow(finish, ddl).collect()
    return np.array([r["cells"] for r in sorted(rows)]) if rows else None
