"""Helpers for functions that read texts from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The texts of a batch as UTF-8 bytes, one after another; null as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of at most ``size`` bytes; a larger row is a part of its own."""
    if batch.num_rows > 1 and batch.nbytes > size:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half), size)
        yield from slices(batch.slice(half), size)
    else:
        yield batch


def add_columns(df: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                size: int | None = None) -> DataFrame:
    """``df`` with the columns ``ddl`` names, which ``compute`` derives from each batch of rows.

    Input columns of the same names are replaced. With ``size``, ``compute``
    gets slices of at most that many bytes, where what it needs meanwhile is
    many times as large as its input.
    """
    new = StructType.fromDDL(ddl)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    schema, names = StructType([*kept, *new.fields]), [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size) if size else [batch]:
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names), *compute(part)], names=schema.names)
    return df.mapInArrow(run, schema)
