"""Python work on a text column, in runs of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A run holds at most this many bytes of text, or one text.
RUN_BYTES = 2_000_000


def runs(
    batch: pa.RecordBatch, columns: Sequence[str], most: int = RUN_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[list[str]]]]:
    """Consecutive slices of ``batch`` with their texts by column, null read as empty."""
    sizes = sum(
        np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0)).astype(np.int64)
        for c in columns
    )
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield cut(batch, columns, start, i)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield cut(batch, columns, start, batch.num_rows)


def cut(batch: pa.RecordBatch, columns: Sequence[str], start: int, stop: int):
    part = batch.slice(start, stop - start)
    return part, [[t or "" for t in part.column(c).to_pylist()] for c in columns]


def lists(arrays: Sequence[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list for each array."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=kind))


def by_position(names: Sequence[str], back: bool = False) -> list[Column]:
    """Columns under names that no helper column has, or ``back`` under their own."""
    if back:
        return [F.col(f"column_{i}").alias(name) for i, name in enumerate(names)]
    return [F.col(f"`{name}`").alias(f"column_{i}") for i, name in enumerate(names)]


def append_columns(
    df: DataFrame,
    columns: Sequence[str],
    added: str,
    make: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """``df`` with columns computed from its text columns.

    ``make`` is called once a task and returns the function that turns the texts
    of a run (one list for each of ``columns``) into the ``added`` columns, given
    as a schema string. A column of ``df`` with an added name is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = StructType([*kept, *new])
    kinds = [f.type for f in to_arrow_schema(new)]
    kept_names = [f.name for f in kept]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part, texts in runs(batch, columns):
                found = [
                    v if isinstance(v, pa.Array) else pa.array(v, type=kind)
                    for v, kind in zip(compute(*texts), kinds, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept_names), *found], names=schema.names
                )

    return df.mapInArrow(work, schema)
