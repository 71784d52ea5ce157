"""Shards along a Hilbert curve through the documents' metadata.

Each dimension is cut into steps of about equal row counts, and a row's steps
name a cell of a cube. The curve visits all cells, always going on to a
neighbour, so documents that follow each other on it are alike in every
dimension. Cut into runs of equal length, each shard spans a small range of each
dimension, and a filter on any of them skips most files by their statistics.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plantilla.llm.batches import by_position
from plantilla.llm.storage import written

BITS = 4


def curve_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """A cell's place on the Hilbert curve through a cube of ``2 ** bits`` steps a side.

    The axes are turned back, level by level, to how the curve passes through
    the cell's part of the cube; the index is the Gray code of what results.
    """
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for i in range(len(x)):
            swap = lower if x[i] >> level & 1 else (x[0] ^ x[i]) & lower
            x[0] ^= swap
            if not x[i] >> level & 1:
                x[i] ^= swap
    code = 0
    for level in range(bits - 1, -1, -1):
        for v in x:
            code = code << 1 | v >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        code ^= code >> shift
    return code


def rows_before(files: DataFrame, rows: Column) -> DataFrame:
    """For each ``_file``, named in the order of its rows, the sum of ``rows`` in the files before."""
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.groupBy("_file").agg(rows.alias("_rows"))
    return files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))


def text_cuts(df: DataFrame, dimension: str, steps: int) -> list[str]:
    """The values, at most ``steps``, at which a step of about equal row counts ends.

    Distinct values are written in order with their counts, and running totals find
    the value that each share of all rows falls on.
    """
    counts = df.select(F.col(dimension).alias("_value")).where("_value IS NOT NULL").groupBy("_value").agg(F.count("*").alias("_n"))
    counts = written(counts.repartitionByRange("_value").sortWithinPartitions("_value"), "values")
    counts = counts.select("*", F.col("_metadata.file_name").alias("_file"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    so_far = F.sum("_n").over(Window.partitionBy("_file").orderBy("_value"))
    upto = counts.join(F.broadcast(rows_before(counts, F.sum("_n"))), "_file").withColumn("_upto", F.col("_before") + so_far)
    ends = upto.where(f"_upto * {steps} div {max(total, 1)} > (_upto - _n) * {steps} div {max(total, 1)}")
    return [r[0] for r in ends.select("_value").collect()]


def on_curve(df: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The place on the curve of each row of ``df``; null values take the lowest step."""
    steps = 1 << bits
    numbers = [d for d in dimensions if df.schema[d].dataType != StringType()]
    cuts = {d: text_cuts(df, d, steps) for d in dimensions if d not in numbers}
    if numbers:
        shares = [i / steps for i in range(1, steps)]
        found = df.agg(*(F.percentile_approx(F.col(d).cast("double"), shares) for d in numbers)).first()
        cuts |= {d: set(values or []) for d, values in zip(numbers, found)}
    cell = F.lit(0)
    for d in dimensions:
        value = F.col(d).cast("double") if d in numbers else F.col(d)
        step = sum(((value > c).cast("int") for c in sorted(cuts[d])), F.lit(0))
        cell = cell * steps + F.coalesce(step, F.lit(0))
    places = [curve_index(c, bits) for c in product(range(steps), repeat=len(dimensions))]
    return F.get(F.split(F.lit(",".join(map(str, places))), ",").cast("array<int>"), cell)


def shard(df: DataFrame, dimensions: list[str], shards: int, id_column: str = "doc_id") -> DataFrame:
    """``df`` in order of the curve, with ``shard`` and the place ``slot`` in it.

    Shards differ by at most one row, and slots are gapless from 0. Rows of one
    cell go by id, null first; repeated rows stand next to each other in any
    order. Columns of these names are replaced. The rows are written in that
    order, and a row's rank is the rows in earlier files plus its place in its own.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    names = [c.lower() for c in kept]
    rows = df.select(*by_position(kept), on_curve(df, dimensions).alias("_curve"))
    order = ["_curve", f"column_{names.index(id_column.lower())}"]
    sorted_rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order), "shards")
    placed = sorted_rows.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place")
    )
    total = sorted_rows.count()
    return (
        placed.join(F.broadcast(rows_before(placed, F.count("*"))), "_file")  # a row for each file
        .withColumn("shard", F.expr(f"int((_before + _place) * {shards} div {max(total, 1)})"))
        .withColumn("slot", F.expr(f"_before + _place - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*by_position(kept, back=True), "shard", "slot")
    )
