"""Exact global ranks and consecutive ids.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task,
so only fixed catalogs and top-k results are ranked that way. Tables that grow
are written once in their order, range by range. A row's rank is then its place
in its file, plus the rows of the files before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.session import scratch_table

# The number in the name of a written file, which follows the order of the ranges.
_FILE_NUMBER = r"^part-(\d+)"


def catalog_rank(df: DataFrame, order: list[Column], name: str = "orden") -> DataFrame:
    """``global_rank`` for a catalog of fixed size, ranked in one task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def global_rank(df: DataFrame, order: list[Column], name: str = "orden") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so the result
    does not depend on how the data is partitioned. The rows are written in the
    session's checkpoint folder; of their files, only one row count each meets in
    one task.
    """
    return _numbered(df.repartitionByRange(*order).sortWithinPartitions(*order), name)


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and number its rows from 1, file by file."""
    number = F.regexp_extract("_metadata.file_name", _FILE_NUMBER, 1).cast("long")
    ordered = scratch_table(df).select(
        "*", number.alias("_file"), F.col("_metadata.row_index").alias("_place")
    )
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = ordered.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    rank = (F.col("_start") + F.col("_place") + 1).cast("long")
    return ordered.join(F.broadcast(starts), "_file").withColumn(name, rank).drop("_file", "_place", "_start")


def consecutive_ids(df: DataFrame, order: list[Column], base: int, name: str) -> DataFrame:
    """Ids ``base + 1, base + 2, ...`` in ``order`` (an auto-increment over a batch)."""
    return global_rank(df, order, name).withColumn(name, F.col(name) + F.lit(base).cast("long"))


def ids_in_blocks(df: DataFrame, base: int, name: str) -> DataFrame:
    """Unique ids above ``base`` without a sort: each written file gets a block as long as it has rows."""
    return _numbered(df, name).withColumn(name, F.col(name) + F.lit(base).cast("long"))
