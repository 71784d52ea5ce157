"""Mixing sources by weights that change over the course of training.

Each source has a schedule: its weight at equally spaced times, straight in between.
The area under it is how much the source counts as a whole, and gives its target in
words. As training goes on the source's demand grows by the weight of the moment.
The source's documents stand in a fixed random order, again from the start when it is
through, and a document's turn comes when demand reaches it: that time is its
position. Sorted by position, the documents follow every source's schedule.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.ranking import global_rank
from plantilla.llm.storage import written

# A source's documents are added up in buckets of so many rows of all sources.
BUCKET_ROWS = 10_000


def areas(schedule: Column) -> Column:
    """The area under each stretch of a schedule, with stretches of length 1."""
    later = F.slice(schedule, 2, F.greatest(F.size(schedule) - 1, F.lit(0)))
    return F.transform(later, lambda v, i: (v + F.get(schedule, i)) / 2)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def time_of(share: Column, schedule: Column, stretches: Column) -> Column:
    """When a source has had ``share`` of its demand, from 0 to 1.

    The stretch in which that happens is found by its area, and the place within it
    from the root of the area up to there, which grows with the square of time.
    """
    start = F.struct((share * total(stretches)).alias("rest"), F.lit(0.0).alias("time"), F.lit(False).alias("found"))

    def step(a: Column, i: Column) -> Column:
        first, rest = F.get(schedule, i), a["rest"]
        root = F.sqrt(F.greatest(first * first + 2 * (F.get(schedule, i + 1) - first) * rest, F.lit(0.0)))
        within = F.least(F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0)), F.lit(1.0))
        through = rest >= F.get(stretches, i)
        return F.when(a["found"], a).otherwise(
            F.struct(
                (rest - F.get(stretches, i)).alias("rest"),
                (a["time"] + F.when(through, 1.0).otherwise(within)).alias("time"),
                (~through).alias("found"),
            )
        )

    n = F.size(stretches)
    return F.aggregate(F.sequence(F.lit(0), n - 1), start, step, lambda a: a["time"] / n)


def share_out(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` with ``target``: all words shared by ``weight``, at most ``most`` times a source's size.

    What a source cannot take is shared again by weight among the others. Every pass
    finds the sources that are full at the level reached so far, until there are no more.
    """
    limit = most * F.col("source_size")
    words, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (words / weights if weights else 0.0), -1
    while True:
        over = level * F.col("weight") > limit
        taken, free, n = sources.agg(
            F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)
        ).first()
        if not free or n == full:
            return sources.withColumn("target", F.least(level * F.col("weight"), limit))
        level, full = (words - taken) / free, n


def mix_sources(
    docs: DataFrame, schedule: Column, most: float = 3.0,
    id_column: str = "doc_id", source_column: str = "source", size_column: str = "size",
) -> DataFrame:
    """``docs`` sorted by their position in training, with what the mix takes of each.

    ``schedule`` gives a source's weights at equally spaced times, two or more and none
    negative, from its name and ``source_rank`` (its place by code point from 1, null
    last). Adds ``source_size``, ``target`` (words the mix wants of the source),
    ``taken`` (words it takes of the document, repeats counted) and ``positions`` (0 to
    1, one for each time it is taken). The words taken of a source add up to its target:
    the document that demand ends in is taken in part. Documents that are not taken come
    last, and so do those without words.

    A null source is a source, and a null size is 0. Repeated rows are documents of
    their own. Pass only columns that the result needs, since all of them are sorted.
    Columns of the added names are replaced. Reruns over the same rows agree.
    """
    added = ["source_size", "target", "taken", "positions"]
    kept = docs.drop(*added)
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("long")
    rows = written(
        kept.select(
            F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"), F.col(source_column).alias("source"),
            size.alias("size"), F.xxhash64(F.col(id_column), F.lit(7)).alias("key"),
        ),
        "sizes",
    )
    buckets = ceil((rows.count() or 1) / BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.pmod(F.shiftright("key", 20), F.lit(buckets)))
    filled = written(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "buckets")

    sources = global_rank(
        filled.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), [F.asc_nulls_last("source")], "source_rank"
    )
    sources = sources.withColumn("schedule", schedule.cast("array<double>")).withColumn("stretches", areas(F.col("schedule")))
    sources = share_out(sources.withColumn("weight", total(F.col("stretches")) / F.size("stretches")), most)

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    starts = starts.join(sources, same(starts, sources)).drop(sources["source"])
    within = Window.partitionBy("source", "bucket").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, same(placed, starts) & (placed["bucket"] == starts["bucket"]))

    def take(turn: Column) -> Column:
        place = F.col("start") + F.col("before") + turn * F.col("source_size")
        words = F.least(F.greatest(F.round("target").cast("long") - place, F.lit(0)), F.col("size"))
        share = F.least(F.coalesce(F.try_divide(place.cast("double"), F.col("target")), F.lit(0.0)), F.lit(1.0))
        return F.struct(words.alias("words"), time_of(share, F.col("schedule"), F.col("stretches")).alias("position"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(ceil(most) - 1)), take), lambda t: t["words"] > 0)
    mixed = placed.withColumn("turns", turns).select(
        "row.*", "source_size", "target",
        F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["words"]).alias("taken"),
        F.col("turns.position").alias("positions"),
    )
    order = [F.asc_nulls_last(F.get("positions", F.lit(0))), F.col(id_column)]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
