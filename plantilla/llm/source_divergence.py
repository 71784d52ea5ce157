"""How the sources of a language differ in their words.

Texts are cut into terms and counted by Arrow's own functions, a run of rows at a
time; Spark adds up the partial counts. The terms kept are then dealt to shards by
their hash. A shard has one column for each of its terms and one row for each source,
compares all sources over its terms, and the shards' sums give the divergences.

A term's share in a source is in billionths, rounded down, plus one, after a fixed
count is added to each term. Two sources differ by the sum of the differences of
their shares. All of it is integer arithmetic, so the order of rows does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.llm.storage import written

# All ASCII characters but letters part two terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
RUN_BYTES = 8_000_000
# Shares that a shard holds at a time: its sources by its terms.
SHARD_CELLS = 100_000


def slices(batch: pa.RecordBatch, column: str, most: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices with at most so many bytes in ``column``, or one row."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(column))).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` and documents ``docs`` of each term by ``lang`` and ``source``.

    Each pair of language and source also has a row with an empty term and no counts.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(docs.column("text")), BETWEEN_TERMS)
    flat, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    found = pc.greater(pc.binary_length(flat), 0)  # a text that begins or ends between terms has empty ones
    terms = flat.filter(found).dictionary_encode()
    in_documents = pa.table({"row": rows.filter(found), "term": terms.indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
    lang, source = (docs.column(c).dictionary_encode() for c in ("lang", "source"))
    row = in_documents.column("row")
    counted = (
        pa.table({
            "lang": lang.indices.take(row), "source": source.indices.take(row),
            "term": in_documents.column("term"), "n": in_documents.column("count_all"),
        })
        .group_by(["lang", "source", "term"])
        .aggregate([("n", "sum"), ([], "count_all")])
    )
    groups = pa.table({"lang": lang.indices, "source": source.indices}).group_by(["lang", "source"]).aggregate([])
    nothing = pa.array(np.zeros(groups.num_rows, np.int64))
    names = ["lang", "source", "term", "n", "docs"]
    of_terms = [
        lang.dictionary.take(counted.column("lang").combine_chunks()), source.dictionary.take(counted.column("source").combine_chunks()),
        terms.dictionary.take(counted.column("term").combine_chunks()), counted.column("n_sum"), counted.column("count_all"),
    ]
    of_groups = [
        lang.dictionary.take(groups.column("lang").combine_chunks()), source.dictionary.take(groups.column("source").combine_chunks()),
        pa.array([""] * groups.num_rows, pa.string()), nothing, nothing,
    ]
    return pa.concat_tables([pa.table(of_terms, names=names), pa.table(of_groups, names=names)])


def shares(counts: np.ndarray, totals: np.ndarray, added: int) -> np.ndarray:
    """1 + floor(10^9 * (counts + added) / totals), three digits at a time so that nothing overflows."""
    rest, share = counts + added, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def compare_sources(terms: pa.Table, groups: pa.Table, added: int, top: int) -> pa.Table:
    """Of a shard's terms: the difference of each two sources, and each source's ``top`` terms above the language's share."""
    terms = terms.sort_by("term")
    names = groups.column("source").combine_chunks()
    n_terms = groups.column("terms")[0].as_py()
    totals = groups.column("total").to_numpy()
    uses = terms.column("uses").combine_chunks()
    used = pc.list_flatten(uses)
    counts = np.zeros((len(names), terms.num_rows), np.int64)
    at = pc.index_in(pc.struct_field(used, "source"), value_set=names)
    counts[np.asarray(at), np.asarray(pc.list_parent_indices(uses))] = np.asarray(pc.struct_field(used, "n"))
    own = shares(counts, totals[:, None] + added * n_terms, added)
    whole = shares(counts.sum(axis=0), totals.sum(keepdims=True) + added * n_terms, added)
    words, sources, rows = terms.column("term"), names.to_pylist(), []
    for i, source in enumerate(sources):
        differences = np.abs(own - own[i]).sum(axis=1).tolist()
        rows += [(source, "pair", other, d) for j, (other, d) in enumerate(zip(sources, differences)) if j != i]
        above = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
        excess = (own[i] - whole)[above]
        best = np.argsort(-excess, kind="stable")[:top]  # the terms are sorted, so ties keep their order
        rows += [(source, "term", words[int(t)].as_py(), int(f)) for t, f in zip(above[best], excess[best])]
    columns = list(zip(*rows)) or [[]] * 4
    lang = pa.array([groups.column("of_lang")[0].as_py()] * len(rows), pa.string())
    return pa.table(
        [lang, *(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())],
        names=["lang", "source", "part", "item", "value"],
    )


def source_divergence(
    docs: DataFrame, min_documents: int = 30, added: int = 5, top_terms: int = 50,
    text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
) -> DataFrame:
    """Ranked differences between the sources of each language, as ``lang, source, part, item, value, rank``.

    Part ``pair`` has every other source of the language, part ``term`` the terms that
    a source uses more than its language does, up to rank ``top_terms``. Only terms in
    at least ``min_documents`` documents of a language count; ``added`` occurrences are
    added to each. Null texts, languages and sources are read as empty, a source
    without terms is compared like any other, repeated rows count as often as they
    occur, other columns are not read, and an empty table gives no rows.
    """
    columns = {"text": text_column, "lang": lang_column, "source": source_column}
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield from count_terms(part).to_batches()

    partial = read.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    by_source = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = written(by_term.where((F.col("docs") >= min_documents) | (F.col("term") == "")).drop("docs"), "terms")

    totals = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", F.col("use.source").alias("source"))
    totals = totals.agg(F.sum("use.n").alias("total"))
    groups = totals.join(kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms")), "lang")
    cells = groups.groupBy("lang").agg(F.sum("terms").alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = 1 + cells // SHARD_CELLS
    terms = kept.where(F.col("term") != "").withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    groups = groups.withColumnRenamed("lang", "of_lang").withColumn("of_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))

    compared = terms.groupBy("lang", "shard").cogroup(groups.groupBy("of_lang", "of_shard")).applyInArrow(
        lambda t, g: compare_sources(t, g, added, top_terms),
        StructType.fromDDL("lang string, source string, part string, item string, value long"),
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
