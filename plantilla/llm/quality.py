"""Quality rules: plain text statistics, and a likelihood ratio against trusted text.

Texts are seen as bags of hashed n-grams: runs of letters, runs of other marks,
and neighbouring pairs of these. Two multinomial distributions over the hash
buckets are counted, one over trusted documents and one over the raw corpus. A
document's score is the logarithm of the ratio of its likelihoods under the two,
divided by its number of n-grams, and every document under the threshold is
refused. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.llm.batches import by_position

BUCKETS = 1 << 16
THRESHOLD = -0.5
TRUSTED_DOCUMENTS = 100_000
MIN_WORDS = 20
MAX_REPEATED = 0.30
WINDOW_WORDS = 8

_SPACE = r" \t-\r"  # the ASCII white space \x20 and \x09-\x0D
_SYMBOLS = r"[#*$%&|<>]"
_NGRAM_PARTS = r"\p{L}+|[^\p{L}\s]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SPACE}]+"), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return let(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of ``width`` words found twice or more, the first included."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            same = lambda k, other: F.coalesce(F.get(s, k)["h"] == F.get(s, other)["h"], F.lit(False))
            found = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
            starts = F.array_sort(F.transform(found, lambda k: F.get(s, k)["i"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
                lambda a, i: F.struct(
                    (i + width).alias("end"), (a["total"] + i + width - F.greatest(a["end"], i)).alias("total")
                ),
                lambda a: a["total"],
            )

        return let(placed, count)

    def of_hashes(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.xxhash64(F.slice(h, i, width)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(F.size(words) >= width, let(F.transform(words, lambda x: F.xxhash64(x)), of_hashes)).otherwise(0)


def ngram_buckets(text: Column) -> Column:
    """Hash buckets of all single parts and neighbouring pairs of a text."""
    parts = F.transform(F.regexp_extract_all(F.lower(text), F.lit(_NGRAM_PARTS), F.lit(0)), lambda p: F.hash(p))
    pairs = lambda h: F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), lambda a, b: F.hash(a, b))
    return let(parts, lambda h: F.transform(F.concat(h, pairs(h)), lambda x: F.pmod(x, F.lit(BUCKETS))))


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[float]:
    """For each bucket, the logarithm of its share in trusted text over its share in all text.

    ``trusted`` holds the ids of trusted documents, of which at most ``TRUSTED_DOCUMENTS``
    count, the first by a hash of the id. All documents are raw text. Shares are smoothed
    by one count a bucket. Without trusted documents all weights are zero.
    """
    ids = trusted.select(F.col(id_column).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_DOCUMENTS)
    ids = F.broadcast(ids.withColumn("_trusted", F.lit(1)))  # so that no text is shuffled
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    grams = texts.join(ids, "_id", "left").select("_trusted", F.explode(ngram_buckets(F.col("_text"))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted"))
    raw, good = [1] * BUCKETS, [1] * BUCKETS
    for row in counts.collect():  # at most one row a bucket
        raw[row["bucket"]] += row["raw"]
        good[row["bucket"]] += row["trusted"]
    all_raw, all_good = sum(raw), sum(good)
    if all_good == BUCKETS:
        return [0.0] * BUCKETS
    return [log(g / all_good) - log(r / all_raw) for g, r in zip(good, raw)]


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``docs`` with text statistics, ``quality_score`` and the verdict ``kept``.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over
    30 percent of them repeated) and ``kept``. A null or empty text has no words
    and fails. Repeated rows are judged alike, ids only tell which documents are
    trusted, and columns of these names are replaced.
    """
    weights = bucket_weights(docs, trusted, id_column, text_column)
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(F.col(text_column), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality_score", "base_failed", "kept"]
    names = [c for c in docs.columns if c.lower() not in added]
    words, grams = F.col("words"), F.col("grams")
    total = F.aggregate(grams, F.lit(0.0), lambda a, b: a + F.get(table, b))
    return (
        docs.select(*by_position(names), text.alias("text"), words_of(text).alias("words"), ngram_buckets(text).alias("grams"))
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.aggregate(words, F.lit(0), lambda a, w: a + F.char_length(w)).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(_SYMBOLS)).cast("long"),
            "n_dup_lines": repeated_lines(F.col("text")).cast("long"),
            "n_repeat_words": repeated_words(words).cast("long"),
            "quality_score": F.when(F.size(grams) > 0, total / F.size(grams)).otherwise(0.0),
        })
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold))
        .select(*by_position(names, back=True), *added)
    )
