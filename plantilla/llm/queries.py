"""Jobs ``(spark, location)`` that run the text operators over whole tables.

``location`` is the folder that holds the tables, as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm import (
    byte_bpe,
    language_model,
    near_duplicates,
    packing,
    quality,
    sharding,
    source_divergence,
    source_mixing,
    token_counts,
    toxicity,
    url_filters,
    vector_codes,
)
from plantilla.llm.storage import written

UNWANTED_PHRASES = [
    *("cheap-pills", "spam-farm", "free-download"),
    *("bet", "bets", "betting", "bookmaker", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "sportsbook"),
    *("ads", "adserver", "adservice", "advert", "advertising", "adverts", "clickbait", "popunder"),
    *("adult", "adults-only", "escorts", "hentai", "porn", "porno", "sexcam", "webcam-girls", "xxx"),
    *("cialis", "levitra", "no-prescription", "online-pharmacy", "pills", "viagra"),
]

URL_RULES = [
    url_filters.site_rule("net/", "block"),
    url_filters.site_rule("example.net/en/", "allow"),
    url_filters.site_rule("example.com/de/", "block"),
    url_filters.site_rule("org/fr/", "allow"),
    *(url_filters.phrase_rule(p, "block") for p in UNWANTED_PHRASES),
]


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether to crawl each page: host, path, the site rule that decided, verdict."""
    judged = url_filters.filter_urls(read(spark, location, "pages").select("page_id", "url"), URL_RULES)
    return judged.select(
        "page_id", "host", "path", F.when(F.col("site_rule"), F.col("rule")).alias("rule"), "verdict",
        F.col("rule").alias("matched"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Sequences of 2,048 tokens: a row for each piece of a document with its place and a digest of its ids."""
    return packing.pack(packing.cut_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read(spark, location, "documents").select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read(spark, location, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_texts(docs, ranks).drop("text")
    return byte_bpe.decode_ids(coded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The SimHash of every document and the smallest document id in its group of near copies."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    marked = near_duplicates.written(near_duplicates.with_fingerprints(docs).drop("text"), "fingerprints")
    return near_duplicates.group_near_duplicates(marked).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def trusted_documents(spark: SparkSession, location: str) -> DataFrame:
    return read(spark, location, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics of every document, its likeness to trusted text, and whether to keep it."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, trusted_documents(spark, location)).drop("text")


def curve_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 16 shards that are alike in language, source and size."""
    docs = read(spark, location, "documents").select("doc_id", "text", "lang", "source")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    placed = sharding.shard(docs.withColumn("size", size), ["lang", "source", "size"], 16)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source",
    )


def token_counts_after_cleaning(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of all documents before and after masking private data and dropping repeated lines."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read(spark, location, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, ranks)
    steps = [token_counts.mask_private, token_counts.drop_repeated_lines]
    edited = token_counts.count_after_edits(counted, ranks, steps)
    return edited.select("doc_id", "n_tokens", "edited_tokens", "n_edits", "encoded_chars", F.length("edited_text").alias("edited_chars"))


# Documents whose id has this remainder of its checksum by 3 are held out of learning toxicity.
HELD_OUT_TOXICITY = 1


def checksum(column: str = "doc_id"):
    return F.crc32(F.col(column).cast("string"))


def learned_toxicity(spark: SparkSession, location: str, docs: DataFrame):
    """Models of toxic spelling, from the labelled documents that are not held out."""
    labels = read(spark, location, "labels").where(checksum() % 3 != HELD_OUT_TOXICITY)
    return toxicity.train(docs, labels.select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """How toxic each document is, with whether its label was held out of learning."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, learned_toxicity(spark, location, docs))
    held_out = F.coalesce(checksum() % 3 == HELD_OUT_TOXICITY, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """The probability of each document under a language model of the corpus.

    Documents whose id has checksum 2 by 7 are held out; those with 3 set the
    mixture's weights.
    """
    docs = read(spark, location, "documents").select("doc_id", "text")
    part = F.coalesce(checksum() % 7, F.lit(0))
    scored = language_model.score_texts(docs, part != 2, part == 3)
    return scored.withColumn("held_out", part == 2)


def source_differences(spark: SparkSession, location: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which terms."""
    return source_divergence.source_divergence(read(spark, location, "documents"))


def compressed_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Codes of all vectors with their errors, the errors summed by label, and a digest of the codebooks."""
    vectors = read(spark, location, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors)
    coded = written(coded, "codes")
    digest = hashlib.sha256(",".join(str(n) for book in codebooks for n in book.ravel()).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"
    )


# Weights at the beginning, middle and end of training. They average 1, 2 and 3: the first
# kind of source fades out, the second is steady, and the third grows.
SCHEDULES = [[1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [1.5, 3.0, 4.5]]


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """All documents in the order of training, with the words that the mix takes of each."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    docs = read(spark, location, "documents").select("doc_id", "source", words.alias("size"))
    kinds = F.array(*(F.array(*map(F.lit, s)) for s in SCHEDULES))
    turn = ((F.col("source_rank") - 1) % len(SCHEDULES)).cast("int")
    mixed = source_mixing.mix_sources(docs, F.get(kinds, turn))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
