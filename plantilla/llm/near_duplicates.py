"""Near-duplicate groups by SimHash over an inverted index of fingerprint bytes.

A fingerprint has eight bytes. Two fingerprints that differ in at most two bits
share at least six bytes at the same positions, and of the six ways to take two
of the four byte pairs at least one is shared whole. The index therefore has a
posting list for the bytes at four positions together: a list for one position
would hold a 256th of all texts. Pairs from a list are tallied over all eight
positions, those below the six guaranteed matches are dropped, and the rest are
verified bit by bit.

Lists longer than ``LONG_LIST`` come from large groups of near copies. They are
not paired: each member names the fingerprints within one bit of itself, and
members that name the same one are linked. Two fingerprints share such a
neighbour exactly when they differ in at most two bits, so no link is lost, and
the work grows with the members, not with their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.llm.batches import append_columns
from plantilla.llm.storage import written

SHINGLE_WORDS = 3
MAX_BITS = 2
LONG_LIST = 32
_HASH_SEED = 42


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint: a bit is set if over half of the shingles' hashes have it."""
    words = text.encode().lower().split()  # on bytes: letters A-Z, and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(width, len(words)) - 1 :].tolist())
    hashed = [xxhash.xxh64_intdigest(joined[a:b], _HASH_SEED) for a, b in spans]
    bits = np.unpackbits(np.array(hashed, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashed)
    return int.from_bytes(np.packbits(most).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, column: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of each whole text as the 64-bit column ``fingerprint``."""
    return append_columns(
        docs, [column], "fingerprint long", lambda: lambda texts: ([simhash(t, width) for t in texts],)
    )


def byte_matches(a: Column, b: Column) -> Column:
    """At how many of the eight byte positions two fingerprints agree."""
    apart = a.bitwiseXOR(b)
    return sum(
        (F.shiftrightunsigned(apart, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)
    )


def links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within two bits of each other."""
    masks = [(0xFFFF << 16 * i) | (0xFFFF << 16 * j) for i, j in combinations(range(4), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = fingerprints.select(
        F.col("fingerprint").alias("f"),
        F.explode(F.array(*(
            F.struct(F.lit(i).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
            for i, m in enumerate(signed)
        ))).alias("key"),
    )
    lengths = postings.groupBy("key").count().where("count > 1")
    postings = postings.join(lengths, "key")
    short = postings.where(F.col("count") <= LONG_LIST)
    a, b = short.select("key", F.col("f").alias("a")), short.select("key", F.col("f").alias("b"))
    paired = (
        a.join(b, "key")
        .where((F.col("a") < F.col("b")) & (byte_matches(F.col("a"), F.col("b")) >= 8 - MAX_BITS))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .select("a", "b")
    )
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    named = (
        postings.where(F.col("count") > LONG_LIST)
        .select("f").distinct()
        .select("f", F.explode(flips).alias("flip"))
        .groupBy(F.col("f").bitwiseXOR(F.col("flip")).alias("near"))
        .agg(F.collect_set("f").alias("all"))  # at most 65: the neighbour and its own neighbours
        .where(F.size("all") > 1)
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
        .where("a < b")
    )
    return paired.union(named).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``(node, root)``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. Paths halve each
    time, and all steps are joins and minima over the edge table.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(least.select("u", "m")).distinct(), "links")


def group_ids(marked: DataFrame, identity: Column) -> DataFrame:
    """The smallest ``identity`` of each fingerprint's group, as ``(fingerprint, component_id)``."""
    ids = written(marked.groupBy("fingerprint").agg(F.min(identity).alias("_least")), "fingerprints")
    roots = components(links(ids))
    ids = ids.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = ids.groupBy("root").agg(F.min("_least").alias("component_id"))
    return ids.join(groups, "root").select("fingerprint", "component_id")


def group_near_duplicates(marked: DataFrame, identity: str = "doc_id") -> DataFrame:
    """``marked`` with ``component_id``: the smallest ``identity`` in each row's group.

    ``marked`` has a ``fingerprint`` column (see ``with_fingerprints``) and is
    read more than once. Rows whose fingerprints differ in at most two bits are
    linked, and a group holds all rows reachable over links. Equal fingerprints
    are always in one group, those of empty texts and repeated rows among them.
    Null identities count only where a group has no other.
    """
    return marked.drop("component_id").join(group_ids(marked, F.col(identity)), "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id, null first.

    Of repeated rows one stays. All columns come back as they were.
    """
    whole = docs.select(F.struct("*").alias("_doc"), F.col(text_column).alias("_text"))
    marked = with_fingerprints(whole, "_text").drop("_text").withColumn("_row", F.monotonically_increasing_id())
    marked = written(marked, "documents")
    kept = group_ids(marked, F.struct(f"_doc.{id_column}", "_row")).select("component_id._row")
    return marked.join(kept, "_row", "left_semi").select("_doc.*")
