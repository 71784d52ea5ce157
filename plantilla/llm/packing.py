"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, since attention within a document grows so). Pieces are
taken from the longest to the shortest, and each goes to the open sequence that
fits it best under all three.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.llm.batches import append_columns, by_position, lists
from plantilla.llm.byte_bpe import SPLIT, read_ranks
from plantilla.llm.storage import written

# Pieces packed together. Each group leaves about one sequence half full, whose pieces are packed again.
GROUP_PIECES = 5_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how the choice of a sequence weighs the three."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.05, 0.2)
    rule: str = "norm"  # or "dot"

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=np.int64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each piece.

    Of the open sequences that can take a piece under every capacity, rule
    ``norm`` selects the one whose weighted remainder would be smallest, and rule
    ``dot`` the one whose remainder is most like the piece's needs (the largest
    weighted dot product). Ties go to the sequence opened first. A piece that is
    over a capacity by itself is an error.
    """
    limits, weights = capacity.limits, np.array(capacity.weights)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((len(lengths), 3), np.int64)
    opened = first = 0  # sequences before ``first`` are full
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], np.int64)
        if (need > limits).any():
            raise ValueError(f"a piece of {lengths[i]} tokens is over the capacity {capacity}")
        rest = left[first:opened] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            if capacity.rule == "dot":
                score = -((left[first:opened][fits] / limits) * (need / limits)) @ weights
            else:
                score = (rest[fits] / limits) ** 2 @ weights
            k = first + fits[np.argmin(score)]
        else:
            k, left[opened] = opened, limits
            opened += 1
        bins[i], offsets[i] = k, capacity.tokens - left[k, 0]
        left[k] -= need
        while first < opened and not left[first].all():
            first += 1
    return bins, offsets


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """The function from a text to its token ids, by a rank file's content; a worker builds it once."""
    known = {token: i for i, token in enumerate(read_ranks(ranks))}
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
    return lambda text: coder.encode_to_numpy(text, disallowed_special=())


def cut_pieces(
    docs: DataFrame, ranks: bytes, tokens: int = 2048, end_id: int = 0, column: str = "text", keep_ids: bool = True
) -> DataFrame:
    """A row for each piece of each document, with ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document's ids are those of its whole text (null: empty) and ``end_id``.
    Only documents of over ``tokens`` ids are cut: into pieces of that length,
    where the first takes what is left over. ``ids_crc32`` is the checksum of a piece's
    ids as little-endian 32-bit numbers. Without ``keep_ids`` the ids themselves do not
    leave the task that made them. The text column goes, and columns of the added names
    are replaced.
    """

    def make():
        encode = encoder(ranks)

        def pieces(texts: list[str]):
            cut, counts = [], []
            for text in texts:
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                parts = np.split(ids, np.arange((len(ids) - 1) % tokens + 1, len(ids), tokens))
                counts.append(len(parts))
                cut += parts
            fields = {"length": pa.array(list(map(len, cut)), pa.int64()), "ids_crc32": pa.array(list(map(crc32, cut)), pa.int64())}
            if keep_ids:
                fields["ids"] = lists(cut, pa.int32())
            ends = pa.array(np.cumsum([0, *counts], dtype=np.int32))
            return (pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(fields.values()), list(fields))),)

        return pieces

    names = [c for c in docs.columns if c.lower() not in {"piece", "start", "length", "ids", "ids_crc32", column.lower()}]
    kept = docs.select(*by_position(names), F.col(column).alias("text"))
    kind = "length: bigint, ids_crc32: bigint" + (", ids: array<int>" if keep_ids else "")
    coded = append_columns(kept, ["text"], f"pieces array<struct<{kind}>>", make).drop("text")
    first = F.get("pieces", F.lit(0))["length"]
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * tokens).cast("long")
    rows = coded.select("*", first.alias("first"), F.posexplode("pieces").alias("piece", "cut"))
    return rows.select(*by_position(names, back=True), "piece", start.alias("start"), "cut.*")


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by their ``length``.

    Pieces are dealt at random to groups of about ``group_pieces``, and each group
    is packed by itself. The pieces of every group's last sequence, which is seldom
    full, are dealt again to fewer groups, until one is left. Sequences are gapless
    from offset 0. No other column matters, so null ids and repeated rows are packed
    like any other. Columns of the added names are replaced.
    """
    names = [c for c in pieces.columns if c.lower() not in {"sequence_id", "offset"}]
    rows = pieces.select(*by_position(names), F.col("length"), F.monotonically_increasing_id().alias("_row"))
    rows = written(rows, "pieces")
    schema = StructType([*rows.schema, *StructType.fromDDL("sequence_id long, offset long, _last boolean")])

    def fit(group: pa.Table) -> pa.Table:
        bins, offsets = best_fit(group.column("length").to_numpy(), capacity)
        number = group.column("_group")[0].as_py()
        packed = group.drop_columns(["_group"])
        packed = packed.append_column("sequence_id", pa.array((np.int64(number) << 32) + bins))
        packed = packed.append_column("offset", pa.array(offsets))
        return packed.append_column("_last", pa.array(bins == bins.max()))

    def deal(rows: DataFrame, groups: int, first: int) -> DataFrame:
        group = F.pmod(F.xxhash64("_row"), F.lit(groups)) + first
        return rows.withColumn("_group", group).groupBy("_group").applyInArrow(fit, schema)

    groups, first = max(1, ceil(rows.count() / group_pieces)), 0
    packed = deal(rows, groups, first)
    full = []
    while groups > 1:
        packed = written(packed, "packed")
        rest = packed.where("_last").drop("sequence_id", "offset", "_last")
        fewer = ceil(rest.count() / group_pieces)
        if fewer >= groups:  # sequences hold as many pieces as groups
            break
        full.append(packed.where("NOT _last"))
        first, groups = first + groups, fewer
        packed = deal(rest, groups, first)
    return reduce(DataFrame.unionAll, full, packed).select(*by_position(names, back=True), "sequence_id", "offset")
