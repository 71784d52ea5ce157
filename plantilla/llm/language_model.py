"""Scoring texts by deleted interpolation.

The model mixes three estimates of a word: its share after the word before it,
its share among all words, and an equal share for every word. How much each
counts depends on how often the word before was seen, in buckets that double.
The weights are learned by expectation-maximisation on documents set aside:
their own n-grams are deleted from the counts that predict them.

The counts of a large corpus fit no single machine. Documents are read in
blocks of neighbouring rows. Each block sends its distinct n-grams, as hashes,
to the part of the key space they belong to. There the blocks' counts are added
up, and each block is sent the totals of those n-grams that other blocks have
too. Documents and totals of a block then meet in one task, which scores them.
The documents set aside are met before by totals of their own n-grams only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.llm.batches import runs
from plantilla.llm.storage import written

# A block has at most so many rows and about so much text, or one longer text; a part of the
# key space, the n-grams of about so much text.
BLOCK_ROWS = 2048
BLOCK_BYTES = 1 << 26
PART_BYTES = 1 << 25
RUN_BYTES = 500_000
BUCKETS = 40
STEPS_PER_DOUBLING = 4
ROUNDS = 60

# The key space has at most 2 ** 16 parts for words and as many for pairs. Within a part, a key keeps
# so many bytes: a word taken for another would be seen in the counts, a pair hardly.
_PART_BITS = 16
_WORD_BYTES, _PAIR_BYTES = 6, 5
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_END = np.uint64(0x5851F42D4C957F2D)
_ABSENT = -1000  # the step of a share of zero


def mixed(keys: np.ndarray) -> np.ndarray:
    for shift in (30, 27):
        keys = (keys ^ keys >> np.uint64(shift)) * _MIX
    return keys ^ keys >> np.uint64(31)


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text's followed by an end mark, and the number of each text's.

    Letters A-Z are lower-cased, and words are parted by ASCII white space. A
    word's hash is a difference of running sums over the bytes, shifted to 0.
    """
    lines = [t.encode().lower() for t in texts]
    codes = np.frombuffer(b"\n" + b"\n".join(lines) + b"\n", np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    powers = np.full(len(codes), _BASE, np.uint64)
    powers[0] = 1
    back = np.full(len(codes), pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * np.cumprod(powers)))
    words = mixed((sums[stops] - sums[starts]) * np.cumprod(back)[starts])
    text_ends = np.cumsum([len(line) + 1 for line in lines])
    before = np.searchsorted(starts, text_ends)
    return np.insert(words, before, _END), np.diff(before, prepend=0) + 1


def ngram_keys(words: np.ndarray, sizes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, and of all pairs with the word before; a text's first follows an end mark.

    Above the bytes that are kept, a key has the number of its part, which the
    highest ``bits`` of the hash name.
    """
    last = np.roll(words, 1)
    last[np.cumsum(sizes) - sizes] = _END
    pairs = mixed(last * np.uint64(_BASE) + words)
    return shorten(words, bits, _WORD_BYTES), shorten(pairs, bits, _PAIR_BYTES)


def shorten(hashes: np.ndarray, bits: int, width: int) -> np.ndarray:
    low = hashes & np.uint64((1 << 8 * width) - 1)
    return (hashes >> np.uint64(64 - bits) << np.uint64(48)) | low


def to_bytes(keys: np.ndarray, width: int) -> bytes:
    """Sorted keys of one part without its number: the highest bytes of all keys, then the next."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T.tobytes()


def from_bytes(data: bytes, part: int, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, 8 - width :] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return full.view(">u8").ravel().astype(np.uint64) | np.uint64(part << 48)


def counts_to_bytes(counts: np.ndarray) -> bytes:
    """As many bytes for each count as the largest needs, and that number first."""
    width = max(1, -(-int(counts.max(initial=0)).bit_length() // 8))
    return bytes([width]) + to_bytes(counts, width)


def counts_from_bytes(data: bytes) -> np.ndarray:
    return from_bytes(data[1:], 0, data[0]).astype(np.int64)


def sparse_to_bytes(counts: np.ndarray) -> bytes:
    """Counts that are mostly zero: a bit for each, set where it is not, then those that are not."""
    return np.packbits(counts > 0).tobytes() + counts_to_bytes(counts[counts > 0])


def sparse_from_bytes(data: bytes, size: int) -> np.ndarray:
    bits = -(-size // 8)
    counts = np.unpackbits(np.frombuffer(data[:bits], np.uint8), count=size).astype(np.int64)
    counts[counts > 0] = counts_from_bytes(data[bits:])
    return counts


def read_words(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    batches = table.to_batches() if isinstance(table, pa.Table) else [table]
    found = [hashed_words(texts) for batch in batches for _, (texts,) in runs(batch, ["_text"], RUN_BYTES)]
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class Tally:
    """A block's distinct keys of one kind, the place of each occurrence, learned and set-aside counts."""

    keys: np.ndarray
    places: np.ndarray
    learned: np.ndarray
    tuned: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray, learn: np.ndarray, tune: np.ndarray) -> Tally:
        keys, places = np.unique(occurrences, return_inverse=True)
        return cls(keys, places, *(np.bincount(places[chosen], minlength=len(keys)) for chosen in (learn, tune)))


def tallies(table: pa.Table | pa.RecordBatch, bits: int) -> tuple[np.ndarray, Iterator[Tally]]:
    """The number of words of each text, and the tallies of words and of pairs."""
    words, sizes = read_words(table)
    chosen = [np.repeat(np.array(table.column(c).to_pylist(), bool), sizes) for c in ("_learn", "_tune")]
    return sizes, (Tally.of(keys, *chosen) for keys in ngram_keys(words, sizes, bits))


def send_counts(docs: DataFrame, bits: int) -> DataFrame:
    """Each block's distinct n-grams and their counts, a row for each part of the key space."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(np.argsort(batch.column("_block").to_numpy(), kind="stable"))
            blocks = batch.column("_block").to_numpy()
            edges = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            for start, stop in zip(edges, edges[1:]):
                if start == stop:
                    continue
                piece = batch.slice(start, stop - start)
                rows = []
                for kind, (width, t) in enumerate(zip((_WORD_BYTES, _PAIR_BYTES), tallies(piece, bits)[1])):
                    cuts = np.searchsorted(t.keys >> np.uint64(48), np.arange((1 << bits) + 1))
                    rows += [
                        ((kind << _PART_BITS) + p, int(blocks[start]), to_bytes(t.keys[a:b], width),
                         counts_to_bytes(t.learned[a:b]), sparse_to_bytes(t.tuned[a:b]))
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
                    ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    schema = "part long, block long, keys binary, learned binary, tuned binary"
    names = StructType.fromDDL(schema).names
    return docs.mapInArrow(work, schema)


def add_up(sent: DataFrame) -> DataFrame:
    """Totals for each block of the n-grams that others have too, and a row of sums for each part.

    Rows that are ``tuning`` have the n-grams of the block's documents set aside,
    with totals over all others. The sums, in rows without a block: words learned
    from and distinct ones, with and without those set aside.
    """
    schema = StructType.fromDDL("part long, block long, tuning boolean, keys binary, counts binary, sums array<long>")

    def merge(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        pairs, width = part >> _PART_BITS, _PAIR_BYTES if part >> _PART_BITS else _WORD_BYTES
        each = [from_bytes(k.as_py(), 0, width) for k in table.column("keys")]
        keys, places, blocks = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        total = lambda counts: np.bincount(places, counts, len(keys)).astype(np.int64)
        learned = total(np.concatenate([counts_from_bytes(x.as_py()) for x in table.column("learned")]))
        tuned = np.concatenate([sparse_from_bytes(x.as_py(), len(k)) for x, k in zip(table.column("tuned"), each)])
        rest = learned - total(tuned)
        tuned = tuned > 0
        sums = [0] * 4 if pairs else [learned.sum(), (learned > 0).sum(), rest.sum(), (rest > 0).sum()]
        rows = [(part, None, None, None, None, [int(s) for s in sums])]
        ends = np.cumsum([0, *map(len, each)])
        for block, a, b in zip(table.column("block"), ends, ends[1:]):
            own = places[a:b]
            aside = own[tuned[a:b]]
            for tuning, sent, counts in ((False, own[blocks[own] > 1], learned), (True, aside[rest[aside] > 0], rest)):
                if len(sent):
                    rows.append((part, block.as_py(), tuning, to_bytes(keys[sent], width), counts_to_bytes(counts[sent]), None))
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

    return sent.groupBy("part").applyInArrow(merge, schema)


@dataclass(frozen=True)
class Shares:
    """For each word of a block: counts, and its shares as single word and after the word before."""

    sizes: np.ndarray
    counts: np.ndarray
    single: np.ndarray
    after: np.ndarray
    bucket: np.ndarray


def block_shares(texts: pa.Table, totals: pa.Table, bits: int, n_words: int) -> Shares:
    """Shares by the totals received; n-grams without one have the counts of the texts learned from."""
    sizes, own = tallies(texts, bits)
    received = list(zip(*(totals.column(c).to_pylist() for c in ("part", "keys", "counts"))))
    found = []
    for kind, (width, t) in enumerate(zip((_WORD_BYTES, _PAIR_BYTES), own)):
        for part, data, counts in received:
            if part >> _PART_BITS == kind:
                at = np.searchsorted(t.keys, from_bytes(data, part & (1 << _PART_BITS) - 1, width))
                t.learned[at] = counts_from_bytes(counts)
        found.append(t.learned[t.places])
    single, pairs = found
    ends = np.cumsum(sizes) - 1
    before = np.roll(single, 1)
    before[ends + 1 - sizes] = single[ends]  # end marks are as many as beginnings
    after = np.divide(pairs, before, out=np.zeros(len(pairs)), where=before > 0)
    bucket = np.minimum(np.frexp(before.astype(float))[1], BUCKETS - 1)
    return Shares(sizes, single, single / max(n_words, 1), after, bucket)


@dataclass(frozen=True)
class Weights:
    """``pair`` by bucket: how much the word before counts; ``single``: of the rest, the share among all words."""

    pair: np.ndarray
    single: float

    def mix(self, bucket, after, single, equal):
        pair = self.pair[bucket]
        return pair * after + (1 - pair) * (self.single * single + (1 - self.single) * equal)


def learn_weights(bucket: np.ndarray, after: np.ndarray, single: np.ndarray, n: np.ndarray) -> Weights:
    """Expectation-maximisation over counted cases, with shares as multiples of the equal share.

    Each bucket starts with one case that is half for either side, so that one
    without cases has a weight.
    """
    weights = Weights(np.full(BUCKETS, 0.5), 0.5)
    cases = np.bincount(bucket, n, BUCKETS)
    for _ in range(ROUNDS):
        whole = weights.mix(bucket, after, single, 1.0)
        by_pair = n * weights.pair[bucket] * after / whole
        by_single = n * (1 - weights.pair[bucket]) * weights.single * single / whole
        pair = (np.bincount(bucket, by_pair, BUCKETS) + 0.5) / (cases + 1)
        pair[0] = 0.0  # the word before was never seen
        weights = Weights(pair, float((by_single.sum() + 0.5) / ((n - by_pair).sum() + 1)))
    return weights


def tune(docs: DataFrame, totals: DataFrame, bits: int, n_words: int, n_distinct: int) -> Weights:
    """Weights from all documents set aside, whose cases are counted by rounded logarithms of their shares."""

    def count(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows = np.empty((0, 4), np.int64)
        if texts.num_rows:
            s = block_shares(texts, found, bits, n_words)
            steps = [
                np.where(x > 0, np.rint(STEPS_PER_DOUBLING * np.log2(np.maximum(x, 1e-300) * (n_distinct + 1))), _ABSENT)
                for x in (s.after, s.single)
            ]
            cases, n = np.unique(np.stack([s.bucket, *steps], axis=1).astype(np.int64), axis=0, return_counts=True)
            rows = np.column_stack([cases, n])
        return pa.table([pa.array(c) for c in rows.T], names=["bucket", "after", "single", "n"])

    aside = docs.where("_tune").withColumn("_learn", F.lit(False))  # their own n-grams do not predict them
    met = aside.groupBy("_block").cogroup(totals.where("tuning").groupBy("block"))
    cases = met.applyInArrow(count, "bucket long, after long, single long, n long")
    rows = sorted(cases.groupBy("bucket", "after", "single").agg(F.sum("n")).collect())  # as many as there are steps
    if not rows:
        return Weights(np.zeros(BUCKETS), 0.5)
    bucket, after, single, n = np.array(rows, np.int64).T
    share = lambda steps: np.where(steps == _ABSENT, 0.0, np.exp2(steps / STEPS_PER_DOUBLING))
    return learn_weights(bucket, share(after), share(single), n)


def in_blocks(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` with the block of each row; rows that come from no file are written first.

    Blocks are neighbouring rows of one size class. Each class has texts twice as long
    as the one before, and half as many of them in a block.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = written(docs, "texts")
    size = F.greatest(F.octet_length(text_column), F.lit(1)) * BLOCK_ROWS / BLOCK_BYTES
    rows = F.greatest(F.lit(1), F.floor(BLOCK_ROWS / F.pow(2.0, F.greatest(F.ceil(F.log2(size)), F.lit(0)))))
    number = F.floor(F.col("_metadata.row_index") / rows)
    return docs.withColumn("_block", F.xxhash64("_metadata.file_path", rows, number))


def score_texts(docs: DataFrame, learn: Column, set_aside: Column, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, scored by a model of the texts where ``learn`` holds.

    Those of them where ``set_aside`` holds too give the weights of the mixture.
    Adds ``n_tokens`` (words and one end mark), ``n_known`` (those learned),
    ``train_tokens`` (all that were learned from), ``base_score`` (the log10
    probability by single words with one added to each count) and ``score`` (that
    of the mixture). A null text is empty and has only its end mark. Repeated rows
    count as often as they occur, and columns of these names are replaced.
    """
    added = StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    kept = [c for c in docs.columns if c.lower() not in {text_column.lower(), *added.names}]
    blocks = in_blocks(docs, text_column).select(
        *kept, F.col(text_column).alias("_text"), "_block",
        F.coalesce(learn, F.lit(False)).alias("_learn"),
        F.coalesce(learn & set_aside, F.lit(False)).alias("_tune"),
    )
    texts = blocks.select("_text", "_block", "_learn", "_tune")
    n_bytes = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    bits = min(max(1, (n_bytes // PART_BYTES).bit_length()), _PART_BITS)
    totals = written(add_up(send_counts(texts, bits)), "ngram-totals")
    sums = totals.where("block IS NULL").select(*(F.sum(F.col("sums")[i]) for i in range(4))).first()
    n_words, n_distinct, rest_words, rest_distinct = (s or 0 for s in sums)
    totals = totals.where("block IS NOT NULL").drop("sums")
    weights = tune(texts, totals, bits, rest_words, rest_distinct)
    schema = StructType([*blocks.select(*kept).schema, *added])

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table([pa.array([], f.type) for f in rows.select(kept).schema] + [pa.array([], t) for t in kinds], names=schema.names)
        s = block_shares(rows, found, bits, n_words)
        starts = np.cumsum(s.sizes) - s.sizes
        mixture = np.log10(weights.mix(s.bucket, s.after, s.single, 1 / (n_distinct + 1)))
        base = np.log10((s.counts + 1) / (n_words + n_distinct + 1))
        known = np.add.reduceat((s.counts > 0).astype(np.int64), starts)
        columns = [s.sizes, known, np.full(len(starts), n_words), np.add.reduceat(base, starts), np.add.reduceat(mixture, starts)]
        return pa.table([*rows.select(kept).columns, *(pa.array(c, t) for c, t in zip(columns, kinds))], names=schema.names)

    kinds = [pa.int64()] * 3 + [pa.float64()] * 2
    return blocks.groupBy("_block").cogroup(totals.where("NOT tuning").groupBy("block")).applyInArrow(score, schema)
