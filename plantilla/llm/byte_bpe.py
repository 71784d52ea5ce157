"""Byte-level BPE encoding and decoding on a sentencepiece model built from ranks.

The vocabulary lists byte strings by merge rank. Each becomes a sentencepiece
piece: its bytes are mapped to printable characters, one each, and its score is
the negative rank, so that sentencepiece joins the same pairs in the same order.
Normalisation is the identity. Pre-tokens are encoded one by one, and decoding
maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from plantilla.llm.batches import append_columns, lists
from plantilla.llm.pieces import PieceEncoder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes are shown as the characters U+0100 to U+01FF: no white space, nothing that composes.
_SHOWN = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(content: bytes) -> list[bytes]:
    """Tokens by id, from a rank file: lines of base64 token and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def shown(token: bytes) -> str:
    return token.decode("latin-1").translate(_SHOWN)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value % (1 << 64))


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model file: the pieces, then the trainer's and normaliser's settings."""
    normal, unknown, bpe, absent = 1, 2, 2, -1

    def piece(text: str, score: float, kind: int) -> bytes:
        score_field = _varint(2 << 3 | 5) + struct.pack("<f", score)
        return _block(1, _block(1, text.encode()) + score_field + _number(3, kind))

    pieces = [piece(shown(t), -float(i), normal) for i, t in enumerate(tokens)]
    trainer = _number(3, bpe) + _number(40, len(tokens)) + b"".join(_number(f, absent) for f in (41, 42, 43))
    as_is = _block(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))
    return b"".join(pieces) + piece("<unk>", 0.0, unknown) + _block(2, trainer) + _block(3, as_is)


@lru_cache(maxsize=2)
def encoder(content: bytes, split: str = SPLIT) -> PieceEncoder:
    """The encoder for a rank file's content; a worker builds it once."""
    tokens = read_ranks(content)
    model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
    pattern = regex.compile(split)
    whole = {}  # a pre-token in the vocabulary is that token
    for i, token in enumerate(tokens):
        with suppress(UnicodeDecodeError):
            whole[token.decode()] = [i]

    def parts_and_ids(text: str) -> tuple[list[str], list[list[int]]]:
        parts = pattern.findall(text)
        new = list({p for p in parts if p not in whole})
        ids = dict(zip(new, model.encode([shown(p.encode()) for p in new], num_threads=1)))
        return parts, [whole.get(p) or ids[p] for p in parts]

    def encode(pieces: list[str], words: bool) -> list[bytes]:
        if not words:
            return [np.array([i for ids in parts_and_ids(p)[1] for i in ids], np.uint32).tobytes() for p in pieces]
        if not pieces:
            return []
        parts, ids = parts_and_ids("".join(pieces))  # no pre-token spans two words
        last = np.searchsorted(np.cumsum(list(map(len, parts))), np.cumsum(list(map(len, pieces))))
        cuts = (4 * np.cumsum(list(map(len, ids)))[last]).tolist()
        data = np.fromiter(chain.from_iterable(ids), np.uint32).tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    return PieceEncoder(encode)


def encode_texts(docs: DataFrame, content: bytes, column: str = "text") -> DataFrame:
    """``docs`` with the token ids of each whole text as ``ids``; of a null text, none.

    ``content`` is that of a rank file, read by the caller, since executors may
    not have the file. An ``ids`` column of ``docs`` is replaced.
    """

    def make() -> Callable:
        encode = encoder(content)
        return lambda texts: (lists(encode(texts), pa.int32()),)

    return append_columns(docs, [column], "ids array<int>", make)


def decode_ids(docs: DataFrame, content: bytes, column: str = "ids") -> DataFrame:
    """``docs`` with the bytes that the ids in ``column`` stand for as ``decoded``."""
    schema = docs.drop("decoded").schema.add("decoded", "binary")

    def work(batches):
        tokens = read_ranks(content)
        for batch in batches:
            ids = batch.column(column)
            decoded = [b"".join(map(tokens.__getitem__, row.as_py() or ())) for row in ids]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in schema.names[:-1]), pa.array(decoded, pa.binary())], names=schema.names
            )

    return docs.mapInArrow(work, schema)
