"""Token counts that follow edits without encoding the text again.

A document is cut into pieces that are encoded apart: a piece begins at a single
space between two words. Their token counts are the leaves of a segment tree,
whose inner nodes hold the characters and tokens below them. An edit touches the
pieces it overlaps and those whose border it could move, which the characters
next to the border decide; only these are encoded again, and the sums above them
are updated. The leaves are kept with the document, so a later run starts there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plantilla.llm.batches import append_columns, lists, runs
from plantilla.llm.byte_bpe import SPLIT, read_ranks

Edit = tuple[int, int, str]  # from, to, replacement
_BORDER = re.compile(r"(?<=\S)(?= \S)")
_NO_BORDER = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")
_CONTEXT = 2
_NUMBER = re.compile(r"\d(?<!\w\d)(?:[ -]?\d){8,}\b")
_PRIVATE = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+|" + _NUMBER.pattern)


def split_pieces(text: str) -> list[str]:
    """The pieces of a text; where every space is a border, a plain split finds them."""
    if "\0" in text or _NO_BORDER.search(text):
        return _BORDER.split(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> Callable[[list[str]], np.ndarray]:
    """The function that counts the tokens of each piece of a text; a worker builds it once."""
    tokens = read_ranks(ranks)
    known = {t: i for i, t in enumerate(tokens)}
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
    sizes = np.array(list(map(len, tokens)))

    def count(pieces: list[str]) -> np.ndarray:
        text = "".join(pieces)
        ends = np.cumsum(list(map(len, pieces if text.isascii() else map(str.encode, pieces))))
        token_ends = np.cumsum(sizes[coder.encode_to_numpy(text, disallowed_special=())])
        return np.diff(np.searchsorted(token_ends, ends, "right"), prepend=0)

    return count


class TokenTree:
    """Characters and tokens of a text's pieces, summed up in a binary tree."""

    def __init__(self, pieces: list[str], tokens: np.ndarray):
        self.pieces = list(pieces)
        self.first = 1 << max(len(pieces) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.first, 2), np.int64)
        self.sums[self.first : self.first + len(pieces)] = np.stack([list(map(len, pieces)), tokens], axis=1)
        low = self.first
        while low > 1:
            self.sums[low // 2 : low] = self.sums[low : 2 * low : 2] + self.sums[low + 1 : 2 * low : 2]
            low //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The piece that holds a character, and where the piece starts."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if position - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.first, start

    def edit(self, edit: Edit, count: Callable[[list[str]], np.ndarray]) -> int:
        """Apply an edit to the current text; returns how many characters were encoded."""
        start, stop, new = edit
        size = int(self.sums[1, 0])
        if not size:
            a = b = offset = 0
        else:
            a, offset = self.find(min(max(start - _CONTEXT, 0), size - 1))
            b, _ = self.find(min(stop, size - 1))
        old = "".join(self.pieces[a : b + 1])
        text = old[: start - offset] + new + old[stop - offset :]
        self.pieces[a : b + 1] = [text] + [""] * (b - a)
        nodes = np.arange(self.first + a, self.first + b + 1)
        self.sums[nodes] = 0
        self.sums[self.first + a] = len(text), count(split_pieces(text)).sum()
        while nodes[0] > 1:
            nodes = np.unique(nodes // 2)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]
        return len(text)


def count_tokens(docs: DataFrame, ranks: bytes, column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the counts of the pieces, ``piece_tokens``.

    ``ranks`` is the content of a byte-level BPE rank file. A null text is empty.
    """

    def make():
        count = counter(ranks)

        def counts(texts: list[str]):
            found = [count(split_pieces(t)) for t in texts]
            return [int(f.sum()) for f in found], lists(found, pa.int32())

        return counts

    return append_columns(docs, [column], "n_tokens long, piece_tokens array<int>", make)


def mask_private(text: str) -> list[Edit]:
    """Edits that put placeholders for mail addresses and long numbers, last first."""
    pattern = _PRIVATE if "@" in text else _NUMBER
    found = [(*m.span(), "<mail>" if "@" in m[0] else "<number>") for m in pattern.finditer(text)]
    return found[::-1]


def drop_repeated_lines(text: str) -> list[Edit]:
    """Edits that take out lines that equal an earlier one, last first."""
    seen: set[str] = set()
    found, start = [], 0
    for line in text.splitlines(keepends=True):
        body = line.strip()
        if body and body in seen:
            found.append((start, start + len(line), ""))
        seen.add(body)
        start += len(line)
    return found[::-1]


def count_after_edits(
    counted: DataFrame, ranks: bytes, steps: Iterable[Callable[[str], list[Edit]]], column: str = "text"
) -> DataFrame:
    """``counted`` after editing every text: new text, counts, and what it took.

    ``counted`` comes from ``count_tokens``. Each of ``steps`` proposes edits for
    the text as the earlier ones left it, to be applied in the order given. Adds
    ``edited_text``, ``edited_tokens``, ``n_edits`` and ``encoded_chars``, the
    characters encoded again; a text without edits costs none. Columns of these
    names are replaced.
    """
    steps = list(steps)
    added = StructType.fromDDL("edited_text string, edited_tokens long, n_edits long, encoded_chars long")
    kept = counted.drop(*added.names)
    schema = StructType([*kept.schema, *added])

    def work(batches):
        count = counter(ranks)
        for batch in batches:
            for part, (texts,) in runs(batch, [column]):
                rows = []
                for text, tokens in zip(texts, part.column("piece_tokens")):
                    tree, n, chars = None, 0, 0
                    for step in steps:
                        for edit in step(text):
                            tree = tree or TokenTree(split_pieces(text), tokens.values.to_numpy())
                            chars += tree.edit(edit, count)
                            n += 1
                        text = "".join(tree.pieces) if tree else text
                    total = tree.tokens if tree else int(tokens.values.to_numpy().sum())
                    rows.append((text, total, n, chars))
                found = [pa.array(v, t) for v, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=schema.names)

    return kept.mapInArrow(work, schema)
