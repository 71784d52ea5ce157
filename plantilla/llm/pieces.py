"""Encoding texts piece by piece, each distinct piece once.

No byte-level tokenizer of this package joins text across a single space that
stands between two words: a new token begins at the space. Texts are therefore
cut before such spaces, and a piece that was seen before takes its ids from
memory. Texts in which white space meets white space at a space are encoded
whole, since there the cut would depend on more than the piece.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

ASCII_SPACE = " \t\n\r\x0b\x0c"


class PieceEncoder:
    """Ids of whole texts, from a function that encodes a list of strings, each by itself.

    It gives the bytes of each string's 32-bit ids, and is told whether all the
    strings are words (see ``is_word``).
    """

    def __init__(self, encode: Callable[[list[str], bool], Sequence[bytes]], remembered: int = 400_000):
        self.encode = encode
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.unsafe: set[str] = set()

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > self.remembered:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
            self.unsafe &= pieces
        new = {p for p in pieces if p not in self.known}
        words = [p for p in new if is_word(p)]
        others = list(new.difference(words))
        self.known.update(zip(words, self.encode(words, True), strict=True))
        self.known.update(zip(others, self.encode(others, False), strict=True))
        self.unsafe.update(p for p in others if p == " " or p[1:2].isspace() or p[-1:].isspace())

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        bodies = [t.rstrip(ASCII_SPACE) for t in texts]
        tails = [t[len(b) :] for t, b in zip(texts, bodies)]
        cut = [b.replace(" ", "\0 ").split("\0") for b in bodies]
        self.learn(set(tails).union(*cut))
        found = []
        for text, pieces, tail in zip(texts, cut, tails):
            if "\0" in text or not self.unsafe.isdisjoint(pieces):
                ids = self.encode([text], False)[0]
            else:
                ids = b"".join(map(self.known.__getitem__, pieces)) + self.known[tail]
            found.append(np.frombuffer(ids, np.uint32))
        return found


def is_word(piece: str) -> bool:
    """A space and then text without white space at its ends: such pieces can follow each other."""
    return len(piece) > 1 and piece[0] == " " and not piece[1].isspace() and not piece[-1].isspace()
