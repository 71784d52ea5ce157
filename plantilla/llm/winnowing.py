"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and from every window of ``WINDOW``
consecutive hashes the smallest is chosen, the rightmost of equal ones. Any
passage of ``GRAM + WINDOW - 1`` characters that two texts share thus leaves at
least one common hash, and the positions tell where it lies in each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.llm.batches import append_columns, lists

GRAM = 16
WINDOW = 24
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """32-bit hashes of all runs of ``size`` code points, from hashes of runs half as long."""
    power = lambda width: np.uint64(pow(_BASE, width, 1 << 64))
    block, width, found, done = codes.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & width:
            n = len(codes) - done - width + 1
            found = block if found is None else found[:n] * power(width) + block[done : done + n]
            done += width
        if 2 * width > size:
            break
        block = block[:-width] * power(width) + block[width:]
        width *= 2
    found = (found ^ found >> np.uint64(32)) * _MIX
    return found >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes and their positions, in order.

    A text shorter than a gram is one gram, and one with fewer grams than a
    window is one window. An empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(codes):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = gram_hashes(codes, min(gram, len(codes)))
    window = min(window, len(hashes))
    # Below the hash stands the distance to the end: the least key is the rightmost least hash.
    least = hashes << np.uint64(32) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    chosen = least[np.append(True, least[1:] != least[:-1])]
    return (chosen >> np.uint64(32)).astype(np.uint32).view(np.int32), (_LOW - (chosen & _LOW)).astype(np.int32)


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each named text column.

    ``texts`` names the column of hashes for each text column; the positions go
    to a column of that name with ``_positions``. Null texts are empty and have
    no hashes, equal texts have equal fingerprints, and columns of these names
    are replaced.
    """

    def make():
        def fingerprints(*columns: list[str]):
            chosen = [[winnow(t) for t in texts] for texts in columns]
            return [lists([c[part] for c in found], pa.int32()) for found in chosen for part in (0, 1)]

        return fingerprints

    added = ", ".join(f"`{n}` array<int>, `{n}_positions` array<int>" for n in texts.values())
    return append_columns(docs, list(texts), added, make)


def likeness(a: Column, b: Column) -> Column:
    """Common hashes over all hashes of two fingerprints; 1 for two empty ones."""
    return F.when(F.size(F.array_union(a, b)) == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    )
