"""Compressing vectors to codes, with codebooks learned by Lloyd's algorithm on cover trees.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Components are whole numbers, so sums
do not depend on their order and every run gives the same codes.

Each block of vectors gets one cover tree for each part, built once and written. A
node covers a ball of vectors, which stand side by side so that a difference of
cumulative sums adds them up. In each round of Lloyd's algorithm a whole node goes to
one entry where, by the triangle inequality, no vector of its ball can be nearer to
another. Only the vectors of balls that stay in doubt down to the leaves are compared
one by one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantilla.llm.storage import written

BLOCK_ROWS = 8192
LEAF_ROWS = 24
SCALE = 4096
# Components beyond this count as this: their squared distances still add up within 64 bits.
LARGEST = 1 << 27


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


@dataclass
class CoverTree:
    """Points in the order of the tree, and its nodes as arrays.

    A node covers ``points[start:stop]`` within ``radius`` of the first of them. Its
    children have the numbers ``child`` up to ``child + children``.
    """

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Halve the balls until they hold few points or one place only."""
        order, values = np.arange(len(points)), points.astype(np.float64)

        def reach(start: int, stop: int) -> float:
            own = values[order[start:stop]]
            return float(np.sqrt(((own - own[0]) ** 2).sum(axis=1).max()))

        nodes = [[0, len(points), reach(0, len(points)), 0, 0]]
        for node in nodes:  # grows as it is walked through
            start, stop, radius = node[:3]
            if radius == 0 or stop - start <= LEAF_ROWS:
                continue
            node[3] = len(nodes)
            while start < stop:  # the first point left is a centre, and takes all within half the radius
                own = order[start:stop]
                near = ((values[own] - values[own[0]]) ** 2).sum(axis=1) <= radius * radius / 4
                end = start + int(near.sum())
                order[start:stop] = np.concatenate([own[near], own[~near]])
                nodes.append([start, end, reach(start, end), 0, 0])
                start = end
            node[4] = len(nodes) - node[3]
        start, stop, radius, child, children = (np.array(c) for c in zip(*nodes))
        return cls(order.astype(np.int32), points[order].astype(np.int32), start, stop, radius, child, children)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of points, as starts and stops, and the nearest entry of each; ties go to the lower number."""
        points, nodes, settled, doubtful = self.points.astype(np.int64), np.zeros(1, np.int64), [], []
        while len(nodes):
            distances = np.sqrt(squared_distances(points[self.start[nodes]], entries).astype(np.float64))
            nearest = distances.argmin(axis=1)
            at = np.arange(len(nodes))
            least = distances[at, nearest]
            distances[at, nearest] = np.inf
            sure = (least + 2 * self.radius[nodes]) * (1 + 1e-9) < distances.min(axis=1)
            settled.append((self.start[nodes[sure]], self.stop[nodes[sure]], nearest[sure]))
            nodes = nodes[~sure]
            leaf = self.children[nodes] == 0
            doubtful.append(nodes[leaf])
            nodes = spread(self.child[nodes[~leaf]], self.children[nodes[~leaf]])
        leaves = np.concatenate(doubtful)
        single = spread(self.start[leaves], self.stop[leaves] - self.start[leaves])
        settled.append((single, single + 1, squared_distances(points[single], entries).argmin(axis=1)))
        return tuple(np.concatenate(x) for x in zip(*settled))

    def add_up(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the number of its points, and their sum by component."""
        sums = np.zeros((len(self.points) + 1, self.points.shape[1] + 1), np.int64)
        sums[1:, 0] = 1
        sums[1:, 1:] = self.points
        np.cumsum(sums, axis=0, out=sums)
        starts, stops, nearest = self.assign(entries)
        found = np.zeros((len(entries), sums.shape[1]), np.int64)
        np.add.at(found, nearest, sums[stops] - sums[starts])
        return found

    def encode(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance, in the order of the input."""
        starts, stops, nearest = self.assign(entries)
        places, codes = spread(starts, stops - starts), np.repeat(nearest, stops - starts)
        own = self.order[places]
        found = np.empty((2, len(self.order)), np.int64)
        found[0, own] = codes
        found[1, own] = ((self.points[places] - entries[codes]) ** 2).sum(axis=1)
        return found[0], found[1]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def plant(rows: DataFrame, vector_column: str, width: int, parts: int) -> DataFrame:
    """A row for each block of vectors: its other columns as an Arrow stream, and its trees."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                vectors = block.column(vector_column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                trees = [CoverTree.build(p) for p in np.array_split(whole_numbers(vectors), parts, axis=1)]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as stream:
                    stream.write_batch(block)
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    "trees": pa.array([[pickle.dumps(t) for t in trees]], pa.list_(pa.binary())),
                })

    return rows.mapInArrow(work, "rows binary, trees array<binary>")


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry becomes the mean of its points, rounded down; one without points stays."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]
        for batch in batches:
            for trees in batch.column("trees"):
                for sums, tree, entries in zip(found, trees, codebooks):
                    sums += pickle.loads(tree.as_py()).add_up(entries)
        rows = [(p, e, i, int(n)) for p, sums in enumerate(found) for (e, i), n in np.ndenumerate(sums) if n]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["part", "entry", "place", "n"])

    sums = blocks.select("trees").mapInArrow(work, "part long, entry long, place long, n long")
    found = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]
    for part, entry, place, n in sums.groupBy("part", "entry", "place").agg(F.sum("n")).collect():  # as many as components
        found[part][entry, place] = n
    return [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), old) for s, old in zip(found, codebooks)]


def encode_blocks(blocks: DataFrame, codebooks: list[np.ndarray], schema: StructType) -> DataFrame:
    kept = schema.names[:-2]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), batch.column("trees")):
                block = pa.ipc.open_stream(rows.as_py()).read_next_batch()
                found = [pickle.loads(t.as_py()).encode(entries) for t, entries in zip(trees, codebooks)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                errors = sum(e for _, e in found)
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in kept), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], names=schema.names
                )

    return blocks.mapInArrow(work, schema)


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows without their vectors but with ``code`` and ``error``, and the codebooks.

    A component x counts as floor(4096 x). ``code`` has two hex digits for each part,
    and ``error`` is the sum of the squared distances to the entries chosen. Codebooks
    start as the parts of the vectors with the smallest ids.

    Rows are left out whose vector is null, has null or non-finite components, or is not
    as long as that with the smallest id. Repeated rows count as often as they occur.
    With fewer vectors than ``entries`` (256 at most) codebooks are shorter; an empty
    table gives no rows and no codebooks. Columns of the added names are replaced.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.drop("code", "error").where(vector.isNotNull() & usable & (F.size(vector) > 0))
    first = [r[1] for r in rows.select(id_column, vector_column).orderBy(id_column, vector_column).limit(entries).collect()]
    kept = [f for f in rows.schema if f.name != vector_column]
    schema = StructType([*kept, *StructType.fromDDL("code string, error long")])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    width = len(first[0])
    start = whole_numbers(np.array([v for v in first if len(v) == width], np.float64))
    codebooks = np.array_split(start, parts, axis=1)
    blocks = written(plant(rows.where(F.size(vector) == width), vector_column, width, parts), "trees")
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks)
    return encode_blocks(blocks, codebooks, schema), codebooks
