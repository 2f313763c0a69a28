"""Compress vectors to a few bytes: each quarter of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by rounds of exact assignment and averaging over all vectors. What makes a round
cheap are metric trees over the parts, one for each block of vectors and quarter, built once:

* A tree is built from the middle out (the anchors hierarchy): anchors are set one after the other at the
  part farthest from its anchor, and take over the parts that are nearer to them, where the triangle
  inequality spares most comparisons. Anchors are then joined, two by two, into ever larger balls, and the
  parts of each anchor are divided further in the same way.
* Every ball keeps its centre, its radius, and the number and the sum of its parts.
* A round sends the codebook down the trees. A ball inherits the candidate entries of the ball around it and drops
  those that are farther from all of its parts than another one. Once a single entry is left it owns the whole ball, and
  the kept sum is used; only in the smallest balls are parts compared one by one.

All arithmetic that decides or counts is in whole numbers, so the result doesn't depend on how Spark
divides the table. The driver sees the codebooks and one sum for each entry.

Defined results: vectors that are null, empty or hold a null or non-finite component are left out, and so are those
whose length differs from the one with the smallest id; a length that four doesn't divide is filled up with
zeros; components so large that a squared distance would not fit 64 bits count as the largest that fits; with fewer than
256 vectors the codebooks are shorter; rows that repeat an id get a row each; an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.recommend import broadcast_if_small
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors in a block, whose trees one task holds at a time; parts in a ball that is not divided further.
BLOCK_ROWS, LEAF = 4096, 128


@dataclass
class Tree:
    """Balls over ``points``, which lie in the order of ``rows``, so that each ball has the parts from ``first`` to ``last``."""

    points: np.ndarray
    rows: np.ndarray
    balls: list["Ball"] = field(default_factory=list)


@dataclass
class Ball:
    first: int
    last: int
    centre: np.ndarray
    radius: float
    total: np.ndarray
    inside: tuple[int, ...]


def _set_anchors(points: np.ndarray) -> np.ndarray:
    """For each point the number of its anchor; about as many anchors as the root of the number of points."""
    anchors = [0]
    owner, away = np.zeros(len(points), np.int64), np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(anchors) ** 2 < len(points):
        new = int(away.argmax())
        if away[new] == 0:
            break
        # Points nearer to their anchor than half the way between the anchors can't be nearer to the new one.
        apart = np.sqrt(((points[anchors] - points[new]) ** 2).sum(1))
        near = np.flatnonzero(2 * away > apart[owner])
        distance = np.sqrt(((points[near] - points[new]) ** 2).sum(1))
        taken = distance < away[near]
        owner[near[taken]], away[near[taken]] = len(anchors), distance[taken]
        anchors.append(new)
    return owner


def build_tree(points: np.ndarray) -> Tree:
    """The metric tree of a block of parts; the ball around all of them comes last."""
    values = points.astype(float)
    balls: list[Ball] = []

    def enclose(rows: np.ndarray, inside: tuple[int, ...]) -> int:
        own = values[rows]
        centre = own.mean(0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
        balls.append(Ball(0, len(rows), centre, radius, points[rows].sum(0, dtype=np.int64), inside))
        return len(balls) - 1

    def divide(rows: np.ndarray) -> tuple[int, np.ndarray]:
        """The number of the ball around ``rows``, and the rows in the order of its leaves."""
        owner = _set_anchors(values[rows]) if len(rows) > LEAF else np.zeros(len(rows), np.int64)
        if not owner.any():
            return enclose(rows, ()), rows
        groups = [divide(rows[owner == a]) for a in range(owner.max() + 1) if (owner == a).any()]
        centres, radii = np.array([balls[b].centre for b, _ in groups]), np.array([balls[b].radius for b, _ in groups])
        size = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
        np.fill_diagonal(size, np.inf)
        for _ in range(len(groups) - 1):
            a, b = sorted(divmod(int(size.argmin()), len(groups)))
            joined = np.concatenate([groups[a][1], groups[b][1]])
            groups[a] = enclose(joined, (groups[a][0], groups[b][0])), joined
            ball = balls[groups[a][0]]
            centres[a], radii[a] = ball.centre, ball.radius
            size[b], size[:, b] = np.inf, np.inf
            alive = np.isfinite(size[a])
            size[a, alive] = size[alive, a] = (np.sqrt(((centres - ball.centre) ** 2).sum(1)) + radii + ball.radius)[alive]
        return groups[0]

    top, rows = divide(np.arange(len(points)))
    places = [(top, 0)]
    while places:
        number, first = places.pop()
        ball = balls[number]
        ball.first, ball.last = first, first + ball.last
        for b in ball.inside:
            places.append((b, first))
            first += balls[b].last
    return Tree(points[rows], rows, balls)


class Codebook:
    """The entries of one part position, and what the search needs of them."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.values = entries, entries.astype(float)
        self.apart = np.sqrt(np.maximum(((self.values[:, None] - self.values) ** 2).sum(2), 0))

    def assign(self, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each part (ties to the lower number), and the count and sum of each entry's parts."""
        codes = np.zeros(len(tree.points), np.int64)
        counts, sums = np.zeros(len(self.entries), np.int64), np.zeros(self.entries.shape, np.int64)
        loose = np.zeros(len(codes), bool)
        # Doubles hold whole numbers up to 2**53 exactly; larger distances are computed in integers.
        largest = max(np.abs(tree.points).max(initial=0), np.abs(self.entries).max(initial=0))
        kind = np.float64 if 4 * self.entries.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
        points, entries = tree.points.astype(kind), self.entries.astype(kind)
        lengths = (entries * entries).sum(1)
        todo = [(len(tree.balls) - 1, np.arange(len(entries)))] if tree.balls else []
        while todo:
            number, own = todo.pop()
            ball = tree.balls[number]
            distance = ((self.values[own] - ball.centre) ** 2).sum(1)
            best = int(distance.argmin())
            # An entry stays if the plane halfway between it and the best one cuts the ball; rounding errors let it stay too.
            slack = 1e-9 * (1 + distance.max() + ball.radius**2)
            own = own[distance - distance[best] <= 2 * ball.radius * self.apart[own, own[best]] + slack]
            if len(own) == 1:
                codes[ball.first : ball.last] = own[0]
                counts[own[0]] += ball.last - ball.first
                sums[own[0]] += ball.total
            elif ball.inside:
                todo += [(b, own) for b in ball.inside]
            else:
                part = points[ball.first : ball.last]
                codes[ball.first : ball.last] = own[(lengths[own] - 2 * (part @ entries[own].T)).argmin(1)]
                loose[ball.first : ball.last] = True
        np.add.at(counts, codes[loose], 1)
        np.add.at(sums, codes[loose], tree.points[loose])
        return codes, counts, sums

    def nearest(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each part, in the order of the block's rows."""
        codes, _, _ = self.assign(tree)
        codes[tree.rows], off = codes.copy(), np.empty(len(codes), np.int64)
        off[tree.rows] = ((tree.points.astype(np.int64) - self.entries[codes[tree.rows]]) ** 2).sum(1)
        return codes, off


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * x)`` for each component, in four parts: an array of part, vector, place."""
    length = -(-vectors.shape[1] // PARTS) * PARTS
    most = int((2**61 / max(length, 1)) ** 0.5 / 2)
    scaled = np.clip(np.floor(vectors.astype(float) * SCALE), -most, most).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, length - vectors.shape[1]))).reshape(len(vectors), PARTS, length // PARTS).transpose(1, 0, 2)


def _blocks(rows: DataFrame) -> DataFrame:
    """``ids, labels, trees``: one row for each block of vectors, with the trees of its four parts."""
    kind = rows.schema["label"].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("labels", T.ArrayType(kind)), T.StructField("trees", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(part: pa.Table) -> pa.RecordBatch:
            ids, labels, vectors = (part.column(i).combine_chunks() for i in range(3))
            trees = [build_tree(p) for p in whole_numbers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))]
            ends = pa.array([0, len(ids)], pa.int32())
            columns = [pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, labels), pa.array([pickle.dumps(trees)], pa.binary())]
            return pa.record_batch(columns, ["ids", "labels", "trees"])

        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            while n >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, BLOCK_ROWS))
                waiting, n = table.slice(BLOCK_ROWS).to_batches(), n - BLOCK_ROWS
        if n:
            yield block(pa.Table.from_batches(waiting))

    return rows.mapInArrow(run, schema)


def _next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry moved to the mean of its parts, rounded down; entries without parts stay."""
    size = codebooks[0].shape[1]
    names = ["part", "entry", "n", *(f"sum_{i}" for i in range(size))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        totals = np.zeros((PARTS, len(codebooks[0]), size + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0).to_pylist():
                for total, book, tree in zip(totals, books, pickle.loads(trees)):
                    _, counts, sums = book.assign(tree)
                    total[:, 0] += counts
                    total[:, 1:] += sums
        part, entry = np.nonzero(totals[:, :, 0])
        yield pa.record_batch([pa.array(x) for x in (part, entry, *totals[part, entry].T)], names)

    found = blocks.select("trees").mapInArrow(run, ", ".join(f"{n} long" for n in names))
    moved = [c.copy() for c in codebooks]
    for part, entry, n, *sums in found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names[2:])).collect():
        moved[part][entry] = np.array(sums) // n
    return moved


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, label, vector`` of the rows whose vector is complete and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    return rows.where((F.size("vector") > 0) & F.forall("vector", finite))


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, codes, error`` of every usable vector, and the codebooks.

    ``codes`` holds one entry number for each part; ``error`` is the squared distance between the vector and its entries.
    """
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors, vec_id, vector, label)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    size = len(first[0][0]) if first else 1
    start = np.array([r[0] for r in first if len(r[0]) == size]).reshape(-1, size)
    blocks = _blocks(rows.where(F.size("vector") == size)).checkpoint()
    codebooks = list(whole_numbers(start))
    for _ in range(ROUNDS if first else 0):
        codebooks = _next_codebooks(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        for batch in batches:
            for i, trees in enumerate(batch.column(2).to_pylist()):
                codes, errors = zip(*(book.nearest(tree) for book, tree in zip(books, pickle.loads(trees))))
                n = len(codes[0])
                listed = pa.ListArray.from_arrays(np.arange(0, PARTS * n + 1, PARTS, np.int32), pa.array(np.stack(codes, 1).ravel(), pa.int32()))
                columns = [batch.column(0).slice(i, 1).flatten(), batch.column(1).slice(i, 1).flatten(), listed, pa.array(np.sum(errors, 0))]
                yield pa.record_batch(columns, ["vec_id", "label", "codes", "error"])

    kind = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", rows.schema["label"].dataType)])
    return blocks.mapInArrow(run, kind.add("codes", T.ArrayType(T.IntegerType())).add("error", T.LongType())), codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per vector its code in hexadecimal, its error, the error of all vectors with its label, and the codebooks' digest."""
    found, codebooks = compress_vectors(read_table(spark, root, "embeddings"))
    coded = found.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")).checkpoint()
    joined = coded.join(broadcast_if_small(by_label, by_label.count()), F.col("label").eqNullSafe(F.col("own")))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
