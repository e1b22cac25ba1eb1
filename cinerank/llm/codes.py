"""Vectors as short codes: for each part of a vector the nearest entry of a codebook.

The codebooks come from rounds of k-means over all vectors, in whole numbers, so
that no order of adding changes them. Tasks don't compare every vector with every
entry. They keep their vectors in metric trees, one for each part, whose balls
know the sum and the number of their points. An anchors hierarchy builds them
from the middle out: about as many anchors as the square root of the points each
own the points nearest to them; they are merged upwards, two of the tightest at a
time, and split downwards in the same way. In a round a ball inherits from the one
around it the entries that may be nearest to any of its points. Once a single
entry is left it owns the whole ball, whose sum counts at once.
"""

from __future__ import annotations

import dataclasses
import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import arrow

PARTS = 4
ENTRIES = 256
ROUNDS = 4

# A component x counts as floor(SCALE * x).
SCALE = 1_024

# Up to this size sums of squares are exact in double precision.
LARGEST = 1 << 22

# Vectors in one tree, and points in a ball that isn't split.
BLOCK = 4_096
LEAF = 48


class Ball(NamedTuple):
    """Points given by their places; ``inside`` are the two balls they are split into, if any."""

    places: np.ndarray
    total: np.ndarray
    centre: np.ndarray
    radius: float
    inside: tuple[Ball, ...]


def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = points - centre
    return np.einsum("ij,ij->i", away, away)


def _ball(points: np.ndarray, places: np.ndarray, inside: tuple[Ball, ...] = ()) -> Ball:
    own = points[places]
    total = own.sum(axis=0)
    centre = np.floor(total / len(places))
    return Ball(places, total, centre, float(np.sqrt(_squares(own, centre).max())), inside)


def anchors(points: np.ndarray, wanted: int) -> list[np.ndarray]:
    """The places of the points that each anchor owns, those nearest to it.

    Each new anchor is the point farthest from its own. It looks only at points that
    are farther from theirs than half the way between the two anchors: no other
    can be nearer to it.
    """
    pivots = points[:1]
    owner, away = np.zeros(len(points), int), _squares(points, points[0])
    while len(pivots) < wanted and away.max() > 0:
        new = points[away.argmax()]
        between = _squares(pivots, new)
        open_ = np.flatnonzero(4 * away > between[owner])
        nearer = _squares(points[open_], new)
        taken = nearer < away[open_]
        owner[open_[taken]], away[open_[taken]] = len(pivots), nearer[taken]
        pivots = np.vstack([pivots, new])
    return [np.flatnonzero(owner == n) for n in range(len(pivots))]


def grow(points: np.ndarray, places: np.ndarray) -> Ball:
    """The ball of the points at these places, with all balls inside."""
    if len(places) <= LEAF:
        return _ball(points, places)
    owned = anchors(points[places], int(np.ceil(np.sqrt(len(places)))))
    if len(owned) == 1:
        # All points are equal.
        return _ball(points, places)
    balls = [grow(points, places[own]) for own in owned if len(own)]
    # Twice the radius of the ball around each two; those already merged are out.
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    around = np.sqrt([_squares(centres, c) for c in centres]) + radii + radii[:, None]
    np.fill_diagonal(around, np.inf)
    for _ in range(len(balls) - 1):
        one, other = sorted(np.unravel_index(around.argmin(), around.shape))
        merged = balls[one] = _ball(points, np.concatenate([balls[one].places, balls[other].places]), (balls[one], balls[other]))
        centres[one], radii[one] = merged.centre, merged.radius
        around[other] = around[:, other] = np.inf
        left = np.isfinite(around[one])
        around[one, left] = around[left, one] = (np.sqrt(_squares(centres, merged.centre)) + radii + merged.radius)[left]
    return balls[0]


@dataclasses.dataclass
class Tree:
    """The balls of one part of a block of vectors, as arrays; ball 0 holds all, and balls follow those around them."""

    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray
    totals: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Tree:
        """The tree of all points."""
        root = grow(points, np.arange(len(points)))
        rows, left = [], [(root, 0, -1)]
        while left:
            ball, start, above = left.pop()
            rows.append((start, start + len(ball.places), above, ball.total, ball.radius))
            for inner in ball.inside:
                left.append((inner, start, len(rows) - 1))
                start += len(inner.places)
        starts, ends, above, totals, radii = map(np.array, zip(*rows))
        children = np.full((len(rows), 2), -1)
        for n, ball in enumerate(above[1:], 1):
            children[ball, int(children[ball, 0] >= 0)] = n
        return cls(root.places.astype(np.int32), starts, ends, children, totals, radii)

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first among equals, and the sum of each entry's points."""
        codes, sums = np.zeros(len(points), np.uint8), np.zeros_like(entries)
        norms = (entries * entries).sum(axis=1)
        left = [(0, np.arange(len(entries)))]
        while left:
            ball, near = left.pop()
            start, end = self.starts[ball], self.ends[ball]
            if len(near) > 1:
                own = entries[near]
                away = norms[near] - 2 * own @ np.floor(self.totals[ball] / (end - start))
                first = away.argmin()
                # Moving from the centre to the edge, an entry gains on the first at most so much.
                gain = 2 * self.radii[ball] * np.sqrt(_squares(own, own[first]))
                out = (away - away[first] > gain * (1 + 1e-9)) | (gain == 0)
                out[first] = False
                near = near[~out]
            places = self.order[start:end]
            if len(near) == 1:
                codes[places] = near[0]
                sums[near[0]] += self.totals[ball]
            elif self.children[ball, 0] < 0:
                nearest = near[(norms[near] - 2 * points[places] @ entries[near].T).argmin(axis=1)]
                codes[places] = nearest
                np.add.at(sums, nearest, points[places])
            else:
                left += [(inner, near) for inner in self.children[ball]]
        return codes, sums


def _parts(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, PARTS, axis=1)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors, each with a tree for each part."""
    for batch in arrow.pieces(batches, BLOCK):
        points = np.floor(SCALE * batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
        block = pickle.dumps((points.astype(np.int32), [Tree.of(part) for part in _parts(points)]))
        rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
        yield pa.RecordBatch.from_arrays([rows, pa.array([block], pa.binary())], ["rows", "block"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], list[Tree]]]:
    for batch in arrow.pieces(batches, 1):
        points, trees = pickle.loads(batch.column("block")[0].as_py())
        yield batch.column("rows").flatten(), _parts(points.astype(float)), trees


class Coded(NamedTuple):
    """``rows`` with ``row, code, error``, and the codebook of each part."""

    rows: DataFrame
    codebooks: list[np.ndarray]


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> Coded:
    """Four-byte codes for all vectors, from codebooks that all of them shape.

    ``row`` has the columns of ``table`` but the vector, ``code`` one byte for each
    part, and ``error`` is the sum of the squared distances to the entries. Rows
    whose vector is null, or has a null or non-finite component, are left out, and
    so are those whose length differs from that of the smallest ``key``. The codebooks
    start from the vectors with the smallest keys, nulls first, equal keys by their
    vectors; with few vectors they are short, without any they are empty. The length
    must be a multiple of :data:`PARTS`, and components lie within 4,096 of 0.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(f"`{c}`") for c in table.columns if c != vector]
    rows = table.where(F.coalesce(sound, F.lit(False))).select(F.struct(*others).alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    first = [r["vector"] for r in rows.orderBy(f"row.`{key}`", "vector").limit(ENTRIES).select("vector").collect()]
    width = len(first[0]) if first else 0
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    start = [v for v in first if len(v) == width]
    codebooks = _parts(np.floor(SCALE * np.array(start).reshape(len(start), width)))
    inside = F.forall("vector", lambda x: F.abs(x) * SCALE < LARGEST)
    checked = F.when(inside, F.col("vector")).otherwise(F.raise_error(F.lit(f"a component is too large for codes: {LARGEST // SCALE} or more")))
    kind = rows.schema["row"].dataType.simpleString()
    blocks = rows.where(F.size("vector") == width).select("row", checked.alias("vector")).mapInArrow(_plant, f"rows array<{kind}>, block binary").checkpoint()
    for _ in range(ROUNDS if width else 0):
        codebooks = _moved(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, parts, trees in _blocks(batches):
            codes = [tree.assign(part, entries)[0] for tree, part, entries in zip(trees, parts, codebooks)]
            error = sum(((part - entries[code]) ** 2).sum(axis=1) for part, entries, code in zip(parts, codebooks, codes))
            joined = pa.array([c.tobytes() for c in np.stack(codes, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([own, joined, pa.array(error.astype(np.int64))], ["row", "code", "error"])

    return Coded(blocks.mapInArrow(encode, f"row {kind}, code binary, error long"), codebooks)


def _moved(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry in the middle of the points nearest to it; unused entries stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row for each entry and task, however many blocks it has.
        sums = np.zeros((PARTS, *codebooks[0].shape), np.int64)
        counts = np.zeros(sums.shape[:2], np.int64)
        for _, parts, trees in _blocks(batches):
            for n, (tree, part, entries) in enumerate(zip(trees, parts, codebooks)):
                codes, own = tree.assign(part, entries)
                sums[n] += own.astype(np.int64)
                counts[n] += np.bincount(codes, minlength=len(entries))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "points", "sums"])

    width = codebooks[0].shape[1]
    found = blocks.mapInArrow(add, "part int, entry int, points long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("points").alias("points"), F.array(*(F.sum(F.get("sums", F.lit(n))) for n in range(width))).alias("sums"))
    moved = [entries.copy() for entries in codebooks]
    for r in found.collect():
        moved[r["part"]][r["entry"]] = [total // r["points"] for total in r["sums"]]
    return moved


def fingerprint(codebooks: list[np.ndarray]) -> str:
    """The sha256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for entries in codebooks for x in entries.ravel()).encode()).hexdigest()
