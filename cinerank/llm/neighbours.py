"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, so that K
centroids a half make K x K cells. A query visits the cells in ascending order
of its summed distance to the two centroids, found with a heap, until they
hold enough entries; those are ranked by their exact distance. How many are enough
is measured: as many as it takes to reach the true neighbours of sample queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The codebooks are fitted on this many vectors at most, those with the smallest hashes of their ids.
SAMPLE = 20_000
CENTROIDS = 64
ROUNDS = 12

# Queries on which the share of entries to visit is measured.
TRIALS = 200

# Entries or queries of one cell that a task compares at a time.
BLOCK = 4_096


def vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, vector`` of the rows that can be compared.

    Null, empty and zero vectors and those with a null or non-finite
    component take no part, and neither do null ids. Repeated ids stay.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = sound & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull()
    return rows.where(F.coalesce(usable, F.lit(False))).select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))


def _means(points: np.ndarray, count: int) -> np.ndarray:
    # Lloyd's rounds from centroids spread over the sample.
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(ROUNDS):
        nearest = _squares(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit(points: np.ndarray) -> list[np.ndarray]:
    """The codebooks of both halves of the vectors."""
    half = points.shape[1] // 2
    return [_means(points[:, :half], CENTROIDS), _means(points[:, half:], CENTROIDS)]


def share_to_visit(points: np.ndarray, codebooks: list[np.ndarray], nearest: int, recall: float) -> float:
    """The share of the points in the cells that lead to ``recall`` of all true neighbours of some of them."""
    first, second = _distances(points, codebooks)
    cells = first.argmin(axis=1) * len(codebooks[1]) + second.argmin(axis=1)
    held = np.bincount(cells, minlength=len(codebooks[0]) * len(codebooks[1]))
    needed = []
    for n in range(min(TRIALS, len(points))):
        away = _squares(points[n : n + 1], points)[0]
        away[n] = np.inf
        order = np.argsort((first[n][:, None] + second[n]).ravel(), kind="stable")
        visited = np.empty(len(order))
        visited[order] = np.cumsum(held[order])
        needed.append(visited[cells[np.argsort(away)[: min(nearest, len(points) - 1)]]])
    found = np.concatenate(needed) if needed else np.zeros(0)
    return float(np.quantile(found, recall)) / len(points) if len(found) else 1.0


def _distances(batch: np.ndarray, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    half = codebooks[0].shape[1]
    return [_squares(batch[:, :half], codebooks[0]), _squares(batch[:, half:], codebooks[1])]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def index(entries: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``entries`` with the ``cell`` of each ``vector``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = (d.argmin(axis=1) for d in _distances(_matrix(batch.column("vector")), codebooks))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first * CENTROIDS + second, pa.int32())], [*batch.schema.names, "cell"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema)
    return entries.mapInArrow(run, f"{columns}, cell int")


def nearest_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> list[int]:
    """Cells in ascending order of summed distance until they hold ``wanted`` entries."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells = [(first[one[0]] + second[two[0]], 0, 0)], []
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i]) * CENTROIDS + int(two[j])
        if held[cell]:
            cells.append(cell)
            wanted -= held[cell]
        if j + 1 < len(two):
            heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return cells


def search(queries: DataFrame, entries: DataFrame, nearest: int = 10, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, key, score``: the nearest entries of each query.

    Both tables come from :func:`vectors`. Those whose length differs from that
    of most entries take no part. Each query is ranked against the entries of
    the cells nearest to it that hold a share of all entries, which finds about
    ``recall`` of the true neighbours; :func:`share_to_visit` measures it on the
    sample that the codebooks are fitted on. Vectors that form clusters need a
    small share; those spread evenly over many dimensions a large one. A query never finds its own id; ``score`` is the Euclidean
    distance and equal scores go to the smaller id. Entries with equal vectors
    take one place in a cell, with as many of their smallest ids as a query
    can return, so a vector held by very many rows costs no more than another
    and loses nothing.
    """
    lengths = entries.groupBy(F.size("vector").alias("length")).count()
    length = (lengths.orderBy(F.desc("count"), "length").first() or [0])[0]
    entries, queries = (t.where(F.size("vector") == length) for t in (entries, queries))
    sample = entries.orderBy(F.xxhash64("key", "vector"), "key").limit(SAMPLE).select("vector").toPandas()["vector"]
    points = np.stack(sample.to_numpy()) if len(sample) else np.zeros((1, length))
    codebooks = fit(points)
    kept = Window.partitionBy("vector").orderBy("key")
    first = entries.distinct().withColumn("place", F.row_number().over(kept)).where(F.col("place") <= nearest + 1)
    merged = first.groupBy("vector").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    cells = index(merged, codebooks).checkpoint()
    # At most CENTROIDS x CENTROIDS rows.
    counts = cells.groupBy("cell").agg(F.count("*").alias("n")).toPandas()
    held = np.zeros(CENTROIDS * CENTROIDS, np.int64)
    held[counts["cell"]] = counts["n"]
    wanted = share_to_visit(points, codebooks, nearest, recall) * held.sum()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A query goes once to each first centroid, with the cells that it visits there.
        for batch in batches:
            rows = zip(*_distances(_matrix(batch.column("query")), codebooks)) if batch.num_rows else ()
            for n, distances in enumerate(rows):
                visited = np.sort(np.array(nearest_cells(*distances, held, wanted), np.int32))
                lists, starts = np.unique(visited // CENTROIDS, return_index=True)
                own = batch.slice(n, 1).take(pa.array([0] * len(lists)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(lists, pa.int32()), pa.array(np.split(visited, starts[1:]) if len(lists) else [], pa.list_(pa.int32()))],
                    ["query_id", "query", "list", "cells"])

    routed = queries.select(F.col("key").alias("query_id"), F.col("vector").alias("query")).distinct()
    routed = routed.mapInArrow(route, "query_id long, query array<double>, list int, cells array<int>").checkpoint()
    asked = {r["list"]: r["n"] for r in routed.groupBy("list").agg(F.count("*").alias("n")).collect()}
    # A crowded list is compared in blocks: each block of entries meets each block of queries once.
    sizes = held.reshape(CENTROIDS, CENTROIDS).sum(axis=1).tolist()
    blocks = queries.sparkSession.createDataFrame(
        [(i, -(-n // BLOCK), -(-asked[i] // BLOCK)) for i, n in enumerate(sizes) if i in asked], "list int, parts int, turns int")
    part = F.pmod(F.xxhash64("vector"), "parts").cast("int")
    turn = F.pmod(F.xxhash64("query_id"), "turns").cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sought = cells.withColumn("list", F.floor(F.col("cell") / CENTROIDS).cast("int")).join(blocks, "list").select(
        "list", part.alias("part"), each("turns").alias("turn"), "keys", "vector", "cell")
    asking = routed.join(blocks, "list").select("list", turn.alias("turn"), each("parts").alias("part"), "query_id", "query", "cells")

    def compare(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(other):
            points, keys, cell = np.stack(other["vector"].to_numpy()), other["keys"].to_numpy(), other["cell"].to_numpy()
            for query_id, query, visited in zip(own["query_id"], own["query"], own["cells"]):
                inside = np.flatnonzero(np.isin(cell, visited))
                if not len(inside):
                    continue
                scores = np.sqrt(((points[inside] - query) ** 2).sum(axis=1))
                # The query's own vector may take a place; entries as near as the last may win it by their id.
                last = min(nearest, len(scores) - 1)
                near = np.flatnonzero(scores <= np.partition(scores, last)[last])
                found = sorted((scores[i], k) for i in near for k in keys[inside[i]] if k != query_id)[:nearest]
                out += [(query_id, k, s) for s, k in found]
        return pd.DataFrame(out, columns=["query_id", "key", "score"])

    on = ["list", "part", "turn"]
    found = asking.groupBy(*on).cogroup(sought.groupBy(*on)).applyInPandas(compare, "query_id long, key long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "key")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "key", "score")
