"""Nearest neighbours against a search of all vectors."""

import numpy as np
import pytest
from conftest import data_dir

from cinerank.llm import neighbours


def exact(points, query, count=10):
    scores = sorted((float(np.sqrt(((np.array(v) - np.array(points[query])) ** 2).sum())), k) for k, v in points.items() if k != query)
    return [k for _, k in scores[:count]], [s for s, _ in scores[:count]]


def search(frame, where, **options):
    entries = neighbours.vectors(frame).checkpoint()
    found = {}
    for r in neighbours.search(entries.where(where), entries, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.key, r.score))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall(spark, scale):
    frame = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet")
    points = {r.vec_id: r.embedding for r in frame.collect()}
    hits = total = 0
    for query, rows in search(frame, "key % 100 = 0").items():
        keys, _ = exact(points, query)
        assert [r[0] for r in rows] == list(range(1, 11))
        hits += len({r[1] for r in rows} & set(keys))
        total += 10
    assert total == 10 * len([k for k in points if k % 100 == 0])
    assert hits / total >= 0.9


def test_equal_vectors_and_rows_without_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 3)
    nan, far = float("nan"), float("inf")
    rows = [(n, [1.0, 2.0, 3.0, 4.0]) for n in range(40)] + [(n, [1.0, n / 7, 0.0, 1.0]) for n in range(40, 60)]
    odd = [(70, None), (71, [0.0] * 4), (72, [1.0, nan, 1.0, 1.0]), (73, [1.0, far, 1.0, 1.0]), (74, [1.0, None, 1.0, 1.0]), (80, [1.0] * 6), (75, []), (None, [1.0] * 4)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    points = {k: np.array(v, np.float32).astype(float) for k, v in rows}
    found = search(frame, "key % 10 = 0")
    assert sorted(found) == [0, 10, 20, 30, 40, 50]
    for query, got in found.items():
        keys, scores = exact(points, query)
        assert [r[1] for r in got] == keys
        assert np.allclose([r[2] for r in got], scores)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert {q: [r[1] for r in rows] for q, rows in search(frame, "key >= 0").items()} == {0: [1], 1: [0]}
    assert search(frame.where("vec_id = 0"), "key >= 0") == {}
    assert search(frame.where("vec_id = 7"), "key >= 0") == {}


def test_clusters_need_a_small_share():
    draw = np.random.default_rng(0)
    clusters = np.repeat(draw.normal(0, 10, (50, 8)), 40, axis=0) + draw.normal(0, 0.1, (2000, 8))
    even = draw.normal(0, 1, (2000, 8))
    near, far = (neighbours.share_to_visit(p, neighbours.fit(p), 10, 0.97) for p in (draw.permutation(clusters), even))
    assert near < 0.1 and near < far
