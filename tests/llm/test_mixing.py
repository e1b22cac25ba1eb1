"""Mixing sources: sizes, targets, what is taken and in which order."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from cinerank.llm import mixing, queries

SCHEMA = "doc_id long, source string, text string, key int"


def made(seed=8):
    """Texts invented for the test: one source holds half of them."""
    rng = random.Random(seed)
    rows = []
    for n in range(400):
        source = rng.choice(["big"] * 5 + ["a", "b", None, "é", "B"])
        rows.append((n, source, rng.choice(["", " \t"]) + " \n".join(f"w{i}" for i in range(rng.randint(0, 60))), 0))
    return rows + [(1000, "none", None, 0), (1001, "none", " \n", 0)]


def targets(rows):
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    rest, full, share = 1.5 * sum(sizes.values()), set(), {}
    while True:
        total = sum(weights[s] for s in sizes if s not in full)
        share = {s: 2 * sizes[s] if s in full else (rest - 2 * sum(sizes[x] for x in full)) * weights[s] / total for s in sizes}
        above = {s for s in sizes if s not in full and share[s] > 2 * sizes[s]}
        if not above:
            return sizes, share
        full |= above


def planned(spark, rows):
    sizes = mixing.measure(spark.createDataFrame(rows, SCHEMA).repartition(3)).checkpoint()
    return mixing.plan(sizes, queries.source_schedules(sizes.select("source").distinct()))


def test_targets_and_takings(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_RANGE", 20)
    rows = made()
    sizes, share = targets(rows)
    source = {r[0]: r[1] for r in rows}
    plan = planned(spark, rows).collect()
    assert sorted(r.key for r in plan) == sorted(source)
    taken = dict.fromkeys(sizes, 0)
    for r in plan:
        assert r.size == len((next(x[2] for x in rows if x[0] == r.key) or "").split())
        assert r.source_size == sizes[source[r.key]] and abs(r.target - share[source[r.key]]) < 1e-6
        assert r.taken == sum(p.words for p in r.positions) <= 2 * r.size
        assert all(0 <= p.position <= 1 for p in r.positions)
        taken[source[r.key]] += r.taken
    assert all(abs(taken[s] - share[s]) <= 0.5 for s in sizes)
    first = [r.positions[0].position for r in plan if r.positions]
    assert first == sorted(first)
    assert planned(spark, rows).collect() == plan


def test_positions_follow_the_schedule(spark):
    rows = [(n, "x" if n % 2 else "y", "one two", 0) for n in range(2000)]
    sizes = mixing.measure(spark.createDataFrame(rows, SCHEMA))
    knots = [("x", 0.0, 0.0), ("x", 0.5, 2.0), ("x", 1.0, 0.0), ("y", 0.0, 1.0), ("y", 1.0, 1.0)]
    plan = mixing.plan(sizes, spark.createDataFrame(knots, "source string, time double, weight double"), share=1.0)
    early = plan.select("key", F.explode("positions").alias("p")).where("p.position < 0.25")
    by_source = {0: 0, 1: 0}
    for r in early.collect():
        by_source[r[0] % 2] += r.p.words
    # A quarter of the way the rising schedule has an eighth of its area, the even one a quarter.
    assert abs(by_source[1] - 250) <= 2 and abs(by_source[0] - 500) <= 2


def test_training_order_repeats_and_cuts(spark):
    rows = made()
    plan = planned(spark, rows).checkpoint()
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = mixing.arrange(docs, plan)
    assert texts.columns == docs.columns
    words = {}
    for r in texts.collect():
        whole = next(x[2] for x in rows if x[0] == r.doc_id)
        assert whole.startswith(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.key: r.taken for r in plan.collect() if r.taken}


def test_corpus_takes_whole_documents(spark):
    rows = made()
    partly = [r for r in planned(spark, rows).collect() if any(p.words < r.size for p in r.positions)]
    assert partly
    texts = {r[0]: r[2] for r in rows}
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.key for r in partly} <= {r.doc_id for r in mixed}
    assert all(r.text == texts[r.doc_id] for r in mixed)


def test_no_rows(spark):
    assert planned(spark, []).collect() == []
    assert planned(spark, [(1, None, None, 0)]).first().taken == 0
