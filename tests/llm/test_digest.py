"""Fingerprints: neighbours in order, and how well they tell edits from other texts."""

import hashlib
import random

from conftest import data_dir

from cinerank.llm import digest, queries


def expected(texts):
    order = sorted(texts, reverse=True)
    result = {}
    for n, (doc, text) in enumerate(order):
        text, following = text or "", order[(n + 1) % len(order)][1] or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        own, changed, other = (digest.fingerprint(t.encode()) for t in (text, edited, following))
        result[doc] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed, digest.likeness(own, changed), digest.likeness(own, other))
    return result


def test_edited_texts(spark):
    rng = random.Random(4)
    texts = [(n * 3, "".join(rng.choices("abc é🎉\n", k=rng.choice([0, 1, 2, 3, 50, 700])))) for n in range(120)] + [(-5, None)]
    for parts in (1, 7):
        docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS part").repartition(parts)
        assert {r[0]: tuple(r[1:]) for r in digest.compare_with_edits(docs).collect()} == expected(texts)


def test_one_and_no_rows(spark):
    one = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    assert digest.compare_with_edits(one).first().edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
    assert digest.compare_with_edits(one.where("doc_id = 2")).collect() == []
    assert digest.fingerprints(one.union(one)).distinct().count() == 1


def test_edits_are_nearer_than_other_texts(spark):
    rows = queries.edited_fingerprints(spark, data_dir("sf0.01")).where("n_chars > 500").collect()
    assert sum(r.near_edited > r.near_next for r in rows) / len(rows) > 0.95
    assert digest.likeness(rows[0].fingerprint, rows[0].fingerprint) == 1
