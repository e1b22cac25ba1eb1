"""The stored language model: the same scores as learning and scoring in one go, and as a plain version."""

import math
import os

import pytest
from test_katz import Plain, made, sequences, tokens

from cinerank.llm import katz, katz_tables
from cinerank.sources.sinks import OutputExistsError

TEXTS = "doc_id long, text string, held_out boolean"


def test_new_texts_get_the_scores_of_the_other_way(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "model")
    odd = [(2000, "W1\tW4\n\n W13  ", True), (2001, "W4 " * 3_000, True), (2002, "É é W1", True)]
    docs = spark.createDataFrame(made(300) + odd, TEXTS)
    katz_tables.learn(docs.where("NOT held_out"), folder)
    found = {r.doc_id: r for r in katz_tables.score(spark, folder, docs).collect()}
    expected = katz.score(docs).collect()
    assert len(found) == len(expected) == 306
    for row in expected:
        own = found[row.doc_id]
        assert (own.n_tokens, own.n_known) == (row.n_tokens, row.n_known)
        assert math.isclose(own.score, row.score, rel_tol=1e-5), row.doc_id
    with pytest.raises(OutputExistsError):
        katz_tables.learn(docs, folder)


def test_scores_equal_a_plain_version(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "model")
    texts = made(80, seed=9)
    docs = spark.createDataFrame(texts, TEXTS)
    katz_tables.learn(docs.where("NOT held_out"), folder)
    # Its probabilities add up to 1 after every context, which test_katz checks.
    model = Plain([tokens(t) for _, t, out in texts if not out])
    found = {r.doc_id: r.score for r in katz_tables.score(spark, folder, docs).collect()}
    for doc, text, _ in texts:
        expected = sum(math.log10(model.probability(s)) for s in sequences(tokens(text), katz.ORDER))
        assert math.isclose(found[doc], expected, rel_tol=1e-9), doc


def test_no_texts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "model")
    none = spark.createDataFrame([], TEXTS)
    katz_tables.learn(none, folder)
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (1, None)], "doc_id long, text string")
    assert [tuple(r) for r in katz_tables.score(spark, folder, docs).collect()] == [(1, 4, 0, 0.0)]
    assert katz_tables.score(spark, folder, docs.where("doc_id = 0")).collect() == []
