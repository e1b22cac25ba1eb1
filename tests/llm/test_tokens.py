"""Encoding and decoding against the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from cinerank.llm import tokens


@pytest.fixture(scope="module")
def model():
    return tokens.read_model(tokens.default_model())


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_texts(model, library):
    rng = random.Random(1)
    letters = "aeiouthsn rdl\n ▁é日🎉<>0x1\t"
    texts = ["", " ", "  a  b ", "a▁b ﬁ Ａ é", "\n\n", "<s> x</s><0x0A>\x00\t", "x" * 5000, " " * 70 + "y", "ab" * 3000]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(5000)]
    own = tokens.PieceModel(model)
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text[:80]
        assert own.decode(ids) == library.decode(np.frombuffer(ids, "<u4").tolist())


def test_any_ids(model, library):
    rng = random.Random(2)
    own = tokens.PieceModel(model)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32000), 28705]) for _ in range(rng.randint(0, 6))]
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_tables(spark, model, library):
    rows = [(1, "Some text\nhere"), (2, None), (2, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS ids", "1 AS key")
    back = tokens.decode(tokens.encode(docs, model), model).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=str) == [(1, "Some text\nhere"), (2, ""), (2, ""), (None, "x")]
    assert tokens.encode(docs.where("doc_id = 9"), model).collect() == []
