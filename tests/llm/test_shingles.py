"""Near-duplicate classes against a comparison of all pairs."""

import random

import pytest
from conftest import data_dir

from cinerank.llm import shingles

SHORT = "documents.parquet"


def expected(texts):
    """Components by comparing every two shingle sets."""
    sets = {}
    for doc, text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[doc] = grams
    component = {doc: doc for doc in sets}

    def root(doc):
        while component[doc] != doc:
            doc = component[doc]
        return doc

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if sets[a] and sets[b] and 5 * min(map(len, (sets[a], sets[b]))) >= 4 * max(map(len, (sets[a], sets[b]))):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((root(a), root(b)))
                    component[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


def edited(words, rng):
    """A near copy: words changed, left out, put in or cut off at the end."""
    words = list(words)
    for _ in range(rng.randint(1, 1 + len(words) // 25) if words else 0):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"w{rng.randrange(999)}"] * rng.randint(0, 1)
        if not words:
            break
    return words[: rng.randint(len(words) * 4 // 5, len(words))] if rng.random() < 0.3 and len(words) > 4 else words


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.components(docs).collect()}


def test_near_copies_of_all_lengths(spark):
    rng = random.Random(5)
    texts = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One  two"), (1004, "one TWO"), (1005, " one two")]
    for size in [1, 4, 5, 7, 8, 9, 12, 13, 16, 21, 22, 30, 39, 45, 80, 150, 300]:
        for _ in range(3):
            base = [f"w{rng.randrange(400)}" for _ in range(size)]
            variants = [base]
            for _ in range(8):
                variants.append(edited(rng.choice(variants), rng))
            texts += [(len(texts) * 7 % 9973 + 2000 * (len(texts) % 2), " ".join(v)) for v in variants]
    texts = list(dict(texts).items())
    assert found(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)) == expected(texts)


def test_parts_of_a_large_star_meet(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK", 7)
    rng = random.Random(6)
    base = [f"w{n}" for n in range(60)]
    variants = [base]
    for _ in range(60):
        variants.append(edited(rng.choice(variants[-12:]), rng))
    texts = [(n, " ".join(v)) for n, v in enumerate(variants)]
    assert found(spark.createDataFrame(texts, "doc_id long, text string")) == expected(texts)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_given_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/{SHORT}")
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_no_rows_null_ids_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert found(empty) == {}
    odd = spark.createDataFrame([(None, "a", 1), (3, "a", 2), (2, "a", 2)], "doc_id long, text string, doc int")
    assert found(odd) == {2: (1, 2), 3: (1, 2)}
