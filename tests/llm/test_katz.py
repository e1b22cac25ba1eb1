"""The language model: single-token scores, sums of probabilities, and a plain version."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cinerank.llm import katz


def made(count, seed=4):
    """Texts invented for the test, in which some words follow each other often."""
    rng = random.Random(seed)
    texts = []
    for n in range(count):
        words, word = [], 0
        for _ in range(rng.randint(0, 40)):
            word = (word * 3 + 1) % 50 if rng.random() < 0.6 else int(rng.paretovariate(0.7))
            words.append(f"W{word}")
        texts.append((n, " ".join(words), n % 5 == 1))
    return texts + [(1000, None, False), (1001, "", True), (1002, "never-seen W1", True)]


def tokens(text):
    return [*(text or "").lower().split(), None]


class Plain:
    """The same rules with dictionaries."""

    def __init__(self, training):
        self.counts, self.after, self.parts = [], [], []
        for length in range(1, katz.ORDER + 1):
            counts = Counter(s for t in training for s in sequences(t, length))
            level = Counter(counts.values())
            self.parts.append(katz.discounts([level[r] for r in range(1, 7)]))
            after = {}
            for s, n in counts.items():
                after.setdefault(s[:-1], {})[s[-1]] = n
            self.counts.append(counts)
            self.after.append(after)
        self.weights = {}

    def probability(self, sequence):
        if not sequence:
            return 1.0
        level, context = len(sequence) - 1, sequence[:-1]
        followers = self.after[level].get(context)
        if not followers:
            return self.probability(shorter(sequence))
        kept = {w: n * (self.parts[level][n] if n <= katz.DISCOUNTED else 1) for w, n in followers.items()}
        among = max(sum(followers.values()), sum(kept.values()) + 0.5)
        if sequence[-1] in kept:
            return kept[sequence[-1]] / among
        if (level, context) not in self.weights:
            lower = sum(self.probability(shorter((*context, w))) for w in kept) if level else 0
            self.weights[level, context] = (1 - sum(kept.values()) / among) / (1 - lower)
        return self.weights[level, context] * self.probability(shorter(sequence))


def shorter(sequence):
    return sequence[1:]


def sequences(text, length):
    padded = ["<start>"] * (length - 1) + text
    return [tuple(padded[i : i + length]) for i in range(len(text))]


@pytest.mark.parametrize("crowded", [4.0, 0.01])
def test_scores(spark, monkeypatch, crowded):
    monkeypatch.setattr(katz, "CROWDED", crowded)
    texts = made(300)
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean").repartition(3)
    rows = {r.doc_id: r for r in katz.score(docs).collect()}
    assert len(rows) == len(texts)

    training = [tokens(t) for _, t, out in texts if not out]
    model = Plain(training)
    counts = Counter(w for t in training for w in t)
    total, types = sum(counts.values()), len(counts)
    for context in [("<start>",) * (katz.ORDER - 1), *list(model.after[-1])[:20], ("never-seen",) * (katz.ORDER - 1)]:
        assert math.isclose(sum(model.probability((*context, w)) for w in [*counts, "never-seen"]), 1, abs_tol=1e-9)
    for doc, text, out in texts:
        own, row = tokens(text), rows[doc]
        assert math.isclose(row.score, sum(math.log10(model.probability(s)) for s in sequences(own, katz.ORDER)), rel_tol=1e-5), doc
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held = [rows[d] for d, _, out in texts if out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def better(spark, training, likely, unlikely):
    texts = [*((n, t, False) for n, t in enumerate(training)), (-1, likely, True), (-2, unlikely, True)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in katz.score(docs).collect()}
    return scores[-1] > scores[-2] + 0.1


def test_every_word_has_its_own_followers(spark):
    text = " ".join(f"w{n}" for n in range(70_000))
    assert better(spark, [text, text], "w5 w6 w7 w8", "w8 w7 w6 w5")


def test_pairs_seen_once_count(spark):
    assert better(spark, ["a b c d e f"], "b c d", "d c b")


def test_two_tokens_before_count(spark):
    assert better(spark, ["a b c", "x b d"] * 2, "a b c", "a b d")


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, None)], "doc_id long, text string, held_out boolean")
    assert katz.score(docs.where("held_out")).first().n_known == 0
    assert katz.score(docs.where("doc_id = 0")).collect() == []
    assert {r.doc_id: r.held_out for r in katz.score(docs).collect()} == {1: True, 2: False}


def test_discounts_are_shares():
    assert ((katz.discounts([100, 40, 20, 12, 8, 6])[1:] < 1) & (katz.discounts([100, 40, 20, 12, 8, 6])[1:] > 0)).all()
    assert np.allclose(katz.discounts([5, 0, 0, 0, 0, 0])[1:3], [0.5, 0.75])


def test_distinct_values_come_in_order_with_a_place_of_each():
    values = np.array([7, 3, 2**63 + 5, 3, 7, 7, 0], np.uint64)
    for some in (values, values[:1], values[:0]):
        distinct, at, which = katz._distinct(some)
        assert distinct.tolist() == sorted(set(some.tolist()))
        assert some[at].tolist() == distinct.tolist()
        assert distinct[which].tolist() == some.tolist()


def test_packed_numbers_come_back():
    for kind in (bool, np.uint32, np.float32, np.float64, np.uint64):
        for size in (0, 1, 1000):
            values = (np.arange(size) * 7919 % 1009).astype(kind)
            assert katz._unpack(katz._pack(values), kind).tolist() == values.tolist()
