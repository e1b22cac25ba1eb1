"""Line deduplication against a plain version, and that it can be taken back."""

import random
import string

import numpy as np

from cinerank.llm import lines


def plain(texts):
    """The kept text of each document, its lines and how many of them went."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    owner = {}
    for doc, text in sorted(texts):
        for line in set(map(key, (text or "").split("\n"))):
            owner.setdefault(line, doc)
    result = {}
    for doc, text in texts:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or owner[key(x)] == doc]
        result[doc] = ("\n".join(kept), len(own), len(own) - len(kept))
    return result


def made(seed, first, count):
    """Texts invented for the test, with shared, short, padded and wide lines."""
    rng = random.Random(seed)
    shared = ["A line that many share", "  a LINE that many share\t", "short", "ääääääääää", "äääää", " spaced out line", "", "another shared line\r"]
    own = lambda: "".join(rng.choices(string.ascii_letters + " ", k=rng.randint(0, 30)))
    return [(first + n, "\n".join(rng.choice([rng.choice(shared), own()]) for _ in range(rng.randint(0, 9)))) for n in range(count)]


def kept(docs, index):
    rows = lines.keep_first(docs, lines.repeated_lines(index)).select("row.doc_id", "kept", "n_lines", "n_dropped").collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def table(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string")


def holds_just(index):
    """Every key passes its filter, and the filters hold as many marks as there are keys."""
    marks = sum(int((np.frombuffer(r.slots, np.uint16) > 0).sum()) for r in index.filters.collect())
    return marks == index.counts.count()


def test_batches_and_deletion(spark):
    first, second = made(1, 0, 60) + [(900, None), (901, "")], made(2, 40, 70)
    second = [(doc, text) for doc, text in second if doc >= 60]
    everything = first + second
    index = lines.insert(lines.new_index(spark, 300_000), lines.references(table(spark, first)))
    assert kept(table(spark, first), index) == plain(first)
    both = lines.insert(index, lines.references(table(spark, second)))
    assert kept(table(spark, everything), both) == plain(everything)
    assert holds_just(both)
    again = lines.insert(both, lines.references(table(spark, second)))
    assert kept(table(spark, everything), again) == plain(everything)
    back = lines.delete(both, table(spark, second))
    assert sorted(back.references.collect()) == sorted(index.references.collect())
    assert sorted(back.counts.collect()) == sorted(index.counts.collect())
    assert holds_just(back)
    early = lines.delete(both, table(spark, first))
    assert kept(table(spark, second), early) == plain(second)


def test_no_rows_and_clashing_columns(spark):
    index = lines.insert(lines.new_index(spark, 0), lines.references(table(spark, [])))
    assert kept(table(spark, []), index) == {}
    docs = spark.createDataFrame([(1, "same long line", "k"), (2, "same long line", None), (None, "same long line", "x")], "doc_id long, text string, keys string")
    index = lines.insert(index, lines.references(docs))
    rows = lines.keep_first(docs, lines.repeated_lines(index)).select("row.keys", "kept").collect()
    assert sorted(map(tuple, rows), key=str) == [("k", "same long line"), ("x", "same long line"), (None, "")]


def test_cuckoo_filter():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 64, 30_000, np.uint64)
    known = lines.CuckooFilter()
    known.add(hashes)
    assert known.contains(hashes).all()
    assert known.contains(rng.integers(0, 1 << 64, 30_000, np.uint64)).mean() < 0.01
    known = lines.CuckooFilter.loads(known.dumps())
    known.remove(hashes[:10_000])
    assert known.contains(hashes[10_000:]).all()
    assert known.contains(hashes[:10_000]).mean() < 0.01
