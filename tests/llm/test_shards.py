"""Sharding: equal texts together, even shards, gapless slots."""

import itertools
import zlib

from cinerank.llm import shards


def spread(sizes, where, count):
    filled = [0] * count
    for size, shard in zip(sizes, where):
        filled[shard] += size
    return max(filled) - min(filled)


def test_differencing_by_hand():
    # 8 and 7 part, leaving 1; 6 and 5 part, leaving 1; these cancel out and leave the 4.
    assert spread([8, 7, 6, 5, 4], shards.difference([8, 7, 6, 5, 4], 2), 2) == 2
    assert shards.difference([], 3) == []
    assert shards.difference([5], 3) in ([0], [1], [2])


def test_differencing_is_close_to_the_best():
    sizes = [31, 29, 23, 19, 17, 13, 11, 7, 5]
    best = min(spread(sizes, where, 3) for where in itertools.product(range(3), repeat=len(sizes)))
    assert spread(sizes, shards.difference(sizes, 3), 3) <= best + 5


def assigned(spark, texts, count):
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in texts], "doc_id long, text string, size string, shard int")
    return sorted(shards.assign(docs.repartition(3), count).collect(), key=str), dict(texts)


def test_even_shards_of_whole_groups(spark, monkeypatch):
    # The small parcel count puts most texts into parcels and leaves the large ones alone.
    monkeypatch.setattr(shards, "PARCELS", 50)
    texts = [(n, f"text {n} " * (n % 13)) for n in range(600)] + [(1000 + n, "copied" * 50) for n in range(5)]
    texts += [(2000, "long " * 2000), (2001, None), (2002, ""), (2003, "é")]
    rows, by_id = assigned(spark, texts, 4)
    assert sorted(r.key for r in rows) == sorted(by_id)
    sizes, where = {}, {}
    for r in rows:
        body = (by_id[r.key] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 1, zlib.crc32(body))
        where.setdefault(body, set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(len(found) == 1 for found in where.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_one_group_with_most_bytes_and_repeated_ids(spark):
    texts = [(n, "the same") for n in range(50)] + [(99, "other"), (99, "another"), (None, "third")]
    rows, _ = assigned(spark, texts, 3)
    crowded = {r.shard for r in rows if r.size == 9}
    assert len(rows) == 53 and len(crowded) == 1
    assert not crowded & {r.shard for r in rows if r.size != 9}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shards.assign(docs, 16).collect() == []
