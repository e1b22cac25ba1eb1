"""Near-duplicate documents by a set-similarity join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. Their sets then differ in few shingles, at most a
ninth of both sizes together. So when all possible shingles are divided into
more segments than that, two linked sets agree in some segments:

* Sets are compared within bands of size, each with a number of segments to
  suit, and hashing deals a set's shingles out to them.
* Small sets have one or two segments that may differ by a shingle. They are
  indexed as they are and with each shingle left out in turn.
* Larger sets have more segments than they can differ in, and need index only
  so many that two linked sets must share one of those. The fullest are taken:
  the more shingles a segment holds, the fewer sets have the same.

The sets that share a segment form a star around the smallest of them. Stars
are then compared exactly, first with the centre, and only sets that are not
linked to it with the rest. Equal sets count as one throughout. Sets, segments
and shingles are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm import arrow
from cinerank.llm.components import connected

WORDS = 5
# Linked sets share 100 x intersection >= 80 x union, so they differ in at most (a + b) / 9 shingles.
PER_DIFFERENCE = 9

# The largest set of each band that may differ by a shingle within a segment, and its segments.
SMALL_BANDS = ((8, 1), (17, 2))
# Segments of the other bands, as a share of their largest set; bands double in size.
SEGMENTS = 0.45

# Sets of a star that a task compares with each other.
BLOCK = 5_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; fewer words than five make one."""
    words = arrow.hashes(arrow.words(text))
    size = min(WORDS, len(words))
    if not size:
        return words
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = joined * _ODD + words[i : i + len(joined)]
    return np.unique(_mix(joined))


def _set_id(shingles: np.ndarray) -> int:
    return int(_mix(np.array([_mix(shingles + _ODD).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def _bands(size: int) -> Iterator[tuple[int, int]]:
    """The largest sets of the bands in which a set must be indexed, and its largest partner there."""
    upper = SMALL_BANDS[0][0]
    while upper < size:
        upper = SMALL_BANDS[1][0] if upper == SMALL_BANDS[0][0] else 2 * upper
    partner = size * 5 // 4
    yield upper, min(partner, upper)
    if partner > upper:
        yield (SMALL_BANDS[1][0] if upper == SMALL_BANDS[0][0] else 2 * upper), partner


def segment_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set is indexed; any two linked sets that differ share one."""
    size, keys = len(shingles), []
    if size < 4:  # too small to link with any other set
        return shingles[:0]
    mixed = _mix(shingles)
    for upper, partner in _bands(size):
        few = dict(SMALL_BANDS).get(upper)
        count = few or int(upper * SEGMENTS) + 1
        segment = (_mix(shingles ^ np.uint64(upper)) % np.uint64(count)).astype(np.int64)
        held = np.bincount(segment, minlength=count)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, segment, mixed)
        name = _mix(np.arange(count, dtype=np.uint64) * _ODD + np.uint64(upper))
        if few:
            keys += [_mix(sums ^ name), _mix(sums[segment] - mixed ^ name[segment])]
        else:
            # One more than the segments in which two linked sets can differ.
            needed = (size + partner) // PER_DIFFERENCE + 1
            own = _mix(sums ^ name)
            keys.append(own[np.lexsort((own, -held))[:needed]])
    return np.concatenate(keys)


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, n_shingles, set_id`` of every row with an id; equal sets have equal ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            sets = [shingle_set(t) for t in arrow.utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(map(len, sets), pa.int64()), pa.array(map(_set_id, sets), pa.int64())],
                ["doc", "n_shingles", "set_id"])

    return _rows(docs, key, text).mapInArrow(run, "doc long, n_shingles long, set_id long")


def _index(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()  # copies in one batch are indexed once
            for part in arrow.pieces(iter([batch])):
                keys, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for value in arrow.utf8(part.column("text")):
                    shingles = shingle_set(value)
                    own = _set_id(shingles)
                    if own not in seen:
                        seen.add(own)
                        keys.append(segment_keys(shingles))
                        ids.append(np.full(len(keys[-1]), own))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["segment", "set_id"])

    return rows.select("text").mapInArrow(run, "segment long, set_id long")


def _compare(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a group, the first set it is connected with, and whether that is the centre."""
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.arange(len(sets))
    centre = int(np.flatnonzero(group["doc"] == group["centre"])[0])
    asks = group["asks"].to_numpy()
    for i in [centre, *np.flatnonzero(asks)]:
        if i != centre and root[i] == root[centre]:
            continue
        held = np.zeros(len(shingles), np.int64)
        held[place[starts[i] : starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(held[place], starts)
        linked = 100 * shared >= 80 * (sizes + sizes[i] - shared)
        root[np.isin(root, root[linked])] = root[i]
    return root, root == root[centre]


def _links(members: DataFrame) -> DataFrame:
    """``a, b, centre, apart``: chains through each group's connected sets, and the sets its centre doesn't reach."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("asks", ascending=False).drop_duplicates("doc", ignore_index=True)
        root, near = _compare(group)
        docs = group["doc"].to_numpy()
        return pd.DataFrame({"a": docs, "b": docs[root], "centre": group["centre"], "apart": ~near})

    return members.groupBy("centre", "part", "turn").applyInPandas(run, "a long, b long, centre long, apart boolean")


def links(docs: DataFrame, sets: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Edges ``a, b`` that connect just the documents connected by links, one document for equal sets.

    ``sets`` comes from :func:`measure`.
    """
    rows = _rows(docs, key, text)
    within = Window.partitionBy("segment")
    shared = _index(rows).withColumn("centre", F.min("set_id").over(within)).where("set_id != centre")
    first = sets.groupBy("set_id").agg(F.min("doc").alias("doc"))
    stars = shared.select("centre", "set_id").distinct().checkpoint()
    named = stars.join(first, "set_id").join(first.select(F.col("set_id").alias("centre"), F.col("doc").alias("centre_doc")), "centre")
    stars = named.select(F.col("centre_doc").alias("centre"), "doc").checkpoint()
    sizes = stars.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            found = [shingle_set(t).tobytes() for t in arrow.utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, pa.binary())], ["doc", "shingles"])

    wanted = stars.select("doc").unionByName(stars.select(F.col("centre").alias("doc"))).distinct()
    shingles = rows.join(wanted, "doc", "left_semi").mapInArrow(keep, "doc long, shingles binary").checkpoint()
    members = stars.join(sizes, "centre").withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    centres = sizes.select("centre", F.col("centre").alias("doc"), "parts", each.alias("part"))
    members = members.select(*centres.columns).unionByName(centres)
    # First every part of a star with its centre; a star of one part is then done.
    own = members.withColumns({"turn": F.lit(-1), "asks": F.col("parts") == 1}).join(shingles, "doc")
    found = _links(own).checkpoint()
    # Sets apart from the centre of a larger star meet all of its parts.
    apart = found.where("apart").select("centre", F.col("a").alias("doc")).join(sizes.where("parts > 1"), "centre")
    turn = F.pmod(F.xxhash64("doc", F.lit(1)), "parts").cast("int")
    asking = apart.select("centre", "doc", "parts", each.alias("part")).withColumns({"turn": turn, "asks": F.lit(True)})
    asked = members.where("parts > 1").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("asks", F.lit(False))
    met = _links(asking.unionByName(asked.select(*asking.columns)).join(shingles, "doc"))
    return found.select("a", "b").unionByName(met.select("a", "b")).where("a != b")


def components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs`` with an id.

    The component is the smallest id that links lead to, the row's own
    included. Texts without words have no shingles and link with nothing.
    Rows with a null id are left out; rows that repeat an id are documents of
    their own that share it.
    """
    sets = measure(docs, key, text).checkpoint()
    nodes = connected(links(docs, sets.where("n_shingles > 0"), key, text))
    first = sets.groupBy("set_id").agg(F.min("doc").alias("node")).repartition("set_id")
    joined = sets.join(first, "set_id").join(nodes, "node", "left")
    whole = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc"))
    return joined.select(F.col("doc").alias(key), "n_shingles", whole.alias("component_id"))
