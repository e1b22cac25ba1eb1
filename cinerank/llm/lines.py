"""Line deduplication that can be taken back.

An index keeps an exact table of references, one row for each line key and
document holding it, and the number of documents for each key. Sharded cuckoo
filters of the keys stand before the tables: a key that its filter lacks is
new, so only the others are looked up. When documents are deleted, their
references go, and keys that nothing holds any longer leave the filters.

A line's key is the hash of the line without white space at its ends, in
lower case; keys of short lines are not indexed.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow

WHITE = b" \t\n\v\f\r"
MIN_CHARS = 10
KEYS_PER_SHARD = 200_000

SLOTS = 4  # fingerprints a bucket holds
FIRST_BUCKETS = 1 << 10
MAX_KICKS = 200


class CuckooFilter:
    """A set of 64-bit hashes that may also claim others, with deletion.

    Each hash has 16 bits in one of two buckets. A full table is followed by
    one twice its size.
    """

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or [np.zeros((FIRST_BUCKETS, SLOTS), np.uint16)]

    @classmethod
    def loads(cls, data: bytes) -> CuckooFilter:
        slots, tables, size = np.frombuffer(data, np.uint16).copy(), [], FIRST_BUCKETS
        while len(slots):
            tables.append(slots[: size * SLOTS].reshape(size, SLOTS))
            slots, size = slots[size * SLOTS :], size * 2
        return cls(tables)

    def dumps(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    @staticmethod
    def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes % np.uint64(buckets)).astype(np.int64)
        return marks, first, first ^ CuckooFilter._step(marks, buckets)

    @staticmethod
    def _step(marks, buckets: int):
        return (marks.astype(np.int64) * 0x5BD1E995 >> 7) % buckets

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, False if it is surely not in the set."""
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            marks, one, two = self._places(hashes, len(table))
            found |= ((table[one] == marks[:, None]) | (table[two] == marks[:, None])).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that are not in the set yet."""
        while len(hashes):
            hashes = self._fill(self.tables[-1], hashes)
            if len(hashes):
                self.tables.append(np.zeros((2 * len(self.tables[-1]), SLOTS), np.uint16))

    def _fill(self, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        buckets = table.tolist()
        steps = self._step(np.arange(1 << 16, dtype=np.uint16), len(buckets)).tolist()
        marks, one, two = (x.tolist() for x in self._places(hashes, len(buckets)))
        for i, (mark, a, b) in enumerate(zip(marks, one, two)):
            at = a if 0 in buckets[a] else b
            moves = []
            while 0 not in buckets[at]:
                if len(moves) == MAX_KICKS:
                    for place, slot, moved in reversed(moves):  # the table is full: put everything back
                        mark, buckets[place][slot] = moved, mark
                    table[:] = buckets
                    return hashes[i:]
                slot = len(moves) % SLOTS
                moves.append((at, slot, mark))
                mark, buckets[at][slot] = buckets[at][slot], mark
                at ^= steps[mark]
            buckets[at][buckets[at].index(0)] = mark
        table[:] = buckets
        return hashes[:0]

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that are in the set."""
        for value in hashes:
            for table in reversed(self.tables):
                mark, *places = (x[0] for x in self._places(np.array([value]), len(table)))
                hit = next(((p, s) for p in places for s in range(SLOTS) if table[p, s] == mark), None)
                if hit:
                    table[hit] = 0
                    break


@dataclasses.dataclass(frozen=True)
class LineIndex:
    """``references (key, doc)``, ``counts (key, docs, owner)`` and ``filters (shard, slots)``."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def new_index(spark: SparkSession, keys: int) -> LineIndex:
    """An empty index with shards for about ``keys`` keys; more only make the filters longer."""
    return LineIndex(
        spark.createDataFrame([], "key binary, doc long"),
        spark.createDataFrame([], "key binary, docs long, owner long"),
        spark.createDataFrame([], "shard int, slots binary"),
        max(1, -(-keys // KEYS_PER_SHARD)),
    )


def _key(line: bytes) -> bytes | None:
    line = line.strip(WHITE)
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode(errors="replace")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def references(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, doc``: the line keys of every document, each once; rows without an id or text have none."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).dropna()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            found, holders = [], []
            for doc, value in zip(batch.column("doc").to_pylist(), arrow.utf8(batch.column("text"))):
                own = {_key(line) for line in value.split(b"\n")} - {None}
                found += own
                holders += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(holders, pa.int64())], ["key", "doc"])

    return rows.mapInArrow(run, "key binary, doc long")


def _counts(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key").agg(F.count("doc").alias("docs"), F.min("doc").alias("owner"))


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _by_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))


_SCREENED = "key binary, docs long, owner long, shard int, known boolean, slots binary"


def _screen(_, new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    # A shard's new keys against its filter; keys it lacks are added.
    known = CuckooFilter.loads(held["slots"].iloc[0]) if len(held) else CuckooFilter()
    new["known"] = known.contains(_hashes(new["key"])) if len(new) else False
    known.add(_hashes(new.loc[~new["known"].astype(bool), "key"]))
    new["slots"] = None
    shard = (new if len(new) else held)["shard"].iloc[0]
    row = pd.DataFrame({"key": [None], "docs": [None], "owner": [None], "shard": [shard], "known": [None], "slots": [known.dumps()]})
    return pd.concat([new, row])


def insert(index: LineIndex, refs: DataFrame) -> LineIndex:
    """The index with more documents, given as their :func:`references`.

    Documents already in the index are left as they are. A key that the
    filters lack cannot be in the tables, so its count stands; the rest is
    joined with the tables. Keys are counted before they go to their shards,
    and a shard has a bounded share of them, so no common line weighs on one task.
    """
    refs = refs.join(index.references, ["key", "doc"], "left_anti") if index.references.head(1) else refs
    refs = refs.distinct().checkpoint()
    new = _by_shard(_counts(refs), index.shards)
    screened = new.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(_screen, _SCREENED).checkpoint()
    filters, keys = screened.where("slots IS NOT NULL").select("shard", "slots"), screened.where("slots IS NULL")
    known, fresh = keys.where("known"), keys.where("NOT known").select("key", "docs", "owner")
    met = known.select("key", F.col("docs").alias("more"), F.col("owner").alias("other"))
    # A filter may claim a key that the tables lack: the outer join keeps it.
    counts = index.counts.join(met, "key", "full_outer").select(
        "key", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"), F.least("owner", "other").alias("owner"))
    wrongly = known.join(index.counts, "key", "left_anti").select("shard", "key")
    return LineIndex(
        index.references.unionByName(refs), counts.unionByName(fresh), _edit(filters, wrongly, "add"), index.shards,
    )


def _edit(filters: DataFrame, keys: DataFrame, change: str) -> DataFrame:
    def run(_, held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        if len(held) and len(changed):
            known = CuckooFilter.loads(held["slots"].iloc[0])
            getattr(known, change)(_hashes(changed["key"]))
            held["slots"] = [known.dumps()]
        return held

    keys = keys.select(F.col("shard").alias("at"), "key")
    return filters.groupBy("shard").cogroup(keys.groupBy("at")).applyInPandas(run, "shard int, slots binary")


def delete(index: LineIndex, docs: DataFrame, key: str = "doc_id") -> LineIndex:
    """The index as if ``docs`` had never been inserted; unknown ids change nothing."""
    gone = docs.select(F.col(key).cast("long").alias("doc")).distinct()
    left = index.references.join(gone, "doc", "left_anti").select("key", "doc").checkpoint()
    counts = _counts(left).checkpoint()
    emptied = _by_shard(index.counts.select("key").join(counts, "key", "left_anti"), index.shards)
    return LineIndex(left, counts, _edit(index.filters, emptied, "remove"), index.shards)


def repeated_lines(index: LineIndex) -> DataFrame:
    """``doc, keys``: for each document, its lines that a document with a smaller id also holds."""
    # Stored apart, so that a line held by very many documents can be split over tasks in the join.
    repeated = index.counts.where("docs > 1").select("key", "owner").repartition("key")
    drops = index.references.join(repeated, "key").where("doc > owner")
    return drops.groupBy("doc").agg(F.collect_list("key").alias("keys"))


def keep_first(docs: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, kept, n_lines, n_dropped``: every row of ``docs`` without the lines that ``repeats`` names.

    ``row`` holds the other columns and ``kept`` the lines that stay, as they
    were, joined by line feeds. A null or empty text is one empty line, and
    rows without an id keep everything.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    rows = docs.select(others.alias("row"), F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    joined = rows.join(repeats, "doc", "left").select("row", "text", "keys")
    names = ["row", "kept", "n_lines", "n_dropped"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            kept, total, dropped = [], [], []
            for value, keys in zip(arrow.utf8(batch.column("text")), batch.column("keys").to_pylist()):
                left = own = value.split(b"\n")
                if keys:
                    gone = set(keys)
                    left = [line for line in own if _key(line) not in gone]
                kept.append(b"\n".join(left))
                total.append(len(own))
                dropped.append(len(own) - len(left))
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), texts, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())], names)

    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kind}, kept string, n_lines long, n_dropped long")


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each repeated line left only in the document with the smallest id."""
    refs = references(docs, key, text).checkpoint()
    index = insert(new_index(docs.sparkSession, refs.count()), refs)
    kept = keep_first(docs, repeated_lines(index), key, text)
    return kept.select(*(F.col("kept").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))
