"""Document fingerprints that stay alike when a text is edited.

Hashed byte triplets of a text are counted in buckets. The digest holds the
quartile of each bucket's count and the text's length on a logarithmic scale;
two digests are compared by how far their quartiles and lengths lie apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm import arrow

BUCKETS = 256
# Distances in a window of five bytes between the first and the other two of a triplet.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
# Opposite quartiles tell more than neighbouring ones.
QUARTILE_COST = np.array([0, 1, 2, 6])
LENGTH_STEPS = 16  # steps of the length scale for each doubling
FAR = 1.5  # cost per bucket at which two digests have nothing in common


def fingerprint(text: bytes) -> str:
    """The digest of a text as hexadecimal digits."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for n, (second, third) in enumerate(TRIPLETS):
        if len(data) > third:
            size = len(data) - third
            mixed = data[:size] * np.uint32(0x9E3779B1) + data[second : second + size] * np.uint32(0x85EBCA77)
            mixed = (mixed ^ mixed >> np.uint32(15)) + data[third:] * np.uint32(0xC2B2AE3D) + np.uint32(n * 0x27D4EB2F)
            counts += np.bincount((mixed * np.uint32(0x165667B1)) >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = sum((counts > ordered[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = quartiles.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = min(0xFFFF, round(math.log2(len(text) + 1) * LENGTH_STEPS))
    return f"{length:04x}{packed.tobytes().hex()}"


def _parts(digest: str) -> tuple[int, np.ndarray]:
    packed = np.frombuffer(bytes.fromhex(digest[4:]), np.uint8)
    return int(digest[:4], 16), (packed[:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel().astype(np.int8)


def likeness(one: str, other: str) -> float:
    """How alike two digests are, from 0 to 1 for equal ones."""
    (length, buckets), (length2, buckets2) = _parts(one), _parts(other)
    cost = QUARTILE_COST[np.abs(buckets - buckets2)].sum() / BUCKETS + abs(length - length2) / LENGTH_STEPS / 8
    return max(0.0, 1 - float(cost) / FAR)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` of every row's whole text; a null text counts as empty."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            found = [fingerprint(t) for t in arrow.utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.string())], ["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint string").withColumnRenamed("key", key)


COMPARED = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [column.split()[0] for column in COMPARED.split(", ")]


def _compared(key, text: str, own: str, following: str, other: str) -> tuple:
    cut = len(text) // 3
    edited = (text[: len(text) - cut] + following[:cut]).encode()
    changed = fingerprint(edited)
    return key, len(text), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, other)


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another one, for every row.

    Each text is edited by putting the first code points of the next row, in
    descending order of ``key``, in place of its last third; the first row
    follows the last. Returns ``key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``: the likeness of the text's
    fingerprint to the edited text's and to the next row's. Null texts count
    as empty, null keys come last, and repeated keys are ordered by text.

    The texts are sorted by range over all tasks. Only the last row of each
    range needs a text from another task, so those few are compared after.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    order = [F.desc_nulls_last("key"), F.col("text")]
    # Partitioned by key alone: sorting by text needn't sample whole texts.
    ranges = rows.repartitionByRange(order[0]).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    schema = f"{COMPARED}, part int, first string, last string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = None, None
        for batch in arrow.pieces(batches):
            out = []
            part = batch.column("part")[0].as_py()
            for row_key, value in zip(batch.column("key").to_pylist(), arrow.strings(batch.column("text"))):
                own = fingerprint(value.encode())
                if before is None:
                    out.append((None,) * 7 + (part, value, None))
                else:
                    out.append(_compared(*before, value, own) + (part, None, None))
                before = row_key, value, own
            yield _rows(out, [*_NAMES, "part", "first", "last"])
        if before is not None:
            yield _rows([(before[0],) + (None,) * 6 + (part, None, before[1])], [*_NAMES, "part", "first", "last"])

    done = ranges.mapInArrow(run, schema).checkpoint()
    firsts = done.where("first IS NOT NULL").select(F.col("part").alias("next_part"), "first")
    lasts = done.where("last IS NOT NULL").select("key", "last", "part")
    # A row of two numbers for each range with rows: which range comes next.
    after = Window.orderBy("part")
    following = lasts.select("part").withColumn("next_part", F.coalesce(
        F.lead("part").over(after), F.min("part").over(after)))
    linked = lasts.join(following, "part")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            out = []
            for row in batch.to_pylist():
                own, other = fingerprint(row["last"].encode()), fingerprint(row["first"].encode())
                out.append(_compared(row["key"], row["last"], own, row["first"], other))
            yield _rows(out, _NAMES)

    ends = linked.join(firsts, "next_part").select("key", "last", "first").mapInArrow(finish, COMPARED)
    inner = done.where("edited_sha256 IS NOT NULL").drop("part", "first", "last")
    return inner.unionByName(ends).withColumnRenamed("key", key)


_TYPES = {"key": pa.int64(), "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64(), "part": pa.int32()}


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES.get(n, pa.string())) for n, c in zip(names, columns)], names)
