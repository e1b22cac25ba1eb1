"""Scoring texts with a Katz backoff language model.

The model knows the probability of each token after the ``ORDER - 1`` tokens
before it. A sequence seen in training has its discounted share of the counts
after its first tokens; what Good-Turing discounting takes off goes to the
tokens not seen there, in proportion to their probability after one token
less, with a weight for each context that makes all probabilities after it add
up to 1. Words seen nowhere share what discounting takes off the words.

Every distinct word and sequence counts as itself. Nothing that grows with the
texts is held in one place: the texts travel in batches, and for each length
of sequence a batch asks the shards that count all sequences of one context.
What a batch gets back is the lower probability that it brings to the next
length. The few contexts that would crowd a shard are spread over all.

What travels is a multiple of the texts, so a part of it does at a time, and each
step's files go as soon as the next has stored its own.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow
from cinerank.session import checkpoint_dir, shuffles_go_when_used
from cinerank.sources.sinks import filesystem_path

# Tokens in the longest sequences.
ORDER = 3

# What stands before and after the words of a text.
START, END = np.uint64(0x57A7), np.uint64(0xE4D)

# Texts that travel together.
TEXTS_AT_ONCE = 2_048

# Counts above this aren't discounted.
DISCOUNTED = 5

# In so many parts sequences of more than one token travel to the shards, and the answers back.
TURNS = 4

# A context with more tokens than this many shards have on average is spread over all.
CROWDED = 4.0


def _pack(values: np.ndarray) -> bytes:
    # Bytes of equal rank stand together, which makes small and sorted numbers short.
    # Copying one rank after another takes a fraction of the time of a transposed copy.
    own = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    ranks = np.empty(own.shape[::-1], np.uint8)
    for rank in range(values.itemsize):
        ranks[rank] = own[:, rank]
    raw = ranks.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    raw = pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""
    ranks = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    own = np.empty(ranks.shape[::-1], np.uint8)
    for rank, values in enumerate(ranks):
        own[:, rank] = values
    return own.reshape(-1).view(kind)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, a place where each stands, and which of them each value is.

    ``np.unique`` finds the first place of each, for which it needs a much slower sort.
    """
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def discounts(spectrum: list[int]) -> np.ndarray:
    """The part that each count from 0 to ``DISCOUNTED`` keeps, by Good-Turing.

    Where the numbers of keys with small counts give no sound estimate, as in
    very small training texts, half a count is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array(spectrum, float)
    plain = (r - 0.5) / r
    if not n.all():
        return np.array([0.0, *plain])
    top = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
    kept = ((r + 1) * n[1:] / (r * n[:-1]) - top) / (1 - top) if top != 1 else plain
    return np.array([0.0, *np.where((kept > 0) & (kept < 1), kept, plain)])


_BATCH = "batch long, ids binary, training binary, sizes binary, words binary, tokens binary, lower binary, sums binary"
_ASKED = "shard int, batch long, keys binary, contexts binary, context binary, counts binary, lower binary"
_ANSWER = "batch long, shard int, counts binary, small binary, rest binary, spectrum array<long>, crowded binary, frequent binary"
_SUMS = "key long, n_tokens double, n_known double, base_score double, score double"


def _rows(schema: str, rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts as tokens: places in a list of the batch's distinct words."""
    for n, batch in enumerate(arrow.pieces(batches, TEXTS_AT_ONCE)):
        parts, sizes = [], []
        for part in arrow.pieces(iter([batch])):
            for text in arrow.utf8(part.column("text")):
                found = arrow.hashes(arrow.words(text))
                sizes.append(len(found) + 2)
                parts += [[START], found, [END]]
        if not sizes:
            continue
        words, tokens = np.unique(np.concatenate(parts).astype(np.uint64), return_inverse=True)
        ids = batch.column("key").to_numpy(zero_copy_only=False).astype(np.int64)
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        row = [ids, training, np.array(sizes, np.int64), words, tokens.astype(np.uint32), np.ones(len(tokens) - len(sizes), np.float32), np.zeros(0)]
        names = [c.split()[0] for c in _BATCH.split(", ")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() << 32 | n], pa.int64()), *(pa.array([_pack(x)], pa.binary()) for x in row)], names)


@dataclasses.dataclass
class Level:
    """Sequences of ``length`` tokens; ``crowded`` contexts are spread over all shards."""

    length: int
    shards: int
    crowded: np.ndarray
    # Known once all are counted.
    part: np.ndarray = None
    small: np.ndarray = None
    rest: np.ndarray = None
    tokens: int = 0
    types: int = 0

    def each(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of a batch the sequence it ends, its context, and its probability in the shorter context."""
        own, tokens = _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.uint32)
        words, lower = own[tokens], _unpack(row["lower"], np.float32)
        begins = words == START
        keys, contexts = words, np.zeros_like(words)
        for _ in range(self.length - 1):
            contexts = np.concatenate([keys[:1], keys[:-1]])
            mixed = (contexts ^ (contexts >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            keys = np.where(begins, START, mixed ^ (mixed >> np.uint64(32)))
        # Without a context a word has one probability in all places.
        return keys[~begins], contexts[~begins], lower[tokens[~begins]] if self.length == 2 else lower

    def shard(self, keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Where each sequence is counted."""
        by = np.where(np.isin(contexts, self.crowded), keys, contexts)
        return (((by * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(self.shards)).astype(np.int64)

    def deal(self, keys: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each shard its sequences' places, their distinct contexts, and which of these each has."""
        shard = self.shard(keys, contexts)
        # Small integers are sorted by counting.
        order = np.argsort(shard.astype(np.min_scalar_type(self.shards)), kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else ():
            own, _, which = _distinct(contexts[at])
            yield int(shard[at[0]]), at, own, which

    def ask(self, batches: Iterator[pa.RecordBatch], turn: int, turns: int) -> Iterator[pa.RecordBatch]:
        """What a batch has of each sequence in training, and the probability of its last token in the shorter context.

        Each of the turns asks shards of its own.
        """
        names = [c.split()[0] for c in _ASKED.split(", ")]
        for row in (r for batch in batches for n in range(batch.num_rows) for r in batch.slice(n, 1).to_pylist()):
            every, before, lower = self.each(row)
            mine = np.flatnonzero(self.shard(every, before) % turns == turn)
            training = np.repeat(_unpack(row["training"], bool), _unpack(row["sizes"], np.int64) - 1)
            keys, first, place = _distinct(every[mine])
            contexts, lower = before[mine][first], lower[mine][first]
            counts = np.bincount(place, training[mine], len(keys)).astype(np.uint32)
            for shard, at, own, which in self.deal(keys, contexts):
                packed = [keys[at], own, which.astype(np.uint32), counts[at], lower[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([row["batch"]], pa.int64()), *(pa.array([_pack(x)], pa.binary()) for x in packed)], names)

    def answer(self, asked: pd.DataFrame) -> pd.DataFrame:
        """Each batch's sequences with their counts in all batches, and what else follows their contexts."""
        columns = {"keys": np.uint64, "contexts": np.uint64, "context": np.uint32, "counts": np.uint32, "lower": np.float32}
        parts = {name: [_unpack(x, kind) for x in asked[name]] for name, kind in columns.items()}
        keys, first, place = _distinct(np.concatenate(parts["keys"]))
        counts = np.bincount(place, np.concatenate(parts["counts"])).astype(np.int64)
        contexts, _, which = _distinct(np.concatenate(parts["contexts"]))
        starts = np.cumsum([0, *map(len, parts["contexts"])])
        own = which[np.concatenate([c + start for c, start in zip(parts["context"], starts)])[first]]
        # For each context the number of its tokens, and of its sequences with each small count.
        small = np.stack([np.bincount(own, counts if r == 0 else counts == r, len(contexts)) for r in range(DISCOUNTED + 1)])
        lower = np.concatenate(parts["lower"])[first] * (counts > 0) if self.length > 1 else np.zeros(len(keys))
        rest = 1 - np.bincount(own, lower, len(contexts))
        out, done = [], 0
        for batch, asks, start, end in zip(asked["batch"], parts["keys"], starts, starts[1:]):
            at = which[start:end]
            out.append((batch, asked["shard"].iloc[0], _pack(counts[place[done : done + len(asks)]].astype(np.uint32)),
                        _pack(small[:, at].astype(np.uint32).ravel()), _pack(rest[at].astype(np.float32)), None, None, None))
            done += len(asks)
        spectrum = [int((counts == r).sum()) for r in range(1, DISCOUNTED + 2)] + [int((counts > 0).sum()), int(counts.sum())]
        spread = np.isin(contexts, self.crowded)
        # At most twenty can have a twentieth of the shard's tokens.
        often = (counts > 0) & (counts * 20 >= counts.sum())
        out.append((None, asked["shard"].iloc[0], None, None, None, spectrum,
                    _pack(np.stack([contexts[spread].view(np.float64), *small[:, spread], 1 - rest[spread]]).ravel()),
                    _pack(np.stack([keys[often], counts[often].astype(np.uint64)]).ravel())))
        return _rows(_ANSWER, out).astype({"batch": "Int64"})

    def close(self, answers: DataFrame) -> np.ndarray:
        """Take over what holds for all shards; returns the contexts that crowd the next length."""
        rows = answers.where("batch IS NULL").select("spectrum", "crowded", "frequent").collect()
        *spectrum, self.types, self.tokens = np.sum([r["spectrum"] for r in rows], axis=0).tolist() if rows else [0] * (DISCOUNTED + 3)
        self.part = discounts(spectrum)
        self.small, self.rest = np.zeros((DISCOUNTED + 1, len(self.crowded))), np.ones(len(self.crowded))
        for row in rows:
            keys, *small, lower = _unpack(row["crowded"], np.float64).reshape(DISCOUNTED + 3, -1)
            at = np.searchsorted(self.crowded, keys.view(np.uint64))
            self.small[:, at] += small
            self.rest[at] -= lower
        often = [_unpack(r["frequent"], np.uint64).reshape(2, -1) for r in rows]
        keys, counts = np.concatenate(often, axis=1) if often else np.zeros((2, 0), np.uint64)
        # The start of a text is a context that no sequence ends with.
        return np.unique(np.append(keys[counts > CROWDED * self.tokens / self.shards], START))

    def probabilities(self, row: dict, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """For each token of a batch the count of the sequence it ends, and its probability."""
        every, before, lower = self.each(row)
        keys, first, place = _distinct(every)
        contexts, lower = before[first], lower[first].astype(float)
        counts, found = np.zeros(len(keys), np.int64), np.zeros(len(keys))
        by_shard = {a.shard: a for a in answers.itertuples()}
        for shard, at, own, which in self.deal(keys, contexts):
            answer = by_shard[shard]
            small = _unpack(answer.small, np.uint32).reshape(DISCOUNTED + 1, -1).astype(float)
            rest = _unpack(answer.rest, np.float32).astype(float)
            spread = np.isin(own, self.crowded)
            whole = np.searchsorted(self.crowded, own[spread])
            small[:, spread], rest[spread] = self.small[:, whole], self.rest[whole]
            kept = small[0] - (np.arange(1, DISCOUNTED + 1) * (1 - self.part[1:])) @ small[1:]
            # Half a count is left to the others where discounting leaves less.
            among = np.maximum(small[0], kept + 0.5)
            weight = np.where(small[0] > 0, (1 - kept / among) / np.maximum(rest, 1e-12), 1.0)
            n = counts[at] = _unpack(answer.counts, np.uint32)
            seen = np.where(n <= DISCOUNTED, self.part[np.minimum(n, DISCOUNTED)], 1.0) * n / among[which]
            found[at] = np.where(n > 0, seen, weight[which] * lower[at])
        return counts[place], found[place]

    def advance(self, held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The batch with its tokens' probabilities at this length, and the sums by text that words alone give."""
        row = held.iloc[0].to_dict()
        counts, found = self.probabilities(row, answers)
        if self.length == 1:
            sizes = _unpack(row["sizes"], np.int64) - 1
            text = np.repeat(np.arange(len(sizes)), sizes)
            base = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))
            row["sums"] = _pack(np.concatenate([np.bincount(text, x, len(sizes)) for x in (counts > 0, base)]))
            words, tokens = _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.uint32)
            by_word = np.zeros(len(words))
            by_word[tokens[words[tokens] != START]] = found
            found = by_word
        return pd.DataFrame([row | {"lower": _pack(found.astype(np.float32))}])

    def finish(self, held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The sums of each text of a batch."""
        row = held.iloc[0].to_dict()
        sizes = _unpack(row["sizes"], np.int64) - 1
        text = np.repeat(np.arange(len(sizes)), sizes)
        score = np.bincount(text, np.log10(self.probabilities(row, answers)[1]), len(sizes))
        known, base = _unpack(row["sums"], np.float64).reshape(2, -1)
        return _rows(_SUMS, list(zip(_unpack(row["ids"], np.int64), sizes.astype(float), known, base, score)))


class _Steps:
    """Tables that one run keeps in a folder of its own until they have been used."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root = spark, f"{checkpoint_dir(spark)}/scores-{uuid.uuid4().hex}"

    def store(self, name: str, parts: Iterator[DataFrame]) -> DataFrame:
        """All parts as one table, written one after another."""
        for part in parts:
            part.write.mode("append").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(part.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run has written."""
        fs, path = filesystem_path(self.spark, f"{self.root}/{name}")
        fs.delete(path, True)


def _sums(rows: DataFrame, steps: _Steps, shards: int) -> tuple[DataFrame, int]:
    """The sums of each text, and the number of training tokens."""
    held = steps.store("held-0", [rows.mapInArrow(_read, _BATCH)])
    # All words follow the one empty context.
    crowded, tokens = np.zeros(1, np.uint64), 0
    for length in range(1, ORDER + 1):
        turns = TURNS if length > 1 else 1
        level = Level(length, shards * turns, crowded)
        answers = steps.store(f"answers-{length}", (
            held.mapInArrow(lambda batches, turn=turn: level.ask(batches, turn, turns), _ASKED).groupBy("shard").applyInPandas(
                lambda asked: level.answer(asked), _ANSWER) for turn in range(turns)))
        crowded = level.close(answers)
        tokens = level.tokens
        step, schema = (level.advance, _BATCH) if length < ORDER else (level.finish, _SUMS)
        found = steps.store(f"held-{length}", (
            own.groupBy("batch").cogroup(other.groupBy("batch")).applyInPandas(lambda a, b: step(a, b), schema)
            for own, other in (
                (t.where(F.col("batch").isNotNull() & (F.pmod(F.xxhash64("batch"), F.lit(turns)) == turn)) for t in (held, answers))
                for turn in range(turns))))
        steps.drop(f"held-{length - 1}")
        steps.drop(f"answers-{length}")
        held = found
    return held, tokens


def score(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """``key, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Learns from the whole texts of all rows where ``held_out`` is false and
    scores all rows. Tokens are words in lower case and one end for each
    text; a null text is empty. ``score`` is the model's base-10 logarithm of
    the text's probability, ``base_score`` that of single tokens with half a
    count added, and ``n_known`` counts the tokens seen in training. Rows
    that share a key count as one text in their sums; null keys are left out.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spark = docs.sparkSession
    steps = _Steps(spark)
    with shuffles_go_when_used(spark):
        sums, tokens = _sums(rows, steps, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sums = sums.groupBy("key").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("n_tokens", "n_known")), *(F.sum(c).alias(c) for c in ("base_score", "score")))
    folds = rows.select("key", "held_out").distinct()
    return folds.join(sums, "key").select(
        F.col("key").alias(key), F.col("held_out").alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
