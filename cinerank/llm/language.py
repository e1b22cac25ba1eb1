"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a text, most frequent
first. A document gets the language whose profile is nearest to its own by
out-of-place distance: the sum, over the document's n-grams, of how many
places each stands off its place in the language's profile. N-grams missing
there count the profile's full length.
"""

from __future__ import annotations

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm import arrow

UNDETERMINED = "und"
PROFILE_LENGTH = 300

# Letters whose n-grams are counted at a time, which bounds a task's memory.
AT_ONCE = 1 << 20

POINT_BITS = 21  # every code point fits
SPACE = ord(" ")


@functools.cache
def _letters() -> np.ndarray:
    # For every code point, whether it is a letter.
    return np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool)


def _marked(text: str) -> np.ndarray:
    """The code points of the words in lower case, with one space before, between and after them."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    kept = letter.copy()
    kept[:-1] |= letter[1:]
    kept[-1] = True
    return np.where(letter, points, np.uint32(SPACE))[kept]


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters, each packed into an integer, and how often each occurs."""
    points = _marked(text)
    parts = []
    for start in range(0, len(points), AT_ONCE):
        one = points[start : start + AT_ONCE + 2].astype(np.int64)
        two = one[:-1] << POINT_BITS | one[1:]
        three = two[:-1] << POINT_BITS | one[2:]
        first = one[:AT_ONCE]
        # A space stands at the ends of an n-gram only.
        found = np.concatenate([first[first != SPACE], two[:AT_ONCE], three[one[1:-1] != SPACE]])
        parts.append(np.unique(found, return_counts=True))
    return parts[0] if len(parts) == 1 else _summed(parts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def _joined(texts: list[str]) -> Iterator[str]:
    # Many texts as few, each of about AT_ONCE letters at most unless one text is longer.
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= AT_ONCE:
            yield " ".join(held)
            held, size = [], 0
    yield " ".join(held)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, gram, rank``: the profile of every language in ``docs``.

    Counts cover the whole text of every row; rows without a language or a
    text are left out. Equal counts rank shorter n-grams first, then by code point.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = defaultdict(list)
            for part in arrow.pieces(iter([batch])):
                own = defaultdict(list)
                for name, value in zip(part.column("lang").to_pylist(), arrow.strings(part.column("text"))):
                    own[name].append(value)
                for name, values in own.items():
                    seen[name].append(_summed([_counts(text) for text in _joined(values)]))
            for name, parts in seen.items():
                grams, n = _summed(parts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(n)), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
    return ranked.where(F.col("rank") < PROFILE_LENGTH).select("lang", "gram", "rank")


class Profiles:
    """The ranks of every profiled n-gram in every language."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.ranks = np.full((len(self.grams), len(self.languages)), -1)
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, gram), self.languages.index(lang)] = rank

    def nearest(self, text: str) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the largest possible."""
        grams, counts = _counts(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        off = np.where(ranks < 0, PROFILE_LENGTH, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return self.languages[best], 1 - float(off[best]) / (PROFILE_LENGTH * len(own))


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text") -> DataFrame:
    """``row, lang_pred, score`` for every row of ``docs``, from its whole text.

    ``row`` holds the other columns. ``profiles`` comes from :func:`learn`; it
    has at most ``PROFILE_LENGTH`` rows a language and is sent to every task.
    A null text, one without letters, or an empty ``profiles`` gives ``und``
    and 0.
    """
    known = Profiles([tuple(r) for r in profiles.select("lang", "gram", "rank").collect()])
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    rows = docs.select(others.alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.pieces(batches):
            found = [known.nearest(t) for t in arrow.strings(batch.column("text"))]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), langs, scores], ["row", "lang_pred", "score"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language; without any profile, all whose text has a letter."""
    profiles = profiles.checkpoint()
    if profiles.isEmpty():
        return docs.where(F.col(text).rlike(r"\p{L}"))
    # The text is among the columns that come back with the row.
    copied = docs.withColumn("_text", F.col(text))
    return identify(copied, profiles, "_text").where(F.col("lang_pred") != UNDETERMINED).select("row.*")
