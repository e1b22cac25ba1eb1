"""A stored quarantine of rejected rating lines, and repairing those wrong only in form."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas as S
from cinerank import session
from cinerank import sources as R
from cinerank.functions.text import CONTROL_AND_SPACE, ascii_digits
from cinerank.plans import merge as M
from cinerank.sources import manifests

_ROWS = "file string, offset long, line string, reason string"

# Unicode's white space beyond ASCII, besides U+2000 to U+200A.
_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def add(spark: SparkSession, root: str, rejects: DataFrame) -> None:
    """Add ``file, offset, line, reason`` rows to the quarantine at ``root``, which may be new."""
    number, content = manifests.latest(spark, root)
    folder = manifests.new_folder(root, "rejects")
    rejects.select("file", "offset", "line", "reason").write.parquet(folder)
    manifests.commit(spark, root, number, {"folders": [*(content or {"folders": []})["folders"], folder[len(root) + 1 :]]})


def read(spark: SparkSession, root: str) -> DataFrame:
    """``file, offset, line, reason`` of all lines in the quarantine at ``root``."""
    _, content = manifests.latest(spark, root)
    if content is None:
        raise FileNotFoundError(f"no quarantine under {root}")
    return spark.read.schema(_ROWS).parquet(*(f"{root}/{folder}" for folder in content["folders"]))


def repaired(line: Column) -> Column:
    """A rating line in the form the exports should have.

    Unicode digits become ASCII, tabs and semicolons commas; fields lose the white
    space around them, and the two ids a fraction of zeros.
    """
    fields = F.split(F.translate(ascii_digits(line), "\t;", ",,"), ",")

    def form(value: Column, place: Column) -> Column:
        value = F.btrim(value, F.lit(CONTROL_AND_SPACE + _SPACES))
        return F.when(place < 2, F.regexp_replace(value, r"^([+-]?[0-9]+)\.0+\z", "$1")).otherwise(value)

    return F.array_join(F.transform(fields, form), ",")


def replay(spark: SparkSession, root: str, favorites: str) -> DataFrame:
    """Move repaired lines from the quarantine at ``root`` to the table at ``favorites``.

    Returns ``file, offset, user_id, movie_id, rating, moves_favorite`` for each
    repaired line; the last is true if all of them together change its user's
    favorite. Lines that can't be repaired stay. The favorites come first: a replay
    that stops between the two repeats, next time, what changes nothing. So does a
    second replay.
    """
    number, _ = manifests.latest(spark, root)
    lines = read(spark, root).withColumnsRenamed({"line": "original"}).withColumn("line", repaired(F.col("original")))
    tried = R.classify_ratings(lines).checkpoint()
    accepted = F.col("outcome") == F.lit(S.ACCEPTED)
    changes = M.merge_ratings(spark, favorites, tried.where(accepted))
    folder = manifests.new_folder(root, "rejects")
    tried.where(~accepted).select("file", "offset", F.col("original").alias("line"), "reason").write.parquet(folder)
    manifests.commit(spark, root, number, {"folders": [folder[len(root) + 1 :]]})
    moved = changes.select("user_id", (~F.col("movie_id").eqNullSafe(F.col("previous_movie_id"))).alias("moves_favorite"))
    return tried.where(accepted).join(moved, "user_id").select("file", "offset", "user_id", "movie_id", "rating", "moves_favorite")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store favorites and rejected lines of all rating files, then repair and replay the latter."""
    lines = R.load(spark, data_dir, S.RATING_LINES)
    favorites = M.new_table(spark)
    M.create_table(spark, favorites, lines)
    root = os.path.join(session.checkpoint_dir(spark), f"quarantine-{uuid.uuid4().hex}")
    add(spark, root, R.rejected_ratings(lines))
    return replay(spark, root, favorites)
