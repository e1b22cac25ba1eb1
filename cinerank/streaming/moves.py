"""Favorites that move while rating files land, and the likes that move with them.

Spark's state store keeps each user's best rating so far. Every line that gives a
user another favorite leaves one row in the table of moves, once, whatever the
stream was cut into and however often it was stopped. A second stream reads that
table and keeps the likes of each movie: one less for the favorite of before, one
more for the new. So a report never has to count the favorites again.

All state lives below one root folder::

    root/moves        the table of moves
    root/likes        likes per movie, newest by manifest
    root/_following   progress and state of both streams
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinerank import operators as O
from cinerank import sources as R
from cinerank.operators.favorites import eligible
from cinerank.sources import manifests
from cinerank.streaming.ratings import rating_stream

MOVES_SCHEMA = "file string, offset long, user_id long, previous_movie_id long, movie_id long"
LIKES_SCHEMA = "movie_id long, likes long"


# Users are dealt into so many groups; each keeps the best ratings of its users together.
GROUPS = 256

_BEST = np.dtype([("user_id", "i8"), ("rating", "f8"), ("movie_id", "i8")])


def _improving(lines: pd.DataFrame) -> pd.DataFrame:
    """The lines that are better than all earlier ones of their user, by user and time.

    No other line can move a favorite, whatever lines are still to come.
    """
    lines = lines.sort_values(["user_id", "landed", "file", "offset"], ignore_index=True)
    user, rating, movie = (lines[name].to_numpy() for name in _BEST.names)
    # Places in the order of favorites: higher rating, then smaller movie id.
    order = np.lexsort((movie, -rating))
    place = np.zeros(len(lines), np.int64)
    place[order[1:]] = np.cumsum((np.diff(movie[order]) != 0) | (rating[order[1:]] != rating[order[:-1]]))
    best = pd.Series(place).groupby(user).cummin().to_numpy()
    better = np.ones(len(lines), bool)
    better[1:] = (user[1:] != user[:-1]) | (place[1:] < best[:-1])
    return lines[better]


def _stored(best: np.ndarray, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each user has a best rating yet, and that rating; ``best`` is in the order of users."""
    if not len(best):
        return np.zeros(len(users), bool), np.zeros(len(users), _BEST)
    found = best[np.minimum(np.searchsorted(best["user_id"], users), len(best) - 1)]
    return found["user_id"] == users, found


def _moves(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of a group of users that move a favorite; the state is each user's best rating and its movie."""
    best = np.frombuffer(state.get[0] if state.exists else b"", _BEST)
    lines = None
    for part in parts:
        if part.empty:
            continue
        # Most lines are no better than what their user has, and need no sorting.
        user, rating, movie = (part[name].to_numpy() for name in _BEST.names)
        known, old = _stored(best, user)
        part = part[~known | (rating > old["rating"]) | ((rating == old["rating"]) & (movie < old["movie_id"]))]
        lines = _improving(part if lines is None else pd.concat([lines, part]))
    if lines is None:
        return
    user, movie = lines["user_id"].to_numpy(), lines["movie_id"].to_numpy()
    first, last = np.ones(len(lines), bool), np.ones(len(lines), bool)
    first[1:] = last[:-1] = user[1:] != user[:-1]
    known, old = _stored(best, user)
    previous = np.where(first, old["movie_id"], np.roll(movie, 1))
    moved = (first & ~known) | (movie != previous)

    new = lines[list(_BEST.names)][last].to_records(index=False).astype(_BEST)
    best = np.concatenate([best[~np.isin(best["user_id"], new["user_id"])], new])
    state.update((best[np.argsort(best["user_id"])].tobytes(),))
    lines = lines.assign(previous_movie_id=pd.arrays.IntegerArray(previous, first & ~known))
    yield lines[moved][["file", "offset", "user_id", "previous_movie_id", "movie_id"]]


def favorite_moves(lines: DataFrame) -> DataFrame:
    """``file, offset, user_id, previous_movie_id, movie_id`` for each line of a stream that moves a favorite.

    Within a batch lines count in the order of ``landed``, ``file`` and ``offset``.
    A first favorite has no previous one. Copies of a line change nothing.
    """
    ratings = R.classify_ratings(lines).where(F.col("user_id").isNotNull() & eligible())
    users = F.pmod(F.hash("user_id"), F.lit(GROUPS)).alias("users")
    return ratings.select(users, "user_id", "landed", "file", "offset", "rating", "movie_id").groupBy("users").applyInPandasWithState(
        _moves, MOVES_SCHEMA, "best binary", "append", GroupStateTimeout.NoTimeout)


def _run(writer, processing_time: str | None) -> StreamingQuery:
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def start_moves(lines: DataFrame, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Start adding the moves of ``lines``, from :func:`rating_stream`, to the table below ``root``."""
    writer = favorite_moves(lines).writeStream.format("parquet").option("path", f"{root}/moves")
    return _run(writer.option("checkpointLocation", f"{root}/_following/moves"), processing_time)


def start_likes(spark: SparkSession, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the likes per movie of the moves below ``root``, of which there must be a table."""
    moves = spark.readStream.schema(MOVES_SCHEMA).parquet(f"{root}/moves")
    signed = F.array(F.struct("movie_id", F.lit(1).alias("by")), F.struct(F.col("previous_movie_id").alias("movie_id"), F.lit(-1).alias("by")))
    likes = moves.select(F.inline(signed)).where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.sum("by").alias("likes"))

    def store(counts: DataFrame, _: int) -> None:
        number, _ = manifests.latest(spark, f"{root}/likes")
        folder = manifests.new_folder(f"{root}/likes", "counts")
        counts.where("likes > 0").write.parquet(folder)
        manifests.commit(spark, f"{root}/likes", number, {"folder": folder.rsplit("/", 1)[1]})

    writer = likes.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/_following/likes").foreachBatch(store)
    return _run(writer, processing_time)


def follow_moves(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = 1) -> None:
    """Add the moves of every file landed so far to the table below ``root``, then stop."""
    start_moves(rating_stream(spark, landing, max_files_per_trigger), root).awaitTermination()


def follow_likes(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = 1) -> None:
    """Bring moves and likes up to every file landed so far, then stop."""
    follow_moves(spark, landing, root, max_files_per_trigger)
    start_likes(spark, root).awaitTermination()


def read_moves(spark: SparkSession, root: str) -> DataFrame:
    """The moves below ``root``, of all batches that are complete."""
    return spark.read.schema(MOVES_SCHEMA).parquet(f"{root}/moves")


def current_like_counts(spark: SparkSession, root: str, titles: DataFrame) -> DataFrame:
    """``title, like_count`` for titles with at least one like.

    ``titles`` is a title map such as :func:`cinerank.streaming.catalog_titles`
    gives. It may come late or change: the likes are kept by movie.
    """
    _, found = manifests.latest(spark, f"{root}/likes")
    if found is None:
        return spark.createDataFrame([], "title string, like_count long")
    likes = spark.read.schema(LIKES_SCHEMA).parquet(f"{root}/likes/{found['folder']}")
    return likes.join(titles, "movie_id").groupBy("title").agg(F.sum("likes").alias("like_count"))


def current_like_groups(spark: SparkSession, root: str, titles: DataFrame) -> DataFrame:
    """``like_count, titles``: the like groups of the current counts."""
    return O.titles_by_like_count(current_like_counts(spark, root, titles))
