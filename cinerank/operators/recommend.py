"""Movies that users have not rated yet and will probably like.

The ratings of all users are factorized: every user and every movie gets a short
vector, and the product of two vectors comes near the rating. Users are then
compared with the catalog in blocks. Users of like taste share a bound on what each
movie can be worth to them, so that they meet only the movies that may be among their
best, and a block hands on nothing but each user's best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.ordering import with_positions
from cinerank.operators.scores import rated_movies

FACTORS = 10
REGULARIZATION = 0.1
ROUNDS = 10
# Ratings above the scale's end count as its end; a huge one would spoil every vector.
TOP_RATING = 5.0
RATINGS_PER_BLOCK = 2_000_000
# Users and movies that one task compares at a time, and in how many parts the movies come.
USERS_PER_BLOCK = 20_000
MOVIES_PER_BLOCK = 200_000
MOVIE_PARTS = 4
# Users of like taste that share a bound, and movies they meet at once.
USERS_ALIKE = 256
MOVIES_AT_ONCE = 1_024
# Stands for all rated movies that the catalog lacks, so that each user has a vector.
UNLISTED = 0


def recommended_movies(ratings: DataFrame, catalog: DataFrame, count: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, predicted_rating``: the ``count`` best movies for each user.

    ``ratings`` come from :func:`cinerank.sources.timed_ratings`. Users need a rating
    above zero and finite. They get movies of ``catalog`` that someone gave such a
    rating and that they have not rated themselves, with any value; all of them if
    there are fewer than ``count``. Equal predictions go by movie id.
    """
    pairs = rated_movies(ratings).checkpoint()
    counting = pairs.where("rating IS NOT NULL")
    users = with_positions(counting.select("user_id").distinct(), "user_id", "user").checkpoint()
    listed = catalog.select("movie_id").distinct().join(counting, "movie_id", "left_semi")
    movies = with_positions(listed, "movie_id", "movie").checkpoint()
    known = pairs.join(users, "user_id").join(movies, "movie_id", "left").select(
        F.col("user").cast("int"), F.coalesce("movie", F.lit(UNLISTED)).cast("int").alias("movie"),
        F.least("rating", F.lit(TOP_RATING)).alias("rating")).checkpoint()
    if not known.head(1):
        return ratings.sparkSession.createDataFrame([], "user_id long, rank long, movie_id long, predicted_rating double")

    blocks = max(10, known.count() // RATINGS_PER_BLOCK)
    # With a checkpoint in each round, only the last round's shuffle files are kept.
    factorize = ALS(
        rank=FACTORS, regParam=REGULARIZATION, maxIter=ROUNDS, seed=1, numUserBlocks=blocks, numItemBlocks=blocks,
        checkpointInterval=1, userCol="user", itemCol="movie", ratingCol="rating")
    best = _unrated(factorize.fit(known.where("rating IS NOT NULL")), known, count)
    return best.join(users, "user").join(movies, "movie").select("user_id", "rank", "movie_id", "predicted_rating")


def _unrated(model: ALSModel, known: DataFrame, count: int) -> DataFrame:
    """``user, movie, predicted_rating, rank``: each user's ``count`` best movies outside ``known``."""
    rated = known.groupBy(F.col("user").alias("id")).agg(F.collect_list("movie").alias("rated"))
    parts = -(-model.userFactors.count() // USERS_PER_BLOCK)
    users = model.userFactors.join(rated, "id").repartition(parts, "id").mapInArrow(_user_block, "users binary, tastes binary, rated binary, ends binary")
    listed = model.itemFactors.where(F.col("id") != UNLISTED).repartition(MOVIE_PARTS, "id")
    movies = listed.mapInArrow(_movie_blocks, "movies binary, traits binary").hint("shuffle_replicate_nl")
    found = users.crossJoin(movies).mapInArrow(lambda pairs: _compare(pairs, count), "user int, movie int, predicted float")
    order = Window.partitionBy("user").orderBy(F.desc("predicted"), "movie")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= count)
    return ranked.select("user", "movie", F.col("predicted").cast("double").alias("predicted_rating"), "rank")


def _packed(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().astype(np.float32)


def _user_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All users of a partition as one row, with their vectors and the movies they have rated."""
    found = [(b.column("id").to_numpy(), _vectors(b), b.column("rated").flatten().to_numpy(), b.column("rated").value_lengths().to_numpy())
             for b in batches if b.num_rows]
    if found:
        users, tastes, rated, sizes = map(np.concatenate, zip(*found))
        yield _packed(["users", "tastes", "rated", "ends"], users, tastes, rated, np.cumsum(sizes, dtype=np.int64))


def _movie_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Movies with their vectors, as rows of bounded size."""
    held, rows = [], 0
    for batch in batches:
        held.append((batch.column("id").to_numpy(), _vectors(batch)))
        rows += batch.num_rows
        if rows >= MOVIES_PER_BLOCK:
            yield _packed(["movies", "traits"], *map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield _packed(["movies", "traits"], *map(np.concatenate, zip(*held)))


def _compare(pairs: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """``user, movie, predicted``: the best of each block of movies for each user of a block."""
    for batch in pairs:
        for n in range(batch.num_rows):
            row = {name: batch.column(name)[n].as_buffer() for name in batch.schema.names}
            users, movies, rated = (np.frombuffer(row[name], np.int32) for name in ("users", "movies", "rated"))
            tastes, traits = (np.frombuffer(row[name], np.float32).reshape(-1, FACTORS) for name in ("tastes", "traits"))
            ends = np.frombuffer(row["ends"], np.int64)
            place = np.argsort(movies)
            movies, traits = movies[place], traits[place]
            # What users have rated, as places in the block.
            at = np.minimum(np.searchsorted(movies, rated), len(movies) - 1)
            here = movies[at] == rated
            owner, at = np.repeat(np.arange(len(users)), np.diff(ends, prepend=0))[here], at[here]
            starts = np.searchsorted(owner, np.arange(len(users) + 1))
            for alike in _alike(tastes):
                sizes = starts[alike + 1] - starts[alike]
                own = np.repeat(starts[alike] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                user, movie, predicted = best_products(tastes[alike], traits, np.repeat(np.arange(len(alike)), sizes), at[own], count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(users[alike][user]), pa.array(movies[movie]), pa.array(predicted)], ["user", "movie", "predicted"])


def _alike(tastes: np.ndarray) -> Iterator[np.ndarray]:
    """Places of vectors in groups of like direction, halved along the axis on which they differ most."""
    directions = tastes / np.maximum(np.linalg.norm(tastes, axis=1, keepdims=True), 1e-30)
    waiting = [np.arange(len(tastes))]
    while waiting:
        group = waiting.pop()
        if len(group) <= USERS_ALIKE:
            yield group
            continue
        _, axes = np.linalg.eigh(np.cov(directions[group].T))
        order = np.argpartition(directions[group] @ axes[:, -1], len(group) // 2)
        waiting += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]


def best_products(
    users: np.ndarray, movies: np.ndarray, rater: np.ndarray, rated: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of users and movies with the ``count`` highest products for each user, and these products.

    Pairs of ``rater`` and ``rated`` are left out. Movies come in the order of a bound
    on their product with any of the users, scaled to length 1: the part along the
    users' common direction, and at most the product of the lengths of what is left of
    both. Once the bound is below what all users have, no later movie can be better.
    """
    length = np.maximum(np.linalg.norm(users, axis=1, keepdims=True), 1e-30)
    scaled = users / length
    centre = scaled.mean(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-30)
    along, common = scaled @ centre, movies @ centre
    across = np.sqrt(np.maximum((movies * movies).sum(axis=1) - common * common, 0))
    bound = np.maximum(common * along.min(), common * along.max()) + across * np.linalg.norm(scaled - np.outer(along, centre), axis=1).max()
    # Single precision may round a product up.
    bound += 1e-5 * (np.abs(common) + across)

    left = np.argpartition(-bound, MOVIES_AT_ONCE) if len(bound) > MOVIES_AT_ONCE else np.arange(len(bound))
    turn = np.full(len(movies), -1)
    least = np.full(len(users), np.finfo(np.float32).min)
    found = (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))
    first = True
    while len(left):
        now, left = left[:MOVIES_AT_ONCE], left[MOVIES_AT_ONCE:]
        products = scaled @ movies[now].T
        turn[now] = np.arange(len(now))
        known = turn[rated] >= 0
        products[rater[known], turn[rated[known]]] = -np.inf
        turn[now] = -1
        if first and len(now) > count:
            least = np.maximum(least, -np.partition(-products, count - 1, axis=1)[:, count - 1])
        user, at = np.divmod(np.flatnonzero(products >= least[:, None]), len(now))
        if len(user):
            user, movie, product = (np.concatenate(x) for x in zip(found, (user, now[at], products[user, at])))
            order = np.lexsort((movie, -product, user))
            user, movie, product = user[order], movie[order], product[order]
            rank = np.arange(len(user)) - np.searchsorted(user, user)
            found = tuple(x[rank < count] for x in (user, movie, product))
            last = rank == count - 1
            least[user[last]] = product[last]
        left = left[bound[left] >= least.min()]
        if first:
            left, first = left[np.argsort(-bound[left])], False
    user, movie, _ = found
    return user, movie, np.einsum("ij,ij->i", users[user], movies[movie], dtype=float).astype(np.float32)
