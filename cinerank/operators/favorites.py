"""Favorite movie per user: the arg-max of each user's ratings.

Only ratings greater than zero and not NaN can win; equal top ratings go to
the smallest movie id, so the result does not depend on input order or
partitioning. A user whose accepted ratings hold no such rating keeps a row
with a NULL ``movie_id``.

All aggregations here group by user and combine map-side before the
shuffle, so a heavy account with a large share of all rows costs one
partial row per input partition rather than one oversized task.

Rows with a NULL user id stand for lines that were not accepted: they fall
into one group that is discarded after the aggregation, by a condition on
an aggregated value. Filtering them out beforehand would be pushed by the
optimizer into the line tokenization and run it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def eligible(rating: str = "rating", movie_id: str = "movie_id") -> Column:
    """True for ratings that can make a movie a favorite."""
    r = F.col(rating)
    return (r > 0) & ~F.isnan(r) & F.col(movie_id).isNotNull()


def _users(user_id: str) -> Column:
    # Non-zero for real users, zero for the group of NULL (not accepted) rows.
    return F.count(F.col(user_id)).alias("_n")


def _best(rating: str, movie_id: str) -> Column:
    # The smallest (-rating, movie_id) pair is the highest rating with the
    # smallest id among equal ratings; NULL for ineligible rows is ignored.
    pair = F.struct((-F.col(rating)).alias("neg_rating"), F.col(movie_id).alias("movie_id"))
    return F.min(F.when(eligible(rating, movie_id), pair))


def favorite_per_user(
    ratings: DataFrame,
    user_id: str = "user_id",
    movie_id: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """``user_id, movie_id``: one row per user with the id of their favorite.

    Repeated rows do not change an arg-max, so ``ratings`` need not be
    de-duplicated first.
    """
    return (
        ratings.groupBy(user_id)
        .agg(_best(rating, movie_id).alias("_best"), _users(user_id))
        .where(F.col("_n") > 0)
        .select(F.col(user_id).alias("user_id"), F.col("_best.movie_id").alias("movie_id"))
    )


def favorites_with_rating(
    ratings: DataFrame,
    user_id: str = "user_id",
    movie_id: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """``user_id, movie_id, rating, ratings``: favorite, winning rating and row count.

    ``ratings`` counts every input row of the user, so pass one row per
    source line.
    """
    return (
        ratings.groupBy(user_id)
        .agg(_best(rating, movie_id).alias("_best"), F.count(F.col(user_id)).alias("ratings"))
        .where(F.col("ratings") > 0)
        .select(
            F.col(user_id).alias("user_id"),
            F.col("_best.movie_id").alias("movie_id"),
            (-F.col("_best.neg_rating")).alias("rating"),
            "ratings",
        )
    )


def users_without_favorite(ratings: DataFrame, user_id: str = "user_id") -> DataFrame:
    """``user_id, ratings`` for users none of whose ratings can win."""
    return (
        favorites_with_rating(ratings, user_id=user_id)
        .where(F.col("movie_id").isNull())
        .select("user_id", "ratings")
    )


def top_rated(
    ratings: DataFrame,
    user_id: str = "user_id",
    movie_id: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """``user_id, top_rating, movie_ids``: all movies that share a user's top rating, ascending.

    The first of them is the user's favorite; ``movie_ids`` is NULL without one.

    Eligible ratings are first grouped per user and rating value into the
    set of movie ids, then each user keeps the set of the highest value. A
    set holds distinct movie ids, so its size is bounded by the number of
    movies however many rows a user has.
    """
    ok = eligible(rating, movie_id)
    per_value = (
        ratings.groupBy(user_id, F.when(ok, F.col(rating)).alias("_r"))
        .agg(F.array_sort(F.collect_set(F.when(ok, F.col(movie_id)))).alias("movie_ids"))
    )
    # max_by skips the NULL value group, which gathers the ineligible rows.
    top = per_value.groupBy(user_id).agg(
        F.max_by(F.struct(F.col("_r").alias("r"), "movie_ids"), F.col("_r")).alias("_top")
    )
    return top.select(
        F.col(user_id).alias("user_id"),
        F.col("_top.r").alias("top_rating"),
        F.col("_top.movie_ids").alias("movie_ids"),
    )


def tied_favorites(
    ratings: DataFrame,
    user_id: str = "user_id",
    movie_id: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """``user_id, top_rating, movie_ids, tied`` for users with a tied top rating."""
    return (
        top_rated(ratings, user_id, movie_id, rating)
        .withColumn("tied", F.coalesce(F.size("movie_ids"), F.lit(0)).cast("long"))
        .where(F.col("tied") >= 2)
    )


def audit_favorites(exported: DataFrame, ratings: DataFrame) -> DataFrame:
    """``user_id, exported, movie_id, verdict``: exported favorites against those of the ratings.

    ``exported`` holds ``user_id, movie_id`` rows of an earlier system. The
    verdict is the first that applies: ``not_exported``, ``conflicting``
    (several exported movies), ``no_favorite`` (the ratings give none),
    ``same``, ``tied`` (the exported movie has the same top rating, so only the
    choice among equals differs) or ``different``.
    """
    given = exported.groupBy("user_id").agg(F.array_sort(F.collect_set("movie_id")).alias("exported"))
    computed = top_rated(ratings).where("movie_ids IS NOT NULL").select("user_id", "movie_ids")
    ids, only, movie = F.col("exported"), F.get("exported", F.lit(0)), F.get("movie_ids", F.lit(0))
    verdict = (
        F.when(F.size(ids) == 0, "not_exported")
        .when(F.size(ids) > 1, "conflicting")
        .when(movie.isNull(), "no_favorite")
        .when(only == movie, "same")
        .when(F.array_contains("movie_ids", only), "tied")
        .otherwise("different")
    )
    return (
        given.join(computed, "user_id", "full_outer")
        .withColumn("exported", F.coalesce("exported", F.array().cast("array<bigint>")))
        .select("user_id", "exported", movie.alias("movie_id"), verdict.alias("verdict"))
    )


def favorite_moves(ratings: DataFrame) -> DataFrame:
    """``landed_date, user_id, previous_movie_id, movie_id``: favorites moved by each day's files.

    Days are UTC dates of ``landed``. Ratings are first reduced to the best of
    each user and day, so the running best looks at one short row per day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed") / 86_400).cast("int"))
    daily = ratings.groupBy("user_id", day.alias("landed_date")).agg(
        _best("rating", "movie_id").alias("_best"), _users("user_id"))
    days = Window.partitionBy("user_id").orderBy("landed_date")
    until = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = daily.where("_n > 0").withColumn("movie_id", F.min("_best").over(until)["movie_id"])
    moves = after.withColumn("previous_movie_id", F.lag("movie_id").over(days))
    return moves.where("NOT movie_id <=> previous_movie_id").select(
        "landed_date", "user_id", "previous_movie_id", "movie_id")


def rerated_movies(
    ratings: DataFrame,
    user_id: str = "user_id",
    movie_id: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """``user_id, movie_id, lines, ratings`` for movies a user rated with different values.

    ``ratings`` holds one row per source line. ``lines`` counts the user's
    lines for the movie and ``ratings`` lists the distinct values given, in
    ascending order with NaN last. Since every value takes part in the
    arg-max, these are the pairs where a re-rating can move a favorite. A
    group keeps distinct values only, so a much re-rated pair stays small.
    """
    return (
        ratings.groupBy(user_id, movie_id)
        .agg(
            F.count(F.col(user_id)).alias("lines"),
            # Partial sets merged across tasks can hold NaN more than once;
            # array_distinct compares NaN as equal.
            F.array_sort(F.array_distinct(F.collect_set(rating))).alias("ratings"),
        )
        .where(F.size("ratings") >= 2)
        .select(
            F.col(user_id).alias("user_id"), F.col(movie_id).alias("movie_id"), "lines", "ratings"
        )
    )


def late_ratings(ratings: DataFrame, seconds: int = 30 * 86_400) -> DataFrame:
    """``file, user_id, late_ratings, earliest, changes_favorite``: late data per file and user.

    A rating is late if its own time ``rated_at`` (seconds since 1970) lies more
    than ``seconds`` before its file ``landed``; one without a time never is.
    ``changes_favorite`` tells whether the user's favorite would differ without
    the row's ratings. A user's on-time ratings and each file's late ones are
    first reduced to their best rating. Only leaving out the group with the very
    best can change the favorite, and the next best group then decides it.
    """
    limit = F.ceil(F.unix_micros("landed") / 1_000_000) - seconds
    late_file = F.when(F.col("rated_at") < limit, F.col("file"))
    groups = ratings.where("user_id IS NOT NULL").groupBy("user_id", late_file.alias("file")).agg(
        _best("rating", "movie_id").alias("_best"),
        F.count(F.lit(1)).alias("late_ratings"),
        F.min("rated_at").alias("earliest"),
    )
    order = Window.partitionBy("user_id").orderBy(F.col("_best").asc_nulls_last())
    ranked = groups.withColumn("_place", F.row_number().over(order)).withColumn("_next", F.lead("_best").over(order))
    changes = (F.col("_place") == 1) & ~F.col("_next.movie_id").eqNullSafe(F.col("_best.movie_id"))
    return ranked.where("file IS NOT NULL").select(
        "file", "user_id", "late_ratings", "earliest", changes.alias("changes_favorite"))
