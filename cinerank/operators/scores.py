"""How well movies are rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# As many average ratings count for every movie besides its own.
PRIOR = 10


def rated_movies(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating``: each movie a user has rated, with their latest rating that counts.

    ``ratings`` come from :func:`cinerank.sources.timed_ratings`; those above zero
    and finite count, and ``rating`` is NULL where none does. A rating without a time
    of its own has that of its file's landing. Of ratings at the same time the highest
    counts.
    """
    counts = (F.col("rating") > 0) & (F.col("rating") < float("inf"))
    time = F.coalesce(F.col("rated_at"), F.unix_seconds("landed"))
    latest = F.max(F.when(counts, F.struct(time.alias("time"), "rating")))["rating"]
    return ratings.where("user_id IS NOT NULL").groupBy("user_id", "movie_id").agg(latest.alias("rating"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The rows of :func:`rated_movies` with a rating that counts."""
    return rated_movies(ratings).where("rating IS NOT NULL")


def movie_scores(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``movie_id, title, raters, average, score`` for each rated movie of ``titles``.

    ``ratings`` come from :func:`current_ratings`. ``score`` is the average with
    :data:`PRIOR` further raters who give what all ratings have on average, so that
    a few high ratings alone lead to no high score.
    """
    rated = ratings.groupBy("movie_id").agg(F.count("*").alias("raters"), F.sum("rating").alias("total")).join(titles, "movie_id").checkpoint()
    mean = rated.agg(F.sum("total") / F.sum("raters")).first()[0]
    score = (F.col("total") + F.lit(PRIOR * (mean or 0.0))) / (F.col("raters") + PRIOR)
    return rated.select("movie_id", "title", "raters", (F.col("total") / F.col("raters")).alias("average"), score.alias("score"))
