"""Whole chains from line tables to reports, each one lazy logical plan.

Nothing here writes or collects: each function returns a DataFrame whose
plan Catalyst optimizes end to end, pruning the scans to the ``line`` column
(and ``file``/``offset`` where a result names source lines) and combining
every aggregation map-side. :mod:`cinerank.plans.commands` wraps the same
chains in jobs that write text outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import operators as O
from cinerank import schemas as S
from cinerank import sources as R
from cinerank.sources.sinks import pair_line


def favorites(rating_lines: DataFrame) -> DataFrame:
    """``user_id, movie_id``: the favorite movie of every user with accepted ratings."""
    return O.favorite_per_user(R.rating_values(rating_lines))


def movie_titles(movie_lines: DataFrame, quoting: str = S.STANDARD) -> DataFrame:
    """``movie_id, title``: the title map of the accepted catalog."""
    return O.titles_per_movie(R.clean_movies(movie_lines, quoting))


def favorite_titles(
    rating_lines: DataFrame, movie_lines: DataFrame, quoting: str = S.STANDARD
) -> DataFrame:
    """``user_id, title``: each user's favorite with its catalog title."""
    return O.favorite_titles(favorites(rating_lines), movie_titles(movie_lines, quoting))


def favorite_like_counts(
    rating_lines: DataFrame, movie_lines: DataFrame, quoting: str = S.STANDARD
) -> DataFrame:
    """``title, like_count``: how many users' favorite carries each title."""
    return O.like_counts(favorite_titles(rating_lines, movie_lines, quoting))


def genre_like_report(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """``genre, movies, like_count, top_title``: users' favorites counted per genre."""
    movies = R.clean_movies(movie_lines)
    return O.likes_per_genre(favorites(rating_lines), movies, O.titles_per_movie(movies))


def favorite_moves(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Favorites moved by each day's files, with the movies' old and new titles."""
    titles = movie_titles(movie_lines)
    earlier = titles.select(F.col("movie_id").alias("previous_movie_id"), F.col("title").alias("previous_title"))
    moves = O.favorite_moves(R.classify_ratings(rating_lines).select("landed", "user_id", "movie_id", "rating"))
    return moves.join(earlier, "previous_movie_id", "left").join(titles, "movie_id", "left").select(
        "landed_date", "user_id", "previous_movie_id", "movie_id", "previous_title", "title")


def favorites_report(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    sep: str | None = " ",
    quoting: str = S.STANDARD,
) -> DataFrame:
    """``like_count, titles``: titles grouped by how many users rate them highest."""
    return O.titles_by_like_count(favorite_like_counts(rating_lines, movie_lines, quoting), sep)


def like_report(user_titles: DataFrame, sep: str | None = " ") -> DataFrame:
    """``like_count, titles`` from parsed key-and-title rows: count, then invert."""
    return O.titles_by_like_count(O.like_counts(user_titles), sep)


def like_count(title_lines: DataFrame) -> DataFrame:
    """The like-count job over key-and-title lines."""
    return like_report(R.read_user_titles(title_lines))


def duplicate_title_counts(movie_lines: DataFrame, quoting: str = S.LEGACY) -> DataFrame:
    """``title, like_count``: how many catalog ids carry each joined title."""
    return O.like_counts(movie_titles(movie_lines, quoting))


def duplicate_title_report(movie_lines: DataFrame, quoting: str = S.LEGACY) -> DataFrame:
    """``like_count, titles``: titles grouped by how many catalog ids carry them."""
    return O.titles_by_like_count(duplicate_title_counts(movie_lines, quoting))


def join_operation(
    favorite_lines: DataFrame, movie_lines: DataFrame, quoting: str = S.STANDARD
) -> DataFrame:
    """``user_id, title``: exported favorites paired with their catalog titles."""
    return O.favorite_titles(R.read_favorites(favorite_lines), movie_titles(movie_lines, quoting))


def favorite_file_report(favorite_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """``like_count, titles`` for exported favorites joined to the catalog."""
    return like_report(join_operation(favorite_lines, movie_lines))


def movie_titles_as_coded(favorite_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """``movie_id, title`` as the older join job produced it.

    Favorites and catalog are read as the two tagged inputs of one plan and
    grouped by movie id, keeping only catalog titles, so ids are listed
    whether or not a favorite names them. Because the favorites never reach
    the result, Catalyst prunes that branch instead of shuffling it.
    """
    union = O.tagged_union(R.read_favorites(favorite_lines), R.clean_movies(movie_lines, S.LEGACY))
    return O.titles_per_movie(union.where(F.col("source") == F.lit(S.CATALOG_TAG)))


def favorite_text_lines(rating_lines: DataFrame) -> DataFrame:
    """``line``: ``user TAB movie`` as the favorite-per-user job writes it."""
    favs = favorites(rating_lines)
    return favs.select(pair_line(F.col("user_id"), F.col("movie_id")).alias("line"))


def ingest_summary(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """``dataset, outcome, lines``: source lines per outcome for ratings and catalog."""
    ratings = (
        R.rating_outcomes(rating_lines)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(S.RATINGS).alias("dataset"), "outcome", "lines")
    )
    movies = (
        R.classify_movies(movie_lines, S.STANDARD)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(S.MOVIES).alias("dataset"), "outcome", "lines")
    )
    return ratings.unionByName(movies)


def file_line_accounting(rating_lines: DataFrame) -> DataFrame:
    """``file, landed, lines, headers, accepted, rejected`` for every rating file."""
    outcome = F.col("outcome")

    def n(cond):
        """Number of lines meeting ``cond``."""
        return F.count(F.when(cond, F.lit(1)))

    return (
        R.rating_outcomes(rating_lines)
        .groupBy("file")
        .agg(
            F.max("landed").alias("landed"),
            F.count(F.lit(1)).alias("lines"),
            n(outcome == F.lit(S.HEADER)).alias("headers"),
            n(outcome == F.lit(S.ACCEPTED)).alias("accepted"),
            n(~outcome.isin(S.HEADER, S.ACCEPTED)).alias("rejected"),
        )
    )


def quoting_diff(movie_lines: DataFrame) -> DataFrame:
    """Catalog lines that standard and legacy reading treat differently.

    Both readings are computed in one projection over the same scan, so no
    join is needed to line them up.
    """
    std = R.classify_movies(movie_lines, S.STANDARD).select(
        "file",
        "offset",
        "line",
        F.col("outcome").alias("standard_outcome"),
        F.col("title").alias("standard_title"),
        F.col("genres").alias("_std_genres"),
    )
    both = R.classify_movies(std, S.LEGACY)
    differs = (F.col("standard_outcome") != F.col("outcome")) | (
        (F.col("outcome") == F.lit(S.ACCEPTED))
        & (
            (F.col("standard_title") != F.col("title"))
            | (F.col("_std_genres") != F.col("genres"))
        )
    )
    return both.where(differs).select(
        "file",
        "offset",
        "line",
        "standard_outcome",
        F.col("outcome").alias("legacy_outcome"),
        "standard_title",
        F.col("title").alias("legacy_title"),
    )
