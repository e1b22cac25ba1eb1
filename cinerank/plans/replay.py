"""Replay the outputs of an older cluster, whose ties went by order of arrival.

That cluster gave a tied user the movie that reached its reducer first and
joined a movie's titles in that same order. Files were read in splits of
:data:`SPLIT_BYTES`, and a log tells in which order the splits arrived; within a
split, lines kept their order. Ids beyond 32 bits were skipped, and movie ids of
ratings were copied as text. Ids could be written in any Unicode digits. Ratings
that are no numbers are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import operators as O
from cinerank import schemas as S
from cinerank import sources as R
from cinerank.functions.text import ascii_digits, field, fields, is_decimal_or_nan, strip, to_int64
from cinerank.sources.lines import observe_outcomes

SPLIT_BYTES = 16_384


def with_arrival(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``arrival``, the place of each line's split; lines of unlogged splits come last."""
    start = F.col("offset") - F.col("offset") % SPLIT_BYTES
    places = arrivals.select("file", "start", "arrival")
    return lines.withColumn("start", start).join(places, ["file", "start"], "left").withColumn(
        "arrival", F.coalesce("arrival", F.lit(2**63 - 1)))


def _int32(column: str):
    return F.col(column).between(-(2**31), 2**31 - 1)


def favorites_by_arrival(rating_lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``key, value``: each user's highest-rated movie, the first to arrive among equals.

    Users without a rating above zero have an empty value.
    """
    parts = F.col("_parts")
    split = rating_lines.select("file", "offset", fields(F.col("line"), ",").alias("_parts")).select(
        # That cluster's digits were those of 16-bit characters.
        "file", "offset", ascii_digits(field(parts, 0), 0xFFFF).alias("_user"), field(parts, 1).alias("movie"), strip(field(parts, 2)).alias("_rating"))
    rating = F.col("_rating")
    typed = split.select(
        "file", "offset", "movie", to_int64(F.col("_user")).alias("key"), F.when(is_decimal_or_nan(rating), rating.try_cast("double")).alias("rating"))
    # The metrics keep the filter above the parsing.
    usable = _int32("key") & F.col("rating").isNotNull()
    read = with_arrival(observe_outcomes(typed, "replayed", usable).where(usable), arrivals)
    wins = (F.col("rating") > 0) & ~F.isnan("rating")
    first = F.struct((-F.col("rating")).alias("order"), "arrival", "file", "offset", "movie")
    return read.groupBy("key").agg(F.min(F.when(wins, first))["movie"].alias("value"))


def titles_by_arrival(movie_lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``key, value``: each catalog id's titles, joined in the order of their arrival."""
    movies = R.clean_movies(movie_lines, S.LEGACY).where(_int32("movie_id"))
    placed = F.array_sort(F.collect_list(F.struct("arrival", "file", "offset", "title")))
    joined = F.array_join(F.transform(placed, lambda row: row["title"]), " ")
    return with_arrival(movies, arrivals).groupBy(F.col("movie_id").alias("key")).agg(joined.alias("value"))


def _lines(pairs: DataFrame) -> DataFrame:
    # Just as they are: that cluster escaped nothing.
    line = F.concat_ws("\t", F.col("key").cast("string"), F.coalesce(F.col("value").cast("string"), F.lit("")))
    return pairs.select(F.col("key").cast("string").alias("key"), line.alias("line"))


def replay(rating_lines: DataFrame, movie_lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``output, key, line``: the text lines of the outputs, which the cluster ordered by ``key``.

    Ids are in numeric order, titles in that of their bytes. ``likeCount`` has the
    saved counts: that job read the lines of ``joinOperation``, so it counted the
    catalog ids of each title and left out titles with a tab.
    """
    joined = _lines(titles_by_arrival(movie_lines, arrivals))
    counts = O.like_counts(R.read_user_titles(joined)).select(F.col("title").alias("key"), F.col("like_count").alias("value"))
    outputs = {
        "highestRated": _lines(favorites_by_arrival(rating_lines, arrivals)),
        "joinOperation": joined,
        "likeCount": _lines(counts),
    }
    favorites, titles, likes = (lines.select(F.lit(name).alias("output"), "key", "line") for name, lines in outputs.items())
    return favorites.unionByName(titles).unionByName(likes)
