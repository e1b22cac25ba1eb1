"""Title map of the catalog and the joins of favorites against it.

The catalog is bounded in size while favorites grow with the user base, so
these joins leave the strategy to the optimizer: a broadcast hash join when
the catalog side's measured size is under Spark's broadcast threshold (also
decided again at run time by adaptive execution), a sort-merge join beyond
it. No broadcast is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import schemas as S
from cinerank.functions.text import sorted_join, sorted_list


def titles_per_movie(movies: DataFrame, sep: str = " ") -> DataFrame:
    """``movie_id, title``: each id's accepted titles sorted by code point and joined.

    Repeated titles are kept, so lines ``60,Cut B`` and ``60,Cut A`` give
    ``Cut A Cut B``.
    """
    return movies.groupBy("movie_id").agg(sorted_join(F.col("title"), sep).alias("title"))


def repeated_movie_ids(movies: DataFrame) -> DataFrame:
    """``movie_id, lines, titles`` for ids accepted on two or more lines."""
    return (
        movies.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("lines"), sorted_list(F.col("title")).alias("titles"))
        .where(F.col("lines") >= 2)
    )


def shared_titles(titles: DataFrame) -> DataFrame:
    """``title, movie_ids, ids`` for titles carried by two or more ids.

    ``titles`` is a title map with one row per id, as from
    :func:`titles_per_movie`.
    """
    return (
        titles.groupBy("title")
        .agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
        .withColumn("ids", F.size("movie_ids").cast("long"))
        .where(F.col("ids") >= 2)
    )


def favorite_titles(favorites: DataFrame, titles: DataFrame) -> DataFrame:
    """``user_id, title``: each favorite paired with its movie's title.

    An inner equi-join on ``movie_id``: favorites with a NULL or unknown id
    drop out, and since ``titles`` has one row per id a repeated catalog id
    never doubles a row. Every favorites row with a match gives one row.
    """
    return favorites.join(titles, "movie_id", "inner").select("user_id", "title")


def unmatched_favorites(favorites: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, movie_id`` for favorites whose id no accepted catalog row has."""
    ids = movies.select("movie_id")
    return (
        favorites.where(F.col("movie_id").isNotNull())
        .join(ids, "movie_id", "left_anti")
        .select("user_id", "movie_id")
    )


def likes_per_movie(favorites: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, like_count, in_catalog``: favorites counted by id."""
    counts = (
        favorites.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("like_count"))
    )
    ids = movies.select("movie_id").distinct().withColumn("in_catalog", F.lit(True))
    return counts.join(ids, "movie_id", "left").select(
        "movie_id", "like_count", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def tagged_union(favorites: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, source, user_id, title``: catalog rows and favorites in one table.

    Catalog rows carry source ``M`` and a NULL user; favorites carry ``U`` and
    a NULL title. Nothing is matched or removed.
    """
    catalog = movies.select(
        "movie_id",
        F.lit(S.CATALOG_TAG).alias("source"),
        F.lit(None).cast("long").alias("user_id"),
        "title",
    )
    favs = favorites.select(
        "movie_id",
        F.lit(S.FAVORITE_TAG).alias("source"),
        F.col("user_id").cast("long").alias("user_id"),
        F.lit(None).cast("string").alias("title"),
    )
    return catalog.unionByName(favs)
