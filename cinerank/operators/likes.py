"""Like counts per title and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import sorted_join, sorted_list, strip


def like_counts(likes: DataFrame, title: str = "title") -> DataFrame:
    """``title, like_count``: rows per exact title string.

    Comparison is binary: case matters and no Unicode normalization applies.
    The count is combined map-side, so one very popular title is cheap.
    """
    return likes.groupBy(F.col(title).alias("title")).agg(F.count(F.lit(1)).alias("like_count"))


def titles_by_like_count(counts: DataFrame, sep: str | None = " ") -> DataFrame:
    """``like_count, titles``: one row per count with its titles in code point order.

    With ``sep=None`` the titles stay an array, so titles containing the
    separator keep their boundaries. Each row holds every title of one count,
    which is what the report states; its size is bounded by the number of
    distinct titles, not by the number of likes.
    """
    agg = sorted_list(F.col("title")) if sep is None else sorted_join(F.col("title"), sep)
    return counts.groupBy("like_count").agg(agg.alias("titles"))


def like_count_histogram(counts: DataFrame) -> DataFrame:
    """``like_count, titles``: how many titles share each count."""
    return counts.groupBy("like_count").agg(F.count(F.lit(1)).alias("titles"))


def top_liked(counts: DataFrame, n: int = 10) -> DataFrame:
    """``rank, title, like_count``: the ``n`` most liked titles, ties by title.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k merged
    on one task, so only ``n`` rows per partition move.
    """
    top = counts.orderBy(F.col("like_count").desc(), F.col("title").asc()).limit(n)
    w = Window.orderBy(F.col("like_count").desc(), F.col("title").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "title", "like_count")


def likes_per_genre(favorites: DataFrame, movies: DataFrame, titles: DataFrame) -> DataFrame:
    """``genre, movies, like_count, top_title`` for every genre of the catalog.

    A movie has the genres of all its catalog rows, each once, and its likes
    count in each of them. ``top_title`` is the title with the most likes within
    the genre, the smallest among equals, NULL without likes. Favorites are
    counted per movie first, so all later steps are of the catalog's size.
    """
    likes = favorites.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes"))
    genres = (
        movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
        .select("movie_id", strip(F.col("genre")).alias("genre"))
        .where("genre <> ''")
        .distinct()
    )
    per_title = (
        genres.join(titles, "movie_id")
        .join(likes, "movie_id", "left")
        .groupBy("genre", "title")
        .agg(F.count(F.lit(1)).alias("movies"), F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"))
    )
    liked = F.when(F.col("likes") > 0, F.struct((-F.col("likes")).alias("order"), "title"))
    return per_title.groupBy("genre").agg(
        F.sum("movies").alias("movies"), F.sum("likes").alias("like_count"), F.min(liked)["title"].alias("top_title"))
