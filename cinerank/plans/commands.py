"""Commands: the report chains as jobs that read line tables and write text.

Each command names its inputs and one output folder. The main result goes
into the folder as ``key TAB value`` text lines in ascending key order; side
outputs sit in ``_``-prefixed sub-folders that text readers of the folder
skip:

* ``_rejects`` - Parquet rows ``file, offset, line, reason`` (plus
  ``dataset`` when several inputs are cleaned) for every rejected line;
* ``_counts`` - ``title TAB count`` lines, the intermediate of a like count.

The whole folder is committed at once (see :mod:`cinerank.sources.sinks`):
an existing output is refused unless ``replace=True``, and a rerun after a
stop starts afresh without any cleanup. Every command returns the result as
a DataFrame read back from what it wrote, so a caller sees exactly the
committed output.

The commands that keep a favorites table or a stream's state change the folder
that they are given instead, and can be run again at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import operators as O
from cinerank import schemas as S
from cinerank import sources as R
from cinerank import streaming
from cinerank.plans import merge as M
from cinerank.plans import reports as P
from cinerank.sources.sinks import Output, pair_line, read_pair
from cinerank.streaming import exports

REJECTS = "_rejects"
COUNTS = "_counts"


def read_input(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """A line table from Parquet, or from raw text files when ``text`` is set."""
    return R.read_text_lines(spark, path) if text else R.read_lines(spark, path)


def _pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.col(key).alias("_key"), pair_line(F.col(key), F.col(value)).alias("line"))


def _write_like_groups(out: Output, counts: DataFrame) -> None:
    # Kept for both outputs, so that the inputs are not read again for the groups.
    counts = counts.persist()
    try:
        out.write_lines(_pairs(counts, "title", "like_count"), COUNTS, sort_by="_key")
        groups = O.titles_by_like_count(counts)
        out.write_lines(_pairs(groups, "like_count", "titles"), sort_by="_key")
    finally:
        counts.unpersist()


def read_groups(spark: SparkSession, output: str) -> DataFrame:
    """``like_count, titles`` read back from a like-group output folder."""
    return read_pairs(spark, output, "like_count", "titles")


def read_pairs(spark: SparkSession, output: str, key: str, value: str, key_type="long") -> DataFrame:
    """``key, value`` columns read back from a ``key TAB value`` output folder."""
    first, second = read_pair(F.col("line"))
    return R.read_text(spark, output).select(first.cast(key_type).alias(key), second.alias(value))


def highest_rated(
    spark: SparkSession, ratings: str, output: str, replace: bool = False, text: bool = False
) -> DataFrame:
    """Favorite movie per user.

    Reads the rating line table at ``ratings``; writes ``user TAB movie`` lines
    in ascending user order, with nothing after the tab for a user without a
    favorite, and the rejected lines to ``_rejects``.
    """
    lines = read_input(spark, ratings, text)
    with Output(spark, output, replace) as out:
        out.write_parquet(R.rejected_ratings(lines), REJECTS)
        out.write_lines(_pairs(P.favorites(lines), "user_id", "movie_id"), sort_by="_key")
    return _read_favorites(spark, output)


def _read_favorites(spark: SparkSession, output: str) -> DataFrame:
    return read_pairs(spark, output, "user_id", "movie_id").select(
        "user_id", F.col("movie_id").try_cast("long").alias("movie_id")
    )


def merge_ratings(spark: SparkSession, ratings: str, table: str, text: bool = False) -> DataFrame:
    """Add rating lines to the favorites table in the folder ``table``, made if there is none.

    Running it again with the same lines changes nothing.
    """
    M.add(spark, table, read_input(spark, ratings, text))
    return M.read_table(spark, table)


def withdraw_file(spark: SparkSession, table: str, file: str) -> DataFrame:
    """Take the ratings of one file, named as in the lines' ``file``, back out of a favorites table.

    A name with no ratings in the table is an error, as it is probably misspelt.
    """
    if M.read_bests(spark, table).where(F.col("file") == F.lit(file)).isEmpty():
        raise ValueError(f"the table has no ratings of {file}")
    M.withdraw(spark, table, file)
    return M.read_table(spark, table)


def stored_favorites(spark: SparkSession, table: str, output: str, replace: bool = False) -> DataFrame:
    """Write the favorites of a table as :func:`highest_rated` does, without rejected lines."""
    with Output(spark, output, replace) as out:
        out.write_lines(_pairs(M.read_table(spark, table), "user_id", "movie_id"), sort_by="_key")
    return _read_favorites(spark, output)


def follow_ratings(spark: SparkSession, landing: str, state: str, text: bool = False) -> DataFrame:
    """Take in what has landed in a folder since the last run, then return the favorites.

    Line files go through the rating stream, text exports (``*.csv``) into the
    favorites table ``favorites`` below ``state``.
    """
    if text:
        exports.take_in(spark, landing, state).awaitTermination()
        return exports.current_favorites(spark, state)
    streaming.run_until_caught_up(spark, landing, state)
    return streaming.current_favorites(spark, state)


def join_operation(
    spark: SparkSession,
    favorites: str,
    movies: str,
    output: str,
    replace: bool = False,
    text: bool = False,
    quoting: str = S.STANDARD,
) -> DataFrame:
    """Exported favorites paired with their catalog titles.

    Reads the favorites line table first, then the catalog with ``quoting``;
    writes ``user TAB title`` lines in ascending user order and the catalog's
    rejected lines to ``_rejects``.
    """
    favorite_lines = read_input(spark, favorites, text)
    movie_lines = read_input(spark, movies, text)
    with Output(spark, output, replace) as out:
        out.write_parquet(R.rejected_movies(movie_lines, quoting), REJECTS)
        joined = P.join_operation(favorite_lines, movie_lines, quoting)
        out.write_lines(_pairs(joined, "user_id", "title"), sort_by="_key")
    return read_pairs(spark, output, "user_id", "title")


def movie_titles_as_coded(
    spark: SparkSession,
    favorites: str,
    movies: str,
    output: str,
    replace: bool = False,
    text: bool = False,
) -> DataFrame:
    """The older join job: every accepted catalog id with its joined titles.

    Both inputs enter one plan; the catalog is read with the legacy quote
    and pattern rules. Writes ``movie TAB titles`` lines in ascending id order
    and the rejected catalog lines to ``_rejects``.
    """
    favorite_lines = read_input(spark, favorites, text)
    movie_lines = read_input(spark, movies, text)
    with Output(spark, output, replace) as out:
        out.write_parquet(R.rejected_movies(movie_lines, S.LEGACY), REJECTS)
        titles = P.movie_titles_as_coded(favorite_lines, movie_lines)
        out.write_lines(_pairs(titles, "movie_id", "title"), sort_by="_key")
    return read_pairs(spark, output, "movie_id", "title")


def like_count(
    spark: SparkSession, titles: str, output: str, replace: bool = False, text: bool = False, escaped: bool = False
) -> DataFrame:
    """Count lines per title, save the counts, then group titles by count.

    ``titles`` is a line table of ``key TAB title`` lines, or with
    ``text=True`` a folder of such text files; ``escaped`` tells that an earlier
    command wrote them, which escapes tabs and backslashes within titles.
    Writes ``_counts`` as ``title TAB count`` lines and the groups as
    ``count TAB titles`` lines in ascending count order.
    """
    lines = read_input(spark, titles, text)
    with Output(spark, output, replace) as out:
        _write_like_groups(out, O.like_counts(R.read_user_titles(lines, escaped)))
    return read_groups(spark, output)


def favorites_report(
    spark: SparkSession,
    ratings: str,
    movies: str,
    output: str,
    replace: bool = False,
    text: bool = False,
    counts_output: str | None = None,
    quoting: str = S.STANDARD,
) -> DataFrame:
    """The documented chain in one job: favorites, titles, like groups.

    The catalog is read with ``quoting``.
    Writes the rejected rating and catalog lines to ``_rejects`` (with a
    ``dataset`` column) and the groups as ``count TAB titles`` lines in
    ascending count order. With ``counts_output`` the like counts per title
    are also written there, as ``title TAB count`` lines in title order.
    """
    rating_lines = read_input(spark, ratings, text)
    movie_lines = read_input(spark, movies, text)
    rejects = (
        R.rejected_ratings(rating_lines)
        .withColumn("dataset", F.lit(S.RATINGS))
        .unionByName(
            R.rejected_movies(movie_lines, quoting).withColumn("dataset", F.lit(S.MOVIES))
        )
    )
    counts = P.favorite_like_counts(rating_lines, movie_lines, quoting).persist()
    try:
        if counts_output is not None:
            with Output(spark, counts_output, replace) as out:
                out.write_lines(_pairs(counts, "title", "like_count"), sort_by="_key")
        with Output(spark, output, replace) as out:
            out.write_parquet(rejects, REJECTS)
            groups = O.titles_by_like_count(counts)
            out.write_lines(_pairs(groups, "like_count", "titles"), sort_by="_key")
    finally:
        counts.unpersist()
    return read_groups(spark, output)


def duplicate_title_report(
    spark: SparkSession,
    movies: str,
    output: str,
    replace: bool = False,
    quoting: str = S.LEGACY,
    text: bool = False,
) -> DataFrame:
    """Titles grouped by how many catalog ids carry them.

    Reads the catalog with ``quoting`` (legacy rules by default); writes the
    rejected lines, the counts per title to ``_counts`` and the groups.
    """
    movie_lines = read_input(spark, movies, text)
    with Output(spark, output, replace) as out:
        out.write_parquet(R.rejected_movies(movie_lines, quoting), REJECTS)
        _write_like_groups(out, P.duplicate_title_counts(movie_lines, quoting))
    return read_groups(spark, output)


def favorite_file_report(
    spark: SparkSession,
    favorites: str,
    movies: str,
    join_output: str,
    output: str,
    replace: bool = False,
    quoting: str = S.STANDARD,
) -> DataFrame:
    """The documented commands chained on exported favorites.

    Runs :func:`join_operation` into ``join_output``, then counts the
    ``user TAB title`` rows it wrote per title and groups them by count into
    ``output``. The written rows are split at their first tab only, since
    user ids hold no tab, so titles that contain a tab are counted intact.
    """
    joined = join_operation(spark, favorites, movies, join_output, replace, quoting=quoting)
    with Output(spark, output, replace) as out:
        _write_like_groups(out, O.like_counts(joined))
    return read_groups(spark, output)
