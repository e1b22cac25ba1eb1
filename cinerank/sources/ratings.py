"""Rating exports: ``userId,movieId,rating[,timestamp]`` lines.

Each line gets exactly one outcome: ``header``, ``accepted`` or the first
reject reason that applies. The rules are positional:

* the line is split at every comma, empty trailing fields dropped;
* a first field exactly ``userId`` marks a header, wherever it appears;
* the user id is an optional sign and ASCII digits within 64 bits, with no
  padding (``bad_user_id``);
* at least three fields remain and the movie and rating fields are not
  empty (``missing_field``);
* the movie field, trimmed, is such an integer (``bad_movie_id``);
* the rating field, trimmed, is a decimal number or ``NaN`` (``bad_rating``).

Further fields such as the timestamp are ignored. Classification is a single
projection of built-in expressions, so it works the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank import schemas as S
from cinerank.functions.text import field, fields, is_decimal_or_nan, is_int64, strip, to_int64
from cinerank.sources.lines import distinct_lines, distinct_source_lines, observe_outcomes


def read_ratings(lines: DataFrame) -> DataFrame:
    """Rating lines with their raw positional fields ``user_raw, movie_raw, rating_raw``.

    Fields are taken by position after splitting at commas (empty trailing
    fields dropped); a missing field is NULL. Nothing is parsed or checked.
    """
    parts = fields(F.col("line"), ",")
    return lines.select(
        "*",
        field(parts, 0).alias("user_raw"),
        field(parts, 1).alias("movie_raw"),
        field(parts, 2).alias("rating_raw"),
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Rating lines without the header lines (first field exactly ``userId``)."""
    first = field(fields(F.col("line"), ","), 0)
    return lines.where(~first.eqNullSafe(F.lit(S.RATINGS_HEADER)))


def rating_outcome(parts: Column, movie: Column | None = None, rating: Column | None = None) -> Column:
    """Outcome of one rating line given its comma-separated ``parts``.

    ``movie`` and ``rating`` are the trimmed second and third fields; pass
    them as columns computed once, since every reference evaluates them again.
    """
    user = field(parts, 0)
    movie = strip(field(parts, 1)) if movie is None else movie
    rating = strip(field(parts, 2)) if rating is None else rating
    return (
        F.when(user == F.lit(S.RATINGS_HEADER), F.lit(S.HEADER))
        .when(~is_int64(user), F.lit(S.BAD_USER_ID))
        .when(
            (F.size(parts) < 3) | (field(parts, 1) == F.lit("")) | (field(parts, 2) == F.lit("")),
            F.lit(S.MISSING_FIELD),
        )
        .when(~is_int64(movie), F.lit(S.BAD_MOVIE_ID))
        .when(~is_decimal_or_nan(rating), F.lit(S.BAD_RATING))
        .otherwise(F.lit(S.ACCEPTED))
    )


def classify_ratings(lines: DataFrame, timed: bool = False) -> DataFrame:
    """Add ``outcome``, ``user_id``, ``movie_id`` and ``rating`` to rating lines.

    With ``timed`` there is also ``rated_at``, the fourth field as seconds since
    1970 if it is an integer, on accepted lines or not.

    The typed values are set only for accepted lines. All input columns are
    kept, so ``file``, ``offset``, ``line`` and ``landed`` pass through. The
    split and the trimmed fields are projected once, below the rules that
    read them several times each.
    """
    p, movie, rating = F.col("_parts"), F.col("_movie"), F.col("_rating")
    tokens = (
        lines.withColumn("_parts", fields(F.col("line"), ","))
        .withColumn("_movie", strip(field(p, 1)))
        .withColumn("_rating", strip(field(p, 2)))
    )
    accepted = F.col("outcome") == F.lit(S.ACCEPTED)
    classified = (
        tokens.withColumn("outcome", rating_outcome(p, movie, rating))
        .withColumn("user_id", F.when(accepted, field(p, 0).try_cast("long")))
        .withColumn("movie_id", F.when(accepted, movie.try_cast("long")))
        .withColumn("rating", F.when(accepted, rating.try_cast("double")))
    )
    if timed:
        classified = classified.withColumn("_time", strip(field(p, 3))).withColumn("rated_at", to_int64(F.col("_time"))).drop("_time")
    classified = classified.drop("_parts", "_movie", "_rating")
    return observe_outcomes(classified, S.RATINGS, accepted)


def rating_values(lines: DataFrame) -> DataFrame:
    """``file, offset, user_id, movie_id, rating`` for every line.

    The typed values are NULL unless the line is accepted, and the
    operators in :mod:`cinerank.operators.favorites` ignore rows with a NULL
    user. Keeping every line, rather than filtering here, matters for speed:
    a filter placed right above the classification would be pushed below it
    by the optimizer and evaluate the whole tokenization a second time,
    whereas an aggregation that skips NULL users reads each line once.
    Copies of a source line are kept; see :func:`clean_ratings`.
    """
    return classify_ratings(lines).select("file", "offset", "user_id", "movie_id", "rating")


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """``file, offset, user_id, movie_id, rating`` for accepted rows only.

    Copies of a source line are not removed here. For large inputs prefer
    :func:`rating_values` feeding an aggregation, which tokenizes once.
    """
    return classify_ratings(lines).where(F.col("outcome") == F.lit(S.ACCEPTED)).select(
        "file", "offset", "user_id", "movie_id", "rating"
    )


def clean_ratings(lines: DataFrame) -> DataFrame:
    """One typed row per accepted source line.

    Every line is projected to the five narrow columns and de-duplicated on
    ``(file, offset)``; the accepted filter comes after the de-duplication,
    where it reads the aggregated columns and cannot be pushed back into the
    tokenization. The shuffle therefore carries no text.
    """
    return distinct_source_lines(rating_values(lines)).where(F.col("user_id").isNotNull())


def timed_ratings(lines: DataFrame) -> DataFrame:
    """Typed values, ``landed`` and ``rated_at``, the rating's own time, one row per source line.

    ``rated_at`` is the fourth field as seconds since 1970, NULL if it is no
    integer. The other typed values are NULL unless the line is accepted.
    """
    return distinct_source_lines(classify_ratings(lines, timed=True).select(
        "file", "offset", "landed", "user_id", "movie_id", "rating", "rated_at"))


def rejected_ratings(lines: DataFrame) -> DataFrame:
    """``file, offset, line, reason`` for every rejected source line.

    Rejects are filtered before de-duplication, so only the small rejected
    fraction is shuffled.
    """
    rejected = (
        classify_ratings(lines)
        .where(~F.col("outcome").isin(S.ACCEPTED, S.HEADER))
        .select("file", "offset", "line", F.col("outcome").alias("reason"))
    )
    return distinct_lines(rejected)


def rating_outcomes(lines: DataFrame) -> DataFrame:
    """``file, offset, outcome`` (plus ``landed`` when present), one row per source line."""
    keep = ["file", "offset", "outcome"] + (["landed"] if "landed" in lines.columns else [])
    return distinct_lines(classify_ratings(lines).select(*keep))
