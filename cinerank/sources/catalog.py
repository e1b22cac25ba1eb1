"""Catalog exports: ``movieId,title,genres`` lines, in two reading modes.

``standard`` reads each trimmed line as one CSV record: fields split at
commas, a field that starts with a double quote runs to its closing quote
with ``""`` standing for one quote, other fields are literal. A line is
accepted when it has an even number of quotes, exactly three fields, an id of
ASCII digits within 64 bits, and a title and genres that are not empty once
unquoted and trimmed. Reject reasons, first match wins: ``bad_quotes``,
``malformed``, ``bad_movie_id``, ``missing_field``.

``legacy`` reproduces the older pattern-based reader, quirks included: a line
with a quote is rejected when splitting it at quotes (empty trailing pieces
dropped) gives an odd number of pieces, and the line must match
``^([0-9]+),"?(.*?)"?,(.*)$`` with the shortest title. Under this mode a
correctly quoted ``2,"Harbor, The",Drama`` is rejected while ``4,"Open,Drama``
is accepted with title ``Open``.

Both modes trim the line and the title and genres of every character up to
U+0020, and keep titles' case, inner white space and Unicode form exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank import schemas as S
from cinerank.functions.text import strip
from cinerank.sources.lines import observe_outcomes

# One CSV field: a quoted field (closing quote required, "" for a quote) or a
# literal field that does not start with a quote. Possessive quantifiers keep
# the regex engine linear on titles of several thousand characters.
_QUOTED = '"(?:[^"]++|"")*+"'
_LITERAL = '(?!")[^,]*+'
_CSV_FIELD = f"({_QUOTED}|{_LITERAL})"
CSV_RECORD_3 = f"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\\z"
CSV_FIRST_FIELD = f"^({_QUOTED}|[^,]*+)"

# The older reader's whole-line pattern: id, optional quote, shortest title,
# optional quote, comma, genres.
LEGACY_PATTERN = '^([0-9]+),"?(.*?)"?,(.*)\\z'


def _quote_count(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def unquote(c: Column) -> Column:
    """Value of one CSV field: outer quotes removed and ``""`` read as ``"``."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    body = F.substring(c, F.lit(2), F.length(c) - F.lit(2))
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(c)


def _standard(t: Column) -> list[tuple[str, Column]]:
    first = unquote(F.regexp_extract(t, CSV_FIRST_FIELD, 1))
    parsed = t.rlike(CSV_RECORD_3)
    movie_raw = unquote(F.regexp_extract(t, CSV_RECORD_3, 1))
    title = strip(unquote(F.regexp_extract(t, CSV_RECORD_3, 2)))
    genres = strip(unquote(F.regexp_extract(t, CSV_RECORD_3, 3)))
    outcome = (
        F.when(first == F.lit(S.MOVIES_HEADER), F.lit(S.HEADER))
        .when(_quote_count(t) % 2 == 1, F.lit(S.BAD_QUOTES))
        .when(~parsed | ~movie_raw.rlike("^[0-9]+\\z"), F.lit(S.MALFORMED))
        .when(movie_raw.try_cast("long").isNull(), F.lit(S.BAD_MOVIE_ID))
        .when((F.length(title) == 0) | (F.length(genres) == 0), F.lit(S.MISSING_FIELD))
        .otherwise(F.lit(S.ACCEPTED))
    )
    return [("outcome", outcome), ("_id", movie_raw), ("_title", title), ("_genres", genres)]


def _legacy(t: Column) -> list[tuple[str, Column]]:
    before_trailing_quotes = F.regexp_replace(t, '"+\\z', "")
    pieces = F.when(F.length(before_trailing_quotes) == 0, F.lit(0)).otherwise(
        _quote_count(before_trailing_quotes) + 1
    )
    unpaired = t.contains('"') & (pieces % 2 == 1)
    matched = t.rlike(LEGACY_PATTERN)
    movie_raw = F.regexp_extract(t, LEGACY_PATTERN, 1)
    title = strip(F.regexp_extract(t, LEGACY_PATTERN, 2))
    genres = strip(F.regexp_extract(t, LEGACY_PATTERN, 3))
    outcome = (
        F.when(F.substring_index(t, ",", 1) == F.lit(S.MOVIES_HEADER), F.lit(S.HEADER))
        .when(unpaired, F.lit(S.BAD_QUOTES))
        .when(~matched, F.lit(S.MALFORMED))
        .when(movie_raw.try_cast("long").isNull(), F.lit(S.BAD_MOVIE_ID))
        .when((F.length(title) == 0) | (F.length(genres) == 0), F.lit(S.MISSING_FIELD))
        .otherwise(F.lit(S.ACCEPTED))
    )
    return [("outcome", outcome), ("_id", movie_raw), ("_title", title), ("_genres", genres)]


def classify_movies(lines: DataFrame, quoting: str = S.STANDARD) -> DataFrame:
    """Add ``outcome``, ``movie_id``, ``title`` and ``genres`` to catalog lines.

    Typed values are set only for accepted lines; input columns pass through.
    """
    if quoting not in S.QUOTING_MODES:
        raise ValueError(f"quoting must be one of {S.QUOTING_MODES}, got {quoting!r}")
    trimmed = "_trimmed"
    df = lines.withColumn(trimmed, strip(F.col("line")))
    rules = _standard if quoting == S.STANDARD else _legacy
    for name, expr in rules(F.col(trimmed)):
        df = df.withColumn(name, expr)
    accepted = F.col("outcome") == F.lit(S.ACCEPTED)
    classified = (
        df.withColumn("movie_id", F.when(accepted, F.col("_id").try_cast("long")))
        .withColumn("title", F.when(accepted, F.col("_title")))
        .withColumn("genres", F.when(accepted, F.col("_genres")))
        .drop(trimmed, "_id", "_title", "_genres")
    )
    return observe_outcomes(classified, f"{S.MOVIES}_{quoting}", accepted)


def drop_headers(lines: DataFrame, quoting: str = S.STANDARD) -> DataFrame:
    """Catalog lines without the header lines (first field exactly ``movieId``)."""
    return (
        classify_movies(lines, quoting)
        .where(F.col("outcome") != F.lit(S.HEADER))
        .select(*lines.columns)
    )


def filter_quotes(lines: DataFrame, quoting: str = S.STANDARD) -> DataFrame:
    """Catalog lines that pass the quote check of ``quoting``.

    Standard reading keeps lines with an even number of double quotes; the
    legacy check drops a line with a quote whose quote-split piece count is
    odd, which keeps unclosed quotes and drops correctly quoted titles.
    """
    return (
        classify_movies(lines, quoting)
        .where(F.col("outcome") != F.lit(S.BAD_QUOTES))
        .select(*lines.columns)
    )


def clean_movies(lines: DataFrame, quoting: str = S.STANDARD) -> DataFrame:
    """``file, offset, movie_id, title, genres``, one row per accepted line.

    Repeated ids and repeated text give separate rows.
    """
    return (
        classify_movies(lines, quoting)
        .where(F.col("outcome") == F.lit(S.ACCEPTED))
        .select("file", "offset", "movie_id", "title", "genres")
    )


def rejected_movies(lines: DataFrame, quoting: str = S.STANDARD) -> DataFrame:
    """``file, offset, line, reason`` for every non-header line not accepted."""
    return (
        classify_movies(lines, quoting)
        .where(~F.col("outcome").isin(S.ACCEPTED, S.HEADER))
        .select("file", "offset", "line", F.col("outcome").alias("reason"))
    )
