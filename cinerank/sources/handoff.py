"""Readers for the tab-separated files one command hands to the next.

* favorites: ``user <white space> movie``, kept when exactly two pieces remain
  and both are 64-bit integers;
* user titles: ``key TAB title``, kept when exactly two tab-separated pieces
  remain; the key is never parsed and the title is trimmed;
* like counts: ``title TAB count``, kept when exactly two pieces remain and the
  trimmed count is a 64-bit integer.

Empty trailing pieces are dropped before counting, so ``x\\t Blue Hour\\t``
is a two-piece line. Lines that do not fit are dropped without a reason;
:func:`dropped_lines` lists them for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import schemas as S
from cinerank.functions.text import ASCII_WHITESPACE, field, fields, is_int64, strip, unescape
from cinerank.sources.lines import observe_outcomes


def _with_parts(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn("_parts", fields(F.col("line"), separator))


def _observed(df: DataFrame, dataset: str) -> DataFrame:
    return observe_outcomes(df, dataset, F.col("kept"))


def _position(lines: DataFrame) -> list[str]:
    # Source position columns carried through when the input has them; text
    # read back from an output folder has only ``file`` and ``line``.
    return [c for c in ("file", "offset") if c in lines.columns]


def classify_favorites(lines: DataFrame) -> DataFrame:
    """Favorites lines with ``kept``, ``user_id`` and ``movie_id``."""
    df = _with_parts(lines, ASCII_WHITESPACE + "+")
    p = F.col("_parts")
    kept = (F.size(p) == 2) & is_int64(field(p, 0)) & is_int64(field(p, 1))
    return (
        df.withColumn("kept", kept)
        .withColumn("user_id", F.when(F.col("kept"), field(p, 0).try_cast("long")))
        .withColumn("movie_id", F.when(F.col("kept"), field(p, 1).try_cast("long")))
        .drop("_parts")
        .transform(_observed, S.FAVORITES)
    )


def classify_user_titles(lines: DataFrame) -> DataFrame:
    """Key-and-title lines with ``kept``, ``key`` and ``title``."""
    df = _with_parts(lines, "\t")
    p = F.col("_parts")
    return (
        df.withColumn("kept", F.size(p) == 2)
        .withColumn("key", F.when(F.col("kept"), field(p, 0)))
        .withColumn("title", F.when(F.col("kept"), strip(field(p, 1))))
        .drop("_parts")
        .transform(_observed, S.USER_TITLES)
    )


def classify_like_counts(lines: DataFrame) -> DataFrame:
    """Title-and-count lines with ``kept``, ``title`` and ``like_count``."""
    df = _with_parts(lines, "\t")
    p = F.col("_parts")
    count = strip(field(p, 1))
    kept = (F.size(p) == 2) & is_int64(count)
    return (
        df.withColumn("kept", kept)
        .withColumn("title", F.when(F.col("kept"), strip(field(p, 0))))
        .withColumn("like_count", F.when(F.col("kept"), count.try_cast("long")))
        .drop("_parts")
        .transform(_observed, S.LIKE_COUNTS)
    )


def read_favorites(lines: DataFrame) -> DataFrame:
    """``file, offset, user_id, movie_id`` for every kept favorites line."""
    return classify_favorites(lines).where("kept").select(*_position(lines), "user_id", "movie_id")


def read_user_titles(lines: DataFrame, escaped: bool = False) -> DataFrame:
    """``file, offset, key, title`` for every kept key-and-title line.

    ``escaped`` lines are those that this library wrote.
    """
    title = unescape(F.col("title")) if escaped else F.col("title")
    return classify_user_titles(lines).where("kept").select(*_position(lines), "key", title.alias("title"))


def read_like_counts(lines: DataFrame, escaped: bool = False) -> DataFrame:
    """``file, offset, title, like_count`` for every kept title-and-count line.

    ``escaped`` lines are those that this library wrote.
    """
    title = unescape(F.col("title")) if escaped else F.col("title")
    return classify_like_counts(lines).where("kept").select(*_position(lines), title.alias("title"), "like_count")


def dropped_lines(
    favorites: DataFrame | None = None,
    user_titles: DataFrame | None = None,
    like_counts: DataFrame | None = None,
) -> DataFrame:
    """``dataset, file, offset, line`` for every hand-off line a reader drops."""
    parts = []
    for dataset, lines, classify in (
        (S.FAVORITES, favorites, classify_favorites),
        (S.USER_TITLES, user_titles, classify_user_titles),
        (S.LIKE_COUNTS, like_counts, classify_like_counts),
    ):
        if lines is None:
            continue
        parts.append(
            classify(lines)
            .where(~F.col("kept"))
            .select(F.lit(dataset).alias("dataset"), "file", "offset", "line")
        )
    if not parts:
        raise ValueError("dropped_lines needs at least one input")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
