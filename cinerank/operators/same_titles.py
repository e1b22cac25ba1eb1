"""Catalog titles that probably name the same movie.

Titles match if they differ only in Unicode form, case and spacing, or besides in
one typing error: one character more, less or other, or two neighbours swapped, in
one word. Words shorter than :data:`LEAST` characters and those with a digit must
be the same, so that sequels and years stay apart.

No title is compared with all others. Two words with one such error between them
are equal after dropping one character from one of them or from both. So each title
is filed under itself with each character of each word dropped in turn, and only
titles under one key are compared. Each title has many keys, of which Spark's estimate
of sizes knows nothing, so the joins are told to sort and merge: broadcast, the keys of
a large catalog would all pass through the driver.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters in the shortest word that may hold an error.
LEAST = 4

_SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def fold(title: str) -> str:
    """A title without differences of Unicode form, case and spacing."""
    plain = unicodedata.normalize("NFC", unicodedata.normalize("NFD", title).casefold())
    return _SPACES.sub(" ", plain).strip(" ")


@pandas_udf(StringType())
def _folded(titles: pd.Series) -> pd.Series:
    return titles.map(fold)


def _cuts(word: Column, rest: Column) -> Column:
    # The whole word, at 0, and the word without each of its characters.
    def cut(at: Column) -> Column:
        left = F.when(at == 0, word).otherwise(F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))))
        dropped = F.when(at == 0, "").otherwise(F.substring(word, at, F.lit(1)))
        return F.struct(at.alias("at"), dropped.alias("dropped"), F.md5(F.concat(rest, left)).alias("key"))

    return F.transform(F.sequence(F.lit(0), F.length(word)), cut)


def one_error_apart(forms: DataFrame) -> DataFrame:
    """``form, other``: the folded titles of the column ``form`` that one typing error tells apart."""
    words = F.split("form", " ")
    spots = forms.select("form", words.alias("words"), F.posexplode(words).alias("place", "word")).where(
        (F.length("word") >= LEAST) & ~F.rlike("word", F.lit(r"\p{Nd}")))
    # Folded titles have no two spaces in a row, so these mark the word's place.
    rest = F.concat_ws(" ", F.slice("words", F.lit(1), F.col("place")), F.lit(""), F.slice("words", F.col("place") + 2, F.size("words")))
    cuts = spots.select("form", F.inline(_cuts(F.col("word"), F.md5(rest))))
    one, two = cuts.alias("one"), cuts.alias("two")
    longer = (F.col("one.at") == 0) != (F.col("two.at") == 0)
    away = F.abs(F.col("one.at") - F.col("two.at"))
    changed = (F.col("one.at") > 0) & (F.col("two.at") > 0) & ((away == 0) | (away == 1) & (F.col("one.dropped") == F.col("two.dropped")))
    same = (F.col("one.key") == F.col("two.key")) & (F.col("one.form") < F.col("two.form"))
    return one.join(two.hint("merge"), same & (longer | changed)).select("one.form", F.col("two.form").alias("other")).distinct()


def likely_same_titles(movies: DataFrame) -> DataFrame:
    """``title, other_title, movie_ids, other_movie_ids, distance`` for each two titles that match.

    ``title`` is the smaller by code point; ``distance`` is 0 or, with a typing
    error, 1.
    """
    titles = movies.groupBy("title").agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids")).withColumn("form", _folded("title"))
    named = titles.select("form", F.struct("title", "movie_ids").alias("one"))
    others = named.select(F.col("form").alias("other"), F.col("one").alias("two"))
    equal = named.join(others.hint("merge"), (F.col("form") == F.col("other")) & (F.col("one.title") < F.col("two.title")))
    apart = one_error_apart(named.select("form").distinct()).join(named.hint("merge"), "form").join(others.hint("merge"), "other")
    pairs = equal.select("one", "two", F.lit(0).alias("distance")).unionByName(apart.select("one", "two", F.lit(1).alias("distance")))
    first, last = F.least("one", "two"), F.greatest("one", "two")
    return pairs.select(
        first["title"].alias("title"), last["title"].alias("other_title"), first["movie_ids"].alias("movie_ids"),
        last["movie_ids"].alias("other_movie_ids"), F.col("distance").cast("long").alias("distance"))
