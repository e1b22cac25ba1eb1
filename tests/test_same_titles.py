"""Likely same titles against a comparison of all pairs."""

from __future__ import annotations

import functools
import itertools
import unicodedata

from conftest import data_dir, rows

from cinerank import operators as O
from cinerank import schemas as S
from cinerank import sources as R
from cinerank.operators import same_titles

fold = functools.cache(same_titles.fold)


def one_error(a, b):
    """Whether an insertion, deletion, replacement or swap of neighbours turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return a[at:] == b[at + 1 :]
    return a[at + 1 :] == b[at + 1 :] or (a[at : at + 2] == b[at : at + 2][::-1] and a[at + 2 :] == b[at + 2 :])


def distance(one, other):
    a, b = fold(one).split(" "), fold(other).split(" ")
    if a == b:
        return 0
    differing = [(x, y) for x, y in zip(a, b) if x != y]
    if len(a) != len(b) or len(differing) != 1:
        return None
    (x, y), = differing
    sound = all(len(w) >= 4 and not any(unicodedata.category(c) == "Nd" for c in w) for w in (x, y))
    return 1 if sound and one_error(x, y) else None


def all_pairs(movies):
    ids = {}
    for movie_id, title in movies:
        ids.setdefault(title, set()).add(movie_id)
    found = []
    for one, other in itertools.combinations(sorted(ids), 2):
        if (away := distance(one, other)) is not None:
            found.append((one, other, tuple(sorted(ids[one])), tuple(sorted(ids[other])), away))
    return sorted(found, key=repr)


# Made up for the test, with typing errors on purpose.
TITLES = [
    "Blue Hour", "Bleu Hour", "Blue Hours", "Blu Hour", "blue  hour", "Blue\u00a0Hour ", "Blux Hour", "Elbu Hour", "Blue Hour 2", "Blue Hour 3",
    "Caf\u00e9 Noir", "Cafe\u0301 noir", "Cafe Noir", "CAF\u00c9 NOIR", "Stra\u00dfe", "STRASSE", "Strase", "Year 1984", "Year 1985", "Yaer 1984",
    "aaaa", "aaaaa", "aaba", "abaa", "aaab", "The Cat", "The Cot", "The Cats", "The Coats", "Hour Blue", "", " ", "\U0001f600\U0001f601\U0001f602\U0001f603",
    "\U0001f601\U0001f600\U0001f602\U0001f603", "ab3cd", "ab4cd", "long " * 300 + "wrod", "long " * 300 + "word", "x" * 3000, "x" * 3001,
]


def test_made_up_titles(spark):
    movies = [(n, title) for n, title in enumerate(TITLES)] + [(100, "Blue Hour"), (0, "Blue Hour")]
    found = O.likely_same_titles(spark.createDataFrame(movies, "movie_id long, title string"))
    assert rows(found) == all_pairs(movies)


def test_catalog(spark):
    movies = R.clean_movies(R.load(spark, data_dir("odd"), S.MOVIE_LINES)).select("movie_id", "title")
    expected = all_pairs([tuple(r) for r in movies.collect()])
    assert expected
    assert rows(O.likely_same_titles(movies)) == expected


def test_no_title_passes_through_the_driver(spark):
    movies = R.clean_movies(R.load(spark, data_dir(), S.MOVIE_LINES))
    plan = O.likely_same_titles(movies)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
