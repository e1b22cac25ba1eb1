"""Favorites and like groups against plain-Python versions on generated lines."""

from __future__ import annotations

import math
import random

from conftest import line_table

from cinerank.plans import reports as P

# Made up for the test: rating lines with ties, repeats, zero, negative and
# NaN ratings, bad lines, and a catalog with a repeated id and shared titles.
RNG = random.Random(7)
RATING_VALUES = ["5.0", "4.5", "4", "3.5", "0.0", "-1", "NaN", "4.0e0", "x"]
RATINGS = ["userId,movieId,rating"] + [
    f"{RNG.choice(['1', '2', '3', '11', '11', '11', '-4', '+5', 'u6'])},"
    f"{RNG.randint(1, 9)},{RNG.choice(RATING_VALUES)}"
    for _ in range(400)
]
TITLES = {1: ["Amber"], 2: ["Blue"], 3: ["Amber"], 4: ["Cut B", "Cut A"], 5: ["Été"],
          6: ["Amber"], 7: ["Dune"]}
MOVIES = ["movieId,title,genres"] + [
    f"{mid},{t},Drama" for mid, ts in TITLES.items() for t in ts
]


def _favorites():
    best = {}
    for line in RATINGS[1:]:
        user_raw, movie_raw, rating_raw = line.split(",")
        try:
            user = int(user_raw) if user_raw.lstrip("+-").isdigit() else None
            rating = float(rating_raw) if rating_raw != "x" else None
        except ValueError:
            user = rating = None
        if user is None or rating is None:
            continue
        movie = int(movie_raw)
        best.setdefault(user, None)
        if rating > 0 and not math.isnan(rating):
            key = (-rating, movie)
            if best[user] is None or key < best[user]:
                best[user] = key
    return {u: (k[1] if k else None) for u, k in best.items()}


def test_favorites_match_a_plain_python_arg_max(spark):
    got = {r["user_id"]: r["movie_id"] for r in
           P.favorites(line_table(spark, RATINGS)).collect()}
    assert got == _favorites()


def test_like_groups_match_plain_python_counts(spark):
    joined = {mid: " ".join(sorted(ts)) for mid, ts in TITLES.items()}
    counts = {}
    for movie in _favorites().values():
        if movie in joined:
            counts[joined[movie]] = counts.get(joined[movie], 0) + 1
    groups = {}
    for title, n in counts.items():
        groups.setdefault(n, []).append(title)
    expected = sorted((n, " ".join(sorted(ts))) for n, ts in groups.items())
    report = P.favorites_report(line_table(spark, RATINGS), line_table(spark, MOVIES))
    assert sorted(tuple(r) for r in report.collect()) == expected
