"""Movie scores against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import math
import random

from conftest import line_table

from cinerank import operators as O
from cinerank import sources as R

LANDED = dt.datetime(2025, 1, 31, tzinfo=dt.timezone.utc)


def test_scores_of_latest_ratings(spark):
    rng = random.Random(5)
    now = int(LANDED.timestamp())
    lines, latest = [], {}
    for _ in range(500):
        user, movie, rating = rng.randrange(20), rng.randrange(8), rng.choice(["0.0", "-1", "NaN", "1e999", "2.5", "4.0", "5"])
        time = rng.choice(["", now, now - 1, now + 1])
        lines.append(f"{user},{movie},{rating},{time}")
        if 0 < float(rating) < math.inf and movie != 7:
            latest[user, movie] = max(latest.get((user, movie), (-1, 0)), (time or now, float(rating)))
    rated = {}
    for (_, movie), (_, rating) in latest.items():
        rated.setdefault(movie, []).append(rating)
    mean = sum(map(sum, rated.values())) / sum(map(len, rated.values()))

    table = line_table(spark, [*lines, "x,1,5.0"], landed=LANDED)
    titles = spark.createDataFrame([(n, f"title {n % 3}") for n in range(7)] + [(99, "unrated")], "movie_id long, title string")
    found = O.movie_scores(O.current_ratings(R.timed_ratings(table.unionByName(table))), titles).collect()
    assert sorted(r.movie_id for r in found) == sorted(rated)
    for r in found:
        own = rated[r.movie_id]
        assert (r.title, r.raters) == (f"title {r.movie_id % 3}", len(own))
        assert math.isclose(r.average, sum(own) / len(own)) and math.isclose(r.score, (sum(own) + 10 * mean) / (len(own) + 10))


def test_no_ratings(spark):
    titles = spark.createDataFrame([(1, "x")], "movie_id long, title string")
    assert O.movie_scores(O.current_ratings(R.timed_ratings(line_table(spark, ["x"], landed=LANDED))), titles).collect() == []
