"""Late ratings against a plain-Python count that leaves each group out."""

from __future__ import annotations

import datetime as dt
import random

from conftest import line_table, rows

from cinerank import operators as O
from cinerank import sources as R


def _favorite(ratings):
    best = [(-rating, movie) for _, movie, rating, *_ in ratings if rating > 0]
    return min(best)[1] if best else None


def test_late_ratings_match_leaving_each_group_out(spark):
    rng = random.Random(3)
    landed = dt.datetime(2025, 1, 31, tzinfo=dt.timezone.utc)
    limit = int(landed.timestamp()) - 30 * 86_400
    times = [str(limit), str(limit - 1), f" {limit - 500} ", "", "soon", str(-(2**63)), str(2**63)]
    tables, plain = None, []
    for file in ("a.csv", "b.csv", "c.csv"):
        lines = []
        for _ in range(60):
            user, movie, rating, time = rng.randrange(12), rng.randrange(4), rng.choice([0, 3, 4, 5]), rng.choice(times)
            lines.append(f"{user},{movie},{rating}.0,{time}")
            own = int(time) if time.strip().lstrip("-").isdigit() and int(time) < 2**63 else None
            plain.append((user, movie, rating, file, own))
        table = line_table(spark, lines + ["x,1,2.0,5"], file=file, landed=landed)
        tables = table if tables is None else tables.unionByName(table)
    expected = []
    for user, file in {(r[0], r[3]) for r in plain}:
        late = [r for r in plain if r[0] == user and r[3] == file and r[4] is not None and r[4] < limit]
        every = [r for r in plain if r[0] == user]
        left = [r for r in every if r[3] != file or r[4] is None or r[4] >= limit]
        if late:
            expected.append((file, user, len(late), min(r[4] for r in late), _favorite(every) != _favorite(left)))
    found = O.late_ratings(R.timed_ratings(tables.unionByName(tables)))
    assert rows(found) == sorted(expected, key=repr)
    assert {r[4] for r in expected} == {True, False}
