"""Moves of favorites and text exports as streams, against plain Python and batch runs."""

from __future__ import annotations

import datetime as dt
import os
import random
from types import SimpleNamespace

import pandas as pd
from conftest import line_table, rows

from cinerank import streaming
from cinerank.streaming import moves


def plain(files):
    """Moves of all lines in order, from (file, lines)."""
    best, found = {}, []
    for file, lines in files:
        offset = 0
        for line in lines:
            user, movie, rating = line.split(",")
            new = (-float(rating), int(movie))
            if float(rating) > 0 and new < best.get(user, (0, 0)):
                previous = best[user][1] if user in best else None
                if previous != int(movie):
                    found.append((file, offset, int(user), previous, int(movie)))
                best[user] = new
            offset += len(line) + 1
    return sorted(found, key=repr)


def test_moves_in_any_batches_and_after_a_stop(spark, scratch_dir):
    rng = random.Random(2)
    files = [(f"{n}.csv", [f"{rng.randrange(9)},{rng.randrange(6)},{rng.choice([0, 3, 4, 4.5, 5])}" for _ in range(25)]) for n in range(5)]
    landing, root, other = (os.path.join(scratch_dir, name) for name in ("landing", "state", "other"))

    def land(day, file, lines):
        landed = dt.datetime(2025, 1, 1 + day, tzinfo=dt.timezone.utc)
        line_table(spark, lines, file=file, landed=landed).repartition(3).write.parquet(f"{landing}/{day}")

    for n, (file, lines) in enumerate(files[:3]):
        land(n, file, lines)
    streaming.follow_moves(spark, landing, root, max_files_per_trigger=None)
    assert rows(streaming.read_moves(spark, root)) == plain(files[:3])
    # A copy of an earlier file comes late.
    for n, (file, lines) in enumerate([files[3], files[0], files[4]], 3):
        land(n, file, lines)
        streaming.follow_moves(spark, landing, root, max_files_per_trigger=None)
    assert rows(streaming.read_moves(spark, root)) == plain(files)
    streaming.follow_moves(spark, landing, other, max_files_per_trigger=None)
    assert rows(streaming.read_moves(spark, other)) == plain(files)


def test_users_of_a_group_share_one_call():
    landed = pd.Timestamp("2025-01-01", tz="UTC")
    lines = pd.DataFrame([(7, user, landed, "a.csv", 9 * user + n, 3.0 + n, 2**60 + n) for user in (1, 2, 3) for n in (1, 0)],
                         columns=["users", "user_id", "landed", "file", "offset", "rating", "movie_id"])
    state = SimpleNamespace(exists=False, update=lambda new: kept.append(new))
    kept = []
    # The parts of a group come in any order.
    (found,) = moves._moves((7,), iter([lines[::2], lines[1::2]]), state)
    assert found["user_id"].tolist() == [1, 1, 2, 2, 3, 3]
    assert found["previous_movie_id"].isna().tolist() == [True, False] * 3
    assert found["previous_movie_id"].dropna().tolist() == [2**60] * 3
    state = SimpleNamespace(exists=True, get=kept[0], update=kept.append)
    (found,) = moves._moves((7,), iter([lines]), state)
    assert found.empty and kept[0] == kept[1]


def test_only_lines_above_the_best_so_far_are_sorted(monkeypatch):
    landed = pd.Timestamp("2025-01-01", tz="UTC")
    names = ["users", "user_id", "landed", "file", "offset", "rating", "movie_id"]
    sizes, kept, improving = [], [], moves._improving
    monkeypatch.setattr(moves, "_improving", lambda lines: sizes.append(len(lines)) or improving(lines))
    first = pd.DataFrame([(7, user, landed, "a.csv", user, 4.0, 10) for user in (1, 2, 3)], columns=names)
    list(moves._moves((7,), iter([first]), SimpleNamespace(exists=False, update=kept.append)))
    # Lower, an equal rating of a later movie, the same movie rated higher, a new favorite, a new user.
    more = [(1, 3.0, 9), (1, 4.0, 11), (2, 5.0, 10), (3, 4.0, 8), (4, 0.5, 10)]
    lines = pd.DataFrame([(7, user, landed, "b.csv", n, rating, movie) for n, (user, rating, movie) in enumerate(more)], columns=names)
    (found,) = moves._moves((7,), iter([lines]), SimpleNamespace(exists=True, get=kept[0], update=kept.append))
    assert sizes == [3, 3]
    assert found["user_id"].tolist() == [3, 4] and found["movie_id"].tolist() == [8, 10]
    assert found["previous_movie_id"].isna().tolist() == [False, True] and found["previous_movie_id"].iloc[0] == 10
