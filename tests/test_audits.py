"""Audits of stored and exported favorites, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from conftest import line_table, rows

from cinerank import operators as O
from cinerank import sources as R
from cinerank.plans import reports as P

DAY = dt.datetime(2025, 6, 1, 23, 59, 59, 999_999, tzinfo=dt.timezone.utc)
NEXT = DAY + dt.timedelta(microseconds=1)


def test_audit_tells_ties_from_differences(spark):
    ratings = line_table(spark, ["1,10,4.0", "2,10,4.0", "2,20,4.0", "3,10,4.0", "3,20,3.0", "4,10,0.0",
                                 "5,10,1.0", "6,10,1.0", "7,10,0.0", "x,1,1.0"], landed=DAY)
    exported = line_table(spark, ["1\t10", "1\t10", "2\t20", "3\t20", "4\t10", "5\t10", "5\t11", "8\t1", "9\t"])
    found = O.audit_favorites(R.read_favorites(exported), R.rating_values(ratings))
    assert {tuple(r)[0]: (r.exported, r.movie_id, r.verdict) for r in found.collect()} == {
        1: ([10], 10, "same"),
        2: ([20], 10, "tied"),
        3: ([20], 10, "different"),
        4: ([10], None, "no_favorite"),
        5: ([10, 11], 10, "conflicting"),
        6: ([], 10, "not_exported"),
        8: ([1], None, "no_favorite"),
    }


def test_moves_follow_each_day(spark):
    first = line_table(spark, ["1,20,4.0", "2,20,0.0", "3,20,5.0"], "a.csv", DAY)
    second = line_table(spark, ["1,10,4.0", "2,30,1.0", "3,10,4.0"], "b.csv", NEXT)
    movies = line_table(spark, ["10,Amber,Drama", "20,Blue,Drama"])
    found = P.favorite_moves(first.unionByName(second).unionByName(second), movies)
    one, two = DAY.date(), NEXT.date()
    assert rows(found) == sorted([
        (one, 1, None, 20, None, "Blue"),
        (one, 3, None, 20, None, "Blue"),
        (two, 1, 20, 10, "Blue", "Amber"),
        (two, 2, None, 30, None, None),
    ], key=repr)


def test_genres_of_all_rows_of_a_movie_count_once(spark):
    ratings = line_table(spark, ["1,10,4.0", "2,20,4.0", "3,30,5.0", "4,99,5.0"], landed=DAY)
    movies = line_table(spark, ["10,Blue,Drama| War ", "20,Amber,Drama||Drama", "30,Blue,drama", "30,Blue,War", "40,Coda,Short"])
    assert rows(P.genre_like_report(ratings, movies)) == sorted([
        ("Drama", 2, 2, "Amber"),
        ("War", 2, 2, "Blue"),
        ("drama", 1, 1, "Blue Blue"),
        ("Short", 1, 0, None),
    ], key=repr)
