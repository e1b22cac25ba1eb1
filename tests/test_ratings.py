"""Rating line classification: headers, rejects and typed values."""

from __future__ import annotations

import math

from conftest import line_table
from pyspark.sql import functions as F

from cinerank import sources as R

# Each line with its expected outcome, or the typed (user, movie, rating).
CASES = [
    ("userId,movieId,rating", "header"),
    ("userId,movieId,rating,timestamp", "header"),
    (" userId,movieId,rating", "bad_user_id"),
    ("UserId,movieId,rating", "bad_user_id"),
    ("abc,10,4.0", "bad_user_id"),
    ("1 ,10,4.0", "bad_user_id"),
    (" 1,10,4.0", "bad_user_id"),
    ("u12,10,4.0", "bad_user_id"),
    ("12.0,10,4.0", "bad_user_id"),
    ("１２,10,4.0", "bad_user_id"),
    ("99999999999999999999,10,4.0", "bad_user_id"),
    ("1\t10\t4.0", "bad_user_id"),
    ("", "bad_user_id"),
    (",,,", "bad_user_id"),
    ("+07,10,4.0", (7, 10, 4.0)),
    ("007,10,4.0", (7, 10, 4.0)),
    ("-12,10,4.0", (-12, 10, 4.0)),
    ("2147483648,10,4.0", (2147483648, 10, 4.0)),
    ("1,10", "missing_field"),
    ("1,10,,99", "missing_field"),
    ("1,,4.0", "missing_field"),
    ("1,10,", "missing_field"),
    ("1,x,4.0", "bad_movie_id"),
    ("1, ,4.0", "bad_movie_id"),
    ("1,12 ,4.0", (1, 12, 4.0)),
    ("1, 12,4.0", (1, 12, 4.0)),
    ("1,10,good", "bad_rating"),
    ("1,10,5.0;1700000000", "bad_rating"),
    ("1,10,4.", "bad_rating"),
    ("1,10,-1", (1, 10, -1.0)),
    ("1,10,0.0", (1, 10, 0.0)),
    ("1,10,NaN", (1, 10, float("nan"))),
    ("1,10,4.0e0", (1, 10, 4.0)),
    ("1,10, 3.5 ", (1, 10, 3.5)),
    ("1,10,4.5,1700000000,extra", (1, 10, 4.5)),
    ("1,10,4,,,", (1, 10, 4.0)),
]


def test_each_line_gets_its_outcome(spark):
    df = R.classify_ratings(line_table(spark, [c[0] for c in CASES]))
    got = {r["line"]: r for r in df.collect()}
    for line, expected in CASES:
        r = got[line]
        if isinstance(expected, str):
            assert r["outcome"] == expected, line
            assert r["user_id"] is None and r["rating"] is None, line
        else:
            assert r["outcome"] == "accepted", line
            user, movie, rating = expected
            assert (r["user_id"], r["movie_id"]) == (user, movie), line
            if math.isnan(rating):
                assert math.isnan(r["rating"]), line
            else:
                assert r["rating"] == rating, line


def test_copies_of_a_source_line_count_once(spark):
    lines = line_table(spark, ["1,10,4.0", "1,10,4.0", "2,10,3.0", "bad"])
    doubled = lines.unionByName(lines.where(F.col("offset") < 20))
    clean = R.clean_ratings(doubled)
    assert clean.count() == 3
    assert R.rejected_ratings(doubled).count() == 1
    assert R.rating_outcomes(doubled).count() == 4


def test_headers_accepted_and_rejected_cover_every_line(spark):
    lines = line_table(spark, [c[0] for c in CASES])
    headers = R.classify_ratings(lines).where("outcome = 'header'").count()
    total = R.clean_ratings(lines).count() + R.rejected_ratings(lines).count() + headers
    assert total == len(CASES)
