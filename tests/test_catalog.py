"""Catalog reading in standard CSV and legacy modes."""

from __future__ import annotations

import pytest
from conftest import line_table

from cinerank import sources as R

# line -> (legacy outcome or title, standard outcome or title)
CASES = {
    "movieId,title,genres": ("header", "header"),
    "1, Plain ,Drama": ("Plain", "Plain"),
    '2,"Harbor, The",Drama': ("bad_quotes", "Harbor, The"),
    '3,"Say ""Hi"", Sam",Comedy': ("bad_quotes", 'Say "Hi", Sam'),
    '4,"Open,Drama': ("Open", "bad_quotes"),
    '5,"Gate, The","Drama"': ("Gate", "Gate, The"),
    "6,Red, Blue,Drama": ("Red", "malformed"),
    "7,,Drama": ("missing_field", "missing_field"),
    "8,No Genre,": ("missing_field", "missing_field"),
    ",No Id,Drama": ("malformed", "malformed"),
    "9,Short": ("malformed", "malformed"),
    "-1,Negative,Drama": ("malformed", "malformed"),
    "m12,Letters,Drama": ("malformed", "malformed"),
    "99999999999999999999,Huge,Drama": ("bad_movie_id", "bad_movie_id"),
    "10,Été,Drama": ("Été", "Été"),
    "  11, Spaced Out ,Drama  ": ("Spaced Out", "Spaced Out"),
    '12,"  Padded  ",Drama': ("bad_quotes", "Padded"),
    '13,Say "Hi",Drama': ("bad_quotes", 'Say "Hi"'),
    '14,"Tab\tInside",Drama': ("bad_quotes", "Tab\tInside"),
    '15,"A"x,Drama': ("bad_quotes", "malformed"),
    '""': ("malformed", "malformed"),
    '16,"Needless","(no genres listed)"': ("Needless", "Needless"),
}


@pytest.mark.parametrize("mode,column", [("legacy", 0), ("standard", 1)])
def test_catalog_lines(spark, mode, column):
    df = R.classify_movies(line_table(spark, list(CASES)), mode)
    got = {r["line"]: r for r in df.collect()}
    for line, expected in CASES.items():
        r = got[line]
        want = expected[column]
        if r["outcome"] == "accepted":
            assert r["title"] == want, (mode, line)
        else:
            assert r["outcome"] == want, (mode, line)
            assert r["title"] is None


def test_legacy_keeps_the_quote_in_genres(spark):
    df = R.clean_movies(line_table(spark, ['5,"Gate, The","Drama"']), "legacy")
    (row,) = df.collect()
    assert (row["movie_id"], row["title"], row["genres"]) == (5, "Gate", 'The","Drama"')


def test_unknown_mode_is_refused(spark):
    with pytest.raises(ValueError):
        R.classify_movies(line_table(spark, ["1,A,B"]), "loose")


def test_every_line_is_header_accepted_or_rejected(spark):
    lines = line_table(spark, list(CASES))
    for mode in ("legacy", "standard"):
        headers = R.classify_movies(lines, mode).where("outcome = 'header'").count()
        total = R.clean_movies(lines, mode).count() + R.rejected_movies(lines, mode).count()
        assert total + headers == len(CASES)
