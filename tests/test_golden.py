"""A small hand-checked data set run through every stage of the chain."""

from __future__ import annotations

import pytest
from conftest import line_table

from cinerank import operators as O
from cinerank import sources as R
from cinerank.plans import reports as P

RATINGS = """userId,movieId,rating,timestamp
1,10,5.0,1000
1,20,3.0,1001
2,10,4.5,1002
2,30,4.0,1003
3,30,4.0,1004
3,20,4.0,1005
4,30,5.0,1006
5,99,5.0,1007
6,10,0.0,1008
7,60,2.0,1009
10,40,3.5,1010""".splitlines()

MOVIES = """movieId,title,genres
10,Amber Road,Comedy|Drama
20,Blue Hour,Drama
30,"Harbor, The",Romance
40,Amber Road,Documentary
50,Unseen,Horror
60,Cut B,Drama
60,Cut A,Drama""".splitlines()


@pytest.fixture()
def tables(spark):
    return line_table(spark, RATINGS, "ratings.csv"), line_table(spark, MOVIES, "movies.csv")


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_favorite_per_user(tables):
    ratings, _ = tables
    got = {r[0]: r[1] for r in P.favorites(ratings).collect()}
    assert got == {1: 10, 2: 10, 3: 20, 4: 30, 5: 99, 6: None, 7: 60, 10: 40}


def test_favorite_titles(tables):
    assert collect(P.favorite_titles(*tables)) == [
        (1, "Amber Road"), (2, "Amber Road"), (3, "Blue Hour"), (4, "Harbor, The"),
        (7, "Cut A Cut B"), (10, "Amber Road")]


def test_like_counts(tables):
    assert collect(P.favorite_like_counts(*tables)) == [
        ("Amber Road", 3), ("Blue Hour", 1), ("Cut A Cut B", 1), ("Harbor, The", 1)]


def test_favorites_report(tables):
    assert collect(P.favorites_report(*tables)) == [
        (1, "Blue Hour Cut A Cut B Harbor, The"), (3, "Amber Road")]
    lists = collect(P.favorites_report(*tables, sep=None))
    assert lists == [(1, ["Blue Hour", "Cut A Cut B", "Harbor, The"]), (3, ["Amber Road"])]


def test_legacy_title_map_and_duplicate_report(tables):
    _, movies = tables
    assert collect(P.movie_titles(movies, "legacy")) == [
        (10, "Amber Road"), (20, "Blue Hour"), (40, "Amber Road"), (50, "Unseen"),
        (60, "Cut A Cut B")]
    assert collect(P.duplicate_title_report(movies, "legacy")) == [
        (1, "Blue Hour Cut A Cut B Unseen"), (2, "Amber Road")]


def test_tied_and_without_favorite(tables):
    ratings, _ = tables
    assert collect(O.tied_favorites(R.rating_values(ratings))) == [(3, 4.0, [20, 30], 2)]
    assert collect(O.users_without_favorite(R.clean_ratings(ratings))) == [(6, 1)]


def test_unmatched_and_likes_per_movie(tables):
    ratings, movies = tables
    favs = P.favorites(ratings)
    clean = R.clean_movies(movies)
    assert collect(O.unmatched_favorites(favs, clean)) == [(5, 99)]
    assert collect(O.likes_per_movie(favs, clean)) == [
        (10, 2, True), (20, 1, True), (30, 1, True), (40, 1, True), (60, 1, True), (99, 1, False)]


def test_top_and_positions(tables):
    counts = P.favorite_like_counts(*tables)
    assert collect(O.top_liked(counts, 2)) == [(1, "Amber Road", 3), (2, "Blue Hour", 1)]
    ordered = O.with_positions(counts, "title").select("position", "title")
    assert collect(ordered) == [
        (1, "Amber Road"), (2, "Blue Hour"), (3, "Cut A Cut B"), (4, "Harbor, The")]
