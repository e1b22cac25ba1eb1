"""Outputs in the order of arrival, on rows worked out by hand."""

from __future__ import annotations

from conftest import data_dir, line_table, rows
from pyspark.sql import functions as F

from cinerank.plans import jobs
from cinerank.plans.replay import replay


def test_ties_and_titles_follow_the_arrival_of_splits(spark):
    late = "9,9,1.0," + "0" * 16_384  # fills the first split
    ratings = line_table(spark, ["userId,movieId,rating", "1,10,4.0", "1,11,4.0", "2,10,3.0", "3,10,0.0", late,
                                 "1,20,4.0", "1, 5,4.0", "2,20,2.0", "4,x7,1.0", "5,1,bad", "3000000000,1,1.0", "２９,7,1.0"], "r.csv")
    movies = line_table(spark, ["10,Amber,Drama", "10,Blue,Drama", '11,"Cut, The",Drama'], "m1.csv")
    movies = movies.unionByName(line_table(spark, ["10,Zero,Drama"], "m2.csv"))
    arrivals = spark.createDataFrame(
        [(7, "r.csv", 0), (3, "r.csv", 16_384), (5, "m1.csv", 0), (1, "m2.csv", 0)], "arrival long, file string, start long")
    assert rows(replay(ratings, movies, arrivals).select("output", "line")) == sorted([
        ("highestRated", "1\t20"),
        ("highestRated", "2\t10"),
        ("highestRated", "3\t"),
        ("highestRated", "4\tx7"),
        ("highestRated", "9\t9"),
        ("highestRated", "29\t7"),
        ("joinOperation", "10\tZero Amber Blue"),
        ("likeCount", "Zero Amber Blue\t1"),
    ], key=repr)


def test_replay_has_one_line_per_key(spark):
    found = jobs.legacy_tie_order_replay(spark, data_dir())
    assert found.groupBy("output", "key").count().where(F.col("count") > 1).count() == 0
    assert found.select("output").distinct().count() == 3
