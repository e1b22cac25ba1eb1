"""Outputs published together, and the manifests that commit them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_dir, line_table, rows
from pyspark.sql import functions as F

from cinerank.__main__ import main
from cinerank.functions.text import escape, unescape
from cinerank.plans import commands, jobs

LANDED = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
ODD = ["a\tb", "\\", "\\t", "\\\t", "\\\\t", "\n\\n\r", "plain", "", "tab\t", "\\" * 5 + "\n"]


def test_odd_titles_come_back(spark):
    texts = spark.createDataFrame([(t,) for t in ODD], "t string").select("t", escape(F.col("t")).alias("written"))
    for r in texts.select("t", "written", unescape(F.col("written")).alias("read")).collect():
        assert r.read == r.t and not set(r.written) & set("\t\r\n")


def _inputs(spark, folder, ratings):
    line_table(spark, ratings, "r.csv", LANDED).write.parquet(f"{folder}/ratings")
    line_table(spark, ["10,Tab\there,Drama", "20,Back\\slash,Drama"], "m.csv").write.parquet(f"{folder}/movies")
    return f"{folder}/ratings", f"{folder}/movies"


def test_each_output_has_the_rows_of_its_query(spark):
    counts = {r.output: r["count"] for r in jobs.published_outputs(spark, data_dir()).groupBy("output").count().collect()}
    for name, job in {"favorites": jobs.highest_rated, "user_titles": jobs.favorite_titles,
                      "like_counts": jobs.favorite_like_counts, "like_groups": jobs.favorites_report}.items():
        assert counts[name] == job(spark, data_dir()).count()


def test_titles_with_tabs_survive_from_command_to_command(spark, scratch_dir):
    favorites = line_table(spark, ["1\t10", "2\t10", "3\t20"], "f.txt")
    favorites.write.parquet(f"{scratch_dir}/favorites")
    _, movies = _inputs(spark, scratch_dir, ["1,10,4.0"])
    commands.join_operation(spark, f"{scratch_dir}/favorites", movies, f"{scratch_dir}/joined")
    found = commands.like_count(spark, f"{scratch_dir}/joined", f"{scratch_dir}/groups", text=True, escaped=True)
    assert rows(found) == [(1, "Back\\slash"), (2, "Tab\there")]
