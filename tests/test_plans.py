"""Physical plans: pruned scans, no Python, no Cartesian products, one tokenization."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from cinerank import sources as R
from cinerank.plans import jobs
from cinerank.plans import reports as P

HEADLINE = ["highest_rated", "favorites_report", "favorite_titles", "favorites_with_rating",
            "tied_favorites", "file_line_accounting", "join_operation", "like_counts_ordered"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_plan_has_no_python_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir()))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_rating_scan_reads_only_the_line(spark):
    # Nothing but the line text is read, and no shuffle comes before parsing.
    path = R.lines.table_path(data_dir(), "rating_lines")
    plan = _plan(P.favorites(R.read_lines(spark, path)))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("name", ["highest_rated", "favorites_report", "tied_favorites",
                                  "favorites_with_rating", "clean_ratings"])
def test_rating_lines_are_tokenized_once(spark, name):
    # A filter on the classified columns would be pushed under the projection
    # and repeat the comma split; the accepted-row filters must sit above an
    # aggregation instead.
    plan = _plan(getattr(jobs, name)(spark, data_dir()))
    filters = [ln for ln in plan.splitlines() if "Filter" in ln and "(?:,)+" in ln]
    assert not filters, filters


def test_favorites_aggregate_combines_map_side(spark):
    plan = _plan(jobs.highest_rated(spark, data_dir()))
    assert "partial_min" in plan


def test_glob_paths_are_read(spark):
    pattern = R.lines.table_path(data_dir("odd"), "rating_*")
    assert R.read_lines(spark, pattern).count() == R.load(spark, data_dir("odd"), "rating_lines").count()


def _combined_before_the_shuffle(df) -> bool:
    # Plans are printed from the result down to the scan.
    return "Aggregate" in _plan(df).rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("name", ["clean_ratings", "rerated_movies", "late_ratings", "distinct_rating_lines"])
def test_copies_are_sought_after_the_shuffle_only(spark, name):
    # A task would otherwise keep all lines of its input split in memory.
    assert not _combined_before_the_shuffle(getattr(jobs, name)(spark, data_dir()))


def test_scores_seek_copies_after_the_shuffle_only(spark):
    # The scores themselves are stored on the way, which hides the plan before.
    timed = R.timed_ratings(R.load(spark, data_dir(), "rating_lines"))
    assert not _combined_before_the_shuffle(timed)


@pytest.fixture()
def small_splits(spark):
    """Inputs are read in many splits, as large ones are."""
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "100"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _shares(df) -> int:
    """Among how many tasks the source lines are dealt out."""
    return int(re.search(r"hashpartitioning\(file#\d+, offset#\d+L, (\d+)\)", _plan(df))[1])


@pytest.mark.parametrize("name", ["rerated_movies", "late_ratings", "distinct_rating_lines"])
def test_more_lines_are_dealt_out_among_more_tasks(spark, small_splits, name):
    # A task's share would otherwise grow with the input.
    splits = R.load(spark, data_dir(), "rating_lines").rdd.getNumPartitions()
    assert splits > 1
    assert _shares(getattr(jobs, name)(spark, data_dir())) == R.lines.SHARES * splits


def test_more_ratings_for_scores_are_dealt_out_among_more_tasks(spark, small_splits):
    # The scores themselves are stored on the way, which hides the plan before.
    lines = R.load(spark, data_dir(), "rating_lines")
    assert _shares(R.timed_ratings(lines)) == R.lines.SHARES * lines.rdd.getNumPartitions()
