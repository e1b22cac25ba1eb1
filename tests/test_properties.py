"""Laws that hold for any input: coverage, sums and order independence."""

from __future__ import annotations

from conftest import data_dir, rows
from pyspark.sql import functions as F

from cinerank import operators as O
from cinerank import sources as R
from cinerank.plans import jobs
from cinerank.plans import reports as P


def _tables(spark):
    d = data_dir()
    return R.load(spark, d, "rating_lines"), R.load(spark, d, "movie_lines")


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    ratings, movies = _tables(spark)
    shuffled = ratings.repartition(7, F.rand(3)).sortWithinPartitions(F.desc("offset"))
    assert rows(P.favorites_report(ratings, movies)) == rows(P.favorites_report(shuffled, movies))
    assert rows(P.favorites(ratings)) == rows(P.favorites(shuffled.coalesce(1)))


def test_one_row_per_user_and_users_are_covered_once(spark):
    d = data_dir()
    favs = jobs.highest_rated(spark, d)
    assert favs.count() == favs.select("user_id").distinct().count()
    matched = jobs.favorite_titles(spark, d).select("user_id")
    unmatched = jobs.unmatched_favorites(spark, d).select("user_id")
    without = jobs.users_without_favorite(spark, d).select("user_id")
    parts = matched.unionByName(unmatched).unionByName(without)
    assert parts.count() == favs.count()
    assert parts.distinct().count() == favs.count()


def test_like_counts_sum_to_matched_users(spark):
    d = data_dir()
    total = jobs.favorite_like_counts(spark, d).agg(F.sum("like_count")).first()[0]
    assert total == jobs.favorite_titles(spark, d).count()
    groups = jobs.favorite_like_groups_list(spark, d)
    titles = groups.select(F.explode("titles").alias("t"))
    assert titles.count() == titles.distinct().count() == jobs.favorite_like_counts(spark, d).count()


def test_every_source_line_is_accounted_for(spark):
    ratings, _ = _tables(spark)
    acc = jobs.file_line_accounting(spark, data_dir())
    bad = acc.where("lines != headers + accepted + rejected").count()
    assert bad == 0
    distinct = ratings.select("file", "offset").distinct().count()
    assert acc.agg(F.sum("lines")).first()[0] == distinct


def test_positions_run_from_one_without_gaps(spark):
    ordered = jobs.like_counts_ordered(spark, data_dir())
    got = [r["position"] for r in ordered.orderBy("title").collect()]
    assert got == list(range(1, len(got) + 1))


def test_positions_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select(F.format_string("k%05d", "id").alias("k"))
    got = O.with_positions(df.repartition(11), "k").orderBy("k").collect()
    assert [r["position"] for r in got] == list(range(1, 5001))


def test_tied_favorites_lead_with_the_favorite(spark):
    d = data_dir()
    tied = jobs.tied_favorites(spark, d).select("user_id", F.col("movie_ids")[0].alias("first"))
    favs = jobs.highest_rated(spark, d)
    mismatched = tied.join(favs, "user_id").where("first != movie_id").count()
    assert mismatched == 0
