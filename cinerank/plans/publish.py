"""The favorites reports published together, so that no reader sees half a run.

One run writes four text outputs of ``key TAB value`` lines in ascending key order:
each user's favorite, its title, the likes per title and the titles by number of
likes. They appear at once, when the run commits its manifest, in place of those of
the run before. A run that stops earlier leaves the published outputs as they are,
and needs no cleanup.
"""

from __future__ import annotations

import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import operators as O
from cinerank import schemas as S
from cinerank import session
from cinerank import sources as R
from cinerank.plans import reports as P
from cinerank.plans.commands import read_input
from cinerank.sources import manifests
from cinerank.sources.sinks import pair_line, read_pair

FAVORITES = "favorites"
USER_TITLES = "user_titles"
LIKE_COUNTS = "like_counts"
LIKE_GROUPS = "like_groups"


def publish(spark: SparkSession, ratings: str, movies: str, output: str, text: bool = False, quoting: str = S.STANDARD) -> None:
    """Run the reports over the line tables ``ratings`` and ``movies`` and publish them at ``output``."""
    number, _ = manifests.latest(spark, output)
    # Each step starts from the one before, which is stored once.
    favorites = P.favorites(read_input(spark, ratings, text)).checkpoint()
    titles = O.favorite_titles(favorites, P.movie_titles(read_input(spark, movies, text), quoting)).checkpoint()
    counts = O.like_counts(titles).checkpoint()
    outputs = {
        FAVORITES: (favorites, "user_id", "movie_id"),
        USER_TITLES: (titles, "user_id", "title"),
        LIKE_COUNTS: (counts, "title", "like_count"),
        LIKE_GROUPS: (O.titles_by_like_count(counts), "like_count", "titles"),
    }
    folder = manifests.new_folder(output, "run")
    for name, (rows, key, value) in outputs.items():
        rows.orderBy(key).select(pair_line(F.col(key), F.col(value))).write.text(f"{folder}/{name}")
    manifests.commit(spark, output, number, {name: f"{folder[len(output) + 1 :]}/{name}" for name in outputs})


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """``output, key, value`` of every line of the outputs published last, as text."""
    _, content = manifests.latest(spark, output)
    if content is None:
        raise FileNotFoundError(f"nothing is published at {output}")
    key, value = read_pair(F.col("value"))
    parts = [
        spark.read.text(f"{output}/{folder}").select(F.lit(name).alias("output"), key.alias("key"), value.alias("value"))
        for name, folder in content.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four reports as a reader gets them once they are published."""
    output = os.path.join(session.checkpoint_dir(spark), f"published-{uuid.uuid4().hex}")
    publish(spark, R.table_path(data_dir, S.RATING_LINES), R.table_path(data_dir, S.MOVIE_LINES), output)
    return read_published(spark, output)
