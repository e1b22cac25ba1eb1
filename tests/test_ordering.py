"""Positions in a global order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank.operators.ordering import with_positions


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_positions_have_no_gaps_at_any_size(spark, scratch_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        titles = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("title"), (F.col("id") % 9).alias("likes"))
        placed = with_positions(titles.groupBy("title").agg(F.sum("likes").alias("likes")), "title")
        placed.write.parquet(f"{scratch_dir}/placed")
        for result in (spark.read.parquet(f"{scratch_dir}/placed"), placed.persist()):
            assert result.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first() == (400_000, 400_000, 1, 400_000)
        assert [r.position for r in placed.orderBy("title").limit(50).collect()] == list(range(1, 51))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
