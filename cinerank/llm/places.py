"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ordering import with_positions


def with_places(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``first``, ``place`` and ``members`` to each row.

    ``place`` counts from 0 within the rows of an equal ``group``, in ascending
    order of the ``order`` columns, nulls first; ``members`` is the number of
    these rows. ``first`` is a number of the group's own, ascending with
    ``group``, null first. All rows are sorted as one, so that a group that
    holds most of them is spread over tasks.
    """
    placed = with_positions(rows.withColumn("_order", F.struct(group, *order)), "_order", "_position").drop("_order")
    groups = placed.groupBy(F.col(group).alias("_group")).agg(
        F.min("_position").alias("first"), F.count("*").alias("members"))
    return placed.join(groups, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        "place", F.col("_position") - F.col("first")).drop("_group", "_position")
