"""Key order: sorted outputs and positions in a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_by_key(df: DataFrame, key: str, single_file: bool = False) -> DataFrame:
    """``df`` in ascending ``key`` order.

    The rows are range-partitioned on ``key`` and sorted within each
    partition, so partitions taken in order (and the part files a write
    produces) hold the rows in global order. ``single_file`` gathers the rows
    into one sorted partition for one output file; use it only for outputs
    known to be small.
    """
    if single_file:
        return df.repartition(1).sortWithinPartitions(F.col(key).asc())
    return df.orderBy(F.col(key).asc())


def with_positions(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ascending ``key`` order, nulls last.

    ``key`` must be unique. The rows are range-partitioned and sorted once and
    stored with their place within their partition, by a reliable checkpoint:
    both the sizes of the partitions and the result are read from that one
    copy, so they always fit each other. A position is the place plus the
    sizes of all earlier partitions. Only those sizes, one row per partition,
    are combined on one task.
    """
    place = "_place"
    ordered = df.orderBy(F.col(key).asc_nulls_last()).withColumn(place, F.monotonically_increasing_id()).checkpoint()
    # The identifier holds the partition above its low 33 bits.
    part = F.shiftright(place, 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    local = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(starts, "_part")
        .withColumn(position, F.col("_start") + local + 1)
        .drop("_part", "_start", place)
    )
