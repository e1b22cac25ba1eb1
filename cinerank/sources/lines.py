"""Line tables: the raw text exports, one row per source line.

A line table has ``file`` (path of the source text file), ``offset`` (byte
offset of the line's first byte in that file) and ``line`` (the text with its
terminator removed). Rating exports also carry ``landed``, the time the file
arrived. ``(file, offset)`` names one source line; a restarted load can leave
whole-row copies of the same source line, which :func:`distinct_source_lines`
removes.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas as S


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet line table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


_metric_ids = itertools.count()

# Tasks among which the lines of one input split are dealt out, at least. A split of
# compressed lines takes many times its size in memory.
SHARES = 8


def read_lines(spark: SparkSession, path: str, landed: bool = False) -> DataFrame:
    """Read a Parquet line table, with the ``landed`` column that rating exports have if asked.

    The schema is fixed, so no file is opened to find it. The scan is lazy:
    later projections prune the columns that are read and filters are pushed
    into the Parquet reader.
    """
    return spark.read.schema(S.RATING_LINE_SCHEMA if landed else S.LINE_SCHEMA).parquet(path)


def observe_outcomes(df: DataFrame, dataset: str, ok: Column) -> DataFrame:
    """Record line counts of a classified table as observed metrics.

    Reports ``lines`` and ``ok`` (accepted or kept lines) under a metric
    name starting with ``dataset`` each time the plan runs. The metrics node
    also keeps later filters on the classification above it: without it the
    optimizer would push such a filter below the projection and evaluate the
    tokenization once for every use of a field instead of once per line.
    """
    name = f"{dataset}_outcomes_{next(_metric_ids)}"
    return df.observe(
        name,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("ok"),
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the line table ``name`` stored under ``data_dir``."""
    return read_lines(spark, table_path(data_dir, name), landed=name == S.RATING_LINES)


def distinct_source_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``(file, offset)``.

    Rows that share a source position are whole-row copies, so any copy may
    stand for the line. The rows are dealt out by both columns, which spreads a
    file that holds many rows over all tasks.
    """
    return _dealt(lines).dropDuplicates(["file", "offset"])


def _dealt(lines: DataFrame) -> DataFrame:
    # Few lines have copies, so looking for them before the shuffle too would save
    # next to nothing, but keep all lines of an input split in memory. A given number
    # of partitions is not lowered afterwards, which would make each task's share grow.
    return lines.repartition(shares(lines), "file", "offset")


def shares(lines: DataFrame) -> int:
    """Among how many tasks to deal out ``lines``, so that a task's share doesn't grow with the input."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(parts, SHARES * lines.rdd.getNumPartitions())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per source line of rows that carry text.

    Rows sharing a ``(file, offset)`` are whole-row copies, so dropping exact
    duplicates keeps one row per source line. Grouping on every column keeps
    the aggregation hash-based even with string columns (keeping the first
    string of a group would need a sort-based one). Use
    :func:`distinct_source_lines` for typed rows, where floating-point keys
    would otherwise be normalized.
    """
    return _dealt(lines).distinct()


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files written by the sinks back as ``file, line`` rows.

    Intended for checking outputs this package wrote; lines keep their text
    exactly and ``file`` is the full path of the part file.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


__all__ = [
    "distinct_lines",
    "distinct_source_lines",
    "load",
    "observe_outcomes",
    "read_lines",
    "read_text",
    "shares",
    "table_path",
]
