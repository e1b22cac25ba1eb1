"""Text outputs: ``key TAB value`` lines, committed all at once.

Every output is first written by Spark into a fresh, hidden staging folder
next to the destination and then renamed into place, so the destination
either holds a complete result or does not exist. A run stopped half way
leaves only its own staging folder behind, and rerunning needs no manual
cleanup. An existing destination is refused unless ``replace=True``; even
then nothing is deleted: the old output is renamed aside to a timestamped
sibling.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.text import escape, unescape


class OutputExistsError(FileExistsError):
    """The destination of a write already exists and replacing was not asked for."""


def filesystem_path(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = filesystem_path(spark, path)
    return bool(fs.exists(p))


def pair_line(key: Column, value: Column) -> Column:
    """``key TAB value`` as text; a NULL value writes nothing after the tab.

    Tabs, line ends and backslashes within them are escaped, so that a title that
    holds any comes back whole; :func:`read_pair` reads such lines.
    """
    return F.concat_ws("\t", escape(key.cast("string")), F.coalesce(escape(value.cast("string")), F.lit("")))


def read_pair(line: Column) -> tuple[Column, Column]:
    """Key and value of a line that :func:`pair_line` made, as text."""
    parts = F.split(line, "\t", 2)
    return unescape(F.get(parts, 0)), unescape(F.get(parts, 1))


class Output:
    """A destination folder filled by one or more writes, then committed.

    Use as a context manager::

        with Output(spark, "/data/out", replace=False) as out:
            out.write_lines(df.select(pair_line(...).alias("line")))
            out.write_parquet(rejects, "_rejects")

    Sub-folders whose names start with ``_`` are skipped by text and Parquet
    readers of the main folder, which keeps side outputs beside the result.
    Writes append into the staging folder, which belongs to this run alone,
    so side outputs and the result can be written in any order.
    """

    def __init__(self, spark: SparkSession, path: str, replace: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.replace = replace
        # Qualified, so that a relative path is staged beside its destination.
        fs, p = filesystem_path(spark, self.path)
        full = fs.makeQualified(p)
        parent = full.getParent().toString().rstrip("/")
        self.staging = f"{parent}/.{full.getName()}.staging-{uuid.uuid4().hex}"

    def __enter__(self) -> "Output":
        if exists(self.spark, self.path) and not self.replace:
            raise OutputExistsError(f"output location already exists: {self.path}")
        return self

    def _target(self, sub: str | None) -> str:
        return self.staging if not sub else f"{self.staging}/{sub}"

    def write_lines(self, lines: DataFrame, sub: str | None = None, sort_by: str | None = None):
        """Write the single string column of ``lines`` as text lines.

        With ``sort_by`` the rows are range-partitioned and sorted on that
        column, so part files taken in name order hold the lines in order.
        """
        text_columns = [c for c in lines.columns if c != sort_by]
        if len(text_columns) != 1:
            raise ValueError(f"expected one text column besides the sort key, got {text_columns}")
        if sort_by is not None:
            lines = lines.orderBy(sort_by)
        lines.select(text_columns[0]).write.mode("append").text(self._target(sub))

    def write_parquet(self, df: DataFrame, sub: str | None = None):
        """Write ``df`` as Parquet."""
        df.write.mode("append").parquet(self._target(sub))

    def __exit__(self, exc_type, exc, tb):
        if exc_type is not None:
            return False
        fs, dest = filesystem_path(self.spark, self.path)
        _, staged = filesystem_path(self.spark, self.staging)
        if not fs.exists(staged):
            fs.mkdirs(staged)
        if fs.exists(dest):
            if not self.replace:
                raise OutputExistsError(f"output location appeared during the run: {self.path}")
            _, aside = filesystem_path(self.spark, f"{self.path}.replaced-{int(time.time() * 1000)}")
            if not fs.rename(dest, aside):
                raise OSError(f"could not move the previous output aside: {self.path}")
        if not fs.rename(staged, dest):
            raise OSError(f"could not commit {self.staging} to {self.path}")
        return False


def write_pairs(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    replace: bool = False,
    sort: bool = True,
) -> None:
    """Write ``df`` as ``key TAB value`` lines, in ascending key order by default."""
    lines = df.select(F.col(key).alias("_key"), pair_line(F.col(key), F.col(value)).alias("line"))
    with Output(spark, path, replace=replace) as out:
        if sort:
            out.write_lines(lines, sort_by="_key")
        else:
            out.write_lines(lines.select("line"))
