"""Shared fixtures: one local Spark session and helpers to build line tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cinerank import schemas as S


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cinerank-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cinerank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for outputs written by one test."""
    return tempfile.mkdtemp(prefix="cinerank-out-")


def line_table(spark, lines, file="f.csv", landed=None):
    """A line table with byte offsets computed as a line reader would."""
    rows, offset = [], 0
    for line in lines:
        if landed is None:
            rows.append((file, offset, line))
        else:
            rows.append((file, offset, line, landed))
        offset += len(line.encode("utf-8")) + 1
    schema = S.LINE_SCHEMA if landed is None else S.RATING_LINE_SCHEMA
    return spark.createDataFrame(rows, schema)


def normalize(value):
    """Make a cell comparable across engines: floats by repr, NaN as text."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows(df):
    """All rows of ``df`` as sorted normalized tuples."""
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)
