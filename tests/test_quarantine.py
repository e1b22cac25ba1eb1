"""Repairing quarantined rating lines and replaying them into stored favorites."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import rows
from pyspark.sql import functions as F
from cinerank.plans import quarantine as Q

LANDED = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

# Damaged on purpose, each with what repairing makes of it.
FORMS = {
    " 12 ,\u00a07\u3000,4.0\u2003": "12,7,4.0",
    "12\t7;4.0": "12,7,4.0",
    "\uff11\u0662,\U0001d7d7,4": "12,9,4",
    "12.000,+7.0,4.0": "12,+7,4.0",
    "12.5,7.,4.0": "12.5,7.,4.0",
    "u12,7,4.0,": "u12,7,4.0,",
    "": "",
}


def test_forms_are_repaired(spark):
    lines = spark.createDataFrame([(line,) for line in FORMS], "line string")
    assert {r[0]: r[1] for r in lines.select("line", Q.repaired(F.col("line"))).collect()} == FORMS


def test_no_quarantine(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        Q.read(spark, scratch_dir)
