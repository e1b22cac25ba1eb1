"""Every named job against its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime

import duckdb
import pytest
from conftest import data_dir, normalize

from cinerank.plans import expected_sql, jobs

TABLES = ("rating_lines", "movie_lines", "favorite_lines", "title_lines", "count_lines")


def _cell(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return normalize(v)


def _rows(records):
    return sorted((tuple(_cell(v) for v in r) for r in records), key=repr)


def _duckdb(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small():
    folder = data_dir("sf0.001")
    return folder, _duckdb(folder)


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    return folder, _duckdb(folder)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_JOB))
def test_job_matches_sql(spark, small, name):
    folder, con = small
    expected = _rows(con.execute(expected_sql.BY_JOB[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected


# Jobs whose inputs in the odd data set carry whole-row copies, repeated keys
# and NULL-prone edge cases.
ODD_JOBS = ["clean_ratings", "rejected_ratings", "file_line_accounting", "highest_rated",
            "tied_favorites", "favorites_report", "favorites_audit", "favorite_moves", "genre_like_report",
            "favorites_withdrawal", "quoting_diff", "dropped_handoff_lines"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    expected = _rows(con.execute(expected_sql.BY_JOB[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected
