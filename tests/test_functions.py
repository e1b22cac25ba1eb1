"""Column helpers and the small named operators built from them."""

from __future__ import annotations

from conftest import line_table
from pyspark.sql import functions as F

from cinerank import operators as O
from cinerank import sources as R
from cinerank.functions import fields, is_decimal_or_nan, is_int64, strip


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fields_drop_only_trailing_empties(spark):
    got = _eval(spark, ["1,2,,", ",1", ",,,", "", "a,,b"], lambda c: fields(c, ","))
    assert got == [["1", "2"], ["", "1"], [""], [""], ["a", "", "b"]]


def test_strip_removes_control_characters_and_spaces(spark):
    got = _eval(spark, ["\t a b \r", "\x00x\x1f", "é ", None], strip)
    assert got == ["a b", "x", "é", None]


def test_int64_bounds_signs_and_padding(spark):
    values = ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "+0",
              " 1", "1 ", "１", "1.0", "", None]
    assert _eval(spark, values, is_int64) == [True, False, True, True, False, False, False,
                                               False, False, False]
    assert _eval(spark, ["+1", "-1", "1"], lambda c: is_int64(c, signed=False)) == [
        False, False, True]


def test_decimal_numbers(spark):
    values = ["4", "4.5", "-0.5", "+3.0", "4.0e0", "1E-3", "NaN", "nan", "4.", ".5", "4,0", ""]
    assert _eval(spark, values, is_decimal_or_nan) == [True, True, True, True, True, True, True,
                                                        False, False, False, False, False]


def test_raw_rating_fields_and_header_drop(spark):
    lines = line_table(spark, ["userId,movieId,rating", "1,10", "2,20,4.0,99", "userId"])
    raw = R.read_ratings(lines).select("user_raw", "movie_raw", "rating_raw").collect()
    assert [tuple(r) for r in raw] == [
        ("userId", "movieId", "rating"), ("1", "10", None), ("2", "20", "4.0"),
        ("userId", None, None)]
    assert [r["line"] for r in R.drop_rating_headers(lines).collect()] == ["1,10", "2,20,4.0,99"]


def test_catalog_header_and_quote_filters(spark):
    lines = line_table(spark, ["movieId,title,genres", '1,"A, B",X', '2,"Open,X', "3,C,X"])
    assert R.drop_movie_headers(lines).count() == 3
    assert [r["line"] for r in R.filter_quotes(lines, "standard").collect()] == [
        "movieId,title,genres", '1,"A, B",X', "3,C,X"]
    assert [r["line"] for r in R.filter_quotes(lines, "legacy").collect()] == [
        "movieId,title,genres", '2,"Open,X', "3,C,X"]


def test_rejected_rows_label_the_dataset(spark):
    ratings = line_table(spark, ["1,10,4.0", "x,1,1"])
    movies = line_table(spark, ["1,A,B", "2,,B"])
    got = R.rejected_rows(ratings, "ratings").unionByName(R.rejected_rows(movies, "movies"))
    assert sorted((r["dataset"], r["reason"]) for r in got.collect()) == [
        ("movies", "missing_field"), ("ratings", "bad_user_id")]


def test_order_by_key(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    assert [r["k"] for r in O.order_by_key(df, "k").collect()] == list(range(1000))
    single = O.order_by_key(df, "k", single_file=True)
    assert single.rdd.getNumPartitions() == 1
    assert [r["k"] for r in single.collect()] == list(range(1000))
