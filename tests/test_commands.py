"""Commands that write text outputs: bytes, order, refusal and reruns."""

from __future__ import annotations

from cinerank.sources import sinks

import datetime as dt
import glob
import os

import pytest
from conftest import line_table, rows

from cinerank import __main__ as cli
from cinerank.plans import commands
from cinerank.sources.sinks import OutputExistsError

RATINGS = ["userId,movieId,rating", "10,40,3.5", "2,10,4.5", "2,30,4.0", "6,10,0.0",
           "abc,1,1.0", "3,30,4.0", "3,20,4.0"]
MOVIES = ["movieId,title,genres", "10,Amber Road,Drama", "20,Blue Hour,Drama",
          '30,"Harbor, The",Romance', "40,Amber Road,Doc", "60,Cut B,Drama", "60,Cut A,Drama",
          "x,Broken,Drama"]
FAVORITES = ["1 10", "2\t20", "2\t20", "3\t99", "4\t", "5\t60"]
TITLES = ["1\tAmber Road", "2\t Amber Road ", "3\tBlue Hour", "4\tBad\tLine", "5"]


def _parquet(spark, lines, folder, name, landed=False):
    path = os.path.join(folder, name)
    line_table(spark, lines, file=name).write.parquet(path)
    return path


def _text(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


@pytest.fixture()
def inputs(spark, scratch_dir):
    return {
        "ratings": _parquet(spark, RATINGS, scratch_dir, "ratings"),
        "movies": _parquet(spark, MOVIES, scratch_dir, "movies"),
        "favorites": _parquet(spark, FAVORITES, scratch_dir, "favorites"),
        "titles": _parquet(spark, TITLES, scratch_dir, "titles"),
        "dir": scratch_dir,
    }


def test_highest_rated_writes_sorted_lines_and_rejects(spark, inputs):
    out = os.path.join(inputs["dir"], "favorites-out")
    commands.highest_rated(spark, inputs["ratings"], out)
    assert _text(out) == ["2\t10", "3\t20", "6\t", "10\t40"]
    rejects = spark.read.parquet(os.path.join(out, "_rejects")).collect()
    assert [(r["line"], r["reason"]) for r in rejects] == [("abc,1,1.0", "bad_user_id")]


def test_existing_output_is_refused_unless_replaced(spark, inputs):
    out = os.path.join(inputs["dir"], "again")
    commands.highest_rated(spark, inputs["ratings"], out)
    with pytest.raises(OutputExistsError):
        commands.highest_rated(spark, inputs["ratings"], out)
    commands.highest_rated(spark, inputs["ratings"], out, replace=True)
    assert _text(out) == ["2\t10", "3\t20", "6\t", "10\t40"]
    assert glob.glob(out + ".replaced-*"), "the previous output is kept aside"


def test_rerun_after_a_stop_needs_no_cleanup(spark, inputs):
    out = os.path.join(inputs["dir"], "stopped")
    # What a run stopped before its commit leaves behind: a staging folder.
    leftover = os.path.join(inputs["dir"], ".stopped.staging-0000")
    os.makedirs(os.path.join(leftover, "_temporary"))
    commands.highest_rated(spark, inputs["ratings"], out)
    assert _text(out) == ["2\t10", "3\t20", "6\t", "10\t40"]


def test_join_operation_and_like_count_chain(spark, inputs):
    join_out = os.path.join(inputs["dir"], "joined")
    groups_out = os.path.join(inputs["dir"], "groups")
    rows = commands.favorite_file_report(
        spark, inputs["favorites"], inputs["movies"], join_out, groups_out)
    assert _text(join_out) == ["1\tAmber Road", "2\tBlue Hour", "2\tBlue Hour", "5\tCut A Cut B"]
    assert _text(os.path.join(groups_out, "_counts")) == [
        "Amber Road\t1", "Blue Hour\t2", "Cut A Cut B\t1"]
    assert _text(groups_out) == ["1\tAmber Road Cut A Cut B", "2\tBlue Hour"]
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, "Amber Road Cut A Cut B"), (2, "Blue Hour")]


def test_like_count_command(spark, inputs):
    out = os.path.join(inputs["dir"], "likes")
    commands.like_count(spark, inputs["titles"], out)
    assert _text(os.path.join(out, "_counts")) == ["Amber Road\t2", "Blue Hour\t1"]
    assert _text(out) == ["1\tBlue Hour", "2\tAmber Road"]


def test_movie_titles_as_coded_lists_every_catalog_id(spark, inputs):
    out = os.path.join(inputs["dir"], "coded")
    commands.movie_titles_as_coded(spark, inputs["favorites"], inputs["movies"], out)
    assert _text(out) == ["10\tAmber Road", "20\tBlue Hour", "40\tAmber Road", "60\tCut A Cut B"]


def test_favorites_report_and_duplicate_titles(spark, inputs):
    out = os.path.join(inputs["dir"], "report")
    counts = os.path.join(inputs["dir"], "report-counts")
    commands.favorites_report(spark, inputs["ratings"], inputs["movies"], out, counts_output=counts)
    assert _text(out) == ["1\tBlue Hour", "2\tAmber Road"]
    assert _text(counts) == ["Amber Road\t2", "Blue Hour\t1"]
    bare = os.path.join(inputs["dir"], "report-bare")
    commands.favorites_report(spark, inputs["ratings"], inputs["movies"], bare)
    assert _text(bare) == _text(out)
    assert not os.path.exists(os.path.join(bare, "_counts"))
    reasons = {r["dataset"] for r in spark.read.parquet(os.path.join(out, "_rejects")).collect()}
    assert reasons == {"ratings", "movies"}
    dup = os.path.join(inputs["dir"], "dups")
    commands.duplicate_title_report(spark, inputs["movies"], dup)
    assert _text(dup) == ["1\tBlue Hour Cut A Cut B", "2\tAmber Road"]


def test_cli_usage_errors():
    assert cli.main(["highestRated", "only-one-path"]) == 2
    assert cli.main(["highestRated", "in", "out", "--quoting", "legacy"]) == 2


def test_like_count_reads_an_earlier_text_output(spark, inputs):
    join_out = os.path.join(inputs["dir"], "joined-text")
    commands.join_operation(spark, inputs["favorites"], inputs["movies"], join_out)
    out = os.path.join(inputs["dir"], "likes-from-text")
    commands.like_count(spark, join_out, out, text=True)
    assert _text(out) == ["1\tAmber Road Cut A Cut B", "2\tBlue Hour"]


def test_cli_runs_a_command_on_text_exports(spark, inputs):
    exports = os.path.join(inputs["dir"], "exports")
    os.makedirs(exports)
    with open(os.path.join(exports, "ratings.csv"), "w") as fh:
        fh.write("\n".join(RATINGS) + "\n")
    out = os.path.join(inputs["dir"], "cli-out")
    assert cli.main(["highestRated", exports, out, "--text"]) == 0
    assert _text(out) == ["2\t10", "3\t20", "6\t", "10\t40"]
    assert cli.main(["highestRated", exports, out, "--text"]) == 1


def test_write_pairs_orders_keys_and_writes_nothing_for_null(spark, scratch_dir):
    from cinerank.sources.sinks import write_pairs

    df = spark.createDataFrame([(10, "b"), (2, None), (-1, "a\tb")], "k long, v string")
    out = os.path.join(scratch_dir, "pairs")
    write_pairs(spark, df, out, "k", "v")
    assert _text(out) == ["-1\ta\\tb", "2\t", "10\tb"]
    with pytest.raises(OutputExistsError):
        write_pairs(spark, df, out, "k", "v")


def test_the_three_commands_chained_on_text_files(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    for name, lines in (("ratings", RATINGS), ("movies", MOVIES)):
        os.makedirs(os.path.join(exports, name))
        with open(os.path.join(exports, name, f"{name}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    favorites = os.path.join(scratch_dir, "step1")
    joined = os.path.join(scratch_dir, "step2")
    groups = os.path.join(scratch_dir, "step3")
    assert cli.main(["highestRated", os.path.join(exports, "ratings"), favorites, "--text"]) == 0
    assert cli.main(["joinOperation", favorites, os.path.join(exports, "movies"), joined,
                     "--text"]) == 0
    assert cli.main(["likeCount", joined, groups, "--text"]) == 0
    legacy = os.path.join(scratch_dir, "step2-legacy")
    assert cli.main(["joinOperation", favorites, os.path.join(exports, "movies"), legacy,
                     "--text", "--quoting", "legacy"]) == 0
    # Legacy quoting rejects the correctly quoted title of movie 30, which no
    # favorite names here, so both readings give the same join.
    assert _text(legacy) == _text(joined)
    assert spark.read.parquet(os.path.join(legacy, "_rejects")).where(
        "reason = 'bad_quotes'").count() == 1
    # User 6 has no favorite, so its line "6\t" is dropped by the join step.
    assert _text(joined) == ["2\tAmber Road", "3\tBlue Hour", "10\tAmber Road"]
    assert _text(groups) == ["1\tBlue Hour", "2\tAmber Road"]


def test_relative_output_is_staged_beside_it(spark):
    # The session's working folder holds both.
    output = sinks.Output(spark, "out")
    fs, here = sinks.filesystem_path(spark, ".")
    assert output.staging.startswith(fs.makeQualified(here).toString().rstrip("/.") + "/.out.staging-")


def test_a_stored_table_is_kept_by_commands(spark, inputs):
    table, out = os.path.join(inputs["dir"], "table"), os.path.join(inputs["dir"], "stored")
    later = _parquet(spark, ["2,20,5.0", "7,10,1.0"], inputs["dir"], "later")
    for ratings in (inputs["ratings"], later, later):
        assert cli.main(["mergeRatings", ratings, table]) == 0
    assert cli.main(["storedFavorites", table, out]) == 0
    assert _text(out) == ["2\t20", "3\t20", "6\t", "7\t10", "10\t40"]
    assert cli.main(["withdrawFile", table, "latr"]) == 1
    assert cli.main(["withdrawFile", table, "later"]) == 0
    assert cli.main(["storedFavorites", table, out]) == 1
    assert cli.main(["storedFavorites", table, out, "--replace"]) == 0
    assert _text(out) == ["2\t10", "3\t20", "6\t", "10\t40"]
    assert cli.main(["withdrawFile", table, "later", "--text"]) == 2
    assert cli.main(["mergeRatings", later, table, "--replace"]) == 2


@pytest.mark.parametrize("text", [False, True])
def test_landed_files_are_followed_by_a_command(spark, scratch_dir, text):
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    os.makedirs(landing)
    found = [rows(commands.follow_ratings(spark, landing, state, text=text))]
    for name, lines in (("a.csv", ["1,10,4.0", "2,20,1.0"]), ("b.csv", ["1,20,5.0"])):
        if text:
            with open(os.path.join(landing, name), "w") as fh:
                fh.write("\n".join(lines) + "\n")
        else:
            line_table(spark, lines, name, dt.datetime(2025, 1, 1)).coalesce(1).write.parquet(os.path.join(landing, name))
        assert cli.main(["followRatings", landing, state, *["--text"][: int(text)]]) == 0
        found.append(rows(commands.follow_ratings(spark, landing, state, text=text)))
    assert found == [[], [(1, 10), (2, 20)], [(1, 20), (2, 20)]]
