"""Command-line launcher: ``python -m cinerank <command> <paths...>``.

Commands and their arguments (inputs are Parquet line tables)::

    highestRated   <ratings> <output>
    joinOperation  <favorites> <movies> <output>
    likeCount      <titles> <output>
    moviesAsCoded  <favorites> <movies> <output>
    favoritesReport <ratings> <movies> <output>
    duplicateTitles <movies> <output>
    publish        <ratings> <movies> <output>
    mergeRatings   <ratings> <table>
    withdrawFile   <table> <file>
    storedFavorites <table> <output>
    followRatings  <landing> <state>

``mergeRatings`` adds ratings to a stored favorites table, ``withdrawFile`` takes one
file's ratings back out, and ``storedFavorites`` writes the table's favorites.
``followRatings`` takes in the files that have landed since its last run. ``publish`` writes the reports of the documented chain together and replaces those
of its last run at once. ``--replace`` allows an existing output to be replaced (it is moved aside,
never deleted); ``--text`` reads the inputs as raw text files instead;
``--counts <folder>`` has ``favoritesReport`` also save the likes per title there;
``--escaped`` has ``likeCount`` read titles as the other commands write them;
``--quoting legacy`` reads the catalog of ``joinOperation``,
``favoritesReport`` and ``duplicateTitles`` with the older quote rules. Exit status is 0 on success, 1 when the job fails and 2 for
a usage error.
"""

from __future__ import annotations

import argparse
import sys

from cinerank import session
from cinerank.plans import commands
from cinerank.plans.publish import publish

COMMANDS = {
    "highestRated": (commands.highest_rated, ["ratings", "output"]),
    "joinOperation": (commands.join_operation, ["favorites", "movies", "output"]),
    "likeCount": (commands.like_count, ["titles", "output"]),
    "moviesAsCoded": (commands.movie_titles_as_coded, ["favorites", "movies", "output"]),
    "favoritesReport": (commands.favorites_report, ["ratings", "movies", "output"]),
    "duplicateTitles": (commands.duplicate_title_report, ["movies", "output"]),
    "publish": (publish, ["ratings", "movies", "output"]),
    "mergeRatings": (commands.merge_ratings, ["ratings", "table"]),
    "withdrawFile": (commands.withdraw_file, ["table", "file"]),
    "storedFavorites": (commands.stored_favorites, ["table", "output"]),
    "followRatings": (commands.follow_ratings, ["landing", "state"]),
}


# Commands whose catalog reading can be chosen.
QUOTED = {"joinOperation", "favoritesReport", "duplicateTitles", "publish"}

# Commands that read a stored table and no lines.
STORED = {"withdrawFile", "storedFavorites"}


def main(argv: list[str] | None = None) -> int:
    """Run one command from ``argv`` and return the process exit status."""
    parser = argparse.ArgumentParser(prog="cinerank", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--replace", action="store_true", help="replace an existing output")
    parser.add_argument("--text", action="store_true", help="inputs are raw text files")
    parser.add_argument("--quoting", choices=["standard", "legacy"], default=None,
                        help="catalog reading for commands that read the catalog")
    parser.add_argument("--counts", help="where favoritesReport saves the likes per title")
    parser.add_argument("--escaped", action="store_true", help="the titles of likeCount come from an earlier command")
    args = parser.parse_args(argv)
    run, names = COMMANDS[args.command]
    if len(args.paths) != len(names):
        parser.print_usage(sys.stderr)
        print(f"{args.command} expects: {' '.join('<' + n + '>' for n in names)}", file=sys.stderr)
        return 2
    options = {}
    if args.command not in STORED:
        options["text"] = args.text
    elif args.text:
        print(f"--text does not apply to {args.command}", file=sys.stderr)
        return 2
    # What is published takes the place of the run before in any case.
    if "output" in names and args.command != "publish":
        options["replace"] = args.replace
    elif args.replace and args.command != "publish":
        print(f"--replace does not apply to {args.command}", file=sys.stderr)
        return 2
    if args.quoting is not None:
        if args.command not in QUOTED:
            print(f"--quoting does not apply to {args.command}", file=sys.stderr)
            return 2
        options["quoting"] = args.quoting
    if args.counts is not None:
        if args.command != "favoritesReport":
            print(f"--counts does not apply to {args.command}", file=sys.stderr)
            return 2
        options["counts_output"] = args.counts
    if args.escaped:
        if args.command != "likeCount":
            print(f"--escaped does not apply to {args.command}", file=sys.stderr)
            return 2
        options["escaped"] = True
    spark = session.build(app_name=f"cinerank {args.command}")
    try:
        run(spark, *args.paths, **options)
    except Exception as exc:
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
