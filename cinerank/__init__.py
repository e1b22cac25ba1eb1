"""Batch and streaming analytics over movie-rating exports, on Spark.

The package reads raw text-line tables of ratings, a movie catalog and the
files that earlier runs handed on, cleans them with typed, explainable
rejects, finds each user's favorite movie, joins favorites to titles and
reports how many users like each title. Every job is a lazy DataFrame plan:

* :mod:`cinerank.functions` - column expressions for tokenizing lines;
* :mod:`cinerank.sources` - line-table readers, cleaning and text sinks;
* :mod:`cinerank.operators` - arg-max, title joins, like counts, positions;
* :mod:`cinerank.plans` - whole reports, commands that write outputs,
  named jobs and the favorites upsert;
* :mod:`cinerank.streaming` - the same results kept current as files land.
"""

__version__ = "0.1.0"
