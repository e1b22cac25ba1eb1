"""Named jobs over a data folder of Parquet line tables.

Each function takes a session and ``data_dir`` (the folder holding
``rating_lines.parquet``, ``movie_lines.parquet``, ``favorite_lines.parquet``,
``title_lines.parquet`` and ``count_lines.parquet``) and returns the job's
result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank import operators as O
from cinerank import schemas as S
from cinerank import sources as R
from cinerank.plans import merge as M
from cinerank.plans import publish, quarantine, replay
from cinerank.plans import reports as P


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load(spark, data_dir, S.RATING_LINES)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load(spark, data_dir, S.MOVIE_LINES)


def _favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load(spark, data_dir, S.FAVORITE_LINES)


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load(spark, data_dir, S.TITLE_LINES)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load(spark, data_dir, S.COUNT_LINES)


# --- ingest and cleaning -------------------------------------------------


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user, movie and rating per accepted rating source line."""
    return R.clean_ratings(_ratings(spark, data_dir))


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected rating source line with the first reason that applies."""
    return R.rejected_ratings(_ratings(spark, data_dir))


def distinct_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines with load copies removed: one row per (file, offset)."""
    return R.distinct_lines(_ratings(spark, data_dir).select("file", "offset", "line", "landed"))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalog lines read as standard CSV."""
    return R.clean_movies(_movies(spark, data_dir), S.STANDARD)


def clean_movies_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalog lines under the older pattern and quote rules."""
    return R.clean_movies(_movies(spark, data_dir), S.LEGACY)


def rejected_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines that standard CSV reading rejects, with a reason."""
    return R.rejected_movies(_movies(spark, data_dir), S.STANDARD)


def rejected_movies_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines that the older rules reject, with a reason."""
    return R.rejected_movies(_movies(spark, data_dir), S.LEGACY)


def read_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported favorites lines parsed into user and movie ids."""
    return R.read_favorites(_favorites(spark, data_dir))


def read_user_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-and-title lines handed to the like-count job."""
    return R.read_user_titles(_titles(spark, data_dir))


def read_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved title-and-count lines."""
    return R.read_like_counts(_counts(spark, data_dir))


def dropped_handoff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-off lines the three readers drop silently."""
    return R.dropped_lines(
        favorites=_favorites(spark, data_dir),
        user_titles=_titles(spark, data_dir),
        like_counts=_counts(spark, data_dir),
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines per outcome for ratings and catalog."""
    return P.ingest_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def file_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers, accepted and rejected lines per rating file."""
    return P.file_line_accounting(_ratings(spark, data_dir))


def quoting_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines read differently under standard and legacy quoting."""
    return P.quoting_diff(_movies(spark, data_dir))


# --- favorites -------------------------------------------------------------


def highest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's highest-rated movie."""
    return P.favorites(_ratings(spark, data_dir))


def favorite_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``user TAB movie`` lines of the favorite-per-user job."""
    return P.favorite_text_lines(_ratings(spark, data_dir))


def favorites_with_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorite, winning rating and accepted line count per user."""
    return O.favorites_with_rating(R.clean_ratings(_ratings(spark, data_dir)))


def users_without_favorite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with accepted ratings but none that can win."""
    return O.users_without_favorite(R.clean_ratings(_ratings(spark, data_dir)))


def tied_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose top rating is shared by several movies."""
    return O.tied_favorites(R.rating_values(_ratings(spark, data_dir)))


def rerated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies a user rated on several lines with different values."""
    return O.rerated_movies(R.clean_ratings(_ratings(spark, data_dir)))


# --- catalog ---------------------------------------------------------------


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title map of the catalog under standard quoting."""
    return P.movie_titles(_movies(spark, data_dir), S.STANDARD)


def movie_titles_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title map as the older join job produced it, legacy quoting."""
    return P.movie_titles_as_coded(_favorites(spark, data_dir), _movies(spark, data_dir))


def repeated_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids accepted on more than one line."""
    return O.repeated_movie_ids(R.clean_movies(_movies(spark, data_dir)))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by more than one catalog id."""
    return O.shared_titles(P.movie_titles(_movies(spark, data_dir)))


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows and favorites merged into one movie-keyed table."""
    return O.tagged_union(
        R.read_favorites(_favorites(spark, data_dir)), R.clean_movies(_movies(spark, data_dir))
    )


# --- joins and like reports --------------------------------------------------


def favorite_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favorite paired with its catalog title."""
    return P.favorite_titles(_ratings(spark, data_dir), _movies(spark, data_dir))


def unmatched_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose favorite is absent from the accepted catalog."""
    return O.unmatched_favorites(
        P.favorites(_ratings(spark, data_dir)), R.clean_movies(_movies(spark, data_dir))
    )


def likes_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per favorite movie id, with a catalog flag."""
    return O.likes_per_movie(
        P.favorites(_ratings(spark, data_dir)), R.clean_movies(_movies(spark, data_dir))
    )


def join_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported favorites paired with their catalog titles."""
    return P.join_operation(_favorites(spark, data_dir), _movies(spark, data_dir))


def favorite_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' favorites counted per title."""
    return P.favorite_like_counts(_ratings(spark, data_dir), _movies(spark, data_dir))


def favorites_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped by how many users rate them highest."""
    return P.favorites_report(_ratings(spark, data_dir), _movies(spark, data_dir))


def favorite_like_groups_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favorites report with titles kept as sorted arrays."""
    return P.favorites_report(_ratings(spark, data_dir), _movies(spark, data_dir), sep=None)


def like_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of titles per like count in the favorites report."""
    return O.like_count_histogram(
        P.favorite_like_counts(_ratings(spark, data_dir), _movies(spark, data_dir))
    )


def top_liked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles most users rate highest."""
    return O.top_liked(
        P.favorite_like_counts(_ratings(spark, data_dir), _movies(spark, data_dir)), 10
    )


def favorite_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like groups of exported favorites joined to the catalog."""
    return P.favorite_file_report(_favorites(spark, data_dir), _movies(spark, data_dir))


def like_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like groups of key-and-title lines."""
    return P.like_count(_titles(spark, data_dir))


def like_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like counts of key-and-title lines with each title's position."""
    counts = O.like_counts(R.read_user_titles(_titles(spark, data_dir)))
    return O.with_positions(counts, "title").select("position", "title", "like_count")


def titles_by_like_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved title counts inverted into one row per count."""
    return O.titles_by_like_count(R.read_like_counts(_counts(spark, data_dir)))


def duplicate_title_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped by how many catalog ids carry them, legacy quoting."""
    return P.duplicate_title_report(_movies(spark, data_dir), S.LEGACY)


def duplicate_title_report_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles grouped by how many catalog ids carry them, standard quoting."""
    return P.duplicate_title_report(_movies(spark, data_dir), S.STANDARD)


def likely_same_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles that differ only in form, case, spacing or one typing error."""
    return O.likely_same_titles(R.clean_movies(_movies(spark, data_dir)))


def movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, average rating and a score wary of few ratings for each catalog movie."""
    current = O.current_ratings(R.timed_ratings(_ratings(spark, data_dir)))
    return O.movie_scores(current, P.movie_titles(_movies(spark, data_dir)))


def recommended_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies each user has not rated and will probably rate highest."""
    return O.recommended_movies(R.timed_ratings(_ratings(spark, data_dir)), R.clean_movies(_movies(spark, data_dir)))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings more than 30 days older than their file's landing, per file and user."""
    return O.late_ratings(R.timed_ratings(_ratings(spark, data_dir)))


def favorites_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported favorites checked against those computed from the ratings."""
    return O.audit_favorites(
        R.read_favorites(_favorites(spark, data_dir)), R.rating_values(_ratings(spark, data_dir))
    )


def favorite_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose favorite each day's landed files moved, with old and new title."""
    return P.favorite_moves(_ratings(spark, data_dir), _movies(spark, data_dir))


def genre_like_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' favorites per genre, with each genre's most liked title."""
    return P.genre_like_report(_ratings(spark, data_dir), _movies(spark, data_dir))


def legacy_tie_order_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output lines of an older cluster, ties and titles in their order of arrival."""
    arrivals = spark.read.schema("arrival long, file string, start long").parquet(f"{data_dir}/split_arrivals.parquet")
    return replay.replay(_ratings(spark, data_dir), _movies(spark, data_dir), arrivals)


# --- stateful ----------------------------------------------------------------


def favorites_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites table from lines landed before 2026, upserted with the later ones."""
    return M.favorites_merge(spark, data_dir)


def favorites_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites table of all lines after the file that landed last is withdrawn."""
    return M.favorites_withdrawal(spark, data_dir)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines wrong only in form, repaired and added to the stored favorites."""
    return quarantine.quarantine_replay(spark, data_dir)


def published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favorites reports as a reader gets them after one run published them together."""
    return publish.published_outputs(spark, data_dir)
