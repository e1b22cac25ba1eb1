"""Table names, schemas and outcome labels shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw line tables: one row per source text line.
RATING_LINES = "rating_lines"
MOVIE_LINES = "movie_lines"
FAVORITE_LINES = "favorite_lines"
TITLE_LINES = "title_lines"
COUNT_LINES = "count_lines"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
RATING_LINE_SCHEMA = T.StructType(
    LINE_SCHEMA.fields + [T.StructField("landed", T.TimestampType(), False)]
)

# The header tokens the exports carry in their first field.
RATINGS_HEADER = "userId"
MOVIES_HEADER = "movieId"

# Line outcomes besides the reject reasons below.
HEADER = "header"
ACCEPTED = "accepted"

# Reject reasons, each list in the order the checks apply.
BAD_USER_ID = "bad_user_id"
MISSING_FIELD = "missing_field"
BAD_MOVIE_ID = "bad_movie_id"
BAD_RATING = "bad_rating"
BAD_QUOTES = "bad_quotes"
MALFORMED = "malformed"
RATING_REASONS = (BAD_USER_ID, MISSING_FIELD, BAD_MOVIE_ID, BAD_RATING)
MOVIE_REASONS = (BAD_QUOTES, MALFORMED, BAD_MOVIE_ID, MISSING_FIELD)

# Catalog reading modes.
STANDARD = "standard"
LEGACY = "legacy"
QUOTING_MODES = (STANDARD, LEGACY)

# Dataset labels used in audit outputs.
RATINGS = "ratings"
MOVIES = "movies"
FAVORITES = "favorites"
USER_TITLES = "user_titles"
LIKE_COUNTS = "like_counts"

# Tags of the movie-keyed union of catalog rows and favorites.
CATALOG_TAG = "M"
FAVORITE_TAG = "U"
