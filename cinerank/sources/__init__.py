"""Sources and sinks: line tables in, typed rows out, text files written."""

from cinerank.sources.catalog import (
    classify_movies,
    clean_movies,
    filter_quotes,
    rejected_movies,
)
from cinerank.sources.catalog import drop_headers as drop_movie_headers
from cinerank.sources.handoff import (
    dropped_lines,
    read_favorites,
    read_like_counts,
    read_user_titles,
)
from cinerank.sources.lines import (
    distinct_lines,
    distinct_source_lines,
    load,
    read_lines,
    read_text,
    table_path,
)
from cinerank.sources.rejects import rejected_rows
from cinerank.sources.ratings import drop_headers as drop_rating_headers
from cinerank.sources.ratings import (
    accepted_ratings,
    classify_ratings,
    clean_ratings,
    rating_outcomes,
    rating_values,
    read_ratings,
    rejected_ratings,
    timed_ratings,
)


__all__ = [
    "accepted_ratings",
    "classify_movies",
    "classify_ratings",
    "clean_movies",
    "clean_ratings",
    "distinct_lines",
    "distinct_source_lines",
    "drop_movie_headers",
    "drop_rating_headers",
    "dropped_lines",
    "filter_quotes",
    "load",
    "rating_outcomes",
    "rating_values",
    "read_favorites",
    "read_like_counts",
    "read_lines",
    "read_ratings",
    "read_text",
    "read_user_titles",
    "rejected_movies",
    "rejected_ratings",
    "rejected_rows",
    "table_path",
    "timed_ratings",
]
