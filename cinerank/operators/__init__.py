"""DataFrame-to-DataFrame operators over typed ratings, catalog and favorites."""

from cinerank.operators.favorites import (
    audit_favorites,
    eligible,
    favorite_moves,
    favorite_per_user,
    favorites_with_rating,
    late_ratings,
    rerated_movies,
    tied_favorites,
    top_rated,
    users_without_favorite,
)
from cinerank.operators.likes import (
    like_count_histogram,
    like_counts,
    likes_per_genre,
    titles_by_like_count,
    top_liked,
)
from cinerank.operators.ordering import order_by_key, with_positions
from cinerank.operators.recommend import recommended_movies
from cinerank.operators.same_titles import likely_same_titles
from cinerank.operators.scores import current_ratings, movie_scores, rated_movies
from cinerank.operators.titles import (
    favorite_titles,
    likes_per_movie,
    repeated_movie_ids,
    shared_titles,
    tagged_union,
    titles_per_movie,
    unmatched_favorites,
)

__all__ = [
    "audit_favorites",
    "current_ratings",
    "eligible",
    "favorite_moves",
    "favorite_per_user",
    "favorite_titles",
    "favorites_with_rating",
    "late_ratings",
    "like_count_histogram",
    "like_counts",
    "likes_per_genre",
    "likely_same_titles",
    "likes_per_movie",
    "movie_scores",
    "order_by_key",
    "rated_movies",
    "recommended_movies",
    "repeated_movie_ids",
    "rerated_movies",
    "shared_titles",
    "tagged_union",
    "tied_favorites",
    "titles_by_like_count",
    "titles_per_movie",
    "top_liked",
    "top_rated",
    "unmatched_favorites",
    "users_without_favorite",
    "with_positions",
]
