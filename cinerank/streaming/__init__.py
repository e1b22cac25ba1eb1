"""Structured Streaming jobs that keep favorites, their moves, likes and rejects current."""

from cinerank.streaming.moves import (
    current_like_counts,
    current_like_groups,
    favorite_moves,
    follow_likes,
    follow_moves,
    read_moves,
    start_likes,
    start_moves,
)

__all__ = [
    "current_like_counts",
    "current_like_groups",
    "favorite_moves",
    "follow_likes",
    "follow_moves",
    "read_moves",
    "start_likes",
    "start_moves",
]
