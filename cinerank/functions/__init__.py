"""Reusable column expressions."""

from cinerank.functions.text import (
    fields,
    field,
    is_decimal_or_nan,
    is_int64,
    sorted_join,
    sorted_list,
    strip,
    to_int64,
)

__all__ = [
    "fields",
    "field",
    "is_decimal_or_nan",
    "is_int64",
    "sorted_join",
    "sorted_list",
    "strip",
    "to_int64",
]
