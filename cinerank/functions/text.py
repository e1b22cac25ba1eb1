"""Column expressions for reading delimited text lines.

Every helper returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation and never crosses into Python.
The rules mirror how the original line-oriented jobs tokenised their input:
fields split on a separator with empty trailing fields dropped, and values
trimmed of every character up to U+0020 (not only spaces).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a classic ``String.trim`` strips.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# ASCII white space in the sense of the regex class ``\s``.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# An optional sign followed by ASCII digits, nothing else.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
UNSIGNED_DIGITS = "^[0-9]+\\z"

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_NUMBER = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"


_REGEX_META = set(".$|()[]{}^?*+\\")


def strip(c: Column) -> Column:
    """Remove characters up to U+0020 from both ends of ``c``.

    Most values have nothing to trim, and trimming by a character set is
    far slower than looking at the two end characters, so the trim runs only
    when an end character is U+0020 or below.
    """
    padded = (F.ascii(c) <= 32) | (F.ascii(F.substring(c, -1, 1)) <= 32)
    return F.when(padded, F.btrim(c, F.lit(CONTROL_AND_SPACE))).otherwise(c)


def fields(c: Column, separator: str) -> Column:
    """Split ``c`` at every match of the regex ``separator``.

    Empty fields at the end are dropped, empty fields elsewhere are kept,
    so ``"1,2,,"`` gives ``["1", "2"]`` and ``",1"`` gives ``["", "1"]``.
    A line made only of separators gives one empty field.
    """
    trailing = f"(?:{separator})+\\z"
    if separator == ASCII_WHITESPACE + "+":
        # A regex would start anew at every run of spaces inside the line.
        return F.split(F.rtrim(c, F.lit(" \t\n\x0b\f\r")), separator, -1)
    if len(separator) == 1 and separator not in _REGEX_META:
        c = F.when(c.endswith(separator), F.rtrim(c, F.lit(separator))).otherwise(c)
    else:
        c = F.regexp_replace(c, trailing, "")
    return F.split(c, separator, -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based element of an array, NULL when it is absent."""
    return F.get(parts, index)


def is_int64(c: Column, signed: bool = True) -> Column:
    """True when ``c`` is ASCII digits (with an optional sign) that fit a long."""
    pattern = SIGNED_DIGITS if signed else UNSIGNED_DIGITS
    return F.coalesce(c.rlike(pattern) & c.try_cast("long").isNotNull(), F.lit(False))


def to_int64(c: Column, signed: bool = True) -> Column:
    """``c`` as a long when :func:`is_int64` holds, else NULL."""
    return F.when(is_int64(c, signed), c.try_cast("long"))


def is_decimal_or_nan(c: Column) -> Column:
    """True when ``c`` is a plain decimal number or exactly ``NaN``."""
    return F.coalesce(c.rlike(DECIMAL_NUMBER) | (c == F.lit("NaN")), F.lit(False))


def ascii_digits(c: Column, last: int = sys.maxunicode) -> Column:
    """``c`` with every Unicode decimal digit up to code point ``last`` as the ASCII digit of its value."""
    values = {chr(n): unicodedata.decimal(chr(n), None) for n in range(128, last + 1)}
    digits = {char: str(value) for char, value in values.items() if value is not None}
    # Few texts have any character beyond ASCII.
    return F.when(F.octet_length(c) > F.length(c), F.translate(c, "".join(digits), "".join(digits.values()))).otherwise(c)


# How characters that would end a field or a line are written.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escape(c: Column) -> Column:
    """``c`` on one line and without tabs: these, line ends and backslashes follow a backslash."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for char, written in ESCAPES.items():
        c = F.replace(c, F.lit(char), F.lit(written))
    return c


def unescape(c: Column) -> Column:
    """What :func:`escape` was given."""
    def plain(piece: Column) -> Column:
        for char, written in ESCAPES.items():
            piece = F.replace(piece, F.lit(written), F.lit(char))
        return piece

    # Two backslashes stand for one, which must not be taken for the start of another escape.
    return F.array_join(F.transform(F.split(c, r"\\\\"), plain), "\\")


def sorted_join(c: Column, sep: str = " ") -> Column:
    """Aggregate: the values of ``c`` sorted by code point, joined by ``sep``."""
    return F.array_join(F.array_sort(F.collect_list(c)), sep)


def sorted_list(c: Column) -> Column:
    """Aggregate: the values of ``c`` sorted by code point, as an array."""
    return F.array_sort(F.collect_list(c))
