"""Tag tokenising and the rules that drop place and year tags."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that read as a year in this inclusive range are dropped.
YEAR_LOW, YEAR_HIGH = 1900, 2020


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text, sep: str = " ") -> Column:
    """Split on one literal separator and drop empty tokens.

    Case, punctuation, repeats and non-ASCII characters are kept; a null or
    empty text gives an empty array (null stays null).
    """
    return F.filter(F.split(_col(text), re.escape(sep), -1), lambda t: t != F.lit(""))


def place_words(path) -> Column:
    """Lower-cased path segments with '+' removed (compute once per path)."""
    return F.split(F.lower(F.regexp_replace(_col(path), "\\+", "")), "/")


def is_place_tag(tag, path=None, words=None) -> Column:
    """True when the tag equals, ignoring case, a path segment with '+'
    removed; pass ``words`` (see ``place_words``) to reuse them per photo."""
    segments = _col(words) if words is not None else place_words(path)
    return F.coalesce(F.array_contains(segments, F.lower(_col(tag))), F.lit(False))


def is_year_tag(tag, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> Column:
    """True when the tag, after deleting non-ASCII characters and trimming,
    is all ASCII digits with a value in [low, high]; ``2010年`` and ``02010``
    both qualify."""
    ascii_only = F.regexp_replace(_col(tag), "[^\\x00-\\x7F]", "")
    trimmed = F.regexp_replace(ascii_only, "^\\s+|\\s+$", "")
    value = trimmed.try_cast("decimal(38,0)")
    full = F.coalesce(trimmed.rlike("^[0-9]+$") & value.between(low, high), F.lit(False))
    # only a tag holding an ASCII digit can be a year; skip the rest cheaply
    return F.when(F.coalesce(_col(tag).rlike("[0-9]"), F.lit(False)), full).otherwise(F.lit(False))
