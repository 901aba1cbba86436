"""Place paths such as ``/Country/Region/Locality[/Neighbourhood]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCALITY_TYPE = 7
NEIGHBOURHOOD_TYPE = 22


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segments(path) -> Column:
    """Non-empty ``/``-separated segments of a path, in path order."""
    return F.filter(F.split(_col(path), "/"), lambda s: s != F.lit(""))


def path_to_name(path) -> Column:
    """Display name: segments reversed, joined by ', ', '+' read as space.

    ``/Australia/NSW/The+Rocks`` becomes ``The Rocks, NSW, Australia``.
    """
    joined = F.array_join(F.reverse(path_segments(path)), ", ")
    return F.translate(joined, "+", " ")


def locality_path(url, type_id) -> Column:
    """Locality path of a place: a neighbourhood url loses its last segment."""
    url = _col(url)
    return F.when(_col(type_id) == NEIGHBOURHOOD_TYPE,
                  F.regexp_replace(url, "/[^/]*$", "")).otherwise(url)
