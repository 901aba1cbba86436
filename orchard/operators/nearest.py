"""The nearest site on the globe for every point, without comparing all pairs.

Points are placed on the unit sphere in space, where neither the poles nor the date
line are special.  Space is cut into cells, each into smaller ones.  From level to
level a point keeps the cells that may still hold its nearest site: those no farther
than a site that it has already seen.  Only the sites of the last cells are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint

EARTH_RADIUS_M = 6_371_000
#: Each cell is cut into so many along each axis, so many times: the last are 12 km wide.
PARTS, LEVELS = 4, 5
#: Sites whose distances round to the same metre differ by less, in radii.
SLACK = 4e-7
AXES = ("x", "y", "z")


def on_sphere(latitude: str, longitude: str) -> list[Column]:
    """The columns x, y and z of a point given in degrees."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _cell(level: int) -> Column:
    width = PARTS**level
    places = [F.least(F.floor((F.col(c) + 1) / 2 * width), F.lit(width - 1)) for c in AXES]
    return (places[0] * width + places[1]) * width + places[2]


def nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """(id, site, distance_m) for each point, with the distance along the great circle
    in whole metres and ties going to the smallest site; no rows if there are no sites.

    Both tables hold (latitude, longitude) without nulls; ``points`` a unique ``id``,
    ``sites`` a ``site``."""
    sites = checkpoint(sites.select("site", *on_sphere("latitude", "longitude")))
    near = points.select("id", *on_sphere("latitude", "longitude"), F.lit(0).cast("long").alias("cell"))
    for level in range(1, LEVELS + 1):
        box = [f(c).alias(f"{f.__name__}_{c}") for c in AXES for f in (F.min, F.max)]
        cells = (sites.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("part"))
                 .agg(*box, F.min(F.struct(*AXES)).alias("seen")))
        if level == 1:
            cells = F.broadcast(cells)  # PARTS**3 rows at most
        outside = [F.greatest(F.col(f"min_{c}") - F.col(c), F.col(c) - F.col(f"max_{c}"), F.lit(0.0)) for c in AXES]
        found = near.join(cells, "cell").select(
            "id", *AXES, F.col("part").alias("cell"), _length(outside).alias("least"),
            F.min(_length([F.col(c) - F.col("seen")[c] for c in AXES])).over(Window.partitionBy("id")).alias("reach"))
        near = found.filter(F.col("least") <= F.col("reach") + SLACK).select("id", *AXES, "cell")
    there = sites.select("site", F.struct(*AXES).alias("at"), _cell(LEVELS).alias("cell"))
    # exact for neighbours and for opposite points alike
    angle = 2 * F.atan2(_length([F.col(c) - F.col("at")[c] for c in AXES]), _length([F.col(c) + F.col("at")[c] for c in AXES]))
    metres = F.round(angle * EARTH_RADIUS_M).cast("long")
    best = near.join(there, "cell").groupBy("id").agg(F.min(F.struct(metres.alias("distance_m"), "site")).alias("best"))
    return best.select("id", "best.site", "best.distance_m")
