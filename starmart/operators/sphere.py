"""Nearest neighbours on a sphere by a grid, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.files import new_run_dir, write_and_reload

EARTH_RADIUS_KM = 6371.0
# Edges of the grid's cells on a sphere of radius 1: about 64 km to 6,500 km, then the whole sphere.
_EDGES = (0.01, 0.04, 0.16, 0.64, 2.1)


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    lat, lon, other_lat, other_lon = (F.radians(c.cast("double")) for c in (latitude, longitude, other_latitude, other_longitude))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _cell(edge: float) -> list[Column]:
    """The cell of a place: its position in space, in steps of ``edge``."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return [F.floor(c / edge) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Each distinct (latitude, longitude) of ``points`` with the ``name`` and ``distance_km`` of the nearest of ``sites``.

    Of equally near sites the first by name is taken.  Points are matched to
    the sites in the cells around theirs; what lies within a cell's edge is
    exact.  Points that find nothing so near go on with larger cells, so only
    remote ones meet many sites.  Without sites there are no rows.
    """
    left = points.select("latitude", "longitude").dropna().distinct()
    found = None
    for edge in _EDGES:
        x, y, z = _cell(edge)
        by_cell = sites.select("name", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), x.alias("_x"), y.alias("_y"), z.alias("_z"))
        near = left
        for name, own in (("_x", x), ("_y", y), ("_z", z)):
            near = near.withColumn(name, F.explode(F.array(own - 1, own, own + 1)))
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        best = near.join(by_cell, ["_x", "_y", "_z"]).groupBy("latitude", "longitude").agg(F.min(F.struct(distance.alias("distance_km"), "name")).alias("_best"))
        # An edge is a chord; sites at this distance or nearer are all in the cells around.
        sure = best.filter(F.lit(edge == _EDGES[-1]) | (F.col("_best.distance_km") < edge * EARTH_RADIUS_KM))
        sure = write_and_reload(sure.select("latitude", "longitude", "_best.name", "_best.distance_km"), new_run_dir(points.sparkSession, "nearest"))
        found = sure if found is None else found.unionByName(sure)
        left = left.join(sure, ["latitude", "longitude"], "left_anti")
    return found
