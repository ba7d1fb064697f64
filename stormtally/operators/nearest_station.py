"""The nearest weather station of every place, exactly and without comparing all pairs.

The globe is cut into a grid by latitude and longitude.  For a grid cell, only those
stations can be nearest to a place inside it that lie at most twice the cell's radius
farther from its centre than the closest one does.  These candidates are found level by
level: the cells of a finer grid that hold places are compared only with the candidates
of the cell around them.  On the finest level few are left, and each place picks its own.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of latitude and longitude on each level; the finest cells are 0.04 degrees high.
LEVELS = (2, 4, 6, 8, 10, 12)
#: Distances (in radians) that differ by less are equal: about six micrometres.
DIGITS = 12


def valid_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True for coordinates on the globe; null and NaN are none."""
    return F.coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), F.lit(False))


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in radians."""
    a, b = F.radians(lat1), F.radians(lat2)
    north, east = F.sin((a - b) / 2), F.sin(F.radians(lon1 - lon2) / 2)
    return 2 * F.asin(F.sqrt(F.least(north * north + F.cos(a) * F.cos(b) * east * east, F.lit(1.0))))


def _cell(latitude: Column, longitude: Column, bits: int) -> Column:
    """Number of the grid cell that holds a place."""
    rows = 1 << bits
    y = F.least(F.floor((latitude + 90) / 180 * rows), F.lit(rows - 1))
    x = F.least(F.floor((longitude + 180) / 360 * rows), F.lit(rows - 1))
    return (y * rows + x).cast("bigint")


def _refined(places: DataFrame, around: DataFrame, coarse: int, fine: int) -> DataFrame:
    """(cell, stations) of the level ``fine``, from the candidates ``around`` of the level ``coarse``."""
    rows = 1 << fine
    cells = places.select(_cell(F.col("latitude"), F.col("longitude"), fine).alias("cell")).distinct()
    y, x = F.floor(F.col("cell") / rows), F.col("cell") % rows
    cells = cells.select("cell", ((y + 0.5) / rows * 180 - 90).alias("lat"), ((x + 0.5) / rows * 360 - 180).alias("lon"))
    # From the centre to any place in the cell: along the meridian, then along the parallel.
    widest = F.cos(F.radians(F.greatest(F.abs("lat") - 90 / rows, F.lit(0.0))))
    radius = pi / 2 / rows + pi / rows * widest
    pairs = (cells.withColumn("radius", radius).withColumn("parent", _cell(F.col("lat"), F.col("lon"), coarse))
             .join(around.withColumnRenamed("cell", "parent"), "parent"))
    measured = F.transform("stations", lambda s: F.struct(
        distance(F.col("lat"), F.col("lon"), s["latitude"], s["longitude"]).alias("d"), s.alias("s")))
    near = pairs.select("cell", "radius", measured.alias("m"))
    limit = F.col("closest") + 2 * F.col("radius") + 1e-9
    return near.withColumn("closest", F.array_min(F.transform("m", lambda m: m["d"]))).select(
        "cell", F.transform(F.filter("m", lambda m: m["d"] <= limit), lambda m: m["s"]).alias("stations"))


def nearest_station(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``places`` (latitude, longitude, ...) with the code of the nearest of ``stations`` as ``station``.

    Places and stations (station, latitude, longitude) without a valid position are left
    out; without stations there are no rows.  Of equally near stations the one with the
    smallest code counts.  The list of stations must fit into one row.
    """
    places = places.where(valid_position())
    spots = (stations.where(valid_position()).groupBy("latitude", "longitude").agg(F.min("station").alias("station")))
    candidates = spots.agg(F.collect_list(F.struct("station", "latitude", "longitude")).alias("stations")).select(
        F.lit(0).cast("bigint").alias("cell"), "stations").where(F.size("stations") > 0)
    for coarse, fine in zip((0, *LEVELS), LEVELS):
        candidates = _refined(places, candidates, coarse, fine)
    nearest = F.array_min(F.transform("stations", lambda s: F.struct(
        F.round(distance(F.col("latitude"), F.col("longitude"), s["latitude"], s["longitude"]), DIGITS), s["station"].alias("station"))))
    return (places.withColumn("cell", _cell(F.col("latitude"), F.col("longitude"), LEVELS[-1]))
            .join(candidates, "cell").withColumn("station", nearest["station"]).drop("cell", "stations"))
