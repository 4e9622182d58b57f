"""Nearby stations, and how their temperatures compare.

Stations are found through a grid in space. On the unit sphere, two places within the
radius lie in the same cube or in cubes that touch, if cubes are as wide as the radius.
This holds at the poles and across the date line too. Each place looks into 27 cubes,
so no station is compared with all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mesoframe.functions.numeric import ratio_half_away
from mesoframe.plans.hourly import hourly_means

EARTH_KM = 6371.0


def station_positions(observations: DataFrame) -> DataFrame:
    """Latest known ``latitude`` and ``longitude`` of each station that has one."""
    both = observations.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    latest = both.groupBy("station_id").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("observed_at", "unique_key")).alias("place"))
    return latest.select("station_id", "place.*")


def distance_metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere, in whole metres."""

    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))

    h = half_chord(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_chord(lon, other_lon)
    return F.round(F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2000 * EARTH_KM)).cast("bigint")


def _cubes(width: float, latitude: str, longitude: str) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(axis / width).alias(name) for name, axis in axes.items()]


def within_radius(places: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """Each of ``places`` (``latitude``, ``longitude``) with every row of ``others``
    (``other_latitude``, ``other_longitude`` and more) within the radius, and ``metres``."""
    # The chord of the radius, a little wider against rounding.
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * 1.0001 + 1e-9
    listed = others.select("*", *_cubes(width, "other_latitude", "other_longitude"))
    looking = places.select("latitude", "longitude", *_cubes(width, "latitude", "longitude"))
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    for axis in "xyz":
        looking = looking.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    metres = distance_metres(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    return looking.join(listed, ["x", "y", "z"]).drop("x", "y", "z").withColumn("metres", metres).filter(
        F.col("metres") <= round(radius_km * 1000))


def nearest_stations(positions: DataFrame, k: int = 5, radius_km: float = 100.0) -> DataFrame:
    """``station_id`` and ``neighbour_id``: the ``k`` nearest other stations within the
    radius, ties by id.

    Stations at one place share their candidates: only the first k + 1 ids of a place
    can be among anyone's k nearest, so a crowded place costs no more than others.
    """
    place = ["latitude", "longitude"]
    by_id = Window.partitionBy(*place).orderBy("station_id")
    listed = positions.withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1).select(
        F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"),
        F.col("station_id").alias("neighbour_id"))
    found = within_radius(positions.select(*place).distinct(), listed, radius_km)

    nearest = Window.partitionBy(*place).orderBy("metres", "neighbour_id")
    candidates = found.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    others = positions.join(candidates.select(*place, "neighbour_id", "metres"), place).filter(
        F.col("station_id") != F.col("neighbour_id"))
    own = Window.partitionBy("station_id").orderBy("metres", "neighbour_id")
    return others.withColumn("n", F.row_number().over(own)).filter(F.col("n") <= k).select("station_id", "neighbour_id")


def neighbour_temperature_bias(observations: DataFrame, k: int = 5, radius_km: float = 100.0) -> DataFrame:
    """How far each station's temperature lies from that of nearby stations.

    One row per station with a known position: ``n_neighbours``, ``n_compared`` (pairs of
    neighbour and hour in which both have a temperature) and ``mean_difference`` (exact
    mean of own minus neighbour's hourly mean over these pairs, null if there are none).
    A large difference points to a misplaced or faulty thermometer.
    """
    positions = station_positions(observations)
    pairs = nearest_stations(positions, k, radius_km)
    hours = hourly_means(observations, ["temperature"]).filter("temperature IS NOT NULL").drop("n_readings")
    theirs = hours.select(F.col("station_id").alias("neighbour_id"), "hour", F.col("temperature").alias("other"))
    compared = hours.join(pairs, "station_id").join(theirs, ["neighbour_id", "hour"]).groupBy("station_id").agg(
        F.count("*").alias("n_compared"), F.sum(F.col("temperature") - F.col("other")).alias("difference"))
    counted = pairs.groupBy("station_id").agg(F.count("*").alias("n_neighbours"))
    return positions.join(counted, "station_id", "left").join(compared, "station_id", "left").select(
        "station_id",
        F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        F.coalesce("n_compared", F.lit(0)).alias("n_compared"),
        ratio_half_away(F.col("difference"), F.col("n_compared")).alias("mean_difference"),
    )
