"""Wind events: windy hours joined across neighbouring stations and following hours.

The windy hours of one day, and the last hour of the day before, meet in one task, which
joins them into clusters. So a day costs as much as it has windy hours, however many
stations are near each other, and only the last hours of the days link clusters further.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.components import components, forest
from mesoframe.operators.nearby import near_groups
from mesoframe.operators.sequence import hour_bucket
from mesoframe.operators.stage import stage
from mesoframe.plans.neighbours import station_positions

_CLUSTERS = ("hour long, first_id string, until long, wind double, station_ids array<string>, "
             "linked_hour long, linked_id string")


def windy_hours(observations: DataFrame, min_wind: float) -> DataFrame:
    """``station_id``, ``hour`` and greatest ``wind`` of hours with wind of at least
    ``min_wind``, and the station's position, null if it has none."""
    windy = observations.filter(F.col("wind_speed") >= min_wind).groupBy(
        "station_id", hour_bucket("observed_at").alias("hour")).agg(F.max("wind_speed").alias("wind"))
    return windy.join(station_positions(observations), "station_id", "left")


def _joined(rows: pd.DataFrame, radius_km: float) -> np.ndarray:
    """For each row, in order of hour and station, the first row of its cluster."""
    placed = np.flatnonzero((rows["latitude"].notna() & rows["longitude"].notna()).to_numpy())
    groups = near_groups(*(rows[c].to_numpy()[placed] for c in ("hour", "latitude", "longitude")), radius_km)
    _, least, group = np.unique(groups, return_index=True, return_inverse=True)
    # A station goes on in the next hour, also one without a position.
    by_station = rows.sort_values(["station_id", "hour"])
    goes_on = (by_station["station_id"].shift() == by_station["station_id"]) & (by_station["hour"].diff() == 1)
    later = np.flatnonzero(goes_on.to_numpy())
    order = by_station.index.to_numpy()
    return forest(len(rows), np.concatenate([placed, order[later]]), np.concatenate([placed[least[group]], order[later - 1]]))


def day_clusters(windy: DataFrame, radius_km: float) -> DataFrame:
    """Clusters of windy hours that belong together within a day, and links between them.

    A cluster is named by its first ``hour`` and the smallest station id in it, ``first_id``.
    Rows with ``station_ids`` are clusters. The others link a station in the last hour of a
    day to its cluster of this day and to that of the next.
    """

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start = key[0] * 24
        rows = rows.sort_values(["hour", "station_id"], ignore_index=True)
        first = _joined(rows, radius_km)
        named = rows.assign(first_id=rows["station_id"].to_numpy()[first], until=rows["hour"], begin=rows["hour"].to_numpy()[first])
        clusters = named[named["hour"] >= start].groupby(["begin", "first_id"], as_index=False).agg(
            until=("until", "max"), wind=("wind", "max"), station_ids=("station_id", lambda ids: list(set(ids))))
        links = named[named["hour"].isin([start - 1, start + 23]) & (first != np.arange(len(rows)))]
        links = links[["begin", "first_id", "hour", "station_id"]].rename(columns={"hour": "linked_hour", "station_id": "linked_id"})
        found = pd.concat([clusters, links]).rename(columns={"begin": "hour"})
        found["station_ids"] = found["station_ids"].astype(object).where(found["station_ids"].notna(), None)
        return found.astype({"until": "Int64", "linked_hour": "Int64"})[[c.split()[0] for c in _CLUSTERS.split(", ")]]

    # The last hour of a day also meets the next day.
    days = F.array_distinct(F.array(F.floor(F.col("hour") / 24), F.floor((F.col("hour") + 1) / 24)))
    return windy.withColumn("day", F.explode(days)).groupBy("day").applyInPandas(meet, _CLUSTERS)


def wind_events(observations: DataFrame, min_wind: float = 20.0, radius_km: float = 100.0) -> DataFrame:
    """One row per event: when and where it began, when it ended, the stations it reached
    and its strongest wind.

    Windy hours belong together if they are equal or adjacent and come from one station or
    from two within ``radius_km``, directly or through others. ``first_station_id`` is the
    smallest id in the event's first hour.
    """
    found = stage(day_clusters(windy_hours(observations, min_wind), radius_km), "wind-clusters")
    cluster = F.struct("hour", "first_id")
    links = found.filter("linked_id IS NOT NULL").select(
        cluster.alias("cluster"), F.struct(F.col("linked_hour").alias("hour"), F.col("linked_id").alias("first_id")).alias("linked"))
    joined = components(links, "wind-events")
    # The least cluster of an event has its first hour and the smallest station id in it.
    clusters = found.filter("station_ids IS NOT NULL").withColumn("cluster", cluster).join(
        joined, F.col("cluster") == F.col("node"), "left").withColumn("event", F.coalesce("component", "cluster"))
    reached = clusters.select("event", "until", "wind", F.explode("station_ids").alias("station_id")).groupBy(
        "event", "station_id").agg(F.max("until").alias("until"), F.max("wind").alias("wind"))
    return reached.groupBy("event").agg(
        F.max("until").alias("until"), F.sort_array(F.collect_list("station_id")).alias("station_ids"),
        F.max("wind").alias("max_wind_speed"),
    ).select(
        F.timestamp_seconds(F.col("event.hour") * 3600).alias("event_start"),
        F.col("event.first_id").alias("first_station_id"),
        F.timestamp_seconds((F.col("until") + 1) * 3600).alias("event_end"),
        "station_ids", "max_wind_speed",
    )
