"""Monthly climate of each station, by the calendar of its own time zone."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mesoframe.functions.numeric import cents, exact_mean, ratio_half_away
from mesoframe.functions.time import utc_date


def named_zone(zone: Column) -> Column:
    """The zone if it is an IANA name that Spark can convert to, else null."""
    names = sorted(zoneinfo.available_timezones() - {"Factory", "localtime"})
    # Python and the JVM may bring different releases of the zone database.
    known = F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull()
    return F.when(zone.isin(names), F.when(known, zone))


def station_zones(stations: DataFrame, roster: DataFrame) -> DataFrame:
    """``station_id`` and ``time_zone`` of every listed station with a valid one: the
    smallest of its catalog lines, else of its roster lines."""
    listed = stations.select("station_id", named_zone(F.col("time_zone")).alias("saved"), F.lit(None).cast("string").alias("watched"))
    listed = listed.unionByName(
        roster.select("station_id", F.lit(None).cast("string").alias("saved"), named_zone(F.col("time_zone")).alias("watched")))
    zones = listed.groupBy("station_id").agg(F.coalesce(F.min("saved"), F.min("watched")).alias("time_zone"))
    return zones.filter("time_zone IS NOT NULL")


def monthly_climate_report(observations: DataFrame, stations: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per station and local month with any reading.

    Days are those of the station's own zone (UTC if unknown). ``n_days`` counts days with
    a temperature; ``mean_high`` and ``mean_low`` are means of the daily highs and lows;
    ``highest`` and ``lowest`` are the extremes with the earliest day of each;
    ``max_wind_speed`` and ``mean_humidity`` cover all readings. Means are exact. Nulls are
    skipped, and a column without values is null.

    Readings shrink to one row per station and day before months are formed, so a busy
    station is spread over many tasks.
    """
    zones = station_zones(stations, roster).select(F.col("station_id").alias("_id"), F.col("time_zone").alias("_zone"))
    placed = observations.join(zones, F.col("station_id") == F.col("_id"), "left")
    local = F.from_utc_timestamp("observed_at", F.coalesce("_zone", F.lit("UTC")))
    days = placed.groupBy("station_id", utc_date(local).alias("day")).agg(
        F.max("temperature").alias("high"), F.min("temperature").alias("low"), F.max("wind_speed").alias("wind"),
        F.sum(cents(F.col("humidity"))).alias("humidity"), F.count("humidity").alias("n_humidity"))
    number = F.unix_date("day")
    warmest = F.when(F.col("high").isNotNull(), F.struct("high", -number))
    coldest = F.when(F.col("low").isNotNull(), F.struct("low", number))
    return days.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.count("high").alias("n_days"),
        exact_mean(F.col("high")).alias("mean_high"),
        exact_mean(F.col("low")).alias("mean_low"),
        F.max("high").alias("highest"),
        F.max_by("day", warmest).alias("highest_date"),
        F.min("low").alias("lowest"),
        F.min_by("day", coldest).alias("lowest_date"),
        F.max("wind").alias("max_wind_speed"),
        ratio_half_away(F.sum("humidity"), F.sum("n_humidity")).alias("mean_humidity"),
    )


MONTHLY_CLIMATE_REPORT_SQL = """
WITH names AS (SELECT name FROM pg_timezone_names()),
saved AS (SELECT station_id, min(time_zone) AS zone FROM stations WHERE time_zone IN (FROM names) GROUP BY 1),
watched AS (SELECT station_id, min(time_zone) AS zone FROM roster WHERE time_zone IN (FROM names) GROUP BY 1),
readings AS (
  SELECT o.station_id, CAST(timezone(coalesce(s.zone, w.zone, 'UTC'), o.observed_at) AS DATE) AS day,
         CAST(temperature AS DECIMAL(18, 2)) AS t, wind_speed, CAST(humidity AS DECIMAL(18, 2)) AS h
  FROM observations o LEFT JOIN saved s USING (station_id) LEFT JOIN watched w ON w.station_id = o.station_id),
days AS (SELECT station_id, day, max(t) AS high, min(t) AS low FROM readings GROUP BY ALL),
months AS (
  SELECT station_id, date_trunc('month', day) AS month, max(wind_speed) AS max_wind_speed,
         sum(h) * 100 AS h, count(h) AS n
  FROM readings GROUP BY ALL),
extremes AS (
  SELECT station_id, date_trunc('month', day) AS month, count(high) AS n_days, sum(high) * 100 AS highs,
         sum(low) * 100 AS lows, max(high) AS highest, min(low) AS lowest,
         first(day ORDER BY high DESC NULLS LAST, day) AS highest_date,
         first(day ORDER BY low NULLS LAST, day) AS lowest_date
  FROM days GROUP BY ALL)
SELECT station_id, CAST(month AS DATE) AS month, n_days,
       sign(highs) * ((2 * abs(highs)::BIGINT + n_days) // (2 * n_days)) / 100.0 AS mean_high,
       sign(lows) * ((2 * abs(lows)::BIGINT + n_days) // (2 * n_days)) / 100.0 AS mean_low,
       CAST(highest AS DOUBLE) AS highest, CASE WHEN n_days > 0 THEN highest_date END AS highest_date,
       CAST(lowest AS DOUBLE) AS lowest, CASE WHEN n_days > 0 THEN lowest_date END AS lowest_date,
       max_wind_speed, ((2 * h::BIGINT + n) // (2 * n)) / 100.0 AS mean_humidity
FROM months JOIN extremes USING (station_id, month)
"""
