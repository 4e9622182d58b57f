"""A daily rollup of the observation table, maintained per load, and the
reports it answers without reading raw rows.

The rollup holds one row per (station_id, obs_date, station_name): row count,
first and last instant, and for every measure the exact sum of hundredths,
the number of values, the minimum and the maximum.  All of these merge
exactly, so every report below gives the same result from the rollup as from
the raw table, while reading far fewer rows.

The rollup is partitioned by obs_date.  Observations are insert-only, so
after a load only the dates it touched change; :func:`refresh_rollup`
recomputes exactly those dates from the table and replaces their partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mesoframe.functions.numeric import cents, ratio_half_away
from mesoframe.functions.time import as_of_instant, instant_literal, previous_week
from mesoframe.plans.analytics import mean_change
from mesoframe.schemas import MEASURES

ROLLUP_KEYS = ["station_id", "obs_date", "station_name"]


def daily_rollup(obs: DataFrame) -> DataFrame:
    """Build rollup rows from observation rows (hash aggregation, map-side
    combined)."""
    parts = [
        F.count("*").alias("n_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    ]
    for m in MEASURES:
        parts += [
            F.sum(cents(F.col(m))).alias(f"{m}_sum"),
            F.count(m).alias(f"{m}_n"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    return obs.groupBy(*ROLLUP_KEYS).agg(*parts)


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Write rollup rows, replacing only the obs_date partitions they hold.

    The explicit partition count keeps the write spread over the cluster
    (adaptive execution would merge a small write into one task that then
    writes every date folder alone); each date still lands in one file.
    """
    cores = rollup.sparkSession.sparkContext.defaultParallelism
    (
        rollup.repartition(cores, "obs_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_date")
        .parquet(path)
    )


def refresh_rollup(obs: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Recompute the rollup for obs_date in [first, last] from ``obs``."""
    if first is None:
        return
    touched = obs.filter(F.col("obs_date").between(F.lit(first), F.lit(last)))
    write_rollup(daily_rollup(touched), path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The rollup table written by :func:`write_rollup`."""
    return spark.read.parquet(path)


# --- reports from the rollup -----------------------------------------------


def weekly_mean_temperature(rollup: DataFrame, as_of) -> DataFrame:
    """Mean temperature per station name over the previous Monday-Sunday week."""
    first, last = previous_week(as_of)
    kept = rollup.filter(
        F.col("obs_date").between(F.lit(first), F.lit(last)) & (F.col("temperature_n") > 0)
    )
    return kept.groupBy("station_name").agg(
        ratio_half_away(F.sum("temperature_sum"), F.sum("temperature_n")).alias(
            "mean_temperature"
        )
    )


def weekly_mean_temperature_by_id(rollup: DataFrame, as_of) -> DataFrame:
    """Mean temperature and readings per station id over the previous week."""
    first, last = previous_week(as_of)
    kept = rollup.filter(
        F.col("obs_date").between(F.lit(first), F.lit(last)) & (F.col("temperature_n") > 0)
    )
    return kept.groupBy("station_id").agg(
        ratio_half_away(F.sum("temperature_sum"), F.sum("temperature_n")).alias(
            "mean_temperature"
        ),
        F.sum("temperature_n").alias("n_readings"),
    )


def recent_mean_temperature(rollup: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mean temperature per station id over the last ``days`` UTC dates plus
    today, warmest first."""
    first = as_of_instant(as_of).date() - dt.timedelta(days=days)
    kept = rollup.filter((F.col("obs_date") >= F.lit(first)) & (F.col("temperature_n") > 0))
    means = kept.groupBy("station_id").agg(
        ratio_half_away(F.sum("temperature_sum"), F.sum("temperature_n")).alias(
            "mean_temperature"
        )
    )
    return means.orderBy(F.col("mean_temperature").desc(), F.col("station_id"))


def daily_humidity_range(rollup: DataFrame) -> DataFrame:
    """Minimum and maximum humidity per UTC date and station name."""
    kept = rollup.filter(F.col("humidity_n") > 0)
    return kept.groupBy("obs_date", "station_name").agg(
        F.min("humidity_min").alias("min_humidity"),
        F.max("humidity_max").alias("max_humidity"),
    )


def daily_range_by_measure(rollup: DataFrame, measure: str = "temperature") -> DataFrame:
    """Minimum, maximum and readings of a measure per station id and date."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")
    kept = rollup.filter(F.col(f"{measure}_n") > 0)
    return kept.groupBy("station_id", "obs_date").agg(
        F.min(f"{measure}_min").alias("min_value"),
        F.max(f"{measure}_max").alias("max_value"),
        F.sum(f"{measure}_n").alias("n_readings"),
    )


def _per_day(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("station_id", "obs_date").agg(
        F.min("station_name").alias("station_name"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("temperature_sum").alias("t_sum"),
        F.sum("temperature_n").alias("t_n"),
        F.sum("humidity_sum").alias("h_sum"),
        F.sum("humidity_n").alias("h_n"),
    )


def daily_means(rollup: DataFrame) -> DataFrame:
    """Daily mean temperature and humidity per station id and UTC date."""
    day = _per_day(rollup)
    return day.select(
        "station_id",
        "obs_date",
        "station_name",
        ratio_half_away(F.col("t_sum"), F.col("t_n")).alias("mean_temperature"),
        ratio_half_away(F.col("h_sum"), F.col("h_n")).alias("mean_humidity"),
        "n_rows",
    )


def daily_change(rollup: DataFrame) -> DataFrame:
    """Day-over-day change of the daily means per station id."""
    day = _per_day(rollup)
    w = Window.partitionBy("station_id").orderBy("obs_date")

    return day.select(
        "station_id",
        "station_name",
        "obs_date",
        mean_change("t_sum", "t_n", w).alias("temperature_change"),
        mean_change("h_sum", "h_n", w).alias("humidity_change"),
    )


def total_records(rollup: DataFrame) -> DataFrame:
    """Number of stored rows."""
    return rollup.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_observations"))


def latest_observation(rollup: DataFrame) -> DataFrame:
    """Greatest stored observation instant."""
    return rollup.agg(F.max("last_observed_at").alias("latest_observed_at"))


def station_counts(rollup: DataFrame) -> DataFrame:
    """Stored rows per station id."""
    return rollup.groupBy("station_id").agg(F.sum("n_rows").alias("n_observations"))


def station_freshness(rollup: DataFrame, as_of) -> DataFrame:
    """Latest observation per station id and its age in hours at ``as_of``."""
    per = rollup.groupBy("station_id").agg(
        F.max("last_observed_at").alias("latest_observed_at"),
        F.sum("n_rows").alias("n_observations"),
    )
    age = (
        F.unix_micros(instant_literal(as_of)) - F.unix_micros(F.col("latest_observed_at"))
    ) / F.lit(3_600_000_000.0)
    return per.select("station_id", "latest_observed_at", "n_observations", age.alias("age_hours"))


# --- equivalent SQL --------------------------------------------------------

DAILY_ROLLUP_SQL = """
SELECT station_id, obs_date, station_name, count(*) AS n_rows,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       sum(CAST(round(temperature * 100) AS BIGINT)) AS temperature_sum, count(temperature) AS temperature_n,
       min(temperature) AS temperature_min, max(temperature) AS temperature_max,
       sum(CAST(round(wind_speed * 100) AS BIGINT)) AS wind_speed_sum, count(wind_speed) AS wind_speed_n,
       min(wind_speed) AS wind_speed_min, max(wind_speed) AS wind_speed_max,
       sum(CAST(round(humidity * 100) AS BIGINT)) AS humidity_sum, count(humidity) AS humidity_n,
       min(humidity) AS humidity_min, max(humidity) AS humidity_max
FROM observations GROUP BY station_id, obs_date, station_name
"""
