"""Validation reports: completeness, freshness and recent means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.functions.numeric import exact_mean
from mesoframe.functions.time import as_of_instant


def recent_mean_temperature(obs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mean temperature per station id over the last ``days`` UTC dates plus
    today (no upper bound), warmest first."""
    first = as_of_instant(as_of).date() - dt.timedelta(days=days)
    kept = obs.filter(
        (F.col("obs_date") >= F.lit(first)) & F.col("temperature").isNotNull()
    )
    means = kept.groupBy("station_id").agg(
        exact_mean(F.col("temperature")).alias("mean_temperature")
    )
    return means.orderBy(F.col("mean_temperature").desc(), F.col("station_id"))


def total_records(obs: DataFrame) -> DataFrame:
    """Number of stored rows (0 for an empty table)."""
    return obs.agg(F.count("*").alias("n_observations"))


def latest_observation(obs: DataFrame) -> DataFrame:
    """Greatest stored observation instant (null for an empty table)."""
    return obs.agg(F.max("observed_at").alias("latest_observed_at"))


def station_counts(obs: DataFrame) -> DataFrame:
    """Stored row count per station id."""
    return obs.groupBy("station_id").agg(F.count("*").alias("n_observations"))


# --- equivalent SQL --------------------------------------------------------
# DuckDB formulations over views named like the tables; tests compare them.

RECENT_MEAN_TEMPERATURE_SQL = """
WITH run AS (
    SELECT coalesce((SELECT max(fetched_at) FROM obs_responses),
                    (SELECT max(observed_at) FROM observations)) AS as_of
)
SELECT station_id,
       CAST((CASE WHEN sum(CAST(round(temperature * 100) AS BIGINT)) < 0 THEN -1 ELSE 1 END) *
            ((2 * abs(sum(CAST(round(temperature * 100) AS BIGINT))) + count(temperature))
             // (2 * count(temperature))) AS DOUBLE) / 100 AS mean_temperature
FROM observations, run
WHERE obs_date >= CAST(timezone('UTC', as_of) AS DATE) - 7 AND temperature IS NOT NULL
GROUP BY station_id
ORDER BY mean_temperature DESC, station_id
"""

TOTAL_RECORDS_SQL = "SELECT count(*) AS n_observations FROM observations"

LATEST_OBSERVATION_SQL = "SELECT max(observed_at) AS latest_observed_at FROM observations"

STATION_COUNTS_SQL = """
SELECT station_id, count(*) AS n_observations FROM observations GROUP BY station_id
"""
