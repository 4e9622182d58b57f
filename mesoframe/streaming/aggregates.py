"""Running aggregates maintained over the observation table read as a stream.

No watermark is set: the table is read in file order and late rows (days
behind newer ones) must still count, so every group stays in state.  Groups
are bounded by stations, station-days or station-hours, and the RocksDB
state store keeps them on local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.streaming.runner import aggregate_to_completion


def station_counts(stream: DataFrame) -> DataFrame:
    """Streaming: stored rows per station id."""
    return stream.groupBy("station_id").agg(F.count("*").alias("n_observations"))


def latest_observation(stream: DataFrame) -> DataFrame:
    """Streaming: latest observation instant and row count per station id
    (a late row never lowers the maximum)."""
    return stream.groupBy("station_id").agg(
        F.max("observed_at").alias("latest_observed_at"),
        F.count("*").alias("n_observations"),
    )


def daily_humidity_range(stream: DataFrame) -> DataFrame:
    """Streaming: daily humidity minimum and maximum per station name."""
    kept = stream.filter(F.col("humidity").isNotNull())
    return kept.groupBy("obs_date", "station_name").agg(
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
    )


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming: rows and temperature readings per station and UTC hour.
    Every hour stays in state, so late rows always count."""
    per_hour = stream.groupBy("station_id", F.window("observed_at", "1 hour")).agg(
        F.count("*").alias("n_observations"),
        F.count("temperature").alias("n_temperature"),
    )
    return per_hour.select(
        "station_id",
        F.col("window.start").alias("window_start"),
        "n_observations",
        "n_temperature",
    )


AGGREGATES = {
    "station_counts": (station_counts, ["station_id"]),
    "latest_observation": (latest_observation, ["station_id"]),
    "daily_humidity_range": (daily_humidity_range, ["obs_date", "station_name"]),
    "hourly_counts": (hourly_counts, ["station_id", "window_start"]),
}


def run_aggregate(
    name: str, stream: DataFrame, checkpoint: str, log_path: str, **options
) -> DataFrame:
    """Run one named running aggregate over ``stream`` to completion."""
    build, keys = AGGREGATES[name]
    return aggregate_to_completion(build(stream, **options), keys, checkpoint, log_path)


# --- equivalent SQL --------------------------------------------------------
# Once the whole table has streamed, each running aggregate equals a batch
# aggregate; these DuckDB formulations state it.

STREAMING_STATION_COUNTS_SQL = """
SELECT station_id, count(*) AS n_observations FROM observations GROUP BY station_id"""

STREAMING_LATEST_OBSERVATION_SQL = """
SELECT station_id, max(observed_at) AS latest_observed_at, count(*) AS n_observations
FROM observations GROUP BY station_id"""

STREAMING_DAILY_HUMIDITY_RANGE_SQL = """
SELECT obs_date, station_name, min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM observations WHERE humidity IS NOT NULL GROUP BY obs_date, station_name"""

STREAMING_HOURLY_COUNTS_SQL = """
SELECT station_id, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS window_start,
       count(*) AS n_observations, count(temperature) AS n_temperature
FROM observations GROUP BY station_id, floor(epoch(observed_at) / 3600)"""
