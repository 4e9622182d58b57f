"""Declared schemas of every table and payload the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored observation table, one row per natural key.
OBSERVATION_COLUMNS = [
    "unique_key",
    "station_id",
    "station_name",
    "time_zone",
    "latitude",
    "longitude",
    "observed_at",
    "temperature",
    "wind_speed",
    "humidity",
    "obs_date",
]

OBSERVATION_SCHEMA = StructType(
    [
        StructField("unique_key", StringType()),
        StructField("station_id", StringType()),
        StructField("station_name", StringType()),
        StructField("time_zone", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("observed_at", TimestampType()),
        StructField("temperature", DoubleType()),
        StructField("wind_speed", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("obs_date", DateType()),
    ]
)

MEASURES = ("temperature", "wind_speed", "humidity")

# Station catalog lines and roster lines share one six-column layout.
STATION_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("station_name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("time_zone", StringType()),
        StructField("elevation_m", DoubleType()),
    ]
)
STATION_COLUMNS = [f.name for f in STATION_SCHEMA.fields]

# Raw responses of the observation service, one row per request.
OBS_RESPONSE_SCHEMA = StructType(
    [
        StructField("response_seq", LongType()),
        StructField("station_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("request_start", TimestampType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
        StructField("body", StringType()),
    ]
)
OBS_RESPONSE_COLUMNS = [f.name for f in OBS_RESPONSE_SCHEMA.fields]

# Raw responses of the station catalog service, one row per page.
CATALOG_PAGE_SCHEMA = StructType(
    [
        StructField("response_seq", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
        StructField("body", StringType()),
    ]
)

# GeoJSON body of an observation response.  Leaves whose presence, JSON null
# or JSON type decide acceptance are VARIANT, so one parse tells an absent key
# (SQL NULL) from an explicit JSON null and a number from a string.
OBS_BODY_DDL = (
    "d STRUCT<features: ARRAY<STRUCT<"
    "geometry: VARIANT, "
    "properties: STRUCT<"
    "station: VARIANT, timestamp: STRING, "
    "temperature: VARIANT, windSpeed: VARIANT, relativeHumidity: VARIANT>>>>, "
    "_corrupt_record STRING"
)

# GeoJSON body of a catalog page.
CATALOG_BODY_DDL = (
    "d STRUCT<features: ARRAY<STRUCT<"
    "geometry: VARIANT, "
    "properties: STRUCT<"
    "stationIdentifier: STRING, name: STRING, latitude: VARIANT, longitude: VARIANT, "
    "timeZone: STRING, elevation: VARIANT>>>>, "
    "_corrupt_record STRING"
)

# Decoded feature rows, keyed by (response_seq, feature_pos).
FEATURE_COLUMNS = [
    "response_seq",
    "feature_pos",
    "station_id",
    "station_name",
    "time_zone",
    "latitude",
    "longitude",
    "observed_at",
    "temperature",
    "wind_speed",
    "humidity",
    "unique_key",
    "obs_date",
]

REJECT_SCHEMA = StructType(
    [
        StructField("response_seq", LongType()),
        StructField("station_id", StringType()),
        StructField("feature_pos", IntegerType()),
        StructField("reason", StringType()),
    ]
)

LOAD_COUNT_SCHEMA = StructType(
    [
        StructField("n_responses", LongType()),
        StructField("n_rejected_responses", LongType()),
        StructField("n_rows", LongType()),
        StructField("n_batch_duplicates", LongType()),
        StructField("n_already_stored", LongType()),
        StructField("n_inserted", LongType()),
    ]
)

__all__ = [
    "CATALOG_BODY_DDL",
    "CATALOG_PAGE_SCHEMA",
    "FEATURE_COLUMNS",
    "LOAD_COUNT_SCHEMA",
    "MEASURES",
    "OBSERVATION_COLUMNS",
    "OBSERVATION_SCHEMA",
    "OBS_BODY_DDL",
    "OBS_RESPONSE_COLUMNS",
    "OBS_RESPONSE_SCHEMA",
    "REJECT_SCHEMA",
    "STATION_COLUMNS",
    "STATION_SCHEMA",
]
