"""String builders for keys and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(station_id: Column, raw_timestamp: Column) -> Column:
    """Natural key of an observation: id, '_', and the raw timestamp text.

    ``concat`` (not ``concat_ws``) keeps a null part visible as a null key.
    """
    return F.concat(station_id, F.lit("_"), raw_timestamp)


def observation_url(base_url: str, station_id: Column, start_text: Column) -> Column:
    """Observation request URL of one station from a start instant."""
    return F.concat(
        F.lit(base_url + "/stations/"),
        station_id,
        F.lit("/observations?start="),
        start_text,
    )
