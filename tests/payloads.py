"""Builders of raw observation responses for tests.

All stations, readings and payloads built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from mesoframe.schemas import OBS_RESPONSE_SCHEMA

UTC = dt.timezone.utc


def feature(ts, t=None, w=None, h=None, station=None, coords=(-70.5, 41.25), **extra):
    """One GeoJSON observation feature; ``None`` measures are sent as null."""
    props = {"timestamp": ts} if ts is not ... else {}
    if station is not None:
        props["station"] = station
    for key, value in (("temperature", t), ("windSpeed", w), ("relativeHumidity", h)):
        props[key] = {"unitCode": "x", "value": value}
    props.update(extra.pop("properties", {}))
    f = {"type": "Feature", "geometry": {"type": "Point", "coordinates": list(coords)},
         "properties": props}
    f.update(extra)
    return f


def body(features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def response(seq, station_id, text, fetched_at, status=200, error=None, lookback_days=21):
    return (
        seq,
        station_id,
        fetched_at,
        fetched_at - dt.timedelta(days=lookback_days),
        status,
        error,
        text,
    )


def responses_df(spark, rows):
    return spark.createDataFrame(rows, OBS_RESPONSE_SCHEMA)
