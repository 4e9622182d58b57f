"""A small folder of made-up tables, small enough to work out every report by hand."""

from __future__ import annotations

import datetime as dt
import json

from mesoframe.schemas import CATALOG_PAGE_SCHEMA, OBS_RESPONSE_SCHEMA, OBSERVATION_SCHEMA, STATION_SCHEMA
from tests.payloads import UTC, body, feature, response

#: A Wednesday; the week before runs from the 12th to the 18th.
AS_OF = "2025-05-21T12:00:00Z"
TIMED = (
    "weekly_mean_temperature", "weekly_mean_temperature_by_id", "wind_changes", "max_wind_change",
    "max_change_by_measure", "recent_mean_temperature", "station_freshness", "stale_roster_stations", "full_run_results",
)

#: station, name, instant as written, temperature, wind speed, humidity
READINGS = [
    ("a", "Hill", "2025-05-12T00:00:00Z", 1.0, 5.0, 50.0),
    ("a", "Hill", "2025-05-12T12:00:00Z", 2.01, None, 60.0),
    ("a", "Hill", "2025-05-18T23:59:59Z", 4.0, 10.0, 55.0),
    ("a", "Hill", "2025-05-19T00:00:00Z", 10.0, 7.5, 70.0),
    ("a", "Hill", "2025-05-20T06:00:00Z", None, 0.0, 101.0),
    ("b", "Hill", "2025-05-18T12:00:00Z", -3.0, 20.0, None),
    ("b", "Hill", "2025-05-18T12:00:00+00:00", -3.5, 21.0, None),
    ("b", "Hill", "2025-05-20T06:30:00Z", 0.0, 1.0, 40.0),
    ("c", "Old", "2025-05-01T00:00:00Z", 99.0, None, 10.0),
    ("c", "New", "2025-05-21T11:00:00Z", 5.0, 30.25, 20.0),
]


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def write_tables(spark, folder: str) -> str:
    """Write the tables below ``folder`` and return it."""
    observations = [
        (f"{i}_{at}", i, name, None, 1.0, 2.0, _at(at), t, w, h, _at(at).date()) for i, name, at, t, w, h in READINGS
    ]
    fetched = dt.datetime(2025, 5, 21, 10, tzinfo=UTC)
    responses = [
        response(1, "a", body([
            feature("2025-05-21T09:00:00Z", t=7, w=1, h=30, station="Hill"),
            feature("2025-05-12T00:00:00Z", t=1.5, w=5, h=50, station="Hill"),  # stored with 1.0
            feature("2025-04-30T09:59:58Z", t=3, station="Hill"),               # two seconds too old
            feature("junk", t=3),
        ]), fetched),
        response(2, "a", body([feature("2025-05-21T09:00:00Z", t=8, station="Hill")]), fetched + dt.timedelta(hours=1)),
        response(3, "b", "{cut", fetched), response(4, "x", None, fetched, status=404, error="none"),
        response(4, "x", None, fetched, status=404, error="none"),
        response(5, "x", body([]), fetched),
        response(6, "c", body([feature("2025-05-21T08:00:00.5Z", t=6, w=2.675, station="New")]), fetched),
    ]
    lines = [("a", "Hill", None, None, "Europe/Zurich", 1.0), ("a", "Hill", None, None, "Europe/Zurich", 1.0),
             ("b", "Hill", None, None, None, None), ("b", "Dale", None, None, None, None), ("e", "Empty", None, None, None, None)]
    roster = [("a", "Hill", None, None, "Europe/Zurich", None), ("b", None, None, None, None, None), ("e", None, None, None, "X", None)]
    fresh = [{"properties": {"stationIdentifier": i, "name": name}} for i, name in (("a", "Hilltop"), ("b", "Hill"), ("n", "Newest"))]
    pages = [(1, fetched, 200, None, json.dumps({"features": fresh}))]
    tables = {
        "observations": (observations, OBSERVATION_SCHEMA), "obs_responses": (responses, OBS_RESPONSE_SCHEMA),
        "stations": (lines, STATION_SCHEMA), "roster": (roster, STATION_SCHEMA), "catalog_pages": (pages, CATALOG_PAGE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def as_text(row) -> str:
    """A row as one line: values by ``|``, instants in UTC, nulls as ``-``."""

    def text(value):
        if isinstance(value, dt.datetime):
            return value.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S")
        if isinstance(value, list):
            return ",".join(map(text, value))
        return "-" if value is None else str(value)

    return "|".join(map(text, row))
