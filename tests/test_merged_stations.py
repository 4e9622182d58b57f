"""Merged station records from small made-up sources."""

import datetime as dt
import json

from mesoframe.plans import stations
from mesoframe.schemas import CATALOG_PAGE_SCHEMA, OBSERVATION_SCHEMA, STATION_SCHEMA

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _line(station_id, name=None, zone=None, point=None, **properties):
    found = {"stationIdentifier": station_id, "name": name, "timeZone": zone, "elevation": {"value": None}, **properties}
    return {"properties": found, "geometry": point and {"coordinates": point}}


def _page(seq, lines, status=200):
    return (seq, AT, status, None, json.dumps({"features": lines}))


def _obs(key, station_id, name, lat, lon, hour):
    return (key, station_id, name, "zone", lat, lon, AT + dt.timedelta(hours=hour), None, None, None, AT.date())


def test_each_column_takes_the_first_source_that_has_it(spark):
    pages = [
        _page(2, [_line("a", "new ", None, [8.0, 47.0]), _line("a", None, None, [9.0])]),
        _page(1, [_line("a", "old", "Europe/Zurich", latitude=1.0, longitude=2.0), _line(None, "nobody")]),
        _page(3, [_line("a", "failed")], status=500),
        _page(4, [_line("b", "", latitude=5.0)]),
        _page(5, [_line("f", "f", latitude=5.0, longitude=None, point=[7.5, 46.5])]),
    ]
    saved = [
        ("b", "x", None, 3.0, "Z", 20.0), ("b", "X", 2.0, 9.0, "Y", 10.0), ("b", "X", 2.0, 4.0, None, None),
        ("c", "É", None, None, None, None), ("c", "z", None, None, None, None), ("a", "saved", 0.0, 0.0, "A", 5.0),
        ("c", "z", None, None, None, None),
    ]
    roster = [("c", "a", 1.0, None, "R", 7.0), ("d", None, None, None, None, None), ("d", None, None, None, "", None)]
    observations = [
        _obs("c_1", "c", "seen", 3.0, 4.0, 1), _obs("c_2", "c", "seen", 5.0, None, 2),
        _obs("d_1", "d", "first", None, None, 5), _obs("d_2", "d", "second", None, None, 5),
        _obs("d_3", "d", None, 6.0, 7.0, 4), _obs("e_1", "e", None, None, None, 1),
    ]
    found = stations.merged_station_records(
        spark.createDataFrame(pages, CATALOG_PAGE_SCHEMA), spark.createDataFrame(saved, STATION_SCHEMA),
        spark.createDataFrame(roster, STATION_SCHEMA), spark.createDataFrame(observations, OBSERVATION_SCHEMA))
    assert found.columns == STATION_SCHEMA.fieldNames()
    assert sorted(map(tuple, found.collect())) == [
        ("a", "new ", 47.0, 8.0, "Europe/Zurich", 5.0),  # the last line has one coordinate only
        ("b", "", 2.0, 4.0, "Y", 10.0),
        ("c", "z", 3.0, 4.0, "R", 7.0),
        ("d", "second", 6.0, 7.0, "", None),
        ("e", None, None, None, None, None),
        ("f", "f", 46.5, 7.5, None, None),
    ]


def test_missing_sources_give_no_rows(spark):
    none = [spark.createDataFrame([], s) for s in (CATALOG_PAGE_SCHEMA, STATION_SCHEMA, STATION_SCHEMA, OBSERVATION_SCHEMA)]
    assert stations.merged_station_records(*none).count() == 0
