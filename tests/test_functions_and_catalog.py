"""Exact means against rational arithmetic, catalog decoding rules, request
URLs and the executor-side fetch stage."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mesoframe import session
from mesoframe.functions.numeric import exact_mean
from mesoframe.operators import catalog
from mesoframe.plans import stations
from mesoframe.schemas import CATALOG_PAGE_SCHEMA, STATION_SCHEMA
from mesoframe.sources import http

UTC = dt.timezone.utc


def _half_away(q: Fraction) -> float:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(d))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-9999, max_value=9999), min_size=1, max_size=40))
def test_exact_mean_matches_rational_rounding(spark, hundredths):
    values = [h / 100 for h in hundredths]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_mean(F.col("x"))).first()[0]
    want = _half_away(Fraction(sum(hundredths), 100 * len(hundredths)))
    assert got == want


def _page(seq, features, status=200):
    body = json.dumps({"type": "FeatureCollection", "features": features})
    return (seq, dt.datetime(2025, 1, 1, tzinfo=UTC), status, None, body)


def _station(sid, name, elevation=..., **props):
    # Made-up catalog entries.
    p = {"stationIdentifier": sid, "name": name, "timeZone": "America/Chicago"}
    if elevation is not ...:
        p["elevation"] = elevation
    p.update(props)
    return {"type": "Feature", "geometry": {"type": "Point", "coordinates": [-90.0, 35.0]},
            "properties": p}


def test_catalog_rules(spark):
    pages = [
        _page(1, [_station("00001", "A", {"value": 10.5}), _station("00002", "B ", {"value": None})]),
        _page(2, [_station("00003", "C", None), _station("00004", "D", {"value": 1.0})]),
        _page(3, [_station("00005", "E", latitude=35.5, longitude=-90.25)]),
        (4, dt.datetime(2025, 1, 1, tzinfo=UTC), 503, "busy", "<html></html>"),
        (5, dt.datetime(2025, 1, 1, tzinfo=UTC), 200, None, '{"features": [{"prop'),
        (6, dt.datetime(2025, 1, 1, tzinfo=UTC), 200, None, '{"title": "none"}'),
        _page(7, [_station("00001", "A again", {"value": 10.5})]),
    ]
    df = spark.createDataFrame(pages, CATALOG_PAGE_SCHEMA)
    got = [tuple(r) for r in catalog.catalog_head(df, 100).collect()]
    assert got == [
        ("00001", "A", None, None, "America/Chicago", 10.5),
        ("00002", "B ", None, None, "America/Chicago", None),
        ("00005", "E", 35.5, -90.25, "America/Chicago", None),
        ("00001", "A again", None, None, "America/Chicago", 10.5),
    ]
    assert [tuple(r) for r in catalog.catalog_head(df, 2).collect()] == got[:2]


def test_station_requests(spark):
    roster = spark.createDataFrame(
        [("0001K", None, None, None, None, None), ("0001K", None, None, None, "x", None),
         ("00A 1", None, None, None, None, None)],
        STATION_SCHEMA,
    )
    as_of = dt.datetime(2025, 3, 22, 8, 30, 15, 999999, tzinfo=UTC)
    rows = sorted(tuple(r) for r in stations.station_requests(roster, as_of, "https://svc.example").collect())
    start = "2025-03-01T08:30:15Z"
    assert [r[0] for r in rows] == ["0001K", "00A 1"]
    assert rows[0][2] == f"https://svc.example/stations/0001K/observations?start={start}"
    assert rows[1][2] == f"https://svc.example/stations/00A 1/observations?start={start}"
    assert rows[0][1].astimezone(UTC) == dt.datetime(2025, 3, 1, 8, 30, 15, tzinfo=UTC)


def test_fetch_through_directory_transport(spark, tmp_path):
    # Made-up saved payloads laid out like the service's URL paths.
    (tmp_path / "stations" / "S1").mkdir(parents=True)
    (tmp_path / "stations" / "S1" / "observations").write_text('{"features": []}')
    requests = spark.createDataFrame(
        [("S1", dt.datetime(2025, 1, 1, tzinfo=UTC), "https://svc.example/stations/S1/observations?start=x"),
         ("S2", dt.datetime(2025, 1, 1, tzinfo=UTC), "https://svc.example/stations/S2/observations?start=x")],
        "station_id string, start timestamp, request_url string",
    )
    fetched = http.fetch(requests, http.DirectoryTransport(str(tmp_path)), concurrency=2)
    saved = http.save_responses(spark, fetched, session.fresh_path(spark, "responses"))
    got = {r["station_id"]: (r["status"], r["body"]) for r in saved.collect()}
    assert got["S1"] == (200, '{"features": []}')
    assert got["S2"][0] == 404 and got["S2"][1] is None
    assert saved.select(F.count_distinct("response_seq")).first()[0] == 2
