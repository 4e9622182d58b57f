"""One made-up response per acceptance or rejection rule of the decoder."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from mesoframe.operators import decode
from tests.payloads import UTC, body, feature, response, responses_df

NOW = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)
TS = "2025-03-01T10:00:00+00:00"


def _outcome(spark, text, status=200):
    df = responses_df(spark, [response(1, "S1", text, NOW, status=status)])
    rows = decode.flatten_responses(df, "null").collect()
    rejects = [(r["feature_pos"], r["reason"]) for r in decode.rejected_payloads(df).collect()]
    return rows, sorted(rejects, key=lambda x: (x[0] is not None, x[0] or 0))


def _with(f, **props):
    f = json.loads(json.dumps(f))
    for key, value in props.items():
        if value is ...:
            f["properties"].pop(key, None)
        else:
            f["properties"][key] = value
    return f


CASES = [
    # (name, body, status, n_rows, rejects)
    ("ok", body([feature(TS, 1.5, 2, 3)]), 200, 1, []),
    ("http error", body([feature(TS, 1, 2, 3)]), 503, 0, [(None, "http_error")]),
    ("timeout", None, None, 0, [(None, "http_error")]),
    ("null body", None, 200, 0, [(None, "invalid_json")]),
    ("truncated json", body([feature(TS, 1, 2, 3)])[:40], 200, 0, [(None, "invalid_json")]),
    ("html", "<html>busy</html>", 200, 0, [(None, "invalid_json")]),
    ("no features", json.dumps({"title": "Invalid Parameter"}), 200, 0, [(None, "no_features")]),
    ("features not array", json.dumps({"features": "x"}), 200, 0, [(None, "no_features")]),
    ("empty features", body([]), 200, 0, []),
    ("null geometry", body([feature(TS, 1, 2, 3, geometry=None)]), 200, 0, [(None, "bad_feature")]),
    ("null geometry without timestamp", body([feature(None, 1, 2, 3, geometry=None)]), 200, 0,
     [(None, "bad_feature")]),
    ("one coordinate", body([feature(TS, 1, 2, 3, coords=(1.0,))]), 200, 0, [(None, "bad_feature")]),
    ("one coordinate without timestamp", body([feature("", 1, 2, 3, coords=(1.0,))]), 200, 0, []),
    ("null measure object", body([_with(feature(TS, 1, 2, 3), temperature=None)]), 200, 0,
     [(None, "bad_feature")]),
    ("string measure", body([feature(TS, "x", 2, 3)]), 200, 0, [(None, "bad_feature")]),
    ("absent measure object", body([_with(feature(TS, 1, 2, 3), windSpeed=...)]), 200, 1, []),
    ("absent geometry", body([{"type": "Feature", "properties": feature(TS, 1, 2, 3)["properties"]}]),
     200, 1, []),
    ("junk timestamp", body([feature("junk", 1, 2, 3), feature(TS, 1, 2, 3)]), 200, 1,
     [(0, "bad_timestamp")]),
    ("impossible timestamp", body([feature("2025-13-45T99:61:00+00:00", 1, 2, 3)]), 200, 0,
     [(0, "bad_timestamp")]),
    ("empty, null and absent timestamps", body([feature(""), feature(None), feature(...)]), 200, 0, []),
]


@pytest.mark.parametrize("name,text,status,n_rows,rejects", CASES, ids=[c[0] for c in CASES])
def test_rule(spark, name, text, status, n_rows, rejects):
    rows, got = _outcome(spark, text, status)
    assert len(rows) == n_rows
    assert got == rejects


def test_feature_values(spark):
    text = body(
        [
            feature("2025-03-01T05:30:00-05:00", -0.004, None, 101.256, station="Name"),
            _with(feature("2025-03-01T11:00:00Z", 1, 2, 3), station=None),
            _with(feature("2025-03-01T11:30:00Z", 1, 2, 3), station=...),
        ]
    )
    df = responses_df(spark, [response(7, "S1", text, NOW)])
    zero = {r["feature_pos"]: r for r in decode.flatten_responses(df, "zero").collect()}
    null = {r["feature_pos"]: r for r in decode.flatten_responses(df, "null").collect()}
    first = zero[0]
    assert first["observed_at"].astimezone(UTC) == dt.datetime(2025, 3, 1, 10, 30, tzinfo=UTC)
    assert first["obs_date"] == dt.date(2025, 3, 1)
    assert first["unique_key"] == "S1_2025-03-01T05:30:00-05:00"
    assert first["time_zone"] == "2025-03-01T05:30:00-05:00"
    assert first["station_name"] == "Name"
    assert (first["longitude"], first["latitude"]) == (-70.5, 41.25)
    assert str(first["temperature"]) == "0.0"  # rounded, and never -0.0
    assert first["wind_speed"] == 0.0 and null[0]["wind_speed"] is None
    assert first["humidity"] == 101.26
    assert zero[1]["station_name"] is None  # explicit null stays null
    assert zero[2]["station_name"] == "S1"  # absent key falls back to the id


def test_repeated_delivery_counts_once(spark):
    row = response(5, "S1", body([feature(TS, 1, 2, 3)]), NOW)
    df = responses_df(spark, [row, row])
    assert decode.flatten_responses(df).count() == 1
    outcomes = decode.response_outcomes(df).first()
    assert (outcomes["n_requests"], outcomes["n_usable"], outcomes["n_features"]) == (1, 1, 1)


def test_offset_instant_rolls_over_to_the_next_utc_date(spark):
    text = body([feature("2025-11-09T23:30:00-05:00", 1, 2, 3)])
    df = responses_df(spark, [response(1, "S1", text, dt.datetime(2025, 11, 12, tzinfo=UTC))])
    row = decode.flatten_responses(df).first()
    assert row["obs_date"] == dt.date(2025, 11, 10)
    assert row["observed_at"].astimezone(UTC) == dt.datetime(2025, 11, 10, 4, 30, tzinfo=UTC)


def test_two_spellings_of_one_instant_are_two_keys(spark):
    from mesoframe.plans import ingest

    a = body([feature("2025-03-01T10:00:00Z", 1, 2, 3)])
    b = body([feature("2025-03-01T10:00:00+00:00", 5, 2, 3)])
    df = responses_df(spark, [response(1, "S1", a, NOW), response(2, "S1", b, NOW)])
    keys = sorted(r["unique_key"] for r in ingest.first_arrivals(df).collect())
    assert keys == ["S1_2025-03-01T10:00:00+00:00", "S1_2025-03-01T10:00:00Z"]
