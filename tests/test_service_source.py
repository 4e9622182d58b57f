"""The service as a data source: batch and stream give the same rows.

All stations, answers and readings are made up for the tests.
"""

import datetime as dt
import io
import urllib.error

import pytest

from mesoframe.schemas import OBS_RESPONSE_COLUMNS, STATION_SCHEMA
from mesoframe.session import fresh_path
from mesoframe.sources import http, service
from tests.payloads import UTC, body, feature, response, responses_df

AT = dt.datetime(2025, 5, 20, tzinfo=UTC)


@pytest.fixture(scope="module")
def saved(spark):
    path = fresh_path(spark, "saved")
    hour = [f"2025-05-0{i}T00:00:00Z" for i in range(1, 6)]
    rows = [
        response(1, "a", body([feature(hour[0], t=1), feature(hour[1])]), AT),
        response(2, "a", body([feature(hour[1], t=2)]), AT), response(2, "a", body([feature(hour[1], t=2)]), AT),
        response(3, "b", "{not json", AT), response(4, "b", None, AT, status=None, error="timeout"),
        response(5, "b", body([feature(hour[3], w=4), feature("junk")]), AT),
        response(6, "z", body([feature(hour[4])]), AT),  # not on the roster
    ]
    responses_df(spark, rows).repartition(3).write.parquet(path)
    return path


def _roster(spark, ids):
    return spark.createDataFrame([(i, None, None, None, None, None) for i in ids], STATION_SCHEMA)


def _keys(table):
    return sorted((r["response_seq"], r["feature_pos"], r["temperature"]) for r in table.collect())


def test_batch_and_resumed_stream_agree(spark, saved):
    roster, folder = _roster(spark, "aabc"), fresh_path(spark, "stream")
    batch = service.read_service(spark, service.SavedService(saved, 6), roster)
    assert _keys(batch) == [(1, 0, 1.0), (1, 1, 0.0), (2, 0, 2.0), (5, 0, 0.0)]
    for latest, n_rows in ((1, 2), (1, 2), (4, 3), (6, 4)):
        source = service.SavedService(saved, latest)
        table = service.follow_service(spark, source, roster, folder + "/table", folder + "/checkpoint")
        assert _keys(table) == _keys(batch)[:n_rows]


def test_an_empty_roster_asks_nothing(spark, saved):
    assert service.read_service(spark, service.SavedService(saved, 6), _roster(spark, "")).count() == 0


def test_live_service_asks_once_for_each_station():
    asked = []

    def transport(url):
        asked.append(url)
        return (404, "not found", None) if "b%20" in url else (200, None, "{}")

    live = service.LiveService("https://svc.example", transport)
    end = int(AT.timestamp())
    first = [dict(zip(OBS_RESPONSE_COLUMNS, a)) for a in live.answers([(0, "a"), (1, "b ")], 0, end)]
    later = list(live.answers([(0, "a")], end, end + 60))
    assert asked == [
        "https://svc.example/stations/a/observations?start=2025-04-29T00:00:00Z",
        "https://svc.example/stations/b%20/observations?start=2025-04-29T00:00:00Z",
        "https://svc.example/stations/a/observations?start=2025-05-20T00:00:00Z",
    ]
    assert [(a["station_id"], a["status"], a["body"]) for a in first] == [("a", 200, "{}"), ("b ", 404, None)]
    assert len({*(a["response_seq"] for a in first), later[0][0]}) == 3


def test_http_transport_reports_status_errors_and_timeouts(monkeypatch):
    url, seen = "https://svc.example/stations/a", []

    class Page(io.BytesIO):
        status = 200

    outcomes = {
        "page": Page("{\"é\": 1}".encode()),
        "gone": urllib.error.HTTPError(url, 404, "Not Found", None, io.BytesIO(b"no such station")),
        "bare": urllib.error.HTTPError(url, 503, "Busy", None, None),
        "slow": TimeoutError("timed out"),
        "lost": urllib.error.URLError("no route"),
    }

    def urlopen(request, timeout):
        seen.append((request.full_url, request.get_header("User-agent"), timeout))
        outcome = outcomes[kind]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(http.urllib.request, "urlopen", urlopen)
    found = {}
    for kind in outcomes:
        found[kind] = http.HttpTransport("tester", 5.0)(url)
    assert set(seen) == {(url, "tester", 5.0)}
    assert found["page"] == (200, None, '{"é": 1}')
    assert found["gone"] == (404, f"404 Not Found for url: {url}", "no such station")
    assert found["bare"][0] == 503
    assert found["slow"] == (None, "TimeoutError: timed out", None) and found["lost"][0] is None
