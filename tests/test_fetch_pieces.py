"""Long answers are handed on in pieces. Stations and answers are made up for the tests."""

import datetime as dt

import pandas as pd
import pyarrow as pa

from mesoframe import session
from mesoframe.sources import http, service


def test_fetched_answers_are_handed_on_in_pieces(monkeypatch):
    monkeypatch.setattr(http, "PIECE_CHARACTERS", 100)
    urls = [f"https://svc.example/{i}" for i in range(7)]
    requests = pd.DataFrame({"station_id": list("abcdefg"), "request_url": urls, "start": pd.Timestamp("2025-05-01", tz="UTC")})
    found = list(http._fetch_batches(lambda url: (200, None, url[-1] * 50))(iter([requests])))
    assert max(map(len, found)) == 2
    assert list(pd.concat(found)["body"]) == [str(i) * 50 for i in range(7)]


def test_the_service_is_read_in_pieces(monkeypatch):
    monkeypatch.setattr(service, "PIECE_CHARACTERS", 100)
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    answers = [(i, "a", at, at, 200, None, str(i) * 50) for i in range(7)]
    found = list(service._in_pieces(iter(answers)))
    assert [len(batch) for batch in found] == [2, 2, 2, 1]
    assert [r["body"] for r in pa.Table.from_batches(found).to_pylist()] == [a[-1] for a in answers]


def test_a_scan_holds_few_answers_at_once(spark):
    session.configure(spark)
    # Answers of 100,000 characters: about 25 MB a task.
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) * 100_000 <= 32 << 20
