"""Fetch raw responses from the observation and catalog services.

Requests are a DataFrame (one URL per row) fetched on executors with
``mapInPandas``; the number of partitions bounds how many requests run at
once.  Fetching is a side effect, so a job fetches once, saves the raw
responses as a table, and decodes from that table: task retries or repeated
actions never repeat requests against already-saved results.

The transport is injectable: :class:`HttpTransport` talks to the service,
:class:`DirectoryTransport` answers from saved payload files laid out like
the service's URL paths (for replays and tests without a network).
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: About how much text is held at once before it is handed on.
PIECE_CHARACTERS = 8 << 20

Reply = tuple  # (status: int | None, error: str | None, body: str | None)

FETCH_SCHEMA = (
    "station_id string, request_url string, request_start timestamp, "
    "fetched_at timestamp, status int, error string, body string"
)


class HttpTransport:
    """GET over HTTP(S) with a User-Agent and a timeout; no retries."""

    def __init__(self, user_agent: str, timeout_seconds: float = 60.0):
        self.user_agent = user_agent
        self.timeout_seconds = timeout_seconds

    def __call__(self, url: str) -> Reply:
        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as reply:
                body = reply.read().decode("utf-8", errors="replace")
                return reply.status, None, body
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, f"{exc.code} {exc.reason} for url: {url}", body
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, f"{type(exc).__name__}: {exc}", None


class DirectoryTransport:
    """Answer a URL with the file at ``root/<url path>`` (404 when absent)."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, url: str) -> Reply:
        relative = urlsplit(url).path.lstrip("/")
        path = os.path.join(self.root, relative)
        if not os.path.isfile(path):
            return 404, f"404 Client Error: Not Found for url: {url}", None
        with open(path, encoding="utf-8") as handle:
            return 200, None, handle.read()


def _fetch_batches(transport: Callable[[str], Reply]):
    def table(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
        out["status"] = out["status"].astype("Int32")
        return out

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for station_id, url, start in zip(
                batch["station_id"], batch["request_url"], batch["start"]
            ):
                status, error, body = transport(url)
                rows.append(
                    {
                        "station_id": station_id,
                        "request_url": url,
                        "request_start": start,
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                        "status": status,
                        "error": error,
                        "body": body,
                    }
                )
                held += len(body or "")
                if held >= PIECE_CHARACTERS:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    return fetch


def fetch(
    requests: DataFrame, transport: Callable[[str], Reply], concurrency: int = 8
) -> DataFrame:
    """Fetch every request (columns station_id, start, request_url)."""
    from pyspark import cloudpickle

    # Ship this module's transports with the task, so executors need not
    # have the library installed to run the fetch stage.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spread = requests.select("station_id", "request_url", "start").repartition(
        concurrency, "station_id"
    )
    return spread.mapInPandas(_fetch_batches(transport), FETCH_SCHEMA)


def save_responses(
    spark: SparkSession, fetched: DataFrame, path: str, first_seq: int = 1
) -> DataFrame:
    """Save fetched observation responses as raw-response rows and return
    them read back.  ``response_seq`` numbers responses from ``first_seq`` in
    fetch order within each partition (unique, increasing per partition)."""
    from mesoframe.schemas import OBS_RESPONSE_COLUMNS, OBS_RESPONSE_SCHEMA

    rows = fetched.withColumn(
        "response_seq", F.monotonically_increasing_id() + F.lit(first_seq)
    )
    rows.select(*OBS_RESPONSE_COLUMNS).write.mode("append").parquet(path)
    return spark.read.schema(OBS_RESPONSE_SCHEMA).parquet(path)


def save_catalog_pages(
    spark: SparkSession, fetched: DataFrame, path: str, first_seq: int = 1
) -> DataFrame:
    """Save fetched catalog pages as raw-page rows and return them read back."""
    from mesoframe.schemas import CATALOG_PAGE_SCHEMA

    rows = fetched.withColumn(
        "response_seq", F.monotonically_increasing_id() + F.lit(first_seq)
    )
    rows.select(*CATALOG_PAGE_SCHEMA.fieldNames()).write.mode("append").parquet(path)
    return spark.read.schema(CATALOG_PAGE_SCHEMA).parquet(path)
