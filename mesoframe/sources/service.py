"""The observation service as a Spark data source, read in batch or as a stream.

A read asks the service once for every station and yields its raw answers in the layout
of saved responses, so they are decoded like these. Spark plans the requests, runs them on
the executors, and keeps the position of a stream in its checkpoint.

A service is any object with two methods, so saved answers can take the place of the
network:

* ``latest()``: the current position, a whole number that grows as answers appear;
* ``answers(stations, start, end)``: the raw answers after position ``start`` up to
  ``end`` for a list of (number, station id).
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from mesoframe.operators.decode import decode_responses, feature_rows
from mesoframe.schemas import FEATURE_COLUMNS, OBS_RESPONSE_COLUMNS, OBS_RESPONSE_SCHEMA
from mesoframe.sources.http import PIECE_CHARACTERS, Reply
from mesoframe.streaming.runner import run_to_table

UTC = dt.timezone.utc


class LiveService:
    """The service over a transport such as :class:`mesoframe.sources.http.HttpTransport`.

    Positions are seconds since 1970. A first read covers the ``lookback`` before now, a
    later one what was observed since the last. An answer's number is made of the position
    and the station's number, so it never repeats.
    """

    def __init__(self, base_url: str, transport: Callable[[str], Reply], lookback=dt.timedelta(days=21)):
        self.base_url, self.transport, self.lookback = base_url, transport, lookback

    def latest(self) -> int:
        return int(time.time())

    def answers(self, stations: list[tuple[int, str]], start: int, end: int) -> Iterator[tuple]:
        since = dt.datetime.fromtimestamp(start, UTC) if start else dt.datetime.fromtimestamp(end, UTC) - self.lookback
        for number, station_id in stations:
            url = f"{self.base_url}/stations/{quote(station_id)}/observations?start={since:%Y-%m-%dT%H:%M:%SZ}"
            status, error, body = self.transport(url)
            yield end * 10_000_000 + number, station_id, dt.datetime.now(UTC), since, status, error, body


class SavedService:
    """Answers from a Parquet table of saved responses; positions are their numbers.

    ``latest`` is the largest number to be answered. Copies of a response are one answer.
    """

    def __init__(self, path: str, latest: int):
        self.path, self._latest = path, latest

    def latest(self) -> int:
        return self._latest

    def answers(self, stations: list[tuple[int, str]], start: int, end: int) -> Iterator[tuple]:
        import pyarrow as pa
        import pyarrow.dataset as ds
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(OBS_RESPONSE_SCHEMA)
        number = ds.field("response_seq")
        wanted = ds.field("station_id").isin([s for _, s in stations]) & (number > start) & (number <= end)
        seen = set()
        for part in ds.dataset(self.path).get_fragments():
            groups = [group.id for group in part.subset(filter=wanted).row_groups]
            # A scan of the dataset would hold whole row groups, which are large.
            with part.open() as file:
                batches = pq.ParquetFile(file, buffer_size=1 << 20, pre_buffer=False).iter_batches(
                    20, row_groups=groups, columns=OBS_RESPONSE_COLUMNS, use_threads=False)
                for batch in batches:
                    answers = pa.Table.from_batches([batch]).filter(wanted).select(OBS_RESPONSE_COLUMNS)
                    for row in answers.cast(schema).to_pylist():
                        if row["response_seq"] not in seen:
                            seen.add(row["response_seq"])
                            yield tuple(row[c] for c in OBS_RESPONSE_COLUMNS)


def _in_pieces(answers: Iterator[tuple]) -> Iterator:
    """The answers as Arrow batches of about PIECE_CHARACTERS, however long each one is."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(OBS_RESPONSE_SCHEMA)

    def piece(rows: list[tuple]):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    body = OBS_RESPONSE_COLUMNS.index("body")
    rows, held = [], 0
    for answer in answers:
        rows.append(answer)
        held += len(answer[body] or "")
        if held >= PIECE_CHARACTERS or len(rows) == 10_000:
            yield piece(rows)
            rows, held = [], 0
    if rows:
        yield piece(rows)


class _Requests:
    """The requests of a read, dealt out to the partitions."""

    def __init__(self, service, options: dict):
        self.service = service
        self.stations = list(enumerate(json.loads(options["stations"])))
        self.concurrency = int(options["concurrency"])

    def between(self, start: int, end: int) -> list[InputPartition]:
        shares = [self.stations[i :: self.concurrency] for i in range(self.concurrency)]
        return [InputPartition((share, start, end)) for share in shares if share or share is shares[0]]

    def read(self, partition: InputPartition) -> Iterator:
        stations, start, end = partition.value
        return _in_pieces(self.service.answers(stations, start, end) if stations else ())


# Spark tells the two kinds of reader apart by their class.


class _BatchReader(_Requests, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.between(0, self.service.latest())


class _StreamReader(_Requests, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        return {"position": self.service.latest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.between(start["position"], end["position"])


def service_responses(
    spark: SparkSession, service, station_ids: list[str], stream: bool = False, concurrency: int = 8
) -> DataFrame:
    """Raw answers of ``service`` for the given stations, as a table or a stream.

    ``concurrency`` bounds how many requests run at once.
    """

    class ObservationService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "observation_service"

        def schema(self) -> StructType:
            return OBS_RESPONSE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchReader(service, self.options)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(service, self.options)

    spark.dataSource.register(ObservationService)
    source = (spark.readStream if stream else spark.read).format("observation_service")
    return source.options(stations=json.dumps(station_ids), concurrency=concurrency).load()


def roster_ids(roster: DataFrame) -> list[str]:
    """Distinct station ids of a roster: one request each, so the list is short."""
    return sorted(r["station_id"] for r in roster.select("station_id").distinct().collect())


def read_service(spark: SparkSession, service, roster: DataFrame, missing: str = "zero") -> DataFrame:
    """Typed readings of all roster stations, asked of the service in one batch.

    One row per answer and feature. Failed and malformed answers give no rows.
    """
    responses = service_responses(spark, service, roster_ids(roster))
    return feature_rows(decode_responses(responses, missing)).select(*FEATURE_COLUMNS)


def follow_service(
    spark: SparkSession, service, roster: DataFrame, table_path: str, checkpoint: str, missing: str = "zero"
) -> DataFrame:
    """The same readings taken as a stream: adds what the service has new to the table at
    ``table_path``, and returns the table. Called again, it goes on where it stopped and
    neither repeats nor loses rows."""
    responses = service_responses(spark, service, roster_ids(roster), stream=True)
    rows = feature_rows(decode_responses(responses, missing)).select(*FEATURE_COLUMNS)
    return run_to_table(rows, table_path, checkpoint)
