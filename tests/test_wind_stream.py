"""Wind changes on a stream equal those of the whole table, however late readings come."""

import datetime as dt
import random

import pandas as pd

from mesoframe import jobs
from mesoframe.plans import analytics
from mesoframe.schemas import OBSERVATION_SCHEMA
from mesoframe.session import fresh_path
from mesoframe.streaming import runner, wind

UTC = dt.timezone.utc


def _expected(obs):
    rows = analytics.wind_changes(obs, "2100-01-01T00:00:00Z", days=40_000).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: r[0])


def test_late_readings_correct_earlier_changes(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):  # made-up readings of two stations over twelve days, some at one instant
        station, at = rng.choice("aab"), dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(hours=rng.randint(0, 280))
        speed = rng.choice([None, 0.0, round(rng.uniform(0, 90), 2)])
        rows.append((f"{station}_{i}", station, None, None, None, None, at, None, speed, None, at.date()))
    folder, state = fresh_path(spark, "wind"), fresh_path(spark, "wind-state")
    runner.prepare(spark)

    def run(part):
        spark.createDataFrame(part, OBSERVATION_SCHEMA).repartition(2).write.mode("append").parquet(folder)
        stream = runner.file_stream(spark, folder, OBSERVATION_SCHEMA, max_files_per_trigger=1)
        found = wind.wind_changes_stream(stream, state + "/checkpoint", state + "/log")
        return sorted((tuple(r) for r in found.collect()), key=lambda r: r[0])

    for part in (rows[:120], rows[120:130], rows[130:]):  # each call goes on where the last one stopped
        found = run(part)
        assert found == _expected(spark.read.parquet(folder))


def test_stored_table_as_a_stream(spark, sf0001):
    found = sorted((tuple(r) for r in jobs.streaming_wind_changes(spark, sf0001).collect()), key=lambda r: r[0])
    assert found == _expected(jobs._tables(spark, sf0001).observations(spark))


def test_state_is_written_once_for_many_chunks(spark):
    """The state of a station and period is written once, however many chunks its readings come in."""

    class Value:
        def __init__(self):
            self.kept, self.writes = None, 0

        def exists(self):
            return self.kept is not None

        def get(self):
            return self.kept

        def update(self, value):
            self.kept, self.writes = value, self.writes + 1

    processor = wind.WindChanges()
    processor.readings = Value()
    chunks = [pd.DataFrame({"at": [at], "unique_key": [f"k{at}"], "wind": [at * at]}) for at in (3, 1, 2)]
    out = pd.concat(processor.handleInputRows(("a", 0), iter(chunks), None))
    assert list(out["at"]) == [1, 2, 3] and list(out["change"][1:]) == [3, 5]
    assert processor.readings.writes == 1
