"""Follow wind changes on a stream, and put earlier ones right when late readings come.

A reading's change needs the one before it, which may arrive days later. The stream
therefore keeps all readings in state, one entry for each station and four weeks, so a busy
station is spread over many tasks. Each result carries a revision that grows with every
update of its entry; the newest one counts. The first reading of an entry gets its change
when the result is read, from the last one of the entry before. It does not matter how the
stream is cut into batches, nor whether it stops and starts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from mesoframe.functions.numeric import cents
from mesoframe.streaming.runner import run_available, update_log_writer

PERIOD_MICROS = 28 * 86_400_000_000
_OUTPUT = "unique_key string, station_id string, at long, wind long, change double, revision long"


def _period() -> Column:
    return F.floor(F.col("at") / F.lit(PERIOD_MICROS))


class WindChanges(StatefulProcessor):
    """State of one station and period: its readings (at, unique_key, wind) in order."""

    def init(self, handle) -> None:
        self.readings = handle.getValueState(
            "readings", "at array<bigint>, unique_key array<string>, wind array<bigint>, revision bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        """Take in some readings; returns all changes that differ from now on."""
        *known, revision = self.readings.get() if self.readings.exists() else ([], [], [], 0)
        merged = {(at, name): wind for at, name, wind in zip(*known)}
        fresh = {}
        # All chunks first: the state is read and written once, however many there are.
        for chunk in rows:
            fresh.update(zip(zip(chunk["at"].tolist(), chunk["unique_key"]), chunk["wind"].tolist()))
        merged.update(fresh)
        order = sorted(merged)
        self.readings.update((
            [at for at, _ in order], [name for _, name in order], [merged[r] for r in order], revision + 1))
        out, before = [], None
        for reading in order:
            if reading in fresh or before in fresh:
                change = abs(merged[reading] - merged[before]) if before else None
                out.append((reading[1], key[0], reading[0], merged[reading], change, revision + 1))
            before = reading
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _OUTPUT.split(", ")]).astype({"change": "float64"})


def wind_changes_stream(stream: DataFrame, checkpoint: str, log_path: str) -> DataFrame:
    """Process the observations available in ``stream``, then return the change of every
    reading so far: the absolute difference to the station's previous reading with a wind
    speed, by time and key, and null for its first.

    Called again with the same folders, it goes on where it stopped.
    """
    kept = stream.filter("wind_speed IS NOT NULL").select(
        "station_id", "unique_key", F.unix_micros("observed_at").alias("at"), cents(F.col("wind_speed")).alias("wind"))
    changes = kept.withColumn("period", _period()).groupBy("station_id", "period").transformWithStateInPandas(WindChanges(), _OUTPUT, "Update", "None")
    run_available(changes, checkpoint, update_log_writer(log_path))
    log = stream.sparkSession.read.schema(_OUTPUT).parquet(log_path)
    newest = log.groupBy("unique_key").agg(
        F.max_by(F.struct("station_id", "at", "wind", "change"), "revision").alias("last"))
    # One row a period and station: the wind that its first reading follows.
    periods = log.groupBy("station_id", _period().alias("period")).agg(
        F.max_by("wind", F.struct("at", "unique_key", "revision")).alias("wind"))
    before = periods.select("station_id", "period", F.lag("wind").over(
        Window.partitionBy("station_id").orderBy("period")).alias("before")).filter("before IS NOT NULL")
    found = newest.select("unique_key", "last.*").withColumn("period", _period()).join(before, ["station_id", "period"], "left")
    change = F.coalesce("change", F.abs(F.col("wind") - F.col("before")))
    return found.select(
        "unique_key", "station_id", F.timestamp_micros("at").alias("observed_at"),
        (F.col("wind") / 100.0).alias("wind_speed"), (change / 100.0).alias("wind_change"))
