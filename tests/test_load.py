"""Properties of the idempotent load, the backfill and the streaming load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mesoframe import session
from mesoframe.plans import ingest
from mesoframe.schemas import OBSERVATION_COLUMNS, STATION_SCHEMA
from mesoframe.sources.tables import read_observations
from mesoframe.streaming import ingest as stream_ingest
from mesoframe.streaming import runner
from mesoframe.schemas import OBS_RESPONSE_SCHEMA
from tests.payloads import UTC, body, feature, response, responses_df

T0 = dt.datetime(2025, 5, 20, 12, 0, tzinfo=UTC)


def _ts(hours):
    return (T0 - dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def _responses(spark):
    """Made-up overlapping responses: later ones resend earlier readings,
    one with a corrected value, plus a second spelling of one instant."""
    rows = []
    seq = 0
    for run in range(4):
        fetched = T0 + dt.timedelta(hours=6 * run)
        for station in ("S1", "S2", "S3"):
            seq += 1
            feats = []
            for h in range(0, 30, 3):
                ago = h - 6 * run
                corrected = 5 if (run == 2 and ago == 3) else 0
                feats.append(feature(_ts(ago), 20 + ago + corrected, 2, 50))
            if station == "S2" and run == 2:
                feats.append(feature(_ts(9).replace("+00:00", "Z"), 1, 1, 1))
            if station == "S3" and run == 1:
                rows.append(response(seq, station, None, fetched, status=None, error="timeout"))
                continue
            rows.append(response(seq, station, body(feats), fetched))
    return responses_df(spark, rows)


def _roster(spark):
    return spark.createDataFrame(
        [("S1", "S1", None, None, None, None), ("S2", "S2", None, None, None, None)], STATION_SCHEMA
    )


def _table(spark, path):
    return sorted(tuple(r) for r in read_observations(spark, path).select(*OBSERVATION_COLUMNS).collect())


def _load(spark, responses, table):
    return ingest.load_observations(
        spark, responses, _roster(spark), table, session.fresh_path(spark, "q")
    )


def test_loading_twice_equals_loading_once(spark):
    responses = _responses(spark)
    table = session.fresh_path(spark, "t")
    first = _load(spark, responses, table)
    once = _table(spark, table)
    second = _load(spark, responses, table)
    assert _table(spark, table) == once
    assert second.counts["n_inserted"] == 0
    assert first.counts["n_inserted"] == len(once)


def test_ordered_batches_equal_one_load(spark):
    responses = _responses(spark)
    whole = session.fresh_path(spark, "t")
    _load(spark, responses, whole)
    for runs in (1, 2, 5):
        table = session.fresh_path(spark, "t")
        ingest.backfill_in_batches(
            spark, responses, _roster(spark), table, session.fresh_path(spark, "q"),
            runs, table + "-progress",
        )
        assert _table(spark, table) == _table(spark, whole)


def test_backfill_resumes_at_first_unfinished_run(spark):
    responses = _responses(spark)
    table = session.fresh_path(spark, "t")
    progress = table + "-progress"
    args = (spark, responses, _roster(spark), table, session.fresh_path(spark, "q"), 3, progress)
    done = ingest.backfill_in_batches(*args)
    assert len(done) == 3
    assert ingest.backfill_in_batches(*args) == []


def test_backfill_takes_in_responses_that_arrive_later(spark):
    responses = _responses(spark)
    whole = session.fresh_path(spark, "t")
    _load(spark, responses, whole)
    half = responses.agg(F.expr("percentile_approx(response_seq, 0.5)")).first()[0]
    table = session.fresh_path(spark, "t")
    rest = (_roster(spark), table, session.fresh_path(spark, "q"))
    ingest.backfill_in_batches(spark, responses.filter(F.col("response_seq") <= half), *rest, 3, table + "-progress")
    # Resumed with more responses and another number of runs.
    ingest.backfill_in_batches(spark, responses, *rest, 2, table + "-progress")
    assert _table(spark, table) == _table(spark, whole)


def test_a_repeated_load_adds_no_rejects(spark):
    # Made-up bodies that are cut off.
    responses = _responses(spark).withColumn("body", F.lit('{"features": ['))
    table, quarantine = session.fresh_path(spark, "t"), session.fresh_path(spark, "q")
    for _ in range(2):
        ingest.load_observations(spark, responses, _roster(spark), table, quarantine)
        rejects = spark.read.parquet(quarantine)
        assert rejects.count() == rejects.dropDuplicates(["response_seq", "feature_pos"]).count() > 0


def test_rollup_catches_up_after_a_stop(spark):
    """A load that stopped after its append leaves the rollup behind; running it
    again brings it up to date although nothing is new."""
    from mesoframe.plans import rollup

    responses, table = _responses(spark), session.fresh_path(spark, "t")
    _load(spark, responses, table)
    path = session.fresh_path(spark, "rollup")
    ingest.load_observations(
        spark, responses, _roster(spark), table, session.fresh_path(spark, "q"), rollup_path=path)
    stored = spark.read.parquet(path)
    assert rollup.total_records(stored).first()[0] == len(_table(spark, table))


def test_first_arrival_wins_and_corrections_are_ignored(spark):
    responses = _responses(spark)
    table = session.fresh_path(spark, "t")
    _load(spark, responses, table)
    obs = read_observations(spark, table)
    key = f"S1_{_ts(3)}"
    assert obs.filter(F.col("unique_key") == key).first()["temperature"] == 23.0
    corrections = ingest.ignored_corrections(responses, obs).collect()
    assert sorted(r["unique_key"] for r in corrections) == [f"S1_{_ts(3)}", f"S2_{_ts(3)}"]
    assert all((r["stored_temperature"], r["new_temperature"]) == (23.0, 28.0) for r in corrections)


def test_empty_load_creates_the_table(spark):
    table = session.fresh_path(spark, "t")
    empty = responses_df(spark, [])
    result = _load(spark, empty, table)
    assert session.path_exists(spark, table)
    assert read_observations(spark, table).count() == 0
    assert result.counts["n_inserted"] == 0


def test_streaming_with_restart_equals_batch(spark, tmp_path):
    responses = _responses(spark)
    whole = session.fresh_path(spark, "t")
    _load(spark, responses, whole)

    source = str(tmp_path / "responses")
    seqs = [r[0] for r in responses.select("response_seq").orderBy("response_seq").collect()]
    halves = [seqs[: len(seqs) // 2], seqs[len(seqs) // 2 :]]
    table = session.fresh_path(spark, "t")
    checkpoint = session.fresh_path(spark, "cp")
    quarantine = session.fresh_path(spark, "q")
    for part in halves:
        # Files arrive in response_seq order; the second half arrives after a
        # stop, and the restarted query must pick up only the new files.
        for seq in part:
            responses.filter(F.col("response_seq") == seq).coalesce(1).write.mode("append").parquet(source)
        stream = runner.file_stream(spark, source, OBS_RESPONSE_SCHEMA, max_files_per_trigger=2)
        stream_ingest.ingest_stream(stream, _roster(spark), table, quarantine, checkpoint)
    assert _table(spark, table) == _table(spark, whole)


@pytest.mark.parametrize("missing", ["zero", "null"])
def test_missing_table_reads_as_empty(spark, missing):
    path = session.fresh_path(spark, "nothing")
    assert read_observations(spark, path).count() == 0


def test_rerun_after_partial_append_converges(spark):
    responses = _responses(spark)
    clean = session.fresh_path(spark, "t")
    _load(spark, responses, clean)

    # A failed run that appended only part of its new rows before stopping.
    table = session.fresh_path(spark, "t")
    batch = ingest.first_arrivals(ingest.roster_filter(responses, _roster(spark)))
    part = batch.filter(F.col("station_id") == "S1")
    ingest.write_observations(part, table, "overwrite")
    _load(spark, responses, table)
    assert _table(spark, table) == _table(spark, clean)


def test_missing_roster_reads_as_empty_with_a_warning(spark):
    from mesoframe.sources.tables import read_roster

    with pytest.warns(UserWarning, match="roster not found"):
        roster = read_roster(spark, session.fresh_path(spark, "no-roster"))
    assert roster.count() == 0
    table = session.fresh_path(spark, "t")
    result = ingest.load_observations(
        spark, _responses(spark), roster, table, session.fresh_path(spark, "q")
    )
    assert result.counts["n_inserted"] == 0 and read_observations(spark, table).count() == 0


def test_job_appends_to_the_folders_own_table(spark, tmp_path):
    """A folder whose own observation table is the load target: the job
    appends to it, and a second run adds nothing."""
    from mesoframe import jobs

    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    _responses(spark).write.parquet(os.path.join(folder, "obs_responses.parquet"))
    _roster(spark).write.parquet(os.path.join(folder, "roster.parquet"))
    own = os.path.join(folder, "observations.parquet")
    first = jobs.ingest_observations(spark, folder, table_path=own).count()
    second = jobs.ingest_observations(spark, folder, table_path=own).count()
    assert first == second == read_observations(spark, own).count() > 0
