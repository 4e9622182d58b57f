"""Loads with an index of stored keys, on made-up responses."""

import datetime as dt

from mesoframe.operators.bucketed import drop_entry
from mesoframe.operators.key_index import KeyIndex
from mesoframe.plans import ingest
from mesoframe.session import fresh_path
from mesoframe.sources.tables import read_observations
from tests.payloads import UTC, body, feature, response, responses_df


def _responses(spark, first, last):
    hours = [f"2025-05-{1 + i // 24:02}T{i % 24:02}:00:00Z" for i in range(first, last)]
    at = dt.datetime(2025, 5, 10, tzinfo=UTC)
    return responses_df(spark, [response(last, s, body([feature(h, t=1) for h in hours]), at) for s in "ab"])


def test_loads_with_an_index_insert_only_new_keys(spark):
    table, quarantine = fresh_path(spark, "observations"), fresh_path(spark, "quarantine")
    index = KeyIndex("observation_keys_test", fresh_path(spark, "keys"), 4)

    def load(first, last):
        responses = _responses(spark, first, last).withColumn("response_seq", _number())
        return ingest.load_observations(spark, responses, None, table, quarantine, key_index=index).counts["n_inserted"]

    assert [load(0, 40), load(0, 40), load(30, 60)] == [80, 0, 40]
    drop_entry(spark, index.name)  # as a new session finds it
    assert load(50, 70) == 20
    # A load that stops between its append and the index: the next one notices.
    rows = read_observations(spark, table).limit(1).collect()
    extra = spark.createDataFrame([(rows[0][0] + "x", *rows[0][1:])], read_observations(spark, table).schema)
    ingest.write_observations(extra, table)
    assert load(0, 70) == 0
    stored = read_observations(spark, table)
    assert index.keys(stored).count() == stored.count() == stored.select("unique_key").distinct().count() == 141

    batch = spark.createDataFrame([("k",)], "unique_key string")
    plan = batch.join(index.keys(stored).hint("merge"), "unique_key", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def _number():
    from pyspark.sql import functions as F

    return F.xxhash64("station_id", "body")
