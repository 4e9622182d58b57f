"""The roster reader against a brute-force check of its rule."""

from __future__ import annotations

import os

from mesoframe.plans import ingest
from mesoframe.schemas import STATION_SCHEMA
from mesoframe.sources.tables import read_roster
from tests.conftest import data_root


def test_load_roster_keeps_one_real_line_per_id(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder, "roster.parquet")
        if not os.path.exists(path):
            continue
        roster = read_roster(spark, path)
        lines = [tuple(r) for r in roster.collect()]
        got = [tuple(r) for r in ingest.load_roster(roster).collect()]
        assert sorted(r[0] for r in got) == sorted({r[0] for r in lines})
        for row in got:
            assert row in lines


def test_load_roster_keeps_id_text(spark):
    # Made-up roster lines: ids with leading zeros, digits only, a blank.
    lines = [
        ("00123", "A", None, None, "America/Chicago", 1.0),
        ("00123", "A", None, None, "America/Denver", 1.0),
        ("123", "B", None, None, None, None),
        ("12 3", None, None, None, None, None),
    ]
    got = ingest.load_roster(spark.createDataFrame(lines, STATION_SCHEMA)).collect()
    assert sorted(r["station_id"] for r in got) == ["00123", "12 3", "123"]
