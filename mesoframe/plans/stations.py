"""Station catalog and roster jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.functions.text import observation_url
from mesoframe.functions.time import as_of_instant, instant_literal, utc_text
from mesoframe.operators.catalog import catalog_lines
from mesoframe.schemas import STATION_COLUMNS
from mesoframe.sources.csv import read_station_csv, write_station_csv

LOOKBACK_DAYS = 21


def build_station_catalog(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Decode catalog pages, save them as a CSV folder (overwriting) in
    response order, and return the catalog in that order."""
    # A global sort range-partitions the lines, so the part files, taken in
    # name order, list the catalog in response order.
    ordered = catalog_lines(pages).orderBy("response_seq", "feature_pos")
    write_station_csv(ordered.select(*STATION_COLUMNS), path)
    # Reading the folder back would lose the order: part files are read by size.
    return ordered.select(*STATION_COLUMNS)


def sample_rank(seed: int) -> Column:
    """Seeded rank of a station line: SHA-256 hex of ``'<seed>:<id>'``."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("station_id")), 256)


def choose_roster(stations: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` catalog lines (all if fewer).

    Lines are ranked by a seeded hash of the id, then by the other columns
    (nulls first), so the sample does not depend on row order or
    partitioning; the top ``n`` is found per partition and merged.
    """
    others = [c for c in STATION_COLUMNS if c != "station_id"]
    ordered = stations.orderBy(
        sample_rank(seed), *[F.col(c).asc_nulls_first() for c in others]
    )
    return ordered.limit(n).select(*STATION_COLUMNS)


def save_roster(spark: SparkSession, roster: DataFrame, path: str) -> DataFrame:
    """Write a roster as a CSV folder with a header and return it read back."""
    write_station_csv(roster, path)
    return read_station_csv(spark, path)


def _place(latitude: str, longitude: str) -> Column:
    """Both coordinates, or null if one is missing."""
    known = F.col(latitude).isNotNull() & F.col(longitude).isNotNull()
    return F.when(known, F.struct(F.col(latitude).alias("latitude"), F.col(longitude).alias("longitude")))


def merged_station_records(
    pages: DataFrame, stations: DataFrame, roster: DataFrame, observations: DataFrame
) -> DataFrame:
    """One complete record per station id found in any of the four inputs.

    Every column takes its value from the first source that has one: the station's last
    line in the fresh catalog pages, the smallest value in the saved catalog, the smallest
    in the roster, and for name and place the newest observation. The coordinates go
    together and come from one row; a fresh line without them gives those of its geometry.
    Text is copied as it is, and empty text is a value.

    Each source is first reduced to one row per station, so that the busiest station costs
    no more than others where the sources meet.
    """
    columns = ["station_name", "place", "time_zone", "elevation_m"]

    def last(column: str, *order: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order))).alias(column)

    place = _place("latitude", "longitude")
    fresh = catalog_lines(pages).withColumn("place", F.coalesce(place, _place("point_latitude", "point_longitude")))
    sources = [
        fresh.groupBy("station_id").agg(*(last(c, "response_seq", "feature_pos") for c in columns)),
        *(
            lines.withColumn("place", place).groupBy("station_id").agg(*(F.min(c).alias(c) for c in columns))
            for lines in (stations, roster)
        ),
        observations.withColumn("place", place).groupBy("station_id").agg(
            *(last(c, "observed_at", "unique_key") for c in columns[:2])),
    ]
    ranked = [rows.withColumn("rank", F.lit(i)) for i, rows in enumerate(sources)]
    every = ranked[0]
    for rows in ranked[1:]:
        every = every.unionByName(rows, allowMissingColumns=True)
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("rank"))).alias(c) for c in columns]
    merged = every.filter("station_id IS NOT NULL").groupBy("station_id").agg(*first)
    return merged.select("station_id", "station_name", "place.*", "time_zone", "elevation_m")


def export_catalog_csv(spark: SparkSession, stations: DataFrame, path: str) -> DataFrame:
    """Write station lines as CSV and read them back with the declared schema."""
    write_station_csv(stations, path)
    return read_station_csv(spark, path)


def request_start(as_of) -> dt.datetime:
    """Start of the observation window a run asks for, in whole seconds."""
    start = as_of_instant(as_of) - dt.timedelta(days=LOOKBACK_DAYS)
    return start.replace(microsecond=0)


def station_requests(roster: DataFrame, as_of, base_url: str) -> DataFrame:
    """One observation request per distinct roster station."""
    start = instant_literal(request_start(as_of))
    ids = roster.select("station_id").distinct()
    return ids.select(
        "station_id",
        start.alias("start"),
        observation_url(base_url, F.col("station_id"), utc_text(start)).alias(
            "request_url"
        ),
    )


def catalog_duplicates(stations: DataFrame) -> DataFrame:
    """Ids on two or more catalog lines, and whether those lines disagree."""
    line = F.struct(*STATION_COLUMNS)
    per_id = stations.groupBy("station_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(line).alias("n_distinct_lines"),
    )
    return per_id.filter(F.col("n_lines") >= 2).select(
        "station_id",
        "n_lines",
        "n_distinct_lines",
        (F.col("n_distinct_lines") > 1).alias("conflicting"),
    )


def _names(lines: DataFrame, alias: str) -> DataFrame:
    return (
        lines.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.array_sort(F.collect_set("station_name")).alias(alias))
    )


def catalog_changes(stations: DataFrame, pages: DataFrame) -> DataFrame:
    """Stations added, removed or renamed between the saved catalog and
    fresh catalog pages (names compared as sets of non-null names)."""
    old = _names(stations, "old_names")
    new = _names(catalog_lines(pages), "new_names")
    both = old.join(new, "station_id", "full_outer")
    empty = F.array().cast("array<string>")
    old_names = F.coalesce(F.col("old_names"), empty)
    new_names = F.coalesce(F.col("new_names"), empty)
    change = (
        F.when(F.col("old_names").isNull(), "added")
        .when(F.col("new_names").isNull(), "removed")
        .when(old_names != new_names, "renamed")
    )
    return both.select(
        "station_id",
        change.alias("change"),
        old_names.alias("old_names"),
        new_names.alias("new_names"),
    ).filter(F.col("change").isNotNull())


# --- equivalent SQL --------------------------------------------------------
# DuckDB formulations over views named like the tables; tests compare them.

DEFAULT_BASE_URL = "https://obs.invalid"

_CATALOG_LINES_CTE = """
pages AS (
    SELECT * FROM catalog_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.features') = 'ARRAY'
),
cf AS (
    SELECT p.response_seq, u.pos - 1 AS feature_pos, u.f
    FROM pages p, unnest(json_extract(p.body, '$.features[*]')) WITH ORDINALITY AS u(f, pos)
),
lines AS (
    SELECT response_seq, feature_pos,
        json_extract_string(f, '$.properties.stationIdentifier') AS station_id,
        json_extract_string(f, '$.properties.name') AS station_name,
        CAST(json_extract(f, '$.properties.latitude') AS DOUBLE) AS latitude,
        CAST(json_extract(f, '$.properties.longitude') AS DOUBLE) AS longitude,
        json_extract_string(f, '$.properties.timeZone') AS time_zone,
        CAST(json_extract(f, '$.properties.elevation.value') AS DOUBLE) AS elevation_m
    FROM cf
    WHERE response_seq NOT IN (
        SELECT response_seq FROM cf WHERE json_type(f, '$.properties.elevation') = 'NULL')
)"""

_STATION_SELECT = "station_id, station_name, latitude, longitude, time_zone, elevation_m"

BUILD_STATION_CATALOG_SQL = f"WITH {_CATALOG_LINES_CTE} SELECT {_STATION_SELECT} FROM lines"

CATALOG_HEAD_SQL = (
    f"WITH {_CATALOG_LINES_CTE} SELECT {_STATION_SELECT} FROM lines "
    "ORDER BY response_seq, feature_pos LIMIT 100"
)

CHOOSE_ROSTER_SQL = f"""
SELECT {_STATION_SELECT} FROM stations
ORDER BY sha256('42:' || station_id), station_name NULLS FIRST, latitude NULLS FIRST,
         longitude NULLS FIRST, time_zone NULLS FIRST, elevation_m NULLS FIRST
LIMIT 5"""

EXPORT_CATALOG_CSV_SQL = f"SELECT {_STATION_SELECT} FROM stations"

STATION_REQUESTS_SQL = f"""
WITH run AS (
    SELECT date_trunc('second', coalesce(
        (SELECT max(fetched_at) FROM obs_responses),
        (SELECT max(observed_at) FROM observations)) - INTERVAL 504 HOUR) AS start
)
SELECT station_id, start,
       '{DEFAULT_BASE_URL}/stations/' || station_id || '/observations?start='
           || strftime(timezone('UTC', start), '%Y-%m-%dT%H:%M:%SZ') AS request_url
FROM (SELECT DISTINCT station_id FROM roster), run"""

CATALOG_DUPLICATES_SQL = """
WITH d AS (SELECT station_id, count(*) AS n FROM (SELECT DISTINCT * FROM stations) GROUP BY station_id),
c AS (SELECT station_id, count(*) AS n_lines FROM stations GROUP BY station_id)
SELECT c.station_id, c.n_lines, d.n AS n_distinct_lines, d.n > 1 AS conflicting
FROM c JOIN d ON c.station_id = d.station_id
WHERE c.n_lines >= 2"""

CATALOG_CHANGES_SQL = f"""
WITH {_CATALOG_LINES_CTE},
old AS (
    SELECT station_id, list_sort(list_distinct(list(station_name) FILTER (WHERE station_name IS NOT NULL))) AS names
    FROM stations WHERE station_id IS NOT NULL GROUP BY station_id
),
new AS (
    SELECT station_id, list_sort(list_distinct(list(station_name) FILTER (WHERE station_name IS NOT NULL))) AS names
    FROM lines WHERE station_id IS NOT NULL GROUP BY station_id
),
j AS (
    SELECT coalesce(old.station_id, new.station_id) AS station_id,
           CASE WHEN old.station_id IS NULL THEN 'added'
                WHEN new.station_id IS NULL THEN 'removed'
                WHEN coalesce(old.names, []) <> coalesce(new.names, []) THEN 'renamed' END AS change,
           coalesce(old.names, CAST([] AS VARCHAR[])) AS old_names,
           coalesce(new.names, CAST([] AS VARCHAR[])) AS new_names
    FROM old FULL OUTER JOIN new ON old.station_id = new.station_id
)
SELECT * FROM j WHERE change IS NOT NULL"""
