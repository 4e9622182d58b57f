"""Observation loading: from raw responses to the stored table.

The load is insert-if-absent on the natural key ``unique_key``:

1. keep responses of roster stations (semi-join);
2. decode bodies (:mod:`mesoframe.operators.decode`) and quarantine rejects;
3. keep features observed inside the window their request asked for;
4. keep the first arrival of every key by (response_seq, feature_pos);
5. mark the keys stored already, among those of the batch's dates and stations,
   and append the rest, partitioned by obs_date.

Plain Parquet has no primary key or MERGE, so idempotence comes from this
comparison: loading the same responses again finds every key stored and
appends nothing, and a rerun after a failed append converges because a failed
Spark write commits no files.  New rows are materialised before the append so
that the comparison never sees its own output.  A single writer per table is
assumed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.operators.decode import (
    decode_responses,
    feature_rows,
    flatten_responses,
    reject_rows,
)
from mesoframe.operators.dedupe import (
    dedupe_first_wins,
    mark_stored,
    new_observations,
    stored_in_dates,
    stored_of_stations,
)
from mesoframe.operators.key_index import KeyIndex
from mesoframe.operators.replace import finish_replacements
from mesoframe.operators.stage import StagingArea, stage
from mesoframe.schemas import (
    FEATURE_COLUMNS,
    LOAD_COUNT_SCHEMA,
    OBSERVATION_COLUMNS,
    REJECT_SCHEMA,
    STATION_COLUMNS,
)
from mesoframe.sources.tables import read_observations
from mesoframe.session import list_names, path_exists, write_marker

log = logging.getLogger(__name__)


def roster_filter(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Responses of stations on the roster (exact id text); repeated roster
    ids do not repeat responses."""
    return responses.join(roster.select("station_id"), "station_id", "left_semi").select(
        *responses.columns
    )


def load_roster(roster: DataFrame) -> DataFrame:
    """One roster line per distinct station id (the smallest of its lines)."""
    others = [c for c in STATION_COLUMNS if c != "station_id"]
    one = roster.groupBy("station_id").agg(F.min(F.struct(*others)).alias("_line"))
    return one.select("station_id", "_line.*").select(*STATION_COLUMNS)


def lookback_rows(features: DataFrame) -> DataFrame:
    """Feature rows observed at or after their request's start instant."""
    return features.filter(F.col("observed_at") >= F.col("request_start"))


def lookback_filter(responses: DataFrame, missing: str = "zero") -> DataFrame:
    """Decoded feature rows inside the window each request asked for."""
    return lookback_rows(flatten_responses(responses, missing)).select(*FEATURE_COLUMNS)


def first_arrivals(responses: DataFrame, missing: str = "zero") -> DataFrame:
    """One row per natural key over decoded, in-window features.

    Repeated deliveries of a response need no separate pass: their rows are
    identical, so the per-key minimum collapses them too.
    """
    rows = lookback_rows(feature_rows(decode_responses(responses, missing)))
    return dedupe_first_wins(rows.select(*FEATURE_COLUMNS))


def late_features(responses: DataFrame) -> DataFrame:
    """Features observed before the start of the window their request asked
    for, with how late they are in whole seconds."""
    rows = flatten_responses(responses).filter(
        F.col("observed_at") < F.col("request_start")
    )
    lateness = F.floor(
        (F.unix_micros("request_start") - F.unix_micros("observed_at")) / F.lit(1_000_000)
    )
    return rows.select(
        "response_seq",
        "feature_pos",
        "station_id",
        "observed_at",
        "request_start",
        lateness.cast("bigint").alias("lateness_seconds"),
    )


def stored_for_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored rows that can share a key with ``batch``: those of the
    dates and stations the batch covers (one small aggregate and one
    broadcast semi-join).  Pass a staged batch, so it is not recomputed."""
    first, last = batch.agg(F.min("obs_date"), F.max("obs_date")).first()
    return stored_of_stations(stored_in_dates(stored, first, last), batch)


def ignored_corrections(
    responses: DataFrame, stored: DataFrame, prune: bool = False
) -> DataFrame:
    """Resent readings whose measures differ from the stored row of the same
    key (null-safe), which insert-if-absent therefore ignores.

    With ``prune`` the decoded rows are staged and only stored dates they
    cover are read, which lets a table partitioned by obs_date skip the rest.
    """
    rows = flatten_responses(responses, missing="null")
    if prune:
        rows = stage(rows, "resent")
        stored = stored_for_batch(rows, stored)
    old = stored.select(
        "unique_key",
        F.col("temperature").alias("stored_temperature"),
        F.col("wind_speed").alias("stored_wind_speed"),
        F.col("humidity").alias("stored_humidity"),
    )
    both = rows.join(old, "unique_key")
    differs = (
        ~F.col("temperature").eqNullSafe(F.col("stored_temperature"))
        | ~F.col("wind_speed").eqNullSafe(F.col("stored_wind_speed"))
        | ~F.col("humidity").eqNullSafe(F.col("stored_humidity"))
    )
    return both.filter(differs).select(
        "response_seq",
        "feature_pos",
        "unique_key",
        "stored_temperature",
        F.col("temperature").alias("new_temperature"),
        "stored_wind_speed",
        F.col("wind_speed").alias("new_wind_speed"),
        "stored_humidity",
        F.col("humidity").alias("new_humidity"),
    )


def load_counts(
    responses: DataFrame, roster: DataFrame, stored: DataFrame, prune: bool = False
) -> DataFrame:
    """Counts of one load of ``responses`` into ``stored`` (one row).

    With ``prune`` the load's steps run as in :func:`load_observations`
    (staged, reading only the stored dates the batch covers) without the
    final append, and the counts come from the staged steps.
    """
    ours = roster_filter(responses, roster)
    if not prune:
        return _counts(decode_responses(ours), stored)
    spark = responses.sparkSession
    with StagingArea(spark, "counts") as area:
        decoded = area.stage(decode_responses(ours), "decoded")
        in_window = lookback_rows(feature_rows(decoded)).select(*FEATURE_COLUMNS)
        candidates = stored_for_batch(in_window, stored)
        keys = area.stage(mark_stored(dedupe_first_wins(in_window), candidates).select("is_stored"), "keys")
        counts = _staged_counts(decoded, keys)
    return spark.createDataFrame([counts], LOAD_COUNT_SCHEMA)


def new_rows_for(responses: DataFrame, stored: DataFrame, prune: bool = False) -> DataFrame:
    """First arrivals of ``responses`` whose key is not stored yet.

    With ``prune`` the first arrivals are staged and only the stored dates
    they cover are read.
    """
    batch = first_arrivals(responses)
    if prune:
        batch = stage(batch, "batch")
        stored = stored_for_batch(batch, stored)
    return new_observations(batch, stored)


def _counts(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Load counts from a decoded batch, as one global aggregate over a tagged
    union of per-response and per-key rows."""
    per_response = decoded.select("response_seq", "reason").dropDuplicates(
        ["response_seq"]
    )
    rows = lookback_rows(feature_rows(decoded)).dropDuplicates(
        ["response_seq", "feature_pos"]
    )
    keys = rows.groupBy("unique_key").agg(F.count("*").alias("n"))
    flagged = keys.join(
        stored.select("unique_key").withColumn("_stored", F.lit(True)),
        "unique_key",
        "left",
    )
    tagged = per_response.select(
        F.lit("response").alias("kind"),
        F.col("reason").isNotNull().alias("flag"),
        F.lit(0).cast("bigint").alias("n"),
    ).unionByName(
        flagged.select(
            F.lit("key").alias("kind"),
            F.col("_stored").isNotNull().alias("flag"),
            F.col("n"),
        )
    )
    is_response = F.col("kind") == "response"
    is_key = F.col("kind") == "key"
    totals = tagged.agg(
        F.count_if(is_response).alias("n_responses"),
        F.count_if(is_response & F.col("flag")).alias("n_rejected_responses"),
        F.coalesce(F.sum(F.when(is_key, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(is_key).alias("n_keys"),
        F.count_if(is_key & F.col("flag")).alias("n_already_stored"),
    )
    return totals.select(
        "n_responses",
        "n_rejected_responses",
        "n_rows",
        (F.col("n_rows") - F.col("n_keys")).alias("n_batch_duplicates"),
        "n_already_stored",
        (F.col("n_keys") - F.col("n_already_stored")).alias("n_inserted"),
    )


def delivery_delay(responses: DataFrame) -> DataFrame:
    """How long readings take to arrive, per station.

    For every natural key its first delivery (by response_seq, feature_pos)
    is found among decoded in-window features; the delay is the whole seconds
    from the observation instant to the fetch of that response.  Per station:
    readings, shortest and longest delay.
    """
    decoded = decode_responses(responses)
    rows = lookback_rows(feature_rows(decoded))
    first = rows.groupBy("unique_key").agg(
        F.min_by(
            F.struct("station_id", "observed_at", "fetched_at"),
            F.struct("response_seq", "feature_pos"),
        ).alias("_first")
    )
    delay = F.floor(
        (F.unix_micros("_first.fetched_at") - F.unix_micros("_first.observed_at"))
        / F.lit(1_000_000)
    ).cast("bigint")
    per_key = first.select(F.col("_first.station_id").alias("station_id"), delay.alias("delay"))
    return per_key.groupBy("station_id").agg(
        F.count("*").alias("n_readings"),
        F.min("delay").alias("min_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one load: where rows and rejects went, and the counts."""

    table_path: str
    quarantine_path: str
    counts: dict


def _stored(spark: SparkSession, table_path: str, history: DataFrame | None) -> DataFrame:
    table = read_observations(spark, table_path).select(*OBSERVATION_COLUMNS)
    if history is None:
        return table
    return table.unionByName(history.select(*OBSERVATION_COLUMNS))


# Target rows per written file when the size of a write is known.
ROWS_PER_FILE = 1_000_000


def write_observations(
    rows: DataFrame, table_path: str, mode: str = "append", n_rows: int | None = None
) -> None:
    """Write observation rows partitioned by obs_date.

    Rows are range-partitioned by (obs_date, station_id): each task writes a
    contiguous slice, so it touches one or two date folders (few, large
    files), while a busy date is still split over several tasks.  When the
    number of rows is known, the number of slices is fixed from it (at least
    the cluster's parallelism, one per ``ROWS_PER_FILE`` rows), so adaptive
    execution does not merge a small write into one task that then writes
    every date folder alone.  Sorting by station and time inside each file
    keeps Parquet min/max statistics tight for station and time predicates.
    """
    out = rows.select(*OBSERVATION_COLUMNS)
    if n_rows is not None:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        slices = max(cores, -(-n_rows // ROWS_PER_FILE))
        out = out.repartitionByRange(slices, "obs_date", "station_id")
    else:
        out = out.repartitionByRange("obs_date", "station_id")
    (
        out.sortWithinPartitions("obs_date", "station_id", "observed_at")
        .write.mode(mode)
        .partitionBy("obs_date")
        .parquet(table_path)
    )


def _ensure_table(spark: SparkSession, table_path: str) -> None:
    if not path_exists(spark, table_path):
        from mesoframe.sources.tables import empty
        from mesoframe.schemas import OBSERVATION_SCHEMA

        write_observations(empty(spark, OBSERVATION_SCHEMA), table_path, "overwrite")


REJECT_KEY = ["response_seq", "feature_pos"]


def add_rejects(rejects: DataFrame, path: str) -> None:
    """Append the rejects that ``path`` does not hold yet."""
    spark = rejects.sparkSession
    rejects = rejects.dropDuplicates(REJECT_KEY)
    if path_exists(spark, path):
        stored = spark.read.schema(REJECT_SCHEMA).parquet(path).select(
            *[F.col(c).alias(f"_{c}") for c in REJECT_KEY]
        )
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REJECT_KEY]
        rejects = rejects.join(stored, same, "left_anti")
    rejects.write.mode("append").parquet(path)


def load_observations(
    spark: SparkSession,
    responses: DataFrame,
    roster: DataFrame | None,
    table_path: str,
    quarantine_path: str,
    missing: str = "zero",
    history: DataFrame | None = None,
    replace_rejects: bool = False,
    rollup_path: str | None = None,
    key_index: KeyIndex | None = None,
) -> LoadResult:
    """Load raw responses into the observation table at ``table_path``.

    ``roster=None`` loads every requested station.  ``history`` holds rows
    stored outside ``table_path`` that count as already stored (for example a
    read-only archive the table extends).  Rejects not stored yet are added to
    ``quarantine_path``, or replace its content when ``replace_rejects`` is
    set (a per-batch quarantine folder written again on a replay).  With
    ``rollup_path`` the daily rollup of the table is refreshed for the dates
    of the batch.  With ``key_index`` the stored keys come from that index, which a load
    of many dates and stations joins without shuffling them.  A load that stopped at any point converges when it is run
    again.  Returns the load counts.
    """
    finish_replacements(spark, table_path)
    ours = responses if roster is None else roster_filter(responses, roster)
    with StagingArea(spark, "load") as area:
        decoded = area.stage(decode_responses(ours, missing), "decoded")

        if replace_rejects:
            rejects = reject_rows(decoded).dropDuplicates(REJECT_KEY)
            rejects.write.mode("overwrite").parquet(quarantine_path)
        else:
            add_rejects(reject_rows(decoded), quarantine_path)

        in_window = lookback_rows(feature_rows(decoded)).select(*FEATURE_COLUMNS)
        first, last = in_window.agg(F.min("obs_date"), F.max("obs_date")).first()
        stored = _stored(spark, table_path, history)
        if key_index is not None:
            candidates = key_index.keys(stored)
        else:
            candidates = stored_of_stations(stored_in_dates(stored, first, last), in_window)
        keys = area.stage(mark_stored(dedupe_first_wins(in_window), candidates), "keys")
        counts = _staged_counts(decoded, keys)
        new_rows = keys.filter(~F.col("is_stored"))
        if counts["n_inserted"] > 0:
            write_observations(new_rows, table_path, "append", counts["n_inserted"])
            if key_index is not None:
                key_index.add(new_rows)
        else:
            _ensure_table(spark, table_path)
        if rollup_path and first is not None:
            from mesoframe.plans.rollup import refresh_rollup

            # Also when nothing is new: an earlier run may have stopped between
            # its append and this refresh.
            refresh_rollup(_stored(spark, table_path, history), rollup_path, first, last)
    log.info("loaded %s into %s", counts, table_path)
    return LoadResult(table_path, quarantine_path, counts)


def _staged_counts(decoded: DataFrame, keys: DataFrame) -> dict:
    """Load counts from the staged steps of a load, without another join.

    Features are counted per response, where all rows of a response already lie together,
    so hardly anything is shuffled. A response delivered several times repeats all of its
    rows, among them one that is its first or only one.
    """
    loadable = (
        F.col("feature_pos").isNotNull()
        & F.col("has_timestamp")
        & F.col("observed_at").isNotNull()
        & (F.col("observed_at") >= F.col("request_start"))
    )
    per_response = decoded.groupBy("response_seq").agg(
        F.count_if(loadable).alias("n"),
        F.count_if(F.coalesce("feature_pos", F.lit(0)) == 0).alias("copies"),
        F.bool_or(F.col("reason").isNotNull()).alias("rejected"),
    )
    total = per_response.agg(
        F.count("*"), F.count_if("rejected"), F.sum(F.call_function("div", F.col("n"), F.col("copies")))
    ).first()
    n_keys, n_stored = keys.agg(F.count("*"), F.count_if("is_stored")).first()
    n_rows = int(total[2] or 0)
    return {
        "n_responses": total[0],
        "n_rejected_responses": total[1],
        "n_rows": n_rows,
        "n_batch_duplicates": n_rows - n_keys,
        "n_already_stored": n_stored,
        "n_inserted": n_keys - n_stored,
    }


def rebuild_observations(
    spark: SparkSession,
    responses: DataFrame,
    table_path: str,
    quarantine_path: str,
    missing: str = "zero",
) -> LoadResult:
    """Rebuild the whole table from every saved response (all stations),
    overwriting it: the first arrival of every in-window key."""
    with StagingArea(spark, "rebuild") as area:
        decoded = area.stage(decode_responses(responses, missing), "decoded")
        reject_rows(decoded).dropDuplicates(["response_seq", "feature_pos"]).write.mode(
            "overwrite"
        ).parquet(quarantine_path)
        in_window = lookback_rows(feature_rows(decoded)).select(*FEATURE_COLUMNS)
        rows = area.stage(dedupe_first_wins(in_window), "rebuilt")
        n_rows = rows.count()
        # Static overwrite: partitions absent from the rebuild are removed too.
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        try:
            write_observations(rows, table_path, "overwrite", n_rows)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return LoadResult(table_path, quarantine_path, {"n_rows": n_rows})


def backfill_in_batches(
    spark: SparkSession,
    responses: DataFrame,
    roster: DataFrame | None,
    table_path: str,
    quarantine_path: str,
    runs: int,
    progress_path: str,
    missing: str = "zero",
    history: DataFrame | None = None,
) -> list[LoadResult]:
    """Replay saved responses run by run over consecutive response_seq ranges.

    Each run loads its range with :func:`load_observations`, so it reads the
    table the previous run wrote.  A finished run leaves a marker named after
    its range under ``progress_path``.  A restarted backfill cuts what lies
    outside of the finished ranges into ``runs`` new ones, so it may use another
    number of runs and takes in responses that arrived since.  The final table
    equals one load of all responses.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    seq = F.col("response_seq")
    for name in list_names(spark, progress_path):
        first, _, last = name.removesuffix(".done").partition("_")
        responses = responses.filter(~seq.between(int(first), int(last)))
    low, high = responses.agg(F.min(seq), F.max(seq)).first()
    results: list[LoadResult] = []
    if low is None:
        _ensure_table(spark, table_path)
        return results
    width = (high - low) // runs + 1
    for start in range(low, high + 1, width):
        # Never beyond the newest response: later ones are not part of this run.
        stop = min(start + width - 1, high)
        part = responses.filter(seq.between(start, stop))
        results.append(
            load_observations(
                spark, part, roster, table_path, quarantine_path, missing, history
            )
        )
        write_marker(spark, f"{progress_path}/{start}_{stop}.done")
    return results


# --- equivalent SQL --------------------------------------------------------
# DuckDB formulations with its JSON functions, over views named like the
# tables.  Tests compare the Spark jobs with them.


def _decode_sql(missing: str) -> str:
    """CTEs ``resp``, ``flags``, ``reasons`` and ``rows`` (loadable features)."""

    def measure(key: str) -> str:
        value = (
            f"CAST(printf('%.2f', CAST(json_extract(f, '$.properties.{key}.value') "
            "AS DOUBLE)) AS DOUBLE) + 0.0"
        )
        return f"coalesce({value}, 0.0)" if missing == "zero" else value

    def bad_measure(key: str) -> str:
        return (
            f"coalesce(json_type(f, '$.properties.{key}') = 'NULL', false) OR "
            f"coalesce(json_type(f, '$.properties.{key}.value') NOT IN "
            "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)"
        )

    return rf"""
resp AS (SELECT DISTINCT * FROM obs_responses),
feat AS (
    SELECT r.response_seq, r.station_id, r.request_start, r.fetched_at,
           u.pos - 1 AS feature_pos, u.f
    FROM resp r,
         unnest(CASE WHEN r.status = 200 AND json_valid(r.body)
                      AND json_type(r.body, '$.features') = 'ARRAY'
                     THEN json_extract(r.body, '$.features[*]') END)
         WITH ORDINALITY AS u(f, pos)
),
flags AS (
    SELECT *,
        json_extract_string(f, '$.properties.timestamp') AS ts,
        coalesce(json_extract_string(f, '$.properties.timestamp'), '') <> '' AS has_ts,
        coalesce(json_type(f, '$.geometry') = 'NULL', false) AS geom_null,
        json_type(f, '$.geometry.coordinates') IS NOT NULL
            AND (json_type(f, '$.geometry.coordinates') = 'NULL'
                 OR json_array_length(f, '$.geometry.coordinates') < 2) AS short_coords,
        ({bad_measure("temperature")}) OR ({bad_measure("windSpeed")})
            OR ({bad_measure("relativeHumidity")}) AS bad_measure
    FROM feat
),
reasons AS (
    SELECT r.response_seq, r.station_id,
        CASE WHEN r.status IS NULL OR r.status <> 200 THEN 'http_error'
             WHEN r.body IS NULL OR NOT json_valid(r.body) THEN 'invalid_json'
             WHEN coalesce(json_type(r.body, '$.features'), '') <> 'ARRAY' THEN 'no_features'
             WHEN coalesce(b.bad, false) THEN 'bad_feature'
        END AS reason
    FROM resp r LEFT JOIN (
        SELECT response_seq,
               bool_or(geom_null OR (has_ts AND (short_coords OR bad_measure))) AS bad
        FROM flags GROUP BY response_seq
    ) b USING (response_seq)
),
parsed AS (
    SELECT fl.*,
        CASE WHEN regexp_full_match(fl.ts,
            '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
             THEN try_cast(fl.ts AS TIMESTAMPTZ) END AS observed_at
    FROM flags fl JOIN reasons rr USING (response_seq)
    WHERE rr.reason IS NULL AND fl.has_ts
),
rows AS (
    SELECT response_seq, CAST(feature_pos AS INTEGER) AS feature_pos, station_id,
        CASE WHEN json_type(f, '$.properties.station') IS NULL THEN station_id
             ELSE json_extract_string(f, '$.properties.station') END AS station_name,
        ts AS time_zone,
        CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude,
        CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
        observed_at,
        {measure("temperature")} AS temperature,
        {measure("windSpeed")} AS wind_speed,
        {measure("relativeHumidity")} AS humidity,
        station_id || '_' || ts AS unique_key,
        CAST(timezone('UTC', observed_at) AS DATE) AS obs_date,
        request_start, fetched_at
    FROM parsed WHERE observed_at IS NOT NULL
)"""


_FEATURE_SELECT = (
    "response_seq, feature_pos, station_id, station_name, time_zone, latitude, "
    "longitude, observed_at, temperature, wind_speed, humidity, unique_key, obs_date"
)
_OBS_SELECT = (
    "unique_key, station_id, station_name, time_zone, latitude, longitude, "
    "observed_at, temperature, wind_speed, humidity, obs_date"
)

FLATTEN_OBSERVATIONS_SQL = f"WITH {_decode_sql('zero')} SELECT {_FEATURE_SELECT} FROM rows"

FLATTEN_KEEP_NULLS_SQL = f"WITH {_decode_sql('null')} SELECT {_FEATURE_SELECT} FROM rows"

LOOKBACK_FILTER_SQL = (
    f"WITH {_decode_sql('zero')} SELECT {_FEATURE_SELECT} FROM rows "
    "WHERE observed_at >= request_start"
)

_FIRST_ARRIVALS_CTE = f"""{_decode_sql('zero')},
firsts AS (
    SELECT {_OBS_SELECT} FROM rows WHERE observed_at >= request_start
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY response_seq, feature_pos) = 1
)"""

DEDUPE_FIRST_WINS_SQL = f"WITH {_FIRST_ARRIVALS_CTE} SELECT * FROM firsts"

REBUILD_FROM_RESPONSES_SQL = DEDUPE_FIRST_WINS_SQL

NEW_OBSERVATIONS_SQL = f"""WITH {_FIRST_ARRIVALS_CTE}
SELECT * FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.unique_key = f.unique_key)"""

_ROSTER_FIRSTS_CTE = _FIRST_ARRIVALS_CTE.replace(
    "resp AS (SELECT DISTINCT * FROM obs_responses)",
    "resp AS (SELECT DISTINCT * FROM obs_responses "
    "WHERE station_id IN (SELECT station_id FROM roster))",
)

INGEST_OBSERVATIONS_SQL = f"""WITH {_ROSTER_FIRSTS_CTE}
SELECT {_OBS_SELECT} FROM observations
UNION ALL
SELECT * FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.unique_key = f.unique_key)"""

BACKFILL_IN_BATCHES_SQL = INGEST_OBSERVATIONS_SQL

_REJECTS_CTE = f"""{_decode_sql('zero')},
rejects AS (
    SELECT response_seq, station_id, CAST(NULL AS INTEGER) AS feature_pos, reason
    FROM reasons WHERE reason IS NOT NULL
    UNION ALL
    SELECT response_seq, station_id, CAST(feature_pos AS INTEGER), 'bad_timestamp'
    FROM parsed WHERE observed_at IS NULL
)"""

REJECTED_PAYLOADS_SQL = f"WITH {_REJECTS_CTE} SELECT * FROM rejects"

REJECT_SUMMARY_SQL = f"""WITH {_REJECTS_CTE}
SELECT station_id, reason, count(*) AS n_rejects FROM rejects GROUP BY station_id, reason"""

LATE_FEATURES_SQL = f"""WITH {_decode_sql('zero')}
SELECT response_seq, feature_pos, station_id, observed_at, request_start,
       CAST(floor((epoch_us(request_start) - epoch_us(observed_at)) / 1000000) AS BIGINT)
           AS lateness_seconds
FROM rows WHERE observed_at < request_start"""

IGNORED_CORRECTIONS_SQL = f"""WITH {_decode_sql('null')}
SELECT r.response_seq, r.feature_pos, r.unique_key,
       o.temperature AS stored_temperature, r.temperature AS new_temperature,
       o.wind_speed AS stored_wind_speed, r.wind_speed AS new_wind_speed,
       o.humidity AS stored_humidity, r.humidity AS new_humidity
FROM rows r JOIN observations o ON o.unique_key = r.unique_key
WHERE o.temperature IS DISTINCT FROM r.temperature
   OR o.wind_speed IS DISTINCT FROM r.wind_speed
   OR o.humidity IS DISTINCT FROM r.humidity"""

ROSTER_FILTER_SQL = """
SELECT * FROM obs_responses WHERE station_id IN (SELECT station_id FROM roster)"""

LOAD_COUNTS_SQL = (
    "WITH "
    + _decode_sql("zero").replace(
        "resp AS (SELECT DISTINCT * FROM obs_responses)",
        "resp AS (SELECT DISTINCT * FROM obs_responses "
        "WHERE station_id IN (SELECT station_id FROM roster))",
    )
    + """,
kept AS (SELECT * FROM rows WHERE observed_at >= request_start),
keys AS (SELECT DISTINCT unique_key FROM kept),
c AS (
    SELECT
        (SELECT count(*) FROM reasons) AS n_responses,
        (SELECT count(*) FROM reasons WHERE reason IS NOT NULL) AS n_rejected_responses,
        (SELECT count(*) FROM kept) AS n_rows,
        (SELECT count(*) FROM keys) AS n_keys,
        (SELECT count(*) FROM keys k
         WHERE EXISTS (SELECT 1 FROM observations o WHERE o.unique_key = k.unique_key))
            AS n_already_stored
)
SELECT n_responses, n_rejected_responses, n_rows, n_rows - n_keys AS n_batch_duplicates,
       n_already_stored, n_keys - n_already_stored AS n_inserted
FROM c"""
)

RESPONSE_OUTCOMES_SQL = f"""WITH {_decode_sql('zero')},
sized AS (
    SELECT rr.response_seq, rr.station_id, rr.reason,
           CASE WHEN rr.reason IS NULL THEN json_array_length(r.body, '$.features') END AS n
    FROM reasons rr JOIN resp r USING (response_seq)
)
SELECT station_id, count(*) AS n_requests,
       count(*) FILTER (WHERE reason = 'http_error') AS n_failed,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'http_error') AS n_rejected,
       count(*) FILTER (WHERE reason IS NULL AND n = 0) AS n_empty,
       count(*) FILTER (WHERE reason IS NULL AND n > 0) AS n_usable,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_features
FROM sized GROUP BY station_id"""

UNKNOWN_STATION_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT response_seq, station_id, status FROM obs_responses)
SELECT station_id, count(DISTINCT response_seq) AS n_requests,
       count(DISTINCT response_seq) FILTER (WHERE status = 200) AS n_ok
FROM r
WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id"""

DELIVERY_DELAY_SQL = f"""WITH {_decode_sql('zero')},
firsts AS (
    SELECT * FROM rows WHERE observed_at >= request_start
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY response_seq, feature_pos) = 1
)
SELECT station_id, count(*) AS n_readings,
       min(CAST(floor((epoch_us(fetched_at) - epoch_us(observed_at)) / 1000000) AS BIGINT)) AS min_delay_seconds,
       max(CAST(floor((epoch_us(fetched_at) - epoch_us(observed_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM firsts GROUP BY station_id"""
