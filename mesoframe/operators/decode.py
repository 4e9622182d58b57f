"""Decode raw observation responses into typed feature rows and rejects.

Each body is parsed once with ``from_json`` against a declared schema whose
acceptance-relevant leaves are VARIANT.  That single parse tells an absent key
(SQL NULL) from an explicit JSON null, and a numeric measure from a string,
which the acceptance rules need:

* a response is rejected whole when its status is not 200 (``http_error``),
  its body is missing or not JSON (``invalid_json``), it has no ``features``
  array (``no_features``), or any feature has a null geometry, or any feature
  with a non-empty timestamp has fewer than two coordinates, a null measure
  object, or a measure value that is neither a number nor null
  (``bad_feature``);
* inside accepted responses, a feature whose timestamp is absent, null or
  empty is skipped silently, and one whose timestamp is not an ISO 8601
  instant is skipped with a ``bad_timestamp`` reject.

The decoded relation keeps one row per feature of accepted responses plus one
row per response without features (rejected, or accepted with an empty
array), so feature rows, rejects and per-response outcomes all come from one
scan and one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mesoframe.functions.numeric import ingest_round
from mesoframe.functions.text import natural_key
from mesoframe.functions.time import iso_instant, utc_date
from mesoframe.schemas import FEATURE_COLUMNS, OBS_BODY_DDL

# JSON measure keys of a feature's properties and the stored column names.
MEASURE_KEYS = {
    "temperature": "temperature",
    "windSpeed": "wind_speed",
    "relativeHumidity": "humidity",
}

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

MISSING_MODES = ("zero", "null")


def _has_timestamp(feature: Column) -> Column:
    ts = feature["properties"]["timestamp"]
    return ts.isNotNull() & (ts != F.lit(""))


def _null_variant(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def _feature_breaks_response(feature: Column) -> Column:
    """True when this feature makes its whole response unusable."""
    geometry = feature["geometry"]
    coords = F.variant_get(geometry, "$.coordinates", "variant")
    n_coords = F.coalesce(
        F.size(F.try_variant_get(coords, "$", "array<variant>")), F.lit(0)
    )
    short_coords = coords.isNotNull() & (F.is_variant_null(coords) | (n_coords < 2))
    bad_measure = F.lit(False)
    for key in MEASURE_KEYS:
        obj = feature["properties"][key]
        value = F.variant_get(obj, "$.value", "variant")
        not_numeric = (
            value.isNotNull()
            & ~F.is_variant_null(value)
            & ~F.schema_of_variant(value).rlike(_NUMERIC_VARIANT)
        )
        bad_measure = bad_measure | _null_variant(obj) | not_numeric
    return _null_variant(geometry) | (
        _has_timestamp(feature) & (short_coords | bad_measure)
    )


def strict_json(body: str, ddl: str) -> Column:
    """Parse a body that must be one valid JSON document.

    The parser stops at the end of the first document. Inside an object of its
    own, anything after it makes the text invalid. ``ddl`` describes that
    object: the document is its field ``d``.
    """
    options = {
        "columnNameOfCorruptRecord": "_corrupt_record",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(F.concat(F.lit('{"d":'), F.col(body), F.lit("}")), ddl, options)


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its parsed document and rejection reason.

    Columns: response_seq, station_id, fetched_at, request_start, status,
    reason (null when usable), features (null unless usable).
    """
    parsed = responses.select(
        "response_seq",
        "station_id",
        "fetched_at",
        "request_start",
        "status",
        F.col("body").isNull().alias("_no_body"),
        strict_json("body", OBS_BODY_DDL).alias("_doc"),
    )
    corrupt = F.col("_doc._corrupt_record")
    features = F.col("_doc.d.features")
    # Only bodies that failed the typed parse are re-read, to tell text that is
    # not JSON from JSON of an unexpected shape.
    reparsed = F.try_parse_json(corrupt)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), "http_error")
        .when(F.col("_no_body") | F.col("_doc").isNull(), "invalid_json")
        .when(corrupt.isNotNull() & reparsed.isNull(), "invalid_json")
        .when(
            corrupt.isNotNull()
            & F.try_variant_get(reparsed, "$.d.features", "array<variant>").isNull(),
            "no_features",
        )
        .when(corrupt.isNotNull(), "bad_feature")
        .when(features.isNull(), "no_features")
        .when(F.exists(features, _feature_breaks_response), "bad_feature")
    )
    return parsed.select(
        "response_seq",
        "station_id",
        "fetched_at",
        "request_start",
        "status",
        reason.alias("reason"),
        features.alias("features"),
    )


def decode_responses(responses: DataFrame, missing: str = "zero") -> DataFrame:
    """Flatten responses into response-level and feature-level rows.

    ``missing='zero'`` stores an absent or null measure as 0 (the loader's
    historical behaviour); ``missing='null'`` keeps it null.

    Columns: response_seq, station_id, fetched_at, request_start, status,
    reason, feature_pos, has_timestamp, feature_reason and the observation
    columns.  Repeated deliveries of a response are not removed here.
    """
    if missing not in MISSING_MODES:
        raise ValueError(f"missing must be one of {MISSING_MODES}, got {missing!r}")
    parsed = parse_responses(responses)
    # Each feature's timestamp is parsed inside the array, before the
    # explode: filters on the instant then read a struct field instead of
    # parsing the text again.
    with_instants = F.transform(
        F.col("features"),
        lambda feature: F.struct(
            feature.alias("f"),
            iso_instant(feature["properties"]["timestamp"]).alias("ts"),
        ),
    )
    exploded = parsed.select(
        "response_seq",
        "station_id",
        "fetched_at",
        "request_start",
        "status",
        "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), with_instants)).alias(
            "feature_pos", "g"
        ),
    )
    f = F.col("g.f")
    props = f["properties"]
    ts = props["timestamp"]
    observed_at = F.col("g.ts")
    station = props["station"]
    measures = {}
    for key, name in MEASURE_KEYS.items():
        value = ingest_round(F.try_variant_get(props[key], "$.value", "double"))
        measures[name] = F.coalesce(value, F.lit(0.0)) if missing == "zero" else value
    has_ts = f.isNotNull() & _has_timestamp(f)
    return exploded.select(
        "response_seq",
        "station_id",
        "fetched_at",
        "request_start",
        "status",
        "reason",
        F.col("feature_pos").cast("int").alias("feature_pos"),
        has_ts.alias("has_timestamp"),
        F.when(has_ts & observed_at.isNull(), F.lit("bad_timestamp")).alias(
            "feature_reason"
        ),
        F.when(station.isNull(), F.col("station_id"))
        .otherwise(F.try_variant_get(station, "$", "string"))
        .alias("station_name"),
        ts.alias("time_zone"),
        F.try_variant_get(f["geometry"], "$.coordinates[1]", "double").alias("latitude"),
        F.try_variant_get(f["geometry"], "$.coordinates[0]", "double").alias("longitude"),
        observed_at.alias("observed_at"),
        measures["temperature"].alias("temperature"),
        measures["wind_speed"].alias("wind_speed"),
        measures["humidity"].alias("humidity"),
        natural_key(F.col("station_id"), ts).alias("unique_key"),
        utc_date(observed_at).alias("obs_date"),
    )


def feature_rows(decoded: DataFrame) -> DataFrame:
    """Loadable feature rows of a decoded relation (may hold repeated copies).

    Rejected responses explode to one row with a null feature_pos, so the
    filter needs no test of ``reason``; a predicate on ``reason`` would be
    pushed below the parse with the parse inlined into it.
    """
    return decoded.filter(
        F.col("feature_pos").isNotNull()
        & F.col("has_timestamp")
        & F.col("observed_at").isNotNull()
    )


def flatten_responses(responses: DataFrame, missing: str = "zero") -> DataFrame:
    """One typed row per loadable feature, keyed by (response_seq, feature_pos).

    Repeated deliveries of one response (same response_seq) count once.
    """
    rows = feature_rows(decode_responses(responses, missing))
    return rows.dropDuplicates(["response_seq", "feature_pos"]).select(
        *FEATURE_COLUMNS, "request_start"
    )


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Rejects of a decoded relation: one per rejected response (feature_pos
    null) and one per feature with an unreadable timestamp."""
    whole = F.col("reason").isNotNull()
    single = F.col("reason").isNull() & F.col("feature_reason").isNotNull()
    return decoded.filter(whole | single).select(
        "response_seq",
        "station_id",
        F.when(whole, F.lit(None).cast("int"))
        .otherwise(F.col("feature_pos"))
        .alias("feature_pos"),
        F.coalesce(F.col("reason"), F.col("feature_reason")).alias("reason"),
    )


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """Quarantine rows (response_seq, station_id, feature_pos, reason)."""
    rejects = reject_rows(decode_responses(responses))
    return rejects.dropDuplicates(["response_seq", "feature_pos"])


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per station: how its requests ended (failed, rejected, empty, usable)."""
    parsed = parse_responses(responses).select(
        "response_seq",
        "station_id",
        "reason",
        F.when(F.col("reason").isNull(), F.size("features")).alias("n_features"),
    )
    once = parsed.dropDuplicates(["response_seq"])
    reason = F.col("reason")
    return once.groupBy("station_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(reason == "http_error").alias("n_failed"),
        F.count_if(reason.isNotNull() & (reason != "http_error")).alias("n_rejected"),
        F.count_if(reason.isNull() & (F.col("n_features") == 0)).alias("n_empty"),
        F.count_if(reason.isNull() & (F.col("n_features") > 0)).alias("n_usable"),
        F.coalesce(F.sum("n_features"), F.lit(0)).cast("bigint").alias("n_features"),
    )
