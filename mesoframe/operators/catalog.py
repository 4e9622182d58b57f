"""Decode raw station-catalog pages into six-column station lines.

A page is usable when its status is 200 and its body is JSON with a
``features`` array.  A usable page yields nothing when any of its features
has an explicit null ``elevation`` object; otherwise every feature becomes
one line, in (response_seq, array position) order.  Values are copied as
sent: no trimming, case folding or deduplication, and coordinates come only
from ``properties.latitude``/``longitude`` (null when absent).  Those of the
feature's geometry are given apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesoframe.operators.decode import strict_json
from mesoframe.schemas import CATALOG_BODY_DDL, STATION_COLUMNS


def _null_elevation(feature):
    elevation = feature["properties"]["elevation"]
    return elevation.isNotNull() & F.is_variant_null(elevation)


def catalog_lines(pages: DataFrame) -> DataFrame:
    """Station lines with their order keys (response_seq, feature_pos) and the
    coordinates of their geometry (point_latitude, point_longitude)."""
    parsed = pages.select(
        "response_seq",
        "status",
        strict_json("body", CATALOG_BODY_DDL).alias("_doc"),
    )
    features = F.col("_doc.d.features")
    usable = (
        (F.col("status") == 200)
        & F.col("_doc").isNotNull()
        & F.col("_doc._corrupt_record").isNull()
        & features.isNotNull()
        & ~F.exists(features, _null_elevation)
    )
    # The condition stays in a projection over the parsed column, and the
    # explode is an outer one filtered afterwards: a filter on the parse
    # result (written, or inferred for an inner explode) would be pushed below
    # the parse with the parse inlined into it, parsing each body repeatedly.
    kept = parsed.select("response_seq", F.when(usable, features).alias("_features"))
    exploded = kept.select(
        "response_seq", F.posexplode_outer("_features").alias("feature_pos", "f")
    ).filter(F.col("feature_pos").isNotNull())
    props = F.col("f.properties")
    return exploded.select(
        "response_seq",
        F.col("feature_pos").cast("int").alias("feature_pos"),
        props["stationIdentifier"].alias("station_id"),
        props["name"].alias("station_name"),
        F.try_variant_get(props["latitude"], "$", "double").alias("latitude"),
        F.try_variant_get(props["longitude"], "$", "double").alias("longitude"),
        props["timeZone"].alias("time_zone"),
        F.try_variant_get(props["elevation"], "$.value", "double").alias("elevation_m"),
        F.try_variant_get(F.col("f.geometry"), "$.coordinates[1]", "double").alias("point_latitude"),
        F.try_variant_get(F.col("f.geometry"), "$.coordinates[0]", "double").alias("point_longitude"),
    )


def station_catalog(pages: DataFrame) -> DataFrame:
    """The catalog in response order (a sorted DataFrame)."""
    return catalog_lines(pages).orderBy("response_seq", "feature_pos").select(
        *STATION_COLUMNS
    )


def catalog_head(pages: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` catalog lines in response order."""
    lines = catalog_lines(pages)
    return lines.orderBy("response_seq", "feature_pos").limit(n).select(*STATION_COLUMNS)
