"""Typed readers for the stored tables and the saved raw responses.

Every reader declares its schema, so a scan never infers types (ids with
leading zeros stay text) and reads only the columns a report selects.  A
missing table reads as an empty table with the same schema: the first run of a
job creates it, and validations of a store that was never loaded report zero
rows instead of failing.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mesoframe import schemas
from mesoframe.session import path_exists, table_path

log = logging.getLogger(__name__)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored observation table (missing reads as empty)."""
    return _read_parquet(spark, path, schemas.OBSERVATION_SCHEMA)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread raw payload rows over the cluster before a CPU-heavy parse.

    A large table scans as many partitions and is returned unchanged; a scan
    that yields fewer partitions than the cluster has cores (a few large row
    groups) is redistributed round-robin, so JSON decoding is not left to a
    handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_obs_responses(spark: SparkSession, path: str, for_parsing: bool = True) -> DataFrame:
    """Saved raw responses of the observation service (spread over the
    cluster when the bodies are going to be parsed)."""
    df = _read_parquet(spark, path, schemas.OBS_RESPONSE_SCHEMA)
    return spread_for_parsing(df) if for_parsing else df


def read_catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved raw pages of the station catalog service."""
    return spread_for_parsing(_read_parquet(spark, path, schemas.CATALOG_PAGE_SCHEMA))


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The saved station catalog, Parquet or a CSV folder with a header."""
    return _read_station_lines(spark, path)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The station roster (watch list), Parquet or a CSV folder with a header.

    A missing roster is not an error: it reads as an empty roster, so a run
    ingests nothing, and a warning says why.
    """
    if not path_exists(spark, path):
        message = f"roster not found at {path}; using an empty roster"
        warnings.warn(message, stacklevel=2)
        log.warning(message)
        return empty(spark, schemas.STATION_SCHEMA)
    return _read_station_lines(spark, path)


def _read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return empty(spark, schemas.STATION_SCHEMA)
    if path.rstrip("/").endswith(".csv"):
        from mesoframe.sources.csv import read_station_csv

        return read_station_csv(spark, path)
    return spark.read.schema(schemas.STATION_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Locations of the tables of one deployment, all in one folder."""

    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def observations(self, spark: SparkSession) -> DataFrame:
        return read_observations(spark, self.path("observations"))

    def obs_responses(self, spark: SparkSession, for_parsing: bool = True) -> DataFrame:
        return read_obs_responses(spark, self.path("obs_responses"), for_parsing)

    def catalog_pages(self, spark: SparkSession) -> DataFrame:
        return read_catalog_pages(spark, self.path("catalog_pages"))

    def stations(self, spark: SparkSession) -> DataFrame:
        return read_stations(spark, self.path("stations"))

    def roster(self, spark: SparkSession) -> DataFrame:
        return read_roster(spark, self.path("roster"))
