"""Tables hashed into buckets by a key, so that joins on it leave them in place.

Spark knows the buckets of catalog tables only. A join with such a table on its
bucket key deals the other side out by the same hash and reads the stored side
where it lies, without a shuffle. Tables have explicit folders, so the catalog
entry may be temporary: :func:`drop_entry` forgets the name and keeps the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, name: str, path: str, keys: Sequence[str], buckets: int, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` at ``path`` as the catalog table ``name``; returns the table.

    Rows are dealt out by the bucket hash before the write, so every write makes
    one sorted file a bucket. ``mode="append"`` adds to an existing table, which
    must have the same keys and number of buckets.
    """
    (
        df.repartition(buckets, *keys)
        .write.mode(mode)
        .format("parquet")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)


def open_bucketed(
    spark: SparkSession, name: str, path: str, columns: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """The table that :func:`write_bucketed` left at ``path``, under ``name``, also in
    another session. ``columns`` declares them as in ``id STRING, n INT``."""
    listed = ", ".join(keys)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({listed}) SORTED BY ({listed}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)


def drop_entry(spark: SparkSession, name: str) -> None:
    """Forget the catalog entry of a table with its own folder; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
