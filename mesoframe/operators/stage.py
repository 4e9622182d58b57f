"""Materialise intermediate relations as Parquet tables in the shared
checkpoint folder.

A staged table cuts the lineage: later steps read committed files instead of
recomputing (or re-fetching) their inputs, a lost executor costs only the
tasks it was running, and a relation used twice is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mesoframe.session import delete_folder, fresh_path


def stage(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` below the checkpoint folder and return it read back."""
    spark = df.sparkSession
    path = fresh_path(spark, f"stage-{name}")
    return _write_and_read(df, path, partition_by)


def _write_and_read(df: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StagingArea:
    """A private folder for the intermediate tables of one job run.

    Used as a context manager: the folder is created by this run below the
    checkpoint folder and removed when the run ends, so repeated runs (for
    example one per micro-batch) do not accumulate intermediate files.
    Relations staged here must not be used after the block.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_path(spark, f"stage-{name}")
        self._count = 0

    def stage(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        self._count += 1
        return _write_and_read(df, f"{self.root}/{self._count:03d}-{name}", partition_by)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *exc) -> None:
        delete_folder(self.spark, self.root)
