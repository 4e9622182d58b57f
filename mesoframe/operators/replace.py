"""Replace whole dates of a stored table, so that a stop at any point loses no row.

Plain Parquet folders have no transactions, and overwriting a date first removes its
files. So the new rows are written beside the table first. A marker then says that
they are complete, and only now the dates are overwritten with them. If that stops
midway, the copy beside the table still holds every row: :func:`finish_replacements`
overwrites the same dates again. Everything that writes to a table calls it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesoframe.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from mesoframe.session import delete_folder, list_names, write_marker

READY, DONE = ".ready", ".done"
_SPLIT_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


def _beside(table_path: str) -> str:
    return table_path.rstrip("/") + "-replacements"


def deal_out(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` of the dates in ``files``, with the number of their ``file``; a file is a partition.

    ``files`` has one row per date: ``obs_date`` and ``n_files``, into how many files its
    rows go. Relations dealt out by the same ``files`` can be joined on ``file`` and
    ``unique_key`` where they lie.
    """
    # The dates are few, so their numbering is one small window.
    numbered = files.selectExpr(
        "obs_date", "n_files", "CAST(SUM(n_files) OVER (ORDER BY obs_date) AS INT) - n_files AS first_file")
    place = F.col("first_file") + F.pmod(F.xxhash64("unique_key"), F.col("n_files"))
    placed = rows.join(F.broadcast(numbered), "obs_date").select(*rows.columns, place.cast("int").alias("file"))
    return placed.repartitionById(files.agg(F.sum("n_files")).first()[0], F.col("file"))


def replace_dates(rows: DataFrame, table_path: str) -> None:
    """Make ``rows`` the content of their dates.

    Every partition of ``rows`` becomes a file, see :func:`deal_out`. They hold all rows
    that these dates shall have, and may read the table.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex[:12]
    beside = f"{_beside(table_path)}/{name}"
    rows.select(*OBSERVATION_COLUMNS).write.option("compression", "zstd").parquet(beside)
    write_marker(spark, beside + READY)
    _overwrite(spark, table_path, name)
    delete_folder(spark, beside)


def _overwrite(spark: SparkSession, table_path: str, name: str) -> None:
    """Overwrite the dates of a complete replacement; may be repeated."""
    rows = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{_beside(table_path)}/{name}")
    largest = rows.agg(F.max("_metadata.file_size")).first()[0]
    if largest is not None:
        before = {setting: spark.conf.get(setting) for setting in _SPLIT_SETTINGS}
        try:
            # Files are neither split nor read together, so each is written again as one.
            for setting in _SPLIT_SETTINGS:
                spark.conf.set(setting, largest)
            (
                rows.sortWithinPartitions("obs_date", "station_id", "observed_at")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("obs_date")
                .parquet(table_path)
            )
        finally:
            for setting, value in before.items():
                spark.conf.set(setting, value)
    write_marker(spark, f"{_beside(table_path)}/{name}{DONE}")


def finish_replacements(spark: SparkSession, table_path: str) -> int:
    """Complete replacements that stopped midway; returns how many there were.

    One that stopped before it was complete has changed nothing and is ignored.
    """
    names = set(list_names(spark, _beside(table_path)))
    open_ones = [n.removesuffix(READY) for n in sorted(names) if n.endswith(READY)]
    open_ones = [n for n in open_ones if n + DONE not in names]
    for name in open_ones:
        _overwrite(spark, table_path, name)
    return len(open_ones)
