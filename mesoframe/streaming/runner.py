"""Running streaming queries to completion and reading their results.

Aggregating queries run in update mode; every micro-batch writes the groups
it changed into its own ``batch_id=N`` folder of an update log, replacing
that folder if the batch is replayed after a failure, so the log is exactly
once.  The current result is the newest logged row of every group.  State
lives in the checkpoint folder (RocksDB-backed when the session does not
choose a provider), so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mesoframe.session import is_file, path_exists
from mesoframe.sources.tables import empty

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
#: About how much input one micro-batch takes, so a long backlog is worked off in steps.
BATCH_BYTES = 64 << 30
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session picked a provider, so
    large aggregation state spills to local disk instead of the JVM heap."""
    if not spark.conf.get(_PROVIDER_KEY, None):
        spark.conf.set(_PROVIDER_KEY, _ROCKSDB)


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder (or single file) read as a stream, in file order.

    A file source watches a folder; a single-file table is read by watching
    its folder with a filter on the file name. A micro-batch takes about
    BATCH_BYTES, or ``max_files_per_trigger`` files if that is given.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_to_table(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append everything available now to a Parquet table, each row once, also when a
    stopped run is started again; returns the table."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def update_log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's changed groups to a log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    return write


def latest_state(
    spark: SparkSession, log_path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Newest logged row of every group of an update log."""
    if not path_exists(spark, log_path):
        return empty(spark, schema)
    log = spark.read.parquet(log_path)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    )
    return newest.select(*keys, *[F.col("_row")[v].alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def aggregate_to_completion(
    stream_result: DataFrame,
    keys: Sequence[str],
    checkpoint: str,
    log_path: str,
) -> DataFrame:
    """Run a streaming aggregation to completion; return its final groups."""
    spark = stream_result.sparkSession
    run_available(stream_result, checkpoint, update_log_writer(log_path))
    return latest_state(spark, log_path, stream_result.schema, keys)
