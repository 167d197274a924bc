"""Helpers for reading tables as streams and running queries with the ``availableNow`` trigger."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sinks.tables import KeyedTable, StoredTable
from tillroll.sources.landing import stream_options
from tillroll.sources.tables import read_table, table_path
from tillroll.storage.files import HadoopFileSystem, published

MIN_BATCHES = 3
MIN_FILES_PER_BATCH = 4
MAX_FILES_PER_BATCH = 5_000

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    # With changelog checkpointing, each batch uploads only the keys it changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A locally mounted file system already has atomic renames and Hadoop checksums. On such a file system, Spark's
# defaults would spawn about twenty subprocesses per state file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``path`` as a stream, using the schema of the input table ``table``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**stream_options(files_per_batch))
        .parquet(path)
    )


def read_backfill_stream(
    spark: SparkSession, data_dir: str, table: str, output: str
) -> DataFrame:
    """Stream an entire input table in several micro-batches to backfill a new job.

    A directory is read in place, so later runs pick up new files. A stream cannot monitor a single file, so for
    single-file tables the rows added since the last run are first repartitioned into files under ``output``.
    """
    df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    num_files = len(df.inputFiles())
    source_fs = HadoopFileSystem(spark, path)
    if not source_fs.is_folder(path):
        deliveries_dir = f"{output}/deliveries/{table}"
        version = source_fs.version(path)
        path = f"{deliveries_dir}/[0-9]*"
        num_files = MIN_BATCHES * max(df.rdd.getNumPartitions(), MIN_FILES_PER_BATCH)
        if version not in (
            staged_versions := HadoopFileSystem(spark, output).names(
                deliveries_dir, "[0-9]*"
            )
        ):
            new_rows = (
                df.exceptAll(spark.read.schema(df.schema).parquet(path))
                if staged_versions
                else df
            )
            with published(spark, f"{deliveries_dir}/{version}") as temp_path:
                new_rows.repartition(num_files, "file_id").write.parquet(temp_path)
    return read_stream(spark, path, table, compute_files_per_batch(num_files))


def compute_files_per_batch(num_pending_files: int) -> int:
    """Return a batch size that splits the backlog into several batches, so a failure retries only part of it."""
    return max(1, min(math.ceil(num_pending_files / MIN_BATCHES), MAX_FILES_PER_BATCH))


def run_available(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each available batch's new and updated rows and its batch ID, then stop.

    After a failure the last batch is replayed with the same ID, so ``process_batch`` must be idempotent.
    """
    _run_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
    )


def append_available(stream: DataFrame, output: str) -> DataFrame:
    """Append each available batch to ``<output>/table`` exactly once, and return that table."""
    table = StoredTable(stream.sparkSession, f"{output}/table")
    # Rewrite a replayed batch instead of skipping it: Spark only commits state when the batch's rows are consumed.
    run_available(
        stream,
        output,
        lambda batch_df, batch_id: table.put(batch_df, f"batch-{batch_id:06d}"),
    )
    return (
        table.read()
        if table.exists()
        else stream.sparkSession.createDataFrame([], stream.schema)
    )


def upsert_available(stream: DataFrame, output: str, keys: Sequence[str]) -> DataFrame:
    """Upsert the changes from each available batch into ``<output>/table``, and return that table."""
    table = KeyedTable(stream.sparkSession, f"{output}/table", keys)
    run_available(stream, output, table.upsert)
    return (
        table.read()
        if table.exists()
        else stream.sparkSession.createDataFrame([], stream.schema)
    )


class StagingTable:
    """A directory that stores each transformed micro-batch of one stream exactly once and can be read as a stream.

    This allows any batch operation, such as a join with an arbitrarily large dictionary, before a stateful step.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def add(self, batch_id: int, build_batch: Callable[[], DataFrame]) -> None:
        batch_dir = f"{self._path}/batch-{batch_id:06d}"
        if not HadoopFileSystem(self._spark, batch_dir).exists(batch_dir):
            with published(self._spark, batch_dir) as temp_path:
                build_batch().write.parquet(temp_path)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).options(
            **stream_options(MAX_FILES_PER_BATCH)
        )
        return reader.parquet(f"{self._path}/batch-*")


def _run_query(spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
    is_local_filesystem = (
        HadoopFileSystem(spark, output).qualified(output).startswith("file:")
    )
    with _apply_default_settings(
        spark,
        _STATE_STORE_SETTINGS
        | (_MOUNTED_CHECKPOINT_SETTINGS if is_local_filesystem else {}),
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query keeps the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
