"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark assigns files to tasks by size. These compress so well that larger files would give a task too many rows.
_SCRATCH_ROWS_PER_FILE = 250_000


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir.rpartition("://")[2] not in (
        spark.sparkContext.getCheckpointDir() or ""
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return _reset_inflated_size_estimate(df.checkpoint())


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame of simple rows as Parquet, which uses far less space and allows column pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "spool")
    df.write.options(
        compression="zstd", maxRecordsPerFile=_SCRATCH_ROWS_PER_FILE
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _reset_inflated_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it is unrealistically large.

    A checkpoint inherits the estimate of its source plan, and a join's estimate is the product of its inputs'
    estimates. In a loop, the number of digits would multiply on every iteration until query planning takes minutes.
    """
    spark = checkpointed.sparkSession
    plan = checkpointed._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < 2**128:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


class IterationCheckpointer:
    """Context manager that keeps only the latest checkpoint of a loop on disk and deletes it on exit.

    Spark retains shuffle files and checkpoints until they are garbage collected, so a loop would otherwise need disk
    space for all of its iterations. Only data written by ``store`` is deleted.
    """

    def __init__(self):
        self._latest: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove_latest()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, making the previous result unreadable."""
        checkpointed = materialize(df)
        df._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(True)
        self._remove_latest()
        self._latest = checkpointed
        return checkpointed

    def _remove_latest(self) -> None:
        if self._latest is not None:
            spark = self._latest.sparkSession
            rdd = self._latest._jdf.queryExecution().analyzed().rdd()
            checkpoint_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                rdd.getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )
            self._latest = None
