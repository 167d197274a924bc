"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.copies import deduplicate_rows, deduplicate_stored_rows
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.storage.files import HadoopFileSystem

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed, for jobs with expensive per-row work before their first shuffle."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_deduplicated(
    spark: SparkSession,
    data_dir: str,
    name: str,
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a store's table like ``read_repartitioned`` and remove duplicates caused by repeated fetches.

    ``project`` selects the required nested fields, because Spark cannot prune the others after deduplication.
    """
    df = read_table(spark, data_dir, name)
    repartitioned = repartition_if_needed(df, table_path(data_dir, name))
    # If the input was repartitioned, duplicates are already co-located.
    return (
        deduplicate_stored_rows(project(df))
        if repartitioned is df
        else deduplicate_rows(project(repartitioned))
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet()


def repartition_if_needed(df: DataFrame, location: str) -> DataFrame:
    """Repartition ``df`` by its first column across all cores if scanning ``location`` would leave most of them idle.

    This applies to a few files that are small or have few row groups. Any other input is returned unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    partition_threshold = parallelism // 2
    if len(df.inputFiles()) > partition_threshold:
        return df
    is_small = (
        HadoopFileSystem(spark, location).size(location)
        <= partition_threshold * _MIN_SPLIT_BYTES
    )
    if (
        is_small
        or df.select(F.spark_partition_id()).distinct().count() <= partition_threshold
    ):
        return df.repartition(parallelism, df.columns[0])
    return df
