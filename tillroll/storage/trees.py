"""Distributed listing and moving of files in large directory trees, using Arrow file systems on the executors.

Paths in the DataFrames are relative to the root directory and start with a slash.
"""

import posixpath
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.partitioning import repartition_evenly
from tillroll.storage.files import HadoopFileSystem
from tillroll.storage.scratch import materialize


def list_files_recursive(
    spark: SparkSession, root: str, dir_filter: Column | None = None
) -> DataFrame:
    """Return ``path``, ``size_bytes`` and ``modified_millis`` for every file, including those Spark's readers skip.

    Traverses breadth-first into directories whose ``path`` satisfies ``dir_filter``. A missing root yields no rows.
    """
    location = HadoopFileSystem(spark, root).qualified(root)

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(location)
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            if entries := filesystem.get_file_info(
                fs.FileSelector(base_path + folder, allow_not_found=True)
            ):
                yield pa.record_batch(
                    {
                        "path": [
                            entry.path.removeprefix(base_path) for entry in entries
                        ],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entries
                        ],
                        "size_bytes": [entry.size or 0 for entry in entries],
                        "modified_millis": [
                            (entry.mtime_ns or 0) // 10**6 for entry in entries
                        ],
                    }
                )

    schema = "path string, is_folder boolean, size_bytes bigint, modified_millis bigint"
    should_traverse = F.col("is_folder") & (
        F.lit(True) if dir_filter is None else dir_filter
    )
    levels = [
        materialize(
            spark.range(1, numPartitions=1)
            .selectExpr("'' AS path")
            .mapInArrow(list_dirs, schema)
        )
    ]
    while not (subdirs := levels[-1].filter(should_traverse).select("path")).isEmpty():
        levels.append(
            materialize(repartition_evenly(subdirs).mapInArrow(list_dirs, schema))
        )
    return reduce(DataFrame.union, levels).filter(~F.col("is_folder")).drop("is_folder")


def move_files(moves: DataFrame, root: str) -> None:
    """Move each file from ``path`` to ``target``. Existing targets are skipped, so task retries are safe."""
    location = HadoopFileSystem(moves.sparkSession, root).qualified(root)

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(location)
        for batch in batches:
            for file in batch.to_pylist():
                target = base_path + file["target"]
                if filesystem.get_file_info(target).type == fs.FileType.NotFound:
                    filesystem.create_dir(posixpath.dirname(target))
                    filesystem.move(base_path + file["path"], target)
            yield batch

    repartition_evenly(moves).mapInArrow(move_batches, moves.schema).write.format(
        "noop"
    ).mode("append").save()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI returned by ``HadoopFileSystem.qualified``."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
