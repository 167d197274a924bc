"""Partitioning helpers for compute-heavy stages with small inputs, and for large shuffles."""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# A task can sort this many rows of a few hundred bytes each without spilling.
ROWS_PER_TASK = 1_000_000
# Per-task buffer size and maximum target partitions. With more partitions, blocks are too small to compress well.
_PACKED_BYTES = 64 * 1024**2
_MOST_RECEIVERS = 2_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Distribute ``rows`` evenly across all shuffle partitions. Based on size alone, Spark would use very few."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def fits_in_one_task(count: int) -> bool:
    return count <= ROWS_PER_TASK


def get_task_count(spark: SparkSession, count: int) -> int:
    """Return the number of tasks to use for ``count`` rows so that each can sort its partition in memory."""
    if fits_in_one_task(count):
        return get_shuffle_partitions(spark)
    return max(spark.sparkContext.defaultParallelism, ceil(count / ROWS_PER_TASK))


def repartition_by_task(rows: DataFrame, task_col: str, count: int) -> DataFrame:
    """Shuffle the ``count`` rows into ``get_task_count`` partitions, using ``task_col`` as the partition ID.

    Large inputs are shuffled as compressed columnar blocks, which take a fraction of the space of individual rows.
    """
    num_tasks = get_task_count(rows.sparkSession, count)
    if fits_in_one_task(count) or num_tasks > _MOST_RECEIVERS:
        return rows.repartitionById(num_tasks, task_col)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _PACKED_BYTES:
                yield _pack_shuffle_blocks(buffer, task_col)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _pack_shuffle_blocks(buffer, task_col)

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["parcel"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(block.as_buffer())
                ).iter_batches(10_000, use_threads=False)

    blocks = rows.mapInArrow(pack_blocks, "task int, parcel binary").repartitionById(
        num_tasks, "task"
    )
    return blocks.mapInArrow(unpack_blocks, rows.schema.toNullable())


def split_into_runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into runs of consecutive rows with the same value in ``column``."""
    return (
        batch[start:end]
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[column]).run_ends.to_pylist()]
        )
    )


def _pack_shuffle_blocks(
    batches: list[pa.RecordBatch], task_col: str
) -> pa.RecordBatch:
    partition_ids, blocks = [], []
    for batch in pa.Table.from_batches(batches).combine_chunks().to_batches():
        for rows in split_into_runs(batch.sort_by(task_col), task_col):
            stream = pa.BufferOutputStream()
            pq.write_table(
                pa.table(rows),
                stream,
                compression="zstd",
                write_statistics=False,
                store_schema=False,
            )
            partition_ids.append(rows[task_col][0].as_py())
            blocks.append(stream.getvalue().to_pybytes())
    return pa.record_batch(
        [pa.array(partition_ids, pa.int32()), pa.array(blocks, pa.binary())],
        ["task", "parcel"],
    )
