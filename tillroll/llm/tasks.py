"""Helpers for passing Arrow batches and models between Spark and the numpy code that runs in its tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, run_offsets
from tillroll.operators.partitioning import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Target size of a text batch; the intermediate arrays built from one are about twenty times as large.
TEXT_BATCH_BYTES = 2 * 1024**2
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _CloudpickleWrapper:
    """Serialises a broadcast value with cloudpickle so that it includes class definitions, as task closures do."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker reuses its copy, including any cache, across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default 64 MB batches have several off-heap copies."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, TEXT_BATCH_BYTES)


def record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch, casting ``large_binary`` to ``binary`` because Spark expects 32-bit offsets."""
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in columns.values()
    ]
    return pa.record_batch(
        [x.cast(pa.binary()) if x.type == pa.large_binary() else x for x in arrays],
        list(columns),
    )


def rebatch_by_text_size(
    batches: Batches, target_bytes: int = TEXT_BATCH_BYTES
) -> Batches:
    """Split batches so each has at most ``target_bytes`` of ``text``, excluding its last row. Texts are never split."""
    for batch in batches:
        bounds = run_offsets(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // target_bytes
        )
        yield from (
            batch.slice(start, length)
            for start, length in zip(bounds, np.diff(bounds), strict=False)
        )
    # Arrow's pool retains freed memory, which the worker's next task may need for numpy.
    pa.default_memory_pool().release_unused()


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches ``limit``."""
    buffer, total = [], 0
    for item in items:
        buffer.append(item)
        total += size_of(item)
        if total >= limit:
            yield buffer
            buffer, total = [], 0
    if buffer:
        yield buffer


def partition_by_block(df: DataFrame, block_col: str) -> DataFrame:
    """Assign numbered blocks round-robin to ``task`` partitions, avoiding the skew of hash partitioning."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "task", F.pmod(block_col, F.lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, "task")


def map_blocks(
    df: DataFrame,
    block_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each numbered block as a single batch. The caller must keep blocks small."""

    def process_block(table: pa.Table) -> pa.Table:
        return pa.table(func(table_to_batch(table)))

    return (
        partition_by_block(df, block_col)
        .groupBy("task", block_col)
        .applyInArrow(process_block, schema)
    )


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch rows already sorted by ``key`` so that no group spans batches. The caller must keep groups small."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[Batches, np.ndarray], None],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum fixed-shape arrays across tasks. ``accumulate`` adds a task's rows to that task's array in place."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        accumulate(batches, sums)
        indices = np.flatnonzero(sums)
        yield record_batch(place=indices, value=sums.reshape(-1)[indices])

    summed = (
        df.mapInArrow(compute_partial_sums, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.reshape(-1)[summed[0].to_numpy()] = summed[1].to_numpy()
    return total
