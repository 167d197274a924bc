"""Frequent itemset mining by level-wise support counting on bitmaps (Agrawal and Shafer 1996, Zaki 2000).

Rows are materialized once, in blocks with one bitmap per item. Each level's frequent itemsets are joined to the
blocks in chunks, and each task counts their extensions by intersecting bitmaps. Rows are never exploded into pairs or
subsets, and no level is collected to the driver. FP-growth would hold all rows containing an item in one task's memory.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.partitioning import get_shuffle_partitions
from tillroll.storage.scratch import materialize

# Approximate number of itemsets extended together in one chunk.
PREFIXES_PER_CHUNK = 5_000


def find_frequent_itemsets(
    rows: DataFrame, items_col: str, min_count: int, max_size: int | None = None
) -> DataFrame:
    """Return each non-empty itemset in at least ``min_count`` rows, as a sorted ``subset`` with its exact ``count``.

    ``items_col`` must be an array of distinct non-null strings. ``rows`` is scanned twice, so materialize it first.
    """
    is_frequent = F.col("count") >= min_count
    singletons = (
        rows.select(F.explode(items_col).alias("element"))
        .groupBy(F.array("element").alias("subset"))
        .count()
    )
    levels = [materialize(singletons.filter(is_frequent))]
    blocks = rows.select(items_col).mapInArrow(
        _encode_bitmaps, "elements array<string>, bitmaps binary"
    )
    blocks = materialize(
        blocks.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
    )
    while len(levels) != max_size and (num_prefixes := levels[-1].count()):
        levels.append(
            materialize(
                _count_candidate_itemsets(blocks, levels[-1], num_prefixes).filter(
                    is_frequent
                )
            )
        )
    return reduce(DataFrame.union, levels)


def _count_candidate_itemsets(
    blocks: DataFrame, prefixes: DataFrame, count: int
) -> DataFrame:
    """Count support for each occurring itemset that extends one of the ``count`` prefixes by a later-sorting item."""
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    num_chunks = ceil(count / PREFIXES_PER_CHUNK)
    chunks = prefixes.groupBy(
        F.pmod(F.xxhash64("subset"), F.lit(num_chunks)).alias("chunk")
    ).agg(F.sort_array(F.collect_list("subset")).alias("prefixes"))
    # Cross join chunks with blocks. The blocks are salted so that even a single chunk is spread across all tasks.
    num_salts = ceil(num_partitions / num_chunks)
    chunk_tiles = F.sequence(
        F.col("chunk") * num_salts, F.col("chunk") * num_salts + num_salts - 1
    )
    block_tiles = F.sequence(
        F.pmod("block", F.lit(num_salts)),
        F.lit(num_chunks * num_salts - 1),
        F.lit(num_salts),
    )
    sides = (
        chunks.withColumn("tile", F.explode(chunk_tiles)),
        blocks.withColumn("tile", F.explode(block_tiles)),
    )
    counts = (
        DataFrame.join(
            *(side.repartition(num_partitions, "tile") for side in sides), "tile"
        )
        .mapInArrow(
            _count_extensions,
            "chunk bigint, prefix_no bigint, element string, count bigint",
        )
        .groupBy("chunk", "prefix_no", "element")
        .agg(F.sum("count").alias("count"))
    )
    indexed_prefixes = chunks.select(
        "chunk", F.posexplode("prefixes").alias("prefix_no", "prefix")
    )
    itemset = F.array_append("prefix", F.col("element")).alias("subset")
    return counts.join(indexed_prefixes, ["chunk", "prefix_no"]).select(
        itemset, "count"
    )


def _encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch as one block: its sorted distinct items, each with a bitmap of the rows that contain it."""
    for batch in batches:
        flat_items = batch.column(0).flatten()
        row_indices = pc.list_parent_indices(batch.column(0)).to_numpy()
        if len(items := pc.unique(flat_items).sort()):
            bitmaps = np.zeros((len(items), batch.num_rows // 64 + 1), np.uint64)
            masks = np.uint64(1) << (row_indices % 64).astype(np.uint64)
            np.bitwise_or.at(
                bitmaps,
                (pc.index_in(flat_items, items).to_numpy(), row_indices // 64),
                masks,
            )
            yield pa.record_batch(
                {"elements": [items.to_pylist()], "bitmaps": [bitmaps.tobytes()]}
            )


def _count_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        items = tile["elements"].values
        prefixes = tile["prefixes"].values
        bitmaps = np.frombuffer(tile["bitmaps"].as_py(), np.uint64).reshape(
            len(items), -1
        )
        item_ids = (
            pc.index_in(prefixes.flatten(), items)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(prefixes), -1)
        )
        prefix_ids = np.flatnonzero(item_ids.min(axis=1) >= 0)
        prefix_ids = prefix_ids[np.argsort(item_ids[prefix_ids, -1])]
        prefix_bitmaps = reduce(
            np.bitwise_and, (bitmaps[column] for column in item_ids[prefix_ids].T)
        )
        counts = np.zeros((len(prefix_ids), len(items)), np.int64)
        for item_idx, prefix_end in enumerate(
            np.searchsorted(item_ids[prefix_ids, -1], np.arange(len(items)))
        ):
            counts[:prefix_end, item_idx] = np.bitwise_count(
                prefix_bitmaps[:prefix_end] & bitmaps[item_idx]
            ).sum(axis=1)
        rows, item_idx = np.nonzero(counts)
        arrays = [
            pa.repeat(tile["chunk"], len(rows)),
            prefix_ids[rows],
            items.take(item_idx),
            counts[rows, item_idx],
        ]
        yield pa.record_batch(arrays, ["chunk", "prefix_no", "element", "count"])
