"""Parquet storage for tokenised documents, laid out so that a trainer can read only the tokens or metadata it needs.

``documents/`` has one file per shard. Shards and their rows are sorted by ``doc_id``, and each row holds an array of
token ids. Row groups and pages are small and indexed, so a filter on ``doc_id`` or on the offset within a shard decodes
only the matching pages. ``shards/`` records each shard's global token offset; it is written last.
"""

import zlib
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_lists, lengths_to_offsets, to_lists
from tillroll.llm.corpus import read_corpus, select_texts
from tillroll.llm.tasks import (
    Batches,
    record_batch,
    broadcast_model,
    rebatch_by_text_size,
)
from tillroll.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, get_vocabulary_path
from tillroll.storage.scratch import scratch_path

_DOCUMENT_SCHEMA = (
    "doc_id bigint, shard int, shard_from bigint, shard_to bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for storing token ids. The other columns are ascending and always delta-encoded."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 1024**2
    page_rows: int = 64
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 8),
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Encode the full ``text`` of each row of ``docs`` and write a new token store at ``path``.

    Null or empty text encodes to just the end token. Null ``doc_id`` values sort first. Rows with duplicate ids are all
    stored, ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_model(spark, encoder)

    def encode(batches: Batches) -> Batches:
        shard_offset = 0
        for batch in rebatch_by_text_size(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            yield record_batch(
                doc_id=batch["doc_id"],
                shard=batch["shard"],
                shard_from=shard_offset + offsets[:-1],
                shard_to=shard_offset + offsets[1:],
                ids=to_lists(ids.view(np.int32), offsets),
            )
            shard_offset += len(ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode, _DOCUMENT_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.max("shard_to").alias("shard_tokens"))
    )
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens")
    shard_sizes.select(
        "shard", start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each stored document.

    Filters on ``doc_id`` are pushed down to the page indexes, and the ``ids`` column is pruned unless selected.
    """
    return _with_global_offsets(_read_documents(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_tokens``, but clipped to the token range ``[start, stop)``. Pages outside it are not decoded."""
    shards = _read_shards(spark, path).filter(F.col("shard_start") < stop)
    shards = shards.filter(F.col("shard_start") + F.col("shard_tokens") > start)
    first, last = shards.agg(F.min(F.struct("*")), F.max(F.struct("*"))).first()
    if first is None or start >= stop:
        return read_tokens(spark, path).limit(0)
    shard = F.col("shard")
    conditions = [
        shard.between(first.shard, last.shard),
        (shard > first.shard) | (F.col("shard_to") > start - first.shard_start),
        (shard < last.shard) | (F.col("shard_from") < stop - last.shard_start),
    ]
    begin = F.greatest("start", F.lit(start))
    end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    ids = F.slice(
        "ids", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")
    )
    overlapping = _with_global_offsets(
        reduce(DataFrame.where, conditions, _read_documents(spark, path)), shards
    )
    return overlapping.select(
        "doc_id",
        begin.alias("start"),
        (end - begin).alias("n_tokens"),
        ids.alias("ids"),
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the corpus as token ids, then read it back to report each document's offset, token count and checksum."""
    path = output or scratch_path(spark, "tokens")
    write_tokens(
        read_corpus(spark, data_dir, "documents"),
        path,
        Encoder(get_vocabulary_path("word_bpe_49k.json"), 2),
    )

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, lengths = from_lists(batch["ids"])
            checksums = [
                zlib.crc32(ids[start:end].astype(TOKEN_ID_DTYPE))
                for start, end in pairwise(lengths_to_offsets(lengths))
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_tokens(spark, path).mapInArrow(compute_checksums, schema)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard index. It has one row per writer task, so it is small enough to broadcast."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    start = F.col("shard_start") + F.col("shard_from")
    n_tokens = F.col("shard_to") - F.col("shard_from")
    joined = documents.join(F.broadcast(shards), "shard")
    return joined.select(
        "doc_id", start.alias("start"), n_tokens.alias("n_tokens"), "ids"
    )
