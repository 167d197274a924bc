"""Corpus table readers and transformations shared by several operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.spans import Spans, distinct
from tillroll.llm.tasks import (
    Batches,
    batch_by_size,
    limit_arrow_batch_bytes,
    record_batch,
    rebatch_by_text_size,
)
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import repartition_if_needed, table_path

# Number of partial word counts a task buffers and pre-aggregates before the shuffle.
_MAX_PARTIAL_COUNTS = 1_200_000


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is a single small file."""
    return repartition_if_needed(
        read_corpus(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    limit_arrow_batch_bytes(docs.sparkSession)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select(
        F.col("doc_id").cast("bigint"), text.alias("text"), *extra_columns
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. A null ID is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(salt: str, seed: int) -> Column:
    """Hash ``doc_id`` to a uniform value in the open interval (0, 1), so task retries are deterministic."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt} {seed}"), "doc_id"), 12) + 0.5
    ) / 2.0**52


def sample_doc_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Deterministically sample up to ``max_ids`` distinct IDs. The result is bounded, so it can be broadcast."""
    ids = df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    sample_key = uniform("sample", 0)
    return (
        ids.filter(sample_key * ids.count() < 2 * max_ids)
        .orderBy(sample_key)
        .limit(max_ids)
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Remove ``excluded_ids`` from ``docs`` with a null-safe anti join on ``doc_id``, keeping all columns.

    The size of the ID set is checked first. If it is small enough to broadcast, no text is shuffled.
    """
    return _filter_by_ids(docs, excluded_ids, "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``selected_ids`` and deduplicate deterministically by ``doc_id`` and text."""
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return (
        _filter_by_ids(docs, selected_ids, "left_semi")
        .groupBy("doc_id", F.sha2("row.text", 256))
        .agg(min_hash_row)
        .select("row.*")
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    id_counts = ids.groupBy("doc_id").agg(F.count("*").alias("rows"))
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, id_counts, ["doc_id"], "rows", how)


def count_words(texts: DataFrame, tokenizer: Callable[[pa.Array], Spans]) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``group``. Input rows need ``text`` and a small integer ``group``."""

    def count_per_batch(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            for group in batch["group"].unique():
                words = tokenizer(batch["text"].filter(pc.equal(batch["group"], group)))
                _, unique_indices, inverse_indices = distinct(words)
                groups = pa.repeat(group, len(unique_indices))
                yield record_batch(
                    group=groups,
                    word=words.strings(unique_indices),
                    count=np.bincount(inverse_indices),
                )

    def count_per_partition(batches: Batches) -> Batches:
        for count_batches in batch_by_size(
            count_per_batch(batches), len, _MAX_PARTIAL_COUNTS
        ):
            by_word = pa.Table.from_batches(count_batches).group_by(
                ["group", "word"], use_threads=False
            )
            yield from by_word.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            ).to_batches()

    partial_counts = texts.select("group", "text").mapInArrow(
        count_per_partition, "group int, word binary, count bigint"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("count").alias("count"))
