"""Helpers shared by both vector search implementations."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_lists
from tillroll.operators.ordering import top_n_per_group

# Blocks with fewer rows do not justify the overhead of a separate task.
_MIN_BLOCK_SIZE = 256


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles) where both are non-null and all components are finite."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < np.inf)
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def sample_query_vectors(df: DataFrame) -> DataFrame:
    """Return a deterministic sample of rows to use as queries when searching a table against itself."""
    return df.filter(F.col("vec_id") % 50 == 0)


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 1


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def choose_block_count(spark: SparkSession, num_rows: int, max_block_size: int) -> int:
    """Return a block count that respects ``max_block_size`` and, given enough rows, provides a block per core."""
    return max(
        1,
        ceil(num_rows / max_block_size),
        min(spark.sparkContext.defaultParallelism, num_rows // _MIN_BLOCK_SIZE),
    )


def top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows per query, breaking ties by ascending ``vec_id``."""
    top_k = top_n_per_group(scored, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return top_k.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")
