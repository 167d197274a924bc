"""Exact top-k inner product search with pivot-table pruning (based on LAESA; Micó, Oncina and Vidal 1994).

Distances from every vector to a set of pivots are precomputed. By the triangle inequality, the distance between two
vectors is at least the difference between their distances to any pivot. Since 2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2,
the largest such difference gives an upper bound on their inner product. Candidates are evaluated in descending bound
order until the next bound is below the k-th best score. Pruning is effective on clustered data but rarely helps on
uniform noise.

Queries and candidates are partitioned into blocks. Each pair of blocks (a tile) is searched independently and
yields up to k rows per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import to_lists
from tillroll.llm.corpus import read_corpus
from tillroll.llm.tasks import Batches, map_blocks
from tillroll.llm.vectors import (
    as_matrix,
    choose_block_count,
    count_and_width,
    sample_query_vectors,
    filter_finite_vectors,
    top_k_per_query,
)

# Number of rows sampled for pivot selection. The choice of pivots affects performance only, not results.
PIVOT_SAMPLE_SIZE = 1024
# Target number of vector components per block (rows times dimensions).
BLOCK_COMPONENTS = 1 << 20
# Every bound is relaxed by this tolerance, which exceeds the relative error of a float32 distance.
_ROUNDING_TOLERANCE = 1e-6


class PivotTable:
    """A block of integer vectors, with one row of pivot ``distances`` per vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = _squares(vectors)
        self._farthest = distances.max(initial=0)

    def upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        min_distances = (
            np.abs(self._by_pivot - distances[:, None])
            .max(axis=0, initial=0)
            .astype(np.float64)
        )
        min_distances = np.maximum(
            min_distances
            - _ROUNDING_TOLERANCE * (self._farthest + distances.max(initial=0)),
            0,
        )
        return (
            (self._squares + _squares(query)) * (1 + _ROUNDING_TOLERANCE)
            - min_distances * min_distances
        ) / 2

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` IDs and scores, excluding self-matches, and the number of rows evaluated."""
        bounds = self.upper_bounds(query, distances)
        pending_rows = np.argsort(-bounds)
        pending_rows = pending_rows[self._ids[pending_rows] != query_id]
        ids = scores = np.empty(0, np.int64)
        num_evaluated = 0
        while len(pending_rows):
            rows, pending_rows = np.split(pending_rows, [max(4 * k, num_evaluated)])
            num_evaluated += len(rows)
            products = self._vectors.take(rows, axis=0) @ query
            if len(ids) == k:
                rows = rows[products >= scores[-1]]
                products = products[products >= scores[-1]]
            ids = np.concatenate([ids, self._ids[rows]])
            scores = np.concatenate([scores, products])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            pending_rows = pending_rows[bounds[pending_rows] >= scores[-1]]
        return ids, scores, num_evaluated


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, scale: int, pivots: int = 32
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantised to
    floor(``scale`` * x), so scores are exact. A vector whose norm could overflow a 64-bit score raises an error.
    Ties go to the smaller ``vec_id``, and self-matches are excluded. Rows with null or non-finite values are dropped,
    and shorter vectors are zero-padded. Rows are not deduplicated. The result is empty if either input is empty.
    """
    queries = _quantise_vectors(queries, scale)
    candidates = _quantise_vectors(candidates, scale)
    (query_count, query_dim), (candidate_count, dim) = count_and_width(
        queries
    ), count_and_width(candidates)
    dim = max(dim, query_dim)
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE_SIZE).toArrow()
    pivot_vectors = choose_pivots(
        as_matrix(sample["embedding"].combine_chunks(), dim), pivots
    )

    def add_pivot_distances(batches: Batches) -> Batches:
        for batch in batches:
            distances = pivot_distances(
                as_matrix(batch["embedding"], dim), pivot_vectors
            )
            yield batch.append_column("distances", to_lists(distances))

    rows_per_block = max(1, BLOCK_COMPONENTS // dim)
    block_counts = {
        "query_block": max(1, ceil(query_count / rows_per_block)),
        "candidate_block": choose_block_count(
            candidates.sparkSession, candidate_count, rows_per_block
        ),
    }

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return (
            df.mapInArrow(
                add_pivot_distances,
                "vec_id bigint, embedding array<bigint>, distances array<float>",
            )
            .withColumn("is_query", F.lit(block_col == "query_block"))
            .withColumn(
                block_col, F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col]))
            )
            .withColumn(
                other_block_col,
                F.explode(
                    F.sequence(
                        F.lit(0),
                        F.lit(block_counts[other_block_col] - 1).cast("bigint"),
                    )
                ),
            )
            .withColumn(
                "tile",
                F.col("query_block") * block_counts["candidate_block"]
                + F.col("candidate_block"),
            )
            .drop(*block_counts)
        )

    def search_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        vectors = as_matrix(tile["embedding"], dim)
        columns = (
            tile["vec_id"].to_numpy(),
            vectors,
            as_matrix(tile["distances"], len(pivot_vectors)),
        )
        table = PivotTable(*(column[~is_query] for column in columns))
        results = [np.empty((3, 0), np.int64)]
        for query_id, query, distances in zip(
            *(column[is_query] for column in columns), strict=True
        ):
            ids, scores, _ = table.search(query_id, query, distances, k)
            results.append([np.full(len(ids), query_id), ids, scores])
        return pa.record_batch(
            list(np.hstack(results)), ["query_id", "vec_id", "score"]
        )

    tiles = replicate_to_tiles(queries, *block_counts).union(
        replicate_to_tiles(candidates, *reversed(block_counts))
    )
    return top_k_per_query(
        map_blocks(
            tiles, "tile", search_tile, "query_id bigint, vec_id bigint, score bigint"
        ),
        k,
    )


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner product matches for every fiftieth embedding, quantising components to 1/256."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(
        sample_query_vectors(embeddings), embeddings, k=5, scale=256
    )


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-point sampling: each is the row farthest from the mean and all earlier pivots."""
    if len(sample) <= count:
        return sample
    pivots = []
    min_squared_distances = _squares(sample - sample.mean(axis=0))
    for _ in range(count):
        pivots.append(sample[min_squared_distances.argmax()])
        min_squared_distances = np.minimum(
            min_squared_distances, _squares(sample - pivots[-1])
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    if _squares(vectors).max(initial=0) >= 2.0**63:
        raise OverflowError("inner products at this scale may not fit into 64 bits")
    distances = np.empty((len(vectors), len(pivots)), np.float32)
    for column, pivot in zip(distances.T, pivots, strict=True):
        column[:] = np.sqrt(_squares(vectors - pivot))
    return distances


def _quantise_vectors(rows: DataFrame, scale: int) -> DataFrame:
    return filter_finite_vectors(rows).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale))
    )


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)
