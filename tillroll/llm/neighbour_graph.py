"""Build a cosine k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li 2011).

A neighbour of a neighbour is likely to be a neighbour. In each pass, every node is the ``host`` of a local join whose
candidates are its neighbours and its nearest reverse neighbours. The candidates' vectors are joined to the host and
compared pairwise, and each node keeps its best matches. Every pass ends with a reliable checkpoint that replaces the
previous one.

A node is a distinct vector identified by its hash, so duplicates collapse into one node. A host has at most twice
``degree`` candidates, regardless of its in-degree. Nodes are partitioned into shards of bounded size, and a vector is
shuffled to a shard only once, even if it has several hosts there.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    positions_in_runs,
    to_binary,
    to_lists,
)
from tillroll.llm.tasks import Batches, map_blocks, record_batch
from tillroll.llm.vectors import (
    as_matrix,
    choose_block_count,
    count_and_width,
    filter_finite_vectors,
)
from tillroll.operators.ordering import top_n_per_group
from tillroll.storage.scratch import IterationCheckpointer, materialize

# Approximate memory limit for the candidate vectors of one shard.
SHARD_BYTES = 32 * 1024**2
# Maximum number of neighbour updates that a node receives from one host.
_MAX_CANDIDATES = 8
_NO_THRESHOLD = -2.0
_NEIGHBOUR_LIST_SCHEMA = (
    "node bigint, code binary, near array<bigint>, cosines array<float>"
)


@dataclass(frozen=True)
class NNDescentConfig:
    """Each node keeps ``degree`` neighbours. Iteration stops once a pass replaces at most a ``tolerance`` fraction."""

    degree: int = 32
    tolerance: float = 0.1
    max_passes: int = 20


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` holds each ``node`` with its ``shard``, ``code`` and ``links``. ``rows`` maps input rows to nodes."""

    nodes: DataFrame
    rows: DataFrame
    shards: int
    width: int


def assign_node_ids(vectors: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors and add each embedding's hash as ``node``."""
    nonzero = filter_finite_vectors(vectors).where(
        F.exists("embedding", lambda component: component != 0)
    )
    return nonzero.withColumn("node", F.xxhash64("embedding"))


def initialise_nodes(rows: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` with empty neighbour lists and its ``code``, a float16 unit vector (enough for search)."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            vectors = as_matrix(
                batch["embedding"],
                max(width, batch["embedding"].value_lengths().to_numpy().max()),
            )
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield record_batch(
                node=batch["node"],
                code=to_binary(vectors[:, :width].astype(np.float16)),
            )

    empty_lists = {
        "near": F.array().cast("array<bigint>"),
        "cosines": F.array().cast("array<float>"),
    }
    return rows.mapInArrow(encode, "node bigint, code binary").withColumns(empty_lists)


def decode(codes: pa.Array) -> np.ndarray:
    """Decode and renormalise the vectors. In a tight cluster, rounding errors in the norms would dominate the angles."""
    vectors = (
        from_binary(codes, np.float16)[0].reshape(len(codes), -1).astype(np.float32)
    )
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float16).tiny
    )


def build_neighbour_graph(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index every (``vec_id``, ``embedding``) row with a finite, non-zero vector. Short vectors are zero-padded."""
    spark = vectors.sparkSession
    rows = assign_node_ids(vectors)
    distinct_nodes = materialize(
        rows.select("node", "embedding").dropDuplicates(["node"])
    )
    node_count, width = count_and_width(distinct_nodes)
    shards = choose_block_count(
        spark, node_count, max(1, SHARD_BYTES // (4 * config.degree * width))
    )

    # Seed the neighbour lists by assigning each node to a few random hosts.
    hosts_per_node = ceil(config.degree / _MAX_CANDIDATES)
    host_count = max(1, node_count * hosts_per_node // (2 * config.degree))
    host = F.explode(
        F.array(
            *(
                F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(host_count))
                for salt in range(hosts_per_node)
            )
        )
    )
    candidates = distinct_nodes.select(
        host.alias("host"), "node", F.lit(True).alias("is_new")
    )
    graph = initialise_nodes(distinct_nodes, width)
    with IterationCheckpointer() as checkpointer:
        for _ in range(config.max_passes):
            graph = checkpointer.store(
                _run_descent_pass(graph, candidates, shards, config.degree)
            )
            candidates = _get_local_join_candidates(graph, config.degree)
            update_count = (
                graph.agg(F.sum(F.size(F.array_remove("is_new", False)))).first()[0]
                or 0
            )
            if update_count <= config.tolerance * config.degree * node_count:
                break

        links = (
            candidates.groupBy("host")
            .agg(F.collect_set("node").alias("links"))
            .withColumnRenamed("host", "node")
        )
        linked = graph.join(links, "node", "left").withColumn(
            "links", F.coalesce("links", "near")
        )
        nodes = linked.select(get_shard_id("node", shards), "node", "code", "links")
        return NeighbourGraph(materialize(nodes), rows, shards, width)


def get_shard_id(node: str | Column, shards: int) -> Column:
    return F.pmod(node, F.lit(shards)).alias("shard")


def admission_threshold(k: int) -> Column:
    """Return the cosine similarity that a node must exceed to enter a top-``k`` neighbour list."""
    return F.coalesce(
        F.get("cosines", k - 1), F.lit(_NO_THRESHOLD).cast("float")
    ).alias("bar")


def top_k_distinct_indices(
    rows: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest nodes, ordered by row and then by descending cosine.

    If a node is repeated within a row, its first occurrence is used.
    """
    distinct_idx = np.flatnonzero(
        ~pd.Index(rows << 32 | pd.factorize(nodes)[0]).duplicated()
    )
    # Positive floats sort like their bit patterns. A few bits of the node id break ties regardless of input order.
    distances = (3 - cosines[distinct_idx]).astype(np.float32).view(
        np.int32
    ) - np.float32(1.5).view(np.int32)
    sorted_idx = distinct_idx[
        np.argsort(
            rows[distinct_idx] << 40
            | distances.astype(np.int64) << 16
            | nodes[distinct_idx] >> 48 & 0xFFFF
        )
    ]
    return sorted_idx[positions_in_runs(rows[sorted_idx]) < k]


def _get_local_join_candidates(graph: DataFrame, degree: int) -> DataFrame:
    edges = graph.select("node", F.inline(F.arrays_zip("near", "cosines", "is_new")))
    incoming = top_n_per_group(
        edges, ["near"], [F.desc("cosines"), F.col("node")], degree
    )
    bidirectional_edges = edges.select("node", "near", "is_new").union(
        incoming.select("near", "node", "is_new")
    )
    return bidirectional_edges.toDF("host", "node", "is_new")


def _run_descent_pass(
    graph: DataFrame, candidates: DataFrame, shards: int, degree: int
) -> DataFrame:
    """Run one pass: join candidates to their vectors, compare them per host and merge the updates into the graph."""
    host_lists = [
        F.collect_list(F.when(F.col("is_new") == is_new, F.col("host")))
        for is_new in (True, False)
    ]
    by_node_and_shard = candidates.repartition("node").groupBy(
        "node", get_shard_id("host", shards)
    )
    shard_candidates = by_node_and_shard.agg(
        host_lists[0].alias("new_hosts"), host_lists[1].alias("old_hosts")
    ).join(graph.select("node", "code", admission_threshold(degree)), "node")
    updates = map_blocks(shard_candidates, "shard", _local_join, _NEIGHBOUR_LIST_SCHEMA)
    neighbour_lists = (
        graph.select(updates.columns)
        .union(updates)
        .select("*", get_shard_id("node", shards))
    )
    return map_blocks(
        neighbour_lists,
        "shard",
        lambda shard: _merge_neighbour_lists(shard, degree),
        f"{_NEIGHBOUR_LIST_SCHEMA}, is_new array<boolean>",
    )


def _local_join(visitors: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each host's candidates in a shard and return each node's matches above its threshold (column ``bar``).

    Pairs in which neither candidate is new are skipped, since they were compared in an earlier pass.
    """
    visitors = visitors.sort_by("node")
    nodes = visitors["node"].to_numpy()
    vectors = decode(visitors["code"])
    thresholds = visitors["bar"].to_numpy()
    hosts, host_counts = from_lists(
        pa.concat_arrays([visitors["new_hosts"], visitors["old_hosts"]])
    )
    assignments = pd.DataFrame(
        {
            "host": pd.factorize(hosts)[0],
            "guest": lengths_to_row_indices(host_counts) % len(nodes),
        }
    )
    assignments = assignments.drop_duplicates().sort_values(["host", "guest"])
    coords = assignments["host"].to_numpy(), positions_in_runs(
        assignments["host"].to_numpy()
    )
    candidates = np.full((coords[0].max() + 1, coords[1].max() + 1), -1)
    is_new = np.zeros(candidates.shape, bool)
    candidates[coords], is_new[coords] = (
        assignments["guest"],
        assignments.index < host_counts[: len(nodes)].sum(),
    )

    updates = []
    for chunk in np.array_split(np.arange(len(candidates)), ceil(len(candidates) / 64)):
        is_valid = candidates[chunk] >= 0
        chunk_is_new = is_new[chunk]
        chunk_vectors = vectors[candidates[chunk]]
        cosines = chunk_vectors @ np.ascontiguousarray(chunk_vectors.mT)
        skip_mask = ~(chunk_is_new[:, :, None] | chunk_is_new[:, None, :]) | np.eye(
            candidates.shape[1], dtype=bool
        )
        cosines[skip_mask | ~is_valid[:, None, :]] = _NO_THRESHOLD
        kth_cosines = np.sort(cosines)[:, :, -min(_MAX_CANDIDATES, candidates.shape[1])]
        min_cosines = np.where(
            is_valid,
            np.maximum(kth_cosines, np.nextafter(thresholds[candidates[chunk]], 2)),
            np.inf,
        )
        flat_idx = np.flatnonzero(cosines >= min_cosines[:, :, None])
        flat_idx = flat_idx[
            positions_in_runs(flat_idx // candidates.shape[1]) < _MAX_CANDIDATES
        ]
        host, left, right = np.unravel_index(flat_idx, cosines.shape)
        updates.append(
            (
                candidates[chunk][host, left],
                nodes[candidates[chunk][host, right]],
                cosines.take(flat_idx),
            )
        )
    rows, neighbours, cosines = map(np.concatenate, zip(*updates, strict=True))
    top_idx = top_k_distinct_indices(rows, neighbours, cosines, 2 * _MAX_CANDIDATES)
    counts = np.bincount(rows[top_idx], minlength=len(nodes))
    list_columns = {
        "near": to_lists(neighbours[top_idx], lengths_to_offsets(counts)),
        "cosines": to_lists(cosines[top_idx], lengths_to_offsets(counts)),
    }
    return record_batch(
        node=nodes, code=pa.nulls(len(nodes), pa.binary()), **list_columns
    ).filter(counts > 0)


def _merge_neighbour_lists(batch: pa.RecordBatch, degree: int) -> pa.RecordBatch:
    """Merge each node's current list (the row with a ``code``) with its updates, keeping the ``degree`` nearest."""
    current = batch.filter(batch["code"].is_valid())
    batch = pa.concat_batches([current, batch.filter(batch["code"].is_null())])
    (neighbours, lengths), (cosines, _) = from_lists(batch["near"]), from_lists(
        batch["cosines"]
    )
    rows = np.repeat(
        pd.Index(current["node"].to_numpy()).get_indexer(batch["node"].to_numpy()),
        lengths,
    )
    top_idx = top_k_distinct_indices(rows, neighbours, cosines, degree)
    offsets = lengths_to_offsets(np.bincount(rows[top_idx], minlength=len(current)))
    return record_batch(
        node=current["node"],
        code=current["code"],
        near=to_lists(neighbours[top_idx], offsets),
        cosines=to_lists(cosines[top_idx], offsets),
        is_new=to_lists(top_idx >= lengths[: len(current)].sum(), offsets),
    )
