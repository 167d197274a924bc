"""Batched approximate nearest-neighbour search by cosine similarity, using greedy beam search on the neighbour graph.

Each query keeps a beam of the nearest nodes seen so far. Each hop requests scores from the shards for the neighbours
of newly admitted nodes, and the search stops when none of them enters the beam. The admission threshold never
decreases, so no visited set is needed. Nothing is broadcast or collected. The final beam is reranked using the
original vectors.
"""

import warnings
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    is_run_start,
    to_binary,
    to_lists,
)
from tillroll.llm.corpus import read_corpus
from tillroll.llm.exact_search import top_inner_products
from tillroll.llm.neighbour_graph import (
    NeighbourGraph,
    admission_threshold,
    top_k_distinct_indices,
    build_neighbour_graph,
    decode,
    assign_node_ids,
    get_shard_id,
    initialise_nodes,
)
from tillroll.llm.tasks import Batches, partition_by_block, map_blocks, record_batch
from tillroll.llm.vectors import (
    choose_block_count,
    sample_query_vectors,
    top_k_per_query,
)
from tillroll.operators.ordering import top_n_per_group
from tillroll.storage.scratch import IterationCheckpointer, materialize

# Sufficient for 50,000 random 64-dimensional vectors. Real embeddings need a narrower beam; tune it with ``recall``.
BEAM_WIDTH = 160
# Maximum beam width. At this width, a block of beams and their shard responses still fits in one task.
WIDEST_BEAM = 2_560
# Validation sample size and target recall. The target is three standard errors above 0.9.
CHECKED_QUERIES, LEAST_RECALL = 256, 0.93
# Tolerance for treating cosine similarities as tied, and the fixed-point scale of the exact search.
_TIE, _EXACT_SCALE = 1e-6, 2**30
# Number of queries whose beams are updated together.
QUERY_BLOCK_SIZE = 64
# Entry points are the best of ENTRY_NODES nodes in each of ENTRY_SHARDS shards, plus the query's own node, if any.
ENTRY_NODES, ENTRY_SHARDS = 64, 4
# Total beam slots per wave of queries: WAVE_PLACES, or PLACES_PER_NODE per graph node if that is larger.
WAVE_PLACES, PLACES_PER_NODE = 1_000_000, 8
_REQUEST_BATCH_SIZE = 64
# Adjacency lists are packed as binary with this dtype, so Spark copies them in bulk rather than per element.
_LINK_DTYPE = ">i8"
_BEAM_SCHEMA = (
    "node bigint, code binary, near array<bigint>, cosines array<float>, "
    "questions array<struct<shard bigint, asked binary>>"
)


def find_nearest_neighbours(
    queries: DataFrame, graph: NeighbourGraph, k: int, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``; other columns are ignored. A wider ``beam`` improves recall.
    Ties are broken by ascending ``vec_id``, and self-matches are excluded. Zero vectors and rows with null or
    non-finite values are skipped. Duplicate rows count once. The result is empty if either input is empty.
    """
    queries, beam = assign_node_ids(queries).dropDuplicates(["vec_id", "node"]), max(
        beam, k + 1
    )
    unique_queries = materialize(
        queries.select("node", "embedding").dropDuplicates(["node"])
    )
    num_queries = unique_queries.count()
    # Search in waves: each hop shuffles data per beam slot, and both query count and beam width grow with the table.
    num_waves = max(
        1,
        ceil(
            num_queries * beam / max(WAVE_PLACES, PLACES_PER_NODE * graph.nodes.count())
        ),
    )
    num_blocks = choose_block_count(
        queries.sparkSession, ceil(num_queries / num_waves), QUERY_BLOCK_SIZE
    )
    query_waves = (
        unique_queries.where(F.pmod(F.xxhash64("node"), F.lit(num_waves)) == wave_id)
        for wave_id in range(num_waves)
    )
    # Rerank only the top of the beam: quantisation error can swap close neighbours, but rarely distant ones.
    candidates = reduce(
        DataFrame.union,
        (_search(wave, graph, beam, num_blocks, 8 * (k + 1)) for wave in query_waves),
    )

    # Only a node's first k + 1 rows can be in the top k once the self-match is excluded.
    node_rows = top_n_per_group(
        graph.rows.dropDuplicates(["vec_id", "node"]),
        ["node"],
        [F.col("vec_id")],
        k + 1,
    )
    pairs = (
        queries.toDF("query_id", "sought", "node")
        .join(candidates, "node")
        .select("query_id", "sought", F.explode("near").alias("node"))
        .join(materialize(node_rows), "node")
        .where(F.col("vec_id") != F.col("query_id"))
    )
    norm_product = F.sqrt(_dot("sought", "sought")) * F.sqrt(
        _dot("embedding", "embedding")
    )
    cosine = F.try_divide(_dot("sought", "embedding"), norm_product)
    return top_k_per_query(pairs.select("query_id", "vec_id", cosine.alias("score")), k)


def recall(
    queries: DataFrame, graph: NeighbourGraph, k: int, beam: int = BEAM_WIDTH
) -> float | None:
    """Return recall@k against exact search for this ``beam`` width. A sample of the queries is sufficient."""
    return _compute_recall(
        _compute_exact_thresholds(assign_node_ids(queries), graph, k),
        find_nearest_neighbours(queries, graph, k, beam),
    )


def find_neighbours_at_recall(
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int,
    min_recall: float = LEAST_RECALL,
    beam: int = BEAM_WIDTH,
) -> DataFrame:
    """Run ``find_nearest_neighbours``, doubling the beam until ``CHECKED_QUERIES`` queries reach ``min_recall``.

    Recall at a fixed beam width drops as the table grows. Exact search is only used to measure recall; all results
    come from the graph. If ``WIDEST_BEAM`` still misses the target, its result is returned with a warning.
    """
    sample_queries = materialize(
        assign_node_ids(queries)
        .orderBy(F.xxhash64("vec_id"), "node")
        .limit(CHECKED_QUERIES)
    )
    thresholds = materialize(_compute_exact_thresholds(sample_queries, graph, k))
    trial_queries = queries
    while True:
        neighbours = materialize(find_nearest_neighbours(trial_queries, graph, k, beam))
        measured_recall = _compute_recall(
            thresholds,
            neighbours.join(F.broadcast(thresholds), "query_id", "left_semi"),
        )
        if measured_recall is None or measured_recall >= min_recall:
            break
        if beam >= WIDEST_BEAM:
            warnings.warn(
                f"a beam of {beam} has a recall of {measured_recall:.3f}; use a graph of higher degree",
                stacklevel=2,
            )
            break
        # The initial beam usually suffices. Wider beams are expensive, so evaluate them on the sample only.
        trial_queries = (
            sample_queries if sample_queries.count() == CHECKED_QUERIES else queries
        )
        beam = min(2 * beam, WIDEST_BEAM)
    return (
        neighbours
        if trial_queries is queries
        else find_nearest_neighbours(queries, graph, k, beam)
    )


def search_approximately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of every fiftieth embedding, using a graph of all embeddings."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_neighbours_at_recall(
        sample_query_vectors(embeddings), build_neighbour_graph(embeddings), k=5
    )


def _compute_exact_thresholds(
    queries: DataFrame, graph: NeighbourGraph, k: int
) -> DataFrame:
    """Return each query's exact neighbour count (``due``) and the lowest cosine similarity among them (``bar``)."""

    def normalise(rows: DataFrame) -> DataFrame:
        with_norm = rows.dropDuplicates(["vec_id", "node"]).withColumn(
            "length", F.sqrt(_dot("embedding", "embedding"))
        )
        unit_vector = F.zip_with(
            "embedding",
            F.array_repeat("length", F.size("embedding")),
            lambda x, norm: x / norm,
        )
        return materialize(with_norm.select("vec_id", unit_vector.alias("embedding")))

    ground_truth = top_inner_products(
        normalise(queries), normalise(graph.rows), k, _EXACT_SCALE
    )
    return ground_truth.groupBy("query_id").agg(
        F.count("*").alias("due"), (F.min("score") / _EXACT_SCALE**2).alias("bar")
    )


def _compute_recall(thresholds: DataFrame, found: DataFrame) -> float | None:
    """Return recall, counting ties with a true neighbour as hits, or None if there are no true neighbours."""
    hits = F.count_if(F.col("score") >= F.col("bar") - _TIE).alias("hits")
    by_query = (
        thresholds.join(found, "query_id", "left").groupBy("query_id", "due").agg(hits)
    )
    return by_query.agg(F.sum("hits") / F.sum("due")).first()[0]


def _search(
    queries: DataFrame,
    graph: NeighbourGraph,
    beam: int,
    num_blocks: int,
    num_candidates: int,
) -> DataFrame:
    """Run beam search and return each query's ``node`` with its top ``num_candidates`` nodes as ``near``."""
    advance = partial(_advance_beams, shards=graph.shards, beam=beam)
    with IterationCheckpointer() as checkpointer:
        beams = checkpointer.store(_start(queries, graph))
        while beams.where(F.size("questions") > 0).count():
            beams_and_responses = beams.drop("questions").unionByName(
                _query_shards(beams, graph, beam), allowMissingColumns=True
            )
            beams_and_responses = beams_and_responses.withColumn(
                "block", get_shard_id("node", num_blocks)
            )
            beams = checkpointer.store(
                map_blocks(beams_and_responses, "block", advance, _BEAM_SCHEMA)
            )
        return materialize(
            beams.select("node", F.slice("near", 1, num_candidates).alias("near"))
        )


def _start(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Initialise empty beams and their first requests. A request with no node IDs lets the shard pick entry points."""
    self_request = F.struct(
        get_shard_id("node", graph.shards),
        F.unhex(F.lpad(F.hex("node"), 16, "0")).alias("asked"),
    )
    entry_shards = (
        get_shard_id(F.xxhash64("node", F.lit(salt)), graph.shards)
        for salt in range(ENTRY_SHARDS)
    )
    requests = F.array(
        self_request,
        *(F.struct(shard, F.lit(b"").alias("asked")) for shard in entry_shards),
    )
    return initialise_nodes(queries, graph.width).withColumn(
        "questions", F.array_distinct(requests)
    )


class _Shard:
    def __init__(self, nodes: pa.RecordBatch):
        self._nodes = nodes.sort_by("node")
        self._places = pd.Index(self._nodes["node"].to_numpy())
        self._vectors = decode(self._nodes["code"])

    def answer(self, questions: pa.RecordBatch, most: int) -> pa.RecordBatch:
        """Return up to ``most`` of each request's nearest nodes above its admission threshold, with their links."""
        query_nodes, (requested_nodes, counts) = questions[
            "node"
        ].to_numpy(), _read_links(questions["asked"])
        entry_requests = np.flatnonzero(counts == 0)
        entry_indices = (
            (query_nodes[entry_requests, None] >> 20) + np.arange(ENTRY_NODES)
        ) % len(self._places)
        rows = np.concatenate(
            [lengths_to_row_indices(counts), np.repeat(entry_requests, ENTRY_NODES)]
        )
        node_indices = np.concatenate(
            [self._places.get_indexer(requested_nodes), entry_indices.ravel()]
        )
        cosines = np.einsum(
            "ij,ij->i", decode(questions["code"])[rows], self._vectors[node_indices]
        )
        eligible = np.flatnonzero(
            (node_indices >= 0) & (cosines > questions["bar"].to_numpy()[rows])
        )
        top_indices = eligible[
            top_k_distinct_indices(
                rows[eligible],
                self._places.to_numpy()[node_indices[eligible]],
                cosines[eligible],
                most,
            )
        ]
        matches = self._nodes.select(["node", "links"]).take(node_indices[top_indices])
        neighbour_ids, degrees = from_lists(matches["links"])
        links = to_binary(
            neighbour_ids.astype(_LINK_DTYPE), lengths_to_offsets(degrees)
        )
        return record_batch(
            node=query_nodes[rows[top_indices]],
            found=matches["node"],
            cosine=cosines[top_indices],
            links=links,
        )


def _query_shards(beams: DataFrame, graph: NeighbourGraph, beam: int) -> DataFrame:
    """Route requests to shards and return the responses. Each task holds one shard at a time and streams requests."""
    # Nodes are sharded at random, so each shard holds a roughly equal fraction of a beam.
    max_per_shard = min(beam, 4 + 2 * beam // graph.shards)

    def process_requests(batches: Batches) -> Batches:
        node_batches, shard_cache = [], {}
        for batch in batches:
            shard_ids, is_node = batch["shard"].to_numpy(), batch[
                "bar"
            ].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(shard_ids, is_node)), len(batch)]
            ):
                node_batches = [
                    node_batch
                    for node_batch in node_batches
                    if node_batch["shard"][0].as_py() == shard_ids[start]
                ]
                if is_node[start]:
                    node_batches.append(batch[start:end])
                elif node_batches:
                    if shard_ids[start] not in shard_cache:
                        shard_cache = {
                            shard_ids[start]: _Shard(pa.concat_batches(node_batches))
                        }
                    for offset in range(start, end, _REQUEST_BATCH_SIZE):
                        yield shard_cache[shard_ids[start]].answer(
                            batch[offset : min(end, offset + _REQUEST_BATCH_SIZE)],
                            max_per_shard,
                        )

    requests = beams.select(
        "node", "code", admission_threshold(beam), F.inline("questions")
    )
    nodes_and_requests = partition_by_block(
        graph.nodes.unionByName(requests, allowMissingColumns=True), "shard"
    )
    schema = "node bigint, found bigint, cosine float, links binary"
    return nodes_and_requests.sortWithinPartitions(
        "shard", F.col("bar").isNotNull()
    ).mapInArrow(process_requests, schema)


def _advance_beams(heard: pa.RecordBatch, shards: int, beam: int) -> pa.RecordBatch:
    """Merge shard responses into the beams and build requests for the neighbours of newly admitted nodes."""
    beams = heard.filter(heard["code"].is_valid())
    responses = heard.filter(heard["code"].is_null())
    (beam_nodes, beam_sizes), (beam_cosines, _) = from_lists(beams["near"]), from_lists(
        beams["cosines"]
    )
    rows = np.concatenate(
        [
            lengths_to_row_indices(beam_sizes),
            pd.Index(beams["node"].to_numpy()).get_indexer(
                responses["node"].to_numpy()
            ),
        ]
    )
    candidates = np.append(beam_nodes, responses["found"].to_numpy())
    cosines = np.append(beam_cosines, responses["cosine"].to_numpy())
    top_indices = top_k_distinct_indices(rows, candidates, cosines, beam)

    admitted = top_indices[top_indices >= len(beam_nodes)]
    links, degrees = _read_links(responses["links"].take(admitted - len(beam_nodes)))
    frontier = pd.DataFrame(
        {
            "row": np.repeat(rows[admitted], degrees),
            "shard": links % shards,
            "node": links,
        }
    )
    row, shard, node = (
        frontier.drop_duplicates(["row", "node"])
        .sort_values(["row", "shard"])
        .to_numpy()
        .T
    )
    run_starts = np.flatnonzero(is_run_start(row, shard))
    requests = record_batch(
        shard=shard[run_starts],
        asked=to_binary(node.astype(_LINK_DTYPE), np.append(run_starts, len(node))),
    )

    offsets = lengths_to_offsets(np.bincount(rows[top_indices], minlength=len(beams)))
    return record_batch(
        node=beams["node"],
        code=beams["code"],
        near=to_lists(candidates[top_indices], offsets),
        cosines=to_lists(cosines[top_indices], offsets),
        questions=to_lists(
            requests.to_struct_array(),
            lengths_to_offsets(np.bincount(row[run_starts], minlength=len(beams))),
        ),
    )


def _read_links(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    nodes, offsets = from_binary(rows, _LINK_DTYPE)
    return nodes.astype(np.int64), np.diff(offsets)


def _dot(column: str, other: str) -> Column:
    products = F.zip_with(column, other, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
