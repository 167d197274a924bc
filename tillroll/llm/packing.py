"""Hierarchical multi-length packing (Yao et al. 2025): training sequences of several lengths, in balanced steps.

Documents are hash-partitioned by id into pools of a few thousand, which also mixes the sources. A single shuffle
co-locates each pool, and one task then tokenises and packs it, so token ids are never shuffled. The output depends
only on the documents, not on their partitioning, and a retried task produces the same sequences.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from math import ceil
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, to_binary, to_lists
from tillroll.llm.corpus import read_corpus, select_texts
from tillroll.llm.tasks import (
    Batches,
    batch_by_size,
    partition_by_block,
    record_batch,
    broadcast_model,
    rebatch_by_text_size,
)
from tillroll.llm.tokenizer import Encoder, get_vocabulary_path

SEQUENCE_SCHEMA = (
    "sequence_id bigint, step_id bigint, context int, ids binary, "
    "pieces array<struct<doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """``contexts`` lists each tier's sequence length. A step has ``devices`` sequences, all from the same tier.

    A pool holds about ``pool_documents`` documents. Pools with more than ``pool_tokens`` tokens are packed in chunks.
    """

    contexts: Sequence[int] = (1024, 512, 256, 128)
    devices: int = 8
    pool_documents: int = 1024
    pool_tokens: int = 4_000_000


class Piece(NamedTuple):
    length: int
    document: int
    start: int


class Step(NamedTuple):
    context: int
    windows: Sequence[list[Piece]]


class _Document(NamedTuple):
    pool: int
    doc_id: int | None
    copy: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into one ``SEQUENCE_SCHEMA`` row per sequence. Every token appears in exactly one piece.

    ``ids`` holds the token ids as little-endian uint32. Every sequence fills its ``context`` exactly and every step is
    complete, except for the last in each chunk of a pool. ``step_id`` is the step's first ``sequence_id``.

    A null or empty text yields only the end token, and a long text is split into full windows. Rows with the same
    ``doc_id``, including null, are all packed and distinguished by the zero-based ``copy``. Other columns are ignored.
    Empty input gives empty output.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    pool_count = max(1, ceil(docs.count() / config.pool_documents))

    def pack_partition(batches: Batches) -> Batches:
        for pool, documents in groupby(
            _encode_documents(batches, broadcast_encoder.value),
            lambda document: document.pool,
        ):
            next_id = pool << 32
            for chunk in batch_by_size(
                documents, lambda document: len(document.ids), config.pool_tokens
            ):
                steps = plan_steps([len(document.ids) for document in chunk], config)
                Random(next_id).shuffle(steps)
                yield (sequences := _build_sequence_batch(chunk, steps, next_id))
                next_id += len(sequences)

    pooled = select_texts(docs).withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(pool_count))
    )
    return (
        partition_by_block(pooled, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def plan_steps(lengths: Sequence[int], config: PackingConfig) -> list[Step]:
    """Pack documents of the given lengths into steps, one tier at a time, longest first.

    Each piece is routed to the shortest tier that fits it. A tier is packed with best-fit decreasing, its gaps are
    filled from the shorter tiers, and windows with similar attention cost are grouped into steps. Leftover windows
    that do not make up a full step move down a tier.
    """
    contexts = sorted(config.contexts, reverse=True)
    pending = _split_pieces(
        [Piece(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)],
        contexts[0],
    )
    remaining_tokens, steps = sum(lengths), []
    for context, next_context in zip(contexts, [*contexts[1:], 0], strict=True):
        tier_start = bisect_left(pending, (next_context + 1,))
        windows = _pack_best_fit(pending[tier_start:], context)
        window_count = min(len(windows), remaining_tokens // context)
        window_count -= window_count % config.devices if next_context else 0
        leftover_pieces = [
            piece for window in windows[window_count:] for piece in window
        ]
        pending = sorted(
            pending[:tier_start]
            + _split_pieces(leftover_pieces, next_context or context)
        )
        windows = windows[:window_count]
        for window in windows:
            _fill_window(window, context, pending)
        remaining_tokens -= window_count * context

        windows.sort(key=attention_cost, reverse=True)
        if pending and not next_context:
            windows.append(pending)
        steps += [Step(context, group) for group in batched(windows, config.devices)]
    return steps


def attention_cost(window: list[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention is quadratic and does not cross piece boundaries."""
    return sum(piece.length**2 for piece in window)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids``."""
    pieces = sequences.select(
        "sequence_id", "step_id", "context", "ids", F.inline("pieces")
    )
    token_ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    position_columns = ["sequence_id", "offset", "context", "step_id", "copy"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        token_ids.alias("ids"),
        "doc_tokens",
        *position_columns,
    )


def load_training_encoder() -> Encoder:
    return Encoder(get_vocabulary_path("byte_bpe_50k.json"), 0)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of up to 1,024 tokens and report the position of each document piece."""
    pieces = explode_sequence_pieces(
        pack_sequences(
            read_corpus(spark, data_dir, "documents"), load_training_encoder()
        )
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _split_pieces(pieces: list[Piece], max_length: int) -> list[Piece]:
    """Split pieces into parts of at most ``max_length`` tokens, sorted shortest first."""
    return sorted(
        Piece(min(max_length, length - offset), doc_idx, start + offset)
        for length, doc_idx, start in pieces
        for offset in range(0, length, max_length)
    )


def _pack_best_fit(sorted_pieces: list[Piece], context: int) -> list[list[Piece]]:
    """Pack pieces (sorted by ascending length) with best-fit decreasing and return the windows, fullest first."""
    windows, gaps = [], []
    for piece in reversed(sorted_pieces):
        gap_idx = bisect_left(gaps, (piece.length,))
        gap, window_idx = (
            gaps.pop(gap_idx) if gap_idx < len(gaps) else (context, len(windows))
        )
        if window_idx == len(windows):
            windows.append([])
        windows[window_idx].append(piece)
        insort(gaps, (gap - piece.length, window_idx))
    return [windows[window_idx] for _, window_idx in gaps]


def _fill_window(window: list[Piece], context: int, pending: list[Piece]) -> None:
    """Fill the window in place with the longest pending pieces that fit, splitting a piece only if none fits."""
    gap = context - sum(piece.length for piece in window)
    while gap:
        length, doc_idx, start = pending.pop(
            max(0, bisect_left(pending, (gap + 1,)) - 1)
        )
        if length > gap:
            insort(pending, Piece(length - gap, doc_idx, start + gap))
        window.append(Piece(min(length, gap), doc_idx, start))
        gap -= window[-1].length


def _encode_documents(batches: Batches, encoder: Encoder) -> Iterator[_Document]:
    last_doc = None
    for batch in rebatch_by_text_size(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        rows = zip(
            batch["pool"].to_pylist(),
            batch["doc_id"].to_pylist(),
            np.split(token_ids, offsets[1:-1]),
            strict=True,
        )
        for pool, doc_id, doc_token_ids in rows:
            last_doc = _Document(
                pool,
                doc_id,
                last_doc.copy + 1 if last_doc and last_doc.doc_id == doc_id else 0,
                doc_token_ids,
            )
            yield last_doc


def _build_sequence_batch(
    documents: list[_Document], steps: list[Step], first_id: int
) -> pa.RecordBatch:
    windows = [window for step in steps for window in step.windows]
    pieces = [piece for window in windows for piece in window]
    token_ids = np.concatenate(
        [
            documents[doc_idx].ids[start : start + length]
            for length, doc_idx, start in pieces
        ]
    )
    lengths, doc_indices, starts = map(np.array, zip(*pieces, strict=True))
    step_sizes = [len(step.windows) for step in steps]
    window_sizes = [len(window) for window in windows]
    piece_offsets = lengths_to_offsets(window_sizes)
    token_offsets = lengths_to_offsets(lengths)
    piece_metadata = record_batch(
        doc_id=pa.array([document.doc_id for document in documents], pa.int64()).take(
            doc_indices
        ),
        copy=np.array([document.copy for document in documents])[doc_indices],
        start=starts,
        length=lengths,
        doc_tokens=np.array([len(document.ids) for document in documents])[doc_indices],
        offset=token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], window_sizes),
    )
    return record_batch(
        sequence_id=first_id + np.arange(len(windows)),
        step_id=first_id + np.repeat(lengths_to_offsets(step_sizes)[:-1], step_sizes),
        context=np.repeat(
            np.array([step.context for step in steps], np.int32), step_sizes
        ),
        ids=to_binary(token_ids, token_offsets[piece_offsets]),
        pieces=to_lists(piece_metadata.to_struct_array(), piece_offsets),
    )
