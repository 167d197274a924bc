"""Lattices of all segmentations of words into vocabulary pieces, for the forward-backward algorithm."""

import base64
from collections.abc import Iterable
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.arrays import from_binary, lengths_to_row_indices, run_offsets


class Vocabulary:
    """A trie of byte strings. Every single byte is a piece as well, so any text has a segmentation."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {
            piece[:length]
            for piece in self.pieces
            for length in range(1, len(piece) + 1)
        }
        # A node's id is its index in ``steps``; for single-byte nodes it equals the byte value.
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self.steps = pd.Index(
            [node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in node_ids]
        )
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a tiktoken file, where each line starts with a Base64-encoded piece."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        )


class Lattice:
    """A segmentation lattice with n + 1 positions per n-byte word and an arc for each substring that matches a piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = from_binary(words)
        word_indices = lengths_to_row_indices(np.diff(offsets)).astype(np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        nodes = data.astype(np.int64)
        matches = []
        for length in count(1):
            is_piece = vocabulary.piece_at[nodes] >= 0
            matches.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    vocabulary.piece_at[nodes[is_piece]],
                )
            )
            if not (
                can_extend := starts + length < offsets[word_indices[starts] + 1]
            ).any():
                break
            starts = starts[can_extend]
            nodes = vocabulary.steps.get_indexer(
                nodes[can_extend] * 256 + data[starts + length]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
        starts, ends, pieces = map(np.concatenate, zip(*matches, strict=True))

        # Arcs with the same start and end within their words are independent, so they form one vectorised stage.
        stages = (ends - offsets[word_indices[starts]]) * (length + 1) + ends - starts
        order = np.argsort(
            stages.astype(np.min_scalar_type(stages.max(initial=0))), kind="stable"
        )
        bounds = run_offsets(stages[order])
        self._stages = list(map(slice, bounds, bounds[1:]))
        self.pieces = pieces[order]
        self.words = word_indices[starts[order]]
        self._sources, self._targets = (
            starts[order] + self.words,
            ends[order] + self.words,
        )
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._positions = len(data) + len(words)

    def log_likelihoods(self, arc_weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log probability from the arc log probabilities, with one column per model."""
        return self._forward(arc_weights)[self._lasts]

    def arc_posteriors(self, arc_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each arc is part of its word's segmentation."""
        forward = self._forward(arc_weights)
        backward = self._sweep(
            arc_weights, self._lasts, self._targets, self._sources, self._stages[::-1]
        )
        log_joint = forward[self._sources] + arc_weights + backward[self._targets]
        return np.exp(log_joint - forward[self._lasts][self.words])

    def _forward(self, arc_weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            arc_weights, self._firsts, self._sources, self._targets, self._stages
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        stages: list[slice],
    ) -> np.ndarray:
        scores = np.full((self._positions, *weights.shape[1:]), -np.inf, weights.dtype)
        scores[start_nodes] = 0
        for arcs in stages:
            scores[targets[arcs]] = np.logaddexp(
                scores.take(targets[arcs], 0),
                scores.take(sources[arcs], 0) + weights[arcs],
            )
        return scores
