"""Words in a batch of texts represented as byte spans, to avoid creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
)

# A cache is cleared once it exceeds this size.
CACHE_BYTES = 72 * 1024**2
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Span ``i`` is the ``lengths[i]`` bytes of ``data`` from ``starts[i]``. ``offsets`` groups the spans by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (windows[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_spans = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[span_indices] + byte_offsets,
            self.lengths[span_indices] - byte_offsets,
        )
        hashes[long_spans] += row_sums(
            extra_hashes, lengths_to_offsets(extra_blocks), np.uint64
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the spans at ``indices``."""
        lengths = self.lengths[indices]
        return to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def in_parts(self, size: int) -> "Spans":
        """Split long spans at UTF-8 character boundaries into parts of about ``size`` bytes."""
        if self.lengths.max(initial=0) <= size:
            return self
        part_counts = np.maximum(1, (self.lengths - 4) // size + 1)
        starts = np.repeat(self.starts, part_counts) + size * concat_ranges(
            0, part_counts
        )
        for _ in range(3):
            starts += (self.data.take(starts, mode="clip") & 0xC0) == 0x80
        part_offsets = lengths_to_offsets(part_counts)
        starts[part_offsets[:-1]] = self.starts
        ends = np.roll(starts, -1)
        ends[part_offsets[1:] - 1] = self.starts + self.lengths
        return Spans(self.data, starts, ends - starts, part_offsets[self.offsets])


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible
) -> Spans:
    """Split each text into maximal runs of bytes that satisfy ``is_word_byte``."""
    data, text_offsets = from_binary(texts)
    in_word = np.pad(is_word_byte(data), 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return Spans(data, starts, ends - starts, np.searchsorted(starts, text_offsets))


def whole(strings: pa.Array) -> Spans:
    """Return a single span covering each string."""
    data, offsets = from_binary(strings)
    return Spans(data, offsets[:-1], np.diff(offsets), np.arange(len(offsets)))


def distinct(spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, a representative span index for each, and the inverse index from spans to hashes."""
    inverse, hashes = pd.factorize(spans.hashes(), size_hint=len(spans.starts) // 4)
    span_indices = np.empty(len(hashes), np.int64)
    span_indices[inverse] = np.arange(len(inverse))
    return hashes, span_indices, inverse


class SpanCache:
    """Memoizes an expensive bytes-to-bytes function, keyed by the 64-bit hash of each input.

    Most words in a batch have been seen before, so only a few percent are cache misses.
    """

    def __init__(self):
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)
        self._results = np.empty(0, np.uint8)
        self._offsets = np.zeros(1, np.int64)

    def map(self, spans: Spans, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the concatenated span results for each text, calling ``func`` only on cache misses."""
        if sum(buffer.nbytes for buffer in vars(self).values()) > CACHE_BYTES:
            self._clear()
        hashes, span_indices, inverse = distinct(spans)
        order = np.argsort(hashes)
        hashes = hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        is_hit = slots < len(self._hashes)
        is_hit[is_hit] = self._hashes[slots[is_hit]] == hashes[is_hit]
        entries = np.empty(len(hashes), np.int32)
        entries[order[is_hit]] = self._entries[slots[is_hit]]

        if len(misses := order[~is_hit]):
            entries[misses] = len(self._hashes) + np.arange(len(misses))
            results, offsets = from_binary(func(spans.strings(span_indices[misses])))
            self._hashes = np.insert(self._hashes, slots[~is_hit], hashes[~is_hit])
            self._entries = np.insert(self._entries, slots[~is_hit], entries[misses])
            self._offsets = np.concatenate(
                [self._offsets, offsets[1:] + len(self._results)]
            )
            self._results = np.concatenate([self._results, results])

        concatenated, offsets = from_binary(
            to_binary(self._results, self._offsets).take(entries).take(inverse)
        )
        return to_binary(concatenated, offsets[spans.offsets])
