"""Word shingles, similarity sketches and LSH band keys for finding candidate pairs, and bitmaps for pruning them."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    is_run_start,
)
from tillroll.llm.spans import split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their shingles, of ``words`` words each, have a Jaccard similarity of at least ``percent`` percent.

    ``miss`` is the false negative rate: the probability that two texts exactly at the threshold share no LSH band.
    It falls steeply above the threshold.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6

    @property
    def band_size(self) -> int:
        """The largest number of coordinates per band for which a quarter of the bands still match at the threshold."""
        return max(1, floor(log(0.25) / log(min(self.percent, 95) / 100)))

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss) / log(1 - (min(self.percent, 99) / 100) ** self.band_size)
        )

    def is_reached(
        self, overlap: np.ndarray | int, sizes_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (sizes_sum - overlap)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased ``size``-word shingles. A shorter text has one, or none if it has no words."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(size, len(words)))), strict=False)
    )


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``shingle_set`` for a batch, returning 64-bit hashes and the shingle count of each text."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    lengths = np.diff(words.offsets)
    counts = np.minimum(lengths, np.maximum(lengths - size + 1, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    word_counts = np.repeat(lengths, counts)
    hashes = word_hashes[starts]
    for shift in range(1, size):
        hashes = mix64(
            hashes * GOLDEN_GAMMA
            + word_hashes.take(starts + shift, mode="clip") * (shift < word_counts)
        )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_indices = lengths_to_row_indices(counts)
    is_first = is_run_start(text_indices, hashes)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def fast_sketches(hashes: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup 2017) of ``bins`` coordinates for each set.

    Each round hashes every element to a bin and a value. A bin keeps its minimum, and earlier rounds produce smaller
    values, so a set is done once all its bins are filled, which takes one round for a large set. After ``bins`` rounds,
    each further round assigns all elements to one bin in turn, so no bin stays empty. Two sets match in a coordinate
    with probability equal to their Jaccard similarity, and the matching fraction obeys Chernoff bounds.
    """
    sketches = np.full((len(counts), bins), _EMPTY_BIN)
    unfilled = np.flatnonzero(counts)
    row_offsets = lengths_to_row_indices(counts) * bins
    for round_index, seed in enumerate(
        mix64(np.arange(1, 2 * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    ):
        round_hashes = mix64(hashes ^ seed)
        bin_indices = (
            ((round_hashes & 0xFFFFFFFF) * bins >> 32).view(np.int64)
            if round_index < bins
            else round_index - bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bin_indices,
            round_hashes >> 16 | round_index << 48,
        )
        if not (has_empty_bin := sketches[unfilled].max(axis=1) == _EMPTY_BIN).all():
            is_active = np.repeat(has_empty_bin, counts[unfilled])
            hashes = hashes[is_active]
            row_offsets = row_offsets[is_active]
            unfilled = unfilled[has_empty_bin]
        if not len(unfilled):
            break
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key for each band of consecutive sketch coordinates."""
    coordinate_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        coordinate_hashes.reshape(len(sketches), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def parity_bitmaps(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's XOR bitmap and offset. Each element flips one bit in a power-of-two number of 64-bit words."""
    widths = 1 << np.ceil(
        np.log2(np.maximum(counts * _BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    set_indices = lengths_to_row_indices(counts)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    word_indices = offsets[set_indices] + (
        (hashes >> 6).view(np.int64) & (widths[set_indices] - 1)
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (hashes & 63))
    return bitmaps, offsets


def min_symmetric_differences(
    bitmaps: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a guaranteed lower bound on the symmetric difference size of each pair of sets (Sandes et al. 2020).

    Shared elements flip the same bit in both bitmaps, so each differing bit implies a distinct unshared element.
    """
    widths = np.diff(offsets)
    min_widths = np.minimum(widths[left], widths[right])
    differences = np.empty(len(left), np.int64)
    for width in np.unique(min_widths):
        pairs = np.flatnonzero(min_widths == width)
        is_used = np.zeros(len(widths), bool)
        is_used[left[pairs]] = is_used[right[pairs]] = True
        row_indices = np.cumsum(is_used) - 1
        used_widths = widths[is_used]
        folded = np.zeros((len(used_widths), width), np.uint64)
        flat_indices = (
            lengths_to_row_indices(used_widths) * width
            + concat_ranges(0, used_widths) % width
        )
        np.bitwise_xor.at(
            folded.reshape(-1), flat_indices, bitmaps[np.repeat(is_used, widths)]
        )
        for chunk in np.array_split(pairs, 1 + len(pairs) * width // 2**18):
            diff_bits = folded.take(row_indices[left[chunk]], 0) ^ folded.take(
                row_indices[right[chunk]], 0
            )
            differences[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
    return differences
