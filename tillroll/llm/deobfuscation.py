"""Text deobfuscation with a noisy channel model: "1d10t", "i.d.i.o.t", "id iot" and "idiooot" become "idiot".

Each input character has a few candidate outputs, which form a lattice. Viterbi decoding finds the most likely path
under the channel model and a character 4-gram model. The 4-gram context resets at each word boundary, so a text can
be split into units that are decoded independently, each distinct unit only once. A unit is a word or a run of three
or more single-character words.

The restored words then form a second lattice, which models spaces inserted inside words. It is decoded only around
ambiguous spaces, since all other spaces are word boundaries on any high-scoring path.
"""

import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    is_run_start,
    to_binary,
)
from tillroll.llm.corpus import select_texts
from tillroll.llm.spans import SpanCache, Spans, split_words
from tillroll.llm.tasks import (
    Batches,
    broadcast_model,
    sum_over_tasks,
    rebatch_by_text_size,
)

# Letters that each digit or symbol can represent in leetspeak; an asterisk masks a vowel.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Channel log probabilities (natural log) of a leetspeak substitution and of a literal digit (one in ten).
LOG_LEET, LOG_DIGIT = -1.5, -2.3
# Repetition patterns: a character is unrepeated, doubles the previous one, extends a run of three or more, or
# recurs at every other position.
ALONE, DOUBLED, PROLONGED, ALTERNATING = PATTERNS = range(4)
# Log probabilities by pattern that a character is a redundant repeat, and that a symbol ends or interrupts a word.
REPEAT_LOG_PROBS = {DOUBLED: -7.0, PROLONGED: -0.5}
END_LOG_PROBS = {ALTERNATING: -6.0}
INTERRUPT_LOG_PROBS = {ALONE: -1.5, DOUBLED: -3.0, PROLONGED: -3.0}
# Log probability that a space splits a word into longer fragments. A space is ambiguous if removing it gains more
# than half of this penalty.
SPLIT_LOG_PROB = -9.0
# Longer units are decoded in chunks of this size.
UNIT_BYTES = 256

# Character classes: the word boundary (0), a to z, one class for digits, and twenty buckets for all other letters.
NUM_CHARACTER_CLASSES = 48
_DIGIT, _CONTEXTS = 27, NUM_CHARACTER_CLASSES**3
_SPACE, _DROPPED, _ITSELF = ord(" "), 0, -1
_OTHER_LETTER, _OTHER_SIGN, _GAP = 128, 129, 130


def character_classes() -> np.ndarray:
    """Map each BMP code point to its class. Callers clip higher code points to the last entry, a word boundary."""
    is_letter = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(1 << 16)
        ]
    )
    classes = (
        is_letter
        * (_DIGIT + 1 + np.arange(1 << 16) % (NUM_CHARACTER_CLASSES - _DIGIT - 1))
    ).astype(np.int32)
    classes[ord("a") : ord("z") + 1] = 1 + np.arange(26)
    classes[ord("0") : ord("9") + 1] = _DIGIT
    return classes


class Deobfuscator:
    """Noisy channel decoder. ``log_probabilities`` holds log P(character class | previous three classes)."""

    def __init__(self, log_probabilities: np.ndarray):
        self._log_probabilities = log_probabilities.astype(np.float32).ravel()
        self._classes = character_classes()
        self._cache = SpanCache()
        arcs = [
            get_character_candidates(kind, pattern)
            for kind in range(_GAP + 1)
            for pattern in PATTERNS
        ]
        self._arc_offsets = lengths_to_offsets([len(candidates) for candidates in arcs])
        self._arc_outputs, self._arc_scores = map(
            np.array, zip(*chain(*arcs), strict=True)
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text into lowercase words, each followed by a single space."""
        words = self._cache.map(_split_units(pc.utf8_lower(texts)), self._decode).cast(
            pa.string()
        )
        return self._rejoined(words).cast(pa.string())

    def _decode(self, units: pa.Array) -> pa.Array:
        units = units.cast(pa.string())
        code_points = _to_code_points(units)
        offsets = lengths_to_offsets(pc.utf8_length(units).to_numpy() + 1)
        restored = self._best_paths(
            code_points, offsets, self._options(code_points, offsets)
        )
        encoded = restored[restored != _DROPPED].tobytes().decode("utf-32-le").encode()
        byte_lengths = np.searchsorted([1, 0x80, 0x800], restored, "right")
        return to_binary(
            np.frombuffer(encoded, np.uint8), lengths_to_offsets(byte_lengths)[offsets]
        )

    def _rejoined(self, texts: pa.Array) -> pa.Array:
        """Remove spaces from decoded texts where they are more likely to split a word than to end one."""
        code_points = _to_code_points(texts)
        word_starts, space_positions = (
            np.flatnonzero(np.diff(code_points != _SPACE, prepend=False))
            .reshape(-1, 2)
            .T
        )
        is_ambiguous = (
            self._gains_without(code_points, space_positions) > -SPLIT_LOG_PROB / 2
        ) & (code_points[space_positions + 1] != _SPACE)
        positions, offsets = _find_ambiguous_runs(
            word_starts, space_positions, is_ambiguous
        )
        kinds = np.where(code_points[positions] == _SPACE, _GAP, _OTHER_LETTER)
        kinds[offsets[1:] - 1] = 0
        dropped_positions = positions[
            self._best_paths(
                code_points[positions], offsets, len(PATTERNS) * kinds + ALONE
            )
            == _DROPPED
        ]
        data, byte_offsets = from_binary(texts)
        dropped_bytes = np.flatnonzero(data == _SPACE)[
            np.searchsorted(space_positions, dropped_positions)
        ]
        return to_binary(
            np.delete(data, dropped_bytes),
            byte_offsets - np.searchsorted(dropped_bytes, byte_offsets),
        )

    def _gains_without(
        self, code_points: np.ndarray, space_positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability gained by removing each space in ``space_positions`` individually."""
        joined_ngrams, in_word = 0, True
        for distance in (1, 2, 3):
            prev_classes = (
                self._classes[code_points[space_positions - distance]] * in_word
            )
            joined_ngrams = joined_ngrams + prev_classes * NUM_CHARACTER_CLASSES ** (
                distance - 1
            )
            in_word = prev_classes > 0
        gains = -self._log_probabilities[joined_ngrams * NUM_CHARACTER_CLASSES]
        split_ngrams = 0
        in_word = True
        for distance in (1, 2, 3):
            next_classes = self._classes[
                code_points.take(space_positions + distance, mode="clip")
            ]
            joined_ngrams = (
                joined_ngrams % _CONTEXTS * NUM_CHARACTER_CLASSES + next_classes
            )
            split_ngrams = split_ngrams * NUM_CHARACTER_CLASSES + next_classes
            gains += (
                self._log_probabilities[joined_ngrams]
                - self._log_probabilities[split_ngrams]
            ) * in_word
            in_word = in_word & (next_classes > 0)
        return gains

    def _best_paths(
        self, code_points: np.ndarray, offsets: np.ndarray, arc_list_ids: np.ndarray
    ) -> np.ndarray:
        """Decode each character with Viterbi, vectorised across units and keeping the best path per context."""
        is_last = np.zeros(len(code_points), bool)
        is_last[offsets[1:] - 1] = True

        positions, num_units = offsets[:-1], len(offsets) - 1
        contexts, scores, active_paths, backpointers = (
            np.zeros(num_units, np.int64),
            np.zeros(num_units),
            np.arange(num_units),
            [],
        )
        while len(positions):
            arc_starts = self._arc_offsets[arc_list_ids[positions]]
            arc_counts = self._arc_offsets[arc_list_ids[positions] + 1] - arc_starts
            parents = lengths_to_row_indices(arc_counts)
            arcs = concat_ranges(arc_starts, arc_counts)
            positions, contexts = positions[parents], contexts[parents]
            outputs = np.where(
                self._arc_outputs[arcs] == _ITSELF,
                code_points[positions],
                self._arc_outputs[arcs],
            )
            outputs[(outputs == _SPACE) & (contexts == 0)] = _DROPPED
            ngrams = contexts * NUM_CHARACTER_CLASSES + self._classes[outputs]
            is_dropped = outputs == _DROPPED
            scores = (
                scores[parents]
                + self._arc_scores[arcs]
                + self._log_probabilities[ngrams] * ~is_dropped
            )
            contexts = np.where(
                is_dropped, contexts, ngrams % _CONTEXTS * (outputs != _SPACE)
            )

            best = _argmax_by_key(positions * _CONTEXTS + contexts, scores)
            backpointers.append(
                (active_paths[parents[best]], positions[best], outputs[best])
            )
            active_paths = np.flatnonzero(~is_last[positions[best]])
            positions, contexts, scores = (
                values[best[active_paths]]
                for values in (positions + 1, contexts, scores)
            )

        restored = np.zeros(len(code_points), "<u4")
        path = np.empty(0, np.int64)
        for parents, positions, outputs in reversed(backpointers):
            path = np.concatenate([path, np.flatnonzero(is_last[positions])])
            restored[positions[path]] = outputs[path]
            path = parents[path]
        return restored

    def _options(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the index of each character's list of candidate arcs."""
        non_ascii_kinds = np.where(
            self._classes.take(code_points, mode="clip") > 0, _OTHER_LETTER, _OTHER_SIGN
        )
        kinds = np.where(code_points < 128, np.maximum(code_points, 1), non_ascii_kinds)
        kinds[offsets[1:] - 1] = 0
        # Patterns never cross unit boundaries, so a unit decodes the same way wherever it appears.
        char_keys = np.pad(
            lengths_to_row_indices(np.diff(offsets)) << 32
            | np.where(kinds > 0, code_points + 1, 0),
            2,
            constant_values=-1,
        )
        matches_lag2, matches_lag1, matches_lead1, matches_lead2 = (
            char_keys[start:][: len(code_points)] == char_keys[2:-2]
            for start in (0, 1, 3, 4)
        )
        conditions = [
            matches_lag1 & (matches_lag2 | matches_lead1),
            matches_lag1,
            (matches_lag2 | matches_lead2) & ~matches_lead1,
        ]
        return len(PATTERNS) * kinds + np.select(
            conditions, [PROLONGED, DOUBLED, ALTERNATING], ALONE
        )


def get_character_candidates(kind: int, pattern: int) -> list[tuple[int, float]]:
    """Return the candidate outputs for an input character, with their channel log probabilities.

    ``kind`` is an ASCII code, a sentinel for a non-ASCII letter, non-ASCII symbol or space between words, or 0 for
    the end of a unit.
    """
    if kind == 0:
        return [(_SPACE, 0.0)]
    if kind == _GAP:
        return [(_SPACE, 0.0), (_DROPPED, SPLIT_LOG_PROB)]
    if kind == _OTHER_LETTER or chr(kind).isalnum():
        candidates = {_ITSELF: LOG_DIGIT if chr(kind).isdigit() else 0.0}
    else:
        candidates = {
            _SPACE: END_LOG_PROBS.get(pattern, 0.0),
            _DROPPED: INTERRUPT_LOG_PROBS.get(pattern, 0.0),
        }
    if pattern in REPEAT_LOG_PROBS:
        candidates[_DROPPED] = max(
            REPEAT_LOG_PROBS[pattern], candidates.get(_DROPPED, -np.inf)
        )
    return [
        *candidates.items(),
        *((ord(letter), LOG_LEET) for letter in LEET_SUBSTITUTIONS.get(chr(kind), "")),
    ]


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train the character 4-gram model on all texts. Most are not obfuscated, so the model favours plain spelling."""
    classes = character_classes()

    def count_ngrams(batches: Batches, counts: np.ndarray) -> None:
        for batch in rebatch_by_text_size(batches):
            current_classes = classes.take(
                _to_code_points(pc.utf8_lower(batch["text"])), mode="clip"
            )
            ngrams, in_word = current_classes.copy(), True
            for distance in (1, 2, 3):
                prev_classes = np.roll(current_classes, distance) * in_word
                ngrams += prev_classes * NUM_CHARACTER_CLASSES**distance
                in_word = prev_classes > 0
            np.add.at(counts.reshape(-1), ngrams[ngrams > 0], 1.0)

    return Deobfuscator(
        np.log(
            smooth_witten_bell(
                sum_over_tasks(
                    select_texts(docs).select("text"),
                    count_ngrams,
                    (NUM_CHARACTER_CLASSES,) * 4,
                )
            )
        )
    )


def smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the last axis given the others.

    Contexts with more distinct successors give more weight to the lower-order model.
    """
    if not counts.ndim:
        return np.float32(1 / NUM_CHARACTER_CLASSES)
    backoff_weights = (
        np.count_nonzero(counts, axis=-1, keepdims=True).astype(np.float32) + 1
    )
    probabilities = counts.astype(np.float32) + backoff_weights * smooth_witten_bell(
        counts.sum(axis=0)
    )
    probabilities /= probabilities.sum(axis=-1, keepdims=True)
    return probabilities


def restore_texts(texts: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Deobfuscate the ``text`` column, which must be non-null. Other columns are unchanged."""
    model_broadcast = broadcast_model(texts.sparkSession, deobfuscator)

    def restore_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield batch.set_column(
                batch.column_names.index("text"),
                "text",
                model_broadcast.value.restore(batch["text"]),
            )

    return texts.mapInArrow(restore_partition, texts.schema)


def _split_units(texts: pa.Array) -> Spans:
    words = split_words(texts)
    word_ends = words.starts + words.lengths
    first_bytes = words.data[words.starts]
    last_bytes = words.data[word_ends - 1]
    remaining_bytes = words.lengths - (
        1 + (first_bytes >= 0xC0).view(np.int8) + (first_bytes >= 0xE0)
    )
    is_single_char = (remaining_bytes == 0) | (
        (remaining_bytes == 1) & np.isin(last_bytes, list(b".,:;!?"))
    )
    ends_single_char_pair = is_single_char & np.roll(is_single_char, 1)
    ends_single_char_pair[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    joins_previous = ends_single_char_pair & (
        np.roll(ends_single_char_pair, 1) | np.roll(ends_single_char_pair, -1)
    )
    first_word_indices = np.flatnonzero(~joins_previous)
    unit_starts = words.starts[first_word_indices]
    units = Spans(
        words.data,
        unit_starts,
        word_ends[~np.roll(joins_previous, -1)] - unit_starts,
        np.searchsorted(first_word_indices, words.offsets),
    )
    return units.in_parts(UNIT_BYTES)


def _find_ambiguous_runs(
    word_starts: np.ndarray, space_positions: np.ndarray, is_ambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and offsets of word runs linked by ambiguous spaces, each with its trailing space."""
    joins_previous = np.roll(is_ambiguous, 1)
    joins_previous &= ~is_run_start(
        (word_starts - np.maximum.accumulate(word_starts * ~joins_previous))
        // UNIT_BYTES
    )
    joins_next = np.roll(joins_previous, -1)
    run_starts = word_starts[joins_next & ~joins_previous]
    run_lengths = space_positions[joins_previous & ~joins_next] + 1 - run_starts
    return concat_ranges(run_starts, run_lengths), lengths_to_offsets(run_lengths)


def _to_code_points(texts: pa.Array) -> np.ndarray:
    """Concatenate all texts into one array of code points, with a space after each text."""
    data, _ = from_binary(pc.binary_join_element_wise(texts, "", " "))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")


def _argmax_by_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score per key, in ascending key order. Ties go to the first occurrence."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    max_indices = order[
        scores[order]
        == np.repeat(np.maximum.reduceat(scores[order], offsets[:-1]), np.diff(offsets))
    ]
    return max_indices[is_run_start(keys[max_indices])]
