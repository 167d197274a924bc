"""Text encoding with a ``tokenizers`` definition file, cached so that each distinct word is encoded once per worker."""

import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.arrays import from_binary, to_binary
from tillroll.llm.spans import SpanCache, Spans, is_ascii_letter, is_visible

TOKEN_ID_DTYPE = "<u4"

# The letters of ASCII and Latin-1.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
# Detects tokenizers that merge across ``split_chunks`` boundaries or pre-split a plain word.
_PROBE_TEXT = f"It's camelCase, isn't it?\n\nÉté.\n\tÜber  a  b\r\n12 345 é x<|y|> 東京 ΟΔΟΣ\n {_LETTERS}  \n"


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> Spans:
    """Split texts losslessly at boundaries where common pre-tokenizer patterns are guaranteed to split too.

    Splits fall before the last whitespace character preceding a visible one, also after it unless it is a space, and
    between a letter and a following non-letter ASCII character.
    """
    data, text_offsets = from_binary(texts)
    # All non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 and E3.
    is_non_whitespace = np.append(
        (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3)), False
    )
    is_non_whitespace[text_offsets] = False
    is_last_whitespace = ~is_visible(data) & is_non_whitespace[1:]
    is_letter = is_ascii_letter(data)
    # Latin-1 letters have lead byte C3, shared only with the multiplication and division signs (C3 97 and C3 B7).
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)

    is_boundary = np.append(is_last_whitespace, True)
    is_boundary[1:] |= is_last_whitespace & (data != 0x20)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data,
        boundaries[:-1],
        np.diff(boundaries),
        np.searchsorted(boundaries, text_offsets),
    )


class Encoder:
    """Produces the same ids as ``tokenizers`` does for full texts without special tokens, followed by ``end_id``.

    Special token strings are treated as ordinary text, so documents cannot inject them. Falls back to encoding full
    texts if chunked and full-text encoding disagree on the probe text.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if self._tokenizer is None:
            self._load()
        encoded = (
            self._by_chunks(texts) if self._keeps_to_chunks else self._at_once(texts)
        )
        ids, offsets = from_binary(encoded, TOKEN_ID_DTYPE)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = SpanCache()
        self._spelling = {ord(letter): self._for_model(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._for_model(" a").removesuffix(
            self._for_model("a")
        )
        probe = pa.array([_PROBE_TEXT])
        self._keeps_to_chunks = self._by_chunks(probe) == self._at_once(probe)

    def _for_model(self, text: str) -> str:
        """Apply the normalizer and pre-tokenizer to ``text`` to get the model's input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _at_once(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes()
                for text in texts.to_pylist()
            ],
            pa.large_binary(),
        )

    def _by_chunks(self, texts: pa.Array) -> pa.Array:
        return self._cache.map(split_chunks(texts), self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk. Plain words go directly to the model, as the library's preprocessing takes three times as long."""
        ids, offsets = array("I"), [0]
        tokenize = self._tokenizer.model.tokenize
        is_plain = _PLAIN_WORD_PATTERN.fullmatch
        translation_table = self._spelling
        for chunk in chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if is_plain(chunk):
                ids.extend(
                    [token.id for token in tokenize(chunk.translate(translation_table))]
                )
            else:
                ids.extend(self._ids(chunk))
            offsets.append(len(ids))
        return to_binary(np.array(ids, TOKEN_ID_DTYPE), offsets)
