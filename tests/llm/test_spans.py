"""Test byte-offset word spans against Python's built-in string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import spans
from tillroll.llm.arrays import concat_ranges
from tillroll.llm.spans import SpanCache, split_words, whole
from tillroll.llm.tasks import record_batch, rebatch_by_text_size, rebatch_by_group

TEXTS = st.lists(st.text("ab ż\t\n\x00\N{GRAPES}", max_size=40), max_size=8)
fast_settings = settings(deadline=None, database=None, derandomize=True)


def group_spans_by_text(word_spans: spans.Spans) -> list[list[bytes]]:
    strings = word_spans.strings(concat_ranges(0, [len(word_spans.starts)])).to_pylist()
    return [
        strings[start:end]
        for start, end in zip(word_spans.offsets, word_spans.offsets[1:], strict=False)
    ]


@fast_settings
@given(TEXTS)
def test_word_spans_do_not_cross_text_boundaries(texts):
    word_spans = split_words(pa.array(["skipped", *texts])[1:])
    assert group_spans_by_text(word_spans) == [text.encode().split() for text in texts]


@fast_settings
@given(TEXTS)
def test_long_words_split_losslessly_at_character_boundaries(texts):
    parts_by_text = group_spans_by_text(
        split_words(pa.array(texts, pa.string())).in_parts(5)
    )
    assert [b"".join(parts) for parts in parts_by_text] == [
        b"".join(text.encode().split()) for text in texts
    ]
    assert all(
        0 < len(part.decode().encode()) <= 8
        for parts in parts_by_text
        for part in parts
    )


def test_hash_depends_on_every_byte_and_its_position():
    words = {b"a" * size for size in range(40)} | {b"\0" * size for size in range(40)}
    words |= {b"a" * position + b"b" + b"a" * (39 - position) for position in range(40)}
    assert len(set(whole(pa.array([*words, *words])).hashes())) == len(words)


def test_cache_computes_each_word_once_and_stays_correct_on_overflow(monkeypatch):
    def double_words(words: pa.Array) -> pa.Array:
        computed.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()])

    cache, computed = SpanCache(), []
    assert cache.map(
        split_words(pa.array(["a b a", "", "c"])), double_words
    ).to_pylist() == [b"aabbaa", b"", b"cc"]
    assert cache.map(split_words(pa.array(["d c a"])), double_words).to_pylist() == [
        b"ddccaa"
    ]
    assert sorted(computed) == [b"a", b"b", b"c", b"d"]
    monkeypatch.setattr(spans, "CACHE_BYTES", 0)
    assert cache.map(split_words(pa.array(["e a"])), double_words).to_pylist() == [
        b"eeaa"
    ]


def test_rebatch_by_text_size_splits_batches_but_not_texts():
    batches = rebatch_by_text_size(
        [record_batch(text=pa.array(["aaa", "bb", "c" * 50, "", "d"]))], 4
    )
    assert [batch["text"].to_pylist() for batch in batches] == [
        ["aaa", "bb"],
        ["c" * 50],
        ["", "d"],
    ]


def test_rebatch_by_group_keeps_each_group_in_one_batch():
    batches = rebatch_by_group(
        (record_batch(key=pa.array(keys)) for keys in ([1, 2], [2], [2, 3, 4], [5])),
        "key",
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1],
        [2, 2, 2, 3],
        [4],
        [5],
    ]
