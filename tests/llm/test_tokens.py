"""Tests for encoding, storing and packing token ids, using the tokenizers library on whole texts as the reference."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.tables import read_rows
from tillroll.llm.packing import (
    PackingConfig,
    attention_cost,
    pack_documents,
    pack_sequences,
    plan_steps,
    explode_sequence_pieces,
)
from tillroll.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    store_token_ids,
    write_tokens,
)
from tillroll.llm.tokenizer import Encoder, get_vocabulary_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\x0b\x1c\x85\xa0 　'stdlAÉéß×÷Σİ.,-1٣́東\N{GRAPES}", max_size=30
)
thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def warm_encoder(name: str) -> Encoder:
    return Encoder(get_vocabulary_path(name), 7)


def encode_with_reference(text: str | None, name: str, end_id: int) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def token_checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [WORDS, BYTES])
@thorough_settings
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=10)
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = warm_encoder(name).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_with_reference(text, name, 7) for text in texts
    ]


def test_encoder_falls_back_to_whole_texts_for_chunk_sensitive_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTES))
    text = "Hello, world.\nAgain"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    ids, _ = Encoder(str(tmp_path / "spaced.json"), 0).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text).ids, 0]


def test_stored_corpus_reads_back_in_order(spark, corpus_dir):
    rows = sorted(
        (row["doc_id"], encode_with_reference(row["text"], WORDS, 2))
        for row in read_rows(corpus_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    assert_same_rows(
        store_token_ids(spark, corpus_dir),
        [(doc_id, next(starts), len(ids), token_checksum(ids)) for doc_id, ids in rows],
    )


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_rows_round_trip_in_each_encoding_with_page_indexes(
    spark, draw, output, large_table_plans, encoding, written
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(draw, 150)) for doc_id in range(400)),
    ]
    layout = StorageLayout(encoding, row_group_bytes=4096, page_rows=4)
    write_tokens(
        make_documents_df(spark, rows),
        output,
        Encoder(get_vocabulary_path(WORDS), 2),
        layout,
    )

    stored_rows = read_tokens(spark, output).orderBy("start").collect()
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, encode_with_reference(text, WORDS, 2)) for doc_id, text in rows
    ]
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(output, "documents").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [doc_id for doc_id, _ in rows]
    metadata = files[len(files) // 2].metadata
    column_chunk = metadata.row_group(0).column(metadata.num_columns - 1)
    assert metadata.num_row_groups > 1
    assert (
        written in column_chunk.encodings
        and column_chunk.has_column_index
        and column_chunk.has_offset_index
    )

    all_tokens = [token for row in stored_rows for token in row.ids]
    for start, stop in [
        (0, 1),
        (5, 5),
        (40_000, 90_001),
        (len(all_tokens) - 3, len(all_tokens) + 10),
    ]:
        range_rows = (
            read_token_range(spark, output, start, stop).orderBy("start").collect()
        )
        assert [token for row in range_rows for token in row.ids] == all_tokens[
            start:stop
        ]


def test_reads_push_down_filters_prune_columns_and_handle_empty_store(
    spark, output, capsys
):
    write_tokens(
        make_documents_df(spark, []), output, Encoder(get_vocabulary_path(WORDS), 2)
    )
    lengths_df = read_tokens(spark, output).filter("doc_id = 5").select("n_tokens")
    lengths_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan
    assert lengths_df.collect() == read_token_range(spark, output, 0, 9).collect() == []


@thorough_settings
@given(
    st.lists(st.integers(1, 200), max_size=80),
    st.sampled_from([(64, 32, 16), (64, 8), (50,)]),
    st.integers(1, 4),
)
def test_plan_assigns_each_token_once_and_pads_only_last_window(
    lengths, contexts, devices
):
    steps = plan_steps(lengths, PackingConfig(contexts, devices))
    pieces = [piece for step in steps for window in step.windows for piece in window]
    tokens = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert tokens == [
        (doc_index, offset)
        for doc_index, length in enumerate(lengths)
        for offset in range(length)
    ]
    padding = [
        step.context - sum(piece.length for piece in window)
        for step in steps
        for window in step.windows
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0
    assert all(len(step.windows) == devices for step in steps[:-1])


def test_short_documents_fill_long_windows_unsplit_before_using_short_windows():
    long_step, short_step = plan_steps([48, 16, 16], PackingConfig((64, 16), devices=1))
    assert (long_step.context, [piece.length for piece in long_step.windows[0]]) == (
        64,
        [48, 16],
    )
    assert (short_step.context, len(short_step.windows[0])) == (16, 1)


def test_attention_cost_is_balanced_across_devices(draw):
    steps = plan_steps(
        [int(draw.lognormvariate(6, 1.2)) + 1 for _ in range(1024)], PackingConfig()
    )
    costs = [[attention_cost(window) for window in step.windows] for step in steps]
    assert sum(map(sum, costs)) > 0.98 * sum(
        max(step_costs) * len(step_costs) for step_costs in costs
    )


def test_packed_corpus_contains_each_token_once_with_minimal_padding(spark, corpus_dir):
    expected = {
        row["doc_id"]: encode_with_reference(row["text"], BYTES, 0)
        for row in read_rows(corpus_dir, "documents")
    }
    pieces = pack_documents(spark, corpus_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == token_checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        sum(
            length not in PackingConfig().contexts
            for length in sequence_lengths.values()
        )
        <= 1
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    encoder = Encoder(get_vocabulary_path(BYTES), 0)
    config = PackingConfig(pool_documents=4, pool_tokens=5_000)
    pieces = (
        explode_sequence_pieces(pack_sequences(docs_df, encoder, config))
        .orderBy("start")
        .collect()
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        ids_by_doc[piece.doc_id, piece.copy] += np.frombuffer(piece.ids, "<u4").tolist()
    assert_same_rows(
        [(key[0], ids) for key, ids in ids_by_doc.items()],
        [
            (doc_id, encode_with_reference(text, BYTES, 0))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert_same_rows(
        explode_sequence_pieces(
            pack_sequences(docs_df.repartition(3), encoder, config)
        ),
        pieces,
    )
    assert pack_sequences(make_documents_df(spark, []), encoder).collect() == []
