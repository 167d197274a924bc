"""Test each pipeline stage on the previous stage's output. The injected documents are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_lowercase_words,
)
from tests.stops import stopped_at
from tests.tables import read_rows
from tillroll.operators import joins


def run_pipeline_with_resume(
    spark, work_dir: Path, source_dir: str, rows: list[dict]
) -> dict[str, list[dict]]:
    """Run the pipeline, interrupt it once, resume it, and return the rows written by each stage."""
    schema = pq.read_schema(f"{source_dir}/documents.parquet")
    for name in CONFLICTING_COLUMNS:
        schema = schema.append(pa.field(name, pa.string()))
    pq.write_table(pa.Table.from_pylist(rows, schema), work_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/labels.parquet"), work_dir / "labels.parquet"
    )
    with stopped_at(corpus_pipeline, "mix_documents"):
        corpus_pipeline.run(spark, str(work_dir), str(work_dir / "stages"))
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "stages"))
    stage_outputs = {
        name: pq.read_table(work_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        table.column_names == schema.names
        for table in list(stage_outputs.values())[:-1]
    )
    return {name: table.to_pylist() for name, table in stage_outputs.items()}


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, corpus_dir, tmp_path
):
    rows = read_rows(corpus_dir, "documents")
    good_ids, bad_ids = (
        {
            row["doc_id"]
            for row in read_rows(corpus_dir, "labels")
            if row["quality"] == label
        }
        for label in (1, 0)
    )
    original = max(
        (row for row in rows if row["doc_id"] in good_ids),
        key=lambda row: row["n_chars"],
    )
    injected_texts = {
        1001: original["text"],
        1002: original["text"] + " The end.",
        1003: None,
        1004: "12 34.",
        1005: "",
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    stage_outputs = run_pipeline_with_resume(spark, tmp_path, corpus_dir, rows)
    id_counts = {
        name: Counter(row["doc_id"] for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }

    assert (
        good_ids <= id_counts["quality"].keys()
        and not bad_ids & id_counts["quality"].keys()
    )
    assert {1001, 1002} == id_counts["language"].keys() & injected_texts.keys()
    assert len(id_counts["language"]) >= 0.98 * len(id_counts["quality"])
    assert not id_counts["near_duplicates"].keys() & injected_texts.keys()
    assert (
        len({row["text"] for row in stage_outputs["near_duplicates"]})
        == id_counts["near_duplicates"].total()
    )
    assert id_counts["mixing"].keys() <= id_counts["near_duplicates"].keys() and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert (
        Counter(
            piece["doc_id"] for piece in stage_outputs["packing"] if piece["start"] == 0
        )
        == id_counts["mixing"]
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def through(request, spark, tmp_path, monkeypatch):
    """Return a function that runs a stage without quality labels and counts occurrences of each output row.

    Parametrized to cover both broadcast and shuffle joins.
    """
    if request.param == "shuffled":
        request.getfixturevalue("large_table_plans")
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "TILE_PAIRS", 4)
    empty_labels = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32()}
    ).empty_table()
    pq.write_table(empty_labels, tmp_path / "labels.parquet")

    def run_stage(stage, rows: list[tuple]) -> Counter:
        docs = make_documents_df(spark, rows, "lang", "source")
        result = stage(spark, docs, str(tmp_path))
        output_rows = result.collect()
        assert result.dtypes == docs.dtypes and {
            value for row in output_rows for value in row[4:]
        } == {"clash"}
        return Counter(row[:4] for row in output_rows)

    return run_stage


@pytest.fixture
def odd_corpus(draw) -> list[tuple]:
    clean_rows = [
        (doc_id, generate_text(draw, 30, lang), lang, "web")
        for doc_id, lang in enumerate(["xa", "xb"] * 10)
    ]
    return clean_rows + [(*row, None, None) for row in EDGE_CASE_ROWS]


def test_quality_stage_without_labels_drops_only_texts_with_no_words(
    through, odd_corpus
):
    expected = Counter(row for row in odd_corpus if split_lowercase_words(row[1]))
    assert through(corpus_pipeline.keep_good_quality, odd_corpus) == expected


def test_language_stage_classifies_unlabelled_rows_and_drops_texts_without_letters(
    through, odd_corpus
):
    unambiguous_rows = [(100, "kati moru sena puka", None, None)] * 2 + [
        row for row in odd_corpus if row[2] or row[0] == -3
    ]
    output_counts = through(
        corpus_pipeline.keep_known_languages, odd_corpus + unambiguous_rows[:2]
    )
    assert Counter(unambiguous_rows) <= output_counts and all(
        any(map(str.isalpha, text or "")) for _, text, _, _ in output_counts
    )


def test_language_stage_keeps_all_rows_when_none_are_labelled(spark, corpus_dir):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, "lang")
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, corpus_dir).collect()
        == docs.collect()
    )


def test_near_duplicate_stage_removes_duplicate_rows_and_texts(through, odd_corpus):
    duplicate_ids = {-7, -1}
    expected = Counter({row for row in odd_corpus if row[0] not in duplicate_ids})
    assert (
        through(corpus_pipeline.drop_near_duplicates, odd_corpus + odd_corpus[:1] * 20)
        == expected
    )


def test_mixing_stage_upsamples_edge_case_rows_unchanged(through, odd_corpus):
    input_counts = Counter(odd_corpus)
    output_counts = through(corpus_pipeline.mix_to_weights, odd_corpus)
    assert input_counts <= output_counts <= input_counts + input_counts and all(
        output_counts[row] == 2 for row in input_counts if row[3] == "web"
    )


def test_packing_stage_packs_all_edge_case_rows_without_truncation(spark, corpus_dir):
    pieces = corpus_pipeline.pack_for_training(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), corpus_dir
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input_produces_no_sequences(spark, corpus_dir, tmp_path):
    assert not any(run_pipeline_with_resume(spark, tmp_path, corpus_dir, []).values())
