"""Test the lattice against brute-force segmentation, and language predictions against held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.tables import read_rows
from tillroll.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    load_multilingual_vocabulary,
    predict_languages,
    train_language_models,
)
from tillroll.llm.segmentations import Lattice, Vocabulary


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbbb"])
    words = [b"abababa", b"b", b"", b"bbbbbxab"]
    weights = np.random.default_rng(3).normal(-2, 1, len(vocabulary.pieces))

    def list_segmentations(word: bytes) -> list[list[int]]:
        prefixes = [
            (piece_id, piece)
            for piece_id, piece in enumerate(vocabulary.pieces)
            if word.startswith(piece)
        ]
        return [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in list_segmentations(word[len(piece) :])
        ] or [[]]

    likelihoods = [
        sum(math.exp(weights[path].sum()) for path in list_segmentations(word))
        for word in words
    ]
    expected_counts = Counter()
    for word, likelihood in zip(words, likelihoods, strict=True):
        for path in list_segmentations(word):
            for piece_id in path:
                expected_counts[piece_id] += math.exp(weights[path].sum()) / likelihood

    lattice = Lattice(pa.array(words), vocabulary)
    assert lattice.log_likelihoods(weights[lattice.pieces]) == pytest.approx(
        np.log(likelihoods)
    )
    actual_counts = np.bincount(
        lattice.pieces, lattice.arc_posteriors(weights[lattice.pieces])
    )
    assert {
        piece_id: actual_counts[piece_id] for piece_id in np.flatnonzero(actual_counts)
    } == pytest.approx(dict(expected_counts))


def test_identifies_languages_of_held_out_documents(spark, larger_data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(larger_data_dir, "documents")
    }
    predictions = identify_languages(spark, larger_data_dir).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, draw):
    training_rows = [
        (doc_id, generate_text(draw, 50, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [*EDGE_CASE_ROWS, (500, None, "xa"), (501, "", "silent")]
    models = train_language_models(
        make_documents_df(spark, training_rows + edge_cases, "lang"),
        load_multilingual_vocabulary(),
    )
    test_rows = [
        (1, generate_text(draw, 2_000, "xa") + " " + generate_text(draw, 20_000, "xb")),
        (2, generate_text(draw, 5, "xc").upper()),
    ]
    predictions = predict_languages(
        make_documents_df(spark, test_rows + EDGE_CASE_ROWS), models
    ).collect()
    assert len(predictions) == len(test_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 2, -3)
    } == {1: "xb", 2: "xc", -3: "xa"}
    ids_without_letters = {
        doc_id
        for doc_id, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    }
    assert {
        row.doc_id for row in predictions if row.lang_pred == UNDETERMINED
    } == ids_without_letters
    assert predict_languages(
        make_documents_df(spark, [(1, None)]), models
    ).collect() == [(1, UNDETERMINED, 0.0)]
    assert predict_languages(make_documents_df(spark, []), models).collect() == []


def test_prediction_is_undetermined_without_training_data(spark):
    models = train_language_models(make_documents_df(spark, [], "lang"), Vocabulary([]))
    assert predict_languages(
        make_documents_df(spark, [(1, "kati")]), models
    ).collect() == [(1, UNDETERMINED, 0.0)]
