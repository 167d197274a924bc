"""Test GRU gradients against finite differences, and document scores against a unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_lowercase_words,
)
from tests.tables import read_rows
from tillroll.llm import gru, language_model
from tillroll.llm.gru import END, Gru
from tillroll.llm.language_model import (
    Settings,
    score_documents,
    score_likelihoods,
    train_language_model,
)

NETWORK = Gru(np.array([0, 1, 4, 9]), embedding_size=3, state_size=4)


@pytest.fixture
def weights():
    return np.random.default_rng(1).normal(
        0, 0.7, len(NETWORK.initial_weights(np.ones(9)))
    )


def compute_expected_scores(
    rows: list[tuple], training_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts).item(),
                counts.total(),
                base_score,
            )
        )
    return expected


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    window = *rng.integers(9, size=(2, 6, 5)), rng.normal(size=(5, 4))
    deltas = 1e-6 * np.eye(len(weights))
    losses = [
        [
            NETWORK.loss_and_gradient(weights + delta, *window)[0]
            for delta in sign * deltas
        ]
        for sign in (1, -1)
    ]
    assert NETWORK.loss_and_gradient(weights, *window)[1] == pytest.approx(
        np.subtract(*losses) / 2e-6, abs=1e-7
    )


def test_factored_softmax_sums_to_one(weights):
    losses = [
        NETWORK.loss_and_gradient(weights, np.array([[5]]), np.array([[symbol]]))[0]
        for symbol in range(9)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_batched_window_scoring_matches_per_document_scoring(weights, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 8)
    sequences = [
        np.append(np.random.default_rng(size).integers(1, 9, size), END)
        for size in (3, 0, 41, 17, 3)
    ]
    mean_log_likelihoods = [
        -NETWORK.loss_and_gradient(
            weights, np.roll(tokens, 1)[:, None], tokens[:, None]
        )[0]
        for tokens in sequences
    ]
    lengths = np.array([len(tokens) for tokens in sequences])
    assert NETWORK.log_likelihoods(
        weights, np.concatenate(sequences), lengths
    ) == pytest.approx(lengths * mean_log_likelihoods)


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_held_out_documents(
    spark, corpus_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = score_likelihoods(spark, corpus_dir).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in scores],
        compute_expected_scores(rows, training_rows),
    )
    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == dict(rows).keys() - dict(
        training_rows
    ).keys()
    assert (
        0
        > sum(row.score for row in held_out)
        > 0.96 * sum(row.base_score for row in held_out)
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    model = train_language_model(
        make_documents_df(spark, [(doc_id, "a b c d " * 30) for doc_id in range(40)])
    )
    ordered, permuted = sorted(
        score_documents(
            make_documents_df(spark, [(1, "a b c d"), (2, "c a d b")]), model
        ).collect()
    )
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert ordered.score > permuted.score + 3


@pytest.mark.parametrize(("trained", "broadcast_words"), [(True, 10), (False, 1_000)])
def test_scores_edge_case_rows_with_joined_or_missing_counts(
    spark, draw, monkeypatch, trained, broadcast_words
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(draw, 40)) for doc_id in range(30)),
    ]
    training_rows = rows[1::2] * trained
    model = train_language_model(
        make_documents_df(spark, training_rows), Settings(averagings=1)
    )
    scores = score_documents(make_documents_df(spark, rows), model).collect()
    assert_same_rows(
        [row[:5] for row in scores], compute_expected_scores(rows, training_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
