"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import read_rows
from tillroll.llm import deobfuscation
from tillroll.llm.deobfuscation import (
    ALONE,
    NUM_CHARACTER_CLASSES,
    Deobfuscator,
    character_classes,
    get_character_candidates,
    smooth_witten_bell,
)
from tillroll.llm.toxicity import predict_toxicity, score_toxicity, train_toxicity_model

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "i.d.i.o.t!": "idiot",
    "stuuuupid": "stupid",
    "l 0 s 3 r": "loser",
    "id*ot": "idiot",
    "stu pid": "stupid",
    "st up id": "stupid",
    "id i0t": "idiot",
    "stupid idiot": "stupid idiot",
    "stu\N{ZERO WIDTH SPACE}pid": "stupid",
    "Kati, moru.": "kati moru",
}


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, label_rows = random.Random(4), [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)
    ]
    rows = [
        (doc_id, " ".join([generate_text(rng, 60), *rng.choices(INSULTS, k=2 * toxic)]))
        for doc_id, toxic in label_rows
    ]
    label_rows += [(-1, None), (None, 1), (-11, 0)]
    return train_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_restores_obfuscated_words_and_preserves_plain_words(model):
    restored = model.deobfuscator.restore(
        pa.array([f"sena {text} puka" for text in OBFUSCATED_INSULTS])
    )
    assert restored.to_pylist() == [
        f"sena {expected} puka " for expected in OBFUSCATED_INSULTS.values()
    ]


def test_preserves_spaces_in_plain_text_and_does_not_merge_words_across_texts(
    model, draw
):
    texts = [generate_text(draw, 2_000), "stu", "", "pid", "żółw stu", "pid"]
    assert [
        text.strip() for text in model.deobfuscator.restore(pa.array(texts)).to_pylist()
    ] == texts


def test_merges_split_words_throughout_long_text(model):
    restored = model.deobfuscator.restore(
        pa.array(["żółw", "żółw kati stu pid " * 3_000])
    )
    assert restored.to_pylist() == ["żółw ", "żółw kati stupid " * 3_000]


def test_viterbi_matches_brute_force_decoding():
    log_probabilities = (
        np.log(
            np.random.default_rng(0).dirichlet(
                np.ones(NUM_CHARACTER_CLASSES), (NUM_CHARACTER_CLASSES,) * 3
            )
        )
        / 3
    )
    classes = character_classes()
    segments = ["a1.b3", "$*0x!", "|-4q", "7", "z+(é9"]

    def brute_force_decode(segment: str) -> str:
        scored_paths = []
        for path in product(
            *(get_character_candidates(min(ord(char), 128), ALONE) for char in segment),
            get_character_candidates(0, ALONE),
        ):
            text = ""
            context = (0, 0, 0)
            score = sum(channel_score for _, channel_score in path)
            for observed_char, (output, _) in zip(segment + " ", path, strict=True):
                code_point = (
                    ord(observed_char) if output == deobfuscation._ITSELF else output
                )
                if code_point and (classes[code_point] or any(context)):
                    text = text + chr(code_point)
                    score = score + log_probabilities[*context, classes[code_point]]
                    context = (
                        (*context[1:], classes[code_point])
                        if classes[code_point]
                        else (0, 0, 0)
                    )
            scored_paths.append((score, text))
        return max(scored_paths)[1]

    assert Deobfuscator(log_probabilities).restore(
        pa.array(segments)
    ).to_pylist() == list(map(brute_force_decode, segments))


def test_smoothed_probabilities_are_positive_and_normalized():
    probabilities = smooth_witten_bell(
        np.random.default_rng(0)
        .poisson(0.05, (NUM_CHARACTER_CLASSES,) * 3)
        .astype(float)
    )
    assert probabilities.min() > 0 and np.allclose(
        probabilities.sum(axis=-1), 1, atol=1e-5
    )


def test_obfuscation_does_not_change_score_and_edge_case_rows_are_non_toxic(
    spark, model
):
    toxic_rows = [
        (1, "kati idiot moru stupid"),
        (2, "kati 1d10t moru s t u p i d"),
        (3, "kati id iot moru stu pid"),
    ]
    predictions = predict_toxicity(
        make_documents_df(spark, toxic_rows + EDGE_CASE_ROWS), model
    ).collect()
    scores = {row.doc_id: row.score for row in predictions}
    assert len(predictions) == len(toxic_rows + EDGE_CASE_ROWS)
    assert {row.doc_id for row in predictions if row.predicted} == {1, 2, 3}
    assert (
        scores[1] == scores[2] == scores[3] <= 1
        and scores[-11] == scores[-10] == min(scores.values()) > 0
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(make_documents_df(spark, []), labels(spark, []))
    assert (
        predict_toxicity(make_documents_df(spark, [(1, "idiot")]), empty_model)
        .first()
        .predicted
        == 0
    )
    assert predict_toxicity(make_documents_df(spark, []), empty_model).collect() == []


def test_held_out_predictions_meet_minimum_recall_per_class(spark, larger_data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(larger_data_dir, "labels")
    }
    held_out_rows = [
        row
        for row in score_toxicity(spark, larger_data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((1, 0.8), (0, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
