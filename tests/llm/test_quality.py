"""Test quality filtering by importance resampling. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_lowercase_words,
)
from tests.tables import read_rows
from tillroll.llm import quality
from tillroll.llm.quality import resample_by_importance, select_quality


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, quality int")
    )


def test_selects_good_and_rejects_bad_held_out_documents(spark, larger_data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(larger_data_dir, "labels")
    }
    held_out = [
        row
        for row in select_quality(spark, larger_data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.selected == label
                    for row in held_out
                    if true_labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )


def test_top_k_selection_samples_in_proportion_to_weights(spark, monkeypatch):
    weights = spark.range(20_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight"
    )
    monkeypatch.setattr(quality, "importance_weights", lambda docs, target_ids: docs)
    selected = resample_by_importance(weights, labels(spark, []), count=6_000).filter(
        "selected"
    )
    drop_rates = {
        parity: 1 - count / 10_000
        for parity, count in selected.groupBy(F.col("doc_id") % 2).count().collect()
    }
    assert drop_rates[0] + drop_rates[1] == pytest.approx(1.4)
    assert drop_rates[1] == pytest.approx(drop_rates[0] ** 3, abs=0.03)


def test_detects_spam_late_in_text_and_ranks_edge_case_rows(spark, draw):
    rows = [(doc_id, generate_text(draw, 80)) for doc_id in range(80)]
    rows += [
        (doc_id, generate_text(draw, 80).upper().replace(" ", "!! "))
        for doc_id in range(80, 100)
    ]
    rows += [(100, generate_text(draw, 500) + " BUY!!" * 3_000), *EDGE_CASE_ROWS]
    label_rows = [(doc_id, int(doc_id < 80)) for doc_id in range(0, 100, 2)] + [
        (1, None),
        (None, 1),
        (80, 1),
    ]
    resampled = resample_by_importance(
        make_documents_df(spark, rows), labels(spark, label_rows)
    ).collect()
    selected_ids = {row.doc_id for row in resampled if row.selected}
    assert sorted(row.rank for row in resampled) == list(range(1, len(rows) + 1))
    assert selected_ids & set(range(101)) == set(range(80))
    assert not selected_ids & {
        doc_id for doc_id, text in rows if not split_lowercase_words(text)
    }


@pytest.mark.parametrize("labelled", [0, 20])
def test_selects_all_documents_when_there_are_no_negative_labels(spark, draw, labelled):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(draw, 30)) for doc_id in range(50)]
    )
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(labelled)])
    assert resample_by_importance(docs, labels_df).filter("selected").count() == 50
    assert (
        resample_by_importance(make_documents_df(spark, []), labels_df).collect() == []
    )
