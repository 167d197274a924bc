"""Test mixing targets against a reference allocation, and sampling against its expected probabilities."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, split_lowercase_words
from tests.plans import recorded
from tests.tables import read_rows
from tillroll.llm.mixing import MixConfig, mix_documents, mix_sources, plan_mix


def compute_expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: weights[source] * words_per_weight for source in weights
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_lowercase_words(text))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_lowercase_words(row[1]))) for row in rows
    )
    for row in plan:
        plan_by_source[row.source].append(row)
    for source, target in compute_expected_targets(sizes).items():
        source_rows, epochs = plan_by_source[source], target // max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert all(
            row.copies in (epochs, min(epochs + 1, 2))
            and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mix_meets_targets_without_python_udfs(spark, corpus_dir):
    with recorded(spark) as run:
        plan = mix_sources(spark, corpus_dir).collect()
    assert run.found("Window") and not run.found("Python|Arrow|Pandas")
    rows = read_rows(corpus_dir, "documents")
    assert_meets_targets(
        plan, [(row["doc_id"], row["text"], row["source"]) for row in rows]
    )


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, draw, large_table_plans
):
    sources = draw.choices(
        ["hot", None, "", "B", "ż", "\N{GRAPES}"], [8, 3, 3, 2, 4, 1], k=600
    )
    rows = [
        (doc_id, "w " * draw.randrange(90), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (doc_id, text, "odd" if text and text.strip() else "silent")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = make_documents_df(spark, rows, "source")
    plan = plan_mix(docs, MixConfig()).collect()
    assert_meets_targets(plan, rows)
    mixed = mix_documents(docs.repartition(5), MixConfig())
    assert mixed.columns == docs.columns
    expected_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed.select("doc_id").collect())
        == expected_copies
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 16000, 'web', 'unwanted') AS source"
    )
    config = MixConfig(
        {"web": 1}, budget=0.25, size=F.lit(1), quality=1 + F.col("doc_id") % 2 * 2
    )
    sampling_rates = (
        plan_mix(docs, config).groupBy("source", F.col("doc_id") % 2).avg("copies")
    )
    drop_rates = {
        (source, parity): 1 - rate for source, parity, rate in sampling_rates.collect()
    }
    assert drop_rates["unwanted", 0] == drop_rates["unwanted", 1] == 1
    assert 8_000 * (2 - drop_rates["web", 0] - drop_rates["web", 1]) == pytest.approx(
        5_000
    )
    # Tripling the weight is equivalent to three independent trials, so the drop probability is cubed.
    assert drop_rates["web", 1] == pytest.approx(drop_rates["web", 0] ** 3, abs=0.03)


def test_empty_input_produces_empty_mix(spark):
    assert (
        mix_documents(make_documents_df(spark, [], "source"), MixConfig()).collect()
        == []
    )
