"""Test execution properties that matter on a cluster but cannot be verified from results on small datasets."""

import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.plans import recorded, settings
from tests.tables import make_receipt_line, write_tables
from tillroll.catalog import JOBS
from tillroll.operators import graph
from tillroll.operators.ordering import number_rows
from tillroll.plans.spending.normalize import normalize_all_stores
from tillroll.plans.spending.purchases import read_shared_dictionary
from tillroll.sources.tables import read_repartitioned, read_table
from tillroll.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    get_checkpoint_dir,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_avoids_unscalable_operators(
    spark, empty_data_dir, capsys, name
):
    result_df = JOBS[name](spark, empty_data_dir)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython",
        get_query_plan(result_df, capsys),
    )
    assert len(result_df.collect()) == (2 * 7 * 24 if name == "shopping_hours" else 0)


@pytest.mark.parametrize(
    "name", ["unified_spending", "append_to_sheet", "export_household_files"]
)
def test_sorted_sink_materializes_one_intermediate_copy(
    spark, tmp_path, monkeypatch, name
):
    def checkpoint_spy(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    checkpoints = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    with recorded(spark) as metrics:
        JOBS[name](
            spark,
            write_tables(
                tmp_path,
                receipt_lines_b=[make_receipt_line(i // 9, i) for i in range(700)],
            ),
        ).collect()
    assert (
        sum(df.count() == 700 for df in checkpoints) + metrics.written_rows // 700 == 2
    )


def test_skewed_household_is_matched_across_multiple_tasks(
    spark, tmp_path, large_table_plans
):
    lines = [
        make_receipt_line(i, 0, f"item {i}", household_id=i % 600 * (i % 3 > 0))
        for i in range(18_000)
    ]
    custom_entries = [
        {"custom_id": i, "household_id": i, "category": "Own", "keywords": ["7"]}
        for i in range(600)
    ]
    input_dir = write_tables(
        tmp_path, receipt_lines_b=lines, custom_categories=custom_entries
    )
    # Scale down the AQE partition size and skew thresholds to suit the small test table.
    aqe_keys = "advisoryPartitionSizeInBytes skewJoin.skewedPartitionThresholdInBytes skewJoin.skewedPartitionFactor"
    with settings(
        spark, {f"spark.sql.adaptive.{key}": "2" for key in aqe_keys.split()}
    ), recorded(spark) as metrics:
        matched_count = (
            JOBS["classify_with_custom_entries"](spark, input_dir)
            .filter("source = 'custom'")
            .count()
        )
    assert matched_count == sum("7" in row["item_name"] for row in lines)
    assert (
        0
        < metrics.most_rows_shuffled_to_a_task
        < sum(row["household_id"] == 0 for row in lines)
    )


def test_graph_search_materializes_only_the_frontier_per_hop(spark, monkeypatch):
    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    chain_df = spark.range(6).selectExpr("array(id, id + 1) AS members")
    graph.find_nearest_sources(
        chain_df, spark.range(1).selectExpr("id", "'start' AS source")
    )
    assert row_counts == [12, 1, 1, 1, 1, 1, 1, 1, 0]


def test_size_estimates_stay_bounded_in_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert (
        df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**128
        and df.count() == 3
    )


def test_normalization_uses_no_shuffle_join_or_window(spark, data_dir, capsys):
    store_dfs = (
        read_table(spark, data_dir, table)
        for table in ("receipts_a", "receipt_lines_b")
    )
    spending_df = normalize_all_stores(
        *store_dfs, read_shared_dictionary(spark, data_dir, places=())
    )
    assert not re.findall("Exchange|Join|Window", get_query_plan(spending_df, capsys))


def test_scans_prune_columns_and_push_down_filters(spark, data_dir, capsys):
    plan = get_query_plan(JOBS["classify_longest"](spark, data_dir), capsys)
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<body:array<struct<sellLine:struct<name:string>>>>",
        "struct<item_name:string>",
    }
    assert "PushedFilters: [IsNotNull(item_name)]" in plan
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)",
            get_query_plan(JOBS["rolling_spend"](spark, data_dir), capsys),
        )
    )
    assert not re.findall("item_name|file_name|noteLine|headerText", read_schemas)


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (16, False)])
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, capsys, row_groups, shuffled
):
    ids = np.random.default_rng(1).integers(2**62, size=2_000_000)
    pq.write_table(
        pa.table({"file_id": ids}),
        tmp_path / "receipts_a.parquet",
        len(ids) // row_groups,
    )
    assert (
        "Exchange"
        in get_query_plan(
            read_repartitioned(spark, str(tmp_path), "receipts_a"), capsys
        )
    ) == shuffled


def test_json_file_is_parsed_once(spark, data_dir, capsys):
    assert (
        get_query_plan(JOBS["scan_json_receipts"](spark, data_dir), capsys).count(
            "from_json("
        )
        == 1
    )


def test_row_numbers_are_correct_after_task_retries(spark, large_table_plans):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert sorted(number_rows(df, [F.desc("id")]).collect()) == [
        (i, 1000 - i) for i in range(1000)
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark, checkpoint_dir):
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert scratch_path(spark, "export").startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_checkpoint_dir(make_fake_session("local[8]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_fake_session("yarn"))
