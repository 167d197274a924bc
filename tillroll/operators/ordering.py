"""Row numbering, running aggregates and run detection for tables or groups too large for a single task.

A plain window would sort all the rows in one task. These operators range-partition the rows into balanced slices,
process each slice independently, and propagate only one summary per slice to the subsequent slices.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.functions.text import fingerprint
from tillroll.operators.partitioning import (
    fits_in_one_task,
    get_shuffle_partitions,
    get_task_count,
    repartition_by_task,
)
from tillroll.storage.scratch import materialize

ROW_ID = "_row_id"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1
_SAMPLES_PER_SLICE = 100


def with_row_id(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a unique ``ROW_ID``. Use it as the last sort key to split skewed keys across tasks."""
    return materialize(rows.withColumn(ROW_ID, F.monotonically_increasing_id()))


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only a few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based ``seq_no`` in the given order, plus integer running sums given as ``{new column: column}``.

    Without running sums, the result is also sorted in that order.
    """
    sums = dict(running_sums or {})
    sliced = materialize(_sort_into_slices(rows, order_by))
    totals = sliced.groupBy("_slice").agg(
        F.count("*").alias("seq_no"), *(F.sum(sums[n]).alias(n) for n in sums)
    )
    summaries = {summary["_slice"]: summary for summary in totals.collect()}

    def get_slice_offset(name: str) -> Column:
        offsets = accumulate(
            (summaries[slice_id][name] or 0 for slice_id in sorted(summaries)),
            initial=0,
        )
        return _lookup_by_slice(dict(zip(sorted(summaries), offsets, strict=False)))

    new_columns = {"seq_no": get_slice_offset("seq_no") + F.col("_position") + 1}
    for name, column in sums.items():
        new_columns[name] = get_slice_offset(name) + F.coalesce(
            F.sum(column).over(_cumulative_window()), F.lit(0)
        )
    return (
        (_repartition_by_slice(sliced) if sums else sliced)
        .withColumns(new_columns)
        .drop("_slice", "_position")
    )


def number_in_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based ``seq_no`` within each group in the given order."""
    return with_running_sum(rows, group_by, order_by, "seq_no", F.lit(1))


def number_stored_rows(
    rows: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``seq_no`` within each group in ascending order. The input should be cheap to rescan.

    Nothing is materialized. A row's slice depends only on its key, so one pass over the keys computes the slice sizes,
    and one shuffle then sorts and numbers the rows. The result is sorted in that order.
    """
    spark, count = rows.sparkSession, rows.count()
    sliced = _assign_slices_by_key(
        rows, [*group_by, *order_by], count, get_task_count(spark, count)
    )
    if group_by:
        return _running_aggregate_over_slices(
            sliced, group_by, order_by, "seq_no", F.lit(1), F.sum, _add_offset
        ).drop("_slice")
    sizes = dict(sorted(sliced.groupBy("_slice").count().collect()))
    slice_offset = _lookup_by_slice(
        dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))
    )
    seq_no = (
        slice_offset + F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    )
    return (
        repartition_by_task(sliced, "_slice", count)
        .sortWithinPartitions(*order_by)
        .withColumn("seq_no", seq_no)
        .drop("_slice")
    )


def sort_stored_rows(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows that are cheap to rescan in ascending order. Uses far less disk than ``orderBy`` on large inputs."""
    if fits_in_one_task(count := rows.count()):
        return rows.orderBy(*order_by)
    sliced = _assign_slices_by_key(
        rows, order_by, count, get_task_count(rows.sparkSession, count)
    )
    return (
        repartition_by_task(sliced, "_slice", count)
        .drop("_slice")
        .sortWithinPartitions(*order_by)
    )


def with_running_sum(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the running sum of non-null ``value`` per group, including the current row."""
    return _with_running_aggregate(
        rows, group_by, order_by, name, value, F.sum, _add_offset
    )


def with_running_min(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
    value: Column,
) -> DataFrame:
    """Add column ``name`` with the running minimum of non-null ``value`` per group, including the current row."""
    return _with_running_aggregate(
        rows, group_by, order_by, name, value, F.min, F.least
    )


def with_run_positions(
    rows: DataFrame, order_by: Sequence[str], run_keys: Sequence[str]
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal values in the ``run_keys`` columns.

    Adds ``run_start``, the number of rows before the run, and ``run_offset``, the row's 0-based position in the run.
    """
    is_run_start = ~F.col("_alike").eqNullSafe(
        F.lag("_alike").over(Window.partitionBy("_slice").orderBy("_position"))
    )
    sliced = materialize(
        _repartition_by_slice(_sort_into_slices(rows, order_by))
        .withColumn("_alike", fingerprint(*run_keys))
        .withColumn(
            "_start",
            F.max(F.when(is_run_start, F.col("_position"))).over(_cumulative_window()),
        )
    )
    summaries = sliced.groupBy("_slice").agg(
        F.count("*"),
        F.min_by("_alike", "_position"),
        F.max_by("_alike", "_position"),
        F.max("_start"),
    )

    slice_offsets, first_run_start = {}, {}
    rows_seen, prev_key, prev_run_start = 0, None, 0
    for slice_id, size, first_key, last_key, last_start in sorted(summaries.collect()):
        slice_offsets[slice_id] = rows_seen
        first_run_start[slice_id] = (
            prev_run_start if first_key == prev_key else rows_seen
        )
        prev_key = last_key
        prev_run_start = (
            rows_seen + last_start if last_start else first_run_start[slice_id]
        )
        rows_seen += size

    offset = _lookup_by_slice(slice_offsets)
    run_start = F.when(
        F.col("_start") == 0, _lookup_by_slice(first_run_start)
    ).otherwise(offset + F.col("_start"))
    return sliced.select(
        *rows.columns,
        run_start.alias("run_start"),
        (offset + F.col("_position") - run_start).alias("run_offset"),
    )


def _with_running_aggregate(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = materialize(_sort_into_slices(rows, [*group_by, *order_by]))
    return _running_aggregate_over_slices(
        sliced, group_by, ["_position"], name, value, aggregate, combine
    ).drop("_slice", "_position")


def _running_aggregate_over_slices(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    grouped = sliced.withColumn("_group", F.struct(*group_by))
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    carryover = (
        grouped.groupBy("_group", "_slice")
        .agg(aggregate(value).alias("_total"))
        .select(
            "_group",
            "_slice",
            aggregate(F.col("_total")).over(preceding_slices).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        _repartition_by_slice(grouped)
        .withColumn(name, aggregate(value).over(_cumulative_window(group_by, order_by)))
        .join(F.broadcast(carryover), ["_group", "_slice"], "left")
        .select(*sliced.columns, combine(F.col(name), F.col("_carried")).alias(name))
    )


def _add_offset(own: Column, before: Column) -> Column:
    return own + F.coalesce(before, F.lit(0))


def _assign_slices_by_key(
    rows: DataFrame, order_by: Sequence[str], count: int, num_slices: int
) -> DataFrame:
    """Assign each row a slice by binary search over range bounds that are sampled once and embedded in the plan."""
    key = F.struct(*order_by)
    keys = rows.select(key.alias("key"))
    sample = keys.sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / max(count, 1)), seed=0
    )
    bounds_expr = f"transform(sequence(1, {num_slices}), n -> get(keys, int(n / {num_slices} * size(keys))))"
    sorted_sample = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    bounds = json.loads(sorted_sample.select(F.to_json(F.expr(bounds_expr))).first()[0])

    sliced = rows.withColumns({"_key": key, "_slice": F.lit(0)})
    for bit in reversed(range((num_slices - 1).bit_length())):
        midpoints = nested_literal(
            bounds[(1 << bit) - 1 :: 2 << bit], sorted_sample.schema["keys"].dataType
        )
        in_upper_half = (F.get(midpoints, "_slice") <= F.col("_key")).eqNullSafe(True)
        sliced = sliced.withColumn(
            "_slice", 2 * F.col("_slice") + in_upper_half.cast("int")
        )
    return sliced.drop("_key")


def _sort_into_slices(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort rows and add their slice and position in it. The bounds are sampled, so materialize before reuse."""
    return (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn(
            "_position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition. A window's hash partitioning would assign several to the same task."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), "_slice")


def _cumulative_window(
    group_by: Sequence[str] = (), order_by: Sequence[str] = ("_position",)
) -> Window:
    window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _lookup_by_slice(values: Mapping[int, int]) -> Column:
    dense_values = [
        values.get(slice_id) for slice_id in range(max(values, default=0) + 1)
    ]
    return F.get(nested_literal(dense_values, "array<bigint>"), F.col("_slice"))
