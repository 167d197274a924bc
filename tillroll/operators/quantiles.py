"""Exact quantiles for groups of any size. Spark's ``percentile`` holds each group's values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale bucketing: values within about 0.1% of each other share a bucket.
BANDS_PER_DOUBLING = 700


def with_positions(
    histogram: DataFrame, group_by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``last_position`` (1-based, by ascending ``value_col``) and ``group_size`` to a table of value counts.

    One task sorts each group's distinct values, so call this directly only on low-cardinality data (days, cents).
    """
    window = Window.partitionBy(*group_by).orderBy(value_col)
    return histogram.withColumns(
        {
            "last_position": F.sum(count_col).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "group_size": F.sum(count_col).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile_value(value_col: str, percent: int) -> Column:
    """Aggregate ``with_positions`` output to the nearest-rank percentile, at position ceil(n * percent / 100)."""
    return F.min(
        F.when(
            F.col("last_position") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )


def exact_quantiles(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``group_size`` and linearly interpolated quantiles ``{column: p}`` per group from a ``count`` per value.

    A histogram of narrow buckets locates each target position, and only the distinct values in those buckets are
    sorted. ``counts`` is read twice, so materialize it first; it must not contain nulls.
    """
    value = F.col(value_col)
    bucket = F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * BANDS_PER_DOUBLING)
    histogram = counts.select(
        *group_by, value_col, F.col("count").alias("_count"), bucket.alias("_band")
    )

    ranks = {name: (F.col("group_size") - 1) * p for name, p in quantiles.items()}

    def contains_position(position: Column) -> Column:
        return (position >= F.col("_before")) & (
            position < F.col("_before") + F.col("_count")
        )

    bucket_counts = histogram.groupBy(*group_by, "_band").agg(
        F.sum("_count").alias("_count")
    )
    buckets = with_positions(bucket_counts, group_by, "_band", "_count")
    rank_matches = F.array(
        *(
            contains_position(round_fn(rank))
            for rank in ranks.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    target_buckets = (
        buckets.withColumn("_before", F.col("last_position") - F.col("_count"))
        .filter(F.array_contains(rank_matches, True))
        .select(*group_by, "_band", "_before", "group_size")
    )

    running_count = F.sum("_count").over(
        Window.partitionBy(*group_by, "_band").orderBy(value_col)
    )
    ranked = histogram.join(target_buckets, [*group_by, "_band"]).withColumn(
        "_before", F.col("_before") + running_count - F.col("_count")
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.min(F.when(contains_position(round_fn(rank)), value))
            for round_fn in (F.floor, F.ceil)
        )
        weight = rank - F.floor(rank)
        return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked.groupBy(*group_by, "group_size").agg(
        *(interpolate(ranks[name]).alias(name) for name in ranks)
    )
