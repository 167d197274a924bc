"""Operators on columns of small sets, represented as sorted arrays."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.storage.scratch import materialize


def explode_pairs(rows: DataFrame, array_col: str) -> DataFrame:
    """Explode the sorted array ``array_col`` into one row per element pair with ``first`` < ``second``.

    Intended for sets drawn from the dictionary, whose size does not grow with the data. Group identical sets first.
    """
    remaining_elements = F.slice(array_col, F.col("_index") + 2, F.size(array_col))
    # With a non-outer generator, Spark would infer a filter, push it down, and also compute the sets before grouping.
    return (
        rows.select("*", F.posexplode_outer(array_col).alias("_index", "first"))
        .withColumn("second", F.explode(remaining_elements))
        .drop(array_col, "_index")
    )


def greedy_max_coverage(
    rows: DataFrame, candidates_col: str, sum_cols: Sequence[str], limit: int
) -> list[Row]:
    """Greedily select up to ``limit`` candidates, each covering the most weight that is still uncovered.

    ``candidates_col`` is the sorted array of strings that cover a row, and the first of ``sum_cols`` is its weight.
    Ties go to the smallest string. Returns each ``choice`` with the sums over the rows that it newly covers.

    One pass over the data usually selects several candidates. Marginal gains never increase, so the top candidates
    can be accepted in order until one has its gain reduced by those before it.
    """
    weight_col = sum_cols[0]
    totals = [F.sum(name).alias(name) for name in sum_cols]
    groups = materialize(rows.groupBy(candidates_col).agg(*totals))
    selected: list[Row] = []
    while len(selected) < limit:
        selected_choices = nested_literal(
            [row.choice for row in selected], "array<string>"
        )
        uncovered = groups.filter(~F.arrays_overlap(candidates_col, selected_choices))
        gains = (
            uncovered.withColumn("choice", F.explode(candidates_col))
            .groupBy("choice")
            .agg(*totals)
        )
        top_candidates = gains.orderBy(F.desc(weight_col), "choice").take(
            limit - len(selected)
        )
        if not top_candidates:
            break
        ranked_choices = nested_literal(
            [row.choice for row in top_candidates], "array<string>"
        )
        best_choice = F.get(F.array_intersect(ranked_choices, candidates_col), 0)
        net_gains = dict(
            uncovered.groupBy(best_choice).agg(F.sum(weight_col)).collect()
        )
        selected += takewhile(
            lambda row, net_gains=net_gains: net_gains.get(row.choice)
            == row[weight_col],
            top_candidates,
        )
    return selected
