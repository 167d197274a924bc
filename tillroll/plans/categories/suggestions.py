"""Keyword suggestions for unmatched purchases, selected by greedy maximum coverage."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.functions.text import character_ngrams
from tillroll.operators.keywords import KeywordDictionary
from tillroll.operators.sets import greedy_max_coverage
from tillroll.plans.categories.review import aggregate_by_name
from tillroll.plans.spending.purchases import read_purchases, read_shared_dictionary
from tillroll.storage.scratch import materialize

MAX_SUGGESTIONS = 20
KEYWORD_PREFIX_LENGTH = 6


def suggestions(
    lines: DataFrame, dictionary: KeywordDictionary, max_keywords: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Select up to ``max_keywords`` keywords, each covering the most lines not covered by earlier selections.

    A candidate is the six-letter prefix of an unmatched name, and covers every name that contains it.
    """
    unmatched = materialize(dictionary.unmatched(aggregate_by_name(lines)))
    text = F.lower("item_name")
    prefix = F.regexp_substr(text, F.lit(rf"\A\p{{L}}{{{KEYWORD_PREFIX_LENGTH}}}"))
    # Materialize so Spark can split names that share a frequent n-gram (a skewed join key) across tasks.
    candidates = materialize(unmatched.select(prefix.alias("keyword")).distinct())
    coverage = (
        unmatched.select(
            "*",
            F.explode(
                F.array_distinct(character_ngrams(text, KEYWORD_PREFIX_LENGTH))
            ).alias("keyword"),
        )
        .join(candidates, "keyword", "left_semi")
        .groupBy(unmatched.columns)
        .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
    )
    picks = greedy_max_coverage(coverage, "keywords", ["lines", "cents"], max_keywords)

    total_lines = unmatched.agg(F.sum("lines")).first()[0]
    cumulative_lines = accumulate(pick.lines for pick in picks)
    report = [
        dict(
            round_no=round_no,
            keyword=pick.choice,
            lines=pick.lines,
            cents=pick.cents,
            open_lines=total_lines - covered,
        )
        for round_no, (pick, covered) in enumerate(
            zip(picks, cumulative_lines, strict=True), start=1
        )
    ]
    schema = "array<struct<round_no: int, keyword: string, lines: bigint, cents: bigint, open_lines: bigint>>"
    return lines.sparkSession.range(1).select(F.inline(nested_literal(report, schema)))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to 20 new keywords, selected greedily to cover the most unclassified purchases."""
    return suggestions(
        read_purchases(spark, data_dir),
        read_shared_dictionary(spark, data_dir, places=()),
    )
