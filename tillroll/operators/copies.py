"""Deduplication of rows from files ingested more than once, keyed on ``file_id`` and ``line_no``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.filters import split_by_bloom_filter


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on ``file_id`` and, if present, ``line_no``. Most duplicates are dropped before the shuffle."""
    return df.dropDuplicates(
        [name for name in ("file_id", "line_no") if name in df.columns]
    )


def deduplicate_stored_rows(df: DataFrame) -> DataFrame:
    """Like ``deduplicate_rows``, for input that is cheap to rescan. Only files that may have duplicates are shuffled."""
    if "line_no" in df.columns:
        grouped = df.groupBy("file_id", _word_index())
        distinct_count = F.coalesce(F.bit_count(F.bit_or(_bit_mask())), F.lit(1))
    else:
        grouped = df.groupBy("file_id")
        distinct_count = F.lit(1)
    duplicate_keys = grouped.agg(
        (F.count("*") > distinct_count).alias("has_copies")
    ).filter("has_copies")
    candidate_df, unique_df = split_by_bloom_filter(df, duplicate_keys, ["file_id"])
    return unique_df.unionByName(deduplicate_rows(candidate_df))


def build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Encode the line numbers present as one bitmap ``bits`` per ``place``, file and ``word`` of 64 lines."""
    return lines.groupBy("place", "file_id", _word_index().alias("word")).agg(
        F.bit_or(_bit_mask()).alias("bits")
    )


def filter_unseen_lines(lines: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the lines not recorded in the stored ``bitmaps``. Bitmaps outside their ``file_id`` range are pruned."""
    pruned = bitmaps.filter(
        F.col("file_id").between(*lines.agg(F.min("file_id"), F.max("file_id")).first())
    )
    same_word = F.expr("place = _place AND file_id = _file_id") & (
        F.col("_word") == _word_index()
    )
    is_set = F.col("_bits").bitwiseAND(_bit_mask()) != 0
    return lines.join(
        pruned.toDF("_place", "_file_id", "_word", "_bits"),
        same_word & is_set,
        "left_anti",
    )


def _word_index() -> Column:
    return F.shiftright("line_no", 6)


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, line_no & 63)")
