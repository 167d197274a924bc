"""Null-safe equi-joins for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.filters import split_by_bloom_filter
from tillroll.operators.partitioning import get_shuffle_partitions
from tillroll.storage.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
# A key is hot when it produces more row pairs than fit in one tile. Outside the top MAX_HOT_KEYS, no key can
# account for more than 1/MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000
TILE_PAIRS = 1_000_000
TILE_WIDTH = 1_000
# Enough bits for any day number in the years 1 to 9999.
_DAY_BITS = 22


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size of ``rows`` as JSON in bytes, or 0 if empty. Used to decide whether to broadcast."""
    return rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table; ``how`` is 'inner' or any left join.

    ``lookup`` must have one row per key, with ``count_col`` estimating how many of ``rows`` have that key.
    Its size is measured first. A small table is broadcast to avoid shuffling ``rows``; otherwise each hot key
    is salted across as many tasks as it needs.
    """
    lookup = materialize(lookup)
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return _null_safe_join(rows, F.broadcast(lookup), on, how)
    counts = lookup.select(
        F.xxhash64(*on).alias("_key"),
        F.col(count_col).alias("left"),
        F.lit(1).alias("right"),
    )
    return _join_in_tiles(rows, lookup, on, how, counts)


def lookup_anti_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Run a left anti ``lookup_join`` on input that is cheap to rescan. Only rows that may match are ever shuffled."""
    lookup = materialize(lookup)
    candidate_df, unmatched_df = split_by_bloom_filter(rows, lookup, on)
    return unmatched_df.unionByName(
        lookup_join(candidate_df, lookup, on, count_col, "left_anti")
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split each hot key's row pairs into tiles across tasks.

    Adaptive query execution cannot do this, because it detects skew from input size rather than output size. Both
    sides are scanned twice, so they should be cheap to read.
    """
    key_hash = F.xxhash64(*on).alias("_key")
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    counts = tagged_keys.groupBy("_key").agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
    )
    return _join_in_tiles(left, right, on, "inner", counts)


def precedence_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    earlier_col: str,
    later_col: str,
) -> DataFrame:
    """Join rows with equal ``on`` keys where the left date ``earlier_col`` is before the right date ``later_col``.

    No other pairs are generated. One day number is less than another if and only if, after a common bit prefix, it
    has a 0 where the other has a 1. The inequality thus becomes an equi-join on that bit's position and the prefix.
    """

    def explode_bit_prefixes(side: DataFrame, date_col: str, bit: int) -> DataFrame:
        day_number = f"datediff({date_col}, DATE '0001-01-01')"
        return (
            side.withColumn(
                "_bit", F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS - 1)))
            )
            .filter(f"getbit({day_number}, _bit) = {bit}")
            .withColumn("_above", F.expr(f"shiftright({day_number}, _bit + 1)"))
        )

    joined = tiled_join(
        explode_bit_prefixes(left, earlier_col, 0),
        explode_bit_prefixes(right, later_col, 1),
        [*on, "_bit", "_above"],
    )
    return joined.drop("_bit", "_above")


def _join_in_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, counts: DataFrame
) -> DataFrame:
    spark = left.sparkSession
    num_pairs = F.col("left").cast("double") * F.col("right")
    right_tiles = F.ceil(F.col("right") / TILE_WIDTH)
    left_tiles = F.ceil(num_pairs / right_tiles / TILE_PAIRS)
    hot_keys = (
        counts.filter(num_pairs > TILE_PAIRS)
        .orderBy(num_pairs.desc())
        .select("_key", left_tiles, right_tiles)
    )
    tiles_by_key = {row[0]: tuple(row) for row in hot_keys.take(MAX_HOT_KEYS)}
    if not tiles_by_key:
        return _null_safe_join(left, right, on, how)
    tile_counts = F.broadcast(
        spark.createDataFrame(
            list(tiles_by_key.values()), "_key bigint, _left bigint, _right bigint"
        )
    )
    join_keys = [*on, "_left", "_right"]

    def add_salt(side: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        """Salt each row by a hash of its content, and replicate it for every salt value of the other side."""
        return (
            side.withColumn("_key", F.xxhash64(*on))
            .join(tile_counts, "_key", "left")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(*side.columns), F.col(salt_col)))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .drop("_key")
        )

    joined = _null_safe_join(
        add_salt(left, "_left", "_right"),
        add_salt(right, "_right", "_left"),
        join_keys,
        how,
        get_shuffle_partitions(spark),
    )
    return joined.drop("_left", "_right")


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join on a struct of the keys so that nulls compare equal, using exactly ``num_partitions`` if given."""
    sides = [
        left.withColumn("_on", F.struct(*on)),
        right.withColumn("_on", F.struct(*on)).drop(*on),
    ]
    if num_partitions:
        sides = [side.repartition(num_partitions, "_on") for side in sides]
    return sides[0].join(sides[1], "_on", how).drop("_on")
