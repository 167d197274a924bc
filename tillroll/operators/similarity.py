"""Exact similarity search over names without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join, tiled_join
from tillroll.operators.partitioning import repartition_evenly, get_shuffle_partitions
from tillroll.storage.scratch import materialize

_BITMAP_WORDS = 2


def jaccard_similarity_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all (``left_id``, ``right_id``) pairs whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` has a unique ``id``, the flag ``is_left`` and an array of distinct ``tokens``; it is read several times.
    Candidate pairs must share a signature and pass two more filters before exact verification. None of the
    three filters produces false negatives:

    * signature (Wang et al. 2016): with tokens ordered by ascending frequency and split into m classes, two of the
      first m + 1 tokens that similar sets share are in the same class. Sets are joined on these prefix pairs and on
      their size bands, never on frequent tokens, which would approach a cross join;
    * position (Xiao et al. 2008): enough tokens must remain after that pair;
    * bitmap (Sandes et al. 2020): when hashed into bitmaps, sets cannot differ in more bits than tokens.
    """
    total_size = F.col("left_size") + F.col("right_size")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    hamming_distance = sum(
        F.expr(f"bit_count(left_bits{word} ^ right_bits{word})")
        for word in range(_BITMAP_WORDS)
    )
    candidates = (
        join_on_signatures(sets, threshold)
        .filter(meets_threshold(F.least("left_remaining", "right_remaining")))
        .filter(meets_threshold(F.shiftright(total_size - hamming_distance, 1)))
        .select("left_id", "right_id", "left_size", "right_size")
        .distinct()
    )
    overlap = F.size(F.array_intersect("left_tokens", "right_tokens"))
    return (
        candidates.join(
            sets.select("id", "tokens").toDF("left_id", "left_tokens"), "left_id"
        )
        .join(sets.select("id", "tokens").toDF("right_id", "right_tokens"), "right_id")
        .filter(meets_threshold(overlap))
        .select(
            "left_id",
            "right_id",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def join_on_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per signature shared by a left and a right set. This row count determines the search cost."""
    signatures = materialize(
        _build_signatures(_order_tokens_by_frequency(sets), threshold)
    )
    payload_cols = signatures.drop("is_left", "signature").columns

    def select_side(side: str) -> DataFrame:
        rows = signatures.filter(F.col("is_left") == (side == "left"))
        return rows.select(
            "signature",
            *(F.col(column).alias(f"{side}_{column}") for column in payload_cols),
        )

    return tiled_join(select_side("left"), select_side("right"), ["signature"])


def _order_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size``, its bitmap, and its hashed ``tokens`` that occur on both sides, rarest first."""
    tokens = sets.select(
        "id", "is_left", F.explode("tokens").alias("token")
    ).withColumn("token", F.xxhash64("token"))
    is_shared = F.min("is_left") != F.max("is_left")
    frequencies = tokens.groupBy("token").agg(
        F.count("*").alias("sets"), is_shared.alias("is_shared")
    )
    bit_mask = "shiftleft(1L, int(token & 63))"
    bitmap = [
        F.expr(
            f"bit_or(if(pmod(token >> 6, {_BITMAP_WORDS}) = {word}, {bit_mask}, 0)) AS bits{word}"
        )
        for word in range(_BITMAP_WORDS)
    ]
    sorted_tokens = F.sort_array(
        F.collect_list(F.when(F.col("is_shared"), F.struct("sets", "token")))
    )["token"]
    ordered_sets = (
        lookup_join(tokens, frequencies, ["token"], "sets")
        .groupBy("id", "is_left")
        .agg(sorted_tokens.alias("tokens"), F.count("*").alias("size"), *bitmap)
    )
    return repartition_evenly(ordered_sets)


def _build_signatures(ordered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's signatures for every candidate size band. A band spans one power of two to the next.

    Larger sets have more classes, which keeps the number of signatures linear in set size. Sets small enough to
    match on a single shared token have no classes, and each prefix token is a signature.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def band_expr(size: str) -> str:
        return f"(length(bin({size})) - 1)"

    def min_overlap_expr(total_size: str) -> str:
        return f"ceil(({total_size}) * {numerator} / {numerator + denominator})"

    min_size = f"ceil(size * {numerator} / {denominator})"
    max_size = f"size * {denominator} div {numerator}"
    set_band = band_expr("size")
    min_overlap = min_overlap_expr(f"size + greatest(shiftleft(1L, band), {min_size})")
    same_class_tokens = "filter(slice(tokens, 1, position), other -> pmod(other, classes) = pmod(token, classes))"
    return (
        ordered_sets.selectExpr(
            "*", f"explode(sequence({band_expr(min_size)}, {band_expr(max_size)})) band"
        )
        .withColumn(
            "classes",
            F.expr(
                f"{min_overlap_expr(f'shiftleft(2L, least(band, {set_band}))')} div 4"
            ),
        )
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, int(greatest(size(tokens) - {min_overlap} + classes + 1, 0))))",
        )
        .withColumnsRenamed({"pos": "position", "col": "token"})
        .selectExpr(
            "*", f"explode(if(classes = 0, array(token), {same_class_tokens})) earlier"
        )
        .selectExpr(
            *ordered_sets.drop("tokens").columns,
            "size(tokens) - position + classes remaining",
            f"xxhash64(earlier, token, if(is_left, band, {set_band}), if(is_left, {set_band}, band)) signature",
        )
    )


def find_one_edit_cliques(names: DataFrame) -> DataFrame:
    """Find groups (``members``, an array of ``id``) of distinct ``name`` values with a pairwise edit distance of 1.

    Any two names that differ by one code point insertion, deletion or substitution share a group, and no pairs
    are generated. A group contains the names that are equal after deleting the same position, plus that deletion
    variant if it is also a name, so group size is bounded by the alphabet.

    Strings are compared by the XOR of 128-bit hashes of each (character, position). A deletion shifts the later
    characters left by one, so two running XORs give the hashes of all deletion variants in one pass.
    """
    halves = ("high", "low")
    window = Window.partitionBy("id").orderBy("position")
    preceding, cumulative = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.currentRow)
    )
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def xor_hash(half: str, shift: int, frame: Window) -> Column:
        combined_hash = F.bit_xor(
            F.xxhash64(F.lit(half), "character", F.col("position") - shift)
        )
        return F.coalesce(combined_hash.over(frame), F.lit(0))

    def hash_deletion_variant(half: str) -> Column:
        return (
            xor_hash(half, 0, preceding)
            .bitwiseXOR(xor_hash(half, 1, unbounded))
            .bitwiseXOR(xor_hash(half, 1, cumulative))
        )

    partitioned_names = names.select("id", "name").repartition(
        get_shuffle_partitions(names.sparkSession), "id"
    )
    characters = partitioned_names.select(
        "id", F.posexplode(F.split("name", "")).alias("position", "character")
    )
    variant_hashes = characters.select(
        "id", "position", *(hash_deletion_variant(half).alias(half) for half in halves)
    )
    name_hashes = characters.groupBy(F.col("id").alias("shorter")).agg(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "character", "position")).alias(half)
            for half in halves
        )
    )
    members = F.col("members")
    shorter_id = F.col("shorter")
    return (
        variant_hashes.join(name_hashes, ["high", "low"], "left")
        .groupBy("high", "low", "position", "shorter")
        .agg(F.collect_list("id").alias("members"))
        .select(
            F.when(shorter_id.isNull(), members)
            .otherwise(F.array_append(members, shorter_id))
            .alias("members")
        )
        .filter(F.size("members") > 1)
    )
