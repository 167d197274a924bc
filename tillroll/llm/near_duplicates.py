"""Near-duplicate detection with similarity sketches, LSH banding, exact verification and connected components.

Texts whose sketches match in a band share a bucket. Any two linked (near-duplicate) texts in a bucket end up in the
same component, regardless of bucket size, without materializing all of the bucket's pairs:

1. Exact duplicates are reduced to one representative.
2. Each text is compared with the smallest id of its buckets. This connects most of a group with one pair per text.
3. A bucket contained in one component is resolved. Large buckets are pruned of texts that share too few shingles with
   any other component, which only collided because of boilerplate. Large buckets with the same representative text
   have mostly the same members, and are merged so that these are compared once instead of once per band.
4. The remaining texts are compared across components, in tiles, using a bitmap filter with no false negatives.
   If many pairs remain, each text's top few are verified first, and more only while its bucket is unresolved.

Every link is verified against the full shingle sets.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
    positions_in_runs,
    concat_ranges,
    row_sums,
    run_offsets,
    to_binary,
    to_lists,
)
from tillroll.llm.corpus import (
    select_distinct_documents,
    read_documents,
    select_texts,
    exclude_documents,
)
from tillroll.llm.sketches import (
    SimilarityConfig,
    band_keys,
    fast_sketches,
    min_symmetric_differences,
    parity_bitmaps,
    shingle_hashes,
    shingle_set,
)
from tillroll.llm.tasks import (
    Batches,
    record_batch,
    rebatch_by_text_size,
    rebatch_by_group,
)
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.partitioning import get_shuffle_partitions
from tillroll.storage.scratch import materialize

# A tile compares two blocks of about this many texts. Buckets above this size count as large.
BLOCK = 128
# Linked texts share about 12 buckets on average, so the first pass skips pairs that share fewer than this.
_TELLING_BUCKETS = 3
_PAIR_BATCH_SIZE = 500_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (the smallest connected ``doc_id``) and ``kept`` flag.

    Rows with no words, a null text or a null ``doc_id`` are never linked and always kept. Long texts are compared in
    full. Rows with the same ``doc_id`` are all returned and share a component, except that an exact duplicate is
    assigned to its original's component. Other columns are ignored. Empty input gives empty output.
    """
    texts = select_texts(docs)
    sketches = _with_original_ids(materialize(_compute_sketches(texts, similarity)))
    members = _get_bucket_members(
        sketches.filter(
            (F.col("doc_id") == F.col("original")) & (F.col("n_shingles") > 0)
        )
    )
    candidates = materialize(
        _with_bitmaps(_filter_to_members(texts, members), similarity)
    )

    links = _confirmed(_build_star_pairs(members), candidates, similarity)
    components = _find_components(links)
    members = _find_unresolved_members(_with_components(members, components, "doc_id"))
    members = _prune_large_buckets(members, candidates, similarity)
    pairs_per_doc = 2
    candidate_count = candidates.count()
    while not members.isEmpty():
        candidate_pairs = materialize(
            _generate_tile_pairs(members, candidates, similarity, pairs_per_doc)
        )
        pairs = _select_best_pairs(
            candidate_pairs, pairs_per_doc, affordable=pairs_per_doc * candidate_count
        )
        new_links = _confirmed(pairs, candidates, similarity)
        if new_link_count := new_links.count():
            links = links.union(new_links)
            components = _find_components(links)
        pending_buckets = materialize(
            candidate_pairs.join(pairs, pairs.columns, "left_anti")
            .select("bucket")
            .distinct()
        )
        if pending_buckets.isEmpty():
            break
        members = members.join(pending_buckets, "bucket", "left_semi").select(
            "bucket", "doc_id"
        )
        members = _find_unresolved_members(
            _with_components(members, components, "doc_id")
        )
        # Verified links merge components and shrink the next pass. Rejected pairs recur, so grow faster if most fail.
        pairs_per_doc *= 16 if 2 * new_link_count < pairs.count() else 2

    grouped = _with_components(
        sketches.select("doc_id", "n_shingles", "original"), components, "original"
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same ``doc_id`` are all dropped if any of them is. Those that also share their text are deduplicated.
    """
    status_by_id = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), _rows())
    )
    flagged_ids = materialize(status_by_id.filter("NOT kept OR rows > 1"))
    unique_docs = exclude_documents(docs, flagged_ids)
    repeated_ids = flagged_ids.filter("kept")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(select_distinct_documents(docs, repeated_ids))
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and mark the first of each group as kept."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=2)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            hashes, counts = shingle_hashes(batch["text"], similarity.words)
            sketches = fast_sketches(
                hashes, counts, similarity.bands * similarity.band_size
            )
            buckets = to_lists(band_keys(sketches, similarity.bands))
            yield record_batch(
                doc_id=batch["doc_id"],
                digest=batch["digest"],
                n_shingles=counts,
                buckets=buckets,
            )

    schema = "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        sketch_batches, schema
    )


def _with_original_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id among rows with identical text. Rows without words keep their own id."""
    digest_counts = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), _rows())
    )
    original_id = F.when(F.col("first") < F.col("doc_id"), F.col("first")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(
        sketches, digest_counts.filter("rows > 1"), ["digest"], "rows", "left"
    ).withColumn("original", original_id)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one row, with each bucket's smallest id as ``hub``."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), _rows())
    return materialize(
        lookup_join(members, buckets.filter("rows > 1"), ["bucket"], "rows").drop(
            "rows"
        )
    )


def _filter_to_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    member_ids = members.select("doc_id").distinct().withColumn("rows", F.lit(1))
    return lookup_join(texts, member_ids, ["doc_id"], "rows", "left_semi")


def _with_bitmaps(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_bitmaps(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            hashes, counts = shingle_hashes(batch["text"], similarity.words)
            bitmaps = to_binary(*parity_bitmaps(hashes, counts))
            yield record_batch(
                doc_id=batch["doc_id"],
                text=batch["text"],
                n_shingles=counts,
                bitmap=bitmaps,
            )

    return texts.mapInArrow(
        compute_bitmaps, "doc_id bigint, text string, n_shingles bigint, bitmap binary"
    )


def _build_star_pairs(members: DataFrame) -> DataFrame:
    """Pair each text with the hub that occurs most often across its buckets."""
    hub_counts = members.filter("doc_id != hub").groupBy("doc_id", "hub").agg(_rows())
    frequent_hubs = hub_counts.filter(F.col("rows") >= _TELLING_BUCKETS)
    return frequent_hubs.groupBy("doc_id").agg(
        F.min_by("hub", F.struct(-F.col("rows"), "hub")).alias("other")
    )


def _confirmed(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact similarity meets the threshold.

    ``other`` may be a hub, and so a skewed key. It is joined last, when its rows are large enough for Spark to split
    the skewed partitions.
    """

    def verify_pairs(batches: Batches) -> Batches:
        get_shingles = lru_cache(4)(lambda text: shingle_set(text, similarity.words))
        for batch in batches:
            shingle_sets = (
                map(get_shingles, map(pa.BinaryScalar.as_py, batch[name]))
                for name in ("text", "other_text")
            )
            is_match = [
                similarity.is_reached(len(a & b), len(a) + len(b))
                for a, b in zip(*shingle_sets, strict=True)
            ]
            yield batch.select(["doc_id", "other"]).filter(is_match)

    texts = candidates.select("doc_id", F.col("text").cast("binary"))
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other", "other_text"), "other"
    )
    return materialize(
        text_pairs.mapInArrow(verify_pairs, "doc_id bigint, other bigint")
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Map each linked ``id`` to the ``smallest`` id in its connected component."""
    labelled = materialize(
        connected_components(links.select(F.array("doc_id", "other").alias("members")))
    )
    min_ids = labelled.groupBy("component").agg(F.min("id").alias("smallest"), _rows())
    return lookup_join(labelled, min_ids, ["component"], "rows").select(
        "id", "smallest"
    )


def _with_components(rows: DataFrame, components: DataFrame, key: str) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("id", key), key, "left")
    return joined.withColumn("component", F.coalesce("smallest", key)).drop("smallest")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the bucket's size ``rows`` and largest component ``main``."""
    members = materialize(members.select("bucket", "doc_id", "component"))
    component_sizes = members.groupBy("bucket", "component").agg(
        _rows(), F.min("doc_id").alias("first")
    )
    main_component = F.max(F.struct("rows", "component", "first")).alias("main")
    buckets = component_sizes.groupBy("bucket").agg(
        main_component, F.sum("rows").alias("rows")
    )
    return lookup_join(members, buckets.filter("rows > main.rows"), ["bucket"], "rows")


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge large buckets after dropping the texts that overlap too little with other components to form a link."""
    is_large = F.col("rows") > BLOCK
    is_main = F.col("component") == F.col("main.component")
    large_bucket_docs = (
        members.filter(is_large)
        .groupBy("doc_id", "component")
        .agg(F.bool_or(~is_main).alias("is_doubtful"))
    )
    if (large_bucket_docs := materialize(large_bucket_docs)).isEmpty():
        return members
    low_overlap_ids = _find_low_overlap_docs(
        candidates.select("doc_id", "text").join(large_bucket_docs, "doc_id"),
        similarity,
    )
    remaining = members.filter(is_large).join(low_overlap_ids, "doc_id", "left_anti")
    merged = remaining.select(
        F.xxhash64("main.first").alias("bucket"), "doc_id", "component"
    ).distinct()
    return _find_unresolved_members(
        merged.union(members.filter(~is_large).select(merged.columns))
    )


def _find_low_overlap_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of ``is_doubtful`` texts that share too few shingles with other components to form a link."""

    def count_component_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            hashes, counts = shingle_hashes(batch["text"], similarity.words)
            shingles = pa.table(
                {
                    "shingle": hashes.view(np.int64),
                    "component": batch["component"].take(
                        lengths_to_row_indices(counts)
                    ),
                }
            )
            yield from shingles.group_by(
                shingles.column_names, use_threads=False
            ).aggregate([([], "count_all")]).to_batches()

    def explode_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            hashes, counts = shingle_hashes(batch["text"], similarity.words)
            row_idx = lengths_to_row_indices(counts)
            yield record_batch(
                shingle=hashes.view(np.int64),
                doc_id=batch["doc_id"].take(row_idx),
                size=counts[row_idx],
            )

    # Texts in a component share most of their shingles, so range-partition by component and pre-aggregate.
    texts = texts.repartitionByRange("component", "doc_id")
    shared_shingles = (
        texts.sortWithinPartitions("component")
        .mapInArrow(
            count_component_shingles,
            "shingle bigint, component bigint, count_all bigint",
        )
        .groupBy("shingle")
        .agg(
            F.sum("count_all").alias("rows"),
            (F.min("component") < F.max("component")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    doc_shingles = texts.filter("is_doubtful").mapInArrow(
        explode_shingles, "shingle bigint, doc_id bigint, size bigint"
    )
    unshared_shingles = lookup_join(
        doc_shingles,
        shared_shingles.drop("is_shared"),
        ["shingle"],
        "rows",
        "left_anti",
    )
    unshared_counts = unshared_shingles.groupBy("doc_id", "size").agg(_rows())
    return unshared_counts.filter(
        f"100 * (size - rows) < {similarity.percent} * size"
    ).select("doc_id")


def _generate_tile_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    pairs_per_doc: int,
) -> DataFrame:
    """Generate candidate pairs per ``bucket``. A row with null ids marks a bucket that has more pairs pending."""
    is_main = F.col("component") == F.col("main.component")
    # The main component's blocks are numbered last and are only compared with the other components' blocks.
    minor_blocks = F.ceil((F.col("rows") - F.col("main.rows")) / BLOCK)
    main_blocks = F.ceil(F.col("main.rows") / BLOCK)
    member_hash = F.xxhash64("doc_id", "bucket")
    block = F.when(is_main, minor_blocks + F.pmod(member_hash, main_blocks)).otherwise(
        F.pmod(member_hash, minor_blocks)
    )
    other_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_main, minor_blocks).otherwise(minor_blocks + main_blocks) - 1,
        )
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "opposite"), F.greatest("block", "opposite")
    )
    tiles = (
        members.join(candidates.drop("text"), "doc_id")
        .withColumns({"block": block, "opposite": other_block})
        .withColumn("tile", tile)
        .drop("main", "rows")
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile", "block", "doc_id")
    )

    def compare_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "tile"):
            yield from _compare_tiles(batch, similarity, pairs_per_doc)

    return tiles.mapInArrow(
        compare_batches,
        "bucket bigint, doc_id bigint, other bigint, differences bigint",
    )


def _compare_tiles(
    rows: pa.RecordBatch, similarity: SimilarityConfig, pairs_per_doc: int
) -> Batches:
    columns = (
        "tile",
        "block",
        "opposite",
        "bucket",
        "doc_id",
        "component",
        "n_shingles",
    )
    tile, block, other_block, bucket, doc_id, component, size = (
        rows[name].to_numpy() for name in columns
    )
    bitmaps = from_binary(rows["bitmap"], np.uint64)
    tile_offsets = run_offsets(tile)
    tile_idx = lengths_to_row_indices(np.diff(tile_offsets))
    # Pair each row of a tile's first block with its second block or, in a single-block tile, with all later rows.
    second_block_starts = tile_offsets[1:] - row_sums(
        block > other_block, tile_offsets, np.int64
    )
    right_starts = np.where(
        block == other_block, np.arange(len(rows)) + 1, second_block_starts[tile_idx]
    )
    pair_counts = (tile_offsets[1:][tile_idx] - right_starts) * (block <= other_block)

    chunk_offsets = run_offsets(
        lengths_to_offsets(pair_counts)[tile_offsets[tile_idx]] // _PAIR_BATCH_SIZE
    )
    for chunk in map(np.arange, chunk_offsets, chunk_offsets[1:]):
        left = np.repeat(chunk, pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        passes_size_filter = similarity.is_reached(
            np.minimum(size[left], size[right]), size[left] + size[right]
        )
        should_compare = passes_size_filter & (component[left] != component[right])
        left = left[should_compare]
        right = right[should_compare]
        total_sizes = size[left] + size[right]
        differences = min_symmetric_differences(*bitmaps, left, right)
        candidate_idx = np.flatnonzero(
            similarity.is_reached((total_sizes - differences) // 2, total_sizes)
        )
        candidate_idx = candidate_idx[
            np.argsort(differences[candidate_idx], kind="stable")
        ]

        is_within_limit = (
            np.bincount(tile_idx[left[candidate_idx]], minlength=len(tile_offsets) - 1)
            <= pairs_per_doc * BLOCK
        )
        is_selected = is_within_limit[tile_idx[left[candidate_idx]]]
        for side in (left[candidate_idx], right[candidate_idx]):
            order = np.argsort(side, kind="stable")
            is_selected[order[positions_in_runs(side[order]) < pairs_per_doc]] = True
        selected = candidate_idx[is_selected]
        pending_buckets = np.unique(bucket[left[candidate_idx[~is_selected]]])
        left = left[selected]
        right = right[selected]
        nulls = pa.nulls(len(pending_buckets), pa.int64())
        yield record_batch(
            bucket=pending_buckets, doc_id=nulls, other=nulls, differences=nulls
        )
        yield record_batch(
            bucket=bucket[left],
            doc_id=doc_id[right],
            other=doc_id[left],
            differences=differences[selected],
        )


def _select_best_pairs(
    candidate_pairs: DataFrame, pairs_per_doc: int, affordable: int
) -> DataFrame:
    """Select pairs to verify: all if there are at most ``affordable``, otherwise each text's top ``pairs_per_doc``."""
    pairs = materialize(candidate_pairs.drop("bucket").dropna().distinct())
    if pairs.count() > affordable:
        endpoints = pairs.withColumn("end", F.explode(F.array("doc_id", "other")))
        top_pairs = top_n_per_group(
            endpoints, ["end"], ["differences", "doc_id", "other"], pairs_per_doc
        )
        pairs = materialize(top_pairs.select(pairs.columns).distinct())
    return pairs.drop("differences")


def _rows() -> Column:
    return F.count("*").alias("rows")
