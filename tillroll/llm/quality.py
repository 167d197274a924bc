"""Quality selection by importance resampling (Xie et al. 2023).

Two bag-of-n-grams models are fitted on hashed features: a target model on documents labelled good, and a raw model on
the whole corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents, without replacement, in proportion to their weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import GOLDEN_GAMMA, mix64, row_sums
from tillroll.llm.corpus import (
    in_fold,
    read_corpus,
    read_documents,
    sample_doc_ids,
    select_texts,
    uniform,
)
from tillroll.llm.spans import split_words
from tillroll.llm.tasks import (
    Batches,
    broadcast_model,
    sum_over_tasks,
    rebatch_by_text_size,
)
from tillroll.operators.ordering import number_rows
from tillroll.storage.scratch import materialize

BUCKET_BITS = 16
TARGET_EXAMPLES = 500_000
# Weight of the raw model when interpolated into the target model, so unseen n-grams get a small nonzero probability.
RAW_FRACTION = 0.05
# Log weights are normalised to this word count. Otherwise document length would dominate the ranking.
EXAMPLE_WORDS = 128
# Pseudo-count added to each document's length, so that very short documents do not get extreme weights.
NEUTRAL_WORDS = 8

# Byte classes for word shape features; every other ASCII byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


def ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets of the four n-grams ending at each word, and each text's word offset.

    The features are unigrams and bigrams of words and of word shapes. A shape encodes the first and last byte class,
    the length, and whether the word repeats the previous one, capturing all caps, symbols and repetition in unseen words.
    """
    words = split_words(texts)
    text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]

    def lag(tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[text_starts] = 1
        return shifted

    word_hashes = words.hashes()
    edge_classes = (
        _BYTE_CLASSES[words.data[words.starts]] << 8
        | _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]]
    )
    length_bins = np.minimum(words.lengths // 2, 6).view(np.uint64)
    shapes = mix64(
        edge_classes << 8 | length_bins << 1 | (word_hashes == lag(word_hashes))
    )
    ngrams = [
        ngram
        for tokens in (word_hashes, shapes)
        for ngram in (tokens, tokens + lag(tokens) * GOLDEN_GAMMA)
    ]
    return [
        (ngram >> (64 - BUCKET_BITS)).view(np.int64) for ngram in ngrams
    ], words.offsets


def importance_weights(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``log_weight`` for each row of ``docs``, which is scanned twice and never shuffled.

    The raw model is fitted on all texts, and the target model on up to ``TARGET_EXAMPLES`` of ``target_ids``.
    """
    texts = select_texts(docs)
    examples = sample_doc_ids(target_ids, TARGET_EXAMPLES).withColumn(
        "is_target", F.lit(True)
    )

    def count_ngrams(batches: Batches, counts: np.ndarray) -> None:
        for batch in rebatch_by_text_size(batches):
            is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
            for histogram, mask in zip(counts, (is_target, ~is_target), strict=True):
                for buckets in ngram_buckets(batch["text"].filter(mask))[0]:
                    histogram += np.bincount(buckets, minlength=len(histogram))

    target, non_target = sum_over_tasks(
        texts.join(F.broadcast(examples), "doc_id", "left"),
        count_ngrams,
        (2, 1 << BUCKET_BITS),
    )
    log_ratios = broadcast_model(
        docs.sparkSession, _compute_log_ratios(target, target + non_target)
    )

    def compute_weights(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ngrams, offsets = ngram_buckets(batch["text"])
            totals = row_sums(
                sum(log_ratios.value[buckets] for buckets in ngrams), offsets
            )
            weights = totals * EXAMPLE_WORDS / (np.diff(offsets) + NEUTRAL_WORDS)
            yield batch.drop_columns("text").append_column(
                "log_weight", pa.array(weights, mask=np.diff(offsets) == 0)
            )

    return texts.mapInArrow(compute_weights, "doc_id bigint, log_weight double")


def resample_by_importance(
    docs: DataFrame, labels: DataFrame, count: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the ``log_weight``, 1-based sampling ``rank`` and ``selected`` flag for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, where 1 marks the target. The top ``count`` ranks are selected. The default
    count misclassifies the fewest labelled documents, so a corpus with no bad labels is kept in full.

    Null texts and texts without words get a null weight, rank last and are never selected. Null labels are ignored, and
    conflicting labels resolve to the lowest. Duplicate rows get the same sampling key and consecutive ranks; other ties
    are broken by ascending ``doc_id``. Without good labels all weights are equal. Other columns are ignored, and empty
    input gives an empty result.
    """
    deduped_labels = materialize(
        labels.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    )
    gumbel_key = F.col("log_weight") - F.log(-F.log(uniform("quality", seed)))
    scored = materialize(
        importance_weights(docs, deduped_labels.filter(F.col("label") == 1)).withColumn(
            "key", gumbel_key
        )
    )
    count = (
        _choose_selection_count(scored.join(deduped_labels, "doc_id", "left"))
        if count is None
        else count
    )
    ranked = number_rows(
        scored.withColumn("order", F.coalesce(-F.col("key"), F.lit(np.inf))),
        ["order", "doc_id"],
    )
    is_selected = F.col("key").isNotNull() & (F.col("seq_no") <= count)
    return ranked.select(
        "doc_id",
        "log_weight",
        F.col("seq_no").alias("rank"),
        is_selected.alias("selected"),
    )


def select_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents that resemble those labelled good, holding out a fifth of the labels for evaluation."""
    held_out = in_fold(5, 0)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return resample_by_importance(read_documents(spark, data_dir), labels).withColumn(
        "held_out", held_out
    )


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each bucket.

    Both sides use add-one smoothing at the target's scale, so very rare n-grams get a ratio near 1.
    """
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log(
        (1 - RAW_FRACTION) * (target_counts + 1) / (expected_counts + 1) + RAW_FRACTION
    )


def _choose_selection_count(scored: DataFrame) -> int:
    """Choose how many top keys to select, using a histogram with unit-width bins (a few thousand at most).

    Good documents score slightly high because the target model was fitted on them, so ties go to the largest count.
    """
    gain = F.count_if(F.col("label") == 1) - F.count_if(F.col("label") == 0)
    histogram = (
        scored.filter(F.col("key").isNotNull())
        .groupBy(-F.floor("key"))
        .agg(F.count("*"), gain)
    )
    cum_counts, cum_gains = np.cumsum(
        [(0, 0), *(row[1:] for row in sorted(histogram.collect()))], axis=0
    ).T
    return int(cum_counts[cum_gains == cum_gains.max()].max())
