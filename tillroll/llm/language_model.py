"""Document log-likelihoods under a word-level recurrent language model and a unigram baseline.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-document token (the empty word).
Each of the most frequent words has its own symbol in the network. All other words share one symbol per suffix bucket
and split its probability by their counts, with one count reserved for out-of-vocabulary words. This keeps the network
small while covering the full corpus vocabulary.

Training is data-parallel: each task trains the current weights on its documents, and the results are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_lists, row_sums, run_offsets, to_lists
from tillroll.llm.corpus import count_words, in_fold, read_documents, select_texts
from tillroll.llm.gru import Gru
from tillroll.llm.spans import Spans, split_words, whole
from tillroll.llm.tasks import (
    Batches,
    batch_by_size,
    record_batch,
    broadcast_model,
    sum_over_tasks,
    rebatch_by_text_size,
)
from tillroll.storage.scratch import materialize

# Maximum number and byte length of the frequent words whose counts are broadcast. All other counts are joined in.
BROADCAST_WORDS = 1_000_000
BROADCAST_WORD_BYTES = 32
# Tokens per pool of documents scored together, so that short documents share time steps with long ones.
_POOL_TOKENS = 4_000_000


@dataclass(frozen=True)
class Settings:
    """Network and training hyperparameters.

    Training runs ``averagings`` rounds of weight averaging. Each round reads one split of the documents, for one epoch
    in total. If the splits would have fewer than ``least_tokens`` tokens, the corpus is read multiple times.
    """

    common_words: int = 255
    endings: int = 509
    classes: int = 16
    embedding_size: int = 8
    state_size: int = 16
    window: int = 16
    lanes: int = 256
    learning_rate: float = 0.02
    averagings: int = 4
    least_tokens: int = 500_000


def tokens_of(texts: pa.Array) -> Spans:
    words = split_words(pc.ascii_lower(texts))
    starts, lengths = (
        np.insert(values, words.offsets[1:], 0)
        for values in (words.starts, words.lengths)
    )
    return Spans(
        words.data, starts, lengths, words.offsets + np.arange(len(words.offsets))
    )


@dataclass(frozen=True)
class SymbolMapping:
    """Maps tokens to symbol IDs. ``numbers`` holds the ID of each ``common`` word hash, then of each suffix bucket."""

    common: pd.Index
    numbers: np.ndarray

    def symbols(self, tokens: Spans, hashes: np.ndarray) -> np.ndarray:
        data = np.pad(tokens.data, (2, 0))
        ends = tokens.starts + tokens.lengths
        suffixes = (data[ends] * (tokens.lengths > 1)).astype(np.int32) << 8 | data[
            ends + 1
        ]
        word_indices = self.common.get_indexer(hashes)
        suffix_indices = len(self.common) + suffixes % (
            len(self.numbers) - len(self.common)
        )
        return self.numbers[np.where(word_indices < 0, suffix_indices, word_indices)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model in which P(token | symbol) = (count + 1) / symbol mass. ``counts`` is materialized."""

    counts: DataFrame
    alphabet: SymbolMapping
    masses: np.ndarray
    network: Gru
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Train on the full ``text`` of all rows. The weights vary slightly with the input partitioning."""
    texts = select_texts(docs)
    word_counts = materialize(
        count_words(texts.withColumn("group", F.lit(0)), tokens_of).drop("group")
    )
    symbol_mapping, masses = _build_symbol_mapping(word_counts, settings)
    # Balance the softmax classes by total square-root frequency to keep the average cost per token low.
    cumulative_sqrt_mass = np.cumulative_sum(np.sqrt(masses), include_initial=True)
    class_offsets = run_offsets(
        cumulative_sqrt_mass[:-1] * settings.classes // cumulative_sqrt_mass[-1]
    )
    network = Gru(class_offsets, settings.embedding_size, settings.state_size)

    weights = network.initial_weights(masses)
    num_splits = min(settings.averagings, ceil(masses.sum() / settings.least_tokens))
    for round_index in range(settings.averagings):
        round_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_splits)) == round_index % num_splits
        ).select("text")
        learning_rate = settings.learning_rate * (1 - round_index / settings.averagings)
        weights = _train_and_average(
            round_texts, symbol_mapping, network, weights, learning_rate, settings
        )
    return LanguageModel(word_counts, symbol_mapping, masses, network, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``n_tokens``, in-vocabulary count ``n_known``, ``train_tokens`` and two log10 probabilities.

    ``score`` is the model's score for the untruncated text. ``base_score`` is a unigram baseline with add-one
    smoothing. A null or empty text has only the end token. Duplicate rows are preserved, even with a null ``doc_id``,
    and identical texts score the same. With no training data, all tokens are out of vocabulary. Other columns are
    ignored. Empty input gives an empty result.
    """
    train_tokens, vocab_size = model.counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    partial_scores = _compute_partial_scores(select_texts(docs), model)

    # Carry document-level metrics through the join on an out-of-vocabulary sentinel key unique to each document.
    sentinel_key = F.format_string(" %d", "doc_id").cast("binary")
    exploded = partial_scores.select(
        "*",
        F.posexplode(F.array_prepend("rare_words", sentinel_key)).alias(
            "place", "word"
        ),
    )
    metric_names = ["n_tokens", "n_known", "log_counts", "log_context"]
    sentinel_metrics = [
        F.when(F.col("place") == 0, F.col(name)).alias(name) for name in metric_names
    ]
    doc_totals = (
        exploded.select("doc_id", "text_hash", "word", *sentinel_metrics)
        .join(model.counts, "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("n_tokens").alias("rows"),
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_log_counts"),
            *(F.max(name).alias(name) for name in metric_names),
        )
    )
    log_counts = F.col("log_counts") + F.col("rare_log_counts") / F.col("rows")
    return doc_totals.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + rare_known div rows").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (log_counts + F.col("log_context")).alias("score"),
    )


def score_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on the corpus, holding out a seventh of the documents, and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    scores = score_documents(docs, train_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _build_symbol_mapping(
    word_counts: DataFrame, settings: Settings
) -> tuple[SymbolMapping, np.ndarray]:
    """Return the symbol mapping and symbol masses, with the end token first and the rest by descending mass."""
    candidates = word_counts.where(
        F.length("word").between(1, BROADCAST_WORD_BYTES)
    ).orderBy(F.desc("count"), "word")
    common_words = [
        b"",
        *(bytes(row.word) for row in candidates.take(settings.common_words)),
    ]
    common_hashes = pd.Index(whole(pa.array(common_words)).hashes())
    unsorted_mapping = SymbolMapping(
        common_hashes, np.arange(len(common_hashes) + settings.endings)
    )

    def accumulate_masses(batches: Batches, masses: np.ndarray) -> None:
        for batch in batches:
            tokens = whole(batch["word"])
            masses += np.bincount(
                unsorted_mapping.symbols(tokens, tokens.hashes()),
                batch["count"].to_numpy() + 1,
                len(masses),
            )

    masses = sum_over_tasks(
        word_counts, accumulate_masses, unsorted_mapping.numbers.shape
    )
    masses = np.maximum(masses + (unsorted_mapping.numbers >= len(common_hashes)), 1)
    order = np.append(0, 1 + np.argsort(-masses[1:], kind="stable"))
    return (
        SymbolMapping(common_hashes, np.argsort(order).astype(np.int32)),
        masses[order],
    )


def _train_and_average(
    texts: DataFrame,
    symbol_mapping: SymbolMapping,
    network: Gru,
    weights: np.ndarray,
    rate: float,
    settings: Settings,
) -> np.ndarray:
    def encode_batches(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_text_size(batches):
            tokens = tokens_of(batch["text"])
            yield symbol_mapping.symbols(tokens, tokens.hashes())

    def train_partition(batches: Batches, weighted_sums: np.ndarray) -> None:
        streams = map(
            np.concatenate, batch_by_size(encode_batches(batches), len, _POOL_TOKENS)
        )
        local_weights, num_tokens = network.train(
            weights, streams, settings.window, settings.lanes, rate
        )
        weighted_sums += num_tokens * np.append(local_weights, 1.0)

    weighted_sums = sum_over_tasks(texts, train_partition, (len(weights) + 1,))
    return (
        (weighted_sums[:-1] / weighted_sums[-1]).astype(weights.dtype)
        if weighted_sums[-1]
        else weights
    )


def _get_frequent_log_counts(word_counts: DataFrame) -> pd.Series:
    """Return log10(count + 1), indexed by word hash, for up to ``BROADCAST_WORDS`` of the most frequent words."""
    short_words = word_counts.where(
        F.length("word") <= BROADCAST_WORD_BYTES
    ).withColumn("level", F.floor(4 * F.log2("count")))
    cutoff_level, num_words = -1, 0
    for level, words_at_level in sorted(
        short_words.groupBy("level").agg(F.count("*")).collect(), reverse=True
    ):
        if (num_words := num_words + words_at_level) > BROADCAST_WORDS:
            cutoff_level = level
            break
    frequent_words = (
        short_words.where(F.col("level") > cutoff_level)
        .select("word", "count")
        .toArrow()
    )
    log_counts = pd.Series(
        np.log10(frequent_words["count"].to_numpy() + 1),
        whole(frequent_words["word"].combine_chunks()).hashes(),
    )
    return log_counts[~log_counts.index.duplicated(keep=False)]


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's map-side partial scores and the ``rare_words`` whose counts still need to be joined."""
    log_counts_bc = broadcast_model(
        texts.sparkSession, _get_frequent_log_counts(model.counts)
    )
    symbol_mapping = model.alphabet
    network = model.network
    weights = model.weights
    log_masses = np.log10(model.masses)

    def look_up_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = tokens_of(batch["text"])
        hashes = tokens.hashes()
        word_indices = log_counts_bc.value.index.get_indexer(hashes)
        symbols = symbol_mapping.symbols(tokens, hashes)
        rare_indices = np.flatnonzero(word_indices < 0)
        rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
        return record_batch(
            doc_id=batch["doc_id"],
            text_hash=batch["text_hash"],
            n_tokens=np.diff(tokens.offsets),
            n_known=np.diff(tokens.offsets - rare_offsets),
            log_counts=row_sums(
                log_counts_bc.value.to_numpy()[word_indices[word_indices >= 0]],
                tokens.offsets - rare_offsets,
            ),
            rare_words=to_lists(
                tokens.strings(rare_indices).cast(pa.binary()), rare_offsets
            ),
            log_masses=row_sums(log_masses[symbols], tokens.offsets),
            symbols=to_lists(symbols, tokens.offsets),
        )

    def score_partition(batches: Batches) -> Batches:
        pools = batch_by_size(
            map(look_up_tokens, rebatch_by_text_size(batches)),
            lambda batch: len(batch["symbols"].values),
            _POOL_TOKENS,
        )
        for pool in map(pa.concat_batches, pools):
            symbol_log_likelihoods = network.log_likelihoods(
                weights, *from_lists(pool["symbols"])
            ) / np.log(10)
            log_context = pa.array(
                symbol_log_likelihoods - pool["log_masses"].to_numpy()
            )
            yield pool.drop_columns(["log_masses", "symbols"]).append_column(
                "log_context", log_context
            )

    schema = (
        "doc_id bigint, text_hash int, n_tokens bigint, n_known bigint, log_counts double, rare_words array<binary>, "
        "log_context double"
    )
    return texts.withColumn("text_hash", F.hash("text")).mapInArrow(
        score_partition, schema
    )
