"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary, estimated by
expectation-maximisation on the word counts of all training texts. A text's likelihood is the sum over all its
segmentations. Pieces never cross word boundaries, so this factorises into a product of word likelihoods.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.llm.arrays import from_binary, row_sums, to_binary
from tillroll.llm.corpus import count_words, in_fold, read_documents, select_texts
from tillroll.llm.segmentations import Lattice, Vocabulary
from tillroll.llm.spans import SpanCache, Spans, is_ascii_letter, split_words
from tillroll.llm.tasks import (
    TEXT_BATCH_BYTES,
    Batches,
    record_batch,
    broadcast_model,
    sum_over_tasks,
    rebatch_by_text_size,
)
from tillroll.llm.tokenizer import get_vocabulary_path
from tillroll.operators.partitioning import repartition_evenly
from tillroll.storage.scratch import materialize

UNDETERMINED = "und"
# Caps the model size at 200 MB for a vocabulary of 50,000 pieces.
MAX_LANGUAGES = 1000
# Longer letter runs, as in scripts without spaces, get a forced piece boundary every RUN_BYTES bytes.
RUN_BYTES = 256
# Smoothing weights for interpolating piece probabilities with the cross-language mean and a uniform distribution.
SHARED, UNIFORM = 1e-2, 1e-4
_LATTICE_BYTES = 256 * 1024


def letter_runs(texts: pa.Array) -> Spans:
    """Split texts into lowercase, space-prefixed words. ASCII non-letters carry little signal and count as spaces."""
    data, offsets = from_binary(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    words = split_words(
        to_binary(np.where(is_ascii_letter(data) | (data >= 0x80), data, 0x20), offsets)
    )
    return Spans(
        words.data, words.starts - 1, words.lengths + 1, words.offsets
    ).in_parts(RUN_BYTES)


@dataclass
class LanguageModels:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    _cache: SpanCache = field(default_factory=SpanCache)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text.

        The model overstates word independence, so log scores are divided by the square root of the word count.
        """
        words = letter_runs(texts)
        word_log_likelihoods = from_binary(
            self._cache.map(words, self._word_likelihoods), np.float32
        )[0]
        logits = (
            row_sums(
                word_log_likelihoods.reshape(-1, len(self.languages)), words.offsets
            )
            + self.log_priors
        )
        logits /= np.sqrt(np.maximum(np.diff(words.offsets), 1))[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _word_likelihoods(self, words: pa.Array) -> pa.Array:
        batch_scores = []
        for batch in rebatch_by_text_size([record_batch(text=words)], _LATTICE_BYTES):
            lattice = Lattice(batch["text"], self.vocabulary)
            batch_scores.append(
                lattice.log_likelihoods(
                    self.log_probabilities.take(lattice.pieces, axis=0)
                )
            )
        return to_binary(np.vstack(batch_scores))


def train_language_models(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModels:
    """Train on the full ``text`` of all rows with a non-null ``lang``. EM iterations reread only the word counts."""
    labelled = select_texts(docs.filter(F.col("lang").isNotNull()), "lang")
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    language_index = (
        F.array_position(nested_literal(languages, "array<string>"), F.col("lang")) - 1
    )
    word_counts = count_words(
        labelled.withColumn("group", language_index.cast("int")), letter_runs
    )
    word_counts = materialize(
        repartition_evenly(word_counts.withColumnRenamed("word", "text"))
    )

    vocabulary_bc = broadcast_model(docs.sparkSession, vocabulary)
    num_pieces = len(vocabulary.pieces)
    log_probabilities = np.full(
        (num_pieces, len(languages)), -np.log(num_pieces), np.float32
    )
    for _ in range(iterations if languages else 0):
        expected_counts = _expected_counts(
            word_counts, vocabulary_bc, log_probabilities
        )
        piece_probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        smoothed_probs = (
            (1 - SHARED - UNIFORM) * piece_probs
            + SHARED * piece_probs.mean(axis=1, keepdims=True)
            + UNIFORM / num_pieces
        )
        log_probabilities = np.log(smoothed_probs).astype(np.float32)
    return LanguageModels(
        vocabulary, languages, np.log(list(doc_counts.values())), log_probabilities
    )


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each full text.

    Null texts and texts without letters are ``UNDETERMINED`` with score 0, as are all texts if ``models`` has no
    languages. Ties go to the first language in code point order. Duplicate rows are preserved and other columns are
    ignored. Empty input gives an empty result.
    """
    if not models.languages:
        return select_texts(docs).select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    models_bc = broadcast_model(docs.sparkSession, models)
    labels = [*models.languages, UNDETERMINED]
    batch_bytes = TEXT_BATCH_BYTES // max(1, len(models.languages) // 4)

    def predict(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, batch_bytes):
            posteriors = models_bc.value.posteriors(batch["text"])
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = pa.array(labels).take(
                np.where(has_letter, posteriors.argmax(axis=1), len(labels) - 1)
            )
            yield record_batch(
                doc_id=batch["doc_id"],
                lang_pred=predictions,
                score=posteriors.max(axis=1) * has_letter,
            )

    texts = select_texts(docs).withColumn("has_letter", F.col("text").rlike(r"\p{L}"))
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def load_multilingual_vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    models = train_language_models(
        docs.filter(~held_out), load_multilingual_vocabulary()
    )
    return predict_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _expected_counts(
    word_counts: DataFrame, vocabulary_bc: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""
    log_probabilities_bc = broadcast_model(word_counts.sparkSession, log_probabilities)

    def accumulate_counts(batches: Batches, expected_counts: np.ndarray) -> None:
        for batch in rebatch_by_text_size(batches, _LATTICE_BYTES):
            lattice = Lattice(batch["text"], vocabulary_bc.value)
            flat_indices = (
                lattice.pieces * expected_counts.shape[1]
                + batch["group"].to_numpy()[lattice.words]
            )
            posteriors = lattice.arc_posteriors(
                log_probabilities_bc.value.take(flat_indices)
            )
            np.add.at(
                expected_counts.reshape(-1),
                flat_indices,
                posteriors * batch["count"].to_numpy()[lattice.words],
            )

    return sum_over_tasks(word_counts, accumulate_counts, log_probabilities.shape)
