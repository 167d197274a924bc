"""Toxicity scoring that is robust to obfuscated spellings.

Texts are first normalised by ``deobfuscation``. Words and word stems associated with toxic examples are selected as
features, and a logistic regression on their densities gives the score. There is no built-in word list, so the model
works in any language that the labels cover.
"""

from dataclasses import dataclass
from functools import reduce
from math import log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_lists, lengths_to_row_indices, row_sums, to_lists
from tillroll.llm.corpus import (
    in_fold,
    read_corpus,
    read_documents,
    sample_doc_ids,
    select_texts,
)
from tillroll.llm.deobfuscation import Deobfuscator, restore_texts, train_deobfuscator
from tillroll.llm.spans import Spans, distinct, split_words
from tillroll.llm.tasks import (
    Batches,
    record_batch,
    broadcast_model,
    rebatch_by_text_size,
)
from tillroll.storage.scratch import materialize

STEM_BYTES = range(4, 9)
# Feature counts are normalised by word count. EXTRA_WORDS smooths it so that a single match does not flag a very short
# text; LENGTH_POWER makes it sublinear so that a long text does not dilute a toxic passage too much.
EXTRA_WORDS, LENGTH_POWER = 45, 0.8
# Prior weight of a highly significant feature that occurs only in toxic texts.
CONFIDENT_FEATURE_WEIGHT = 8.0
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class Settings:
    """Training settings: use up to ``examples_per_label`` texts per label and select up to ``cues`` features.

    ``penalty`` is the strength of the L2 regularisation towards each feature's count-based prior weight.
    """

    examples_per_label: int = 15_000
    cues: int = 512
    penalty: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    cues: pd.Index
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        feature_ids, densities, offsets = compute_feature_densities(
            self.deobfuscator.restore(texts), self.cues
        )
        return _sigmoid(
            self.bias + row_sums(self.weights[feature_ids] * densities, offsets)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Train the deobfuscator on all ``docs``, and the classifier on those with ``toxic`` 0 or 1 in ``labels``.

    Duplicate texts count as one example, which is toxic if any of them is. Without toxic examples nothing is flagged.
    """
    deobfuscator = train_deobfuscator(docs)
    samples = [
        sample_doc_ids(
            labels.where(f"toxic = {label}"), settings.examples_per_label
        ).withColumn("toxic", F.lit(label))
        for label in (0, 1)
    ]
    labelled = (
        select_texts(docs)
        .join(F.broadcast(reduce(DataFrame.union, samples)), "doc_id")
        .select("toxic", "text")
    )
    restored = restore_texts(labelled, deobfuscator)
    examples = materialize(restored.groupBy("text").agg(F.max("toxic").alias("toxic")))

    features, priors = _select_features(examples, settings.cues)

    def extract_features(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ids, densities, offsets = compute_feature_densities(batch["text"], features)
            yield record_batch(
                toxic=batch["toxic"],
                cues=to_lists(ids, offsets),
                values=to_lists(densities, offsets),
            )

    table = examples.mapInArrow(
        extract_features, "toxic int, cues array<int>, values array<float>"
    ).toArrow()
    (columns, lengths), (values, _) = (
        from_lists(table[name].combine_chunks()) for name in ("cues", "values")
    )
    params = _fit_logistic_regression(
        lengths_to_row_indices(lengths),
        columns,
        values,
        table["toxic"].to_numpy(),
        priors,
        settings.penalty,
    )
    return ToxicityModel(deobfuscator, features, params[:-1], params[-1])


def predict_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 for the whole text, and ``predicted`` (1 if ``score`` >= 0.5).

    Null or empty texts have no features and get the lowest score. Duplicate rows and null ``doc_id`` values are
    preserved, and identical texts score the same. Other columns are ignored; empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield record_batch(
                doc_id=batch["doc_id"],
                score=model_broadcast.value.probabilities(batch["text"]),
            )

    scores = select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the labels is held out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return predict_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def compute_feature_densities(
    restored_texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's length-normalised feature counts in CSR form: feature indices, densities and row offsets."""
    words = split_words(restored_texts)
    form_hashes, word_ids = _hash_word_forms(words)
    feature_ids = features.get_indexer(form_hashes.ravel()).reshape(form_hashes.shape)
    hits = np.flatnonzero((feature_ids >= 0).any(axis=1)[word_ids])
    hit_idx, form_idx = np.nonzero(feature_ids[word_ids[hits]] >= 0)
    text_idx = np.searchsorted(words.offsets, hits[hit_idx], "right") - 1
    keys, counts = np.unique(
        text_idx << 32 | feature_ids[word_ids[hits[hit_idx]], form_idx],
        return_counts=True,
    )
    smoothed_lengths = (np.diff(words.offsets)[keys >> 32] + EXTRA_WORDS) / 100
    offsets = np.searchsorted(keys >> 32, np.arange(len(restored_texts) + 1))
    return (
        keys.astype(np.int32),
        (counts / smoothed_lengths**LENGTH_POWER).astype(np.float32),
        offsets,
    )


def _hash_word_forms(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word and stem hashes (0 if too short) per distinct word, and each input word's row index."""
    hashes, unique_idx, word_ids = distinct(words)
    form_hashes = np.zeros((len(hashes), 1 + len(STEM_BYTES)), np.uint64)
    form_hashes[:, 0] = ~hashes
    for column, size in enumerate(STEM_BYTES, 1):
        long_enough = np.flatnonzero(words.lengths[unique_idx] >= size)
        stems = Spans(
            words.data,
            words.starts[unique_idx[long_enough]],
            np.full(len(long_enough), size),
            words.offsets,
        )
        form_hashes[long_enough, column] = stems.hashes()
    return form_hashes.view(np.int64), word_ids


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the word forms most overrepresented in toxic texts, by log-likelihood ratio, and their prior weights.

    Among n forms, chance alone gives a ratio of nearly log n, so only forms above that get a large prior.
    """

    def count_forms(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            form_hashes, word_ids = _hash_word_forms(words)
            text_word_keys = np.unique(
                lengths_to_row_indices(np.diff(words.offsets)) << 32 | word_ids
            )
            is_toxic, rows = (
                batch["toxic"].to_numpy()[text_word_keys >> 32],
                text_word_keys & 0xFFFFFFFF,
            )
            word_idx, form_idx = np.nonzero(form_hashes)
            codes, hashes = pd.factorize(form_hashes[word_idx, form_idx])
            toxic, clean = (
                np.bincount(codes, np.bincount(rows, mask)[word_idx])
                for mask in (is_toxic, 1 - is_toxic)
            )
            yield record_batch(
                form=hashes, toxic=toxic.astype(np.int64), clean=clean.astype(np.int64)
            )

    partial = examples.mapInArrow(
        count_forms, "form bigint, toxic bigint, clean bigint"
    )
    counts = materialize(
        partial.groupBy("form").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate, num_tested = counts.agg(
        (F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2), F.count_if(toxic + clean > 1)
    ).first()
    base_rate = base_rate or 0.5
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    llr = toxic * F.log(toxic_rate / base_rate) + clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    prior = (
        CONFIDENT_FEATURE_WEIGHT
        * toxic_rate
        * toxic_rate
        / (1 + F.exp(log1p(num_tested) - 2 - llr))
    )
    candidates = counts.where(
        (toxic > 1) & (toxic_rate / (1 - toxic_rate) > 4 * base_rate / (1 - base_rate))
    )
    selected = (
        candidates.orderBy(llr.desc(), "form")
        .select("form", prior)
        .limit(max_features)
        .toArrow()
    )
    return pd.Index(selected[0].to_numpy()), selected[1].to_numpy()


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression on a sparse matrix with projected Adam. Return non-negative weights, then the bias.

    Weights are regularised towards ``priors``. Shrinking towards zero would leave a feature that always co-occurs
    with others too little weight to flag a text on its own.
    """
    params = np.append(priors, -CONFIDENT_FEATURE_WEIGHT / 2)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _TRAINING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        errors = (
            _sigmoid(bias + np.bincount(rows, weights[columns] * values, len(labels)))
            - labels
        )
        weight_gradient = np.bincount(
            columns, errors[rows] * values, len(weights)
        ) + penalty * (weights - priors)
        gradient = np.append(weight_gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient * gradient - second_moment)
        params -= (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
