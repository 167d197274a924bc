"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last return rows
of ``documents``. ``run`` writes each stage's output as Parquet to a shared directory, which truncates the lineage so
that losing an executor never triggers recomputation of an earlier stage.

Every stage processes texts without truncation and returns empty output for empty input. Extra columns, regardless of
name, pass through all stages but the last. The filters treat rows with the same ``doc_id``, including null, as one
document: if any of them is rejected, all are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, read_documents, exclude_documents
from tillroll.llm.language_id import (
    load_multilingual_vocabulary,
    predict_languages,
    train_language_models,
)
from tillroll.llm.mixing import MixConfig, mix_documents
from tillroll.llm.near_duplicates import remove_near_duplicates
from tillroll.llm.packing import (
    pack_sequences,
    explode_sequence_pieces,
    load_training_encoder,
)
from tillroll.llm.quality import resample_by_importance
from tillroll.llm.sketches import SimilarityConfig
from tillroll.session import build_session
from tillroll.storage.files import HadoopFileSystem, published
from tillroll.storage.scratch import scratch_path

MIN_LANGUAGE_SCORE = 0.65


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target distribution.

    Texts that are null or have no words are dropped; without labels, nothing else is. Duplicate rows are preserved,
    and ties in weight are broken by a random value derived from ``doc_id``. Nulls in other columns have no effect.
    """
    resampled = resample_by_importance(docs, read_corpus(spark, sf_dir, "labels"))
    return exclude_documents(docs, resampled.filter(~F.col("selected")))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's languages.

    Texts that are null, have no letters or tie between languages are dropped. Rows with a null ``lang`` are classified
    like any other, but if every ``lang`` is null there is no training data and all rows are kept. Duplicate rows are
    preserved.
    """
    models = train_language_models(docs, load_multilingual_vocabulary())
    if not models.languages:
        return docs
    return exclude_documents(
        docs,
        predict_languages(docs, models).filter(F.col("score") < MIN_LANGUAGE_SCORE),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 80%.

    The smallest ``doc_id`` in each group is kept. Rows with no words, a null text or a null ``doc_id`` belong to no
    group and are kept. Duplicate rows are reduced to one.
    """
    return remove_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    A null source is treated as its own source, and a null or empty text has zero words. Duplicate rows are counted
    individually but sampled together.
    """
    return mix_documents(docs, MixConfig())


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence and a training step.

    A null or empty text is encoded as just the end-of-text token, and a long text is split into full windows. Rows
    with the same ``doc_id``, including null, are all packed and are distinguished by ``copy``.
    """
    return explode_sequence_pieces(pack_sequences(docs, load_training_encoder()))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, skipping stages that already have complete results in ``output``."""
    docs = read_documents(spark, sf_dir)
    output = output or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        if not HadoopFileSystem(spark, output).exists(stage_dir := f"{output}/{name}"):
            with published(spark, stage_dir) as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(temp_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' results; the same one resumes a stopped run",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)
