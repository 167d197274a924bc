"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source's target is filled with full epochs first. For the remainder, each document gets an exponentially
distributed key divided by its quality. Ordering a source's documents by this key gives a weighted sample without
replacement, and documents are selected as long as they bring the source closer to its target.

Only sizes and keys are sorted, in range partitions, so skewed sources are safe. The result is one cutoff key per
source, which is applied to each document in the partition where it is read.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.constants import nested_literal
from tillroll.llm.corpus import read_documents, uniform
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import number_rows, with_running_sum
from tillroll.storage.scratch import materialize

_MIN_QUALITY = 1e-9


def word_count() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def prose_share() -> Column:
    """Return a quality weight up to 1 that drops steeply with the share of digits, symbols and capitals in ``text``."""
    prose_bytes = F.octet_length(F.regexp_replace("text", r"[!-`{-~]+", ""))
    return F.pow(F.try_divide(prose_bytes, F.octet_length("text")), 4)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` times the corpus size is split by ``weights``, capped at ``max_epochs`` per source.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. ``size`` and ``quality`` are per-document column expressions. A null size
    counts as 0, and documents with null or zero quality are sampled last.
    """

    weights: Mapping[str, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: float = 2.0
    size: Column = field(default_factory=word_count)
    quality: Column = field(default_factory=prose_share)
    seed: int = 0

    def key(self) -> Column:
        return (
            -F.log(uniform("mix", self.seed))
            / F.greatest(self.quality, F.lit(_MIN_QUALITY))
        ).alias("key")

    def weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            source_weight = F.try_element_at(
                nested_literal(dict(self.weights), "map<string,double>"),
                F.col("source"),
            )
            return F.coalesce(source_weight, F.lit(0.0))
        weight_index = (F.col("seq_no") - 1) % len(self.weights)
        return F.get(
            nested_literal(list(self.weights), "array<double>"),
            weight_index.cast("int"),
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size``, its source's ``source_size`` and ``target``, and how much of it is sampled.

    ``taken`` is ``copies`` times the size. Documents are never split, so a source misses its target by at most half
    a document.

    Null is treated as a regular source, and a source of size 0 gets no allocation. Sampling is deterministic on
    ``doc_id``, so reruns match, and duplicate rows each count but are selected or skipped together. Other columns are
    ignored. Empty input gives empty output.
    """
    keyed_docs = _assign_sampling_keys(docs, config)
    planned = _with_copy_counts(
        keyed_docs, _compute_quotas(keyed_docs, config)
    ).withColumn("taken", F.col("copies") * F.col("size"))
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by the number of copies that ``plan_mix`` assigns it."""
    wrapped = docs.select("source", config.key(), F.struct("*").alias("row"))
    planned = _with_copy_counts(
        wrapped, _compute_quotas(_assign_sampling_keys(docs, config), config)
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count and report the number of words sampled from each document."""
    return plan_mix(read_documents(spark, data_dir), MixConfig())


def _assign_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.coalesce(config.size.cast("bigint"), F.lit(0)).alias("size")
    return materialize(docs.select("doc_id", "source", size, config.key()))


def _targets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, redistributing the excess of capped sources until no more reach the cap."""
    source_sizes = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = number_rows(
        source_sizes.withColumn("unnamed", F.col("source").isNull()),
        ["unnamed", "source"],
    )
    weight = config.weight()
    max_size = F.col("source_size") * float(config.max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = max_size <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * float(config.budget) - F.sum(
            F.when(is_capped, max_size).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            target = F.least(max_size, weight * size_per_weight).alias("target")
            return sources.select("source", "documents", "source_size", target)
        size_per_weight = next_size_per_weight


def _compute_quotas(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's number of full ``epochs`` and ``last_key``, the cutoff key for its partial epoch."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _targets(keyed_docs, config).withColumn("epochs", epochs)
    running_totals = with_running_sum(
        keyed_docs, ["source"], ["key", "doc_id"], "so_far", F.col("size")
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    is_closer_to_target = F.col("so_far") - F.col("size") / 2 < remainder
    last_key = F.max(F.when(is_closer_to_target, F.col("key"))).alias("last_key")
    return (
        lookup_join(running_totals, targets, ["source"], "documents")
        .groupBy(*targets.columns)
        .agg(last_key)
    )


def _with_copy_counts(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return lookup_join(keyed_docs, quotas, ["source"], "documents").withColumn(
        "copies", F.col("epochs") + extra_copy
    )
