"""Pack size imputation for item names that do not include a size.

Among similar products, more expensive packs are larger, so log size is modelled as a shared slope times log price plus
a per-name intercept. A name's features are its category and its character 5-grams after removing the size. Each feature
contributes the mean intercept of the names that share it, with more weight given to features with lower variance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import pack_kg, without_pack_size
from tillroll.functions.numbers import finite
from tillroll.functions.text import character_ngrams
from tillroll.operators.joins import lookup_join
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.prices.shelf import prices_by_day
from tillroll.plans.spending.purchases import read_purchases, read_shared_dictionary
from tillroll.schemas import STORE_A
from tillroll.storage.scratch import materialize

HOLDOUT_MODULUS = 5
FEATURE_LENGTH = 5
# Pseudo-count of names per feature, used to shrink its intercept and variance towards the global values.
PRIOR_NAMES = 1


def build_product_features(
    daily_prices: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Return each name's target ``known_kg`` and the features ``log_price`` and ``traits``, without target leakage."""
    size = pack_kg(F.col("name"))
    products = (
        daily_prices.groupBy(F.col("item_name").alias("name"))
        .agg(
            (
                _exact_sum(F.log(F.greatest("unit_cents", F.lit(1)))) / F.count("*")
            ).alias("log_price")
        )
        .withColumns(
            {
                "known_kg": F.when(size > 0, size),
                "item_name": without_pack_size(F.col("name")),
            }
        )
    )
    ngrams = character_ngrams(
        F.concat(F.lit(" "), F.lower(F.trim("item_name"))), FEATURE_LENGTH
    )
    # A multipack states the size of one unit, so it is compared only with other multipacks.
    is_multipack = F.col("item_name").rlike(r"\d[xX]")
    features = F.transform(
        F.array_append(ngrams, ""),
        lambda ngram: F.xxhash64("category", "is_multipack", ngram),
    )
    return (
        dictionary.classify(products)
        .withColumn("is_multipack", is_multipack)
        .select(
            F.col("name").alias("item_name"),
            "known_kg",
            "log_price",
            F.array_distinct(features).alias("traits"),
        )
    )


def with_estimated_mass(training: DataFrame, products: DataFrame) -> DataFrame:
    """Fit the model to ``training`` and add ``estimated_kg`` to ``products``. Defaults to 1 kg with no training data."""
    x = F.col("log_price")
    y = F.log("known_kg")
    n = F.col("names")
    training = training.filter(finite(F.col("known_kg")).isNotNull())
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = [
        F.count("*").alias("names"),
        *(_exact_sum(term).alias(name) for name, term in terms.items()),
    ]
    feature_stats = materialize(
        training.withColumn("trait", F.explode("traits")).groupBy("trait").agg(*sums)
    )

    def comoment(left: str, right: str) -> Column:
        return F.col(left + right) - F.col(left) * F.col(right) / n

    slope = (
        feature_stats.agg(
            _exact_sum(comoment("x", "y")) / (_exact_sum(comoment("x", "x")) + 1)
        ).first()[0]
        or 0.0
    )
    intercept_sum = F.col("y") - slope * F.col("x")
    residual_ss = (
        comoment("y", "y")
        - 2 * slope * comoment("x", "y")
        + slope**2 * comoment("x", "x")
    )
    global_intercept, variance = (
        training.agg(*sums)
        .select(F.try_divide(intercept_sum, n), (residual_ss + 1) / (n + 1))
        .first()
    )
    global_intercept = global_intercept or 0.0
    variance = variance or 1.0

    intercept = (intercept_sum + PRIOR_NAMES * global_intercept) / (n + PRIOR_NAMES)
    weight = F.pow((residual_ss / variance + PRIOR_NAMES) / n, -2)
    model = feature_stats.select(
        "trait",
        "names",
        intercept.alias("offset"),
        F.least(weight, F.lit(1e6)).alias("weight"),
    )
    features = products.withColumn("trait", F.explode("traits")).drop("traits")
    weighted_features = lookup_join(features, model, ["trait"], "names", "left")
    mean_intercept = F.try_divide(
        _exact_sum(F.col("weight") * F.col("offset")), _exact_sum(F.col("weight"))
    )
    estimate = F.exp(F.coalesce(mean_intercept, F.lit(global_intercept)) + slope * x)
    return weighted_features.groupBy(products.drop("traits").columns).agg(
        estimate.alias("estimated_kg")
    )


def impute_missing_sizes(
    daily_prices: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Estimate sizes for names without one, and for a 20% holdout of the remaining names to measure the error."""
    products = materialize(build_product_features(daily_prices, dictionary))
    is_training = F.col("known_kg").isNotNull() & (
        F.length("item_name") % HOLDOUT_MODULUS != 0
    )
    estimated = with_estimated_mass(
        products.filter(is_training), products.filter(~is_training)
    )
    return estimated.select("item_name", "known_kg", "estimated_kg")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(value.cast("decimal(28, 10)")).cast("double")


def estimate_missing_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pack sizes for store A products with no size in their name (mass 0 in the spending table)."""
    daily_prices = prices_by_day(read_purchases(spark, data_dir, [STORE_A]))
    return impute_missing_sizes(
        daily_prices, read_shared_dictionary(spark, data_dir, places=())
    )
