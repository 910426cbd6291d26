"""A classifier for whether two zones are the same place, trained on data stewards' labels.

The model is a logistic regression over features that compare the two records' attributes. Every
feature is symmetric, so the order of the records does not affect the prediction.
"""

import logging
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.text import first_word, last_word, normalize
from lakewarden.operators.joins import suffix_columns
from lakewarden.sources.files import literal_rows
from lakewarden.sources.scratch import materialize
from lakewarden.taxi.zones import ATTRIBUTES, deduplicate_by_id, extract_qualifiers

log = logging.getLogger(__name__)

_INTERCEPT = "intercept"
# Fallback until both classes have labels: probability 0.5 at the manually set review threshold.
_DEFAULT_WEIGHTS = {_INTERCEPT: -8.0, "name_similarity": 9.0, "same_first_word": 1.0}


def with_zone_attributes(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join both zones' normalised attributes to ``(id_a, id_b)`` pairs, dropping unknown ids."""
    zones = materialize(
        deduplicate_by_id(lookup).select(
            F.col("locationid").alias("id"),
            *(
                F.coalesce(normalize(F.col(name)), F.lit("")).alias(name)
                for name in ATTRIBUTES
            ),
        )
    )
    return pairs.join(suffix_columns(zones, "a"), "id_a").join(
        suffix_columns(zones, "b"), "id_b"
    )


def _comparison_features() -> dict[str, Column]:
    def pair_columns(
        attribute: str, transform: Callable[[Column], Column] = lambda text: text
    ) -> list[Column]:
        return [transform(F.col(f"{attribute}_{side}")) for side in "ab"]

    def sorted_words(name: Column) -> Column:
        return F.sort_array(F.split(name, " "))

    def similarity(left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right))
        return F.zeroifnull(1 - F.try_divide(F.levenshtein(left, right), max_length))

    def is_exact_match(left: Column, right: Column) -> Column:
        return (left == right) & (left != "")

    words_a, words_b = pair_columns("zone_name", sorted_words)
    unshared_words = [
        F.array_except(words_a, words_b),
        F.array_except(words_b, words_a),
    ]
    has_qualifier = [
        extract_qualifiers(F.array_join(words, " ")) != "" for words in unshared_words
    ]
    features = {
        "name_similarity": similarity(*pair_columns("zone_name")),
        "sorted_words_similarity": similarity(
            F.array_join(words_a, ""), F.array_join(words_b, "")
        ),
        "unshared_words_similarity": similarity(
            *(F.array_join(words, "") for words in unshared_words)
        ),
        "name_missing": F.least(*pair_columns("zone_name")) == "",
        "same_words": words_a == words_b,
        "qualifiers_conflict": has_qualifier[0] & has_qualifier[1],
        "one_has_qualifier": has_qualifier[0] != has_qualifier[1],
        "same_first_word": is_exact_match(*pair_columns("zone_name", first_word)),
        "same_last_word": is_exact_match(*pair_columns("zone_name", last_word)),
        "same_borough": is_exact_match(*pair_columns("borough")),
        "same_service_zone": is_exact_match(*pair_columns("service_zone")),
    }
    return {name: value.cast("double") for name, value in features.items()}


def train_zone_matcher(labelled_pairs: DataFrame) -> DataFrame:
    """Train on pairs with zone attributes and ``is_match``; return ``(feature, weight)`` rows."""
    features = _comparison_features()
    training_df = materialize(
        labelled_pairs.filter(F.isnotnull("is_match")).select(
            F.col("is_match").cast("double").alias("label"),
            F.array(*features.values()).alias("features"),
        )
    )
    if tuple(training_df.agg(F.min("label"), F.max("label")).first()) == (0, 1):
        vector_df = training_df.withColumn(
            "features", array_to_vector(F.col("features"))
        )
        model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4).fit(vector_df)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    else:
        log.warning(
            "Verdicts of both kinds are needed; the model keeps its hand-set weights"
        )
        weights = _DEFAULT_WEIGHTS
    records = [
        {"feature": name, "weight": float(weight)} for name, weight in weights.items()
    ]
    return literal_rows(
        labelled_pairs.sparkSession, records, "feature string, weight double"
    )


def predict_matches(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``match_probability`` and ``predicted_match`` to pairs with zone attributes."""
    features = {_INTERCEPT: F.lit(1.0), **_comparison_features()}
    log_odds = sum(
        features[feature] * weight for feature, weight in sorted(model.collect())
    )
    scored = pairs.withColumn("match_probability", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted_match", F.col("match_probability") >= 0.5)
