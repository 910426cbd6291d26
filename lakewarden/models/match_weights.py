"""Unsupervised estimation of match weights and thresholds (Fellegi and Sunter, 1969).

Each pair within a block has an *agreement pattern*: its name similarity level and which other
fields are equal. Spark computes exact pair counts per pattern from group sizes and the similarity
search, without generating the record pairs. Expectation maximisation (EM) then fits a three-class
mixture model to those few counts (Winkler, 1992): duplicates, similar non-matches (such as the
north and south parts of one place), and unrelated records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.numbers import pair_count
from lakewarden.operators.matching.pairs import (
    count_pairs_between_groups,
    find_similar_name_pairs,
)
from lakewarden.session import concurrently
from lakewarden.sources.files import literal_rows
from lakewarden.sources.scratch import materialize

# A pair's name agreement level is the number of these similarity thresholds that it meets.
_NAME_BANDS = (0.8, 0.9, 1.0)
_NAME_LEVELS = ("below 0.8", "from 0.8", "from 0.9", "equal")
_FIELD_LEVELS = ("different", "equal")

# Prior probabilities of the agreement levels, one row per pair class.
_DUPLICATES, _LOOK_ALIKES, _UNRELATED = range(3)
_PRIOR_CLASS_PROPORTIONS = (0.01, 0.01, 0.98)
_PRIOR_NAME_PROBS = (
    (0.05, 0.15, 0.3, 0.5),
    (0.3, 0.4, 0.29, 0.01),
    (0.997, 0.001, 0.001, 0.001),
)
_PRIOR_FIELD_PROBS = ((0.1, 0.9), (0.1, 0.9), (0.9, 0.1))
_PRIOR_DISTINGUISHING_FIELD_PROBS = ((0.1, 0.9), (0.9, 0.1), (0.5, 0.5))
# Prior strength as a pseudocount of pairs, which keeps every probability above 0.
_PRIOR_PAIRS = 2.0
# Small lookups have few duplicates, so that class gets a stronger prior until data outweighs it.
_PRIOR_DUPLICATES = 50.0
_EM_ITERATIONS = 300

_REPORT_SCHEMA = (
    "field string, agreement string, pairs long, m_probability double, u_probability double, "
    "match_weight double, duplicate_share double, auto_merge_threshold double, "
    "review_threshold double"
)


@dataclass(frozen=True, eq=False)
class FieldWeights:
    """Pair counts and m (duplicate) and u (non-duplicate) probabilities per agreement level."""

    pairs: np.ndarray
    m: np.ndarray
    u: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The match weight (log-likelihood ratio) of each agreement level, in bits."""
        return np.log2(self.m / self.u)


@dataclass(frozen=True, eq=False)
class MatchWeights:
    """Per-field match weights, with ``name`` first, and thresholds on a pair's total weight."""

    fields: Mapping[str, FieldWeights]
    duplicate_share: float
    auto_merge_threshold: float
    review_threshold: float

    def pair_weight(self) -> Column:
        """Return a pair's weight from ``name_similarity``, ``<field>_a`` and ``<field>_b``."""

        def agreement_level(field: str) -> Column:
            if field == "name":
                return _name_agreement_level()
            return _indicator(F.col(f"{field}_a") == F.col(f"{field}_b"))

        return sum(
            F.get(F.lit(estimate.weights.tolist()), agreement_level(field))
            for field, estimate in self.fields.items()
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per field and level, each with the duplicate share and both thresholds."""
        records = [
            {
                "field": field,
                "agreement": label,
                "pairs": int(estimate.pairs[level]),
                "m_probability": estimate.m[level],
                "u_probability": estimate.u[level],
                "match_weight": estimate.weights[level],
                "duplicate_share": self.duplicate_share,
                "auto_merge_threshold": self.auto_merge_threshold,
                "review_threshold": self.review_threshold,
            }
            for field, estimate in self.fields.items()
            for level, label in enumerate(
                _NAME_LEVELS if field == "name" else _FIELD_LEVELS
            )
        ]
        return literal_rows(spark, records, _REPORT_SCHEMA)


def _indicator(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("int")


def _name_agreement_level() -> Column:
    return sum(
        _indicator(F.col("name_similarity") >= threshold) for threshold in _NAME_BANDS
    )


def count_agreement_patterns(records: DataFrame, fields: Sequence[str]) -> np.ndarray:
    """Count within-block pairs by name agreement level (first axis) and equality of each field.

    Pairs with a null or empty name always get the lowest name agreement level.
    """
    subsets = list(product((0, 1), repeat=len(fields)))
    valid_records = materialize(records.dropna(subset=["id", "block"]))
    named_records = valid_records.filter(F.col("name") != "")
    groups, name_pairs = concurrently(
        records.sparkSession,
        lambda: _count_agreement_groups(valid_records, fields, subsets),
        lambda: find_similar_name_pairs(
            named_records.select("block", "name").distinct(), _NAME_BANDS[0]
        ),
    )
    similar_name_counts = count_pairs_between_groups(
        name_pairs, groups, "subset", "values"
    )
    any_name_counts = groups.groupBy("block", "subset", "values").agg(
        pair_count(F.sum("count")).alias("pairs")
    )
    pattern_counts = (
        similar_name_counts.select(
            _name_agreement_level().alias("level"), "subset", "pairs"
        )
        .union(any_name_counts.select(F.lit(0), "subset", "pairs"))
        .groupBy("level", "subset")
        .sum("pairs")
    )
    counts = np.zeros((len(_NAME_LEVELS), *[2] * len(fields)), dtype=np.int64)
    for level, subset, num_pairs in pattern_counts.collect():
        counts[level, *subsets[subset]] = num_pairs
    # Index 0 of each axis holds the total over all levels; subtract the others to get the lowest.
    for axis in range(counts.ndim):
        by_level = np.moveaxis(counts, axis, 0)
        by_level[0] -= by_level[1:].sum(axis=0)
    return counts


def _count_agreement_groups(
    records: DataFrame, fields: Sequence[str], subsets: Sequence[tuple[int, ...]]
) -> DataFrame:
    """For each field subset, count records grouped by block, name and non-null field values."""

    def subset_struct(index: int) -> Column:
        selected_fields = (
            name for name, included in zip(fields, subsets[index]) if included
        )
        values = F.array(*selected_fields).cast("array<string>")
        return F.struct(F.lit(index).alias("subset"), values.alias("values"))

    return materialize(
        records.select(
            "block", "name", F.inline(F.array(*map(subset_struct, range(len(subsets)))))
        )
        .filter(F.forall("values", lambda value: value.isNotNull()))
        .groupBy("block", "name", "subset", "values")
        .count()
    )


def estimate_match_weights(
    records: DataFrame,
    distinguishing_fields: Sequence[str] = (),
    precision: float = 0.995,
    recall: float = 0.99,
) -> MatchWeights:
    """Estimate match weights for ``(id, block, name)`` records with additional text fields.

    Similar non-matches are expected to differ in ``distinguishing_fields``. The auto-merge
    threshold targets the given ``precision``, and the review threshold targets the given
    ``recall`` of the duplicates that the model identifies. Duplicates with very different names
    are classified as unrelated, so recall measured against data stewards' labels is lower.
    """
    fields = records.drop("id", "block", "name").columns
    contingency_table = count_agreement_patterns(records, fields)
    pair_counts = contingency_table.ravel()
    levels = np.indices(contingency_table.shape).reshape(contingency_table.ndim, -1)
    field_priors = [
        (
            _PRIOR_DISTINGUISHING_FIELD_PROBS
            if field in distinguishing_fields
            else _PRIOR_FIELD_PROBS
        )
        for field in fields
    ]
    mixture = _MixtureModel(
        levels, [np.array(prior) for prior in (_PRIOR_NAME_PROBS, *field_priors)]
    )

    duplicate_counts = mixture.split(pair_counts)[_DUPLICATES]
    observed_counts = (np.bincount(level, pair_counts) for level in levels)
    m = mixture.level_probabilities(duplicate_counts, _DUPLICATES)
    u = mixture.level_probabilities(pair_counts - duplicate_counts, _UNRELATED)
    estimates = list(map(FieldWeights, observed_counts, m, u))
    pattern_weights = sum(
        estimate.weights[level] for estimate, level in zip(estimates, levels)
    )
    return MatchWeights(
        dict(zip(("name", *fields), estimates)),
        float(duplicate_counts.sum() / max(pair_counts.sum(), 1)),
        *_select_thresholds(
            pattern_weights, pair_counts, duplicate_counts, precision, recall
        ),
    )


@dataclass(frozen=True, eq=False)
class _MixtureModel:
    """A three-class mixture model with field agreement conditionally independent given class."""

    levels: np.ndarray
    guesses: Sequence[np.ndarray]

    def level_probabilities(
        self, pair_counts: np.ndarray, pair_class: int
    ) -> list[np.ndarray]:
        """Return each field's smoothed level distribution from a class's per-pattern counts."""
        pseudocount = _PRIOR_DUPLICATES if pair_class == _DUPLICATES else _PRIOR_PAIRS
        counts = [
            np.bincount(level, pair_counts) + pseudocount * prior[pair_class]
            for level, prior in zip(self.levels, self.guesses)
        ]
        return [count / count.sum() for count in counts]

    def split(self, pair_counts: np.ndarray) -> np.ndarray:
        """Run EM and return the expected pair counts by class and agreement pattern."""
        class_counts = np.zeros((len(_PRIOR_CLASS_PROPORTIONS), len(pair_counts)))
        for _ in range(_EM_ITERATIONS):
            expected = np.array(
                [
                    self._expected(counts, pair_class)
                    for pair_class, counts in enumerate(class_counts)
                ]
            )
            class_counts = pair_counts * expected / expected.sum(axis=0)
        return class_counts

    def _expected(self, pair_counts: np.ndarray, pair_class: int) -> np.ndarray:
        fields = zip(self.level_probabilities(pair_counts, pair_class), self.levels)
        pattern_probabilities = np.prod(
            [probs[level] for probs, level in fields], axis=0
        )
        return (
            pair_counts.sum() + _PRIOR_PAIRS * _PRIOR_CLASS_PROPORTIONS[pair_class]
        ) * pattern_probabilities


def _select_thresholds(
    weights: np.ndarray,
    pair_counts: np.ndarray,
    duplicate_counts: np.ndarray,
    precision: float,
    recall: float,
) -> tuple[float, float]:
    """Return the lowest weight that meets ``precision`` and the highest that meets ``recall``."""
    order = np.argsort(-weights)
    true_positives = np.cumsum(duplicate_counts[order])
    predicted_positives = np.cumsum(pair_counts[order])
    meets_precision = np.logical_and.accumulate(
        true_positives >= precision * predicted_positives
    ) & (predicted_positives > 0)
    auto_merge = weights[order][meets_precision].min(initial=weights.max())
    review = weights[order][np.argmax(true_positives >= recall * true_positives[-1])]
    return float(auto_merge), float(min(review, auto_merge))
