"""Match scores and match decisions for name pairs.

Scores use fixed-point integer arithmetic (units of 1/10,000), so a pair exactly on a threshold is
always classified the same way.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import divide_half_up
from lakewarden.functions.text import first_word
from lakewarden.operators.matching.search import EditBudget

AUTO_MERGE = "AUTO_MERGE"
STEWARD_REVIEW = "STEWARD_REVIEW"
REJECT = "REJECT"

_SCORE_SCALE = 10_000


@dataclass(frozen=True)
class MatchPolicy:
    """Confidence thresholds for auto-merge and steward review, and the score weighting.

    Name similarity is weighted by ``name_weight``; a first-word match gets the remaining weight.
    """

    auto_merge: float = 0.95
    review: float = 0.80
    name_weight: float = 0.90

    def __post_init__(self) -> None:
        if not 0 < self.name_weight <= 1:
            raise ValueError("name_weight must be above 0 and at most 1")
        if not self.review <= self.auto_merge <= 1:
            raise ValueError("The thresholds must satisfy review <= auto_merge <= 1")
        if self.budget(self.review).same_word_rate >= 1:
            raise ValueError(
                "review must be above the confidence that equal first words give"
            )

    def budget(self, min_confidence: float) -> EditBudget:
        """Return the largest edit budget at which a pair still meets ``min_confidence``."""
        weight = round(self.name_weight * _SCORE_SCALE)

        def edit_rate(bonus: int) -> Fraction:
            min_similarity = (
                (_min_scaled_score(min_confidence) - bonus - Fraction(1, 2))
                * _SCORE_SCALE
                / weight
            )
            return _max_edit_rate(math.ceil(min_similarity))

        return EditBudget(edit_rate(bonus=0), edit_rate(bonus=_SCORE_SCALE - weight))


def edit_budget_for_similarity(min_similarity: float) -> EditBudget:
    """Return the largest edit budget at which the rounded name similarity meets ``min_similarity``.

    The budget is the same whether or not the first words match.
    """
    rate = _max_edit_rate(_min_scaled_score(min_similarity))
    return EditBudget(rate, rate)


def _min_scaled_score(score: float) -> int:
    return math.ceil(Fraction(str(score)) * _SCORE_SCALE)


def _max_edit_rate(scaled_similarity: int) -> Fraction:
    return 1 - (scaled_similarity - Fraction(1, 2)) / _SCORE_SCALE


def _scaled_similarity() -> Column:
    max_length = F.greatest(F.length("name_a"), F.length("name_b")).cast("long")
    return divide_half_up(
        (max_length - F.col("distance")) * _SCORE_SCALE,
        F.greatest(max_length, F.lit(1)),
    )


def name_similarity() -> Column:
    """Return 1 - ``distance`` / length of the longer name, or 0 if both names are empty."""
    return _scaled_similarity() / _SCORE_SCALE


def with_scores(pairs: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Replace ``distance`` with the score columns and the match ``decision``.

    The scores are ``name_similarity``, ``token_match`` and ``match_confidence``. A pair with a
    null name gets a null similarity and confidence, and is rejected.
    """
    weight = round(policy.name_weight * _SCORE_SCALE)
    same_first_word = (
        first_word(F.col("name_a")) == first_word(F.col("name_b"))
    ).eqNullSafe(True)
    weighted_sum = F.col("_points") * weight + F.col("_word") * (
        (_SCORE_SCALE - weight) * _SCORE_SCALE
    )
    return (
        pairs.withColumns(
            {"_points": _scaled_similarity(), "_word": same_first_word.cast("long")}
        )
        .withColumns(
            {
                "name_similarity": F.col("_points") / _SCORE_SCALE,
                "token_match": F.col("_word").cast("double"),
                "match_confidence": divide_half_up(weighted_sum, _SCORE_SCALE)
                / _SCORE_SCALE,
            }
        )
        .withColumn("decision", match_decision(F.col("match_confidence"), policy))
        .drop("distance", "_points", "_word")
    )


def match_decision(confidence: Column, policy: MatchPolicy) -> Column:
    """Classify a confidence as auto-merge, steward review or reject. Thresholds are inclusive."""
    return (
        F.when(confidence >= policy.auto_merge, AUTO_MERGE)
        .when(confidence >= policy.review, STEWARD_REVIEW)
        .otherwise(REJECT)
    )
