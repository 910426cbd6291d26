"""Estimate the accuracy of labeling rules without ground truth (Dawid and Skene, 1979).

Each document is either good or bad, and each rule votes for one class or abstains. Rules are
assumed to be conditionally independent given the true label, and abstentions carry no information.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# Votes are aggregated by pattern, and there are at most 3 ** MAX_RULES distinct patterns.
MAX_RULES = 12

# Every estimate is smoothed with a prior of this many pseudo-votes at this accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 4.0, 0.8
_MOST_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's accuracy on each class."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good.

        A rule estimated to be worse than chance is ignored rather than inverted.
        """
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a document is good when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good given its votes."""
        log_odds = F.lit(self.prior_log_odds())
        for vote, weights in zip(votes, self.evidence()):
            log_odds += F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                vote - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, rules: Sequence[Column]) -> LabelModel:
    """Fit a label model to the rules' votes by expectation-maximization, scanning the data once.

    Spark only counts the rows per vote pattern, as the likelihood depends on nothing else. An empty
    input returns the prior.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"A label model takes at most {MAX_RULES} rules")
    pattern_counts = sorted(
        df.groupBy(F.array(*rules).alias("votes")).count().collect()
    )
    # A bad document usually has a single defect and passes most rules. So instead of initializing
    # from a majority vote, halve the probability of being good for each BAD vote.
    posteriors = [0.5 ** votes.count(BAD) for votes, _ in pattern_counts]
    for _ in range(_MOST_STEPS):
        model = _m_step(pattern_counts, posteriors, len(rules))
        previous, posteriors = posteriors, _e_step(model, pattern_counts)
        if all(abs(old - new) < _TOLERANCE for old, new in zip(previous, posteriors)):
            break
    return model


def _e_step(model: LabelModel, pattern_counts: Sequence[tuple]) -> list[float]:
    evidence = model.evidence()
    prior = model.prior_log_odds()
    log_ratios = (
        sum(weights[vote] for weights, vote in zip(evidence, votes))
        for votes, _ in pattern_counts
    )
    return [1 / (1 + math.exp(-prior - log_ratio)) for log_ratio in log_ratios]


def _m_step(
    pattern_counts: Sequence[tuple], posteriors: Sequence[float], num_rules: int
) -> LabelModel:
    def smooth_rate(successes: float, failures: float) -> float:
        return (successes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            successes + failures + _PRIOR_VOTES
        )

    def estimate_accuracies(
        expected_counts: Sequence[float], label: int
    ) -> tuple[float, ...]:
        vote_counts = [
            dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(num_rules)
        ]
        for (votes, _), expected_count in zip(pattern_counts, expected_counts):
            for rule_counts, vote in zip(vote_counts, votes):
                rule_counts[vote] += expected_count
        return tuple(
            smooth_rate(rule_counts[label], rule_counts[-label])
            for rule_counts in vote_counts
        )

    good = [
        count * posterior for (_, count), posterior in zip(pattern_counts, posteriors)
    ]
    bad = [
        count * (1 - posterior)
        for (_, count), posterior in zip(pattern_counts, posteriors)
    ]
    return LabelModel(
        smooth_rate(sum(good), sum(bad)),
        estimate_accuracies(good, GOOD),
        estimate_accuracies(bad, BAD),
    )
