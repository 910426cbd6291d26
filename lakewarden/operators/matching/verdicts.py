"""Resolve steward verdicts on record pairs and evaluate the confidence score against them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import meets_threshold
from lakewarden.operators.joins import suffix_columns
from lakewarden.operators.matching.scoring import MatchPolicy, with_scores
from lakewarden.operators.matching.search import with_edit_distance
from lakewarden.operators.ordering import last_per_key
from lakewarden.sources.scratch import materialize


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict per unordered id pair, as ``(id_a, id_b, is_match)``."""
    decided = verdicts.filter(
        F.isnotnull("is_match") & (F.col("id_a") != F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "is_match",
        F.struct("reviewed_at", "verdict_id").alias("turn"),
    )
    return materialize(
        last_per_key(decided, ["id_a", "id_b"], F.col("turn")).drop("turn")
    )


def sweep_thresholds(
    records: DataFrame,
    labels: DataFrame,
    policy: MatchPolicy,
    threshold_pcts: Iterable[int],
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the confidence score per threshold.

    Only labelled pairs are scored. A pair whose ids share no block is always predicted a non-match.
    """
    members = materialize(records.dropna().distinct())
    labelled_pairs = labels.join(suffix_columns(members, "a", "block"), "id_a").join(
        suffix_columns(members, "b", "block"), ["id_b", "block"]
    )
    best_scores = (
        with_scores(with_edit_distance(labelled_pairs), policy)
        .select(*labels.columns, "match_confidence")
        .unionByName(labels, allowMissingColumns=True)
        .groupBy(*labels.columns)
        .agg(F.max("match_confidence").alias("score"))
    )

    def confusion_matrix(threshold_pct: int) -> Column:
        predicted = meets_threshold(F.col("score"), threshold_pct / 100)
        actual = F.col("is_match")
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(predicted & actual).alias("true_pos"),
            F.count_if(predicted & ~actual).alias("false_pos"),
            F.count_if(~predicted & actual).alias("false_neg"),
            F.count_if(~predicted & ~actual).alias("true_neg"),
        )

    true_pos = F.col("true_pos")
    return (
        best_scores.agg(
            F.array(*map(confusion_matrix, threshold_pcts)).alias("thresholds")
        )
        .select(F.inline("thresholds"))
        .withColumns(
            {
                "match_precision": F.try_divide(
                    true_pos, true_pos + F.col("false_pos")
                ),
                "match_recall": F.try_divide(true_pos, true_pos + F.col("false_neg")),
            }
        )
    )
