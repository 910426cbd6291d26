"""Find the best-matching master record for each incoming record."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import sum_or_zero
from lakewarden.operators.joins import count_rows_per_key, suffix_columns, tiled_join
from lakewarden.operators.matching.pairs import (
    SCORED_TILE_ROWS,
    symmetrize_pairs,
    find_candidate_name_pairs,
)
from lakewarden.operators.matching.scoring import (
    MatchPolicy,
    match_decision,
    with_scores,
)
from lakewarden.operators.matching.search import (
    with_edit_distance,
    with_name_features,
    filter_within_budget,
)
from lakewarden.operators.ordering import first_per_key
from lakewarden.session import concurrently
from lakewarden.sources.scratch import materialize

# Up to this many pairs, scoring them all is faster than another prefilter pass.
SMALL_PAIR_COUNT = 1_000_000

_DESCENDING_CONFIDENCE_THRESHOLDS = (0.7, 0.55)


def find_likely_matches(
    incoming: DataFrame, master: DataFrame, policy: MatchPolicy
) -> DataFrame:
    """Return the incoming records whose best match meets the review threshold, with that match.

    Matches come from the similarity search, so this scales to blocks of any size.
    """
    incoming = materialize(incoming)
    best_matches = _best_candidate_matches(
        incoming, suffix_columns(master.dropna(), "b", "block"), policy
    )
    return _join_best_match(incoming, best_matches, policy, "inner")


def _best_candidate_matches(
    incoming: DataFrame, candidates: DataFrame, policy: MatchPolicy
) -> DataFrame:
    valid_incoming = suffix_columns(incoming.dropna(), "a", "block")
    min_ids = materialize(
        candidates.groupBy("block", "name_b").agg(F.min("id_b").alias("id_b"))
    )
    names = (
        valid_incoming.select("block", "name_a")
        .union(min_ids.drop("id_b"))
        .toDF("block", "name")
    )
    name_pairs = symmetrize_pairs(
        find_candidate_name_pairs(names, policy, policy.review)
    )
    return _select_best_match(
        name_pairs.join(min_ids, ["block", "name_b"]).join(
            valid_incoming, ["block", "name_a"]
        )
    )


def find_best_matches(
    incoming: DataFrame,
    master: DataFrame,
    policy: MatchPolicy,
    few_pairs: int = SMALL_PAIR_COUNT,
) -> DataFrame:
    """Add to each incoming record the highest-confidence master record in its block.

    Incoming ids must be unique. The best match is returned regardless of its score, with ties
    broken by minimum id. The similarity search resolves every record that has a close match. Only
    the remaining records are compared with their whole block, always through a tiled join, and
    first at confidence thresholds that prune nearly all pairs before scoring.
    """
    incoming, candidates = concurrently(
        incoming.sparkSession,
        lambda: materialize(incoming),
        lambda: materialize(
            suffix_columns(with_name_features(master.dropna()), "b", "block")
        ),
    )
    matches = [materialize(_best_candidate_matches(incoming, candidates, policy))]
    incoming_features = suffix_columns(
        with_name_features(incoming.dropna()), "a", "block"
    )
    unmatched = materialize(incoming_features.join(matches[0], "id_a", "left_anti"))
    for threshold in _DESCENDING_CONFIDENCE_THRESHOLDS:
        if (
            count_rows_per_key(unmatched, candidates, ["block"])
            .agg(sum_or_zero("pairs"))
            .first()[0]
            <= few_pairs
        ):
            break
        pairs = tiled_join(unmatched, candidates, ["block"], 4 * SCORED_TILE_ROWS)
        similar_pairs = filter_within_budget(pairs, policy.budget(threshold))
        matches.append(
            materialize(_select_best_match(with_scores(similar_pairs, policy)))
        )
        unmatched = materialize(unmatched.join(matches[-1], "id_a", "left_anti"))
    pairs = tiled_join(unmatched, candidates, ["block"], SCORED_TILE_ROWS)
    matches.append(_select_best_match(with_scores(with_edit_distance(pairs), policy)))
    return _join_best_match(incoming, reduce(DataFrame.union, matches), policy, "left")


def _select_best_match(scored_pairs: DataFrame) -> DataFrame:
    scores = scored_pairs.select("id_a", "id_b", "match_confidence")
    return first_per_key(scores, ["id_a"], F.struct(-F.col("match_confidence"), "id_b"))


def _join_best_match(
    incoming: DataFrame, best_matches: DataFrame, policy: MatchPolicy, how: str
) -> DataFrame:
    matched = incoming.join(
        best_matches.toDF("id", "matched_id", "match_confidence"), "id", how
    )
    return matched.withColumn(
        "decision", match_decision(F.col("match_confidence"), policy)
    )
