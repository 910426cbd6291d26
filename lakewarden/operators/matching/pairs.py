"""Generate, score and count record pairs.

Candidate duplicates are found among distinct names and only then expanded to the records with
those names. Rejected pairs are counted by subtraction. Only ``score_all_pairs`` generates
low-scoring pairs, because they are part of its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import pair_count, sum_or_zero
from lakewarden.operators.joins import suffix_columns, tiled_join
from lakewarden.operators.matching.scoring import (
    AUTO_MERGE,
    STEWARD_REVIEW,
    MatchPolicy,
    name_similarity,
    edit_budget_for_similarity,
    with_scores,
)
from lakewarden.operators.matching.search import (
    find_fuzzy_name_pairs,
    with_edit_distance,
)
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize

# Use small tiles for joins in which every pair is scored.
SCORED_TILE_ROWS = 128
_BUNDLE_ROWS = 1_000
# Sentinel for a null block in join keys. It cannot collide with normalised text.
_NULL_BLOCK_KEY = "?"


def score_all_pairs(records: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Score every pair of records within a block, with ``id_a < id_b``.

    The output is quadratic in block size; a tiled join distributes the work evenly. Prefer
    ``find_candidate_name_pairs`` unless the rejected pairs are needed.
    """
    collapsed = _collapse_duplicates(records.dropna(subset=["id", "block"]))
    pairs = tiled_join(
        suffix_columns(collapsed, "a", "block"),
        suffix_columns(collapsed, "b", "block"),
        ["block"],
        SCORED_TILE_ROWS,
    )
    ordered = pairs.filter(F.col("id_a") < F.col("id_b"))
    return _expand_duplicates(with_scores(with_edit_distance(ordered), policy))


def _collapse_duplicates(records: DataFrame) -> DataFrame:
    """Collapse identical records into rows that each represent up to ``_BUNDLE_ROWS`` copies.

    Identical records never pair with each other, so they can be joined as a group.
    """
    first_copy = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(_BUNDLE_ROWS))
    )
    copy_count = F.least(F.col("count") - F.col("first_copy"), F.lit(_BUNDLE_ROWS))
    collapsed = (
        records.groupBy(records.columns).count().withColumn("first_copy", first_copy)
    )
    return materialize(collapsed.withColumn("copies", copy_count).drop("count"))


def _expand_duplicates(pairs: DataFrame) -> DataFrame:
    for side in "ab":
        copy_index = F.explode(F.sequence(F.lit(1), f"copies_{side}")).alias("copy")
        pairs = pairs.select("*", copy_index).drop("copy")
    return pairs.drop("copies_a", "first_copy_a", "copies_b", "first_copy_b")


def find_candidate_name_pairs(
    records: DataFrame, policy: MatchPolicy, min_confidence: float
) -> DataFrame:
    """Return the scored, unordered name pairs within each block that meet ``min_confidence``.

    Each name is also paired with itself to represent exact duplicates among its records.
    """
    names = records.dropna().select("block", "name").distinct()
    fuzzy_pairs = find_fuzzy_name_pairs(names, policy.budget(min_confidence))
    scored = with_scores(fuzzy_pairs.unionByName(_self_pairs(names)), policy)
    return materialize(scored.filter(F.col("match_confidence") >= min_confidence))


def find_similar_name_pairs(names: DataFrame, min_similarity: float) -> DataFrame:
    """Like ``find_candidate_name_pairs``, but match on ``name_similarity`` only.

    Names must be distinct and non-empty.
    """
    fuzzy_pairs = find_fuzzy_name_pairs(
        names, edit_budget_for_similarity(min_similarity)
    )
    scored = fuzzy_pairs.unionByName(_self_pairs(names)).withColumn(
        "name_similarity", name_similarity()
    )
    return materialize(scored.drop("distance"))


def _self_pairs(names: DataFrame) -> DataFrame:
    pairs = names.select("block", "name", "name", F.lit(0))
    return pairs.toDF("block", "name_a", "name_b", "distance")


def expand_to_record_pairs(name_pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Expand name pairs to the pairs of records with those names, with ``id_a < id_b``."""
    members = _collapse_duplicates(records.dropna())
    pairs = _expand_pair_members(
        symmetrize_pairs(name_pairs), members, ["name"], shared=["block"]
    )
    return _expand_duplicates(pairs.filter(F.col("id_a") < F.col("id_b")))


def symmetrize_pairs(name_pairs: DataFrame) -> DataFrame:
    """Return each pair of different names in both orders, and each self-pair once."""
    name_a, name_b = F.col("name_a"), F.col("name_b")
    swapped = name_pairs.filter(name_a != name_b).withColumns(
        {"name_a": name_b, "name_b": name_a}
    )
    return name_pairs.union(swapped)


def _expand_pair_members(
    pairs: DataFrame,
    members: DataFrame,
    side_keys: Sequence[str],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Join both sides of each pair to all of their matching members."""

    def join_keys(side: str) -> list[str]:
        return [*shared, *(f"{name}_{side}" for name in side_keys)]

    expanded_a = skew_join(suffix_columns(members, "a", *shared), pairs, join_keys("a"))
    return tiled_join(expanded_a, suffix_columns(members, "b", *shared), join_keys("b"))


def count_pairs_between_groups(
    name_pairs: DataFrame, group_counts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count the record ``pairs`` that each name pair represents, without generating them.

    ``group_counts`` has the record ``count`` per block, name and ``extra_keys``. Both records in a
    pair must have the same values for ``extra_keys``.
    """
    size_a = F.col("count_a")
    size_b = F.col("count_b")
    same_name = F.col("name_a") == F.col("name_b")
    return (
        name_pairs.join(
            suffix_columns(group_counts, "a", "block", *extra_keys), ["block", "name_a"]
        )
        .join(
            suffix_columns(group_counts, "b", "block", *extra_keys),
            ["block", *extra_keys, "name_b"],
        )
        .withColumn(
            "pairs", F.when(same_name, pair_count(size_a)).otherwise(size_a * size_b)
        )
    )


def count_pairs_by_block(records: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Count the records, the pairs and the pairs per match decision in each block.

    ``name_pairs`` are the candidates at or above the review threshold. No record pairs are
    generated: counts are products of group sizes, minus the pairs with the same id on both sides.
    """
    record_counts = materialize(
        records.dropna(subset=["block"]).groupBy("block", "id", "name").count()
    )
    id_counts = record_counts.groupBy("block", "id").agg(F.sum("count").alias("count"))

    def sum_pairs(decision: str) -> Column:
        return sum_or_zero(F.when(F.col("decision") == decision, F.col("pairs")))

    name_counts = (
        record_counts.dropna()
        .groupBy("block", "name")
        .agg(F.sum("count").alias("count"))
    )
    duplicate_id_counts = record_counts.join(
        id_counts.filter(F.col("count") > 1), ["block", "id"], "left_semi"
    )
    same_id_pairs = count_pairs_between_groups(name_pairs, duplicate_id_counts, "id")
    candidate_counts = (
        count_pairs_between_groups(name_pairs, name_counts)
        .select("block", "decision", "pairs")
        .union(same_id_pairs.select("block", "decision", -F.col("pairs")))
        .groupBy("block")
        .agg(
            sum_pairs(AUTO_MERGE).alias("auto_merge_pairs"),
            sum_pairs(STEWARD_REVIEW).alias("steward_review_pairs"),
        )
    )
    counts = _block_sizes(id_counts).join(candidate_counts, "block", "left").fillna(0)
    return counts.withColumn(
        "reject_pairs", F.col("pairs_compared") - _candidate_pair_count()
    )


def count_pairs(
    records: DataFrame, auto_merge_pairs: int, steward_review_pairs: int
) -> DataFrame:
    """Return one row of totals across all blocks, given the candidate pair counts.

    Records with a null block count only towards ``total_records``.
    """
    counts = _block_sizes(records.groupBy("block", "id").count()).agg(
        sum_or_zero("total_records").alias("total_records"),
        sum_or_zero(F.when(F.isnotnull("block"), F.col("pairs_compared"))).alias(
            "pairs_compared"
        ),
        F.lit(auto_merge_pairs).cast("long").alias("auto_merge_pairs"),
        F.lit(steward_review_pairs).cast("long").alias("steward_review_pairs"),
    )
    return counts.withColumn(
        "reject_pairs", F.col("pairs_compared") - _candidate_pair_count()
    )


def _block_sizes(id_counts: DataFrame) -> DataFrame:
    non_null_count = F.when(F.isnotnull("id"), F.col("count"))
    return id_counts.groupBy("block").agg(
        F.sum("count").alias("total_records"),
        (
            pair_count(sum_or_zero(non_null_count))
            - sum_or_zero(pair_count(non_null_count))
        ).alias("pairs_compared"),
    )


def _candidate_pair_count() -> Column:
    return F.col("auto_merge_pairs") + F.col("steward_review_pairs")


def duplicate_candidates_rate() -> Column:
    """Return the fraction of ``pairs_compared`` that auto-merge or need review, or 0 if no pairs."""
    return F.coalesce(
        F.try_divide(_candidate_pair_count(), F.col("pairs_compared")), F.lit(0.0)
    )


def find_cross_block_pairs(records: DataFrame, min_similarity: float) -> DataFrame:
    """Find pairs of distinct records with similar names whose blocks differ or include a null.

    These are the duplicates that blocking misses. Pairs are expanded by name, then by block and
    finally by id, so duplicates within the same block are never joined to each other.
    """
    valid_records = records.filter(F.isnotnull("id") & (F.col("name") != ""))
    members = materialize(valid_records.fillna({"block": _NULL_BLOCK_KEY}).distinct())
    names = members.select(F.lit("").alias("block"), "name").distinct()
    name_pairs = find_similar_name_pairs(names, min_similarity).drop("block")
    block_names = members.select("block", "name").distinct()
    is_cross_block = (F.col("block_a") != F.col("block_b")) | (
        F.col("block_a") == _NULL_BLOCK_KEY
    )
    block_pairs = _expand_pair_members(
        symmetrize_pairs(name_pairs), block_names, ["name"]
    ).filter(is_cross_block)
    return (
        _expand_pair_members(materialize(block_pairs), members, ["block", "name"])
        .filter(F.col("id_a") < F.col("id_b"))
        .replace(_NULL_BLOCK_KEY, None, ["block_a", "block_b"])
    )
