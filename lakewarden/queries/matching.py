"""Zone entity resolution queries: duplicate detection, merging and match tuning."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.functions.times import timestamp_literal
from lakewarden.models import zone_matcher
from lakewarden.models.match_weights import estimate_match_weights
from lakewarden.operators.matching import pairs
from lakewarden.operators.matching.clusters import merge_clusters
from lakewarden.operators.matching.golden import crosswalk, with_member_counts
from lakewarden.operators.matching.nearest import find_best_matches, find_likely_matches
from lakewarden.operators.matching.scoring import STEWARD_REVIEW, MatchPolicy
from lakewarden.operators.matching.verdicts import get_latest_verdicts, sweep_thresholds
from lakewarden.plans import matching
from lakewarden.queries.dataset import Dataset
from lakewarden.sources.scratch import materialize
from lakewarden.taxi import zones

_POLICY = MatchPolicy()
_CROSS_BOROUGH_SIMILARITY = 0.9
_PREDICTION_START = datetime(2025, 2, 15)


def zone_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup row with its normalised names and the match key used for exact deduplication."""
    return Dataset(spark, data_dir).keyed_zones()


def golden_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the golden master, with one surviving record per match key."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    matching.publish_master(lake, data.keyed_zones(), RunContext("match"))
    return lake.master.read().drop("created_at_utc", "updated_at_utc")


def zone_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the crosswalk that maps each zone ID to its golden ID."""
    data = Dataset(spark, data_dir)
    table = data.new_lake().crosswalk
    mapping = with_member_counts(crosswalk(data.keyed_zones(), "locationid"))
    table.replace(
        mapping.withColumnRenamed("id", "locationid"), RunContext("crosswalk")
    )
    return table.read()


def zone_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and match decisions for all zone pairs within a borough, including rejected pairs."""
    return zones.to_zone_pairs(
        pairs.score_all_pairs(Dataset(spark, data_dir).zone_records(), _POLICY)
    )


def steward_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the pairs that need steward review, ranked by match confidence."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    records = materialize(data.zone_records())
    name_pairs = pairs.find_candidate_name_pairs(records, _POLICY, _POLICY.review)
    review_pairs = pairs.expand_to_record_pairs(
        name_pairs.filter(F.col("decision") == STEWARD_REVIEW), records
    )
    matching.publish_steward_queue(
        lake, zones.to_zone_pairs(review_pairs), RunContext("match")
    )
    return lake.steward_queue.read()


def match_scorecard_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by borough and decision, and check that the duplicate candidate rate is at most 2%."""
    records = materialize(Dataset(spark, data_dir).zone_records())
    name_pairs = pairs.find_candidate_name_pairs(records, _POLICY, _POLICY.review)
    duplicate_rate = pairs.duplicate_candidates_rate()
    return (
        pairs.count_pairs_by_block(records, name_pairs)
        .withColumnRenamed("block", "borough")
        .withColumn("duplicate_candidates_rate", duplicate_rate)
        .withColumn("within_threshold", duplicate_rate <= matching.MAX_DUPLICATE_RATE)
    )


def incoming_zone_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest golden record for each staged ID missing from the lookup, with no minimum score."""
    return _match_incoming(Dataset(spark, data_dir), find_best_matches)


def incoming_zone_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new staged IDs that qualify for auto-merge or review, without comparing all pairs."""
    return _match_incoming(Dataset(spark, data_dir), find_likely_matches)


def _match_incoming(data: Dataset, match_fn: Callable[..., DataFrame]) -> DataFrame:
    new_zones = zones.with_match_keys(
        zones.find_unmatched_staged_zones(data["zone_staging"], data["zones"])
    )
    golden = zones.to_match_records(zones.select_golden_records(data.keyed_zones()))
    matched = match_fn(
        zones.to_match_records(new_zones, "location_id"), golden, _POLICY
    )
    column_renames = {"id": "location_id", "block": "borough_norm", "name": "zone_norm"}
    return matched.withColumnsRenamed(column_renames)


def cross_borough_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all near-duplicate name pairs that blocking misses because their boroughs differ or are null."""
    records = Dataset(spark, data_dir).zone_records()
    cross_block_pairs = pairs.find_cross_block_pairs(records, _CROSS_BOROUGH_SIMILARITY)
    return cross_block_pairs.select(
        "id_a",
        "id_b",
        *(F.col(f"block_{side}").alias(f"borough_{side}") for side in "ab"),
        *(F.col(f"name_{side}").alias(f"zone_{side}") for side in "ab"),
        "name_similarity",
    )


def zone_merge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zone IDs into the connected components formed by auto-merge pairs."""
    mapping = merge_clusters(Dataset(spark, data_dir).zone_records(), _POLICY)
    return with_member_counts(mapping).select(
        F.col("id").alias("locationid"),
        F.col("golden_id").alias("cluster_id"),
        F.col("member_count").alias("cluster_size"),
        "is_survivor",
    )


def steward_resolved_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the master merged by scores and steward verdicts, with conflicting verdict counts."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    matching.resolve_master(
        lake, data["zones"], data["match_verdicts"], RunContext("resolve")
    )
    return lake.resolved_master.read()


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against steward verdicts at confidence thresholds from 50% to 100%."""
    data = Dataset(spark, data_dir)
    labels = get_latest_verdicts(data["match_verdicts"])
    return sweep_thresholds(data.zone_records(), labels, _POLICY, range(50, 101, 5))


def learned_zone_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a matcher on verdicts before February 15 and return its predictions for the later ones."""
    data = Dataset(spark, data_dir)
    labelled_pairs = zone_matcher.with_zone_attributes(
        data["match_verdicts"], data["zones"]
    )
    is_holdout = F.col("reviewed_at") >= timestamp_literal(_PREDICTION_START)
    model_table = data.new_table("json")
    model_table.replace(
        zone_matcher.train_zone_matcher(labelled_pairs.filter(~is_holdout)),
        RunContext("train"),
    )
    return zone_matcher.predict_matches(
        labelled_pairs.filter(is_holdout), model_table.read()
    ).select(
        "verdict_id", "id_a", "id_b", "is_match", "match_probability", "predicted_match"
    )


def unlabelled_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate field agreement weights and both decision thresholds without labelled data."""
    records = zones.build_comparison_records(Dataset(spark, data_dir)["zones"])
    return estimate_match_weights(records, zones.DISTINGUISHING_FIELDS).to_rows(spark)
