"""Master data jobs: find duplicate zones, queue uncertain matches and select golden records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.functions.structures import literal_columns
from lakewarden.operators.matching import pairs
from lakewarden.operators.matching.clusters import describe_clusters, merge_clusters
from lakewarden.operators.matching.scoring import AUTO_MERGE, REJECT, MatchPolicy
from lakewarden.operators.matching.verdicts import get_latest_verdicts
from lakewarden.plans.lake import Lake
from lakewarden.session import concurrently
from lakewarden.sources.scratch import materialize, scratch_scope
from lakewarden.sources.tables import publish
from lakewarden.taxi import zones

MAX_DUPLICATE_RATE = 0.02

_AUDIT_COLUMN_RENAMES = {
    "total_records": "total_zone_rows",
    "pairs_compared": "total_pairs_compared",
}
# Static descriptive columns added to each match scorecard row.
_SCORECARD_METADATA = {
    "domain": "taxi_zones",
    "metric": "duplicate_candidates_rate",
    "business_impact": "Duplicate zones split a place's trips over several ids in every report",
    "owner": "MDM Steward",
    "threshold": "<= 2%",
    "action_on_failure": "Trigger steward review workflow",
}


@scratch_scope()
def match_zones(
    lake: Lake,
    lookup_csv: str,
    run: RunContext,
    policy: MatchPolicy = MatchPolicy(),
    keep_all_pairs: bool = False,
) -> None:
    """Write the master table, auto-merge pairs, steward queue, audit and scorecard for a lookup.

    Rejected pairs are counted without being generated. Set ``keep_all_pairs`` to write them too;
    that output grows quadratically with the number of zones in a borough. Otherwise, rejected
    pairs from an earlier run are cleared.
    """
    if lake.match_scorecard.holds(run):
        return
    keyed_zones = materialize(
        zones.with_match_keys(zones.read_zone_lookup(lake.spark, lookup_csv))
    )
    records = zones.to_match_records(keyed_zones)

    def write_candidate_pairs() -> None:
        name_pairs = pairs.find_candidate_name_pairs(records, policy, policy.review)
        candidates = materialize(
            zones.to_zone_pairs(pairs.expand_to_record_pairs(name_pairs, records))
        )
        auto_merge_pairs = candidates.filter(F.col("decision") == AUTO_MERGE)
        concurrently(
            lake.spark,
            lambda: publish_steward_queue(lake, candidates, run),
            lambda: lake.auto_merge_pairs.replace(auto_merge_pairs, run),
        )
        if lake.rejected_pairs.exists() and not keep_all_pairs:
            lake.rejected_pairs.replace(candidates.limit(0), run)

    def write_rejected_pairs() -> None:
        if keep_all_pairs:
            scored_pairs = zones.to_zone_pairs(pairs.score_all_pairs(records, policy))
            lake.rejected_pairs.replace(
                scored_pairs.filter(F.col("decision") == REJECT), run
            )

    concurrently(
        lake.spark,
        write_candidate_pairs,
        write_rejected_pairs,
        lambda: publish_master(lake, keyed_zones, run),
    )
    output_tables = ["master", "steward_queue", "auto_merge_pairs"]
    if keep_all_pairs:
        output_tables.append("rejected_pairs")
    _write_match_reports(
        lake,
        records,
        {"lookup_path": lookup_csv, **lake.paths_of(*output_tables)},
        policy,
        run,
    )


def _write_match_reports(
    lake: Lake,
    records: DataFrame,
    paths: Mapping[str, str],
    policy: MatchPolicy,
    run: RunContext,
) -> None:
    golden_count, auto_merge_count, review_count = (
        table.history().latest().rows_written
        for table in (lake.master, lake.auto_merge_pairs, lake.steward_queue)
    )
    pair_counts = pairs.count_pairs(records, auto_merge_count, review_count)
    metrics = {
        "golden_records": F.lit(golden_count).cast("long"),
        "duplicate_candidates_rate": pairs.duplicate_candidates_rate(),
        **run.stamp("generated_at_utc"),
    }
    settings = {
        "high_conf_threshold": float(policy.auto_merge),
        "med_conf_threshold": float(policy.review),
        "master_format": lake.master.file_format,
        **paths,
    }
    audit = pair_counts.withColumns({**metrics, **literal_columns(settings)})
    lake.match_audit.replace(audit.withColumnsRenamed(_AUDIT_COLUMN_RENAMES), run)

    stored_metrics = lake.match_audit.read().toDF(*audit.columns).drop(*settings)
    lake.match_scorecard.append(
        stored_metrics.withColumns(literal_columns(_SCORECARD_METADATA)), run
    )


def publish_master(lake: Lake, keyed_zones: DataFrame, run: RunContext) -> None:
    """Overwrite the master table with golden records selected from zones with match keys."""
    master = zones.add_master_timestamps(zones.select_golden_records(keyed_zones), run)
    if lake.master.exists():
        master = zones.preserve_master_timestamps(master, lake.master.read())
    lake.master.replace(master, run)


def publish_steward_queue(lake: Lake, zone_pairs: DataFrame, run: RunContext) -> None:
    """Overwrite the steward queue and its CSV export, which lists the likeliest duplicates first."""
    lake.steward_queue.replace(zones.build_review_queue(zone_pairs, run), run)
    sorted_queue = lake.steward_queue.read().orderBy("queue_rank", "id_a", "id_b")
    lake.steward_queue_export.replace(sorted_queue, run)


@scratch_scope()
def resolve_master(
    lake: Lake,
    lookup: DataFrame,
    verdicts: DataFrame,
    run: RunContext,
    policy: MatchPolicy = MatchPolicy(),
) -> None:
    """Merge duplicate zones using auto-merge pairs and steward verdicts.

    Publishes one record per cluster together with the mapping from each id to its golden id.
    """
    unique_zones = materialize(zones.deduplicate_by_id(lookup))
    latest_verdicts = get_latest_verdicts(verdicts)
    for id_col in ("id_a", "id_b"):
        latest_verdicts = latest_verdicts.join(
            unique_zones.select(F.col("locationid").alias(id_col)), id_col, "left_semi"
        )
    latest_verdicts = materialize(latest_verdicts)

    id_mapping = merge_clusters(
        zones.to_match_records(zones.with_match_keys(lookup)), policy, latest_verdicts
    )
    master = unique_zones.withColumnRenamed("locationid", "golden_id").join(
        describe_clusters(id_mapping, latest_verdicts), "golden_id"
    )
    staged_writes = concurrently(
        lake.spark,
        lambda: lake.resolved_master.stage_replace(master, run),
        lambda: lake.resolved_ids.stage_replace(id_mapping, run),
    )
    publish(*staged_writes)
