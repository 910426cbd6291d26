"""Queries for the jobs that load, validate and apply zone feeds, and approve or roll back runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.errors import LakewardenError
from lakewarden.functions.numbers import sum_or_zero
from lakewarden.operators.dimension import merge
from lakewarden.operators.dimension.audits import summarize_actor_activity
from lakewarden.operators.dimension.feed_checks import check_runs, decide_run_admission
from lakewarden.operators.dimension.spec import APPROVE, ROLLBACK
from lakewarden.operators.dimension.stewardship import evaluate_requests, update_headers
from lakewarden.operators.ordering import max_id_subquery, number_rows
from lakewarden.plans.dimension_apply import (
    filter_accepted_runs,
    apply_runs,
    check_and_apply,
    check_staged_runs,
    merge_unchecked,
    prepare_apply,
)
from lakewarden.plans.dimension_flow import run_dimension_flow
from lakewarden.plans.dimension_store import RUN_KEY, DimensionStore
from lakewarden.plans.staging import append_runs_to_database, load_feed
from lakewarden.plans.stewardship import approve_run, process_requests
from lakewarden.queries.dataset import Dataset
from lakewarden.queries.replay import Replay
from lakewarden.sources.database import DatabaseTable, embedded_database_url
from lakewarden.sources.feeds import FeedSource, runs_of
from lakewarden.sources.scratch import materialize, is_local_mode, create_scratch_folder
from lakewarden.taxi.zones import (
    ATTRIBUTES,
    UNTRIMMED_ZONE_DIMENSION,
    ZONE_DIMENSION,
    ZONE_FEED_LAYOUT,
)

STAGING_URL_SETTING = "spark.lakewarden.staging.jdbcUrl"

_STATE_TABLES = ("dimension", "headers", "changes")
_VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current", "version_number")
_VERSION_COLUMNS = ("location_id", *ATTRIBUTES, "hashdiff", *_VALIDITY_COLUMNS)


def zone_feed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with differing headers, one run per file, and return the staging table."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    source = FeedSource(data.path("zone_file_lines"), "parquet", run_per_file=True)
    load_feed(store, source, ZONE_FEED_LAYOUT, RunContext("load_feed"))
    return store.staging.read().drop(RUN_KEY)


def staging_database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the runs sequentially to a temporary database table and return per-run metrics.

    The JDBC URL is read from ``STAGING_URL_SETTING``. In local mode it defaults to an embedded,
    in-process database that other processes cannot access.
    """
    staged = Dataset(spark, data_dir)["zone_staging"]
    staging_table = DatabaseTable(spark, _get_staging_url(spark), "zone_staging")
    with staging_table.temporary_sibling(staged.schema) as temp_table:
        append_runs_to_database(staged, temp_table)
        return materialize(
            temp_table.read(split_by=ZONE_DIMENSION.key)
            .groupBy("run_id")
            .agg(
                F.count("*").alias("staged_rows"),
                F.count_distinct(ZONE_DIMENSION.key).alias("distinct_keys"),
                F.max(ZONE_DIMENSION.key).alias("max_location_id"),
                F.count_if(F.isnull("zone_name")).alias("null_names"),
                sum_or_zero(F.length("zone_name")).alias("name_chars"),
                F.max("ingested_at").alias("run_at"),
            )
        )


def _get_staging_url(spark: SparkSession) -> str:
    url = spark.conf.get(STAGING_URL_SETTING, None)
    if url is None and not is_local_mode(spark):
        raise LakewardenError(
            f"Set {STAGING_URL_SETTING} to a database that all executors reach"
        )
    return url or embedded_database_url(spark)


def stage_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row with trimmed attributes and its change-detection hash."""
    candidates = merge.with_change_hash(
        Dataset(spark, data_dir)["zone_staging"], ZONE_DIMENSION
    )
    return candidates.select(ZONE_DIMENSION.key, *ATTRIBUTES, "hashdiff", "run_id")


def feed_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three data quality checks on every staged run and return the recorded results."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    check_staged_runs(store, data["zone_staging"], RunContext("check"))
    return store.checks.read().drop("dq_id", "checked_at")


def feed_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged run's verdict, with its apply order or the reason it was rejected."""
    data = Dataset(spark, data_dir)
    store = data.new_store("dimension", "headers")
    return check_staged_runs(store, data["zone_staging"], RunContext("check")).drop(
        "checks"
    )


def scd2_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first accepted run and return the stored dimension."""
    data = Dataset(spark, data_dir)
    run = RunContext("apply")
    store = data.new_store(*_STATE_TABLES)
    staged = data["zone_staging"]
    verdicts = check_staged_runs(store, staged, run)
    apply_runs(store, staged, verdicts.filter(F.col("apply_order") == 1), run)
    return store.dimension.read().drop("created_at", "created_by")


def scd2_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all accepted runs and return the entries added to the change ledger."""
    data = Dataset(spark, data_dir)
    run = RunContext("apply")
    store = data.new_store("dimension", "headers")
    check_and_apply(store, data["zone_staging"], run)
    return store.changes.read().select(
        "run_id",
        ZONE_DIMENSION.key,
        "action_type",
        ZONE_DIMENSION.old_key,
        ZONE_DIMENSION.new_key,
        "changed_at",
        "details",
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from scratch using all staged runs that pass their checks."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    check_and_apply(store, data["zone_staging"], RunContext("backfill"))
    return store.dimension.read().select(
        "zone_sk", *_VERSION_COLUMNS, "change_reason", "source_run_id"
    )


def scd2_lake_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run into a data lake dimension without validation or trimming, and return it."""
    data = Dataset(spark, data_dir)
    store = data.new_store(spec=UNTRIMMED_ZONE_DIMENSION)
    for run_folder in Replay.by_run(data["zone_staging"]).folders:
        source = FeedSource(run_folder, "parquet")
        merge_unchecked(store, source, ZONE_FEED_LAYOUT, RunContext("merge"))
    return store.dimension.read().select(*_VERSION_COLUMNS, "source_run_id")


def scd2_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the accepted runs and return new and changed keys with their old and new values."""
    data = Dataset(spark, data_dir)
    changes = merge.classify_changes(
        data["zone_staging"], _get_accepted_runs(data), data["zone_dim"], ZONE_DIMENSION
    )
    return merge.preview_changes(changes, data["zone_dim"], ZONE_DIMENSION)


def version_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version headers after registering accepted runs and processing all requests."""
    data = Dataset(spark, data_dir)
    headers = materialize(
        merge.register_runs(
            data["version_headers"], _get_accepted_runs(data), ZONE_DIMENSION
        )
    )
    return update_headers(
        headers,
        evaluate_requests(data["steward_actions"], headers, ZONE_DIMENSION),
        ZONE_DIMENSION,
    )


def _get_accepted_runs(data: Dataset) -> DataFrame:
    checked_runs = check_runs(data["zone_staging"], ZONE_DIMENSION)
    verdicts = decide_run_admission(
        checked_runs, data["zone_dim"], data["version_headers"], ZONE_DIMENSION
    )
    return materialize(filter_accepted_runs(verdicts))


def dimension_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full dimension flow and return each pending run's outcome and change counts."""
    return (
        _run_flow_and_get_store(Dataset(spark, data_dir))
        .run_outcomes.read()
        .drop("error_message")
    )


def dimension_run_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension flow and return its compliance report of earlier and newly closed runs."""
    report = _run_flow_and_get_store(Dataset(spark, data_dir)).compliance_report.read()
    return report.withColumn("is_closed", F.isnotnull("ended_at")).drop("ended_at")


def _run_flow_and_get_store(data: Dataset) -> DimensionStore:
    feed_path = f"{create_scratch_folder(data.spark, 'feed')}/zones"
    source_column_names = {
        "location_id": "LocationID",
        "borough": "Borough",
        "zone_name": "Zone",
    }
    data["zone_staging"].withColumnsRenamed(source_column_names).write.parquet(
        feed_path
    )
    store = data.new_store(*_STATE_TABLES, "runs", "checks")
    run_dimension_flow(
        store,
        FeedSource(feed_path, "parquet"),
        ZONE_FEED_LAYOUT,
        RunContext("dimension"),
    )
    return store


def dimension_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the last pending run, retry all runs and return the versions added.

    Each version includes its ledger entry and header counts, which show it was applied exactly once.
    """
    data = Dataset(spark, data_dir)
    run = RunContext("apply")
    store = data.new_store(*_STATE_TABLES)
    staged = data["zone_staging"]
    accepted_runs = filter_accepted_runs(check_staged_runs(store, staged, run))
    is_last = F.col("apply_order") == accepted_runs.count()
    apply_runs(store, staged, accepted_runs.filter(~is_last), run)
    # Simulate a failed first attempt: the last run's files are written but never published.
    prepare_apply(store, staged, accepted_runs.filter(is_last), run)

    check_and_apply(store, staged, run)

    source_run_id = F.col("run_id").alias("source_run_id")
    entries_by_version = store.changes.read().groupBy(
        source_run_id, F.col(ZONE_DIMENSION.new_key).alias("zone_sk")
    )
    headers_by_run = ZONE_DIMENSION.own_headers(store.headers.read()).groupBy(
        source_run_id
    )
    return (
        store.dimension.read()
        .filter(F.col("zone_sk") > max_id_subquery(data["zone_dim"], "zone_sk"))
        .join(
            entries_by_version.agg(F.count("*").alias("audit_rows")),
            ["source_run_id", "zone_sk"],
            "left",
        )
        .join(
            headers_by_run.agg(F.count("*").alias("header_rows")),
            "source_run_id",
            "left",
        )
        .fillna(0, ["audit_rows", "header_rows"])
        .select(
            ZONE_DIMENSION.key,
            "source_run_id",
            *ATTRIBUTES,
            *_VALIDITY_COLUMNS,
            "audit_rows",
            "header_rows",
        )
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless audit ids to each staged (run, key) pair, continuing the stored sequence."""
    data = Dataset(spark, data_dir)
    staged = data["zone_staging"]
    entries = staged.select("run_id", ZONE_DIMENSION.key).dropna().distinct()
    timestamped_entries = entries.join(
        materialize(runs_of(staged).select("run_id", "run_at")), "run_id"
    )
    max_audit_id = max_id_subquery(data["change_audit"], "audit_id")
    return number_rows(
        timestamped_entries,
        ["run_at", "run_id", ZONE_DIMENSION.key],
        "audit_id",
        max_audit_id,
    ).drop("run_at")


def version_approve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the approval requests and return the stored dimension's approval state."""
    return _get_dimension_after_requests(
        Dataset(spark, data_dir), APPROVE, "dimension", "headers"
    ).select(
        "zone_sk",
        ZONE_DIMENSION.key,
        *_VALIDITY_COLUMNS,
        "source_run_id",
        "approval_status",
        "approved_at",
        "approved_by",
    )


def version_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the rollback requests and return the stored dimension."""
    return _get_dimension_after_requests(
        Dataset(spark, data_dir), ROLLBACK, *_STATE_TABLES
    ).select(
        "zone_sk",
        ZONE_DIMENSION.key,
        *ATTRIBUTES,
        *_VALIDITY_COLUMNS,
        "approval_status",
        "source_run_id",
    )


def _get_dimension_after_requests(
    data: Dataset, action_type: str, *seed_tables: str
) -> DataFrame:
    store = data.new_store(*seed_tables)
    requests = data["steward_actions"].filter(F.col("action_type") == action_type)
    process_requests(store, requests, RunContext(action_type.lower()))
    return store.dimension.read()


def steward_actions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay approval and rollback requests in order; return each one's effect or refusal reason."""
    data = Dataset(spark, data_dir)
    store = data.new_store(*_STATE_TABLES)
    return process_requests(
        store, data["steward_actions"], RunContext("stewardship")
    ).select(
        "action_id", "run_id", "action_type", "outcome", "status_after", "keys_affected"
    )


def actor_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who created, approved and rolled back versions in each run.

    Applies and approves the next run as the current user, then processes the steward requests.
    """
    data = Dataset(spark, data_dir)
    run = RunContext("apply")
    store = data.new_store(*_STATE_TABLES)
    staged = data["zone_staging"]
    next_run = check_staged_runs(store, staged, run).filter(F.col("apply_order") == 1)
    if next_run_row := next_run.first():
        apply_runs(store, staged, next_run, run)
        approve_run(store, next_run_row.run_id, at=next_run_row.run_at)
    process_requests(store, data["steward_actions"], RunContext("stewardship"))
    recorded_name = F.col("recorded_name")
    actor = F.when(recorded_name == run.acting_user(spark), "(current user)").otherwise(
        recorded_name
    )
    return summarize_actor_activity(
        store.dimension.read(), store.changes.read()
    ).select(
        "run_id",
        "activity",
        actor.alias("actor"),
        recorded_name,
        "row_count",
        "last_at",
    )
