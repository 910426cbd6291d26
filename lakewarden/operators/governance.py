"""Maintain the run ledger and report on the status of master data and runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.functions.columns import find_column
from lakewarden.functions.numbers import sum_or_zero
from lakewarden.functions.times import days_between, timestamp_literal
from lakewarden.operators.dimension.spec import NO_CHANGE, PROPOSED, DimensionSpec

ACTIVE = "ACTIVE"
STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
MAX_AGE_DAYS = 7

RUN_SCHEMA = (
    "run_id string, job_name string, trigger_type string, data_owner string, status string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, error_message string"
)
CHANGE_COUNT_COLUMNS = ("scd_inserts", "scd_expires", "scd_nochange")


def open_runs(ledger: DataFrame, runs: DataFrame, context: RunContext) -> DataFrame:
    """Append a ``STARTED`` row for each ``(run_id, run_at)`` whose run is not yet in the ledger."""
    new_runs = runs.join(ledger, "run_id", "left_anti").select(
        "run_id",
        F.lit(context.job_name).alias("job_name"),
        F.lit(context.trigger).alias("trigger_type"),
        F.lit(context.data_owner).alias("data_owner"),
        F.lit(STARTED).alias("status"),
        F.col("run_at").alias("started_at"),
    )
    return ledger.unionByName(new_runs, allowMissingColumns=True)


def close_runs(ledger: DataFrame, outcomes: DataFrame, ended_at: datetime) -> DataFrame:
    """Update the run ledger with each ``(run_id, status, error_message)`` outcome and end time.

    Runs that already succeeded are never overwritten, even if their feed is reprocessed.
    """
    run_updates = outcomes.select(
        "run_id",
        F.struct(
            "status", "error_message", timestamp_literal(ended_at).alias("ended_at")
        ).alias("_outcome"),
    )
    skip_update = F.isnull("_outcome") | (F.col("status") == SUCCEEDED)
    new_values = {
        name: F.when(skip_update, F.col(name)).otherwise(F.col("_outcome")[name])
        for name in ("status", "error_message", "ended_at")
    }
    return (
        ledger.join(run_updates, "run_id", "left")
        .withColumns(new_values)
        .select(ledger.columns)
    )


def count_changes(changes: DataFrame) -> DataFrame:
    """Return the ``CHANGE_COUNT_COLUMNS`` for each run.

    A replaced version counts as both an expiry and an insert.
    """
    action = F.col("action_type")
    conditions = (
        action.contains("INSERT"),
        action.contains("EXPIRE"),
        action == NO_CHANGE,
    )
    counts = (
        F.count_if(cond).alias(name)
        for name, cond in zip(CHANGE_COUNT_COLUMNS, conditions)
    )
    return changes.groupBy("run_id").agg(*counts)


def compliance_report(
    runs: DataFrame,
    checks: DataFrame,
    headers: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """Report each run's data quality results, approval status and change counts, newest first."""
    check_counts = checks.groupBy("run_id").agg(
        F.count("*").alias("dq_rules_executed"),
        F.count_if(~F.col("passed")).alias("dq_rules_failed"),
    )
    approvals = spec.own_headers(headers).select(
        "run_id",
        F.col("status").alias("mdm_version_status"),
        "approved_at",
        "approved_by",
    )
    return (
        runs.drop("error_message")
        .join(check_counts, "run_id", "left")
        .join(approvals, "run_id", "left")
        .join(count_changes(changes), "run_id", "left")
        .fillna(0, ["dq_rules_executed", "dq_rules_failed", *CHANGE_COUNT_COLUMNS])
        .orderBy(F.desc_nulls_first("started_at"), "run_id")
    )


def get_approval_backlog(
    headers: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return runs pending approval, oldest first, with proposed and current version counts."""
    version_counts = (
        dimension.filter(F.col("approval_status") == PROPOSED)
        .groupBy(F.col("source_run_id").alias("run_id"))
        .agg(
            F.count("*").alias("proposed_versions"),
            F.count_if("is_current").alias("current_versions"),
        )
    )
    pending_runs = spec.own_headers(headers).filter(F.col("status") == PROPOSED)
    backlog = pending_runs.select("run_id", "proposed_at").join(
        version_counts, "run_id", "left"
    )
    return backlog.fillna(0).orderBy("proposed_at", "run_id")


def count_by_state(master: DataFrame, state_column: str = "mdm_state") -> DataFrame:
    """Count records per ``mdm_state``, treating all as ``ACTIVE`` if there is no state column."""
    state = F.col(state_column) if find_column(master, state_column) else F.lit(ACTIVE)
    return master.groupBy(state.alias("mdm_state")).agg(
        F.count("*").alias("record_count")
    )


def check_freshness(
    master: DataFrame,
    updated_at_column: str,
    checked_at: datetime,
    max_age_days: float = MAX_AGE_DAYS,
    by: str | None = None,
) -> DataFrame:
    """Report the days since a master table's last update, overall and per ``by`` group if given.

    The overall row has a null group. ``is_stale`` is true if the age exceeds ``max_age_days`` or
    the table is empty.
    """
    stats = master.groupBy(*([by] if by else [])).agg(
        F.count("*").alias("record_count"),
        F.max(updated_at_column).alias("last_updated_at"),
    )
    if by:
        overall_stats = stats.agg(
            sum_or_zero("record_count").alias("record_count"),
            F.max("last_updated_at").alias("last_updated_at"),
        )
        stats = stats.unionByName(overall_stats, allowMissingColumns=True)
    age_days = days_between(F.col("last_updated_at"), timestamp_literal(checked_at))
    is_stale = F.coalesce(age_days > max_age_days, F.lit(True))
    return stats.withColumns({"age_days": age_days, "is_stale": is_stale})
