"""Dimension pipeline: open a feed's runs, then stage, validate, apply, close and report on them.

Approvals and rollbacks are handled separately by data stewards.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.context import RunContext, utc_now
from lakewarden.operators import governance
from lakewarden.operators.dimension.audits import check_integrity
from lakewarden.operators.dimension.feed_checks import (
    ACCEPTED,
    REPLAY,
    STALE,
    STALE_MESSAGE,
    assert_checks_passed,
)
from lakewarden.operators.governance import FAILED, SUCCEEDED
from lakewarden.plans.dimension_apply import (
    filter_accepted_runs,
    apply_runs,
    check_staged_runs,
)
from lakewarden.plans.dimension_store import DimensionStore
from lakewarden.plans.staging import stage_delivery
from lakewarden.session import concurrently
from lakewarden.sources.feeds import FeedLayout, FeedSource, read_feed
from lakewarden.sources.files import no_rows, one_row
from lakewarden.sources.scratch import scratch_scope
from lakewarden.sources.tables import StagedWrite, publish

log = logging.getLogger(__name__)


@scratch_scope()
def run_dimension_flow(
    store: DimensionStore,
    source: FeedSource,
    layout: FeedLayout,
    run: RunContext,
    strict: bool = False,
) -> DataFrame:
    """Process every run in a feed and return one row per run with its outcome.

    A rejected run is closed as ``FAILED`` without blocking the others. On an exception, unapplied
    runs are closed as ``FAILED`` before it is re-raised. With ``strict``, a failed check raises
    such an exception. The pipeline is safe to rerun after any interruption.
    """
    runs_df = one_row(store.spark, run_id=run.run_id, run_at=run.time)
    verdicts_df = no_rows(
        store.spark, "run_id string, verdict string, error_message string"
    )
    try:
        feed = read_feed(store.spark, source, layout, run)
        runs_df = feed.runs
        store.runs.replace(
            governance.open_runs(store.runs.read(), runs_df, run), run.step("open")
        )
        staged_df = stage_delivery(store, feed, run)
        verdicts_df = check_staged_runs(store, staged_df, run, runs=runs_df)
        if strict:
            assert_checks_passed(verdicts_df)
        changes_df = apply_runs(
            store, staged_df, filter_accepted_runs(verdicts_df), run
        )
        outcomes_write = store.run_outcomes.stage_replace(
            _build_run_outcomes(verdicts_df, changes_df), run
        )
    except Exception as error:
        ledger_df = governance.open_runs(store.runs.read(), runs_df, run)
        publish(
            _stage_close_runs(
                store,
                ledger_df,
                _build_error_outcomes(store, runs_df, verdicts_df, error),
                run,
            )
        )
        raise
    publish(
        outcomes_write,
        _stage_close_runs(store, store.runs.read(), outcomes_write.read(), run),
    )
    write_dimension_reports(store, run)
    return store.run_outcomes.read()


def _stage_close_runs(
    store: DimensionStore, ledger_df: DataFrame, outcomes_df: DataFrame, run: RunContext
) -> StagedWrite:
    return store.runs.stage_replace(
        governance.close_runs(ledger_df, outcomes_df, utc_now()), run
    )


def _rejection_message() -> Column:
    return F.when(F.col("verdict") == STALE, STALE_MESSAGE).otherwise(
        F.col("error_message")
    )


def _build_error_outcomes(
    store: DimensionStore, runs_df: DataFrame, verdicts_df: DataFrame, error: Exception
) -> DataFrame:
    """Build outcomes after an exception: applied runs succeed; rejected runs keep their reason."""
    is_applied = F.col("run_id").isin(
        store.spec.own_headers(store.headers.read()).select("run_id")
    )
    reason = F.coalesce(
        _rejection_message(), F.lit(f"NOT_APPLIED: the flow stopped on {error}")
    )
    return runs_df.join(verdicts_df, "run_id", "left").select(
        "run_id",
        F.when(is_applied, SUCCEEDED).otherwise(FAILED).alias("status"),
        F.when(is_applied, None).otherwise(reason).alias("error_message"),
    )


def _build_run_outcomes(verdicts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    return (
        verdicts_df.join(governance.count_changes(changes_df), "run_id", "left")
        .fillna(0, list(governance.CHANGE_COUNT_COLUMNS))
        .select(
            "run_id",
            F.col("run_at").alias("started_at"),
            F.when(verdict.isin(ACCEPTED, REPLAY), SUCCEEDED)
            .otherwise(FAILED)
            .alias("status"),
            F.size("checks").cast("long").alias("dq_rules_executed"),
            F.col("failed_rules").alias("dq_rules_failed"),
            (verdict == ACCEPTED).alias("version_registered"),
            *governance.CHANGE_COUNT_COLUMNS,
            _rejection_message().alias("error_message"),
        )
    )


def write_dimension_reports(store: DimensionStore, run: RunContext) -> None:
    """Write the compliance report and the keys that fail the integrity check."""
    headers_df = store.headers.read()
    compliance_df = governance.compliance_report(
        store.runs.read(),
        store.checks.read(),
        headers_df,
        store.changes.read(),
        store.spec,
    )

    def write_integrity_findings() -> None:
        results_df = check_integrity(store.dimension.read(), headers_df, store.spec)
        num_failed = store.integrity_findings.replace(
            results_df.filter(~F.col("passed")), run
        ).rows_written
        if num_failed:
            log.warning(
                "%d keys are unsound; see %s", num_failed, store.integrity_findings.path
            )

    concurrently(
        store.spark,
        write_integrity_findings,
        lambda: store.compliance_report.replace(compliance_df, run),
    )
