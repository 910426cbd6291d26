"""Process steward approval and rollback requests against a stored dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.context import RunContext, utc_now
from lakewarden.operators.dimension import stewardship
from lakewarden.operators.dimension.spec import APPROVE, ROLLBACK
from lakewarden.plans.dimension_store import DimensionStore
from lakewarden.session import concurrently
from lakewarden.sources.files import literal_rows
from lakewarden.sources.scratch import scratch_scope
from lakewarden.sources.tables import StagedWrite, publish


def approve_run(
    store: DimensionStore,
    run_id: str,
    approver: str | None = None,
    at: datetime | None = None,
) -> str:
    """Approve a run's header and versions, by default as the current user; return the outcome."""
    return _process_single_request(store, APPROVE, run_id, approver, at)


def roll_back_run(
    store: DimensionStore,
    run_id: str,
    actor: str | None = None,
    at: datetime | None = None,
) -> str:
    """Roll back a run's current versions, by default as the current user; return the outcome."""
    return _process_single_request(store, ROLLBACK, run_id, actor, at)


def _process_single_request(
    store: DimensionStore,
    action_type: str,
    run_id: str,
    actor: str | None,
    at: datetime | None,
) -> str:
    run = RunContext(action_type.lower(), run_at=at or utc_now(), actor=actor)
    request = {
        "action_id": 1,
        "run_id": run_id,
        "action_type": action_type,
        "actor": run.acting_user(store.spark),
        "requested_at": run.run_at.isoformat(),
    }
    requests = literal_rows(store.spark, [request], stewardship.REQUEST_SCHEMA)
    return process_requests(store, requests, run).first()["outcome"]


@scratch_scope()
def process_requests(
    store: DimensionStore, requests: DataFrame, run: RunContext
) -> DataFrame:
    """Process approvals and rollbacks in request order and return the outcome of each.

    The dimension, version headers, rollback ledger entries and outcome log (including refused
    requests) are published together.
    """
    if not store.request_outcomes.holds(run):
        publish(*_stage_request_writes(store, requests, run))
    return store.request_outcomes.read().filter(F.col("processed_in") == run.run_id)


def _stage_request_writes(
    store: DimensionStore, requests: DataFrame, run: RunContext
) -> list[StagedWrite]:
    spec = store.spec
    dimension = store.dimension.read()
    headers = store.headers.read()
    decisions = stewardship.evaluate_requests(requests, headers, spec)
    accepted_requests = decisions.filter(F.col("outcome") == stewardship.DONE)
    accepted_action_types = accepted_requests.agg(F.collect_set("action_type")).first()[
        0
    ]

    def stage_outcomes() -> StagedWrite:
        outcomes = stewardship.with_keys_affected(decisions, dimension, headers, spec)
        entries = outcomes.drop("turn").withColumn("processed_in", F.lit(run.run_id))
        return store.request_outcomes.stage_append(entries, run)

    def stage_headers() -> StagedWrite:
        return store.headers.stage_replace(
            stewardship.update_headers(headers, decisions, spec), run
        )

    def stage_dimension() -> StagedWrite:
        versions = dimension
        if ROLLBACK in accepted_action_types:
            versions = stewardship.roll_back_versions(
                versions, headers, decisions, spec
            )
        if APPROVE in accepted_action_types:
            versions = stewardship.approve_versions(versions, decisions)
        return store.stage_dimension(versions, run)

    def stage_ledger() -> StagedWrite:
        entries = stewardship.build_rollback_entries(decisions, store.changes.read())
        return store.changes.stage_append(entries, run)

    writers = [stage_outcomes]
    if accepted_action_types:
        writers += [stage_dimension, stage_headers]
    if ROLLBACK in accepted_action_types:
        writers.append(stage_ledger)
    return concurrently(store.spark, *writers)
