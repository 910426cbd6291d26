"""Approve and roll back runs.

Requests take effect in ``requested_at``, then ``action_id`` order, and each sees the effects of
earlier requests. The state a request sees depends only on each run's first approval and first
rollback, so all requests are evaluated in a single pass instead of being replayed sequentially.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.structures import json_object
from lakewarden.operators.dimension.spec import (
    APPROVE,
    APPROVED,
    PROPOSED,
    ROLLBACK,
    ROLLED_BACK,
    DimensionSpec,
)
from lakewarden.operators.ordering import first_per_key, max_id_subquery, number_rows
from lakewarden.sources.scratch import materialize

DONE = "DONE"
REFUSED = "REFUSED"
UNKNOWN_RUN = "UNKNOWN_RUN"

REQUEST_SCHEMA = "action_id bigint, run_id string, action_type string, actor string, requested_at timestamp_ntz"

_DEFAULT_ACTOR = "steward"
# Rollback phase of a run: before this batch of requests, within this batch, or never.
_EARLIER, _NOW, _NEVER = range(3)


def evaluate_requests(
    requests: DataFrame, headers: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add each request's ``outcome`` and its run's resulting header status (``status_after``).

    A request is refused if its run has already been rolled back or its action type is unknown.
    """
    request_order = F.col("turn")
    action = F.col("action_type")
    normalized = requests.withColumns(
        {
            "turn": F.struct("requested_at", "action_id"),
            "actor": F.coalesce("actor", F.lit(_DEFAULT_ACTOR)),
        }
    )
    first_actions = normalized.groupBy("run_id").agg(
        F.min(F.when(action == APPROVE, request_order)).alias("first_approval"),
        F.min(F.when(action == ROLLBACK, request_order)).alias("first_rollback"),
    )
    runs = first_actions.join(
        spec.own_headers(headers).select("run_id", "status"), "run_id"
    )
    was_rolled_back = F.col("status") == ROLLED_BACK
    is_after_rollback = was_rolled_back | (F.col("first_rollback") < request_order)
    outcome = (
        F.when(F.isnull("status"), UNKNOWN_RUN)
        .when(is_after_rollback | ~action.isin(APPROVE, ROLLBACK), REFUSED)
        .otherwise(DONE)
    )
    status_after = (
        F.when(
            was_rolled_back | (F.col("first_rollback") <= request_order), ROLLED_BACK
        )
        .when(F.col("first_approval") <= request_order, APPROVED)
        .otherwise(F.col("status"))
    )
    return materialize(
        normalized.join(runs, "run_id", "left").select(
            *normalized.columns,
            outcome.alias("outcome"),
            status_after.alias("status_after")
        )
    )


def filter_completed_requests(decisions: DataFrame, action_type: str) -> DataFrame:
    """Return the ``DONE`` requests of one type. A run has at most one completed rollback."""
    return decisions.filter(
        (F.col("outcome") == DONE) & (F.col("action_type") == action_type)
    )


def update_headers(
    headers: DataFrame, decisions: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Apply completed requests to the version headers, leaving other entities unchanged."""
    completed = decisions.filter(F.col("outcome") == DONE)
    approval = F.when(
        F.col("action_type") == APPROVE, F.struct("turn", "requested_at", "actor")
    )
    run_updates = completed.groupBy(
        F.lit(spec.entity).alias("entity_name"), "run_id"
    ).agg(
        F.max(approval).alias("_approval"),
        F.max_by("status_after", "turn").alias("_status"),
    )
    reason = (
        F.when(F.col("_status") == ROLLED_BACK, "Rollback executed")
        .when(F.col("_status") == APPROVED, "Steward approved run")
        .otherwise(F.col("reason"))
    )
    updated = headers.join(run_updates, ["entity_name", "run_id"], "left").withColumns(
        {
            "status": F.coalesce("_status", "status"),
            "reason": reason,
            "approved_at": F.coalesce("_approval.requested_at", "approved_at"),
            "approved_by": F.coalesce("_approval.actor", "approved_by"),
        }
    )
    return updated.select(headers.columns)


def _get_first_approvals(decisions: DataFrame) -> DataFrame:
    approvals = first_per_key(
        filter_completed_requests(decisions, APPROVE), ["run_id"], F.col("turn")
    )
    return materialize(approvals).select(
        F.col("run_id").alias("source_run_id"),
        F.lit(PROPOSED).alias("approval_status"),
        F.struct("action_id", "requested_at", "actor").alias("_approval"),
    )


def approve_versions(dimension: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply each run's first approval to its ``PROPOSED`` versions, both current and historical."""
    is_approved = F.isnotnull("_approval")

    def set_if_approved(value: Column, name: str) -> Column:
        return F.when(is_approved, value).otherwise(F.col(name))

    joined = dimension.join(
        _get_first_approvals(decisions), ["source_run_id", "approval_status"], "left"
    )
    values = {
        "approval_status": F.lit(APPROVED),
        "approved_at": F.col("_approval.requested_at"),
        "approved_by": F.col("_approval.actor"),
    }
    updated = joined.withColumns(
        {name: set_if_approved(value, name) for name, value in values.items()}
    )
    return updated.select(dimension.columns)


def _with_rollback_time(
    dimension: DataFrame, headers: DataFrame, decisions: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add ``_rollback``, a struct that sorts versions by when their run is rolled back."""
    prior_rollbacks = spec.own_headers(headers).filter(F.col("status") == ROLLED_BACK)
    rollbacks = (
        filter_completed_requests(decisions, ROLLBACK)
        .select("run_id", F.lit(_NOW).alias("_when"), F.col("turn").alias("_turn"))
        .unionByName(
            prior_rollbacks.select("run_id", F.lit(_EARLIER).alias("_when")), True
        )
        .withColumnRenamed("run_id", "source_run_id")
    )
    phase = F.coalesce("_when", F.lit(_NEVER)).alias("phase")
    return dimension.join(rollbacks, "source_run_id", "left").select(
        *dimension.columns,
        F.struct(phase, F.col("_turn").alias("turn")).alias("_rollback")
    )


def roll_back_versions(
    dimension: DataFrame, headers: DataFrame, decisions: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Apply completed rollbacks to the dimension. ``headers`` must be the pre-rollback state.

    Only keys with a current version from a run being rolled back are affected. Each key's latest
    version that is not rolled back is restored as current, and later versions are invalidated with
    an empty interval. No rows are deleted.
    """
    versions = _with_rollback_time(dimension, headers, decisions, spec)
    is_affected = F.col("is_current") & (F.col("_rollback.phase") == _NOW)
    is_retained = F.col("_rollback.phase") == _NEVER
    affected_keys = materialize(
        versions.groupBy(spec.key)
        .agg(
            F.bool_or(is_affected).alias("_hit"),
            F.max(F.when(is_retained, spec.recency)).alias("_last"),
        )
        .filter("_hit")
    )
    restored = spec.recency == F.col("_last")
    invalidated = F.col("_hit") & (
        is_affected | F.isnull("_last") | (spec.recency > F.col("_last"))
    )
    is_current = (
        F.when(restored, True).when(invalidated, False).otherwise(F.col("is_current"))
    )
    effective_to = (
        F.when(restored, None)
        .when(invalidated, F.col("effective_from"))
        .otherwise(F.col("effective_to"))
    )
    return (
        versions.join(affected_keys, spec.key, "left")
        .withColumns({"is_current": is_current, "effective_to": effective_to})
        .select(dimension.columns)
    )


def build_rollback_entries(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one change ledger entry per completed rollback, continuing the ``audit_id`` sequence.

    The entries have no business or surrogate keys.
    """
    max_id = max_id_subquery(ledger, "audit_id")
    return number_rows(
        filter_completed_requests(decisions, ROLLBACK), ["turn"], "audit_id", max_id
    ).select(
        "audit_id",
        "run_id",
        "action_type",
        F.col("requested_at").alias("changed_at"),
        F.col("actor").alias("changed_by"),
        json_object(status="rolled_back").alias("details"),
    )


def with_keys_affected(
    decisions: DataFrame, dimension: DataFrame, headers: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add ``keys_affected``, the number of business keys each request changed.

    ``dimension`` and ``headers`` must be the state before the requests were applied.
    """
    approved_keys = (
        dimension.join(
            _get_first_approvals(decisions), ["source_run_id", "approval_status"]
        )
        .select("_approval.action_id", spec.key)
        .distinct()
    )
    affected_keys = approved_keys.union(
        _get_rolled_back_keys(dimension, headers, decisions, spec)
    )
    counts = affected_keys.groupBy("action_id").agg(F.count("*").alias("keys_affected"))
    return decisions.join(counts, "action_id", "left").fillna({"keys_affected": 0})


def _get_rolled_back_keys(
    dimension: DataFrame, headers: DataFrame, decisions: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return ``(action_id, key)`` for each key affected by a rollback request.

    A key is affected if it has a current version from the run at the time of the rollback. That
    version was either current before the batch, or restored by an earlier rollback in the batch as
    the key's latest remaining version.
    """
    rollback_stats = (
        _with_rollback_time(dimension, headers, decisions, spec)
        .groupBy(spec.key, "_rollback")
        .agg(
            F.bool_or("is_current").alias("was_current"),
            F.max(spec.recency).alias("last"),
        )
    )
    # Each window partition holds one row per rollback, regardless of the key's version count.
    key_window = Window.partitionBy(spec.key).orderBy("_rollback")
    is_requested = F.col("_rollback.phase") == _NOW
    already_affected = F.bool_or(is_requested & F.col("was_current")).over(key_window)
    following = key_window.orderBy(F.desc("_rollback")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_remaining = F.max("last").over(following)
    is_latest = F.coalesce(F.col("last") > latest_remaining, F.lit(True))
    return (
        rollback_stats.withColumn(
            "hit", F.col("was_current") | (already_affected & is_latest)
        )
        .filter(is_requested & F.col("hit"))
        .select("_rollback.turn.action_id", spec.key)
    )
