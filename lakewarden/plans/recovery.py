"""Recovery jobs for bad data: resubmit failed feed runs and repair a stored dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.errors import LakewardenError
from lakewarden.operators.dimension.audits import check_integrity
from lakewarden.operators.dimension.feed_checks import check_runs
from lakewarden.operators.dimension.repair import find_invalid_rows, repair_versions
from lakewarden.operators.skew import skew_join
from lakewarden.plans.dimension_apply import (
    filter_accepted_runs,
    apply_runs,
    check_staged_runs,
)
from lakewarden.plans.dimension_store import RUN_KEY, DimensionStore
from lakewarden.plans.staging import read_runs, stage_runs
from lakewarden.session import concurrently
from lakewarden.sources.scratch import materialize, scratch_scope
from lakewarden.sources.tables import publish

CORRECTED_SUFFIX = "-corrected"


def resubmit_failed_runs(
    store: DimensionStore, run: RunContext, run_ids: Sequence[str] = ()
) -> DataFrame:
    """Quarantine the invalid rows of staged runs that fail a check, and resubmit the valid rows.

    Valid rows are staged under the original run id plus ``CORRECTED_SUFFIX``, with the original
    timestamp, then validated and applied like any other run. If ``run_ids`` is given, only those
    runs are read. Idempotent: a rerun adds no staged rows, quarantined rows or versions.

    Returns each row of the failed runs with its ``outcome`` (the quarantine reason, the action
    type, or the verdict that rejected its corrected run) and the ``version_number`` it added.
    """
    spec = store.spec
    staged = (
        read_runs(store, run_ids) if run_ids else store.staging.read().drop(RUN_KEY)
    )
    corrected_id = F.concat("run_id", F.lit(CORRECTED_SUFFIX)).alias("corrected_id")
    failed_runs = check_runs(staged, spec).filter(F.col("failed_rules") > 0)
    failed_runs = materialize(failed_runs.select("run_id", "run_at", corrected_id))
    checked_rows = materialize(
        find_invalid_rows(skew_join(staged, failed_runs, ["run_id"]), spec)
    )

    run_overrides = {"run_id": F.col("corrected_id"), "ingested_at": F.col("run_at")}
    valid_rows = (
        checked_rows.filter(F.isnull("reason"))
        .withColumns(run_overrides)
        .select(staged.columns)
    )
    invalid_rows = checked_rows.filter(F.isnotnull("reason")).select(
        *staged.columns, "reason"
    )
    resubmitted, _ = concurrently(
        store.spark,
        lambda: stage_runs(store, valid_rows, run),
        lambda: _write_quarantine(store, invalid_rows, run),
    )
    verdicts = check_staged_runs(store, resubmitted, run)
    changes = apply_runs(store, resubmitted, filter_accepted_runs(verdicts), run)
    return _build_row_outcomes(store, checked_rows, verdicts, changes)


def _write_quarantine(
    store: DimensionStore, invalid_rows: DataFrame, run: RunContext
) -> None:
    quarantined_runs = materialize(store.quarantine.read().select("run_id").distinct())
    store.quarantine.append(
        skew_join(invalid_rows, quarantined_runs, ["run_id"], "left_anti"), run
    )


def _build_row_outcomes(
    store: DimensionStore,
    checked_rows: DataFrame,
    verdicts: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    spec = store.spec
    change_keys = ["run_id", spec.key, spec.new_key]
    versions = store.dimension.read().select(
        "source_run_id", spec.key, spec.surrogate_key, "version_number"
    )
    versioned_changes = changes.select(*change_keys, "action_type").join(
        versions.toDF(*change_keys, "version_number"), change_keys, "left"
    )
    run_join_keys = {"corrected_id": "run_id"}
    with_verdicts = skew_join(
        checked_rows.filter(F.isnull("reason")),
        verdicts["run_id", "verdict"],
        run_join_keys,
    )
    with_changes = skew_join(
        with_verdicts, versioned_changes, {**run_join_keys, spec.key: spec.key}, "left"
    )
    outcome = F.coalesce("reason", "action_type", "verdict").alias("outcome")
    return with_changes.unionByName(
        checked_rows.filter(F.isnotnull("reason")), allowMissingColumns=True
    ).select("run_id", spec.key, *spec.attributes, outcome, "version_number")


@scratch_scope()
def repair_dimension(store: DimensionStore, run: RunContext) -> DataFrame:
    """Repair the stored dimension with ``repair_versions`` and return this run's log entries.

    The log records the ``before`` and ``after`` values of each changed version. It is published
    together with the dimension, and only if every key in the staged result passes the integrity
    check.
    """
    if not store.repairs.holds(run):
        spec = store.spec
        dimension = store.dimension.read()
        headers = store.headers.read()
        repaired = repair_versions(dimension, headers, spec)
        log_entries = (
            repaired.filter(F.col("before") != F.col("after"))
            .select(spec.surrogate_key, spec.key, "before", "after")
            .withColumn("repaired_by", F.lit(run.acting_user(store.spark)))
            .withColumns(run.stamp("repaired_at"))
        )
        dimension_write, log_write = concurrently(
            store.spark,
            lambda: store.stage_dimension(repaired.select(dimension.columns), run),
            lambda: store.repairs.stage_append(log_entries, run),
        )
        if (
            violation := check_integrity(dimension_write.read(), headers, spec)
            .filter("NOT passed")
            .first()
        ):
            raise LakewardenError(
                f"Nothing was repaired, as a key would stay unsound: {violation}"
            )
        publish(dimension_write, log_write)
    return store.repairs.read().filter(F.col("run_id") == run.run_id)
