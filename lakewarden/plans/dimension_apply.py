"""Validate staged runs and merge them into a dimension table.

All runs go through each step together in one DataFrame, so the dimension is read and written once
regardless of the number of runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.errors import FeedRejectedError
from lakewarden.functions.structures import nulls_last_sort_key
from lakewarden.operators.dimension import feed_checks, merge
from lakewarden.operators.dimension.feed_checks import ACCEPTED, STALE_MESSAGE
from lakewarden.operators.ordering import first_per_key, max_id_subquery
from lakewarden.plans.dimension_store import DimensionStore
from lakewarden.session import concurrently
from lakewarden.sources.feeds import FeedLayout, FeedSource, read_feed
from lakewarden.sources.files import no_rows
from lakewarden.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from lakewarden.sources.tables import StagedWrite, publish


def check_staged_runs(
    store: DimensionStore,
    staged: DataFrame,
    run: RunContext,
    *,
    runs: DataFrame | None = None
) -> DataFrame:
    """Validate each staged run, record the check results and return a verdict per run.

    ``runs`` may include runs with no staged rows.
    """
    checked_df = feed_checks.check_runs(staged, store.spec, runs)
    verdicts_df = materialize(
        feed_checks.decide_run_admission(
            checked_df, store.dimension.read(), store.headers.read(), store.spec
        )
    )
    results_df = feed_checks.explode_check_results(verdicts_df).withColumn(
        "checked_at", run.time
    )
    # The window stays small: three rows per run, regardless of run size.
    row_number = F.row_number().over(
        Window.partitionBy("checked_at").orderBy("run_id", "rule_name")
    )
    max_id = max_id_subquery(store.checks.read(), "dq_id")
    store.checks.append(results_df.withColumn("dq_id", max_id + row_number), run)
    return verdicts_df


def filter_accepted_runs(verdicts_df: DataFrame) -> DataFrame:
    """Return the runs with an ``ACCEPTED`` verdict."""
    return verdicts_df.filter(F.col("verdict") == ACCEPTED)


@dataclass(frozen=True, eq=False)
class PreparedApply:
    """Classified ``changes`` and the staged, unpublished ``writes`` that apply them."""

    changes: DataFrame
    writes: list[StagedWrite]


def prepare_apply(
    store: DimensionStore, staged: DataFrame, runs: DataFrame, run: RunContext
) -> PreparedApply:
    """Stage the dimension, ledger and header writes that result from applying ``runs``.

    The writes are not visible to readers until published. Runs that already have a header are
    skipped.
    """
    spec = store.spec
    actor = run.acting_user(store.spark)
    dim_df = store.dimension.read()
    headers_df = store.headers.read()
    ledger_df = store.changes.read()
    new_runs_df = runs.join(spec.own_headers(headers_df), "run_id", "left_anti")
    runs, run_count = materialize_with_count(new_runs_df.select("run_id", "run_at"))
    if not run_count:
        return PreparedApply(no_rows(store.spark, ledger_df.schema), [])

    changes_df = merge.classify_changes(staged, runs, dim_df, spec)
    entries_df = merge.build_ledger_entries(changes_df, ledger_df, spec, actor)
    writes = concurrently(
        store.spark,
        lambda: store.stage_dimension(
            merge.apply_changes(dim_df, changes_df, spec, actor), run
        ),
        lambda: store.changes.stage_append(entries_df, run),
        lambda: store.headers.stage_replace(
            merge.register_runs(headers_df, runs, spec), run
        ),
    )
    return PreparedApply(changes_df, writes)


def apply_runs(
    store: DimensionStore, staged: DataFrame, runs: DataFrame, run: RunContext
) -> DataFrame:
    """Merge validated runs into the dimension table and return the classified changes.

    The dimension, ledger and headers are updated atomically, and each run is applied only once.
    """
    prepared = prepare_apply(store, staged, runs, run)
    publish(*prepared.writes)
    return prepared.changes


@scratch_scope()
def check_and_apply(store: DimensionStore, staged: DataFrame, run: RunContext) -> None:
    """Validate all staged runs and apply the accepted ones."""
    apply_runs(
        store, staged, filter_accepted_runs(check_staged_runs(store, staged, run)), run
    )


@scratch_scope()
def merge_unchecked(
    store: DimensionStore, source: FeedSource, layout: FeedLayout, run: RunContext
) -> None:
    """Merge incoming batches into a dimension in the lake, creating it on the first batch.

    Batches are never rejected for their contents: rows with a null key are dropped, and each batch
    is deduplicated by key, keeping the row whose attributes sort first. Each batch's row count is
    recorded in ``merged_batches``.
    """
    spec = store.spec
    feed = read_feed(store.spark, source, layout, run)
    applied_runs_df = spec.own_headers(store.headers.read())
    new_batches_df = materialize(feed.runs.join(applied_runs_df, "run_id", "left_anti"))
    if not new_batches_df.filter(
        feed_checks.is_stale(store.dimension.read())
    ).isEmpty():
        raise FeedRejectedError(STALE_MESSAGE)
    keyed_df = feed.rows.filter(F.isnotnull(spec.key))
    deduped_df = first_per_key(
        keyed_df, ["run_id", spec.key], nulls_last_sort_key(*spec.attributes)
    )
    prepared, batch_counts_write = concurrently(
        store.spark,
        lambda: prepare_apply(store, deduped_df, new_batches_df, run),
        lambda: store.merged_batches.stage_append(new_batches_df, run),
    )
    publish(*prepared.writes, batch_counts_write)
