"""Audit a stored dimension for integrity and reconcile it with its ledger and another master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import pair_count
from lakewarden.functions.text import change_hash, raw_change_hash
from lakewarden.operators.dimension.spec import (
    APPROVED,
    INSERT,
    ROLLBACK,
    ROLLED_BACK,
    DimensionSpec,
)
from lakewarden.operators.dimension.temporal import (
    get_current_versions,
    has_nonempty_interval,
)
from lakewarden.operators.graph import find_roots
from lakewarden.operators.joins import LookupRole, join_lookup
from lakewarden.operators.ordering import first_per_key, with_running_total
from lakewarden.sources.scratch import materialize


def get_rolled_back_runs(headers: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each rolled-back run's ``source_run_id`` with a ``_rolled_back`` flag for joins."""
    return (
        spec.own_headers(headers)
        .filter(F.col("status") == ROLLED_BACK)
        .select(
            F.col("run_id").alias("source_run_id"), F.lit(True).alias("_rolled_back")
        )
    )


def check_integrity(
    dimension: DataFrame, headers: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return one row of integrity metrics and a ``passed`` flag per business key.

    A key passes if it has exactly one current version and no overlapping or inverted intervals.
    If all its versions were rolled back, it must have no current version instead. Gaps are
    reported but do not fail the check.
    """
    key_stats = (
        dimension.join(get_rolled_back_runs(headers, spec), "source_run_id", "left")
        .groupBy(spec.key)
        .agg(
            F.count("*").alias("version_rows"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(F.col("effective_to") < F.col("effective_from")).alias(
                "inverted_rows"
            ),
            F.bool_and(F.isnotnull("_rolled_back")).alias("all_rolled_back"),
        )
    )
    passed = (
        (F.col("current_rows") == F.when(F.col("all_rolled_back"), 0).otherwise(1))
        & (F.col("overlapping_pairs") == 0)
        & (F.col("inverted_rows") == 0)
    )
    return (
        key_stats.join(_count_overlaps_and_gaps(dimension, spec), spec.key, "left")
        .fillna({"overlapping_pairs": 0, "gaps": 0})
        .select(
            spec.key,
            "version_rows",
            "current_rows",
            "inverted_rows",
            "overlapping_pairs",
            "gaps",
            "all_rolled_back",
            passed.alias("passed"),
        )
    )


def _count_overlaps_and_gaps(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Count interval overlaps and gaps per key, using a sweep line to avoid a self-join."""
    boundary = F.posexplode(F.array("effective_to", "effective_from")).alias(
        "is_start", "at"
    )
    boundary_counts = (
        dimension.filter(has_nonempty_interval())
        .select(spec.key, boundary)
        .filter(F.isnotnull("at"))
        .groupBy(spec.key, "at")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(1 - F.col("is_start")).alias("ends"),
        )
    )
    starts, ends = F.col("starts"), F.col("ends")
    open_counts = with_running_total(
        boundary_counts, [spec.key], ["at"], starts - ends, "open"
    )
    still_open = F.col("open") - starts
    return open_counts.groupBy(spec.key).agg(
        F.sum(starts * still_open + pair_count(starts)).alias("overlapping_pairs"),
        (F.count_if(still_open + ends == 0) - 1).alias("gaps"),
    )


def check_stored_hashes(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return versions of a trimmed dimension whose ``hashdiff`` differs from the recomputed hash.

    The ``finding`` is ``RAW_HASH`` if the attributes were hashed untrimmed, else ``MISMATCH``.
    """
    is_raw_hash = F.col("hashdiff") == raw_change_hash(spec.attributes)
    return dimension.select(
        spec.surrogate_key,
        spec.key,
        "is_current",
        "hashdiff",
        change_hash(spec.attributes).alias("expected_hash"),
        F.when(is_raw_hash, "RAW_HASH").otherwise("MISMATCH").alias("finding"),
    ).filter(~F.col("hashdiff").eqNullSafe(F.col("expected_hash")))


def reconcile_ledger(
    dimension: DataFrame, ledger: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the surrogate keys on which the dimension and the change ledger disagree.

    Each version must be logged exactly once, with a matching business key and run ID, and each
    logged version must exist in the dimension.
    """
    logged_versions = (
        ledger.filter(F.isnotnull(spec.new_key))
        .groupBy(F.col(spec.new_key).alias(spec.surrogate_key))
        .agg(
            F.count("*").alias("audit_rows"),
            F.min("audit_id").alias("first_audit_id"),
            F.min(spec.key).alias("logged_key"),
            F.min("run_id").alias("logged_run"),
        )
    )
    versions = dimension.select(spec.surrogate_key, spec.key, "source_run_id")
    finding = (
        F.when(F.isnull(spec.key), "NO_VERSION")
        .when(F.col("audit_rows") == 0, "NOT_LOGGED")
        .when(F.col("audit_rows") > 1, "LOGGED_REPEATEDLY")
        .when(~F.col("logged_key").eqNullSafe(F.col(spec.key)), "WRONG_KEY")
        .when(F.col("logged_run") != F.col("source_run_id"), "WRONG_RUN")
    )
    return (
        versions.join(logged_versions, spec.surrogate_key, "full")
        .fillna({"audit_rows": 0})
        .select(
            spec.surrogate_key, finding.alias("finding"), "audit_rows", "first_audit_id"
        )
        .filter(F.isnotnull("finding"))
    )


def trace_lineage(
    dimension: DataFrame, ledger: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Trace each version's lineage through the change ledger to its root version.

    ``reaches_insert`` is false if the lineage ends before reaching an ``INSERT`` entry. A parent
    must have a lower surrogate key than its child, which also rules out cycles.
    """
    edges = ledger.filter(F.isnotnull(spec.new_key)).select(
        F.col(spec.new_key).alias("node"),
        F.col(spec.old_key).alias("parent"),
        (F.col("action_type") == INSERT).alias("reaches_insert"),
        "audit_id",
    )
    deduped_edges = materialize(first_per_key(edges, ["node"], F.col("audit_id")))
    roots = find_roots(deduped_edges.filter(F.col("parent") < F.col("node")))
    return (
        dimension.select(F.col(spec.surrogate_key).alias("node"), spec.key)
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(
            deduped_edges.select(F.col("node").alias("root"), "reaches_insert"),
            "root",
            "left",
        )
        .fillna({"depth": 0, "reaches_insert": False})
        .select(
            F.col("node").alias(spec.surrogate_key),
            spec.key,
            F.col("root").alias(f"root_{spec.surrogate_key}"),
            "depth",
            "reaches_insert",
        )
    )


def summarize_actor_activity(dimension: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``last_at`` per run, ``activity`` and actor (``recorded_name``).

    The activity is ``CREATED`` or ``APPROVED`` for dimension versions, and ``ROLLED_BACK`` or
    ``LOGGED`` for ledger entries.
    """
    created = dimension.select(
        "source_run_id", F.lit("CREATED"), "created_by", "created_at"
    )
    approved = dimension.filter(F.col("approval_status") == APPROVED).select(
        "source_run_id", "approval_status", "approved_by", "approved_at"
    )
    ledger_activity = F.when(F.col("action_type") == ROLLBACK, ROLLED_BACK).otherwise(
        "LOGGED"
    )
    logged = ledger.select("run_id", ledger_activity, "changed_by", "changed_at")
    return (
        created.union(approved)
        .union(logged)
        .toDF("run_id", "activity", "recorded_name", "at")
        .groupBy("run_id", "activity", "recorded_name")
        .agg(F.count("*").alias("row_count"), F.max("at").alias("last_at"))
    )


def get_latest_run_id(headers: DataFrame, spec: DimensionSpec) -> str | None:
    """Return the ID of the entity's most recently proposed run, regardless of status."""
    latest_run_id = F.max_by("run_id", F.struct("proposed_at", "run_id"))
    return spec.own_headers(headers).agg(latest_run_id).first()[0]


def get_run_changes(
    ledger: DataFrame, dimension: DataFrame, spec: DimensionSpec, run_id: str | None
) -> DataFrame:
    """Return a run's ledger entries in chronological order, with old and new attribute values."""
    entries = ledger.filter(F.col("run_id") == F.lit(run_id))
    roles = [
        LookupRole("old", "old", spec.old_key),
        LookupRole("new", "new", spec.new_key),
    ]
    attributes = {name: name for name in spec.attributes}
    enriched = join_lookup(entries, dimension, spec.surrogate_key, roles, attributes)
    return enriched.orderBy("changed_at", "audit_id")


def compare_with_master(
    dimension: DataFrame, master: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Classify the ``drift`` between each key's current version and its row in another master."""
    master_hashes = master.select(
        spec.key, change_hash(spec.attributes).alias("master_hash")
    )
    current_versions = get_current_versions(dimension, spec, "hashdiff")
    drift = (
        F.when(F.isnull(spec.surrogate_key), "ONLY_MASTER")
        .when(F.isnull("master_hash"), "ONLY_DIMENSION")
        .when(F.col("master_hash") == F.col("hashdiff"), "SAME")
        .otherwise("DIFFERENT")
    )
    return master_hashes.join(current_versions, spec.key, "full").select(
        spec.key,
        spec.surrogate_key,
        "master_hash",
        F.col("hashdiff").alias("dimension_hash"),
        drift.alias("drift"),
    )
