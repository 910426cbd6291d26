"""Merge feed runs into an SCD Type 2 dimension.

All runs are merged in a single pass, with the same result as applying them sequentially. The feed
is classified once, and both the updated dimension and the ledger entries derive from that result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewarden.functions.structures import json_object
from lakewarden.functions.text import change_hash, raw_change_hash
from lakewarden.operators.dimension.spec import (
    EXPIRE_AND_INSERT,
    INSERT,
    NO_CHANGE,
    PROPOSED,
    DimensionSpec,
)
from lakewarden.operators.dimension.temporal import get_current_versions
from lakewarden.operators.joins import LookupRole, join_lookup
from lakewarden.operators.ordering import max_id_subquery, number_rows
from lakewarden.sources.scratch import materialize


def with_change_hash(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add ``hashdiff`` for change detection, and trim the attributes if ``spec.trimmed`` is set."""
    if not spec.trimmed:
        return df.withColumn("hashdiff", raw_change_hash(spec.attributes))
    trimmed_columns = {name: F.trim(name) for name in spec.attributes}
    return df.withColumns({**trimmed_columns, "hashdiff": change_hash(spec.attributes)})


def classify_changes(
    staged: DataFrame, runs: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Classify each staged row of the given runs against its key's latest version before that run.

    ``runs`` has one ``(run_id, run_at)`` row per run. Business keys must be non-null and unique
    within a run. Adds ``action_type``, the old and new surrogate keys, the ``version_number`` and
    ``effective_to`` of each new version, and each row's ``position`` in run order.
    """
    source_rows = with_change_hash(
        staged.select("run_id", spec.key, *spec.attributes), spec
    )
    source_rows = source_rows.join(runs.select("run_id", "run_at"), "run_id")
    numbered = number_rows(source_rows, ["run_at", "run_id", spec.key], "position")
    current_versions = get_current_versions(
        dimension, spec, "hashdiff", "version_number"
    ).select(
        spec.key,
        F.struct(spec.surrogate_key, "hashdiff", "version_number").alias("stored"),
    )

    # Each key has at most one row per run, so hot keys cannot skew this window.
    key_window = Window.partitionBy(spec.key).orderBy("position")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_hash = F.coalesce(
        F.lag("hashdiff").over(key_window), F.col("stored.hashdiff")
    )
    action = (
        F.when(previous_hash.isNull(), INSERT)
        .when(previous_hash != F.col("hashdiff"), EXPIRE_AND_INSERT)
        .otherwise(NO_CHANGE)
    )
    is_change = F.col("action_type") != NO_CHANGE
    new_key = F.when(
        is_change, max_id_subquery(dimension, spec.surrogate_key) + F.col("position")
    )
    old_key = F.coalesce(
        F.max(spec.new_key).over(preceding), F.col("stored")[spec.surrogate_key]
    )
    version = F.coalesce("stored.version_number", F.lit(0)) + F.count(
        spec.new_key
    ).over(key_window)
    following = key_window.orderBy(F.desc("position")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return materialize(
        numbered.join(current_versions, spec.key, "left")
        .withColumn("action_type", action)
        .withColumn(spec.new_key, new_key)
        .withColumns(
            {
                spec.old_key: F.when(is_change, old_key),
                "version_number": version.cast("int"),
                "effective_to": F.min(F.when(is_change, F.col("run_at"))).over(
                    following
                ),
            }
        )
        .drop("stored")
    )


def preview_changes(
    changes: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the new and changed rows in ``changes``, with the attributes they would replace."""
    upserts = changes.filter(F.col("action_type") != NO_CHANGE)
    versions = dimension.select(spec.surrogate_key, *spec.attributes).union(
        upserts.select(spec.new_key, *spec.attributes)
    )
    preview = upserts.select(
        "run_id",
        spec.key,
        "action_type",
        "version_number",
        *spec.attributes,
        spec.old_key,
    )
    old_role = LookupRole("old", prefix="old", key=spec.old_key)
    attributes = {name: name for name in spec.attributes}
    enriched = join_lookup(
        preview, versions, spec.surrogate_key, [old_role], attributes
    )
    return enriched.drop(spec.old_key)


def apply_changes(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec, actor: str
) -> DataFrame:
    """Apply classified changes to the dimension. Keys missing from the feed are left unchanged.

    New versions take effect immediately and remain ``PROPOSED`` until a steward approves their run.
    """
    upserts = changes.filter(F.col("action_type") != NO_CHANGE)
    expiry_times = materialize(
        upserts.groupBy(spec.key).agg(F.min("run_at").alias("_closed_at"))
    )
    expires = F.col("is_current") & F.isnotnull("_closed_at")
    updated = dimension.join(expiry_times, spec.key, "left").withColumns(
        {
            "effective_to": F.when(expires, F.col("_closed_at")).otherwise(
                F.col("effective_to")
            ),
            "is_current": F.col("is_current") & ~expires,
        }
    )
    is_insert = F.col("action_type") == INSERT
    new_versions = upserts.select(
        F.col(spec.new_key).alias(spec.surrogate_key),
        spec.key,
        *spec.attributes,
        "hashdiff",
        F.col("run_at").alias("effective_from"),
        "effective_to",
        F.isnull("effective_to").alias("is_current"),
        "version_number",
        F.col("run_at").alias("created_at"),
        F.lit(actor).alias("created_by"),
        F.lit(PROPOSED).alias("approval_status"),
        F.when(is_insert, "Initial load")
        .otherwise("Attribute change detected")
        .alias("change_reason"),
        F.col("run_id").alias("source_run_id"),
    )
    existing_versions = updated.select(dimension.columns)
    return existing_versions.unionByName(new_versions, allowMissingColumns=True)


def build_ledger_entries(
    changes: DataFrame, ledger: DataFrame, spec: DimensionSpec, actor: str
) -> DataFrame:
    """Build ledger entries for classified changes, continuing the ``audit_id`` sequence."""
    action = F.col("action_type")
    version = F.col("version_number")
    details = (
        F.when(action == INSERT, json_object(type="new_bk"))
        .when(action == NO_CHANGE, json_object(hashdiff="same"))
        .otherwise(json_object(old_version=version - 1, new_version=version))
    )
    return changes.select(
        (max_id_subquery(ledger, "audit_id") + F.col("position")).alias("audit_id"),
        "run_id",
        "action_type",
        spec.key,
        spec.old_key,
        spec.new_key,
        F.col("run_at").alias("changed_at"),
        F.lit(actor).alias("changed_by"),
        details.alias("details"),
    )


def register_runs(
    headers: DataFrame, runs: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Append a ``PROPOSED`` version header for each run that does not have a header yet."""
    new_headers = runs.join(spec.own_headers(headers), "run_id", "left_anti").select(
        F.lit(spec.entity).alias("entity_name"),
        "run_id",
        F.col("run_at").alias("proposed_at"),
        F.lit(PROPOSED).alias("status"),
    )
    return headers.unionByName(new_headers, allowMissingColumns=True)
