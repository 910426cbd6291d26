"""Query a dimension's current state, point-in-time snapshots and version history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.structures import any_of, names_where
from lakewarden.functions.times import timestamp_literal
from lakewarden.operators.dimension.spec import APPROVED, DimensionSpec
from lakewarden.operators.ordering import last_per_key, with_running_total
from lakewarden.sources.scratch import materialize


def valid_at(time: Column) -> Column:
    """Return a predicate for versions whose validity interval contains ``time``."""
    not_expired = F.isnull("effective_to") | (F.col("effective_to") > time)
    return (F.col("effective_from") <= time) & not_expired


def has_nonempty_interval() -> Column:
    """Return a predicate that excludes versions with an empty or inverted validity interval."""
    return F.isnull("effective_to") | (F.col("effective_to") > F.col("effective_from"))


def get_current_versions(
    dimension: DataFrame, spec: DimensionSpec, *columns: str
) -> DataFrame:
    """Return the current versions, deduplicated to the latest per business key.

    Selects the business key, the surrogate key, ``effective_from`` and ``columns``.
    """
    current = dimension.filter("is_current")
    projected = current.select(spec.key, spec.surrogate_key, "effective_from", *columns)
    return last_per_key(projected, [spec.key], spec.recency)


def get_current_with_approved(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each current row with its key's latest approved version in ``approved_*`` columns."""
    columns = (spec.surrogate_key, *spec.attributes)
    is_eligible = (F.col("approval_status") == APPROVED) & has_nonempty_interval()
    approved = dimension.filter(is_eligible).select(
        spec.key, "effective_from", *columns
    )
    latest = last_per_key(approved, [spec.key], spec.recency)
    renamed = latest.select(
        spec.key, *(F.col(name).alias(f"approved_{name}") for name in columns)
    )
    return dimension.filter("is_current").join(materialize(renamed), spec.key, "left")


def get_snapshots(dimension: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, tagged with ``as_of``, in a single scan."""
    time_literals = [timestamp_literal(as_of) for as_of in as_of_times]
    return (
        dimension.filter(any_of(map(valid_at, time_literals)))
        .select(F.explode(F.array(*time_literals)).alias("as_of"), "*")
        .filter(valid_at(F.col("as_of")))
    )


def diff_snapshots(
    dimension: DataFrame, spec: DimensionSpec, before: datetime, after: datetime
) -> DataFrame:
    """Return the keys that were ``ADDED``, ``REMOVED`` or ``CHANGED`` between two timestamps."""

    def version_as_of(as_of: datetime) -> Column:
        version = F.struct("effective_from", spec.surrogate_key, *spec.attributes)
        return F.max(F.when(valid_at(timestamp_literal(as_of)), version))

    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    change_flags = {
        name: in_both & ~old[name].eqNullSafe(new[name]) for name in spec.attributes
    }
    change_type = (
        F.when(old.isNull(), "ADDED").when(new.isNull(), "REMOVED").otherwise("CHANGED")
    )
    return (
        dimension.filter(
            valid_at(timestamp_literal(before)) | valid_at(timestamp_literal(after))
        )
        .groupBy(spec.key)
        .agg(version_as_of(before).alias("old"), version_as_of(after).alias("new"))
        .select(
            spec.key,
            change_type.alias("change_type"),
            old[spec.surrogate_key].alias(spec.old_key),
            new[spec.surrogate_key].alias(spec.new_key),
            names_where(change_flags).alias("changed_attributes"),
        )
        .filter(
            (F.col("change_type") != "CHANGED") | (F.size("changed_attributes") > 0)
        )
    )


def get_version_history(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return all versions with approval details, ordered by key and ``history_position``."""
    versions = dimension.select(
        spec.key,
        spec.surrogate_key,
        *spec.attributes,
        "effective_from",
        "effective_to",
        "is_current",
        "version_number",
        "approval_status",
        "approved_at",
        "approved_by",
        "source_run_id",
    )
    sort_columns = ["effective_from", spec.surrogate_key]
    numbered = with_running_total(
        versions, [spec.key], sort_columns, F.lit(1), "history_position"
    )
    return numbered.orderBy(spec.key, "history_position")
