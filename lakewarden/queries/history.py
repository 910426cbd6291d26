"""Read-only history and audit queries over the SCD Type 2 zone dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.dimension import audits, stewardship, temporal
from lakewarden.operators.dimension.spec import ROLLBACK
from lakewarden.queries.dataset import Dataset
from lakewarden.taxi import reports
from lakewarden.taxi.trips import DAY, ROLES
from lakewarden.taxi.zones import ATTRIBUTES, ZONE_DIMENSION

_FIRST_LOAD_AT = datetime(2024, 9, 2, 2)
_JANUARY, _FEBRUARY, _MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))


def version_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's ordered version history with validity period, approval and source run."""
    return temporal.get_version_history(
        Dataset(spark, data_dir)["zone_dim"], ZONE_DIMENSION
    )


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's current version alongside its latest approved version."""
    view = temporal.get_current_with_approved(
        Dataset(spark, data_dir)["zone_dim"], ZONE_DIMENSION
    )
    return view.select(
        "zone_sk",
        "location_id",
        *ATTRIBUTES,
        "effective_from",
        "version_number",
        "approval_status",
        *(f"approved_{name}" for name in ("zone_sk", *ATTRIBUTES)),
    )


def scd2_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension snapshots as of the initial load and the start of January, February and March."""
    as_of_timestamps = [_FIRST_LOAD_AT, _JANUARY, _FEBRUARY, _MARCH]
    snapshots = temporal.get_snapshots(
        Dataset(spark, data_dir)["zone_dim"], as_of_timestamps
    )
    validity_columns = ("effective_from", "effective_to", "version_number")
    return snapshots.select(
        "as_of", "zone_sk", ZONE_DIMENSION.key, *ATTRIBUTES, *validity_columns
    )


def scd2_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones added, removed or changed between January and March, with the changed attributes."""
    return temporal.diff_snapshots(
        Dataset(spark, data_dir)["zone_dim"], ZONE_DIMENSION, _JANUARY, _MARCH
    )


def trips_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each validated trip to the zone versions in effect at its pickup and dropoff times."""
    data = Dataset(spark, data_dir)
    enriched = reports.with_zone_versions(data.validated_trips(), data["zone_dim"])
    return enriched.drop(DAY, *(role.time for role in ROLES))


def revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by historical (as-was) and current (as-is) pickup borough."""
    data = Dataset(spark, data_dir)
    return reports.restate_revenue(data.validated_trips(), data["zone_dim"])


def rollback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the trips whose pickup zone version would change under the requested rollbacks."""
    data = Dataset(spark, data_dir)
    dimension = data["zone_dim"]
    headers = data["version_headers"]
    requests = data["steward_actions"].filter(F.col("action_type") == ROLLBACK)
    evaluated_requests = stewardship.evaluate_requests(
        requests, headers, ZONE_DIMENSION
    )
    rolled_back_dimension = stewardship.roll_back_versions(
        dimension, headers, evaluated_requests, ZONE_DIMENSION
    )
    return reports.find_reattributed_trips(
        data.validated_trips(), dimension, rolled_back_dimension
    )


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's audit log entries with the old and new attribute values."""
    data = Dataset(spark, data_dir)
    run_id = audits.get_latest_run_id(data["version_headers"], ZONE_DIMENSION)
    return audits.get_run_changes(
        data["change_audit"], data["zone_dim"], ZONE_DIMENSION, run_id
    )


def dimension_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each zone has exactly one current version and no overlapping validity periods."""
    data = Dataset(spark, data_dir)
    return audits.check_integrity(
        data["zone_dim"], data["version_headers"], ZONE_DIMENSION
    )


def stored_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions whose stored hash would cause false positives or negatives in change detection."""
    return audits.check_stored_hashes(
        Dataset(spark, data_dir)["zone_dim"], ZONE_DIMENSION
    )


def change_audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions not recorded exactly once in the audit log with the correct key and run ID."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_ledger(
        data["zone_dim"], data["change_audit"], ZONE_DIMENSION
    )


def version_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each version's lineage through the audit log back to its root version."""
    data = Dataset(spark, data_dir)
    return audits.trace_lineage(data["zone_dim"], data["change_audit"], ZONE_DIMENSION)
