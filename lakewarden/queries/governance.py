"""Governance queries: orphan records, referential integrity, master data health and compliance."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.context import RunContext
from lakewarden.operators import governance
from lakewarden.operators.dimension.audits import compare_with_master
from lakewarden.operators.matching.golden import crosswalk
from lakewarden.operators.ordering import first_per_key
from lakewarden.operators.quality.orphans import (
    ForeignKey,
    check_foreign_keys,
    distinct_keys,
    repair_orphans,
)
from lakewarden.plans.orphan_audit import publish_lifecycle, publish_orphans
from lakewarden.queries.dataset import Dataset
from lakewarden.sources.scratch import materialize
from lakewarden.taxi import reports, zones
from lakewarden.taxi.trips import RAW_COLUMNS, ROLES
from lakewarden.taxi.zones import ZONE_DIMENSION

log = logging.getLogger(__name__)

_CHECKED_AT = datetime(2025, 3, 1)


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per validated pickup or dropoff whose zone is not in the golden master."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    validated = data.validated_trips().select(*RAW_COLUMNS)
    publish_orphans(
        lake,
        validated,
        zones.select_golden_ids(data.keyed_zones()),
        RunContext("audit"),
    )
    return lake.orphans.read().select(*RAW_COLUMNS, "orphan_type")


def orphan_keys_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zone IDs missing from the master by orphaned trip references and report the cause."""
    data = Dataset(spark, data_dir)
    return reports.rank_missing_zones(
        data.validated_trips(), data["zones"], data["zone_staging"]
    )


def orphan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap orphaned trips to golden zone IDs, storing repaired and unresolved rows separately."""
    data = Dataset(spark, data_dir)
    table = data.new_lake().repaired_orphans
    mapping = crosswalk(data.keyed_zones(), "locationid")
    repaired = repair_orphans(
        data.validated_trips().select(*RAW_COLUMNS), mapping, ROLES
    )
    table.replace(repaired, RunContext("repair"))
    return table.read()


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and broken foreign keys in both trip feeds, the audit log and the dimension."""
    data = Dataset(spark, data_dir)
    dimension = data["zone_dim"]
    current_ids = distinct_keys(dimension.filter("is_current"), ZONE_DIMENSION.key)
    surrogate_keys = distinct_keys(dimension, ZONE_DIMENSION.surrogate_key)
    run_ids = distinct_keys(data["run_audit"], "run_id")
    zone_foreign_keys = [
        ForeignKey(f"{label}_{role.name}", data[feed], role.key, current_ids)
        for label, feed in (("trips", "trips"), ("green", "green_trips"))
        for role in ROLES
    ]
    audit_foreign_keys = [
        ForeignKey(
            "audit_version",
            data["change_audit"],
            ZONE_DIMENSION.new_key,
            surrogate_keys,
        ),
        ForeignKey("version_run", dimension, "source_run_id", run_ids),
    ]
    return check_foreign_keys(zone_foreign_keys + audit_foreign_keys)


def lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return record counts by lifecycle state for the golden master, lookup and dimension."""
    data = Dataset(spark, data_dir)
    current_versions = data["zone_dim"].filter("is_current")
    counts = {
        "golden": governance.count_by_state(
            zones.select_golden_records(data.keyed_zones())
        ),
        "lookup": governance.count_by_state(data["zones"]),
        "dimension": governance.count_by_state(current_versions, "approval_status"),
    }
    labelled_counts = [
        df.select(F.lit(name).alias("master_name"), "*") for name, df in counts.items()
    ]
    lake = data.new_lake()
    publish_lifecycle(
        lake, reduce(DataFrame.union, labelled_counts), RunContext("lifecycle")
    )
    return lake.lifecycle.read().select("master_name", "mdm_state", "record_count")


def master_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current zone freshness as of March 1, per borough and overall. Stale data only logs a warning."""
    current_versions = Dataset(spark, data_dir)["zone_dim"].filter("is_current")
    freshness = materialize(
        governance.check_freshness(
            current_versions, "created_at", _CHECKED_AT, by="borough"
        )
    )
    if not freshness.filter("is_stale").isEmpty():
        log.warning(
            "Some zones have not been updated for over %d days", governance.MAX_AGE_DAYS
        )
    return freshness


def golden_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the golden master with the current dimension version for each zone ID."""
    data = Dataset(spark, data_dir)
    golden = zones.select_golden_records(data.keyed_zones()).filter(
        F.isnotnull("locationid")
    )
    keyed = golden.withColumnRenamed("locationid", ZONE_DIMENSION.key)
    master = first_per_key(keyed, [ZONE_DIMENSION.key], F.col("match_key"))
    return compare_with_master(data["zone_dim"], master, ZONE_DIMENSION)


def compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality checks, approval status and change counts for each run, newest first."""
    data = Dataset(spark, data_dir)
    return governance.compliance_report(
        data["run_audit"],
        data["dq_results"],
        data["version_headers"],
        data["change_audit"],
        ZONE_DIMENSION,
    )


def approval_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs pending steward approval, with counts of unapproved versions that are already current."""
    data = Dataset(spark, data_dir)
    return governance.get_approval_backlog(
        data["version_headers"], data["zone_dim"], ZONE_DIMENSION
    )
