"""DuckDB reference SQL for the governance queries."""

from lakewarden.queries.matching_sql import CROSSWALK_CTE
from lakewarden.queries.shared_sql import (
    CHANGE_HASH,
    CURRENT_VERSIONS_CTE,
    MASTER_CTES,
    TRIP_COLUMNS,
    TRIP_CTES,
    find_orphans_sql,
)

_CURRENT_IDS = "SELECT location_id FROM zone_dim WHERE is_current"
_FOREIGN_KEYS = (
    ("trips_pickup", "trips", "pulocationid", _CURRENT_IDS),
    ("trips_dropoff", "trips", "dolocationid", _CURRENT_IDS),
    ("green_pickup", "green_trips", "pulocationid", _CURRENT_IDS),
    ("green_dropoff", "green_trips", "dolocationid", _CURRENT_IDS),
    ("audit_version", "change_audit", "new_zone_sk", "SELECT zone_sk FROM zone_dim"),
    ("version_run", "zone_dim", "source_run_id", "SELECT run_id FROM run_audit"),
)

ORPHAN_TRIPS = f"""
    WITH {TRIP_CTES}, {MASTER_CTES} SELECT {TRIP_COLUMNS}, orphan_type FROM ({find_orphans_sql("validated")})"""

ORPHAN_KEYS_RANKED = f"""
    WITH {TRIP_CTES}, {MASTER_CTES}
    SELECT location_id, count(*) FILTER (orphan_type LIKE 'PICKUP%') AS pickup_refs,
        count(*) FILTER (orphan_type LIKE 'DROPOFF%') AS dropoff_refs,
        min(delivery_date) AS first_seen, max(delivery_date) AS last_seen,
        CASE WHEN location_id IS NULL THEN 'NULL_ID'
            WHEN location_id IN (SELECT locationid FROM zones) THEN 'MERGED_AWAY'
            WHEN location_id IN (SELECT s.location_id FROM zone_staging s) THEN 'STAGED'
            ELSE 'UNKNOWN' END AS cause,
        rank() OVER (ORDER BY count(*) DESC) AS impact_rank
    FROM ({find_orphans_sql("validated")}) GROUP BY location_id"""

ORPHAN_REPAIR = f"""
    WITH {TRIP_CTES}, {MASTER_CTES}, {CROSSWALK_CTE}
    SELECT {TRIP_COLUMNS}, p.golden_id AS pu_golden_id, d.golden_id AS do_golden_id,
        if(p.golden_id IS NULL OR d.golden_id IS NULL, 'UNRESOLVED', 'REPAIRED') AS outcome
    FROM validated
    LEFT JOIN crosswalk p ON p.locationid = pulocationid
    LEFT JOIN crosswalk d ON d.locationid = dolocationid
    WHERE NOT coalesce(p.golden_id = pulocationid AND d.golden_id = dolocationid, false)"""

REFERENCE_INTEGRITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) AS total_rows, count(*) - count(value) AS null_refs,
        count(broken) AS broken_refs, count(DISTINCT broken) AS broken_keys,
        count(broken) = 0 AS passed
    FROM (
        SELECT {column} AS value, if({column} IN ({parent_keys_sql}), NULL, {column}) AS broken
        FROM {table})""" for name, table, column, parent_keys_sql in _FOREIGN_KEYS)

LIFECYCLE_SNAPSHOT = f"""
    WITH {MASTER_CTES}
    SELECT master_name, mdm_state, count(*) AS record_count
    FROM (
        SELECT 'golden' AS master_name, 'ACTIVE' AS mdm_state FROM golden
        UNION ALL SELECT 'lookup', 'ACTIVE' FROM zones
        UNION ALL SELECT 'dimension', approval_status FROM zone_dim WHERE is_current)
    GROUP BY ALL"""

MASTER_FRESHNESS = """
    SELECT borough, count(*) AS record_count, max(created_at) AS last_updated_at,
        date_diff('microsecond', last_updated_at, TIMESTAMP '2025-03-01') / 86400e6 AS age_days,
        coalesce(age_days > 7, true) AS is_stale
    FROM zone_dim WHERE is_current GROUP BY ROLLUP (borough)"""

GOLDEN_DIMENSION_DRIFT = f"""
    WITH {MASTER_CTES}, {CURRENT_VERSIONS_CTE},
    master AS (
        SELECT locationid AS location_id, min_by({CHANGE_HASH}, match_key) AS master_hash
        FROM golden WHERE locationid IS NOT NULL GROUP BY locationid)
    SELECT location_id, zone_sk, master_hash, hashdiff AS dimension_hash,
        CASE WHEN hashdiff IS NULL THEN 'ONLY_MASTER' WHEN master_hash IS NULL THEN 'ONLY_DIMENSION'
            WHEN master_hash = hashdiff THEN 'SAME' ELSE 'DIFFERENT' END AS drift
    FROM master FULL JOIN current_versions USING (location_id)"""

COMPLIANCE_REPORT = """
    SELECT r.* EXCLUDE (error_message),
        (SELECT count(*) FROM dq_results WHERE run_id = r.run_id) AS dq_rules_executed,
        (SELECT count(*) FROM dq_results WHERE run_id = r.run_id AND NOT passed) AS dq_rules_failed,
        h.status AS mdm_version_status, h.approved_at, h.approved_by,
        (SELECT count(*) FROM change_audit WHERE run_id = r.run_id AND action_type LIKE '%INSERT%')
            AS scd_inserts,
        (SELECT count(*) FROM change_audit WHERE run_id = r.run_id AND action_type LIKE '%EXPIRE%')
            AS scd_expires,
        (SELECT count(*) FROM change_audit WHERE run_id = r.run_id AND action_type = 'NOCHANGE')
            AS scd_nochange
    FROM run_audit r
    LEFT JOIN version_headers h ON h.run_id = r.run_id AND h.entity_name = 'ZONE'"""

APPROVAL_BACKLOG = """
    SELECT run_id, proposed_at, count(zone_sk) AS proposed_versions,
        count(*) FILTER (is_current) AS current_versions
    FROM version_headers
    LEFT JOIN zone_dim ON source_run_id = run_id AND approval_status = 'PROPOSED'
    WHERE entity_name = 'ZONE' AND status = 'PROPOSED' GROUP BY ALL"""
