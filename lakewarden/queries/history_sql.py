"""DuckDB reference SQL for the history queries."""

from lakewarden.queries.dimension_sql import replay_requests_ctes
from lakewarden.queries.shared_sql import (
    CHANGE_HASH,
    CURRENT_VERSIONS_CTE,
    TRIP_COLUMNS,
    TRIP_CTES,
    version_as_of_sql,
)

_ATTRIBUTES = ("borough", "zone_name", "service_zone")
_VERSION_AT_PICKUP = version_as_of_sql("pulocationid", "pickup_ts")


def _prefixed_attributes(table: str) -> str:
    return ", ".join(f'"{table}".{name} AS {table}_{name}' for name in _ATTRIBUTES)


VERSION_HISTORY_REPORT = """
    SELECT location_id, zone_sk, borough, zone_name, service_zone, effective_from, effective_to,
        is_current, version_number, approval_status, approved_at, approved_by, source_run_id,
        row_number() OVER (PARTITION BY location_id ORDER BY effective_from, zone_sk)
            AS history_position
    FROM zone_dim"""

SCD2_CURRENT_VIEW = f"""
    WITH approved AS (
        SELECT * FROM zone_dim
        WHERE approval_status = 'APPROVED' AND coalesce(effective_to > effective_from, true)
        QUALIFY row_number() OVER (
            PARTITION BY location_id ORDER BY effective_from DESC, zone_sk DESC) = 1)
    SELECT c.zone_sk, location_id, c.borough, c.zone_name, c.service_zone, c.effective_from,
        c.version_number, c.approval_status, approved.zone_sk AS approved_zone_sk,
        {_prefixed_attributes("approved")}
    FROM zone_dim c LEFT JOIN approved USING (location_id) WHERE c.is_current"""

SCD2_AS_OF_SNAPSHOT = """
    SELECT as_of, zone_sk, location_id, borough, zone_name, service_zone, effective_from,
        effective_to, version_number
    FROM unnest(['2024-09-02 02:00:00', '2025-01-01', '2025-02-01', '2025-03-01']::TIMESTAMP[])
        AS moments(as_of)
    JOIN zone_dim ON effective_from <= as_of AND coalesce(effective_to > as_of, true)"""

SCD2_SNAPSHOT_DIFF = f"""
    WITH compared AS (
        SELECT location_id,
            {version_as_of_sql("k.location_id", "TIMESTAMP '2025-01-01'")} AS old_zone_sk,
            {version_as_of_sql("k.location_id", "TIMESTAMP '2025-03-01'")} AS new_zone_sk
        FROM (SELECT DISTINCT location_id FROM zone_dim) k)
    SELECT c.location_id,
        CASE WHEN o.zone_sk IS NULL THEN 'ADDED' WHEN n.zone_sk IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_type,
        old_zone_sk, new_zone_sk,
        {" || ".join(f"if(o.{name} <> n.{name}, ['{name}'], [])" for name in _ATTRIBUTES)}
            AS changed_attributes
    FROM compared c
    LEFT JOIN zone_dim o ON o.zone_sk = old_zone_sk LEFT JOIN zone_dim n ON n.zone_sk = new_zone_sk
    WHERE (o.zone_sk IS NULL) <> (n.zone_sk IS NULL) OR len(changed_attributes) > 0"""

TRIPS_AS_OF_JOIN = f"""
    WITH {TRIP_CTES},
    placed AS (
        SELECT *, {_VERSION_AT_PICKUP} AS pu_zone_sk,
            {version_as_of_sql("dolocationid", "dropoff_ts")} AS do_zone_sk
        FROM validated)
    SELECT {TRIP_COLUMNS},
        pu_zone_sk, p.zone_name AS pu_zone, p.borough AS pu_borough,
        p.service_zone AS pu_service_zone,
        do_zone_sk, d.zone_name AS do_zone, d.borough AS do_borough,
        d.service_zone AS do_service_zone
    FROM placed
    LEFT JOIN zone_dim p ON p.zone_sk = pu_zone_sk LEFT JOIN zone_dim d ON d.zone_sk = do_zone_sk"""

REVENUE_AS_WAS_AS_IS = f"""
    WITH {TRIP_CTES}, {CURRENT_VERSIONS_CTE}
    SELECT past.borough AS borough_then, today.borough AS borough_now, count(*) AS trip_count,
        count(DISTINCT pulocationid) AS zone_count, sum(fare_amount) AS fare_total,
        past.borough IS DISTINCT FROM today.borough AS restated
    FROM (SELECT *, {_VERSION_AT_PICKUP} AS version FROM validated)
    LEFT JOIN zone_dim past ON past.zone_sk = version
    LEFT JOIN current_versions today ON today.location_id = pulocationid
    GROUP BY past.borough, today.borough"""

ROLLBACK_IMPACT = f"""
    WITH RECURSIVE {TRIP_CTES}, {replay_requests_ctes("action_type = 'ROLLBACK'")}
    SELECT pulocationid AS location_id, zone_sk_before, zone_sk_after, count(*) AS trip_count,
        sum(fare_amount) AS fare_total,
        min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
    FROM (
        SELECT *, {_VERSION_AT_PICKUP} AS zone_sk_before,
            {version_as_of_sql("pulocationid", "pickup_ts", "result")} AS zone_sk_after
        FROM validated)
    WHERE zone_sk_before IS DISTINCT FROM zone_sk_after GROUP BY ALL"""

RUN_CHANGES = f"""
    SELECT a.*, {_prefixed_attributes("old")}, {_prefixed_attributes("new")}
    FROM change_audit a
    LEFT JOIN zone_dim "old" ON "old".zone_sk = old_zone_sk
    LEFT JOIN zone_dim "new" ON "new".zone_sk = new_zone_sk
    WHERE run_id = (
        SELECT run_id FROM version_headers WHERE entity_name = 'ZONE'
        ORDER BY proposed_at DESC, run_id DESC LIMIT 1)"""

DIMENSION_INTEGRITY_CHECK = """
    WITH spans AS (
        SELECT location_id, zone_sk, effective_from AS lo, coalesce(effective_to, 'infinity') AS hi
        FROM zone_dim WHERE lo < hi),
    keys AS (
        SELECT location_id, count(*) AS version_rows, count(*) FILTER (is_current) AS current_rows,
            count(*) FILTER (effective_to < effective_from) AS inverted_rows,
            (SELECT count(*) FROM spans a JOIN spans b USING (location_id)
                WHERE a.location_id = d.location_id AND a.zone_sk < b.zone_sk
                    AND a.lo < b.hi AND b.lo < a.hi) AS overlapping_pairs,
            (SELECT greatest(count(DISTINCT a.lo) - 1, 0)
                FROM spans a ANTI JOIN spans b
                    ON a.location_id = b.location_id AND b.lo < a.lo AND b.hi >= a.lo
                WHERE a.location_id = d.location_id) AS gaps,
            bool_and(coalesce(status = 'ROLLED_BACK', false)) AS all_rolled_back
        FROM zone_dim d LEFT JOIN version_headers ON run_id = source_run_id AND entity_name = 'ZONE'
        GROUP BY location_id)
    SELECT *,
        current_rows = if(all_rolled_back, 0, 1) AND overlapping_pairs + inverted_rows = 0 AS passed
    FROM keys"""

STORED_HASH_AUDIT = f"""
    SELECT zone_sk, location_id, is_current, hashdiff, {CHANGE_HASH} AS expected_hash,
        if(hashdiff = sha256(concat_ws('||', borough, zone_name, service_zone)),
            'RAW_HASH', 'MISMATCH') AS finding
    FROM zone_dim WHERE hashdiff <> expected_hash"""

CHANGE_AUDIT_RECONCILIATION = """
    WITH logged AS (
        SELECT new_zone_sk AS zone_sk, count(*) AS entries, min(audit_id) AS first_audit_id,
            any_value(location_id) AS logged_key, any_value(run_id) AS logged_run
        FROM change_audit WHERE new_zone_sk IS NOT NULL GROUP BY new_zone_sk)
    SELECT zone_sk,
        CASE WHEN location_id IS NULL THEN 'NO_VERSION' WHEN entries IS NULL THEN 'NOT_LOGGED'
            WHEN entries > 1 THEN 'LOGGED_REPEATEDLY'
            WHEN logged_key IS DISTINCT FROM location_id THEN 'WRONG_KEY'
            WHEN logged_run <> source_run_id THEN 'WRONG_RUN' END AS finding,
        coalesce(entries, 0) AS audit_rows, first_audit_id
    FROM zone_dim FULL JOIN logged USING (zone_sk) WHERE finding IS NOT NULL"""

VERSION_LINEAGE_TRACE = """
    WITH RECURSIVE entries AS (
        SELECT * FROM change_audit
        QUALIFY audit_id = min(audit_id) OVER (PARTITION BY new_zone_sk)),
    trail AS (
        SELECT zone_sk, location_id, zone_sk AS root_zone_sk, 0::BIGINT AS depth FROM zone_dim
        UNION ALL
        SELECT zone_sk, trail.location_id, old_zone_sk, depth + 1
        FROM trail JOIN entries ON new_zone_sk = root_zone_sk AND old_zone_sk < new_zone_sk)
    SELECT trail.*, coalesce(action_type = 'INSERT', false) AS reaches_insert
    FROM trail LEFT JOIN entries ON new_zone_sk = root_zone_sk
    QUALIFY depth = max(depth) OVER (PARTITION BY zone_sk)"""
