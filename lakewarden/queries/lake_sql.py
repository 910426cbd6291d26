"""DuckDB reference SQL for the lake queries, excluding run timestamps and implementation-specific values."""

from lakewarden.queries.shared_sql import (
    CURATION_CTES,
    ENRICHED_TRIP_COLUMNS,
    FAIL_COUNTS,
    GATE_PASSES,
    GREEN_CTES,
    MASTER_CTES,
    GREEN_SKIPPED_RULES,
    PAIR_CTES,
    RULES,
    TRIP_CTES,
    flag_rows_sql,
    find_orphans_sql,
)

VALIDATE_TRIPS_JOB = (
    f"WITH {TRIP_CTES} SELECT *, 'validated' AS governance_zone FROM validated"
)

VALIDATE_GREEN_TRIPS_JOB = f"""
    WITH {GREEN_CTES} SELECT *, 'validated' AS governance_zone FROM green_validated"""

ENRICH_TRIPS_JOB = f"""
    WITH {CURATION_CTES} SELECT {ENRICHED_TRIP_COLUMNS}, 'curated' AS governance_zone FROM enriched"""

CURATED_TRIPS_PUBLISH = f"""
    WITH {CURATION_CTES} SELECT {ENRICHED_TRIP_COLUMNS}, 'curated' AS governance_zone FROM curated"""

QUALITY_GATES_JOB = f"""
    WITH {CURATION_CTES}
    SELECT count(*) AS total_rows, count(*) FILTER (dq_pass) AS passed_rows,
        count(*) FILTER (NOT dq_pass) AS failed_rows, {FAIL_COUNTS},
        'CURATED' AS base_source, {GATE_PASSES} AS dq_ok
    FROM enriched"""

QUALITY_GATES_FALLBACK_JOB = f"""
    WITH {GREEN_CTES}, checked AS ({flag_rows_sql("green_validated", GREEN_SKIPPED_RULES)})
    SELECT rule_name, rule_name NOT IN {GREEN_SKIPPED_RULES} AS evaluated,
        (SELECT count(*) FROM checked c WHERE list_contains(c.failed_rules, rule_name))
            AS failed_rows,
        (SELECT count(*) FROM checked) AS total_rows,
        (SELECT count(*) FROM checked WHERE dq_pass) AS passed_rows,
        'INPUT' AS base_source, (SELECT {GATE_PASSES} FROM checked) AS dq_ok
    FROM unnest({list(RULES)}) AS rules(rule_name)"""

QUARANTINE_RELEASE = f"""
    WITH {CURATION_CTES}
    SELECT pickup_date, count(*) FILTER (NOT dq_pass) AS quarantined_before,
        count(*) FILTER (failed_rules = ['ratecode_range'] AND ratecodeid = 99) AS released_rows,
        quarantined_before - released_rows AS quarantined_after,
        count(*) FILTER (dq_pass) + released_rows AS curated_after
    FROM enriched GROUP BY pickup_date HAVING quarantined_before > 0"""

MATCH_ZONES_JOB = f"""
    WITH {PAIR_CTES}
    SELECT (SELECT count(*) FROM zones) AS total_zone_rows, count(*) AS total_pairs_compared,
        count(*) FILTER (decision = 'AUTO_MERGE') AS auto_merge_pairs,
        count(*) FILTER (decision = 'STEWARD_REVIEW') AS steward_review_pairs,
        count(*) FILTER (decision = 'REJECT') AS reject_pairs,
        (SELECT count(*) FROM golden) AS golden_records,
        0.95::DOUBLE AS high_conf_threshold, 0.8::DOUBLE AS med_conf_threshold,
        (auto_merge_pairs + steward_review_pairs) / greatest(count(*), 1)
            AS duplicate_candidates_rate,
        'parquet' AS master_format
    FROM pairs"""

MDM_SCORECARD = f"""
    SELECT total_zone_rows AS total_records, total_pairs_compared AS pairs_compared,
        auto_merge_pairs, steward_review_pairs, reject_pairs, golden_records,
        duplicate_candidates_rate, 'taxi_zones' AS domain, 'duplicate_candidates_rate' AS metric,
        'Duplicate zones split a place''s trips over several ids in every report'
            AS business_impact,
        'MDM Steward' AS owner, '<= 2%' AS threshold,
        'Trigger steward review workflow' AS action_on_failure
    FROM ({MATCH_ZONES_JOB})"""

ORPHAN_AUDIT_JOB = f"""
    WITH {CURATION_CTES}, {MASTER_CTES},
    counts AS (
        SELECT (SELECT count(*) FROM golden) AS zones_count,
            (SELECT count(*) FROM curated) AS trips_count,
            count(*) FILTER (orphan_type LIKE 'PICKUP%') AS pickup_orphans,
            count(*) FILTER (orphan_type LIKE 'DROPOFF%') AS dropoff_orphans,
            count(*) AS orphans_count
        FROM ({find_orphans_sql("curated")}))
    SELECT *, printf('zones=%d, trips=%d, orphans=%d', zones_count, trips_count, orphans_count)
        AS details
    FROM counts"""

LAKE_RUN = f"""
    WITH {CURATION_CTES}, {PAIR_CTES},
    gate AS (SELECT {GATE_PASSES} AS ok FROM enriched),
    outputs(output_name, row_count, before_gate) AS (
        SELECT 'validated', count(*), true FROM validated
        UNION ALL SELECT 'quarantine', count(*), true FROM quarantine
        UNION ALL SELECT 'curated', count(*), false FROM curated
        UNION ALL SELECT 'master', count(*), false FROM golden
        UNION ALL SELECT 'steward_queue', count(*), false FROM pairs WHERE decision LIKE 'STEWARD%'
        UNION ALL SELECT 'rejects', count(*), false FROM pairs WHERE decision = 'REJECT'
        UNION ALL SELECT 'orphans', count(*), false FROM ({find_orphans_sql("curated")}))
    SELECT output_name, CASE WHEN before_gate OR (FROM gate) THEN row_count END AS row_count,
        if((FROM gate), 'SUCCESS', 'FAILED') AS status
    FROM outputs"""

LAKE_RUN_GATE_STOP = f"""
    WITH {GREEN_CTES}
    SELECT (SELECT count(*) FROM green_validated) AS validated_rows, count(*) AS total_rows,
        count(*) FILTER (dq_pass) AS passed_rows, total_rows - passed_rows AS quarantined_rows,
        passed_rows / nullif(total_rows, 0) AS pass_rate, {GATE_PASSES} AS dq_ok,
        if(dq_ok, 'SUCCESS', 'FAILED') AS status,
        dq_ok AS curated_published, dq_ok AS master_published
    FROM ({flag_rows_sql("green_enriched", GREEN_SKIPPED_RULES)})"""

AUDIT_PUBLISH = f"""
    SELECT 'lake' AS job_name, status, total_rows, passed_rows, pass_rate,
        0.98::DOUBLE AS min_pass_rate, dq_ok, if(dq_ok, NULL, 'QUALITY_GATE_FAILED') AS alert
    FROM ({LAKE_RUN_GATE_STOP})"""

LAKE_RUN_RESTART = f"""
    WITH {CURATION_CTES}, {MASTER_CTES},
    published AS (SELECT * FROM curated WHERE (SELECT {GATE_PASSES} FROM enriched)),
    stored AS (
        SELECT pickup_date, 'validated' AS name FROM validated
        UNION ALL SELECT pickup_date, 'quarantine' FROM quarantine
        UNION ALL SELECT pickup_date, 'curated' FROM published
        UNION ALL SELECT pickup_date, 'orphans' FROM ({find_orphans_sql("published")}))
    SELECT pickup_date, count(*) FILTER (name = 'validated') AS validated_rows,
        count(*) FILTER (name = 'quarantine') AS quarantined_rows,
        count(*) FILTER (name = 'curated') AS curated_rows,
        count(*) FILTER (name = 'orphans') AS orphan_rows, 6::BIGINT AS scorecard_rows
    FROM stored GROUP BY pickup_date"""

INCREMENTAL_TRIP_LOAD = f"""
    WITH {TRIP_CTES}
    SELECT pickup_date, count(*) AS trip_count,
        count(*) FILTER (delivery_date - pickup_date > 1) AS late_rows,
        count(DISTINCT date_trunc('week', delivery_date)) AS batch_count,
        max(delivery_date) AS last_delivery_date, sum(fare_amount) AS fare_total
    FROM validated GROUP BY pickup_date"""

TRIP_RESEND_UPSERT = f"""
    WITH {TRIP_CTES}
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        fare_amount, tip_amount, total_amount, delivery_date,
        min(delivery_date) OVER trip AS first_delivery_date, count(*) OVER trip AS copies
    FROM validated
    WINDOW trip AS (PARTITION BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid)
    QUALIFY row_number() OVER (
        trip ORDER BY delivery_date DESC, total_amount DESC, tip_amount DESC, fare_amount DESC
    ) = 1"""

TRIPS_SCHEMA_MERGE = f"""
    WITH {TRIP_CTES}, {GREEN_CTES}
    SELECT feed, pickup_ts, dropoff_ts, pickup_date, vendorid, passenger_count, trip_distance,
        ratecodeid, pulocationid, dolocationid, fare_amount, extra, tip_amount, tolls_amount,
        total_amount, delivery_date, booking_fee
    FROM (
        SELECT 'trips' AS feed, * FROM validated
        UNION ALL BY NAME SELECT 'green_trips' AS feed, * FROM green_validated)"""

TABLE_WRITE_HISTORY = f"""
    WITH {CURATION_CTES}, {MASTER_CTES},
    writes(table_name, table_version, row_count, is_latest) AS (
        SELECT 'curated_trips', 0::BIGINT, count(*), false FROM enriched
        UNION ALL SELECT 'curated_trips', 1, count(*), true FROM curated
        UNION ALL SELECT 'master_zones', 0, count(*), true FROM golden)
    SELECT *, max_by(row_count, table_version) OVER (PARTITION BY table_name) AS visible_rows
    FROM writes"""

ZONE_CSV_ROUND_TRIP = """
    SELECT unnest(['strings', 'inferred']) AS read_mode, locationid, nullif(borough, '') AS borough,
        nullif(zone_name, '') AS zone_name, nullif(service_zone, '') AS service_zone
    FROM zones"""

EXISTING_TABLES_JOB = f"""
    WITH {CURATION_CTES}, {MASTER_CTES},
    gate AS (SELECT {GATE_PASSES} AS ok FROM enriched), orphans AS ({find_orphans_sql("enriched")})
    SELECT pickup_date, count(*) AS enriched_rows,
        (SELECT count(*) FROM orphans o WHERE o.pickup_date = e.pickup_date) AS orphan_rows,
        count(*) FILTER (NOT dq_pass) AS quarantined_rows,
        count(*) FILTER (dq_pass OR NOT ok) AS curated_rows, 'CURATED' AS base_source, ok AS dq_ok
    FROM (SELECT *, (FROM gate) AS ok FROM enriched) e GROUP BY pickup_date, ok"""

_GOVERNED_FAILURE_PPM = " + ".join(
    f"(2000000 * count(*) FILTER ('{rule}' IN failed_rules) + total_rows)"
    " // (2 * greatest(total_rows, 1))"
    for rule in list(RULES)[:6]
)

LAKE_RUN_HISTORY = f"""
    WITH {CURATION_CTES}, {GREEN_CTES}, {PAIR_CTES},
    loads AS (
        SELECT 'run_1' AS run_id, * FROM enriched WHERE delivery_date < '2025-02-01'
        UNION ALL BY NAME SELECT 'run_2' AS run_id, * FROM enriched
        UNION ALL BY NAME
        SELECT 'run_3' AS run_id, * FROM ({flag_rows_sql("green_enriched", GREEN_SKIPPED_RULES)})),
    broken AS (FROM ({find_orphans_sql("loads")}) WHERE dq_pass),
    runs AS (
        SELECT run_id, count(dq_pass) AS total_rows, count(*) FILTER (dq_pass) AS passed,
            total_rows > 0 AND 100 * passed >= 98 * total_rows AS ok,
            ({_GOVERNED_FAILURE_PPM}) / 6000000 AS avg_rule_fail_rate,
            (SELECT count(*) FROM broken b WHERE b.run_id = r.run_id) AS orphans
        FROM unnest(['run_1', 'run_2', 'run_3']) r(run_id)
        LEFT JOIN loads USING (run_id) GROUP BY r.run_id)
    SELECT run_id, if(ok, 'SUCCESS', 'FAILED') AS status, total_rows, avg_rule_fail_rate,
        if(ok, (SELECT count(*) FROM pairs WHERE decision = 'STEWARD_REVIEW'), NULL)
            AS steward_review_pairs,
        CASE WHEN ok THEN
            printf('zones=%d, trips=%d, orphans=%d', (SELECT count(*) FROM golden), passed, orphans)
        END AS details,
        total_rows - passed AS quarantine_rows,
        max_by(passed, run_id) FILTER (ok) OVER (ORDER BY run_id) AS curated_rows,
        max_by(orphans, run_id) FILTER (ok) OVER (ORDER BY run_id) AS exported_orphans
    FROM runs"""
