"""DuckDB reference SQL for the data quality queries that have exact results."""

from lakewarden.queries.shared_sql import (
    CURATION_CTES,
    ENRICHED_TRIP_COLUMNS,
    FAIL_COUNTS,
    GATE_PASSES,
    IS_VALID,
    RULES,
    TRIP_COLUMNS,
    TRIP_CTES,
)

_FLAG_COLUMNS = ", ".join(RULES)
_RULE_OUTCOMES_CTE = f"""
    outcomes AS (
        SELECT delivery_date, {IS_VALID} AS is_valid, unnest({list(RULES)}) AS rule_name,
            unnest([{_FLAG_COLUMNS}]) AS holds, unnest(range({len(RULES)})) AS rule_number
        FROM raw_flags)"""
_OBSERVED_VALUE = (
    "(2000000 * count(*) FILTER (NOT holds) + count(*)) // (2 * count(*)) / 1000000"
)

VALIDATION_REJECTS = f"""
    WITH {TRIP_CTES}
    SELECT {TRIP_COLUMNS},
        CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'MISSING_TIME'
            WHEN dropoff_ts < pickup_ts THEN 'DROPOFF_BEFORE_PICKUP'
            ELSE 'FARE_NOT_POSITIVE' END AS reject_reason
    FROM timed WHERE NOT {IS_VALID}"""

DQ_ROW_FLAGS = f"WITH {TRIP_CTES} SELECT {TRIP_COLUMNS}, {_FLAG_COLUMNS}, dq_pass, failed_rules FROM raw_flags"

DQ_QUARANTINE = f"""
    WITH {CURATION_CTES} SELECT {ENRICHED_TRIP_COLUMNS}, {_FLAG_COLUMNS}, failed_rules FROM quarantine"""

DQ_SUMMARY = f"""
    WITH {TRIP_CTES}
    SELECT count(*) AS total_rows, count(*) FILTER (dq_pass) AS passed_rows,
        total_rows - passed_rows AS failed_rows, {FAIL_COUNTS},
        passed_rows / nullif(total_rows, 0) AS pass_rate, {GATE_PASSES} AS dq_ok
    FROM raw_flags"""

_GOVERNED_RULES_CTE = """
    governed AS (
        SELECT rule_name, 'trips' AS domain,
            if(rule_name LIKE '%not_null', 'Completeness', 'Validity') AS quality_dimension,
            business_metric, if(rule_name LIKE '%not_null', 'Data Steward', 'Data Owner') AS owner,
            threshold, if(blocks, 'Block load', 'Quarantine bad rows') AS action_on_failure
        FROM (VALUES
            ('vendor_not_null', '% trips missing VendorID', '< 1%', true),
            ('pickup_not_null', '% trips missing pickup datetime', '< 0.1%', true),
            ('dropoff_not_null', '% trips missing dropoff datetime', '< 0.1%', true),
            ('pickup_before_dropoff', '% trips with dropoff before pickup', '0%', false),
            ('pu_location_not_null', '% trips missing pickup zone', '< 0.5%', false),
            ('do_location_not_null', '% trips missing dropoff zone', '< 0.5%', false)
        ) AS rules(rule_name, business_metric, threshold, blocks))"""

DQ_SCORECARD = f"""
    WITH {TRIP_CTES}, {_RULE_OUTCOMES_CTE}, {_GOVERNED_RULES_CTE},
    counts AS (
        SELECT rule_name, {_OBSERVED_VALUE} AS observed, count(*) FILTER (NOT holds) AS failed,
            count(*) AS total
        FROM outcomes GROUP BY rule_name)
    SELECT governed.*, coalesce(observed, 0) AS observed_value,
        if(failed > 0, 'FAIL', 'PASS') AS pass_fail,
        coalesce(failed, 0) AS failed_rows, coalesce(total, 0) AS total_rows
    FROM governed LEFT JOIN counts USING (rule_name)"""

DQ_THRESHOLD_BREACHES = f"""
    WITH {TRIP_CTES}, {_RULE_OUTCOMES_CTE}, {_GOVERNED_RULES_CTE}
    SELECT delivery_date, governed.*, {_OBSERVED_VALUE} AS observed_value,
        count(*) FILTER (NOT holds) AS failed_rows, count(*) AS total_rows
    FROM outcomes JOIN governed USING (rule_name) GROUP BY ALL
    HAVING CASE threshold WHEN '0%' THEN failed_rows > 0
        WHEN '< 1%' THEN failed_rows * 100 >= total_rows
        WHEN '< 0.5%' THEN failed_rows * 200 >= total_rows
        WHEN '< 0.1%' THEN failed_rows * 1000 >= total_rows END"""

DQ_BY_DOMAIN_LOG = f"""
    WITH {TRIP_CTES}, {_RULE_OUTCOMES_CTE},
    scorecards AS (
        SELECT delivery_date, {_OBSERVED_VALUE} AS observed, NOT bool_and(holds) AS failed
        FROM outcomes WHERE rule_number < 6 GROUP BY delivery_date, rule_name)
    SELECT delivery_date::VARCHAR AS run_id, 'trips' AS domain, avg(observed) AS avg_rule_fail_rate,
        count(*) FILTER (failed) AS failed_rules, count(*) AS total_rules
    FROM scorecards GROUP BY delivery_date"""

DQ_GATE_BY_DELIVERY = f"""
    WITH {TRIP_CTES}, {_RULE_OUTCOMES_CTE},
    worst AS (
        SELECT delivery_date, rule_name AS worst_rule FROM outcomes WHERE is_valid AND NOT holds
        GROUP BY delivery_date, rule_name, rule_number
        QUALIFY row_number() OVER (
            PARTITION BY delivery_date ORDER BY count(*) DESC, rule_number) = 1)
    SELECT delivery_date, count(*) FILTER ({IS_VALID}) AS total_rows,
        count(*) FILTER ({IS_VALID} AND dq_pass) AS passed_rows,
        passed_rows / nullif(total_rows, 0) AS pass_rate,
        total_rows > 0 AND 100 * passed_rows >= 98 * total_rows AS dq_ok, worst_rule
    FROM raw_flags LEFT JOIN worst USING (delivery_date) GROUP BY delivery_date, worst_rule"""

DQ_FAILURE_TREND = f"""
    WITH {TRIP_CTES}, {_RULE_OUTCOMES_CTE},
    days AS (
        SELECT delivery_date, rule_name, count(*) AS total_rows,
            count(*) FILTER (NOT holds) AS failed_rows, failed_rows / total_rows AS fail_rate
        FROM outcomes GROUP BY delivery_date, rule_name),
    compared AS (
        SELECT *, (
            SELECT sum(e.failed_rows) / sum(e.total_rows) FROM days e
            WHERE e.rule_name = d.rule_name AND d.delivery_date - e.delivery_date BETWEEN 1 AND 7
        ) AS baseline_rate
        FROM days d)
    SELECT *, fail_rate / nullif(baseline_rate, 0) AS lift FROM compared"""

DQ_CUSTOM_RULES = """
    SELECT concat_ws(',',
            if(l_partkey IS NULL, 'part_not_null', NULL),
            if(l_extendedprice < 0, 'price_non_negative', NULL),
            if(l_quantity NOT BETWEEN 1 AND 48, 'quantity_range', NULL),
            if(l_tax <= l_discount, NULL, 'tax_within_discount'),
            if(l_returnflag <> 'R' OR l_linestatus = 'F', NULL, 'returned_is_closed')
        ) AS failed_rules,
        failed_rules = '' AS dq_pass, count(*) AS row_count
    FROM lineitem GROUP BY failed_rules"""

TIER_RECONCILIATION = f"""
    WITH {CURATION_CTES},
    tiers AS (
        SELECT delivery_date, 'raw' AS tier FROM trips
        UNION ALL SELECT delivery_date, 'validated' FROM validated
        UNION ALL SELECT delivery_date, if(dq_pass, 'curated', 'quarantine') FROM enriched)
    SELECT delivery_date, count(*) FILTER (tier = 'raw') AS raw_rows,
        raw_rows - count(*) FILTER (tier = 'validated') AS dropped_rows,
        count(*) FILTER (tier = 'validated') AS validated_rows,
        count(*) FILTER (tier IN ('curated', 'quarantine')) - validated_rows AS fanout_rows,
        count(*) FILTER (tier = 'curated') AS curated_rows,
        count(*) FILTER (tier = 'quarantine') AS quarantined_rows
    FROM tiers GROUP BY delivery_date"""

BOROUGH_FLOW_REPORT = f"""
    WITH {CURATION_CTES}
    SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, pu_borough, do_borough,
        count(*) AS trip_count, sum(total_amount) AS revenue,
        avg(trip_duration_min) AS avg_duration_min
    FROM curated GROUP BY ALL"""
