"""DuckDB reference SQL for the streaming queries' final results, computed as a single batch."""

from lakewarden.queries.dimension_sql import apply_runs_ctes
from lakewarden.queries.shared_sql import (
    CURATION_CTES,
    ENRICHED_TRIP_COLUMNS,
    MASTER_CTES,
    TRIP_CTES,
    TRIP_VALUE_COLUMNS,
    find_orphans_sql,
    version_as_of_sql,
)

STREAM_CURATE_TRIPS = f"""
    WITH {CURATION_CTES}
    SELECT if(dq_pass, 'curated', 'quarantine') AS destination, {ENRICHED_TRIP_COLUMNS}, failed_rules
    FROM enriched"""

STREAM_QUALITY_WINDOWS = f"""
    WITH {TRIP_CTES}
    SELECT date_trunc('hour', pickup_ts) AS window_start, vendorid, count(*) AS total_rows,
        count(*) FILTER (dq_pass) AS passed_rows, passed_rows / total_rows AS pass_rate,
        100 * passed_rows >= 98 * total_rows AS dq_ok
    FROM raw_flags WHERE pickup_ts IS NOT NULL GROUP BY window_start, vendorid"""

STREAM_ORPHAN_WATCH = f"""
    WITH {TRIP_CTES}
    SELECT orphan_type, location_id, count(*) AS orphan_count, min(pickup_ts) AS first_pickup,
        max(pickup_ts) AS last_pickup
    FROM ({find_orphans_sql("validated", "SELECT d.location_id FROM zone_dim d WHERE is_current")})
    GROUP BY ALL"""

STREAM_AS_OF_TOTALS = f"""
    WITH {TRIP_CTES}
    SELECT pickup_date, borough, count(*) AS trip_count, sum(fare_amount) AS fare_total
    FROM (SELECT *, {version_as_of_sql("pulocationid", "pickup_ts")} AS zone_sk FROM validated)
    LEFT JOIN zone_dim USING (zone_sk) GROUP BY ALL"""

STREAM_TRIP_DEDUP = (
    f"WITH {TRIP_CTES} SELECT DISTINCT {TRIP_VALUE_COLUMNS} FROM validated"
)

STREAM_GOLDEN_UPSERT = f"""
    WITH {MASTER_CTES}
    SELECT match_key, locationid, borough, zone_name, service_zone,
        (SELECT count(*) FROM keyed k WHERE k.match_key = golden.match_key) AS source_rows
    FROM golden"""

STREAM_SCD2_APPLY = f"""
    WITH RECURSIVE {apply_runs_ctes("accepted")}
    SELECT location_id, borough, zone_name, service_zone, hashdiff, effective_from, effective_to,
        is_current, version_number, approval_status, source_run_id
    FROM result"""
