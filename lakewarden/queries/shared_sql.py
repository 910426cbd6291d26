"""CTEs and expressions shared by the DuckDB reference queries.

The SQL defines the expected results as directly as possible, using brute force where that is
clearest. It is intended for tests on small datasets and never runs on Spark.
"""

_AMOUNT_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "tip_amount",
    "tolls_amount",
    "extra",
)

# Trip quality rules, in order. A condition that evaluates to null counts as a failure.
RULES = {
    "vendor_not_null": "vendorid IS NOT NULL",
    "pickup_not_null": "pickup_ts IS NOT NULL",
    "dropoff_not_null": "dropoff_ts IS NOT NULL",
    "pickup_before_dropoff": "pickup_ts <= dropoff_ts",
    "pu_location_not_null": "pulocationid IS NOT NULL",
    "do_location_not_null": "dolocationid IS NOT NULL",
    **{f"{name}_non_negative": f"coalesce({name}, 0) >= 0" for name in _AMOUNT_COLUMNS},
    "passenger_count_range": "coalesce(passenger_count, 0) BETWEEN 0 AND 8",
    "ratecode_range": "coalesce(ratecodeid, 1) BETWEEN 1 AND 6",
}
GREEN_SKIPPED_RULES = (
    "vendor_not_null",
    "tolls_amount_non_negative",
    "extra_non_negative",
    "ratecode_range",
)

TRIP_VALUE_COLUMNS = """vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, ratecodeid, pulocationid, dolocationid, fare_amount, extra, tip_amount,
    tolls_amount, total_amount"""
TRIP_COLUMNS = f"{TRIP_VALUE_COLUMNS}, delivery_date"
ENRICHED_TRIP_COLUMNS = f"""{TRIP_COLUMNS}, pickup_date, trip_duration_min,
    pu_location_id, pu_zone, pu_borough, pu_service_zone,
    do_location_id, do_zone, do_borough, do_service_zone"""
IS_VALID = "coalesce(pickup_ts <= dropoff_ts AND fare_amount > 0, false)"
GATE_PASSES = "count(*) > 0 AND 100 * count(*) FILTER (dq_pass) >= 98 * count(*)"
FAIL_COUNTS = ", ".join(
    f"count(*) FILTER (NOT {rule}) AS {rule}_fail_count" for rule in RULES
)
CHANGE_HASH = """sha256(coalesce(trim(borough, ' '), '') || '||'
    || coalesce(trim(zone_name, ' '), '') || '||' || coalesce(trim(service_zone, ' '), ''))"""


def flag_rows_sql(table: str, skipped_rules: tuple[str, ...] = ()) -> str:
    """Build a query that adds rule flags, ``dq_pass`` and ``failed_rules`` to a trip table."""
    rule_names = [name for name in RULES if name not in skipped_rules]
    flag_exprs = ", ".join(
        f"coalesce({RULES[name]}, false) AS {name}" for name in rule_names
    )
    failure_exprs = ", ".join(
        f"CASE WHEN NOT {name} THEN '{name}' END" for name in rule_names
    )
    return f"""
        SELECT *, {" AND ".join(rule_names)} AS dq_pass,
            [name FOR name IN [{failure_exprs}] IF name IS NOT NULL] AS failed_rules
        FROM (SELECT *, {flag_exprs} FROM {table})"""


def normalize_name_sql(column: str) -> str:
    """Build an expression that normalizes a name for matching.

    The German sharp s is replaced explicitly because DuckDB does not uppercase it to ``SS``.
    """
    upper_expr = f"upper(replace({column}, 'ß', 'SS'))"
    return f"trim(regexp_replace({upper_expr}, '[^A-Z0-9]+', ' ', 'g'), ' ')"


def score_pairs_sql(pairs_table: str) -> str:
    """Build a query that adds match scores and a decision to ``zone_a``/``zone_b`` pairs."""
    return f"""
        SELECT * EXCLUDE (longer, similarity, same_word, confidence),
            similarity / 10000 AS name_similarity, same_word::DOUBLE AS token_match,
            confidence / 10000 AS match_confidence,
            CASE WHEN confidence >= 9500 THEN 'AUTO_MERGE'
                WHEN confidence >= 8000 THEN 'STEWARD_REVIEW' ELSE 'REJECT' END AS decision
        FROM (
            SELECT *, greatest(length(zone_a), length(zone_b)) AS longer,
                (20000 * (longer - levenshtein(zone_a, zone_b)) + longer)
                    // (2 * greatest(longer, 1)) AS similarity,
                coalesce(split_part(zone_a, ' ', 1) = split_part(zone_b, ' ', 1)
                    AND zone_a || zone_b IS NOT NULL, false)::INT AS same_word,
                (9 * similarity + 10000 * same_word + 5) // 10 AS confidence
            FROM {pairs_table})"""


def version_as_of_sql(key: str, timestamp: str, dimension: str = "zone_dim") -> str:
    """Build a correlated subquery for the surrogate key of ``key``'s version as of ``timestamp``."""
    return f"""(
        SELECT max_by(v.zone_sk, (v.effective_from, v.zone_sk)) FROM {dimension} v
        WHERE v.location_id = {key} AND v.effective_from <= {timestamp}
            AND (v.effective_to IS NULL OR v.effective_to > {timestamp}))"""


def _parse_green_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    trimmed_expr = f"trim({column}, ' ')"
    return f"if(regexp_full_match({trimmed_expr}, '{pattern}'), try_cast({trimmed_expr} AS TIMESTAMP), NULL)"


def _enrich_trips_sql(table: str) -> str:
    return f"""
        SELECT t.*,
            (epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts))) / 60
                AS trip_duration_min,
            p.locationid AS pu_location_id, p.zone_name AS pu_zone, p.borough AS pu_borough,
            p.service_zone AS pu_service_zone,
            d.locationid AS do_location_id, d.zone_name AS do_zone, d.borough AS do_borough,
            d.service_zone AS do_service_zone
        FROM {table} t
        LEFT JOIN zones p ON p.locationid = t.pulocationid
        LEFT JOIN zones d ON d.locationid = t.dolocationid"""


TRIP_CTES = f"""
    timed AS (
        SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
            tpep_pickup_datetime::DATE AS pickup_date
        FROM trips),
    validated AS (SELECT * FROM timed WHERE {IS_VALID}),
    raw_flags AS ({flag_rows_sql("timed")})"""

CURATION_CTES = f"""{TRIP_CTES},
    enriched AS ({flag_rows_sql(f"({_enrich_trips_sql('validated')})")}),
    curated AS (SELECT * FROM enriched WHERE dq_pass),
    quarantine AS (SELECT * FROM enriched WHERE NOT dq_pass)"""

GREEN_CTES = f"""
    green_validated AS (
        SELECT *, {_parse_green_timestamp_sql("lpep_pickup_datetime")} AS pickup_ts,
            {_parse_green_timestamp_sql("lpep_dropoff_datetime")} AS dropoff_ts, pickup_ts::DATE AS pickup_date
        FROM green_trips WHERE {IS_VALID}),
    green_enriched AS ({_enrich_trips_sql("green_validated")})"""

MASTER_CTES = f"""
    keyed AS (
        SELECT *, {normalize_name_sql("zone_name")} AS zone_norm, {normalize_name_sql("borough")} AS borough_norm,
            concat_ws('::', borough_norm, zone_norm) AS match_key
        FROM zones),
    golden AS (
        SELECT * FROM keyed
        QUALIFY row_number() OVER (
            PARTITION BY match_key ORDER BY locationid, borough, zone_name, service_zone) = 1)"""

PAIR_CTES = f"""{MASTER_CTES},
    paired AS (
        SELECT a.locationid AS id_a, b.locationid AS id_b, a.zone_norm AS zone_a,
            b.zone_norm AS zone_b, a.borough_norm AS borough
        FROM keyed a
        JOIN keyed b ON a.borough_norm = b.borough_norm AND a.locationid < b.locationid),
    pairs AS ({score_pairs_sql("paired")})"""

CURRENT_VERSIONS_CTE = """
    current_versions AS (
        SELECT * FROM zone_dim WHERE is_current
        QUALIFY row_number() OVER (
            PARTITION BY location_id ORDER BY effective_from DESC, zone_sk DESC) = 1)"""


def find_orphans_sql(
    table: str, known_ids: str = "SELECT locationid FROM golden"
) -> str:
    """Build a query with one row per orphaned pickup or dropoff, with its ``orphan_type`` and ID."""
    return " UNION ALL ".join(
        f"""SELECT *, '{role}_NOT_IN_MASTER' AS orphan_type, {foreign_key} AS location_id
            FROM {table} WHERE NOT coalesce({foreign_key} IN ({known_ids}), false)"""
        for role, foreign_key in (
            ("PICKUP", "pulocationid"),
            ("DROPOFF", "dolocationid"),
        )
    )
