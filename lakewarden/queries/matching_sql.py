"""DuckDB reference SQL for the matching queries with exact results, using all-pairs comparison."""

from lakewarden.queries.shared_sql import (
    MASTER_CTES,
    PAIR_CTES,
    normalize_name_sql,
    score_pairs_sql,
)

CROSSWALK_CTE = """
    crosswalk AS (
        SELECT k.locationid,
            if(bool_or(g.locationid = k.locationid), k.locationid, min(g.locationid)) AS golden_id
        FROM keyed k JOIN golden g USING (match_key)
        WHERE k.locationid IS NOT NULL GROUP BY k.locationid)"""

_LABELS_CTE = """
    labels AS (
        SELECT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b,
            max_by(is_match, (reviewed_at, verdict_id)) AS is_match
        FROM match_verdicts WHERE is_match IS NOT NULL AND id_a <> id_b GROUP BY 1, 2)"""

_CLUSTER_CTES = """
    both_ways AS (SELECT id_a, id_b FROM links UNION SELECT id_b, id_a FROM links),
    reachable(id, other) AS (
        SELECT locationid, locationid FROM zones WHERE locationid IS NOT NULL
        UNION SELECT id, id_b FROM reachable JOIN both_ways ON other = id_a),
    clusters AS (SELECT id, min(other) AS golden_id FROM reachable GROUP BY id)"""

ZONE_MATCH_KEYS = f"WITH {MASTER_CTES} SELECT * FROM keyed"

GOLDEN_ZONES = f"""
    WITH {MASTER_CTES}
    SELECT match_key, * EXCLUDE (match_key), 'ACTIVE' AS mdm_state,
        'min(location_id) per match_key' AS survivorship_rule
    FROM golden"""

ZONE_CROSSWALK = f"""
    WITH {MASTER_CTES}, {CROSSWALK_CTE}
    SELECT *, locationid = golden_id AS is_survivor,
        count(*) OVER (PARTITION BY golden_id) AS member_count
    FROM crosswalk"""

ZONE_PAIR_SCORES = f"WITH {PAIR_CTES} SELECT * FROM pairs"

STEWARD_QUEUE = f"""
    WITH {PAIR_CTES}
    SELECT * EXCLUDE (token_match), 'PENDING' AS review_status,
        rank() OVER (ORDER BY match_confidence DESC) AS queue_rank
    FROM pairs WHERE decision = 'STEWARD_REVIEW'"""

MATCH_SCORECARD_BY_BOROUGH = f"""
    WITH {PAIR_CTES},
    blocks AS (
        SELECT borough_norm AS borough, count(*) AS total_records
        FROM keyed WHERE borough_norm IS NOT NULL GROUP BY borough_norm)
    SELECT borough, total_records, count(decision) AS pairs_compared,
        count(*) FILTER (decision = 'AUTO_MERGE') AS auto_merge_pairs,
        count(*) FILTER (decision = 'STEWARD_REVIEW') AS steward_review_pairs,
        count(*) FILTER (decision = 'REJECT') AS reject_pairs,
        (pairs_compared - reject_pairs) / greatest(pairs_compared, 1) AS duplicate_candidates_rate,
        50 * (pairs_compared - reject_pairs) <= pairs_compared AS within_threshold
    FROM blocks LEFT JOIN pairs USING (borough) GROUP BY borough, total_records"""

INCOMING_ZONE_MATCHING = f"""
    WITH {MASTER_CTES},
    incoming AS (
        SELECT location_id, {normalize_name_sql("borough")} AS borough_norm,
            {normalize_name_sql("zone_name")} AS zone_norm
        FROM zone_staging ANTI JOIN zones ON locationid = location_id WHERE location_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location_id ORDER BY ingested_at DESC, borough, zone_name) = 1),
    candidates AS (
        SELECT location_id, locationid AS matched_id, i.zone_norm AS zone_a, g.zone_norm AS zone_b
        FROM incoming i JOIN golden g USING (borough_norm) WHERE locationid IS NOT NULL),
    best AS (
        SELECT * FROM ({score_pairs_sql("candidates")}) WHERE match_confidence IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location_id ORDER BY match_confidence DESC, matched_id) = 1)
    SELECT incoming.*, matched_id, match_confidence, coalesce(decision, 'REJECT') AS decision
    FROM incoming LEFT JOIN best USING (location_id)"""

INCOMING_ZONE_DUPLICATES = (
    f"SELECT * FROM ({INCOMING_ZONE_MATCHING}) WHERE decision <> 'REJECT'"
)

CROSS_BOROUGH_MATCHING = f"""
    WITH {MASTER_CTES},
    records AS (
        SELECT DISTINCT locationid, borough_norm, zone_norm FROM keyed WHERE zone_norm <> ''),
    apart AS (
        SELECT a.locationid AS id_a, b.locationid AS id_b, a.borough_norm AS borough_a,
            b.borough_norm AS borough_b, a.zone_norm AS zone_a, b.zone_norm AS zone_b
        FROM records a JOIN records b ON a.locationid < b.locationid
        WHERE coalesce(a.borough_norm <> b.borough_norm, true))
    SELECT * EXCLUDE (token_match, match_confidence, decision)
    FROM ({score_pairs_sql("apart")}) WHERE name_similarity >= 0.9"""

ZONE_MERGE_CLUSTERS = f"""
    WITH RECURSIVE {PAIR_CTES},
    links AS (SELECT id_a, id_b FROM pairs WHERE decision = 'AUTO_MERGE'), {_CLUSTER_CTES}
    SELECT id AS locationid, golden_id AS cluster_id,
        count(*) OVER (PARTITION BY golden_id) AS cluster_size, id = golden_id AS is_survivor
    FROM clusters"""

STEWARD_RESOLVED_MASTER = f"""
    WITH RECURSIVE {PAIR_CTES}, {_LABELS_CTE},
    verdicts AS (
        SELECT * FROM labels
        WHERE id_a IN (SELECT locationid FROM zones) AND id_b IN (SELECT locationid FROM zones)),
    links AS (
        SELECT id_a, id_b FROM (SELECT id_a, id_b FROM pairs WHERE decision = 'AUTO_MERGE')
        FULL JOIN verdicts USING (id_a, id_b) WHERE coalesce(is_match, true)),
    {_CLUSTER_CTES},
    conflicts AS (
        SELECT a.golden_id FROM verdicts
        JOIN clusters a ON a.id = id_a JOIN clusters b ON b.id = id_b
        WHERE NOT is_match AND a.golden_id = b.golden_id)
    SELECT locationid AS golden_id, borough, zone_name, service_zone,
        (SELECT count(*) FROM clusters c WHERE c.golden_id = locationid) AS member_count,
        (SELECT count(*) FROM conflicts c WHERE c.golden_id = locationid) AS conflict_pairs
    FROM zones WHERE locationid IN (SELECT golden_id FROM clusters)
    QUALIFY row_number() OVER (
        PARTITION BY locationid ORDER BY borough, zone_name, service_zone) = 1"""

MATCH_THRESHOLD_SWEEP = f"""
    WITH {PAIR_CTES}, {_LABELS_CTE},
    scores AS (
        SELECT is_match, coalesce(round(max(match_confidence) * 10000), -1) AS points
        FROM labels LEFT JOIN pairs USING (id_a, id_b) GROUP BY id_a, id_b, is_match)
    SELECT pct::INT AS threshold_pct,
        count(*) FILTER (points >= pct * 100 AND is_match) AS true_pos,
        count(*) FILTER (points >= pct * 100 AND NOT is_match) AS false_pos,
        count(*) FILTER (points < pct * 100 AND is_match) AS false_neg,
        count(*) FILTER (points < pct * 100 AND NOT is_match) AS true_neg,
        true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
        true_pos / nullif(true_pos + false_neg, 0) AS match_recall
    FROM range(50, 101, 5) AS thresholds(pct) LEFT JOIN scores ON true GROUP BY pct"""
