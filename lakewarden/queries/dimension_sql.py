"""The results of the dimension jobs in DuckDB SQL, without the surrogate keys of new versions.

Runs and requests are carried out one by one here, in recursive steps, whereas the jobs take them
all in one pass.
"""

from lakewarden.queries.governance_sql import COMPLIANCE_REPORT
from lakewarden.queries.shared_sql import CHANGE_HASH

_VALIDITY_COLUMNS = "effective_from, effective_to, is_current, version_number"
_VERSION_COLUMNS = (
    f"location_id, borough, zone_name, service_zone, hashdiff, {_VALIDITY_COLUMNS}"
)

STAGE_CANDIDATES = f"""
    SELECT location_id, trim(borough, ' ') AS borough, trim(zone_name, ' ') AS zone_name,
        trim(service_zone, ' ') AS service_zone, {CHANGE_HASH} AS hashdiff, run_id
    FROM zone_staging"""

_GATE_CTES = f"""
    runs AS (
        SELECT run_id, max(ingested_at) AS run_at, count(*) AS staged_rows
        FROM zone_staging GROUP BY run_id),
    offences AS (
        FROM (
            SELECT run_id, 'ZONE_BK_NOT_NULL' AS rule_name, location_id
            FROM zone_staging WHERE location_id IS NULL
            UNION ALL SELECT run_id, 'ZONE_BK_UNIQUE_IN_RUN', location_id
            FROM zone_staging GROUP BY run_id, location_id HAVING count(*) > 1
            UNION ALL SELECT run_id, 'ZONE_ATTRS_NOT_NULL', location_id
            FROM zone_staging WHERE borough || zone_name || service_zone IS NULL)),
    zone_headers AS (SELECT * FROM version_headers WHERE entity_name = 'ZONE'),
    judged AS (
        SELECT *, CASE WHEN failed_rules > 0 THEN 'FAILED'
            WHEN run_id IN (SELECT run_id FROM zone_headers) THEN 'REPLAY'
            WHEN run_at < (SELECT max(effective_from) FROM zone_dim WHERE is_current) THEN 'STALE'
            ELSE 'ACCEPTED' END AS verdict
        FROM (
            SELECT runs.*, count(DISTINCT rule_name) AS failed_rules
            FROM runs LEFT JOIN offences USING (run_id) GROUP BY ALL)),
    accepted AS (
        SELECT *, row_number() OVER (ORDER BY run_at, run_id) AS apply_order
        FROM judged WHERE verdict = 'ACCEPTED')"""


def apply_runs_ctes(
    runs: str, start: str = "zone_dim", candidates: str = STAGE_CANDIDATES
) -> str:
    """Steps that give the dimension's ``states`` after each run, and the ``result`` after all."""
    return f"""{_GATE_CTES},
    turns AS (
        SELECT run_id, run_at, row_number() OVER (ORDER BY run_at, run_id) AS turn FROM {runs}),
    feed AS (SELECT * FROM ({candidates}) JOIN turns USING (run_id)),
    states AS (
        SELECT 0::BIGINT AS turn, d.* FROM (SELECT 1) LEFT JOIN {start} d ON false
        UNION ALL SELECT 0, * FROM {start}
        UNION ALL (
            WITH opened AS (
                SELECT f.*, c.version_number AS old_version
                FROM feed f LEFT JOIN (
                    SELECT * FROM states WHERE is_current
                    QUALIFY row_number() OVER (
                        PARTITION BY location_id ORDER BY effective_from DESC, zone_sk DESC) = 1
                ) c USING (location_id)
                WHERE f.turn = (SELECT max(turn) + 1 FROM states)
                    AND f.hashdiff IS DISTINCT FROM c.hashdiff)
            SELECT s.* REPLACE (
                s.turn + 1 AS turn, s.is_current AND o.turn IS NULL AS is_current,
                if(s.is_current AND o.turn IS NOT NULL, o.run_at, s.effective_to) AS effective_to)
            FROM states s LEFT JOIN opened o USING (location_id)
            WHERE s.turn < (SELECT count(*) FROM turns)
            UNION ALL
            SELECT turn, NULL, location_id, borough, zone_name, service_zone, hashdiff, run_at,
                NULL, true, coalesce(old_version, 0) + 1, run_at, NULL, NULL, NULL, 'PROPOSED',
                if(old_version IS NULL, 'Initial load', 'Attribute change detected'), run_id
            FROM opened)),
    result AS (
        SELECT * FROM states WHERE turn = (SELECT count(*) FROM turns) AND location_id IS NOT NULL),
    classified AS (
        SELECT f.*, s.version_number AS old_version, s.borough AS old_borough,
            s.zone_name AS old_zone_name, s.service_zone AS old_service_zone,
            CASE WHEN s.hashdiff IS NULL THEN 'INSERT'
                WHEN s.hashdiff = f.hashdiff THEN 'NOCHANGE' ELSE 'EXPIRE+INSERT' END AS action_type
        FROM feed f LEFT JOIN states s
            ON s.location_id = f.location_id AND s.turn = f.turn - 1 AND s.is_current
        QUALIFY row_number() OVER (
            PARTITION BY f.turn, f.location_id
            ORDER BY s.effective_from DESC, s.zone_sk DESC) = 1)"""


def replay_requests_ctes(action_filter: str, headers: str = "version_headers") -> str:
    """Steps that give the ``decided`` requests and the dimension's ``states`` and ``result``."""
    return f"""
    zone_headers AS (SELECT * FROM {headers} WHERE entity_name = 'ZONE'),
    requests AS (
        SELECT a.*, h.status, row_number() OVER (ORDER BY requested_at, action_id) AS position
        FROM steward_actions a LEFT JOIN zone_headers h USING (run_id) WHERE {action_filter}),
    decided AS (
        SELECT *, CASE WHEN status IS NULL THEN 'UNKNOWN_RUN'
            WHEN status = 'ROLLED_BACK' OR action_type NOT IN ('APPROVE', 'ROLLBACK') OR EXISTS (
                FROM requests e
                WHERE e.run_id = r.run_id AND e.position < r.position AND e.action_type = 'ROLLBACK'
            ) THEN 'REFUSED' ELSE 'DONE' END AS outcome
        FROM requests r),
    rollbacks AS (
        FROM (
            SELECT run_id, action_id, row_number() OVER (ORDER BY position) AS turn
            FROM decided WHERE outcome = 'DONE' AND action_type = 'ROLLBACK'
            UNION ALL SELECT run_id, NULL, 0 FROM zone_headers WHERE status = 'ROLLED_BACK')),
    states AS (
        SELECT d.*, 0::BIGINT AS turn, r.turn AS undone_in,
            row_number() OVER (PARTITION BY location_id ORDER BY effective_from, zone_sk) AS place
        FROM zone_dim d LEFT JOIN rollbacks r ON r.run_id = d.source_run_id
        UNION ALL
        SELECT * EXCLUDE (is_hit, key_is_hit, standing, reopened, withdrawn) REPLACE (
            turn + 1 AS turn, reopened OR is_current AND NOT withdrawn AS is_current,
            CASE WHEN reopened THEN NULL WHEN withdrawn THEN effective_from ELSE effective_to END
                AS effective_to)
        FROM (
            SELECT *, key_is_hit AND place = standing AS reopened,
                key_is_hit AND (is_hit OR place > standing) AS withdrawn
            FROM (
                SELECT *, is_current AND undone_in IS NOT DISTINCT FROM turn + 1 AS is_hit,
                    bool_or(is_hit) OVER key AS key_is_hit,
                    max(if(undone_in <= turn + 1, 0, place)) OVER key AS standing
                FROM states WHERE turn < (SELECT max(turn) FROM rollbacks)
                WINDOW key AS (PARTITION BY location_id)))),
    result AS (SELECT * FROM states WHERE turn = (SELECT max(turn) FROM states))"""


ZONE_FEED_LOAD_JOB = r"""
    WITH parsed AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
        FROM zone_file_lines),
    split AS (
        SELECT *, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(
                ',' || if(is_header, lower(ltrim(line_text, chr(65279))), line_text),
                ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
        FROM parsed),
    named AS (
        SELECT trim(l.fields[list_position(h.fields, 'locationid')], ' ') AS id,
            l.fields[list_position(h.fields, 'borough')] AS borough,
            l.fields[list_position(h.fields, 'zone')] AS zone_name,
            l.fields[list_position(h.fields, 'service_zone')] AS service_zone, file_name AS run_id
        FROM split l JOIN split h USING (file_name)
        WHERE h.is_header AND NOT l.is_header AND l.line_text <> ''
            AND list_has_all(h.fields, ['locationid', 'borough', 'zone', 'service_zone']))
    SELECT if(regexp_full_match(id, '[+-]?\d+'), try_cast(id AS BIGINT), NULL) AS location_id,
        * EXCLUDE (id)
    FROM named"""

STAGING_DATABASE_APPEND = """
    SELECT run_id, count(*) AS staged_rows, count(DISTINCT location_id) AS distinct_keys,
        max(location_id) AS max_location_id, count(*) - count(zone_name) AS null_names,
        coalesce(sum(length(zone_name)), 0)::BIGINT AS name_chars, max(ingested_at) AS run_at
    FROM zone_staging GROUP BY run_id"""

FEED_QUALITY_CHECKS = f"""
    WITH {_GATE_CTES}
    SELECT run_id, rule_name, count(o.run_id) = 0 AS passed, count(o.run_id) AS fail_count,
        '{{"sample_location_id":' || coalesce(min(location_id)::VARCHAR, 'null') || '}}' AS sample
    FROM (
        SELECT run_id,
            unnest(['ZONE_BK_NOT_NULL', 'ZONE_BK_UNIQUE_IN_RUN', 'ZONE_ATTRS_NOT_NULL'])
                AS rule_name
        FROM runs)
    LEFT JOIN offences o USING (run_id, rule_name) GROUP BY run_id, rule_name"""

FEED_RUN_GATE = f"""
    WITH {_GATE_CTES}
    SELECT j.*,
        CASE WHEN j.verdict = 'FAILED'
            THEN 'DQ_ASSERTION_FAILED: ' || j.failed_rules || ' rules failed for run_id=' || run_id
        END AS error_message,
        apply_order
    FROM judged j LEFT JOIN accepted USING (run_id)"""

SCD2_APPLY_JOB = f"""
    WITH RECURSIVE {apply_runs_ctes("accepted WHERE apply_order = 1")}
    SELECT {_VERSION_COLUMNS}, approved_at, approved_by, approval_status, change_reason, source_run_id
    FROM result"""

SCD2_CHANGE_AUDIT = f"""
    WITH RECURSIVE {apply_runs_ctes("accepted")}
    SELECT run_id, location_id, action_type, run_at AS changed_at,
        CASE action_type WHEN 'INSERT' THEN '{{"type":"new_bk"}}'
            WHEN 'NOCHANGE' THEN '{{"hashdiff":"same"}}'
            ELSE printf('{{"old_version":%d,"new_version":%d}}', old_version, old_version + 1)
        END AS details
    FROM classified"""

_EMPTY_DIMENSION = "(FROM zone_dim WHERE false)"

SCD2_BACKFILL = f"""
    WITH RECURSIVE {apply_runs_ctes("judged WHERE failed_rules = 0", _EMPTY_DIMENSION)}
    SELECT {_VERSION_COLUMNS}, change_reason, source_run_id FROM result"""

_UNTRIMMED_CANDIDATES = """
    SELECT *, sha256(concat_ws('||', borough, zone_name, service_zone)) AS hashdiff
    FROM zone_staging WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, location_id ORDER BY borough, zone_name, service_zone) = 1"""

SCD2_LAKE_MERGE_JOB = f"""
    WITH RECURSIVE {apply_runs_ctes("runs", _EMPTY_DIMENSION, _UNTRIMMED_CANDIDATES)}
    SELECT {_VERSION_COLUMNS}, source_run_id FROM result"""

DIMENSION_RUN = f"""
    WITH RECURSIVE {apply_runs_ctes("accepted")}
    SELECT run_id, j.run_at AS started_at,
        if(verdict IN ('ACCEPTED', 'REPLAY'), 'SUCCEEDED', 'FAILED') AS status,
        3::BIGINT AS dq_rules_executed, failed_rules AS dq_rules_failed,
        verdict = 'ACCEPTED' AS version_registered,
        count(*) FILTER (action_type <> 'NOCHANGE') AS scd_inserts,
        count(*) FILTER (action_type = 'EXPIRE+INSERT') AS scd_expires,
        count(*) FILTER (action_type = 'NOCHANGE') AS scd_nochange
    FROM judged j LEFT JOIN classified USING (run_id) GROUP BY ALL"""

_COUNT_COLUMNS = (
    "dq_rules_executed",
    "dq_rules_failed",
    "scd_inserts",
    "scd_expires",
    "scd_nochange",
)
_SUMMED_COUNTS = ", ".join(
    f"coalesce(past.{name}, 0) + coalesce(flow.{name}, 0) AS {name}"
    for name in _COUNT_COLUMNS
)

DIMENSION_RUN_COMPLIANCE = f"""
    SELECT past.* EXCLUDE (ended_at) REPLACE (
            coalesce(past.run_id, flow.run_id) AS run_id,
            if(past.run_id IS NULL, 'dimension', job_name) AS job_name,
            if(past.run_id IS NULL, 'manual', trigger_type) AS trigger_type,
            if(past.run_id IS NULL, 'analytics-team', data_owner) AS data_owner,
            coalesce(flow.status, past.status) AS status,
            if(past.run_id IS NULL, flow.started_at, past.started_at) AS started_at,
            if(version_registered, 'PROPOSED', mdm_version_status) AS mdm_version_status,
            {_SUMMED_COUNTS}),
        flow.run_id IS NOT NULL OR ended_at IS NOT NULL AS is_closed
    FROM ({COMPLIANCE_REPORT}) past FULL JOIN ({DIMENSION_RUN}) flow ON past.run_id = flow.run_id"""

SCD2_CHANGE_PREVIEW = f"""
    WITH RECURSIVE {apply_runs_ctes("accepted")}
    SELECT run_id, location_id, action_type, coalesce(old_version, 0) + 1 AS version_number,
        borough, zone_name, service_zone, old_borough, old_zone_name, old_service_zone
    FROM classified WHERE action_type <> 'NOCHANGE'"""

_REGISTERED_HEADERS = f"""(
    WITH {_GATE_CTES}
    FROM version_headers
    UNION ALL SELECT 'ZONE', run_id, run_at, NULL, NULL, 'PROPOSED', NULL FROM accepted)"""

VERSION_REGISTER = f"""
    WITH RECURSIVE {replay_requests_ctes("true", _REGISTERED_HEADERS)},
    latest AS (
        SELECT * FROM decided WHERE outcome = 'DONE'
        QUALIFY position = max(position) OVER (PARTITION BY run_id, action_type))
    SELECT entity_name, h.run_id, proposed_at, coalesce(a.requested_at, approved_at) AS approved_at,
        if(a.run_id IS NULL, approved_by, coalesce(a.actor, 'steward')) AS approved_by,
        CASE WHEN r.run_id IS NOT NULL THEN 'ROLLED_BACK' WHEN a.run_id IS NOT NULL THEN 'APPROVED'
            ELSE h.status END AS status,
        CASE WHEN r.run_id IS NOT NULL THEN 'Rollback executed'
            WHEN a.run_id IS NOT NULL THEN 'Steward approved run' ELSE reason END AS reason
    FROM {_REGISTERED_HEADERS} h
    LEFT JOIN latest a ON (entity_name, a.run_id, a.action_type) = ('ZONE', h.run_id, 'APPROVE')
    LEFT JOIN latest r ON (entity_name, r.run_id, r.action_type) = ('ZONE', h.run_id, 'ROLLBACK')"""

DIMENSION_RUN_RESTART = f"""
    WITH RECURSIVE {apply_runs_ctes("accepted")}
    SELECT location_id, source_run_id, borough, zone_name, service_zone, {_VALIDITY_COLUMNS},
        1::BIGINT AS audit_rows, 1::BIGINT AS header_rows
    FROM result WHERE zone_sk IS NULL"""

SURROGATE_KEY_ASSIGNMENT = f"""
    WITH {_GATE_CTES}
    SELECT run_id, location_id,
        (SELECT coalesce(max(audit_id), 0) FROM change_audit)
            + row_number() OVER (ORDER BY run_at, run_id, location_id) AS audit_id
    FROM (SELECT DISTINCT run_id, location_id FROM zone_staging WHERE location_id IS NOT NULL)
    JOIN runs USING (run_id)"""

VERSION_APPROVE_JOB = f"""
    WITH RECURSIVE {replay_requests_ctes("action_type = 'APPROVE'")},
    firsts AS (
        SELECT * FROM decided WHERE outcome = 'DONE'
        QUALIFY position = min(position) OVER (PARTITION BY run_id))
    SELECT zone_sk, location_id, {_VALIDITY_COLUMNS}, source_run_id,
        if(run_id IS NULL, approval_status, 'APPROVED') AS approval_status,
        if(run_id IS NULL, approved_at, requested_at) AS approved_at,
        if(run_id IS NULL, approved_by, coalesce(actor, 'steward')) AS approved_by
    FROM zone_dim LEFT JOIN firsts ON run_id = source_run_id AND approval_status = 'PROPOSED'"""

VERSION_ROLLBACK_JOB = f"""
    WITH RECURSIVE {replay_requests_ctes("action_type = 'ROLLBACK'")}
    SELECT zone_sk, location_id, borough, zone_name, service_zone, {_VALIDITY_COLUMNS}, approval_status,
        source_run_id
    FROM result"""

STEWARD_ACTIONS_REPLAY = f"""
    WITH RECURSIVE {replay_requests_ctes("true")}, done AS (SELECT * FROM decided WHERE outcome = 'DONE')
    SELECT action_id, run_id, action_type, outcome,
        coalesce((
            SELECT max_by(if(e.action_type = 'APPROVE', 'APPROVED', 'ROLLED_BACK'), e.position)
            FROM done e WHERE e.run_id = r.run_id AND e.position <= r.position
        ), status) AS status_after,
        CASE WHEN outcome <> 'DONE' THEN 0
            WHEN action_type = 'ROLLBACK' THEN (
                SELECT count(DISTINCT location_id) FROM states
                WHERE source_run_id = r.run_id AND is_current AND turn = undone_in - 1)
            WHEN EXISTS (FROM done e WHERE e.run_id = r.run_id AND e.position < r.position) THEN 0
            ELSE (
                SELECT count(DISTINCT location_id) FROM zone_dim
                WHERE source_run_id = r.run_id AND approval_status = 'PROPOSED')
        END AS keys_affected
    FROM decided r"""

_HEADERS_WITH_APPROVED_RUN = """(
    FROM version_headers
    UNION ALL SELECT DISTINCT 'ZONE', run_id, run_at, run_at, NULL, 'APPROVED', NULL FROM own)"""

ACTOR_AUDIT_JOB = f"""
    WITH own AS (
        WITH RECURSIVE {apply_runs_ctes("accepted WHERE apply_order = 1")}
        SELECT run_id, run_at, action_type, '(current user)' AS actor FROM classified),
    done AS (
        WITH RECURSIVE {replay_requests_ctes("true", _HEADERS_WITH_APPROVED_RUN)}
        SELECT run_id, action_type, coalesce(actor, 'steward') AS actor, requested_at
        FROM decided WHERE outcome = 'DONE'
        QUALIFY position = min(position) OVER (PARTITION BY run_id, action_type)),
    acts(run_id, activity, actor, acted_at) AS (
        SELECT source_run_id, 'CREATED', created_by, created_at FROM zone_dim
        UNION ALL SELECT source_run_id, 'APPROVED', approved_by, approved_at
        FROM zone_dim WHERE approval_status = 'APPROVED'
        UNION ALL SELECT run_id, 'APPROVED', actor, requested_at FROM zone_dim JOIN done
            ON run_id = source_run_id AND approval_status = 'PROPOSED' AND action_type = 'APPROVE'
        UNION ALL SELECT run_id, unnest(['CREATED', 'APPROVED']), actor, run_at
        FROM own WHERE action_type <> 'NOCHANGE'
        UNION ALL SELECT run_id, 'LOGGED', actor, run_at FROM own
        UNION ALL SELECT run_id, 'ROLLED_BACK', actor, requested_at
        FROM done WHERE action_type = 'ROLLBACK'
        UNION ALL
        SELECT run_id, if(action_type = 'ROLLBACK', 'ROLLED_BACK', 'LOGGED'), changed_by, changed_at
        FROM change_audit)
    SELECT run_id, activity, actor, count(*) AS row_count, max(acted_at) AS last_at
    FROM acts GROUP BY ALL"""
